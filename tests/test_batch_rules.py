"""The batch on hand-built rows: one key per rule of the batch, plus odd values
(NaN, negative zero, nulls, case, repeated staged rows, held and closed-only keys)."""

import datetime as dt

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from tidemark.operators import batch as bt
from tidemark.spec import LoadSpec

T = TimestampNTZType()
HIST = StructType([StructField("k", LongType()), StructField("v", StringType()), StructField("x", DoubleType()),
                   StructField("effective_from", T), StructField("effective_to", T),
                   StructField("deleted_flg", StringType())])
STAGED = StructType([StructField("k", LongType()), StructField("v", StringType()), StructField("x", DoubleType()),
                     StructField("create_dt", T), StructField("update_dt", T)])
SLICE = StructType([StructField("k", LongType())])

SPEC = LoadSpec("t", "s", (("k", "k"),), (("v", "v"), ("x", "x")),
                target_types=(("k", LongType()), ("v", StringType()), ("x", DoubleType())))
B = dt.datetime(2026, 7, 2)
B1 = B - dt.timedelta(seconds=1)
END = dt.datetime(9999, 12, 31)
T0 = dt.datetime(2020, 1, 1)
C = dt.datetime(2026, 6, 10, 12, 0, 0)
C1 = C - dt.timedelta(seconds=1)
CR = dt.datetime(2026, 6, 1)
NAN = float("nan")

history = [
    (4, "a", 1.0, T0, END, "N"), (5, "a", 1.0, T0, END, "N"), (6, "a", 1.0, T0, END, "N"),
    (7, "a", 1.0, T0, END, "N"), (8, "a", 1.0, T0, END, "N"), (9, "a", 1.0, T0, END, "N"),
    (10, "a", 1.0, T0, END, "Y"), (11, "a", 1.0, T0, END, "Y"), (12, "a", 1.0, T0, END, "Y"),
    (13, "a", NAN, T0, END, "N"), (14, "a", 0.0, T0, END, "N"), (15, "a", 1.0, T0, END, "N"),
    (16, None, 1.0, T0, END, "N"), (17, None, 1.0, T0, END, "N"),
    (18, "a", 1.0, T0, END, "N"), (18, "b", 1.0, T0, END, "N"),
    (19, "a", 1.0, T0, dt.datetime(2021, 1, 1), "N"),
    (8, "old", 0.5, dt.datetime(2019, 1, 1), T0 - dt.timedelta(seconds=1), "N"),
]
staged = [
    (1, "n", 2.0, CR, C), (2, "n", 2.0, CR, None),
    (6, "a", 1.0, CR, C), (7, "a", 1.0, CR, C), (8, "b", 1.0, CR, C), (9, "b", 1.0, CR, C),
    (11, "a", 1.0, CR, C), (12, "a", 1.0, CR, C),
    (13, "a", NAN, CR, C), (14, "a", -0.0, CR, C), (15, "A", 1.0, CR, C),
    (16, None, 1.0, CR, C), (17, "a", 1.0, CR, C), (19, "z", 1.0, CR, C),
    (20, "early", 1.0, CR, dt.datetime(2026, 6, 2)), (20, "late", 1.0, CR, C),
]
key_slice = [(k,) for k in (1, 3, 4, 6, 8, 10, 11, 13, 14, 15, 16, 17, 19, 20, 20)]

expected = [
    (1, "n", 2.0, CR, END, "N"),
    (2, "n", 2.0, CR, B1, "N"), (2, "n", 2.0, B, END, "Y"),
    (4, "a", 1.0, T0, END, "N"),
    (5, "a", 1.0, T0, B1, "N"), (5, "a", 1.0, B, END, "Y"),
    (6, "a", 1.0, T0, END, "N"),
    (7, "a", 1.0, T0, B1, "N"), (7, "a", 1.0, B, END, "Y"),
    (8, "a", 1.0, T0, C1, "N"), (8, "b", 1.0, C, END, "N"),
    (8, "old", 0.5, dt.datetime(2019, 1, 1), T0 - dt.timedelta(seconds=1), "N"),
    (9, "a", 1.0, T0, C1, "N"), (9, "b", 1.0, C, B1, "N"), (9, "b", 1.0, B, END, "Y"),
    (10, "a", 1.0, T0, END, "Y"),
    (11, "a", 1.0, T0, C1, "Y"), (11, "a", 1.0, C, END, "N"),
    (12, "a", 1.0, T0, C1, "Y"), (12, "a", 1.0, C, B1, "N"), (12, "a", 1.0, B, END, "Y"),
    (13, "a", NAN, T0, END, "N"),
    (14, "a", 0.0, T0, END, "N"),
    (15, "a", 1.0, T0, C1, "N"), (15, "A", 1.0, C, END, "N"),
    (16, None, 1.0, T0, END, "N"),
    (17, None, 1.0, T0, C1, "N"), (17, "a", 1.0, C, END, "N"),
    (18, "a", 1.0, T0, END, "N"), (18, "b", 1.0, T0, END, "N"),
    (19, "a", 1.0, T0, dt.datetime(2021, 1, 1), "N"),
    (20, "late", 1.0, CR, END, "N"),
]


def _key(row):
    return tuple("NaN" if isinstance(v, float) and v != v else (v if v is not None else "") for v in row)


@pytest.fixture(scope="module")
def result(spark):
    h = spark.createDataFrame(history, HIST)
    s = spark.createDataFrame(staged, STAGED)
    d = spark.createDataFrame(key_slice, SLICE)
    return [tuple(r) for r in bt.apply_batch(h, s, d, SPEC, B).collect()]


def test_every_rule(result):
    assert sorted(map(_key, result)) == sorted(map(_key, expected))


def test_create_time_variant_starts_new_versions_at_creation(spark):
    h = spark.createDataFrame(history, HIST)
    s = spark.createDataFrame(staged, STAGED)
    d = spark.createDataFrame(key_slice, SLICE)
    rows = {(r["k"], r["effective_from"]) for r in bt.apply_batch(h, s, d, SPEC, B, bt.CREATE).collect()
            if r["deleted_flg"] == "N" and r["k"] in (8, 11, 15)}
    assert rows >= {(8, CR), (11, CR), (15, CR)}


def test_repeated_history_rows_count_once(spark):
    h = spark.createDataFrame(history + [history[0], history[0]], HIST)
    s = spark.createDataFrame(staged, STAGED)
    d = spark.createDataFrame(key_slice, SLICE)
    got = [tuple(r) for r in bt.apply_batch(h, s, d, SPEC, B).collect()]
    assert sorted(map(_key, got)) == sorted(map(_key, expected))


def test_key_only_history(spark):
    spec = SPEC.key_only()
    h = spark.createDataFrame([(k, f, t, flag) for k, _, _, f, t, flag in history],
                              "k long, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string")
    s = spark.createDataFrame([(k, c, u) for k, _, _, c, u in staged],
                              "k long, create_dt timestamp_ntz, update_dt timestamp_ntz")
    d = spark.createDataFrame(key_slice, SLICE)
    got = {tuple(r) for r in bt.apply_batch(h, s, d, spec, B).collect()}
    # Only a revival (11) or a first load (1) adds a live version; equal rows never do.
    assert (8, T0, END, "N") in got and (11, C, END, "N") in got and (1, CR, END, "N") in got
    assert (6, T0, END, "N") in got
