"""ordered_scan equals a per-key window, also when one key holds a third of the rows."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import sequence
from tidemark.operators.sequence import ordered_scan
from tidemark.operators.versions import compact, invariants
from tidemark.spec import LoadSpec


@pytest.mark.parametrize("reverse", [False, True])
def test_matches_window_with_hot_key(spark, reverse):
    rnd = random.Random(7)
    rows = [(1 if i % 3 == 0 else rnd.randint(2, 60), rnd.choice([None] + list(range(300))), i,
             rnd.choice([None, "a", "b"])) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, o long, u long, v string")
    got = ordered_scan(df, ["k"], ["o", "u"], lag=("v", "u"), ffill=("v",), reverse=reverse, slot=F.floor(F.col("o") / 20))
    order = ([F.col("o").desc_nulls_last(), F.col("u").desc_nulls_last()] if reverse
             else [F.col("o").asc_nulls_first(), F.col("u").asc_nulls_first()])
    w = Window.partitionBy("k").orderBy(*order)
    want = (df.withColumn("prev_v", F.lag("v").over(w)).withColumn("prev_u", F.lag("u").over(w))
            .withColumn("ffill_v", F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("is_first", F.row_number().over(w) == 1))
    cols = ["k", "o", "u", "v", "prev_v", "prev_u", "ffill_v", "is_first"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == \
        sorted(map(tuple, want.select(*cols).collect()), key=str)


def test_heavy_and_other_keys_together_match_window(spark, monkeypatch):
    monkeypatch.setattr(sequence, "HEAVY", 100)
    test_matches_window_with_hot_key(spark, False)
    test_matches_window_with_hot_key(spark, True)


def test_compaction_shuffles_a_history_once(spark):
    day = "timestamp_ntz'2024-01-01' + make_dt_interval(id % 9)"
    history = spark.range(900).selectExpr("id div 9 k", "'a' v", f"{day} effective_from", f"{day} + interval 86399 seconds effective_to", "'N' deleted_flg")
    spec = LoadSpec("t", "t", (("k", "k"),), (("v", "v"),)).with_target_schema(history.schema)
    merged = compact(history, spec)
    assert merged.count() == 100
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2  # dated and undated versions


def test_invariants_put_versions_in_order_without_their_values(spark):
    first, end = "2024-01-01 00:00:00", "9999-12-31 00:00:00"
    rows = [(1, "a", 0.0, first, "2024-02-01 00:00:00")] * 2 + [
        (1, "a", -0.0, first, "2024-02-01 00:00:00"), (1, "b", 0.0, first, "2024-02-01 00:00:00"), (2, None, None, None, end), (2, None, None, None, end)]
    history = spark.createDataFrame(rows, "k long, note string, x double, f string, t string").selectExpr(
        "k", "note", "x", "cast(f as timestamp_ntz) effective_from", "cast(t as timestamp_ntz) effective_to", "'N' deleted_flg")
    spec = LoadSpec("t", "t", (("k", "k"),), (("note", "note"), ("x", "x"))).with_target_schema(history.schema)
    found = invariants(history, spec)
    assert {r["kind"]: r["n"] for r in found.collect() if r["n"]} == {"exact_repeats": 3, "no_open": 1, "null_start": 1, "overlap": 1}
    assert "note" not in found._jdf.queryExecution().executedPlan().toString()


def test_hot_key_is_cut_without_sampling_or_cache(spark):
    df = spark.range(0, 30000).select((F.col("id") % 3 == 0).cast("long").alias("k"), F.col("id").alias("o"))
    got = ordered_scan(df, ["k"], ["o"], lag=("o",), slot=F.floor(F.col("o") / 1000))
    assert got.where("k = 1 and prev_o is not null").count() == 9999
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(k#\d+L, _scan_slot#\d+L", plan)
    assert "rangepartitioning" not in plan and "InMemory" not in plan
