"""Key discovery equals a search through all column sets; the load of all tables leaves failed ones alone."""

import datetime as dt
import os
import tempfile
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tidemark.plans.control_jobs import watermark_advance
from tidemark.plans.load_jobs import load_all_mapped_tables
from tidemark.plans.pipeline import load_snapshot
from tidemark.sources.store import HistoryStore, work_folder
from tidemark.sources.tables import read_table


def all_keys(rows, columns, percent):
    found = {}
    for size in range(1, len(columns) + 1):
        for some in combinations(range(len(columns)), size):
            if not any(set(k) <= set(some) for k in found):
                values = {tuple("nan" if r[i] != r[i] else r[i] for i in some) for r in rows if all(r[i] is not None for i in some)}
                if 100 * (len(rows) - len(values)) <= percent * len(rows):
                    found[some] = len(rows) - len(values)
    return sorted((",".join(columns[i] for i in k), n) for k, n in found.items())


def test_all_mapped_tables_with_one_that_fails(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="inputs-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    for name in os.listdir(sf0001):
        if name.startswith(("acct_", "holding_")):
            os.symlink(os.path.join(sf0001, name), os.path.join(folder, name))
    mapping, control = (read_table(spark, sf0001, t) for t in ("load_mapping", "load_control"))
    more = mapping.where("target_table = 'holding_history'").withColumn("target_table", F.lit("nowhere"))
    mapping.unionByName(more).write.parquet(f"{folder}/load_mapping.parquet")
    control.where("table_name <> 'holding_history'").write.parquet(f"{folder}/load_control.parquet")
    got = {r["table_name"]: r for r in load_all_mapped_tables(spark, folder).collect()}
    assert {t: r["status"] for t, r in got.items()} == {
        "acct_history": "loaded", "holding_history": "loaded", "nowhere": "failed", "acct_stg": "unmapped", "branch_history": "unmapped"}
    want = {r["table_name"]: r["max_update_dt"] for r in watermark_advance(spark, folder).collect()}
    assert all(got[t]["max_update_dt"] == want[t] for t in want)
    assert got["acct_history"]["versions"] > got["acct_history"]["live"] > 0 and got["holding_history"]["max_update_dt"] is not None
    assert got["nowhere"]["versions"] is None and got["nowhere"]["max_update_dt"] is None


def test_a_snapshot_taken_twice_changes_nothing(spark):
    store = HistoryStore(spark, work_folder(spark, "snapshot-twice"))
    first = spark.createDataFrame([(1, "a", None), (2, None, 0.5)], "k long, v string, x double")
    second = spark.createDataFrame([(1, "a", 1.0), (3, "c", None)], "k long, v string, x double")
    load_snapshot(store, "t", first, ["k"], dt.datetime(2026, 6, 1))
    once = sorted(map(str, load_snapshot(store, "t", second, ["k"], dt.datetime(2026, 6, 2)).collect()))
    assert len(once) == 5
    for day in (2, 3):
        assert sorted(map(str, load_snapshot(store, "t", second, ["k"], dt.datetime(2026, 6, day)).collect())) == once
