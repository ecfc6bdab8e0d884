"""Changes that come late or are taken back: the history equals one worked out key by key in plain Python."""

import datetime as _dt
import os
import shutil
import tempfile
from collections import Counter, defaultdict

import pytest

from tests.oracle import duck_rows
from tests.test_streaming import _fold
from tidemark.operators.changes import insert_changes
from tidemark.operators.history import from_text
from tidemark.operators.versions import invariants_by_delivery
from tidemark.plans.context import ACCOUNTS, EntityBatch
from tidemark.plans.history_jobs import history_invariants_per_delivery
from tidemark.plans.load_jobs import history_backdated_changes, run_entity_batch
from tidemark.plans.pipeline import add_mapped_columns, backdate, erase, load_batch
from tidemark.sources.store import HistoryStore, work_folder
from tidemark.sources.tables import DELIVERIES
from tidemark.spec import LoadSpec
from tidemark.streaming.jobs import apply_stream, withdraw_delivered_file, withdraw_file

SECOND, END = _dt.timedelta(seconds=1), _dt.datetime(9999, 12, 31)
BATCH = _dt.datetime(2026, 7, 2)
SQL = os.path.join(os.path.dirname(__file__), "..", "tidemark", "plans", "sql")


def _best(spec, changes):
    """The change that counts for each key and time: (mapped values, creation time)."""
    low = lambda row: tuple((x is not None, x if x is not None else 0) for x in row)
    best = {}
    for r in changes:
        row, c = (*(r[s] for _, s in spec.key_pairs + spec.business_pairs), r["create_dt"]), r["update_dt"] or r["create_dt"]
        if row[0] is not None and c is not None:
            best[row[0], c] = max(best.get((row[0], c), row), row, key=low)
    return sorted(best.items())


def _insert_one_by_one(spec, history, changes):
    by_key = defaultdict(list)
    for r in history:
        by_key[r[0]].append(list(r))

    def in_order(rows):
        if any(v[-3] is None for v in rows):
            return False
        rows.sort(key=lambda v: v[-3])
        return rows[-1][-2] == END and all(a[-3] != b[-3] and b[-3] == a[-2] + SECOND for a, b in zip(rows, rows[1:]))

    fixed = {key for key, rows in by_key.items() if not in_order(rows)}
    for (key, c), (*row, created) in _best(spec, changes):
        rows = by_key[key]
        if key in fixed:
            continue
        if not rows:
            rows.append([*row, min(c, created or c), END, "N"])
        elif c < min(v[-3] for v in rows):
            rows.append([*row, c, min(v[-3] for v in rows) - SECOND, "N"])
        else:
            v = next(v for v in rows if v[-3] <= c < v[-2] + SECOND) if c < END else rows[-1]
            if v[-1] == "N" and v[:-3] == row:
                continue
            if v[-3] == c:
                v[:-3], v[-1] = row, "N"
            else:
                rows.append([*row, c, v[-2], "N"])
                v[-2] = c - SECOND
    return Counter(tuple(v) for rows in by_key.values() for v in rows)


def _differences(got, want):
    return list((got - want).items())[:3], list((want - got).items())[:3]


def _rows(history, spec):
    return Counter(tuple(r) for r in history.select(*spec.history_columns).collect())


def _delivered(eb, names=DELIVERIES):
    return [r for name in names for r in getattr(eb.inputs, name).collect()]


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_backdated_changes_take_their_own_place(spark, data, request):
    eb = EntityBatch(spark, request.getfixturevalue(data), ACCOUNTS)
    store = HistoryStore(spark, work_folder(spark, "backdate-test"))
    before = run_entity_batch(eb, store).history.collect()
    watermark = store.row(ACCOUNTS)["max_update_dt"]
    changes = eb.inputs.acct_changes_1.union(eb.inputs.acct_changes_2).union(eb.inputs.acct_changes_3)
    got = _rows(backdate(store, eb.spec, changes), eb.spec)
    want = _insert_one_by_one(eb.spec, before, _delivered(eb))
    assert got == want, _differences(got, want)
    assert got != Counter(map(tuple, before))
    assert _rows(backdate(store, eb.spec, changes), eb.spec) == got
    assert store.row(ACCOUNTS)["max_update_dt"] == watermark
    assert history_backdated_changes(spark, eb.inputs.folder).count() == sum(got.values())


def test_backdated_changes_around_the_first_version_and_at_a_start(spark):
    day = lambda d: _dt.datetime(2026, 1, d)
    columns = "acct_id long, status string, create_dt timestamp_ntz, update_dt timestamp_ntz"
    spec = LoadSpec("h", "s", (("id", "acct_id"),), (("status", "status"),))
    history = spark.createDataFrame(
        [(1, "a", day(10), day(20) - SECOND, "N"), (1, "b", day(20), END, "Y"),
         (2, "a", day(10), day(12), "N"), (2, "b", day(20), END, "N"),  # a gap
         (3, "a", day(10), END, "N")],
        "id long, status string, effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string")
    changes = spark.createDataFrame(
        [(1, "x", day(5), None), (1, "x", day(6), None), (1, "y", day(5), day(10)), (1, "b", None, day(20)), (1, "b", None, day(25)),
         (2, "z", None, day(15)), (3, "a", None, day(11)), (4, "n", day(1), day(3)), (4, "m", day(1), day(4)), (None, "q", day(1), None),
         (5, "q", None, None)], columns)
    got = sorted(map(tuple, insert_changes(history, changes, spec).select(*spec.history_columns).collect()))
    assert got == [
        (1, "b", day(20), END, "N"), (1, "x", day(5), day(10) - SECOND, "N"), (1, "y", day(10), day(20) - SECOND, "N"),
        (2, "a", day(10), day(12), "N"), (2, "b", day(20), END, "N"), (3, "a", day(10), END, "N"),
        (4, "m", day(4), END, "N"), (4, "n", day(1), day(4) - SECOND, "N")]
    assert insert_changes(history.limit(0), changes.limit(0), spec).count() == 0


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_violations_after_each_delivery_equal_a_full_check(spark, data, request):
    eb = EntityBatch(spark, request.getfixturevalue(data), ACCOUNTS)
    history, spec = eb.history.select(*eb.spec.history_columns).collect(), eb.spec
    keys = {r[0] for r in history} | {r["acct_id"] for r in _delivered(eb)}  # none is deleted
    with open(os.path.join(SQL, "history_invariants.sql")) as f:
        sql = f.read()
    before, want = {}, set()
    for i in range(4):
        rows = _fold(spec, history, _delivered(eb, DELIVERIES[:i]), keys, eb.watermark, BATCH)
        folder = work_folder(spark, "delivered").replace("file:", "")
        spark.createDataFrame(list(rows.elements()), eb.history.select(*spec.history_columns).schema).coalesce(1).write.parquet(f"{folder}/part")
        part = next(n for n in os.listdir(f"{folder}/part") if n.endswith(".parquet"))
        shutil.copyfile(f"{folder}/part/{part}", f"{folder}/acct_history.parquet")
        counts = dict(duck_rows(sql, folder)[1])
        want |= {(i, kind, n, n - before[kind]) for kind, n in counts.items() if i}
        before = counts
    assert {tuple(r) for r in history_invariants_per_delivery(spark, eb.inputs.folder).collect()} == want
    nothing = invariants_by_delivery(eb.history, [eb.source.limit(0)], spec).collect()
    assert len(nothing) == 8 and all(r["added"] == 0 for r in nothing)


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_a_withdrawn_file_leaves_no_trace_and_can_come_again(spark, data, request):
    folder = request.getfixturevalue(data)
    eb = EntityBatch(spark, folder, ACCOUNTS)
    slice_keys = {r[0] for r in eb.key_slice.collect()}
    history = eb.history.select(*eb.spec.history_columns).collect()
    want = _fold(eb.spec, history, _delivered(eb, (DELIVERIES[0], DELIVERIES[2])), slice_keys, eb.watermark, BATCH)
    got = _rows(from_text(withdraw_delivered_file(spark, folder), eb.spec), eb.spec)
    assert got == want, _differences(got, want)

    run = tempfile.mkdtemp(prefix="withdraw-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    inputs = os.path.join(run, "in")
    os.makedirs(inputs)
    for table in ("acct_history", "acct_keys", "load_control", "load_mapping", *DELIVERIES):
        shutil.copyfile(os.path.join(folder, f"{table}.parquet"), os.path.join(inputs, f"{table}.parquet"))
    streamed, store = EntityBatch(spark, inputs, ACCOUNTS), HistoryStore(spark, os.path.join(run, "store"))
    apply = lambda: apply_stream(spark, streamed, store, os.path.join(run, "checkpoint"), BATCH, "acct_changes_*.parquet").awaitTermination()
    apply()
    everything = _rows(store.history(ACCOUNTS), eb.spec)
    withdraw_file(streamed, store, BATCH, "acct_changes_2.parquet")
    withdraw_file(streamed, store, BATCH, "acct_changes_2.parquet")
    assert _rows(store.history(ACCOUNTS), eb.spec) == want != everything
    others = _delivered(eb, (DELIVERIES[0], DELIVERIES[2]))
    assert store.row(ACCOUNTS)["max_update_dt"] == max(r["update_dt"] or r["create_dt"] for r in others
                                                       if r["acct_id"] is not None and (r["update_dt"] or r["create_dt"]))
    shutil.copyfile(os.path.join(folder, "acct_changes_2.parquet"), os.path.join(inputs, "acct_changes_2_again.parquet"))
    apply()
    assert _rows(store.history(ACCOUNTS), eb.spec) == everything


def test_erasure_reaches_every_stored_copy(spark, sf0001):
    eb = EntityBatch(spark, sf0001, ACCOUNTS)
    store = HistoryStore(spark, work_folder(spark, "erase-test"))
    run_entity_batch(eb, store)
    before = "2026-01-01 00:00:00"
    history, left = erase(store, eb.spec, ("holder_name", "email"), before, eb.history, eb.inputs.load_control)
    due = {r[0] for r in history.groupBy("account_id").agg({"holder_name": "count", "email": "count"}).collect() if r[1] == r[2] == 0}
    root = store.root.replace("file:", "")
    stored = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").schema(eb.history.schema).parquet(f"{root}/{ACCOUNTS}")
    assert left == [] and due
    holding = {r[0] for r in stored.where("holder_name is not null or email is not null").select("account_id").distinct().collect()}
    assert not due & holding - {None}
    again, _ = erase(store, eb.spec, ("holder_name", "email"), before, eb.history, eb.inputs.load_control)
    rows = _rows(again, eb.spec)
    # One that comes back gets a live version with its new values.
    back = eb.source.where(eb.source.acct_id.isNotNull()).limit(1).selectExpr(
        f"{min(due)}L as acct_id", "br_code", "'New Holder' as holder_nm", "email_addr", "acct_status", "tier_cd", "credit_lim", "remarks",
        "src_system", "create_dt", "timestamp_ntz '2032-01-01 00:00:00' as update_dt")
    keys = eb.keys_table.union(back.select("acct_id"))
    after = load_batch(store, eb.spec, back, keys, eb.history, eb.inputs.load_control, "2026-07-03 00:00:00").history
    new = _rows(after, eb.spec) - rows
    assert [r[2] for r in new if r[0] == min(due) and r[-1] == "N" and r[-2] == END] == ["New Holder"]


def test_a_column_added_to_a_store_with_batches(spark, sf0001):
    eb = EntityBatch(spark, sf0001, ACCOUNTS)
    store = HistoryStore(spark, work_folder(spark, "column-test"))
    rows = _rows(run_entity_batch(eb, store).history, eb.spec)
    closed = store.row(ACCOUNTS)["closed_paths"]
    spec = eb.spec.with_column("source_system", "src_system")
    with pytest.raises(ValueError, match="source.src_system"):
        add_mapped_columns(store, spec, eb.source.drop("src_system"), eb.history, eb.inputs.load_control)
    history = add_mapped_columns(store, spec, eb.source, eb.history, eb.inputs.load_control)
    assert _rows(history, eb.spec) == rows
    assert store.row(ACCOUNTS)["closed_paths"][:len(closed)] == closed
    assert history.where("source_system is not null").count() > 0
    assert history.where("source_system is not null and (deleted_flg = 'Y' or effective_to < timestamp_ntz '9999-12-31 00:00:00')").count() == 0
    version = store.version()
    add_mapped_columns(store, spec, eb.source, eb.history, eb.inputs.load_control)
    assert store.version() == version
