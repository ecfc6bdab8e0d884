"""Capture source changes from arriving files, and apply each micro-batch as one batch.

The file source records every file it has read in the query's checkpoint and the file
sink commits each micro-batch once, so a stopped and restarted capture neither repeats
nor skips rows.  The history apply keeps every change it has captured and works out the
open versions from all of them, so late files change the past as they should.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.core import change_ts, ts
from tidemark.operators.capture import capture, complete_key
from tidemark.operators.changes import apply_changes
from tidemark.operators.history import as_text, distinct_versions, is_open
from tidemark.plans.context import ACCOUNTS, BATCH_TS, EntityBatch
from tidemark.sources.store import HistoryStore, count_files, work_folder
from tidemark.sources.tables import DELIVERIES, SCHEMAS


#: Column of captured changes with the path of the file that brought them.
DELIVERED_IN = "_delivered_in"
#: Start of the commit name that marks a file as withdrawn.
WITHDRAWN = "withdrawn "


def source_stream(spark: SparkSession, folder: str, files: str, schema: StructType,
                  files_per_trigger: int = 1) -> DataFrame:
    """Files of ``folder`` whose names match ``files``, read as they arrive.

    A name that matches may be that of a file or of a folder of part files.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{files}")


def capture_stream(spark: SparkSession, folder: str, files: str, schema: StructType, watermark: _dt.datetime,
                   sink_path: str, checkpoint_path: str, files_per_trigger: int = 1,
                   update_col: str = "update_dt", create_col: str = "create_dt") -> StreamingQuery:
    """Start a stream that appends rows changed after ``watermark`` to a Parquet sink.

    Runs until the files present are processed (``availableNow``), one or more files per
    micro-batch; call it again with the same checkpoint to pick up new files only.
    """
    w = ts(watermark)
    rows = (source_stream(spark, folder, files, schema, files_per_trigger)
            .where((F.col(update_col) > w) | (F.col(create_col) > w))
            .where(change_ts(update_col, create_col) > w))
    return (rows.writeStream.format("parquet").option("path", sink_path)
            .option("checkpointLocation", checkpoint_path).outputMode("append")
            .trigger(availableNow=True).start())


def streaming_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Account changes captured by a file stream, run, stopped and restarted: each row once."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    run = work_folder(spark, "account-stream")
    sink, checkpoint = f"{run}/sink", f"{run}/checkpoint"
    for _ in range(2):   # the second start finds every file already committed
        q = capture_stream(spark, folder, "acct_source*.parquet", SCHEMAS["acct_source"], eb.watermark,
                           sink, checkpoint)
        q.awaitTermination()
    return spark.read.schema(SCHEMAS["acct_source"]).parquet(sink)


def _log(store: HistoryStore, target: str) -> str:
    """Folder with every change that the streams of a target captured."""
    return f"{store.root}/{target}/changes"


def _commit_changes(eb: EntityBatch, store: HistoryStore, batch_ts: _dt.datetime, name: str, version: int) -> None:
    """Commit what the captured changes make of the starting history, but for those of withdrawn files."""
    spec, target = eb.spec, eb.spec.target_table
    schema = StructType([*SCHEMAS[spec.source_table].fields, StructField(DELIVERED_IN, StringType())])
    changes = eb.spark.read.schema(schema).parquet(f"{_log(store, target)}/*")
    for done in (*store.row(target)["applied_batches"], name):
        if done.startswith(WITHDRAWN):
            changes = changes.where(~_delivered_in(done.removeprefix(WITHDRAWN)))
    latest = changes.where(complete_key(spec.source_keys)).agg(F.max(change_ts(spec.update_col, spec.create_col))).first()[0]
    rows = apply_changes(eb.history, changes, eb.key_slice, spec, batch_ts)
    pending = store.write_history(target, None, rows, is_open(spec), max(latest or eb.watermark, eb.watermark), name)
    store.commit(replace(pending, keeps=1), version)


def _delivered_in(file: str) -> Column:
    """Whether a change came in ``file``, a file or a folder of part files."""
    return F.array_contains(F.split(DELIVERED_IN, "/"), file)


def withdraw_file(eb: EntityBatch, store: HistoryStore, batch_ts: _dt.datetime, file: str) -> None:
    """Take back what a stream applied from the file of this name, as if it had never come.

    Changes that another file brought too still count.  The new history and its watermark are committed
    together; until then readers see the former one.  To deliver the file again, give it another name.
    """
    name = f"{WITHDRAWN}{file}"
    if not store.applied(eb.spec.target_table, name):
        _commit_changes(eb, store, batch_ts, name, store.version())


def apply_stream(spark: SparkSession, eb: EntityBatch, store: HistoryStore, checkpoint_path: str,
                 batch_ts: _dt.datetime, files: str, files_per_trigger: int = 1000) -> StreamingQuery:
    """Apply the files of ``eb``'s folder whose names match ``files`` to ``store``, one commit per
    micro-batch.

    Rows after the watermark stored before the stream are captured, whatever later files brought
    first.  The result after the last file doesn't depend on their order or on ``files_per_trigger``.
    A micro-batch rewrites the open versions and those the stream closed; the versions closed
    before it stay where they are.  A micro-batch replayed after a failure is refused by its id.
    """
    spec, target = eb.spec, eb.spec.target_table
    def apply(micro: DataFrame, batch_id: int) -> None:
        store.initialise(eb.inputs.load_control)
        if not store.committed(target):
            before = store.write_history(target, None, distinct_versions(eb.history).select(*spec.history_columns), is_open(spec),
                                         eb.watermark, "before the stream")
            store.commit(before, store.version())
        name = f"micro-batch {batch_id}"
        if store.applied(target, name):
            return
        version = store.version()
        # A repeated change has no effect, so an attempt that stopped half-way may leave its rows.
        capture(micro, eb.watermark, None, spec.update_col, spec.create_col).write.parquet(
            f"{_log(store, target)}/{batch_id}-{uuid.uuid4().hex}")
        _commit_changes(eb, store, batch_ts, name, version)

    stream = source_stream(spark, eb.inputs.folder, files, SCHEMAS[spec.source_table], files_per_trigger).select(
        "*", F.col("_metadata.file_path").alias(DELIVERED_IN))
    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True).start())


#: Micro-batches in which a stream takes the files that are there when it starts.  Each writes the open
#: versions anew, so one per part file would cost the square of the table's size.
MICRO_BATCHES = 3


def _applied(spark: SparkSession, folder: str, files: tuple[str, ...], withdrawn: tuple[str, ...] = ()) -> DataFrame:
    eb = EntityBatch(spark, folder, ACCOUNTS)
    run = work_folder(spark, "account-stream-apply")
    store = HistoryStore(spark, f"{run}/store")
    batch_ts = _dt.datetime.fromisoformat(BATCH_TS)
    for names in files:  # a further start finds only files that came since
        at_once = max(1, -(-count_files(spark, f"{folder.rstrip('/')}/{names}") // MICRO_BATCHES))
        apply_stream(spark, eb, store, f"{run}/checkpoint", batch_ts, names, at_once).awaitTermination()
    for file in withdrawn:
        withdraw_file(eb, store, batch_ts, file)
    return as_text(store.history(eb.spec.target_table, eb.history), eb.spec)


def streaming_history_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The account history after the source table arrived as a stream of files."""
    return _applied(spark, folder, ("acct_source*.parquet",))


def streaming_history_apply_expected(spark: SparkSession, folder: str) -> DataFrame:
    """The account history after three delivered change files, one micro-batch each, with a stop
    after the first start."""
    return _applied(spark, folder, ("acct_changes_*.parquet",) * 2)


def withdraw_delivered_file(spark: SparkSession, folder: str) -> DataFrame:
    """The account history after three delivered change files, of which the second is then taken back."""
    return _applied(spark, folder, ("acct_changes_*.parquet",), (f"{DELIVERIES[1]}.parquet",))
