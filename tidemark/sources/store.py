"""Where batches write: a history store with an atomic, watermark-last commit.

Parquet files cannot be updated in place, so a batch never changes what readers see
until it commits:

1. the rows a batch touches are written to fresh folders that nothing refers to yet: the
   new open versions replace the previous open set, and the rows it closed form one more
   closed segment.  Closed segments are never rewritten, so a batch costs the open set
   and its changes, not the whole history;
2. a new version of the control table is written; it names, per target, the watermark,
   the folders of the open set, the closed segments and the batch ids already applied.

An open set of more than ``bucket_bytes`` is dealt into buckets by a hash of the key, each in a folder
of its own.  A later batch then rewrites only the buckets that hold a key it changes.

A version is one small file ``v=<n>`` that names the folder with its control rows.  The file is
given its name only if no file has it yet, which the file system decides in one step, so of two
writers that started from the same version one commits and the other fails.  HDFS and local disks
do so; on others, schedule one writer at a time.
A batch that stops between 1 and 2 leaves unreferenced folders and the old state fully visible;
running it again starts from the old watermark.

Only control rows (one per target) are read on the driver; history rows never are.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampNTZType

#: Compression of history files: every batch writes the open set again, so it should be small.
CODEC = "zstd"

CONTROL_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("max_update_dt", TimestampNTZType(), True),
    StructField("open_path", StringType(), True),
    StructField("closed_paths", ArrayType(StringType(), False), True),
    StructField("applied_batches", ArrayType(StringType(), False), True),
    StructField("open_buckets", ArrayType(StringType(), True), True),  # by bucket number; null: no rows
])


def _jpath(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jpath(spark, path)
    return bool(fs.exists(p))


def count_files(spark: SparkSession, pattern: str) -> int:
    """Number of the files whose path matches ``pattern``, part files of matching folders included."""
    p, fs = _jpath(spark, pattern)
    return sum(fs.getContentSummary(found.getPath()).getFileCount() for found in fs.globStatus(p) or [])


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    p, fs = _jpath(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with one line of text; False, changing nothing, if there is one already.

    The text is written beside it first and then given the name, so a writer that dies leaves no
    half-made file there, only one that nobody reads."""
    p, fs = _jpath(spark, path)
    draft, _ = _jpath(spark, f"{p.getParent()}/_draft-{uuid.uuid4().hex}")
    fs.mkdirs(p.getParent())
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getUri().getScheme() == "file":  # renaming a local file would overwrite; a second link doesn't
            try:
                os.link(draft.toUri().getPath(), p.toUri().getPath())
            except FileExistsError:
                return False
            return True
        return not fs.exists(p) and bool(fs.rename(draft, p))
    finally:
        fs.delete(draft, False)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a
    local-mode session without one gets a fresh private folder; a cluster session
    without a shared folder is refused, since executor-local paths would be lost.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    ctx = spark.sparkContext.getCheckpointDir()
    if ctx:
        return ctx
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def work_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one job run, under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the folders ``v=<n>`` under ``path`` whose write completed."""
    return sorted(int(name[2:]) for name in list_dirs(spark, path)
                  if name.startswith("v=") and exists(spark, f"{path}/{name}/_SUCCESS"))


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Replace the snapshot at ``path`` with ``rows`` and return it as written.

    Each snapshot is a new version under ``path``; :func:`read_snapshot` takes the newest
    complete one, so jobs that still read the one before are not disturbed."""
    tried = [int(name[2:]) for name in list_dirs(rows.sparkSession, path) if name.startswith("v=")]
    new = f"{path}/v={max(tried, default=-1) + 1}"
    rows.write.parquet(new)
    return rows.sparkSession.read.parquet(new)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot that was last written to ``path``."""
    return spark.read.parquet(f"{path}/v={_complete_versions(spark, path)[-1]}")


@dataclass
class Pending:
    """A history written to a fresh folder but not yet committed."""

    table: str
    open_path: str
    closed_path: str | None
    watermark: object
    batch_id: str
    keeps: int | None = None  # closed segments of the committed state that stay (all)
    open_buckets: list[str | None] | None = None  # the open set's folders by bucket, if it is dealt


def _open_paths(row) -> list[str]:
    """Folders with the open set that a control row names."""
    return [path for path in row["open_buckets"] or [row["open_path"]] if path]


def _bucket_of(keys: tuple[str, ...], buckets: int) -> Column:
    return F.pmod(F.hash(*keys), F.lit(buckets))


@contextmanager
def _unsorted(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let each task write to so many folders at once, instead of sorting its rows by folder in memory."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, folders)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class HistoryStore:
    """Versioned control table plus history folders under one root folder."""

    def __init__(self, spark: SparkSession, root: str, bucket_bytes: int = 4 << 30) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_bytes = bucket_bytes
        self._made: set[str] = set()  # folders that this object wrote; no others are ever removed

    # Control versions -------------------------------------------------------------------
    @property
    def control_root(self) -> str:
        return f"{self.root}/_control"

    def version(self) -> int:
        """The newest committed version, -1 before the first.  A file without content is being written."""
        p, fs = _jpath(self.spark, self.control_root)
        files = fs.listStatus(p) if fs.exists(p) else []
        return max((int(f.getPath().getName()[2:]) for f in files
                    if f.isFile() and f.getLen() and f.getPath().getName().startswith("v=")), default=-1)

    def control(self) -> DataFrame:
        """The committed control table (empty before the first commit)."""
        v = self.version()
        if v < 0:
            return self.spark.createDataFrame([], CONTROL_SCHEMA)
        return self.spark.read.schema(CONTROL_SCHEMA).parquet(self._rows_of(v))

    def _rows_of(self, version: int) -> str:
        """The folder with the control rows of a version."""
        p, fs = _jpath(self.spark, f"{self.control_root}/v={version}")
        file = fs.open(p)
        try:
            return f"{self.control_root}/{file.readLine()}"
        finally:
            file.close()

    def initialise(self, control: DataFrame) -> None:
        """First commit: seed the store from an existing control table (name, watermark)."""
        if self.version() >= 0:
            return
        seeded = control.select(
            "table_name", "max_update_dt", F.lit(None).cast("string").alias("open_path"),
            F.lit(None).cast(ArrayType(StringType(), False)).alias("closed_paths"),
            F.lit(None).cast(ArrayType(StringType(), False)).alias("applied_batches"),
            F.lit(None).cast(ArrayType(StringType())).alias("open_buckets"))
        self._publish(seeded, 0)  # another writer may have seeded it meanwhile

    def _publish(self, rows: DataFrame, version: int) -> bool:
        """Write control rows and make them ``version``, unless another writer has made it."""
        name = f"rows-{uuid.uuid4().hex}"
        self._made.add(f"{self.control_root}/{name}")
        rows.coalesce(1).write.parquet(f"{self.control_root}/{name}")  # one row per target
        made = create_new(self.spark, f"{self.control_root}/v={version}", name)
        if made:
            self._made.add(f"{self.control_root}/v={version}")
        return made

    def row(self, table: str):
        """The committed control row of ``table`` (or None): at most one row to the driver."""
        rows = self.control().where(F.col("table_name") == table).collect()
        return rows[0] if rows else None

    def history(self, table: str, initial: DataFrame | None = None) -> DataFrame | None:
        """Current history of ``table`` (its open set and closed segments), else ``initial``."""
        r = self.row(table)
        if r is not None and r["open_path"]:
            return self._read(r["open_path"], _open_paths(r) + list(r["closed_paths"] or []))
        return initial

    def _read(self, open_path: str, paths: list[str]) -> DataFrame:
        """Rows of ``paths`` in the columns of the open set: those added later are null in older segments."""
        return self.spark.read.schema(self.spark.read.parquet(open_path).schema).parquet(*paths)

    def committed(self, table: str) -> bool:
        r = self.row(table)
        return bool(r is not None and r["open_path"])

    def applied(self, table: str, batch_id: str) -> bool:
        r = self.row(table)
        return bool(r is not None and r["applied_batches"] and batch_id in r["applied_batches"])

    # Writing ----------------------------------------------------------------------------
    def write_history(self, table: str, kept_closed: DataFrame | None, touched: DataFrame,
                      is_open, watermark, batch_id: str, whole: bool = False) -> Pending:
        """Step 1: write what the batch touched to fresh folders; nothing refers to them yet.

        ``kept_closed`` is given only when the table has no committed state yet (the
        first batch takes its closed rows from the input history); later batches leave
        the committed closed segments as they are.  ``whole``: ``touched`` is the whole history
        and takes the place of every committed segment.
        """
        base = f"{self.root}/{table}/{uuid.uuid4().hex}"
        self._made.add(base)
        rows = touched if kept_closed is None else kept_closed.unionByName(touched)
        # One write of the batch result, split into the open set and the closed segment
        # by a partition column, so the batch plan runs once.
        with _unsorted(self.spark, 2):
            rows.withColumn("_open", F.coalesce(is_open, F.lit(False))).write.mode("errorifexists").partitionBy("_open").parquet(base, compression=CODEC)
        open_path, closed_path = f"{base}/_open=true", f"{base}/_open=false"
        if not exists(self.spark, open_path):
            self.spark.createDataFrame([], touched.schema).write.parquet(open_path)
        if not exists(self.spark, closed_path):
            if self.committed(table) and not whole:
                closed_path = None
            else:  # the first segment always stands for the history before any batch
                self.spark.createDataFrame([], touched.schema).write.parquet(closed_path)
        return Pending(table, open_path, closed_path, watermark, batch_id, 0 if whole else None)

    def dealt(self, table: str) -> bool:
        """Whether the committed open set of ``table`` lies in buckets by key."""
        r = self.row(table)
        return bool(r is not None and r["open_buckets"])

    def _deal(self, rows: DataFrame, table: str, keys: tuple[str, ...], buckets: int) -> dict[int, str]:
        """Write open versions by bucket; the folder of each bucket that has rows."""
        base = f"{self.root}/{table}/{uuid.uuid4().hex}"
        self._made.add(base)
        # Rebalancing brings a bucket's rows into few files and splits a bucket that a hot key fills.
        (rows.withColumn("_bucket", _bucket_of(keys, buckets)).hint("rebalance", F.col("_bucket"))
         .write.partitionBy("_bucket").parquet(base, compression=CODEC))
        return {int(name.removeprefix("_bucket=")): f"{base}/{name}"
                for name in list_dirs(self.spark, base) if name.startswith("_bucket=")}

    def write_changes(self, table: str, keys: tuple[str, ...], changed: DataFrame, is_open, watermark,
                      batch_id: str) -> Pending:
        """Step 1 on an open set in buckets: write the versions of the keys that a batch changes.

        ``changed`` holds, for each such key, its new open version and the versions that the batch closed.
        Only the buckets of these keys are written anew; all other open versions stay where they are."""
        pending, row = self.write_history(table, None, changed, is_open, watermark, batch_id), self.row(table)
        new, buckets = self.spark.read.parquet(pending.open_path), list(row["open_buckets"])
        hit = [r[0] for r in new.select(_bucket_of(keys, len(buckets))).distinct().collect()]  # numbers of buckets
        if hit:
            rows = new
            if stored := [buckets[b] for b in hit if buckets[b]]:
                rows = self._read(row["open_path"], stored).join(new.select(*keys), list(keys), "left_anti").unionByName(new)
            for b, path in self._deal(rows, table, keys, len(buckets)).items():
                buckets[b] = path
        return replace(pending, open_path=next(filter(None, buckets)), open_buckets=buckets)

    def commit(self, pending: Pending, expected_version: int) -> int:
        """Step 2: publish the history and its watermark in one new control version."""
        moved = f"{pending.table}: another writer committed after version {expected_version}"
        if self.version() != expected_version:
            raise RuntimeError(moved)
        old = self.control()
        prev = self.row(pending.table)
        batches = list(prev["applied_batches"] or []) if prev is not None else []
        closed = list(prev["closed_paths"] or [])[:pending.keeps] if prev is not None else []
        if pending.closed_path:
            closed.append(pending.closed_path)
        new_row = self.spark.createDataFrame(
            [(pending.table, pending.watermark, pending.open_path, closed, batches + [pending.batch_id],
              pending.open_buckets)], CONTROL_SCHEMA)
        rows = old.where(F.col("table_name") != pending.table).unionByName(new_row)
        if not self._publish(rows, expected_version + 1):
            raise RuntimeError(moved)
        return expected_version + 1

    # Maintenance -------------------------------------------------------------------------
    def _folders(self, table: str) -> set[str]:
        """History folders of ``table``, committed or not."""
        named = list_dirs(self.spark, f"{self.root}/{table}")
        return {f"{self.root}/{table}/{n}" for n in named if len(n) == 32 and not set(n) - set("0123456789abcdef")}

    def merge_closed(self, table: str, full_bytes: int = 16 << 30, file_bytes: int = 256 << 20) -> bool:
        """Merge the closed segments that batches left into one, in files of about ``file_bytes``.

        Segments of ``full_bytes`` or more stay as they are, so however often this runs, a row is
        rewritten only until its segment is full, and the number of segments follows the data, not
        the commits.  The first segment, the history before any batch, stays apart: streams replace
        the others.  The merged segment is committed like a batch: readers see the old segments or
        the new one, each complete, and a stop midway leaves the old ones.  The control row stays but
        for its paths.  False, changing nothing, if there is nothing to merge."""
        version, row = self.version(), self.row(table)
        closed = list(row["closed_paths"] or []) if row is not None else []
        sizes = {path: self._size(path) for path in closed[1:]}
        small = [path for path, size in sizes.items() if size < full_bytes]
        if len(small) < 2:
            return False
        base = f"{self.root}/{table}/{uuid.uuid4().hex}"
        self._made.add(base)
        self._read(row["open_path"], small).repartition(sum(map(sizes.get, small)) // file_bytes + 1).write.parquet(f"{base}/closed", compression=CODEC)
        paths = [path for path in closed if path not in small] + [f"{base}/closed"]
        if not self._move(row, version, closed_paths=paths):
            raise RuntimeError(f"{table}: another writer committed after version {version}")
        return True

    def deal_open(self, table: str, keys: tuple[str, ...]) -> bool:
        """Deal the open set into buckets of about ``bucket_bytes`` by key, if it is larger than that and
        not in buckets yet, or if its buckets have grown to twice that size.

        Batches call it after their commit.  It changes no row and is committed like a batch.  False,
        changing nothing, if there is nothing to do or another writer commits meanwhile."""
        version, row = self.version(), self.row(table)
        size = sum(map(self._size, _open_paths(row)))
        if size <= self.bucket_bytes * (2 * len(row["open_buckets"]) if row["open_buckets"] else 1):
            return False
        count = -(-size // self.bucket_bytes)
        folders = self._deal(self._read(row["open_path"], _open_paths(row)), table, keys, count)
        return self._move(row, version, open_path=next(iter(folders.values())), open_buckets=[folders.get(b) for b in range(count)])

    def _move(self, row, version: int, **paths) -> bool:
        """Commit other folders for the rows of a table, after ``version``."""
        new = self.spark.createDataFrame([tuple({**row.asDict(), **paths}[c] for c in CONTROL_SCHEMA.names)], CONTROL_SCHEMA)
        return self._publish(self.control().where(F.col("table_name") != row["table_name"]).unionByName(new), version + 1)

    def _size(self, path: str) -> int:
        p, fs = _jpath(self.spark, path)
        return fs.getContentSummary(p).getLength()

    def unreferenced(self, table: str) -> list[str]:
        """History folders of ``table`` that the committed version doesn't read: of replaced versions
        and of batches that stopped.  Of a folder that is read in part, the parts that aren't."""
        row = self.row(table)
        read = {*_open_paths(row), *(row["closed_paths"] or [])} if row is not None and row["open_path"] else set()
        in_use = {path.rsplit("/", 1)[0] for path in read}
        folders = self._folders(table)
        parts = {f"{f}/{name}" for f in folders & in_use for name in list_dirs(self.spark, f)}
        return sorted((folders - in_use) | (parts - read))

    def change_logs(self, table: str) -> list[str]:
        """Folders with changes that streams captured for ``table``."""
        return [f"{self.root}/{table}/{n}" for n in list_dirs(self.spark, f"{self.root}/{table}") if n == "changes"]

    def remove_unreferenced(self, table: str) -> list[str]:
        """Remove what this object wrote and the committed version doesn't read: history folders of
        ``table`` and earlier control versions.  Returns the unreferenced folders that others wrote,
        for whoever looks after the storage.

        Run it while no other job reads or writes the store: readers of an earlier version would lose
        their files."""
        now = f"{self.control_root}/v={self.version()}"
        rows = {f"{self.control_root}/{name}" for name in list_dirs(self.spark, self.control_root)} - {self._rows_of(self.version())}
        old = {f for f in self._made if f.startswith(f"{self.control_root}/v=")} - {now}
        for path in rows | old | set(self.unreferenced(table)):
            if path in self._made or path.rsplit("/", 1)[0] in self._made:
                p, fs = _jpath(self.spark, path)
                fs.delete(p, True)
                self._made.discard(path)
        return self.unreferenced(table)

    def watermarks(self) -> DataFrame:
        """The committed control table in the input form (table_name, max_update_dt)."""
        return self.control().select("table_name", "max_update_dt")
