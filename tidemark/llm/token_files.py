"""Token ids on disk: one compressed frame per document, a shared dictionary, an index.

Short documents compress badly on their own, so a zstandard dictionary is trained on
serialized id arrays and every document is compressed with it, apart from the others.  A
shard keeps up to ``SHARD_BYTES`` of frames with the ids, lengths and end offsets of its
documents, so one document is read by slicing, without touching its neighbours.

A token table is a folder with three Parquet tables, which Spark reads and writes in any store:

* ``dictionary``: hash (SHA-256 of the bytes) and bytes of the dictionary;
* ``shards``: first_doc, last_doc and part, which name the shard; dictionary_hash; doc_ids, n_tokens,
  frame_ends (arrays in document order) and frames;
* ``starts``: for each shard (first_doc, part) the number of ids before it.

Documents are in ascending doc_id order.  Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.byte_bpe import PartEncoder
from tidemark.llm.shared import settle

SHARD_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
#: Documents, and characters of the longest, that the dictionary is trained on.
SAMPLE_DOCS, SAMPLE_CHARS = 1000, 20_000
END_ID = 0


class FileTokenizer(PartEncoder):
    """A tokenizer file of the ``tokenizers`` library; repeated parts of texts are remembered."""

    def __init__(self, path: str) -> None:
        super().__init__(most=300_000)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # byte-level tokens are written with a character per byte
            self.n_bytes[i] = len(token)

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]


_LOADED: dict[str, FileTokenizer] = {}


def _tokenizer(path: str) -> FileTokenizer:
    if path not in _LOADED:
        _LOADED[path] = FileTokenizer(path)
    return _LOADED[path]


def train_dictionary(docs: DataFrame, tokenizer_file: str) -> bytes:
    """A dictionary from the serialized ids of about ``SAMPLE_DOCS`` documents of at most
    ``SAMPLE_CHARS`` characters, chosen by a hash of their id.  Empty if there are too few."""
    usable = docs.where(F.length("text").between(1, SAMPLE_CHARS))
    share = min(1.0, SAMPLE_DOCS / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = sorted(chosen.select("text").collect())
    samples = _tokenizer(tokenizer_file).encode([r["text"] for r in sample])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _frames(docs: DataFrame, tokenizer_file: str, dictionary: bytes) -> DataFrame:
    end = np.array([END_ID], np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [x + end for x in tokenizer.encode([t or "" for t in part.column(1).to_pylist()])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array([pack(x) for x in ids], pa.binary())], names=["doc_id", "n_tokens", "frame"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, frame binary")


_SHARD = ("first_doc long, last_doc long, part int, total long, doc_ids array<long>, n_tokens array<long>, "
          "frame_ends array<long>, frames binary")


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack sorted frames into shards; a task holds one shard at a time."""
    part, held, size = 0, [], 0

    def close() -> pd.DataFrame:
        ids, counts, frames = zip(*held)
        known = [i for i in ids if i is not None]
        return pd.DataFrame({
            "first_doc": [known[0] if known else None], "last_doc": [known[-1] if known else None], "part": [part],
            "total": [sum(counts)], "doc_ids": [list(ids)], "n_tokens": [list(counts)],
            "frame_ends": [np.cumsum([len(f) for f in frames]).tolist()], "frames": [b"".join(frames)]})

    for batch in batches:
        ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
        for row in zip(ids, batch["n_tokens"].tolist(), batch["frame"].tolist()):
            held.append(row)
            size += len(row[2])
            if size >= SHARD_BYTES:
                yield close()
                part, held, size = part + 1, [], 0
    if held:
        yield close()


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every whole text, end it with id 0, and write a token table to ``path``.

    Every input row becomes a document: a null text counts as empty and has the end id only;
    rows that share an id stand side by side; null ids come first.  An empty table gives a
    token table without shards.  Other columns of ``docs`` are not read.  Frames are made
    before the sort, so what Spark shuffles is compressed ids, never texts.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_file)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, bytes binary").write.parquet(f"{path}/dictionary")
    frames = settle(_frames(docs, tokenizer_file, dictionary), "token-frames")
    (frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "frame").mapInPandas(_shards, _SHARD)
     .withColumn("dictionary_hash", F.lit(name)).write.parquet(f"{path}/shards"))
    # One small row per shard: the running sum that gives each shard its start.
    order = Window.orderBy("first_doc", "part").rowsBetween(Window.unboundedPreceding, -1)
    spark.read.parquet(f"{path}/shards").select(
        "first_doc", "part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("start")).write.parquet(f"{path}/starts")


def read_tokens(spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None) -> DataFrame:
    """(doc_id, start, ids binary) of a token table: ids before the document, and its own ids.

    ``doc_ids`` (first, last) reads only the shards and frames in that range.
    """
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(dictionary["bytes"]).hexdigest() != dictionary["hash"]:
        raise ValueError(f"the dictionary of {path} is damaged")
    data, name = bytes(dictionary["bytes"]), dictionary["hash"]
    shards = spark.read.parquet(f"{path}/shards")
    if doc_ids:
        shards = shards.where((F.col("first_doc") <= doc_ids[1]) & (F.col("last_doc") >= doc_ids[0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data)).decompress
        for batch in batches:
            for row in range(batch.num_rows):
                start, hashed, ids, counts, ends, frames = (batch.column(c)[row] for c in range(6))
                if hashed.as_py() != name:
                    raise ValueError("a shard was written with another dictionary")
                ids, counts, ends, view = ids.as_py(), counts.as_py(), ends.as_py(), frames.as_buffer()
                starts = np.cumsum([start.as_py(), *counts]).tolist()
                wanted = [i for i, d in enumerate(ids) if not doc_ids or d is not None and doc_ids[0] <= d <= doc_ids[1]]
                for at in range(0, len(wanted), 256):
                    some = wanted[at:at + 256]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[i] for i in some], pa.int64()), pa.array([starts[i] for i in some], pa.int64()),
                         pa.array([unpack(view[ends[i - 1] if i else 0:ends[i]]) for i in some], pa.binary())],
                        names=["doc_id", "start", "ids"])

    starts = spark.read.parquet(f"{path}/starts").select(F.col("first_doc").alias("of_doc"), F.col("part").alias("of_part"), "start")
    placed = shards.join(starts, F.col("first_doc").eqNullSafe(F.col("of_doc")) & (F.col("part") == F.col("of_part")))
    return placed.select("start", "dictionary_hash", "doc_ids", "n_tokens", "frame_ends", "frames").mapInArrow(
        run, "doc_id long, start long, ids binary")
