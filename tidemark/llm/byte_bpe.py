"""Byte-level BPE encoding and decoding from a rank file.

A text is split by the tokenizer's pattern and each piece is merged on its own: always the
leftmost pair of lowest rank.  A segment tree over the byte positions of the piece holds
that minimum, so a merge costs a few updates of logarithmic depth and a piece of a million
letters stays affordable.  Short pieces, nearly all, are merged many at a time.  Pieces repeat, so
a worker remembers what it has merged, up to a fixed number of entries.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries a worker remembers before it forgets those it doesn't need just then.
REMEMBERED = 250_000
#: With fewer new pieces than this, merging them one by one is faster than together.
FEW = 64
_NONE = 1 << 60
#: A space within a longer run of white space: there the text can't be cut before the space.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and number."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece.  Every single byte must have a rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    rank_of = ranks.get
    low = [_NONE] * leaves + [rank_of(piece[i:i + 2], _NONE) for i in range(n - 1)] + [_NONE] * (leaves - n + 1)
    width = leaves
    while width > 1:
        low[width // 2:width] = map(min, low[width:2 * width:2], low[width + 1:2 * width:2])
        width //= 2
    end = list(range(1, n + 1))  # a live part starts at i and ends at end[i]
    before = list(range(-1, n))  # where the part ahead of i starts

    def put(i: int, rank: int) -> None:
        k = leaves + i
        low[k] = rank
        while k > 1:
            k >>= 1
            a, b = low[2 * k], low[2 * k + 1]
            least = a if a <= b else b
            if low[k] == least:
                return
            low[k] = least

    def pair(i: int) -> int:
        j = end[i]
        return rank_of(piece[i:end[j]], _NONE) if j < n else _NONE

    while (least := low[1]) < _NONE:
        k = 1
        while k < leaves:
            k *= 2
            k += low[k] != least
        i = k - leaves
        gone = end[i]
        end[i] = end[gone]
        before[end[i]] = i
        put(gone, _NONE)
        put(i, pair(i))
        if i:
            put(before[i], pair(before[i]))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:end[i]]])
        i = end[i]
    return out


class PairRanks:
    """Ranks of token pairs, for whole arrays of pairs at once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.factor = max(ranks.values()) + 2
        found = {ranks[t[:k]] * self.factor + ranks[t[k:]]: rank for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.keys = np.array([*sorted(found), 1 << 62])
        self.ranks = np.array([*(found[k] for k in sorted(found)), _NONE])
        self.single = np.array([ranks[bytes([b])] for b in range(256)])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.factor + right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)


def merge_pieces(pieces: list[bytes], pair: PairRanks, leaves: int) -> list[bytes]:
    """Serialized ids (32 bits each) of pieces of 2 to ``leaves`` bytes (a power of 2).

    Every piece has its own segment tree, a row of one array; each step merges one pair in
    every piece that still has one.
    """
    n = np.array([len(p) for p in pieces])
    codes = np.frombuffer(b"".join(p.ljust(leaves, b"\0") for p in pieces), np.uint8).reshape(-1, leaves)
    place = np.arange(leaves)
    token = np.full((len(pieces), leaves + 1), -1)
    token[:, :leaves] = np.where(place < n[:, None], pair.single[codes], -1)
    after = np.minimum(np.arange(1, leaves + 2), leaves) + np.zeros((len(pieces), 1), np.int64)
    before = np.arange(-1, leaves) + np.zeros((len(pieces), 1), np.int64)
    low = np.full((len(pieces), 2 * leaves), _NONE)
    low[:, leaves:] = pair(token[:, :-1], token[:, 1:])
    width = leaves
    while width > 1:
        low[:, width // 2:width] = np.minimum(low[:, width:2 * width:2], low[:, width + 1:2 * width:2])
        width //= 2
    while len(row := np.flatnonzero(low[:, 1] < _NONE)):
        merged, k = low[row, 1], np.ones(len(row), np.int64)
        while k[0] < leaves:
            k *= 2
            k += low[row, k] != merged
        i = k - leaves
        gone = after[row, i]
        then = after[row, gone]
        token[row, i], token[row, gone], after[row, i], before[row, then] = merged, -1, then, i
        ahead = np.where(before[row, i] < 0, i, before[row, i])
        low[row, leaves + gone] = _NONE
        low[row, leaves + ahead] = pair(token[row, ahead], merged)
        low[row, leaves + i] = pair(merged, token[row, then])
        for changed in (gone, i, ahead):
            k = leaves + changed
            while k[0] > 1:
                k = k >> 1
                low[row, k] = np.minimum(low[row, 2 * k], low[row, 2 * k + 1])
    live = token >= 0
    ids = token[live].astype(np.int32).tobytes()
    ends = (4 * np.cumsum(live.sum(axis=1))).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


def cut_at_spaces(text: str) -> list[str] | None:
    """Parts between single spaces, or None where a part and its leading space could not be
    encoded apart from the rest (white space that surrounds a space)."""
    return None if _INNER_SPACE.search(text) else text.split(" ")


def _still_used(memory: dict[str, bytes], seen: set[str]) -> dict[str, bytes]:
    """What is remembered of ``seen``: mostly the frequent parts."""
    return {part: memory[part] for part in seen if part in memory}


class PartEncoder:
    """Encodes texts part by part and remembers the parts; subclasses encode whole texts.

    ``n_bytes`` holds the length in bytes of each token."""

    n_bytes: np.ndarray

    def __init__(self, most: int = REMEMBERED) -> None:
        self.most, self.spaced = most, {}

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Serialized ids of each text, each encoded on its own."""
        raise NotImplementedError

    def _learn_parts(self, parts: list[str]) -> None:
        """Encode parts, with a space before each, as one text; the tokens' lengths tell where a part ends."""
        for at in range(0, len(parts), 4096):
            some = parts[at:at + 4096]
            text = " " + " ".join(some)
            if _INNER_SPACE.search(text):
                self.spaced.update(zip(some, self.encode_whole([" " + part for part in some])))
                continue
            raw, = self.encode_whole([text])
            starts = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 32)
            ends = np.cumsum(self.n_bytes[np.frombuffer(raw, np.int32)])
            cuts = (4 * np.searchsorted(ends, starts, side="right")).tolist()
            self.spaced.update(zip(some, (raw[a:b] for a, b in zip(cuts, [*cuts[1:], len(raw)]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Serialized ids of each text; an empty text has none."""
        cut = [cut_at_spaces(t) for t in texts]
        seen = set(chain.from_iterable(c[1:] for c in cut if c))
        if len(self.spaced) + len(seen) > self.most:
            self.spaced = _still_used(self.spaced, seen)
        self._learn_parts([part for part in seen if part not in self.spaced])
        heads = self.encode_whole([t if c is None else c[0] for t, c in zip(texts, cut)])
        return [b"".join(chain((head,), map(self.spaced.__getitem__, c[1:]))) if c else head
                for head, c in zip(heads, cut)]


class BytePairs(PartEncoder):
    """Encoder and decoder of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        super().__init__()
        self.split, self.matches = regex.compile(pattern).findall, regex.compile(pattern).finditer
        self.ranks, self.pair = ranks, PairRanks(ranks)
        self.tokens = {i: token for token, i in ranks.items()}
        self.n_bytes = np.zeros(max(self.tokens) + 1, np.int64)
        self.n_bytes[list(self.tokens)] = [len(token) for token in self.tokens.values()]
        self.pieces: dict[str, bytes] = {}

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        split = [self.split(t) for t in texts]
        self.learn(chain.from_iterable(split))
        return [b"".join(map(self.pieces.__getitem__, s)) for s in split]

    def learn(self, pieces: Iterable[str]) -> None:
        """See to it that ``self.pieces`` has the serialized ids of all ``pieces``."""
        seen = set(pieces)
        if len(self.pieces) + len(seen) > self.most:
            self.pieces = _still_used(self.pieces, seen)
        by_width: dict[int, list[str]] = {}
        for piece in [p for p in seen if p not in self.pieces]:
            raw = piece.encode()
            if raw in self.ranks:
                self.pieces[piece] = self.ranks[raw].to_bytes(4, "little")
            elif len(raw) > 64:
                self.pieces[piece] = np.array(merge_piece(raw, self.ranks), np.int32).tobytes()
            else:
                by_width.setdefault(max(8, 1 << (len(raw) - 1).bit_length()), []).append(piece)
        for leaves, some in by_width.items():
            if len(some) < FEW:
                self.pieces.update((p, np.array(merge_piece(p.encode(), self.ranks), np.int32).tobytes()) for p in some)
                continue
            for at in range(0, len(some), 8192):
                self.pieces.update(zip(some[at:at + 8192], merge_pieces(
                    [p.encode() for p in some[at:at + 8192]], self.pair, leaves)))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for.  An unknown id is a KeyError."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_LOADED: dict[str, BytePairs] = {}


def _codec(spark_file: str) -> BytePairs:
    if spark_file not in _LOADED:
        _LOADED[spark_file] = BytePairs(read_ranks(spark_file))
    return _LOADED[spark_file]


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def encode_documents(docs: DataFrame, rank_file: str, decoded: bool = False) -> DataFrame:
    """(doc_id, ids array<int>) of every whole text, with ``decoded`` also the bytes that the
    ids decode to.

    One row per input row, repeated rows and null ids included; a null text counts as empty
    and has no ids.  ``rank_file`` must be readable on every worker.  Other columns of
    ``docs`` are not read.  No shuffle; a worker holds a few hundred texts at a time.
    """
    schema = "doc_id long, ids array<int>" + (", decoded binary" if decoded else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        for batch in (s for b in batches for s in _slices(b)):
            ids = [np.frombuffer(x, np.int32) for x in codec.encode([t or "" for t in batch.column(1).to_pylist()])]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            columns = [batch.column(0).cast(pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(ids))]
            if decoded:
                columns.append(pa.array([codec.decode(x) for x in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"][:len(columns)])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids).  Null ids give a null text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        for batch in (s for b in batches for s in _slices(b)):
            texts = [None if x is None else codec.decode(np.array(x, np.int32)).decode("utf-8", "replace")
                     for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
