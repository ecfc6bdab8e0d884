"""Language-model scores of texts from a probabilistic suffix tree over words.

A state of the tree is a context of one or more words.  Its distribution joins the counts of the words
that follow it with the distribution of its shorter suffix, down to single words.  A state is kept
where it makes the corpus likelier than that suffix does by a given amount, each word being predicted
from all the others.  A word is scored by the longest state that the text before it ends in.

Every phrase counts, however rare.  Texts are dealt into blocks.  A block sends the hashes of its
phrases to tasks that each add up one range of hashes, and gets the totals of its own phrases back.  So
a task holds one block or one range, never the tree, and a frequent phrase is one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.ngram_join import word_hashes
from tidemark.llm.phrase_trie import pair_code
from tidemark.llm.shared import settle, stream_groups

#: How many occurrences the shorter context weighs in a distribution.
PRIOR = 2.0
#: Gains are added up in whole parts of a unit, so that their order makes no difference.
GAIN_PARTS = 16
#: Bytes of text hashed together, in a block, and for each range of hashes; there are at least so many ranges.
TOGETHER, BLOCK_BYTES, RANGE_BYTES, RANGES = 256 << 10, 3 << 20, 6 << 20, 16
#: Hashes have 56 bits, the upper ones of 64; the lowest of them tells words from longer phrases.
HASH, WORD = np.uint64((1 << 64) - (1 << 9)), np.uint64(1 << 8)
#: Stands for the end of a text among the hashes of words.
END = np.uint64(0xA0761D6478BD642F) & HASH | WORD
#: What a row is for, as bits; the last marks a null id.
LEARNED, SCORED, UNNAMED = 1, 2, 4


_ZIP, _UNZIP = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed, their first bytes together, then the second, and so on."""
    return _ZIP.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def _unpacked(packed: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(_UNZIP.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _steps(ascending: np.ndarray) -> bytes:
    return _packed(np.diff(ascending, prepend=np.uint64(0)))


def _keys(steps: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(steps, np.uint64))


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows (doc_id, text, kind) as blocks of word hashes, each text with an end."""
    def hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words, upto = word_hashes(texts)
        return np.insert(words & HASH | WORD, upto, END), np.diff(upto, prepend=0) + 1

    def block(ids: list[int], kinds: list[int], parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        vocabulary, tokens = np.unique(np.concatenate([words for words, _ in parts]), return_inverse=True)
        lengths = np.concatenate([n for _, n in parts])
        ends, learned = np.cumsum(lengths), lengths[np.array(kinds) & LEARNED > 0].sum()
        return pa.RecordBatch.from_pydict({
            "n_learned": [int(learned)], "ids": [_packed(np.array(ids, np.int64))], "kinds": [bytes(kinds)], "ends": [_packed(ends)],
            "vocabulary": [_steps(vocabulary)], "tokens": [_packed(tokens.astype(np.uint32))]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, kinds, parts, size, texts, waiting = [], [], [], 0, [], 0
        for batch in batches:
            for doc_id, text, kind in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                ids.append(doc_id)
                kinds.append(kind)
                texts.append(text.as_py())
                waiting += len(texts[-1])
                if waiting > TOGETHER:
                    parts.append(hashed(texts))
                    size, texts, waiting = size + waiting, [], 0
                    if size > BLOCK_BYTES:
                        yield block(ids, kinds, parts)
                        ids, kinds, parts, size = [], [], [], 0
        if ids:
            yield block(ids, kinds, parts + ([hashed(texts)] if texts else []))

    return settle(rows.mapInArrow(run, "n_learned long, ids binary, kinds binary, ends binary, vocabulary binary, tokens binary")
                  .withColumn("block", F.monotonically_increasing_id()), "text-blocks")


class Phrases:
    """The phrases of up to ``longest`` words in a block, numbered by hash."""

    def __init__(self, block: pd.Series, longest: int) -> None:
        self.ends, self.kinds = _unpacked(block["ends"]), np.frombuffer(block["kinds"], np.uint8)
        lengths = np.diff(self.ends, prepend=0)
        words = _keys(block["vocabulary"])[_unpacked(block["tokens"], np.uint32)]
        place = np.arange(len(words)) - np.repeat(self.ends - lengths, lengths)
        self.learned = np.repeat(self.kinds & LEARNED > 0, lengths)
        code, codes, at = words, [words], [np.arange(len(words))]
        for length in range(2, longest + 1):
            code = np.append(code[:1], pair_code(code[:-1], words[1:]))
            at.append(np.flatnonzero(place >= length - 1))
            codes.append(code[at[-1]] & HASH)
        self.keys, number = np.unique(np.concatenate(codes), return_inverse=True)
        # By length: the phrase that ends at each token, -1 where its text hasn't so many words before it.
        self.ending = np.full((longest, len(words)), -1)
        for row, places, numbers in zip(self.ending, at, np.split(number, np.cumsum([len(a) for a in at])[:-1])):
            row[places] = numbers
        # The context of each token by its number of words; the first row stays empty.
        self.context = np.full((longest, len(words)), -1)
        self.context[1:, 1:] = np.where(self.ending[1:, 1:] >= 0, self.ending[:-1, :-1], -1)

    def sums(self, phrases: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """Values of the learned tokens (default: 1) added up by phrase."""
        some = self.learned & (phrases >= 0)
        return np.bincount(phrases[some], None if values is None else values[some], len(self.keys))

    def counts(self) -> np.ndarray:
        return sum(map(self.sums, self.ending))

    def log_p(self, counts: np.ndarray, total: float, apart: bool) -> list[np.ndarray]:
        """Logarithms of the probability of each token after contexts of 0, 1, ... words, from the
        ``counts`` of all phrases.  ``apart``: learned tokens are predicted from all others."""
        own = self.learned * float(apart)
        p = [(counts[self.ending[0]] - own + 0.5) / (total - own)]
        for ending, context in zip(self.ending[1:], self.context[1:]):
            mixed = (counts[ending] - own + PRIOR * p[-1]) / (counts[context] - own + PRIOR)
            p.append(np.where(context >= 0, mixed, p[-1]))
        return [np.log(x) for x in p]


_ASKED = "block long, part int, keys binary, sums binary"


def _asked(block: int, keys: np.ndarray, sums: np.ndarray, parts: int) -> pd.DataFrame:
    """Ascending keys of a block with what it adds to each, by range of hashes."""
    cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
    some = [(part, slice(a, b)) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return pd.DataFrame({"block": block, "part": [part for part, _ in some], "keys": [_steps(keys[s]) for _, s in some],
                         "sums": [_packed(sums[s]) for _, s in some]})


def _added(asked: pd.DataFrame) -> tuple[list[np.ndarray], list[np.ndarray], int]:
    """For each block that asked: its keys and their sums over all blocks; and the number of words with a sum."""
    keys = [_keys(k) for k in asked["keys"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(at, np.concatenate([_unpacked(s) for s in asked["sums"]])).astype(np.int64)
    return keys, np.split(sums[at], np.cumsum([len(k) for k in keys])[:-1]), int(((distinct & WORD > 0) & (sums > 0)).sum())


def score_texts(docs: DataFrame, learn_from: DataFrame | Column, depth: int = 2, least_gain: float = 10.0, each: bool = False) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``, by a tree
    learned from the texts of ``learn_from``, or from the rows of ``docs`` for which that is true.

    Tokens are the words of a text, A-Z in lower case, and one end.  n_known of them occur in the
    texts learned from, which have train_tokens in all.  base_score is log10 of the probability of
    the tokens by their own frequency, half a count added to each and to one unseen word; score is
    that by the tree, with contexts of up to ``depth`` words that gain at least ``least_gain`` (natural
    logarithm).  With ``each``, a column of that name has the score of every token.  A null text is
    empty: an end alone.  Repeated rows and null ids each give their row; other columns are not read.
    With nothing to learn from, every word is unseen and both scores are 0.

    Words and phrases are known by their hashes.
    """
    def rows(some: DataFrame, kind: Column) -> DataFrame:
        named = F.when(F.col("doc_id").isNull(), UNNAMED).otherwise(0)
        return some.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                           (kind + named).cast("int").alias("kind"))

    if isinstance(learn_from, Column):
        texts = rows(docs, F.when(learn_from, LEARNED + SCORED).otherwise(SCORED))
    else:
        texts = rows(docs, F.lit(SCORED)).unionByName(rows(learn_from.withColumn("doc_id", F.lit(0)), F.lit(LEARNED)))
    blocks, enough = _blocks(texts), least_gain * GAIN_PARTS
    parts = max((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES, RANGES)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                phrases = Phrases(block, depth + 1)
                yield _asked(block["block"], phrases.keys, phrases.counts(), parts)

    def give_counts(asked: pd.DataFrame) -> pd.DataFrame:
        _, sums, n_words = _added(asked)
        return pd.DataFrame({"block": asked["block"].to_numpy(), "part": asked["part"].to_numpy(), "found": [_packed(s) for s in sums],
                             "n_words": [n_words] + [0] * (len(sums) - 1)})

    counts = settle(stream_groups(blocks.mapInPandas(count, _ASKED), ["part"], ["block"], give_counts,
                                  "block long, part int, found binary, n_words long"), "phrase-counts")
    n_tokens = blocks.agg(F.sum("n_learned")).first()[0] or 0
    total = n_tokens + 0.5 * ((counts.agg(F.sum("n_words")).first()[0] or 0) + 1)

    def counted(found: pd.DataFrame) -> np.ndarray:
        return np.concatenate([_unpacked(f) for f in found.sort_values("part")["found"]])

    def gains(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        phrases, times = Phrases(block.iloc[0], depth + 1), counted(found)
        log_p = phrases.log_p(times, total, apart=True)
        gain, used, once = np.zeros(len(times), np.int64), np.zeros(len(times), bool), np.zeros(len(times))
        for context, ending, shorter, longer in zip(phrases.context[1:], phrases.ending[1:], log_p, log_p[1:]):
            gain += np.rint(phrases.sums(context, longer - shorter) * GAIN_PARTS).astype(np.int64)
            once += phrases.sums(context, times[ending] == 1)
            used[context[context >= 0]] = True
        # What occurs in this block alone has its whole gain here.  A context that occurs once, or twice
        # with different words after it, predicts none of them from the others and gains nothing.
        idle = (times < 2) | (times == 2) & (once > 0)
        some = used & ((times > phrases.counts()) & ~(idle & (enough > 0)) | (gain >= enough))
        return _asked(block["block"].iloc[0], phrases.keys[some], gain[some], parts)

    def give_states(asked: pd.DataFrame) -> pd.DataFrame:
        keys, sums, _ = _added(asked)
        return pd.DataFrame({"block": asked["block"].to_numpy(), "part": asked["part"].to_numpy(),
                             "states": [_steps(k[s >= enough]) for k, s in zip(keys, sums)]})

    by_block = blocks.groupBy("block")
    states = settle(stream_groups(by_block.cogroup(counts.groupBy("block")).applyInPandas(gains, _ASKED), ["part"], ["block"], give_states,
                                  "block long, part int, states binary"), "tree-states")

    def score(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        phrases, times = Phrases(block.iloc[0], depth + 1), counted(found[found["found"].notna()])
        kept = np.isin(phrases.keys, np.concatenate([np.empty(0, np.uint64), *map(_keys, found["states"].dropna())]))
        base, *longer = (x / np.log(10) for x in phrases.log_p(times, total, apart=False))
        best = base
        for context, log_p in zip(phrases.context[1:], longer):
            best = np.where((context >= 0) & kept[context], log_p, best)
        starts = np.append(0, phrases.ends[:-1])
        known = (times[phrases.ending[0]] > 0).astype(np.int64)
        out = pd.DataFrame({
            "doc_id": pd.arrays.IntegerArray(_unpacked(block["ids"].iloc[0]), phrases.kinds & UNNAMED > 0),
            "n_tokens": phrases.ends - starts, "n_known": np.add.reduceat(known, starts),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(best, starts)})
        if each:
            out["each"] = np.split(best, phrases.ends[:-1])
        return out[phrases.kinds & SCORED > 0]

    found = counts.select("block", "part", "found", F.lit(None).cast("binary").alias("states")).unionByName(
        states.select("block", "part", F.lit(None).cast("binary").alias("found"), "states"))
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double" + (", each array<double>" if each else "")
    scored = by_block.cogroup(found.groupBy("block")).applyInPandas(score, schema)
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score",
                         *(["each"] if each else []))
