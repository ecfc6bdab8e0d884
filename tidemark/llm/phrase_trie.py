"""Counts of phrases in a corpus, and the collocations among them.

Every task counts the word runs of its documents in a trie: the first words lead to hashed
containers of what follows, and a container that grows too large bursts into a further level.  When
the trie is full, its largest subtrees leave as sorted runs of (phrase, count), which Spark adds up
in partitions of a common prefix.

A phrase is no more frequent than any part of it.  So words are counted first.  Then pairs and
triples of frequent words are counted by their hash alone, which is cheap and tells nearly all the
rare ones apart; tries hold only runs in which every pair and triple passes.  What is frequent
reaches the tasks as bit tables of fixed size: when one fills up, more phrases are counted than need
be, none is lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import ODD_64, settle

#: Entries of a container before it bursts, of a task's trie, and words whose number a task remembers.
BURST, ENTRIES, WORDS = 512, 500_000, 400_000
#: Characters of text whose words are looked up together.
TOGETHER = 1_000_000
#: A table of frequent phrases has 2**TABLE bits, added up in so many ranges; hashes sent together.
TABLE, RANGES, HASHES = 27, 256, 4_000_000
#: Stands between texts and pieces; no UTF-8 text holds this byte.
BREAK = b"\xff"
#: How the end of a text reads in a phrase; no word holds it.
END = "\n"

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MARKS = b".,;:!?\n\x0b\x0c\r"
_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _MARKS, b"abcdefghijklmnopqrstuvwxyz" + BREAK * len(_MARKS))


def words_of(texts: list[str], pieces: bool) -> list[bytes]:
    """The words of all texts, A-Z in lower case, with BREAK after each text and, for ``pieces``, at
    punctuation and line ends."""
    raw = BREAK.join([*(t.encode() for t in texts), b""])
    return raw.translate(_PIECES if pieces else _LOWER).replace(BREAK, b" " + BREAK + b" ").split()


class Node:
    """What follows a phrase: counts of the remaining words in one hashed container, or, once that has
    burst, a node for each next word."""

    __slots__ = ("ends", "rest", "below")

    def __init__(self) -> None:
        self.ends, self.rest, self.below = 0, None, None

    def add(self, rest: tuple[int, ...], n: int) -> int:
        """Count ``rest`` n more times; returns how many entries that added."""
        node = self
        while rest and node.below is not None:
            word, rest = rest[0], rest[1:]
            if word not in node.below:
                node.below[word] = Node()
            node = node.below[word]
        if not rest:
            node.ends += n
            return 0
        if node.rest is None:
            node.rest = {}
        before = len(node.rest)
        node.rest[rest] = node.rest.get(rest, 0) + n
        if before < len(node.rest) <= BURST or before == len(node.rest):
            return len(node.rest) - before
        held, node.rest, node.below = node.rest, None, {}
        for r, m in held.items():
            node.add(r, m)
        return 1

    def phrases(self, path: tuple[int, ...], out: list[tuple[tuple[int, ...], int]]) -> int:
        """Append every phrase of this subtree with its count; returns the count of ``path``."""
        total = self.ends
        for word, node in (self.below or {}).items():
            total += node.phrases((*path, word), out)
        counts: dict[tuple[int, ...], int] = {}
        for rest, n in (self.rest or {}).items():
            total += n
            for k in range(1, len(rest) + 1):
                counts[rest[:k]] = counts.get(rest[:k], 0) + n
        out.extend(((*path, *rest), n) for rest, n in counts.items())
        out.append((path, total))
        return total


class Frequent:
    """A bit table of hashed phrases: says yes to all that are frequent, and to few others."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def __contains__(self, code: int) -> bool:
        at = code >> 64 - TABLE
        return bool(int(self.bits[at >> 6]) >> (at & 63) & 1)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        at = codes >> np.uint64(64 - TABLE)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)

    @staticmethod
    def of(hashes: DataFrame, least: int) -> "Frequent":
        """The table of all hashes counted at least ``least`` times in rows of :func:`_sent`."""
        width = (1 << TABLE) // RANGES

        def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            part, sums = None, np.zeros(width, np.int64)
            bits = lambda: pd.DataFrame({"part": [part], "bits": [np.packbits(sums >= least, bitorder="little").tobytes()]})
            for batch in batches:
                for row in batch.itertuples(index=False):
                    if row.part != part:
                        if part is not None:
                            yield bits()
                        part, sums = row.part, np.zeros(width, np.int64)
                    sums[np.cumsum(_numbers(row.steps))] += _numbers(row.counts)
            if part is not None:
                yield bits()

        table = np.zeros((RANGES, width // 8), np.uint8)
        for row in hashes.repartition("part").sortWithinPartitions("part").mapInPandas(total, "part int, bits binary").collect():
            table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
        return Frequent(table.ravel().view(np.uint64))


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their first bytes together, then the second, and so on: small ones compress well."""
    return numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel().astype(np.int64)


def _sent(codes: list[np.ndarray]) -> pa.RecordBatch:
    """(part, steps, counts): hashes by range of the table, each place as the step from the one before."""
    at, n = np.unique((np.concatenate(codes) >> np.uint64(64 - TABLE)).astype(np.uint32), return_counts=True)
    width = (1 << TABLE) // RANGES
    cuts = np.searchsorted(at, np.arange(RANGES + 1) * width)
    some = [(r, slice(a, b)) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return pa.RecordBatch.from_arrays([
        pa.array([r for r, _ in some], pa.int32()), pa.array([_planes(np.diff(at[s], prepend=np.uint32(r * width))) for r, s in some], pa.binary()),
        pa.array([_planes(n[s]) for _, s in some], pa.binary())], names=["part", "steps", "counts"])


_SENT = "part int, steps binary, counts binary"


def pair_code(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs of words from the hashes of the words."""
    return ((a ^ (a >> np.uint64(29))) * np.uint64(ODD_64) + b) * np.uint64(0xBF58476D1CE4E5B9)


class Numbers(dict):
    """Numbers for the words of one language; 0 for words that aren't frequent."""

    def __init__(self, lang: str, frequent: Frequent | None, ends: bool) -> None:
        super().__init__()
        self.seed, self.frequent = xxhash.xxh64_intdigest(lang.encode()), frequent
        self.words, self.codes = [b""], [0]
        if not ends:
            self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word, self.seed) if self.frequent else 0
        number = 0
        if self.frequent is None or code in self.frequent:
            number = len(self.words)
            self.words.append(word)
            self.codes.append(code)
        self[word] = number
        return number

    def read(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def pairs(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where a phrase goes on to the next word, the hashes of those pairs, and of all words."""
        at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0) & (ids[:-1] != self.get(BREAK, 0)))
        codes = np.array(self.codes, np.uint64)[ids]
        return at, pair_code(codes[at], codes[at + 1]), codes


def triples(at: np.ndarray, pairs: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two pairs follow on one another, as places in ``at``, and the hashes of those triples."""
    two = np.flatnonzero(at[1:] == at[:-1] + 1)
    return two, pair_code(pairs[two], codes[at[two] + 2])


class PhraseCounter:
    """Counts the phrases of ``shortest`` to ``longest`` words in the texts of one language."""

    def __init__(self, lang: str, shortest: int, longest: int, ends: bool, words: Frequent | None, runs: Frequent | None) -> None:
        self.lang, self.shortest, self.longest, self.ends = lang, shortest, longest, ends
        self.frequent, self.runs = words, runs
        self._start()

    def _start(self) -> None:
        self.numbers = Numbers(self.lang, self.frequent, self.ends)
        self.subtrees: dict[int, Node] = {}
        self.sizes: Counter = Counter()

    def add(self, words: list[bytes]) -> None:
        """Count every run of ``words`` that no break and no rare word, pair or triple cuts."""
        ids = self.numbers.read(words)
        columns = [ids]
        if self.longest > 1:
            at, pairs, codes = self.numbers.pairs(ids)
            if self.runs is not None:
                passed = self.runs.holds(pairs)
                at, pairs = at[passed], pairs[passed]
            linked = np.zeros(len(ids), bool)
            linked[at] = True
            columns.append(np.where(linked, np.append(ids[1:], 0), 0))
            if self.longest > 2:
                two, found = triples(at, pairs, codes)
                on = np.zeros(len(ids), bool)
                on[at[two if self.runs is None else two[self.runs.holds(found)]]] = True
                columns.append(np.where(on, np.append(columns[1][1:], 0), 0))
                for _ in range(self.longest - 3):
                    columns.append(np.where(on, np.append(columns[-1][1:], 0), 0))
        some = np.flatnonzero(columns[self.shortest - 1])
        if self.longest == 1:
            counts = np.bincount(ids[some])
            windows = (((int(i),), int(counts[i])) for i in np.flatnonzero(counts))
        else:
            windows = Counter(zip(*(c[some].tolist() for c in columns))).items()
        for window, n in windows:
            first, rest = window[0], window[1:]
            if rest and not rest[-1]:
                rest = rest[:rest.index(0)]
            if first not in self.subtrees:
                self.subtrees[first] = Node()
                self.sizes[first] = 1
            if not rest:
                self.subtrees[first].ends += n
            elif more := self.subtrees[first].add(rest, n):
                self.sizes[first] += more

    def spill(self, room: int) -> Iterator[pa.RecordBatch]:
        """Sorted runs of the largest subtrees, until ``room`` entries or fewer are left."""
        held, out = self.sizes.total(), []
        names = [END.encode() if w == BREAK else w for w in self.numbers.words]
        if len(self.numbers) > WORDS:
            room = -1
        for first, size in self.sizes.most_common() if held > room else ():
            found: list[tuple[tuple[int, ...], int]] = []
            self.subtrees.pop(first).phrases((first,), found)
            del self.sizes[first]
            out += sorted((b" ".join(map(names.__getitem__, p)), n) for p, n in found if len(p) >= self.shortest)
            held -= size
            if len(out) > 50_000 or held <= room:
                yield self._rows(out)
                out = []
            if held <= room:
                break
        if out:
            yield self._rows(out)
        if room < 0:
            self._start()

    def _rows(self, run: list[tuple[bytes, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([self.lang] * len(run), pa.string()), pa.array([p for p, _ in run], pa.binary()).cast(pa.string()),
                                           pa.array([n for _, n in run], pa.int64())], names=["lang", "phrase", "n"])


def _by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language each, about ``TOGETHER`` characters at a time; a longer text comes with few others."""
    for batch in batches:
        waiting: dict[str, list[str]] = {}
        size: Counter = Counter()
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            waiting.setdefault(lang, []).append(text.as_py())
            size[lang] += len(waiting[lang][-1])
            if size[lang] > TOGETHER:
                yield lang, waiting.pop(lang)
                del size[lang]
        yield from waiting.items()


def count_phrases(texts: DataFrame, shortest: int, longest: int, least: int, pieces: bool,
                  words: Frequent | None = None, runs: Frequent | None = None) -> DataFrame:
    """(lang, phrase, n) of all phrases that occur at least ``least`` times in texts (lang, text), none null.

    ``pieces``: phrases end at punctuation and line ends; otherwise the end of each text counts as a
    word of its own, END.  Phrases with a word outside ``words``, or a pair or triple outside ``runs``,
    aren't counted.
    """
    sent = texts.sparkSession.sparkContext.broadcast((words, runs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, PhraseCounter] = {}
        for lang, some in _by_lang(batches):
            if lang not in counters:
                counters[lang] = PhraseCounter(lang, shortest, longest, not pieces, *sent.value)
            counters[lang].add(words_of(some, pieces))
            if sum(c.sizes.total() for c in counters.values()) > ENTRIES or len(counters[lang].numbers) > WORDS:
                for c in counters.values():
                    yield from c.spill(ENTRIES // 2 // len(counters))
        for c in counters.values():
            yield from c.spill(-1)

    # A prefix of three words: even a very common pair spreads over many partitions.
    prefix = F.hash("lang", F.substring_index("phrase", " ", 3)).alias("prefix")
    found = settle(texts.select("lang", "text").mapInArrow(run, "lang string, phrase string, n long")
                   .select(prefix, "lang", "phrase", "n").repartition("prefix").groupBy("prefix", "lang", "phrase")
                   .agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("prefix"), "phrases")
    sent.destroy()
    return found


def _frequent_words(words: DataFrame) -> Frequent:
    """The bit table of (lang, phrase, n) rows that are single words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seeds = {lang: xxhash.xxh64_intdigest(lang.encode()) for lang in set(b.column(0).to_pylist())}
            codes = [xxhash.xxh64_intdigest(BREAK if w == END else w.encode(), seeds[lang])
                     for lang, w in zip(b.column(0).to_pylist(), b.column(1).to_pylist())]
            if codes:
                yield _sent([np.array(codes, np.uint64)])

    return Frequent.of(words.select("lang", "phrase").mapInArrow(run, _SENT), 1)


def _frequent_runs(texts: DataFrame, longest: int, least: int, pieces: bool, words: Frequent) -> Frequent:
    """The bit table of pairs and, for ``longest`` over 2, triples of frequent words."""
    sent = texts.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, Numbers] = {}
        held: list[np.ndarray] = []
        for lang, some in _by_lang(batches):
            if lang not in numbers or len(numbers[lang]) > WORDS:
                numbers[lang] = Numbers(lang, sent.value, not pieces)
            at, pairs, codes = numbers[lang].pairs(numbers[lang].read(words_of(some, pieces)))
            held.append(pairs)
            if longest > 2:
                held.append(triples(at, pairs, codes)[1])
            if sum(map(len, held)) > HASHES:
                yield _sent(held)
                held = []
        if sum(map(len, held)):
            yield _sent(held)

    found = Frequent.of(texts.select("lang", "text").mapInArrow(run, _SENT), least)
    sent.destroy()
    return found


def frequent_phrases(texts: DataFrame, words: DataFrame, longest: int, least: int, pieces: bool) -> DataFrame:
    """(lang, phrase, n) of all phrases of up to ``longest`` words that occur at least ``least`` times.
    ``words`` has the counts of all single words."""
    common = words.where(F.col("n") >= least)
    if longest == 1:
        return common
    table = _frequent_words(common)
    runs = _frequent_runs(texts, longest, least, pieces, table)
    return common.unionByName(count_phrases(texts, 2, longest, least, pieces, table, runs))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the strongest collocations of each language.

    Phrases of 2 to ``longest`` words with at least ``least`` occurrences (a) are cut in two at the
    place where 2a / (l + r) is lowest, l and r being the counts of the parts; the score is that value
    in millionths, rounded down, equal ones by the earliest cut.  A phrase goes if a longer one that
    contains it has at least ``covered`` percent of its occurrences.  ``most`` phrases a language are
    returned, by score, then count, then text.  n counts all words of the language.

    A null language is 'und', a null text is empty; empty texts add nothing.  Repeated rows count each
    time, other columns are not read, and documents without frequent phrases give an empty table.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = count_phrases(texts, 1, 1, 1, pieces=True)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = settle(frequent_phrases(texts, words, longest, least, pieces=True), "frequent-phrases")
    found = counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where(F.size("words") > 1)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    longer = found.where(F.size("words") > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("m"))
    inner = longer.select("lang", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("m") + 1), lambda i: part(i, F.col("m")))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = scored.join(around, ["lang", "phrase"], "left").where(
        F.expr(f"around is null or cast(around as decimal(19,0)) * 100 < cast(a as decimal(19,0)) * {int(covered)}"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
