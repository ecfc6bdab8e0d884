"""Near-duplicate documents: an exact Jaccard join of word shingles through prefix trees.

Shingles are hashed and put in one global order, rare ones first.  Two sets that overlap enough
share one of the first few elements in that order, so only these prefixes are joined.  A document
is then compared with its candidates in a prefix tree: their ordered sets, where those that begin
alike share the overlap counted so far, and a branch is left once what remains is too short.

The order comes from a table of counts that covers every document.  Where its cell
holds a single occurrence, the shingle is in no other document and is not joined at all.  The table
grows with the corpus up to a fixed size; then its cells fill up, which only makes prefixes longer,
never loses a pair.

Comparing everything within a large group of copies would be quadratic.  Candidates are first
compared with a few documents per shared shingle; what that connects needs no further comparison.
A shared element also says how much two sets can have in common from there on, which rules out
most documents that share no more than a passage.  What is still open then are mostly near copies
of a third document that aren't alike enough themselves.  Bitmaps of the sets rule these out, since
they never differ in more bits than the sets do in elements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.shared import settle, stream_groups

WORDS = 5
#: Jaccard similarity as a fraction of whole numbers.
ALIKE = (75, 100)
#: The count table has a cell for each byte of text, 2**CELL_BITS at most; each task sends them in
#: ranges, and the levels take half a byte per cell.
CELL_BITS, RANGES = 27, 256
#: Candidates in one prefix tree.
TREE = 256
#: Documents per shingle that the others are compared with, round by round, before all remaining
#: pairs are compared.  Later rounds concern only what earlier ones left unconnected.
HUBS = (1, 16)
#: Bits in the bitmap of a set, as so many long numbers.
BITMAP = 16
_TEXT_BYTES = 2 << 20

_M1, _M2, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_VALUE = np.random.default_rng(11).integers(1, 1 << 62, 256, dtype=np.uint64)
_VALUE[65:91] = _VALUE[97:123]  # A-Z count as a-z


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (1 << 64) - 1, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, and how many there are up to the end of each text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    word = ~_BLANK[data]
    first = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    if not len(first):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    # A word's hash is a polynomial in its bytes; all words are summed at once and shifted back.
    value = np.where(word, _VALUE[data], np.uint64(0)) * _powers(_STEP, len(data))
    words = _mix(np.add.reduceat(value, first) * _powers(pow(_STEP, -1, 1 << 64), len(data))[first])
    return words, np.searchsorted(first, ends)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Distinct 60-bit hashes of the shingles of each text, ascending.

    Fewer words than a shingle has make one shingle; without words the set is empty."""
    words, cut = word_hashes(texts)
    rolled = words[:max(len(words) - WORDS + 1, 0)].copy()
    for k in range(1, WORDS):
        rolled = rolled * _M2 + words[k:k + len(rolled)]
    rolled = _mix(rolled) >> np.uint64(4)
    out = []
    for a, b in zip([0, *cut[:-1].tolist()], cut.tolist()):
        if b - a >= WORDS:
            out.append(np.unique(rolled[a:b - WORDS + 1]))
        else:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = _mix(np.array([whole])).item() ^ w.item()
                whole = np.uint64(whole)
            out.append(_mix(np.array([whole], np.uint64)) >> np.uint64(4) if b > a else np.empty(0, np.uint64))
    return out


def _text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """(ids, texts as bytes), some megabytes at a time; a longer text comes alone."""
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())
        held, size, start = [], 0, 0
        for i in range(len(texts)):
            text = texts[i].as_py() or b""
            if held and size + len(text) > _TEXT_BYTES:
                yield ids[start:i], held
                held, size, start = [], 0, i
            held.append(text)
            size += len(text)
        if held:
            yield ids[start:], held


def _cell(shingles: np.ndarray, bits: int) -> np.ndarray:
    return (shingles >> np.uint64(60 - bits)).astype(np.int64)


def count_levels(docs: DataFrame) -> np.ndarray:
    """A level for each cell of shingle hashes, over all documents: 0 for one occurrence at
    most, then the logarithm (base 2) of the count over that of a mean cell, from 1 to 15, so that
    common shingles stand out in a corpus of any size.  Two cells share a byte."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(n_bytes.bit_length(), 16), CELL_BITS)
    width = (1 << bits) // RANGES

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def send() -> pa.RecordBatch:
            cells, counts = np.unique(np.concatenate(held), return_counts=True)
            cuts = np.searchsorted(cells, np.arange(RANGES + 1) * width)
            some = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
            return pa.RecordBatch.from_arrays([
                pa.array(range(RANGES), pa.int32()),
                # Steps between cells are small numbers, which compress well in the shuffle.
                pa.array([np.diff(cells[s], prepend=r * width).astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()
                          for r, s in enumerate(some)], pa.binary()),
                pa.array([np.minimum(counts[s], 65535).astype(np.uint16).view(np.uint8).reshape(-1, 2).T.tobytes()
                          for s in some], pa.binary())], names=["part", "steps", "counts"])

        for _, texts in _text_slices(batches):
            held += [_cell(s, bits) for s in shingle_sets(texts)]
            if sum(map(len, held)) > 1_000_000:
                yield send()
                held.clear()
        if held:
            yield send()

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros(width, np.int64)
        for steps, counts in zip(rows["steps"], rows["counts"]):
            cells = np.cumsum(np.frombuffer(steps, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel().astype(np.int64))
            sums[cells] += np.frombuffer(counts, np.uint8).reshape(2, -1).T.copy().view(np.uint16).ravel()
        # Ranges of hashes fill alike, so each knows how often a cell is hit by chance alone.
        chance = int(np.log2(max(sums.mean(), 1)))
        levels = np.clip(np.log2(np.maximum(sums, 1)).astype(np.int64) - chance, sums > 1, 15).astype(np.uint8)
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "levels": [(levels[::2] | levels[1::2] << 4).tobytes()]})

    levels = np.zeros((RANGES, width // 2), np.uint8)
    for row in (docs.select("doc_id", "text").mapInArrow(partial, "part int, steps binary, counts binary")
                .groupBy("part").applyInPandas(total, "part int, levels binary").toLocalIterator()):
        levels[row["part"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def in_order(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A set in the global order, as positive numbers: the level is in the upper bits, so that the
    natural order of the numbers is the global one."""
    cell = _cell(shingles, len(levels).bit_length())
    level = (levels[cell >> 1] >> ((cell & 1) * 4).astype(np.uint8) & 15).astype(np.uint64)
    return np.sort(level << np.uint64(59) | shingles >> np.uint64(1)).view(np.int64)


def _digest(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int(_mix(np.array([_mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _prefixes(docs: DataFrame, levels) -> DataFrame:
    """One row per document: size and digest of its set, and the elements of its prefix in the
    global order that other documents may have, after ``alone`` elements that none has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _text_slices(batches):
            sets = shingle_sets(texts)
            ahead = [in_order(s, levels.value)[:len(s) - -(-ALIKE[0] * len(s) // ALIKE[1]) + 1] for s in sets]
            alone = [int(np.searchsorted(a, 1 << 59)) for a in ahead]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([_digest(s) for s in sets], pa.int64()),
                 pa.array(alone, pa.int64()), pa.array([a[k:] for a, k in zip(ahead, alone)], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "alone", "prefix"])

    return settle(docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest long, alone long, prefix array<long>"), "join-prefixes")


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit for every range of hashes, set where an odd number of elements fall.

    An element that only one of two sets has changes one bit, so their bitmaps never differ in more
    bits than the sets do in elements."""
    odd = np.bincount((_mix(shingles >> np.uint64(1)) >> np.uint64(32)).astype(np.int64) % (64 * BITMAP), minlength=64 * BITMAP) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame, levels) -> DataFrame:
    """(digest, ordered, bits) with the whole set of each document, in the global order, and its bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _text_slices(batches):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([_digest(s) for s in sets], pa.int64()),
                 pa.array([in_order(s, levels.value).tobytes() for s in sets], pa.binary()),
                 pa.array([bitmap(s) for s in sets], pa.list_(pa.int64()))], names=["digest", "ordered", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "digest long, ordered binary, bits array<long>")


def tree_overlaps(probe: np.ndarray, sets: list[np.ndarray]) -> list[bool]:
    """For each ordered set, whether it is as alike to the ordered ``probe`` as ``ALIKE`` asks.

    Sorted, the sets are the paths of a prefix tree in order: each shares with the one before it
    a common beginning, whose overlap with the probe is already known."""
    alike, many = [False] * len(sets), len(probe)
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
    path, known, left_at = np.empty(0, np.int64), np.zeros(1, np.int64), None
    for i in order:
        s = sets[i]
        both = min(len(path), len(s))
        differs = np.flatnonzero(path[:both] != s[:both])
        depth = int(differs[0]) if len(differs) else both
        if left_at is not None and depth >= left_at:
            continue  # in a branch that was left
        left_at, need = None, -(-ALIKE[0] * (many + len(s)) // (ALIKE[0] + ALIKE[1]))
        known = known[:depth + 1]
        while depth < len(s):
            step = s[depth:depth + max(64, len(s) // 4)]
            at = np.searchsorted(probe, step)
            hit = probe[np.minimum(at, many - 1)] == step
            known = np.concatenate([known, known[-1] + np.cumsum(hit)])
            depth += len(step)
            # Beyond this depth no set can have more than the rest of the probe in common with it,
            # and every set needs at least the share of the probe itself.
            most = known[-1] + many - int(at[-1])
            if most * ALIKE[1] < ALIKE[0] * many:
                left_at = depth
                break
            if known[-1] + min(len(s) - depth, many - int(at[-1])) < need:
                break
        path = s[:depth]
        alike[i] = depth == len(s) and int(known[-1]) >= need
    return alike


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of digests whose sets are alike.  Each a meets its b's in trees of bounded size."""
    trees = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / TREE).cast("int").alias("trees"))
    trees = settle(trees, "join-trees")
    tree = F.pmod(F.xxhash64("b"), F.col("trees")).cast("int")
    members = pairs.join(trees, "a").select("a", tree.alias("tree"), F.col("b").alias("digest"))
    probes = trees.select("a", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"), F.col("a").alias("digest"))
    rows = members.unionByName(probes).join(sets.select("digest", "ordered"), "digest").withColumn("probe", F.col("digest") == F.col("a"))

    def fold(g: pd.DataFrame) -> pd.DataFrame | None:
        is_probe = g["probe"].to_numpy()
        others = g[~is_probe]
        if not len(others) or not is_probe.any():
            return None
        probe = np.frombuffer(g["ordered"][is_probe].iloc[0], np.int64)
        alike = tree_overlaps(probe, [np.frombuffer(o, np.int64) for o in others["ordered"]])
        return others.loc[alike, ["a", "digest"]].rename(columns={"digest": "b"})

    return stream_groups(rows.select("a", "tree", "digest", "probe", "ordered"), ["a", "tree"], ["digest"], fold, "a long, b long")


#: Sets that share this element first can still overlap enough, and nothing connects them yet.
_OPEN_PAIR = (f"root <> root_b and least(rest, rest_b) * {ALIKE[0] + ALIKE[1]} >= (n + n_b) * {ALIKE[0]}")
#: The bitmaps differ in no more bits than alike sets may differ in elements.
_NEAR_BITMAPS = (f"({' + '.join(f'bit_count(bits[{i}] ^ bits_b[{i}])' for i in range(BITMAP))}) * {ALIKE[0] + ALIKE[1]}"
                 f" <= (n + n_b) * {ALIKE[1] - ALIKE[0]}")


def _with_hubs(labelled: DataFrame, turn: int, hubs: int) -> DataFrame:
    """(a, b): documents b with up to ``hubs`` documents a of each of their shingles.

    All shingles prefer the same documents, others in each round, so that copies meet in few pairs."""
    best = F.min(F.struct(F.xxhash64("digest", F.lit(turn)).alias("rank"), F.col("digest").alias("a"), F.col("n").alias("n_b"),
                          F.col("rest").alias("rest_b"), F.col("root").alias("root_b"))).alias("hub")
    chosen = labelled.groupBy("shingle", F.pmod(F.xxhash64("digest"), F.lit(hubs)).alias("slot")).agg(best)
    return (labelled.join(settle(chosen.select("shingle", "hub.*").drop("rank"), "join-hubs"), "shingle")
            .where(_OPEN_PAIR).select("a", F.col("digest").alias("b")))


def _all_remaining(labelled: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): all pairs that share a shingle, aren't connected and may be alike by their bitmaps.
    Documents of the component that is most frequent for a shingle don't meet each other there, so
    only the rest are paired."""
    per_root = labelled.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("many"))
    mixed = per_root.groupBy("shingle").agg(F.max(F.struct("many", "root"))["root"].alias("main"), F.count(F.lit(1)).alias("roots")).where("roots > 1")
    open_rows = settle(labelled.join(mixed.select("shingle", "main"), "shingle").join(sets.select("digest", "bits"), "digest"), "join-open")
    other = open_rows.select("shingle", F.col("digest").alias("b"), F.col("n").alias("n_b"), F.col("rest").alias("rest_b"), F.col("root").alias("root_b"),
                             F.col("bits").alias("bits_b"))
    once = "(root_b = main or digest < b)"
    return open_rows.where("root <> main").join(other, "shingle").where(
        f"{_OPEN_PAIR} and {_NEAR_BITMAPS} and {once}").select(F.col("digest").alias("a"), "b")


def near_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of (doc_id, text).

    The set of a document is its distinct shingles of five words, A-Z lower-cased, words being runs
    without ASCII white space; with fewer words the whole sequence is one shingle.  Documents link
    when 100 * intersection >= 75 * union; component_id is the smallest doc_id reachable.  A null
    text, and one without words, has an empty set and links with nothing.  Rows with a null id are
    returned with a null component and join no others.  Repeated rows come back as often as given.
    Other columns are not read; an empty table gives no rows.

    Sets are compared as 59-bit hashes.  Equal sets are joined as one document.
    """
    levels = docs.sparkSession.sparkContext.broadcast(count_levels(docs))
    rows = _prefixes(docs, levels)
    usable = rows.where("doc_id is not null and n_shingles > 0")
    sets = usable.where("size(prefix) > 0").groupBy("digest").agg(
        F.min(F.struct("doc_id", "prefix")).alias("first"), F.first("n_shingles").alias("n"), F.first("alone").alias("alone"))
    # ``rest`` is how many elements of the set remain from this one on, itself included.
    met = settle(sets.select("digest", "n", "alone", "first.doc_id", F.posexplode("first.prefix").alias("at", "shingle"))
                 .select("digest", "n", "doc_id", "shingle", (F.col("n") - F.col("alone") - F.col("at")).alias("rest")), "join-shingles")
    several = met.groupBy("shingle").agg(F.count(F.lit(1)).alias("many")).where("many > 1").select("shingle")
    met = settle(met.join(several, "shingle"), "join-met")
    # Only documents that share such an element are compared, so only their texts are read again.
    wanted = settle(met.select("doc_id").distinct(), "join-wanted")
    known = settle(_sets(docs.join(wanted, "doc_id", "left_semi"), levels).dropDuplicates(["digest"]), "join-sets")
    levels.destroy()  # everything that reads it is written
    links, roots = None, None
    labelled = met.withColumn("root", F.col("digest"))
    for turn, hubs in enumerate([*HUBS, None]):
        pairs = _with_hubs(labelled, turn, hubs) if hubs else _all_remaining(labelled, known)
        found = settle(_compare(settle(pairs.distinct(), "join-pairs"), known), "join-links")
        if roots is not None and found.isEmpty():
            continue
        links = found if links is None else links.unionByName(found)
        roots = components(links)
        if hubs:
            labelled = settle(met.join(roots, met["digest"] == roots["node"], "left").select(
                "shingle", "digest", "n", "rest", F.coalesce("root", "digest").alias("root")), "join-labelled")
    group = F.coalesce("root", "digest")
    per_set = usable.groupBy("digest").agg(F.min("doc_id").alias("least"))
    in_group = settle(per_set.join(roots, per_set["digest"] == roots["node"], "left").select("digest", group.alias("root"), "least"), "join-groups")
    least = in_group.groupBy("root").agg(F.min("least").alias("component"))
    named = settle(in_group.join(least, "root").select("digest", "component"), "join-components")
    return rows.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the smallest doc_id.

    Rows with a null id stay.  Of rows that share an id, one stays."""
    kept = near_documents(docs).where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    named = docs.where("doc_id is not null")
    return named.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi").dropDuplicates(["doc_id"]).unionByName(
        docs.where("doc_id is null"))
