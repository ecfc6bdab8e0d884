"""Document quality: gradient-boosted trees over statistics of the whole text.

Statistics are counted per document in C-level loops (no shuffle).  Trees are grown on
histograms of binned features from a bounded sample of labelled documents, then flattened
into arrays: all rows walk all trees together, one level per numpy step.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, about (a hash of the id chooses them).
TRAIN_DOCS = 12_000
TREES, DEPTH, BINS, RATE = 60, 4, 32, 0.2
FEATURES = ("words", "word_length", "upper", "digits", "marks", "doubled_marks", "spaces", "distinct_words",
            "distinct_pairs", "repeated_next", "top_word", "distinct_lines", "long_words", "odd_ends", "bars", "not_ascii")

_BYTE = np.arange(256)
_CLASSES = np.stack([
    (_BYTE >= 65) & (_BYTE <= 90), (_BYTE >= 97) & (_BYTE <= 122), (_BYTE >= 48) & (_BYTE <= 57),
    (_BYTE == 32) | (_BYTE >= 9) & (_BYTE <= 13), _BYTE >= 128, (_BYTE == 124)]).astype(float)


def statistics(text: str | None) -> list[float]:
    """The features of one text.  A null text counts as empty; an empty text gives zeros."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    codes = np.frombuffer(raw, np.uint8)
    upper, lower, digits, spaces, high, bars = (_CLASSES @ np.bincount(codes, minlength=256)).tolist()
    size, n = len(raw), len(words)
    marks = size - upper - lower - digits - spaces - high
    is_mark = (codes > 32) & (codes < 48) | (codes > 57) & (codes < 65) | (codes > 90) & (codes < 97) | (codes > 122) & (codes < 127)
    lines = raw.split(b"\n")
    counts = Counter(words)
    ends = Counter(w[-1] for w in words)
    odd = sum(c for end, c in ends.items() if end < 48 and end not in b".,'\")" or end in b"@|~^*_=<>")
    return [
        float(np.log1p(n)), (size - spaces) / n, upper / (upper + lower + 1), digits / size, marks / size,
        float((is_mark[1:] & is_mark[:-1]).sum()) / size, spaces / size, len(counts) / n ** 0.8,
        len(set(zip(words, words[1:]))) / n, sum(map(eq, words, words[1:])) / n, max(counts.values()) / n,
        len(set(lines)) / len(lines), sum(len(w) > 24 for w in counts) / len(counts), odd / n, bars / n, high / size]


@dataclass(frozen=True)
class Trees:
    """Complete trees of equal depth as arrays: node k has the children 2k + 1 and 2k + 2."""

    feature: np.ndarray  # trees x inner nodes
    above: np.ndarray  # go right when the feature exceeds this
    value: np.ndarray  # trees x leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        rows, trees = np.arange(len(x))[:, None], np.arange(len(self.feature))[None]
        at = np.zeros((len(x), len(self.feature)), np.int64)
        inner = self.feature.shape[1]
        while inner and at[0, 0] < inner if len(x) else False:
            at = 2 * at + 1 + (x[rows, self.feature[trees, at]] > self.above[trees, at])
        return 1 / (1 + np.exp(-(self.start + self.value[trees, at - inner].sum(axis=1))))


def grow(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Fit trees to the labels by logistic loss.  Without rows, or with one class only, the
    trees are empty and every score is the smoothed share of label 1."""
    inner, share = 2 ** depth - 1, (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    feature, above = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return Trees(feature, above, value, start)
    n, f = x.shape
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)  # bin b holds edges[b-1] < x <= edges[b]
    binned = np.stack([np.searchsorted(edges[:, j], x[:, j]) for j in range(f)], axis=1)
    cell = binned + np.arange(f) * BINS
    raw = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, curve = y - p, np.maximum(p * (1 - p), 1e-6)
        at = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            key = ((at - first)[:, None] * f * BINS + cell).ravel()
            g, h = (np.bincount(key, np.repeat(v, f), nodes * f * BINS).reshape(nodes, f, BINS).cumsum(axis=2)
                    for v in (slope, curve))
            total_g, total_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g ** 2 / (total_h + 1)
            gain[(h < 2) | (total_h - h < 2)] = 0
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            which, cut = np.divmod(best, BINS - 1)
            useful = gain[np.arange(nodes), which, cut] > 1e-3
            here = slice(first, first + nodes)
            feature[t, here], above[t, here] = which, np.where(useful, edges[cut, which], np.inf)
            at = 2 * at + 1 + (x[np.arange(n), feature[t, at]] > above[t, at])
        leaf = at - inner
        value[t] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        raw += value[t, leaf]
    return Trees(feature, above, value, start)


def fit(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> Trees:
    """A model from the texts of ``docs`` and (doc_id, quality) of ``labels``.

    Labels other than 0 and 1, and labels without a document, are left out.  The sample holds
    about ``train_docs`` labels, chosen by a hash of the id; only their statistics reach the driver.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, train_docs / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"quality": b["quality"], "x": [statistics(t) for t in b["text"]]})

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select("quality", "text")
            .mapInPandas(run, "quality int, x array<double>").toPandas())
    x = np.array(rows["x"].tolist()).reshape(len(rows), len(FEATURES))
    order = np.lexsort((*x.T, rows["quality"]))  # the fit doesn't depend on the order of rows
    return grow(x[order], rows["quality"].to_numpy(float)[order])


def scorer(model: Trees):
    """A column function: text to the chance of label 1.  A null or empty text has a score too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([statistics(t) for t in texts]).reshape(len(texts), len(FEATURES))
        return pd.Series(model.score(x))

    return score
