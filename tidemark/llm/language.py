"""Languages of a document as a mixture.

A document is a bag of letter trigrams, drawn from a mixture of languages with unknown
proportions.  Expectation-maximisation estimates them; languages are added in order of their
proportion for as long as the likelihood rises by more than a penalty per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
CELLS = 1 << 15
STEPS = 8
#: Log-likelihood that a further language has to add, times log of the trigram count.  Trigrams
#: overlap, so it is above the 0.5 of independent draws.
PENALTY = 3.0

_LETTER = regex.compile(r"\p{L}")
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = 32  # digits, marks and white space separate words
_FOLD[91:97] = _FOLD[123:128] = 32


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the hashed trigrams of a text and how often each occurs."""
    codes = _FOLD[np.frombuffer(f" {text} ".encode(), np.uint8)]
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    blank = (codes[:-2] == 32) & (codes[1:-1] == 32) | (codes[1:-1] == 32) & (codes[2:] == 32)
    counts = np.bincount((mixed[~blank] >> np.uint32(17)).astype(np.int64), minlength=CELLS)
    cells = np.flatnonzero(counts)
    return cells, counts[cells].astype(float)


@dataclass(frozen=True)
class Profiles:
    """Trigram probabilities of each language: cells x languages."""

    names: tuple[str, ...]
    chance: np.ndarray

    def mixture(self, text: str | None) -> list[tuple[str, float]]:
        """(language, proportion) with the largest first; empty for a text without letters."""
        if not self.names or not text or not _LETTER.search(text):
            return []
        cells, counts = trigrams(text)
        p, n = self.chance[cells], counts.sum()
        share = _proportions(p, counts, np.full(len(self.names), 1 / len(self.names)))
        order = np.lexsort((np.arange(len(share)), -share))
        best, kept = -np.inf, (order[:1], np.ones(1))
        for k in range(1, len(order) + 1):
            own = p[:, order[:k]]
            part = _proportions(own, counts, share[order[:k]] + 1e-6) if k > 1 else np.ones(1)
            fit = counts @ np.log(own @ part) - PENALTY * (k - 1) * np.log(n + 1)
            if fit <= best:
                break
            best, kept = fit, (order[:k], part)
        return sorted(((self.names[i], float(s)) for i, s in zip(*kept)), key=lambda x: (-x[1], x[0]))


def _proportions(p: np.ndarray, counts: np.ndarray, share: np.ndarray) -> np.ndarray:
    share = share / share.sum()
    for _ in range(STEPS):
        share = share * ((counts / (p @ share)) @ p) / counts.sum()
    return share


def learn(docs: DataFrame) -> Profiles:
    """Profiles of every language named in ``docs`` (text, lang), from all its texts.

    Rows with a null or empty text, or a null language, are left out.  A task sends one row per
    language and trigram cell, however many texts it has read.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                cells, counts = trigrams(text)
                totals.setdefault(lang, np.zeros(CELLS))[cells] += counts
        for lang, total in totals.items():
            cells = np.append(np.flatnonzero(total), -1)  # the last one tells of a language without trigrams
            yield pd.DataFrame({"lang": lang, "cell": cells, "n": np.append(total[cells[:-1]], 0)})

    usable = docs.select("text", "lang").where("lang is not null and length(text) > 0")
    found = usable.mapInPandas(count, "lang string, cell int, n double").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(found["lang"].to_pylist()))
    counts = np.full((CELLS + 1, len(names)), 0.5)
    if names:
        counts[found["cell"].to_numpy(), np.searchsorted(names, found["lang"].to_pylist())] += found["n"].to_numpy()
    return Profiles(tuple(names), counts[:-1] / counts[:-1].sum(axis=0))


def identifier(profiles: Profiles):
    """A column function: text to array<struct<lang, share>>, the largest share first.

    A null text, a text without letters and an empty set of profiles give an empty array.
    """
    @F.pandas_udf("array<struct<lang:string,share:double>>")
    def languages(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"lang": name, "share": s} for name, s in profiles.mixture(t)] for t in texts], dtype=object)

    return languages
