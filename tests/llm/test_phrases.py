"""Collocations equal those of a plain count of every phrase, also when tries burst and spill early."""

import random
import re
from collections import Counter

import pytest

from tidemark.llm import phrase_trie
from tidemark.llm.phrase_trie import END, Node, collocations, count_phrases, frequent_phrases

SCHEMA = "phrase string, text string, lang string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def plain(rows, longest, least, most, covered):
    counts, n = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    out = []
    for (lang, words), a in found.items():
        inside = any(other == lang and 100 * b >= covered * a and len(long) > len(words)
                     and any(long[i:i + len(words)] == words for i in range(len(long))) for (other, long), b in found.items())
        if not inside:
            cuts = [(2000000 * a // (l + r), k, l, r) for k in range(1, len(words))
                    for l, r in [(counts[lang, words[:k]], counts[lang, words[k:]])]]
            score, _, l, r = min(cuts)
            out.append((lang, " ".join(words), a, l, r, n[lang], score))
    ranked = []
    for lang in {row[0] for row in out}:
        mine = sorted((row for row in out if row[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(lang, i, *row[1:]) for i, row in enumerate(mine[:most], 1)]
    return sorted(ranked)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    words = ["New", "york", "city", "the", "THE", "of", "été", "ÉTÉ", "\x00", "\x1c", "a b", "x", "hall", "b c"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " !? "]
    text = lambda n: "".join(rnd.choice(words[:1 + rnd.randrange(len(words))]) + rnd.choice(gaps) for _ in range(n))
    made = [("p", text(rnd.randrange(60)), rnd.choice(["en", "fr", None, "und"])) for _ in range(300)]
    made += [("p", "new york city hall " * 20000, "en"), ("q", None, "en"), (None, "", None), (None, " \t\n", "de")]
    return made + [made[0]] * 40


def test_collocations_equal_a_plain_count(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for longest, least, most, covered in ((4, 30, 2000, 80), (3, 5, 7, 50), (2, 4, 50, 80)):
        got = sorted(map(tuple, collocations(docs, longest, least, most, covered).collect()))
        assert got and got == plain(rows, longest, least, most, covered)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_text_ends_count_as_words(spark):
    texts = spark.createDataFrame([("", "a b. c"), ("", "a b. c"), ("", "")], "lang string, text string")
    words = count_phrases(texts, 1, 1, 1, pieces=False)
    got = {r["phrase"]: r["n"] for r in frequent_phrases(texts, words, 3, 2, pieces=False).collect()}
    assert got == {"a": 2, "b.": 2, "c": 2, END: 3, "a b.": 2, "b. c": 2, f"c {END}": 2, "a b. c": 2, f"b. c {END}": 2}


def test_spilled_runs_add_up(monkeypatch):
    """A counter with hardly any room gives the same sums as one that never spills."""
    monkeypatch.setattr(phrase_trie, "BURST", 3)
    rnd, want, got = random.Random(1), Counter(), Counter()
    counter = phrase_trie.PhraseCounter("en", 1, 4, False, None, None)
    for _ in range(50):
        words = [rnd.choice("abcdefg") for _ in range(80)]
        want.update(" ".join(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        counter.add([w.encode() for w in words])
        for run in counter.spill(100):
            got.update(dict(zip(run["phrase"].to_pylist(), run["n"].to_pylist())))
    for run in counter.spill(-1):
        got.update(dict(zip(run["phrase"].to_pylist(), run["n"].to_pylist())))
    assert got == want


def test_a_burst_container_keeps_its_counts(monkeypatch):
    monkeypatch.setattr(phrase_trie, "BURST", 2)
    node = Node()
    for rest in [(1,), (2,), (1, 2), (3, 1), (1, 2), ()]:
        node.add(rest, 1)
    out = []
    assert node.phrases((9,), out) == 6 and node.below is not None
    assert dict(out) == {(9,): 6, (9, 1): 3, (9, 2): 1, (9, 1, 2): 2, (9, 3): 1, (9, 3, 1): 1}
