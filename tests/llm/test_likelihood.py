"""The suffix tree gives true distributions, scores the base exactly and gains on text it hasn't seen."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.suffix_tree_lm import score_texts

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def rows():
    """Texts in which each word mostly decides the next one."""
    rnd, made = random.Random(2), []
    for i in range(400):
        word, text = rnd.randrange(30), []
        for _ in range(rnd.randrange(50)):
            word = (word * 7 + 3) % 30 if rnd.random() < 0.8 else rnd.randrange(30)
            text.append(f"W{word}" if rnd.random() < 0.98 else f"rare{rnd.randrange(10**6)}")
        made.append((i, rnd.choice([" ", "\n", "  "]).join(text), "x"))
    return made + [(400, None, None), (None, "", "y"), (5, made[5][1], "z"), (401, "never " * 50000 + "w1 \x1c", "x")]


def test_base_score_and_counts_equal_plain_ones(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    tokens = lambda text: [w.decode() for w in (text or "").encode().lower().split()] + ["\n"]
    seen = Counter(t for i, text, _ in rows if i is not None and i % 5 and i < 400 for t in tokens(text))
    n, total = sum(seen.values()), sum(seen.values()) + 0.5 * (len(seen) + 1)
    want = sorted((-1 if i is None else i, len(tokens(text)), sum(t in seen for t in tokens(text)), n,
                   sum(math.log10((seen[t] + 0.5) / total) for t in tokens(text))) for i, text, _ in rows)
    got = score_texts(docs, docs.where("doc_id % 5 > 0 and doc_id < 400")).withColumn("doc_id", F.coalesce("doc_id", F.lit(-1)))
    got = sorted(tuple(r) for r in got.collect())
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert np.allclose([g[4] for g in got], [w[4] for w in want], rtol=1e-9)
    unseen = [g for g in got if g[0] >= 0 and g[0] % 5 == 0 and g[0] < 400 and g[1] > 10]
    assert sum(g[5] for g in unseen) > 0.7 * sum(g[4] for g in unseen)  # logarithms: nearer to 0 is likelier


def test_every_context_has_a_distribution(spark, rows):
    texts = spark.createDataFrame(rows[:300], SCHEMA)
    vocabulary = sorted({w for _, t, _ in rows[:300] for w in t.lower().split()})
    contexts = ["", "w3", "w3 w24", "w24 w21 w0", "w1 w1 w1"]
    probes = [(i, f"{context} {word}", "") for i, context in enumerate(contexts) for word in [*vocabulary, "unseen", ""]]
    docs = spark.createDataFrame(probes, SCHEMA)
    after = {}
    for least_gain in (5.0, -math.inf):  # the second keeps every context
        chances = {i: [] for i in range(len(contexts))}
        for r in score_texts(docs, texts, depth=3, least_gain=least_gain, each=True).collect():
            # The last word, or the end where the context stands alone.
            chances[r["doc_id"]].append(10.0 ** r["each"][len(contexts[r["doc_id"]].split())])
            assert math.isclose(sum(r["each"]), r["score"], rel_tol=1e-9)
        assert all(len(c) == len(vocabulary) + 2 and math.isclose(sum(c), 1, rel_tol=1e-9) for c in chances.values())
        after[least_gain] = [sorted(c) for c in chances.values()]
    assert after[5.0][0] != after[5.0][1]

    # Each further word of a context counts.
    word = spark.createDataFrame([(1, "w24 w21 w0 w3", "")], SCHEMA)
    by_depth = [score_texts(word, texts, depth=d, least_gain=-math.inf, each=True).first()["each"][3] for d in (1, 2, 3)]
    assert len(set(by_depth)) == 3


def test_rare_phrases_count_in_a_large_corpus(spark):
    common = spark.range(60).select(F.col("id").alias("doc_id"), F.repeat(F.lit("so it goes on "), 15_000).alias("text"))
    twice = spark.createDataFrame([(100, "quick brown foxes"), (101, "quick brown foxes")], "doc_id long, text string")
    got = score_texts(twice, common.unionByName(twice)).first()
    assert got["train_tokens"] > 3_000_000 and got["n_known"] == 4
    assert got["score"] > got["base_score"] + 10  # either word after the one before it, and the end: all likely


def test_learning_from_some_of_the_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    some = F.coalesce(F.col("doc_id") % 5 > 0, F.lit(False))
    as_rows = lambda df: sorted((-1 if r[0] is None else r[0], *r[1:4], *(round(x, 6) for x in r[4:])) for r in df.collect())
    assert as_rows(score_texts(docs, some)) == as_rows(score_texts(docs, docs.where(some)))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", ""), (2, None, "")], SCHEMA)
    got = sorted(tuple(r) for r in score_texts(docs, docs.limit(0)).collect())
    assert got == [(1, 3, 0, 0, 0.0, 0.0), (2, 1, 0, 0, 0.0, 0.0)]
    assert score_texts(docs.limit(0), docs).count() == 0
