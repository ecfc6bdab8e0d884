"""Document operators against brute force, exact round trips and held-out accuracy."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import byte_bpe, jobs, language, mixing, ngram_join, quality, token_edits, token_files

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, digest string"


def documents(spark, texts, source="s"):
    """Rows whose further columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, "en", source, 1, -1, "x") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return jobs.tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})


# Made-up fragments for the tests: white space of all kinds, contractions, marks, several scripts.
FRAGMENTS = ["a", "the ", " ", "  ", "\n", " \n", "'", "'s", "'ll", "é", "中", "1", "\x1c", "\x85", "\u3000", "!", "word", "<|endoftext|>", "\U0001F600"]


def odd_texts(n=300, seed=2):
    rng = random.Random(seed)
    return [None, "", " ", "x" * 70_000, "ab " * 30_000] + ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(n)]


def test_bpe_equals_library_and_round_trips(spark, ranks, reference):
    texts = odd_texts()
    docs = documents(spark, [*enumerate(texts), (7, texts[7]), (None, "no id")])
    rows = byte_bpe.encode_documents(docs, ranks, decoded=True).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "no id" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        assert r["ids"] == reference.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()
    back = byte_bpe.decode_documents(byte_bpe.encode_documents(docs.where("doc_id = 9"), ranks), ranks).first()
    assert back["text"] == texts[9]
    assert byte_bpe.encode_documents(docs.limit(0), ranks).count() == 0


def test_token_table_holds_every_document_in_order(spark, tmp_path):
    file = jobs.tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    named = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y  <|endoftext|> z"]  # as any text may read
    texts = dict(enumerate(odd_texts(200, seed=3) + named))
    docs = documents(spark, [(i * 3, t) for i, t in texts.items()] + [(None, "no id")])
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs.repartition(5), file, path)
    rows = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None] + [i * 3 for i in texts]
    at = 0
    for r in rows:
        text = "no id" if r["doc_id"] is None else texts[r["doc_id"] // 3] or ""
        ids = np.frombuffer(bytes(r["ids"]), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids + [0]
        assert r["start"] == at
        at += len(ids)
    some = token_files.read_tokens(spark, path, (30, 60)).collect()
    assert sorted(r["doc_id"] for r in some) == list(range(30, 61, 3))
    empty = str(tmp_path / "empty")
    token_files.write_tokens(docs.limit(0), file, empty)
    assert token_files.read_tokens(spark, empty).count() == 0


def test_edited_counts_equal_counts_from_scratch(spark, ranks, reference):
    rng, rows, expected = random.Random(4), [], {}
    for i, text in enumerate(odd_texts(200, seed=5)):
        edits, now = [], text or ""
        for _ in range(rng.randrange(5)):
            at, removed, inserted = rng.randrange(len(now) + 3), rng.choice([0, 1, 5, 500]), "".join(rng.choices(FRAGMENTS, k=rng.randrange(4)))
            edits.append((at, removed, inserted))
            now = now[:at] + inserted + now[at + removed:]
        rows.append((i, text, edits or None, 5))
        expected[i] = (len(reference.encode_ordinary(text or "")), len(reference.encode_ordinary(now)), len(now))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at:int,removed:int,inserted:string>>, n_tokens long")
    got = token_edits.count_edited(docs, ranks).collect()
    assert {r["doc_id"]: (r["n_tokens_before"], r["n_tokens"], r["n_chars"]) for r in got} == expected
    long_one = next(r for r in got if r["doc_id"] == 4)
    assert long_one["n_encoded"] < 5_000
    assert token_edits.count_edited(docs.limit(0), ranks).count() == 0


def components_by_brute_force(sets):
    """Smallest reachable id, comparing all pairs of (id, set)."""
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in root}


def shingles(text):
    words = regex.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def test_document_groups_equal_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=60)
    texts = [None, "", "  ", "One two", "one TWO", "one two three four five", "É", "é"]
    for _ in range(25):  # families of near copies, chains among them, and a passage that unrelated texts share
        base = rng.choices(words, k=rng.choice([4, 8, 60, 200])) + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.choice([1, 2, 6, 40])):
            texts.append(rng.choice([" ", "\n"]).join(base).upper() if rng.random() < 0.2 else " ".join(base))
            base = list(base)
            for _ in range(rng.choice([0, 1, 1, 3])):
                base[rng.randrange(len(base))] = rng.choice(words)
    order = rng.sample(range(len(texts)), len(texts))
    docs = documents(spark, [(10 * i, texts[i]) for i in order] + [(None, texts[9])])
    got = ngram_join.near_documents(docs.repartition(7)).collect()
    sets = [(10 * i, shingles(t)) for i, t in enumerate(texts)]
    assert {r["doc_id"]: r["n_shingles"] for r in got if r["doc_id"] is not None} == {i: len(s) for i, s in sets}
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == components_by_brute_force(sets)
    assert [r["component_id"] for r in got if r["doc_id"] is None] == [None]
    kept = ngram_join.one_of_each_group(docs.unionByName(docs.where("doc_id = 0")))
    assert kept.columns == docs.columns
    assert kept.where("doc_id is not null").count() == len(set(components_by_brute_force(sets).values()))
    assert ngram_join.near_documents(docs.limit(0)).count() == 0


def test_near_copies_of_one_text_meet_in_few_pairs(spark, monkeypatch):
    """Copies of one text with two or three changed words each: about half of them aren't alike enough."""
    rng, words, texts = random.Random(4), [f"w{i}" for i in range(150)], []
    for i in range(600):
        text = words.copy()
        for at in rng.sample(range(5, 145), 2 + i % 2):
            text[at] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(text))
    compare, compared = ngram_join._compare, []

    def counted(pairs, sets):
        compared.append(pairs.count())
        return compare(pairs, sets)

    monkeypatch.setattr(ngram_join, "_compare", counted)
    got = ngram_join.near_documents(documents(spark, list(enumerate(texts)))).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == components_by_brute_force([(i, shingles(t)) for i, t in enumerate(texts)])
    assert sum(compared) < 40 * len(texts), compared


def test_count_table_is_as_large_as_the_corpus_needs(spark):
    docs = documents(spark, [(i, "one two three four five six " * 20) for i in range(100)])
    levels = ngram_join.count_levels(docs)
    assert 100 * 28 * 20 / 2 < len(levels) <= 100 * 28 * 20
    shingles, = ngram_join.shingle_sets([b"one two three four five six"])
    assert ngram_join.in_order(shingles, levels).min() >= 1 << 59  # each occurs in other documents


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(["w"] * (0 if i % 50 == 0 else int(rng.paretovariate(1.1) * 20) % 3000)), "en",
             None if i % 11 == 0 else ("tiny" if i % 97 == 0 else f"s{i % 3}"), 1, -1, "x") for i in range(9000)]
    rows += [(None, None, None, None, None, None, None), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    by_source = {}
    for r in got:
        assert r["copies"] <= 3 and (r["size"] or not r["copies"])
        by_source.setdefault(r["source"], []).append(r)
    names = sorted(by_source, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    size = {s: sum(r["size"] for r in by_source[s]) for s in names}
    target, open_sources, left = {}, set(names), sum(size.values())
    while True:  # share by weight; whoever is above three times its size stops there
        total = sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if left * weights[s] / total > 3 * size[s]}
        if not above:
            break
        target |= {s: 3 * size[s] for s in above}
        open_sources -= above
        left -= sum(3 * size[s] for s in above)
    target |= {s: left * weights[s] / total for s in open_sources}
    for s in names:
        assert by_source[s][0]["target"] == pytest.approx(target[s])
        assert by_source[s][0]["source_size"] == size[s]
        taken = sum(r["copies"] * r["size"] for r in by_source[s])
        assert abs(taken - target[s]) <= 3000 + 0.01 * target[s]
    again = mixing.mix(docs.repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mixing.mix(docs.limit(0)).count() == 0
    repeated = mixing.mixed_documents(docs.where("doc_id > 5"))
    assert repeated.columns == docs.columns
    assert repeated.where("text = ''").count() == 0


def test_pivotal_rounding_keeps_expected_copies():
    p, rng = np.full(7, 0.3), np.random.default_rng(0)
    rounded = np.array([mixing.pivotal(p, rng.random(7)) for _ in range(4000)])
    assert np.allclose(rounded.sum(axis=1), 2.1)
    assert (((rounded > 1e-6) & (rounded < 1 - 1e-6)).sum(axis=1) <= 1).all()
    assert np.allclose(rounded.mean(axis=0), 0.3, atol=0.04)


def test_quality_of_held_out_documents(spark, sf001):
    rows = jobs.document_quality(spark, sf001).join(jobs.table(spark, sf001, "labels").select("doc_id", "quality"), "doc_id")
    held = rows.where("held_out and quality is not null").collect()
    assert len(held) > 50
    assert sum(r["predicted"] == r["quality"] for r in held) >= 0.95 * len(held)
    odd = documents(spark, [(1, None), (2, ""), (3, "\n \n"), (4, "a" * 300_000), (None, "x y")])
    labels = spark.createDataFrame([(1, 1), (2, None), (9, 0), (None, 1), (4, 7)], "doc_id long, quality int")
    model = quality.fit(odd, labels)
    scores = [r[0] for r in odd.select(quality.scorer(model)("text")).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert quality.fit(odd.limit(0), labels.limit(0)).score(np.zeros((1, len(quality.FEATURES))))[0] == 0.5


def test_language_of_held_out_documents(spark, sf001):
    rows = jobs.document_language(spark, sf001).join(jobs.table(spark, sf001, "documents").select("doc_id", "lang", "text"), "doc_id")
    held = rows.where("held_out and lang is not null and text rlike '[a-z]'").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in held) >= 0.95 * len(held)
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2 for r in held)
    profiles = language.learn(jobs.table(spark, sf001, "documents"))
    odd = documents(spark, [(1, None), (2, ""), (3, "12 34 !?")])
    assert [r[0] for r in odd.select(language.identifier(profiles)("text")).collect()] == [[], [], []]
    two = [r["text"] for lang in ("de", "es") for r in jobs.table(spark, sf001, "documents").where(
        (F.col("lang") == lang) & F.length("text").between(2000, 4000)).orderBy("doc_id").limit(1).collect()]
    assert {name for name, _ in profiles.mixture(" ".join(two))} >= {"de", "es"}
    assert language.learn(odd.limit(0)).mixture("some text") == []


def test_languages_of_long_texts_and_of_repeated_ones_are_learned(spark):
    text = {"de": "der hund und die katze schlafen nicht ", "es": "el perro y la gata no duermen ", "en": "the dog and the cat do not sleep "}
    rows = [("de", text["de"] * 2000)] + [("es", text["es"])] * 3000 + [("en", text["en"] + str(i)) for i in range(50)] + [("fr", None), (None, "x")]
    profiles = language.learn(spark.createDataFrame(rows, "lang string, text string"))
    assert profiles.names == ("de", "en", "es")
    assert [profiles.mixture(t)[0][0] for t in text.values()] == list(text)


def test_token_table_digests(spark, sf0001):
    plain = Tokenizer.from_file(jobs.tokenizer_path("byte_bpe_50k.json"))
    at = 0
    texts = {r["doc_id"]: r["text"] for r in jobs.table(spark, sf0001, "documents").collect()}
    for r in sorted(jobs.token_table(spark, sf0001).collect()):
        ids = plain.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_digests_of_document_tokens(spark, sf0001, reference):
    texts = {r["doc_id"]: r["text"] for r in jobs.table(spark, sf0001, "documents").collect()}
    for r in jobs.document_tokens(spark, sf0001).collect():
        ids = reference.encode_ordinary(texts[r["doc_id"]] or "")
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()
