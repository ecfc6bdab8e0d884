"""The operators bound to the tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, cap_filters, language, mixing, ngram_join, phrase_trie, pivot_index, quality, sharded_lloyd, suffix_tree_lm, token_files, url_rules
from tidemark.sources.store import work_folder

#: Host and path of a URL, and what the rule says of them.
URL_RULES = (
    ("com", "/", url_rules.ALLOW), ("example.com", "/en/", url_rules.BLOCK), ("www.example.com", "/en/", url_rules.ALLOW),
    ("net", "/es/", url_rules.BLOCK), ("net", "/fr/", url_rules.BLOCK))
#: A document of at least this score counts as good.
GOOD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of equal label, the smallest id of each group marked as kept."""
    return cap_filters.near_vectors(table(spark, folder, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule decides about the URL of each page, and how."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge(pages, rules).withColumnRenamed("url", "judged_url")
    return pages.join(judged, F.col("url").eqNullSafe(F.col("judged_url"))).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding, in whole numbers."""
    vectors = pivot_index.scaled_vectors(table(spark, folder, "embeddings"))
    return pivot_index.top_k(vectors.where("vec_id % 100 = 0"), vectors, 10)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents by their word shingles."""
    return ngram_join.near_documents(table(spark, folder, "documents"))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in a token table written from all texts."""
    path = work_folder(spark, "token-table")
    token_files.write_tokens(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = [v.as_buffer() for v in b.column(2)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array([zlib.crc32(x) for x in ids], pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_tokens(spark, path).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of the ids of each document, and of the bytes they decode to."""
    encoded = byte_bpe.encode_documents(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"), decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that never saw the held-out quarter."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.scorer(model)("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document and its share, learned without the held-out quarter."""
    docs = table(spark, folder, "documents")
    profiles = language.learn(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.identifier(profiles)("text").alias("languages"))
    main = F.get("languages", F.lit(0))
    return found.select("doc_id", "held_out", F.coalesce(main["lang"], F.lit(language.UNDETERMINED)).alias("lang_pred"),
                        F.coalesce(F.least(main["share"], F.lit(1.0)), F.lit(0.0)).alias("score"), "languages")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the nearest of 40 centroids after five rounds."""
    return sharded_lloyd.cluster(table(spark, folder, "embeddings"), k=40, rounds=5, seed=2)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language, counted over all documents."""
    return phrase_trie.collocations(table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, by a model that never saw a fifth of them."""
    docs = table(spark, folder, "documents")
    unseen = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return suffix_tree_lm.score_texts(docs, ~unseen).select("doc_id", unseen.alias("held_out"), "n_tokens", "n_known",
                                                          "train_tokens", "base_score", "score")
