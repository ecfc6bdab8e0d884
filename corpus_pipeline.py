"""From raw documents to token ids: a chain of corpus operators.

Each stage takes the documents that the one before it kept, as written to Parquet, and returns
documents with the same columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, jobs, language, mixing, ngram_join, quality
from tidemark.llm.shared import settle

#: A document whose main language has a smaller share is taken for a jumble of languages.
LEAST_SHARE = 0.4


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  Labels of documents that are gone are not used."""
    score = quality.scorer(quality.fit(docs, jobs.table(spark, sf_dir, "labels")))
    return docs.where(score("text") >= jobs.GOOD)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language of their own; texts without letters go."""
    languages = language.identifier(language.learn(docs))("text")
    return docs.where(F.coalesce(F.get(languages, F.lit(0))["share"], F.lit(0.0)) >= LEAST_SHARE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return ngram_join.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources come near their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_documents(docs, jobs.tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("near-duplicates", keep_one_of_each),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
