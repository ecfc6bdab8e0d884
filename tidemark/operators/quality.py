"""Data-quality operators: key profiles, schema contracts and cosmetic-change detection."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DataType, StringType

from tidemark.operators.capture import complete_key

TECHNICAL = ("create_dt", "update_dt", "effective_from", "effective_to", "deleted_flg")


def key_profile(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """rows, null-key rows, distinct keys, duplicate-key groups and rows, exact repeat rows.

    One scan and one chain of aggregates: rows grouped by all their columns (copies
    counted), those grouped by key (keys with a null part form groups of their own and
    are counted apart), then one global row.  Every step is an ordinary aggregate
    combined map-side, so a hot key or a row repeated millions of times costs one partial
    row per input partition.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(*keys).agg(F.sum("_copies").alias("n"), F.count(F.lit(1)).alias("d"))
    full = complete_key(keys)
    dup = full & (F.col("n") > 1)
    stats = per_key.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~full, F.col("n"))).alias("null_key_rows"),
        F.sum("d").alias("distinct_rows"),
        F.count(F.when(full, 1)).alias("distinct_keys"),
        F.count(F.when(dup, 1)).alias("duplicate_key_groups"),
        F.sum(F.when(dup, F.col("n"))).alias("duplicate_key_rows"),
    )
    zero = F.lit(0)
    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), zero).cast("bigint").alias("rows"),
        F.coalesce(F.col("null_key_rows"), zero).cast("bigint").alias("null_key_rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        F.col("duplicate_key_groups").cast("bigint").alias("duplicate_key_groups"),
        F.coalesce(F.col("duplicate_key_rows"), zero).cast("bigint").alias("duplicate_key_rows"),
        (F.coalesce(F.col("rows"), zero) - F.coalesce(F.col("distinct_rows"), zero)).cast("bigint")
        .alias("exact_repeat_rows"),
    )


def key_text(cols: list[str], sep: str = "|") -> Column:
    """Key as decimal digits, parts joined by ``sep``, null parts as empty text."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


# Lossless casts between atomic types, by simple type name (widening only).
_WIDENS = {
    "tinyint": {"smallint", "int", "bigint", "float", "double", "string"},
    "smallint": {"int", "bigint", "float", "double", "string"},
    "int": {"bigint", "double", "string"},
    "bigint": {"string"},
    "float": {"double", "string"},
    "double": {"string"},
    "date": {"timestamp", "timestamp_ntz", "string"},
    "timestamp_ntz": {"string"},
    "boolean": {"string"},
}


def lossless_cast(source: DataType, target: DataType) -> bool:
    s, t = source.simpleString(), target.simpleString()
    return s == t or t in _WIDENS.get(s, set())


def role_of(column: str, keys: set[str], business: set[str]) -> str:
    if column in keys:
        return "key"
    if column in business:
        return "business"
    if column in TECHNICAL:
        return "technical"
    return "unmapped"


def cosmetic_form(text: Column) -> Column:
    """Text with cosmetic differences removed: Unicode NFC, outer white space trimmed,
    inner runs of white space made one blank, case folded.  Null stays null.

    Arrow-batched; the function is built here so that executors receive it by value
    and need nothing but the standard library.
    """
    def fold(texts: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        spaces = _re.compile(r"\s+")
        return texts.map(lambda s: spaces.sub(" ", _ud.normalize("NFC", s).strip()).casefold(),
                         na_action="ignore")

    return pandas_udf(fold, StringType())(text)
