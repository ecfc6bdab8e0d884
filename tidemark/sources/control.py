"""The control table: one high-water mark (``max_update_dt``) per history table.

A batch reads exactly one scalar from it, the watermark of its own target, so the
capture filter is a literal that Parquet and JDBC scans can push down.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.core import FLOOR_TEXT, change_ts, ts

FLOOR = _dt.datetime(1900, 1, 1)


def read_watermark(control: DataFrame, table_name: str) -> _dt.datetime:
    """Stored watermark of ``table_name`` (name compared exactly); floor when absent or null.

    ``table_name`` is unique in the control table, so at most one row reaches the driver.
    """
    rows = (
        control.where(F.col("table_name") == F.lit(table_name))
        .where(F.col("max_update_dt").isNotNull())
        .agg(F.max("max_update_dt").alias("w"))
        .collect()
    )
    value = rows[0]["w"] if rows else None
    return value if value is not None else FLOOR


def watermark_text(control: DataFrame, mapping: DataFrame) -> DataFrame:
    """Watermark of every mapped history table as the text a batch filters on.

    Postgres-style text: 'yyyy-MM-dd HH:mm:ss', fractional seconds only when non-zero.
    """
    targets = mapping.select(F.col("target_table").alias("table_name")).distinct()
    stored = control.select("table_name", "max_update_dt")
    return targets.join(stored, "table_name", "left").select(
        "table_name",
        F.coalesce(F.col("max_update_dt").cast("string"), F.lit(FLOOR_TEXT)).alias("watermark"),
    )


def _source_high_marks(mapping: DataFrame, sources: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame | None:
    """Greatest change time over rows with complete keys, per mapped target table."""
    parts = []
    for source_table, (df, key_cols) in sources.items():
        complete = F.lit(True)
        for k in key_cols:
            complete = complete & F.col(k).isNotNull()
        parts.append(
            df.where(complete)
            .agg(F.max(change_ts()).alias("high"))
            .select(F.lit(source_table).alias("source_table"), "high")
        )
    if not parts:
        return None
    highs = parts[0]
    for p in parts[1:]:
        highs = highs.unionByName(p)
    targets = mapping.select("target_table", "source_table").distinct()
    return targets.join(highs, "source_table", "left").select("target_table", "high")


def register_missing(control: DataFrame, mapping: DataFrame,
                     sources: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Insert-if-absent a control row for each mapped target table.

    The new row holds the greatest change time of its source (complete keys only) or
    the floor.  Existing rows, whatever their name or value, are kept as stored.
    """
    highs = _source_high_marks(mapping, sources)
    missing = (
        mapping.select(F.col("target_table").alias("table_name")).distinct()
        .join(control.select("table_name"), "table_name", "left_anti")
    )
    added = missing.join(highs.withColumnRenamed("target_table", "table_name"), "table_name", "left").select(
        "table_name", F.coalesce(F.col("high"), ts(FLOOR_TEXT)).alias("max_update_dt")
    )
    return control.select("table_name", "max_update_dt").unionByName(added)


def advance(control: DataFrame, table_name: str, staged: DataFrame,
            update_col: str = "update_dt", create_col: str = "create_dt") -> DataFrame:
    """Control table after a batch: the target's row takes the greatest staged change time.

    When nothing was staged the stored value stays; the row is added if absent.  The new
    value is a one-row aggregate, combined with the control rows by a union and a
    group-by on the (unique) table name, never through the driver.
    """
    new_high = staged.agg(F.max(change_ts(update_col, create_col)).alias("high")).select(
        F.lit(table_name).alias("table_name"), F.lit(None).cast("timestamp_ntz").alias("max_update_dt"),
        "high", F.lit(1).alias("_new"),
    )
    old = control.select("table_name", "max_update_dt", F.lit(None).cast("timestamp_ntz").alias("high"),
                         F.lit(0).alias("_new"))
    merged = old.unionByName(new_high).groupBy("table_name").agg(
        F.max(F.when(F.col("_new") == 0, F.lit(1))).alias("_had_row"),
        F.max(F.when(F.col("_new") == 0, F.col("max_update_dt"))).alias("old"),
        F.max("high").alias("high"),
    )
    value: Column = F.when(F.col("table_name") == F.lit(table_name),
                           F.coalesce(F.col("high"), F.col("old"))).otherwise(F.col("old"))
    keep = F.col("_had_row").isNotNull() | (F.col("table_name") == F.lit(table_name))
    return merged.where(keep).select("table_name", value.alias("max_update_dt"))


def orphans(control: DataFrame, mapping: DataFrame) -> DataFrame:
    """Control rows no mapping uses, mapped tables without a control row, rows never loaded."""
    targets = mapping.select(F.col("target_table").alias("table_name")).distinct()
    names = control.select("table_name")
    no_mapping = names.join(targets, "table_name", "left_anti").select("table_name", F.lit("no_mapping").alias("issue"))
    no_control = targets.join(names, "table_name", "left_anti").select("table_name", F.lit("no_control_row").alias("issue"))
    never = control.where(F.col("max_update_dt").isNull()).select("table_name", F.lit("never_loaded").alias("issue"))
    return no_mapping.unionByName(no_control).unionByName(never).distinct()
