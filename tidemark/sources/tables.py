"""Declared schemas of the load inputs and a reader that enforces them.

Reading with a declared schema (instead of inferring it) makes a batch refuse files
whose columns changed type, and lets the scan prune to the projected columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


_TS = TimestampNTZType()
_S = StringType()
_L = LongType()
_D = DoubleType()

SCHEMAS: dict[str, StructType] = {
    "acct_source": _schema(
        ("acct_id", _L), ("br_code", _S), ("holder_nm", _S), ("email_addr", _S), ("acct_status", _S),
        ("tier_cd", _S), ("credit_lim", _D), ("remarks", _S), ("src_system", _S),
        ("create_dt", _TS), ("update_dt", _TS),
    ),
    "acct_history": _schema(
        ("account_id", _L), ("branch_code", _S), ("holder_name", _S), ("email", _S), ("status", _S),
        ("tier", _S), ("credit_limit", _D), ("notes", _S),
        ("effective_from", _TS), ("effective_to", _TS), ("deleted_flg", _S),
    ),
    "acct_keys": _schema(("acct_id", _L)),
    "holding_source": _schema(
        ("book_id", _L), ("instrument_id", _L), ("qty", _D), ("avg_cost", _D), ("ccy", _S),
        ("custodian", _S), ("create_dt", _TS), ("update_dt", _TS),
    ),
    "holding_history": _schema(
        ("book_id", _L), ("instrument_id", _L), ("quantity", _D), ("avg_cost", _D), ("currency", _S),
        ("custodian", _S), ("effective_from", _TS), ("effective_to", _TS), ("deleted_flg", _S),
    ),
    "holding_keys": _schema(("book_id", _L), ("instrument_id", _L)),
    "load_control": _schema(("table_name", _S), ("max_update_dt", _TS)),
    "load_mapping": _schema(
        ("target_table", _S), ("source_table", _S), ("position", IntegerType()),
        ("target_column", _S), ("source_column", _S), ("is_key", BooleanType()),
    ),
}

# Account changes as they were delivered, one file after another; columns as in the source.
DELIVERIES = ("acct_changes_1", "acct_changes_2", "acct_changes_3")
SCHEMAS |= {name: SCHEMAS["acct_source"] for name in DELIVERIES}

# Declared keys of the history tables (Parquet cannot declare primary keys).
HISTORY_KEYS = {"acct_history": ("account_id",), "holding_history": ("book_id", "instrument_id")}

# Key-slice table of each source table (full key read taken after the snapshot).
KEY_SLICE_OF = {"acct_source": "acct_keys", "holding_source": "holding_keys"}


def table_path(folder: str, name: str) -> str:
    """Location of a table: ``<folder>/<name>.parquet`` (file or directory)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = True) -> DataFrame:
    """Read one input table, with its declared schema when it has one."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Inputs:
    """Lazy access to the tables of one input folder: ``Inputs(spark, folder).acct_source``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
