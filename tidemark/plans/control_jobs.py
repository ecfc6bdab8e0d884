"""Jobs on the control table: read, register, advance and audit the high-water marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.context import ACCOUNTS, EntityBatch
from tidemark.sources import control as ctl
from tidemark.sources.tables import Inputs

SOURCE_KEYS = {"acct_source": ("acct_id",), "holding_source": ("book_id", "instrument_id")}


def watermark_read(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark of each mapped history table as the text a batch filters on."""
    inputs = Inputs(spark, folder)
    return ctl.watermark_text(inputs.load_control, inputs.load_mapping)


def watermark_register(spark: SparkSession, folder: str) -> DataFrame:
    """Control rows after adding a row for each mapped history table that has none."""
    inputs = Inputs(spark, folder)
    sources = {t: (getattr(inputs, t), k) for t, k in SOURCE_KEYS.items()}
    return ctl.register_missing(inputs.load_control, inputs.load_mapping, sources)


def advance_after(control: DataFrame, eb: EntityBatch) -> DataFrame:
    """Control rows after ``eb``'s batch: its target takes the greatest staged change time."""
    spec = eb.spec
    return ctl.advance(control, spec.target_table, eb.staged, spec.update_col, spec.create_col)


def watermark_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Control rows after advancing the account watermark to the latest staged change."""
    eb = EntityBatch(spark, folder, ACCOUNTS)
    return advance_after(eb.inputs.load_control, eb)


def watermark_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Control rows without mapping, mapped tables without control row, tables never loaded."""
    inputs = Inputs(spark, folder)
    return ctl.orphans(inputs.load_control, inputs.load_mapping)
