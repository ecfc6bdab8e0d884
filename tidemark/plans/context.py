"""Per-entity batch context: inputs, spec, watermark, capture and staging of one target."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import capture as cap
from tidemark.operators.batch import key_state
from tidemark.operators.history import open_versions
from tidemark.sources.control import read_watermark
from tidemark.sources.tables import KEY_SLICE_OF, Inputs, read_table
from tidemark.spec import LoadSpec, missing_columns

# Batch time the jobs run at.
BATCH_TS = "2026-07-02 00:00:00"
ACCOUNTS = "acct_history"
HOLDINGS = "holding_history"


class EntityBatch:
    """Everything one batch of one history table reads, built lazily from a folder."""

    def __init__(self, spark: SparkSession, folder: str, target: str = ACCOUNTS,
                 lookback: _dt.timedelta | None = None, inputs: Inputs | None = None) -> None:
        self.spark = spark
        self.inputs = inputs or Inputs(spark, folder)
        self.target = target
        self.lookback = lookback

    @cached_property
    def history(self) -> DataFrame:
        return getattr(self.inputs, self.target)

    @cached_property
    def spec(self) -> LoadSpec:
        return LoadSpec.from_mapping(self.inputs.load_mapping, self.target, self.history.schema)

    @cached_property
    def source(self) -> DataFrame:
        return getattr(self.inputs, self.spec.source_table)

    @cached_property
    def keys_table(self) -> DataFrame:
        return getattr(self.inputs, KEY_SLICE_OF[self.spec.source_table])

    @cached_property
    def watermark(self) -> _dt.datetime:
        return read_watermark(self.inputs.load_control, self.target)

    @cached_property
    def captured(self) -> DataFrame:
        return cap.capture(self.source, self.watermark, self.lookback, self.spec.update_col, self.spec.create_col)

    @cached_property
    def mapped(self) -> DataFrame:
        """Captured rows in history names and types, complete keys only, repeats kept."""
        return cap.mapped(self.captured, self.spec).where(cap.complete_key(self.spec.keys))

    @cached_property
    def staged(self) -> DataFrame:
        return cap.stage(self.captured, self.spec)

    @cached_property
    def key_slice(self) -> DataFrame:
        return cap.key_slice(self.keys_table, self.spec)

    def state(self, with_slice: bool = False, with_source: bool = False, open_only: bool = False) -> DataFrame:
        h = open_versions(self.history, self.spec) if open_only else self.history
        src_keys = None
        if with_source:
            src_keys = cap.key_slice(self.source, self.spec)
        return key_state(h, self.mapped, self.spec,
                         key_slice=self.key_slice if with_slice else None,
                         source_keys=src_keys)

    def missing_columns(self) -> list[str]:
        """Mapped or technical columns that the stored tables lack, by the files' own schemas."""
        stored = [read_table(self.spark, self.inputs.folder, name, declared=False).schema
                  for name in (self.spec.source_table, self.target)]
        return missing_columns(self.spec, *stored)

    def loadable(self) -> bool:
        """Whether the tables of this load exist and hold every mapped column."""
        try:
            return self.spec.source_table in KEY_SLICE_OF and bool(self.keys_table.schema) and not self.missing_columns()
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
