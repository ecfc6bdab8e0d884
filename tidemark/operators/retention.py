"""Take personal data out of a history once the accounts it belongs to are long gone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.core import ts
from tidemark.operators.history import is_open
from tidemark.spec import LoadSpec


def erase_deleted(history: DataFrame, spec: LoadSpec, personal: tuple[str, ...], before: _dt.datetime | str) -> DataFrame:
    """``history`` with the ``personal`` columns null in every version of keys deleted before ``before``.

    A key is due if it has an open version and each of them is a tombstone that starts earlier.  A null start
    or closed versions only keep a key from being due.  Every row stays, repeats included.
    """
    k = list(spec.keys)
    long_gone = F.coalesce((F.col(spec.flag_col) == "Y") & (F.col(spec.from_col) < ts(before)), F.lit(False))
    due = history.where(is_open(spec)).groupBy(*k).agg(F.min(long_gone).alias("_due")).where("_due")
    values = [F.when(F.col("_due").isNull(), F.col(c)).alias(c) if c in personal else F.col(c) for c in spec.history_columns]
    return history.join(due, k, "left").select(*values)
