"""The version of each key in force at given moments, of a history that may hold overlaps.

A version closes one second before the next starts, so it counts until that second is over.
Versions and moments meet by key and calendar month, never all versions of a key with all of
its moments: a key with a long history spreads over its months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.core import minus_seconds
from tidemark.spec import LoadSpec


def _covers(spec: LoadSpec, moment: Column) -> Column:
    return (F.col(spec.from_col) <= moment) & (moment < minus_seconds(F.col(spec.to_col), -1))


def _month(moment: Column) -> Column:
    return F.trunc(moment.cast("date"), "month")


def _by_month(history: DataFrame, spec: LoadSpec, first: Column, last: Column) -> DataFrame:
    """Each version once per calendar month, ``_month``, that it touches from ``first`` to ``last``."""
    begin = F.greatest(_month(F.col(spec.from_col)), first)
    end = F.least(_month(minus_seconds(F.col(spec.to_col), -1)), last)
    return history.where(F.col(spec.from_col).isNotNull() & (begin <= end)).withColumn(
        "_month", F.explode(F.sequence(begin, end, F.expr("interval 1 month"))))


def _latest(spec: LoadSpec, values: list[str]) -> Column:
    """Of several versions in force: the latest start, then the latest end, then a live one, then
    the greatest values."""
    return F.max(F.struct(spec.from_col, spec.to_col, (F.col(spec.flag_col) == "N").alias("live"), *values))


def at_month_starts(history: DataFrame, spec: LoadSpec, first: str, last: str, values: list[str]) -> DataFrame:
    """(month, key, ``values``) of every key that is live at the start of a month, ``first`` to
    ``last`` (dates).  Versions without a start are never in force; repeated rows count once."""
    months = _by_month(history, spec, F.lit(first).cast("date"), F.lit(last).cast("date"))
    found = (months.where(_covers(spec, F.col("_month").cast("timestamp_ntz")))
             .groupBy(*spec.keys, F.col("_month").alias("month")).agg(_latest(spec, values).alias("v")))
    return found.where("v.live").select("month", *spec.keys, *[f"v.{c}" for c in values])


def with_version(facts: DataFrame, history: DataFrame, spec: LoadSpec, moment: str, values: list[str]) -> DataFrame:
    """``facts`` with ``state``, ``version_from`` and ``values`` of their key's version at ``moment``.

    ``facts`` has the key columns of the history.  state is 'live', 'deleted' for a tombstone, or
    'unknown' without a version, for null keys and null moments; the other columns are then null.
    Every row of ``facts`` comes back once.  A moment that many facts of a key share is looked up once.
    """
    asked = [*spec.keys, moment]
    moments = facts.select(*asked).where(F.col(moment).isNotNull()).distinct().withColumn("_month", _month(F.col(moment)))
    span = moments.agg(F.min("_month").alias("first"), F.max("_month").alias("last")).first()
    first, last = (F.lit(span[c]).cast("date") for c in ("first", "last"))
    versions = _by_month(history.select(*spec.keys, spec.from_col, spec.to_col, spec.flag_col, *values), spec, first, last)
    found = (moments.join(versions, [*spec.keys, "_month"]).where(_covers(spec, F.col(moment)))
             .groupBy(*asked).agg(_latest(spec, values).alias("_version")))
    version = F.col("_version")
    state = F.when(version.isNull(), "unknown").when(version["live"], "live").otherwise("deleted")
    return facts.join(found, asked, "left").select(
        *[facts[c] if c not in asked else F.col(c) for c in facts.columns], state.alias("state"),
        version[spec.from_col].alias("version_from"), *[version[c].alias(c) for c in values])

