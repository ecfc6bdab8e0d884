"""Load specification: which source feeds which history, by which key, with which columns.

A ``LoadSpec`` is immutable and built once per batch from the column-mapping table
(a handful of metadata rows per target) and, optionally, the history schema so that
staged values can be cast to the history's types before they are compared.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


@dataclass(frozen=True)
class LoadSpec:
    target_table: str
    source_table: str
    # (target column, source) pairs in mapping position order.  A source is the name of a source
    # column or, where there is none of that name, a SQL expression over source columns.
    key_pairs: tuple[tuple[str, str], ...]
    business_pairs: tuple[tuple[str, str], ...]
    create_col: str = "create_dt"
    update_col: str = "update_dt"
    from_col: str = "effective_from"
    to_col: str = "effective_to"
    flag_col: str = "deleted_flg"
    # Target column -> Spark type, used to cast staged values (empty: keep source types).
    target_types: tuple[tuple[str, DataType], ...] = field(default=())

    def __post_init__(self) -> None:
        if not self.key_pairs:
            raise ValueError(f"{self.target_table}: the mapping declares no key column")
        names = [t for t, _ in self.key_pairs + self.business_pairs]
        if len(set(names)) != len(names):
            raise ValueError(f"{self.target_table}: a target column is mapped twice")
        tech = {self.create_col, self.update_col, self.from_col, self.to_col, self.flag_col}
        if tech & set(names):
            raise ValueError(f"{self.target_table}: technical columns cannot be mapped")

    # Names ---------------------------------------------------------------------------
    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(t for t, _ in self.key_pairs)

    @property
    def source_keys(self) -> tuple[str, ...]:
        return tuple(s for _, s in self.key_pairs)

    @property
    def business(self) -> tuple[str, ...]:
        return tuple(t for t, _ in self.business_pairs)

    @property
    def mapped(self) -> tuple[str, ...]:
        """Target columns in mapping position order (keys first when they come first)."""
        return self.keys + self.business

    @property
    def history_columns(self) -> tuple[str, ...]:
        return self.mapped + (self.from_col, self.to_col, self.flag_col)

    @property
    def staged_columns(self) -> tuple[str, ...]:
        return self.mapped + (self.create_col, self.update_col)

    def type_of(self, target: str) -> DataType | None:
        return dict(self.target_types).get(target)

    # Construction --------------------------------------------------------------------
    def with_target_schema(self, schema: StructType) -> "LoadSpec":
        return replace(self, target_types=tuple((f.name, f.dataType) for f in schema.fields if f.name in self.mapped))

    def with_column(self, target: str, source: str) -> "LoadSpec":
        """The same load with one more mapped column, the last one."""
        return replace(self, business_pairs=(*self.business_pairs, (target, source)))

    def key_only(self) -> "LoadSpec":
        """The same load restricted to its key columns (a key-only history)."""
        return replace(self, business_pairs=(), target_types=tuple(t for t in self.target_types if t[0] in self.keys))

    @staticmethod
    def from_mapping(mapping: DataFrame, target_table: str, history_schema: StructType | None = None,
                     **technical: str) -> "LoadSpec":
        """Build the spec of one target from the mapping table.

        ``technical``: own names of the technical columns, for instance ``from_col="valid_from"``.
        Only the mapping rows of that target reach the driver (one per mapped column).
        Rows equal in (target_table, target_column) are copies and count once.
        """
        rows = (
            mapping.where(F.col("target_table") == F.lit(target_table))
            .select("source_table", "position", "target_column", "source_column", "is_key")
            .distinct()
            .collect()
        )
        if not rows:
            raise ValueError(f"no mapping rows for target {target_table!r}")
        by_target: dict[str, object] = {}
        for r in rows:
            by_target.setdefault(r["target_column"], r)
        ordered = sorted(by_target.values(), key=lambda r: (r["position"], r["target_column"]))
        sources = {r["source_table"] for r in ordered}
        if len(sources) != 1:
            raise ValueError(f"{target_table}: mapped from several sources {sorted(sources)}")
        keys = tuple((r["target_column"], r["source_column"]) for r in ordered if r["is_key"])
        business = tuple((r["target_column"], r["source_column"]) for r in ordered if not r["is_key"])
        spec = LoadSpec(target_table, sources.pop(), keys, business, **technical)
        return spec.with_target_schema(history_schema) if history_schema is not None else spec


def source_value(source: str, columns: list[str]) -> Column:
    """What a mapping takes from a source table with these ``columns``: a column, else an expression."""
    return F.col(f"`{source}`") if source in columns else F.expr(source)


def _unresolved(source: str, schema: StructType) -> list[str]:
    """Columns that a mapping's source needs and the schema lacks (the first one of an expression)."""
    try:
        SparkSession.active().createDataFrame([], schema).select(source_value(source, schema.fieldNames()))
    except AnalysisException as e:
        if (e.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            return [e.getMessageParameters()["objectName"].strip("`")]
        raise
    return []


def missing_columns(spec: LoadSpec, source: StructType, history: StructType) -> list[str]:
    """Columns that the mapping or the batch needs and the source or the history schema lacks."""
    lacking = [c for _, s in spec.key_pairs + spec.business_pairs for c in _unresolved(s, source)]
    lacking += [c for c in (spec.create_col, spec.update_col) if c not in source.fieldNames()]
    return ([f"source.{c}" for c in dict.fromkeys(lacking)]
            + [f"history.{c}" for c in spec.history_columns if c not in history.fieldNames()])
