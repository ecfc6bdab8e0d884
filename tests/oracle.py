"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0.0:
            return 0.0
        return float(f"{v:.10g}")
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.10g}")
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def _pair_up(extra: Counter, missing: Counter) -> bool:
    """True when leftover rows differ only by float rounding (sums in another order)."""
    left = list(extra.elements())
    right = list(missing.elements())
    if len(left) != len(right):
        return False
    for row in left:
        for i, cand in enumerate(right):
            if len(cand) == len(row) and all(_close(x, y) for x, y in zip(row, cand)):
                del right[i]
                break
        else:
            return False
    return True


def assert_same(df, sql: str, folder: str) -> None:
    cols, expected = duck_rows(sql, folder)
    got = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    a, b = normalized(got), normalized(expected)
    if a != b and not _pair_up(a - b, b - a):
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(f"{sum((a - b).values())} extra, {sum((b - a).values())} missing;\n"
                             f"extra: {extra}\nmissing: {missing}")
