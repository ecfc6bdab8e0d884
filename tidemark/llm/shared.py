"""Helpers that several operators use: tables between steps, and groups read as a stream."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tidemark.sources.store import work_folder

#: A multiplier with well-mixed bits, for hashes of small integers.
ODD_64 = 0x9E3779B97F4A7C15


def settle(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the cluster's shared folder and read them back.

    Cuts the lineage with files that outlive any executor.  The reread table has a known
    size, so Spark can choose broadcasts, and no partitioning, so that adaptive execution
    can split a hot key of a later join.
    """
    spark = rows.sparkSession
    path = work_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stream_groups(rows: DataFrame, keys: list[str], order: list[str],
                  fold: Callable[[pd.DataFrame], pd.DataFrame | None], schema: str) -> DataFrame:
    """Apply ``fold`` to the rows of each key, in order, many small groups per Arrow batch.

    Rows are partitioned and sorted by Spark; a task holds one Arrow batch and one group,
    so callers keep groups bounded by putting a block number into the key.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            k = batch[keys]
            starts = (k != k.shift()).any(axis=1).to_numpy().nonzero()[0].tolist()
            if tail and (tail[-1][keys].iloc[-1] == k.iloc[0]).all():
                starts = starts[1:]
                cut = starts[0] if starts else len(batch)
                tail.append(batch.iloc[:cut])
                if not starts:
                    continue
            done = [pd.concat(tail)] if tail else []
            done += [batch.iloc[a:b] for a, b in zip(starts, starts[1:])]
            tail = [batch.iloc[starts[-1]:]]
            out = [r for g in done if (r := fold(g)) is not None and len(r)]
            if out:
                yield pd.concat(out, ignore_index=True)
        if tail:
            last = fold(pd.concat(tail))
            if last is not None and len(last):
                yield last

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)
