"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import settle


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b long): nodes share a root exactly when
    a path of links joins them.

    Each round maps every node to the lowest-ranked node of its neighbourhood (ranks are
    hashes, so long chains shrink by a constant factor) and replaces links by the links
    between images.  A hub's minimum is combined map-side, and a hub's links are joined
    from stored tables, where adaptive execution splits a hot key.  Loops and repeated
    links are ignored; links with a null end are dropped; no links give no rows.
    """
    edges = settle(links.select(F.col("a").cast("long"), F.col("b").cast("long"))
                   .where("a <> b").distinct(), "links")
    roots = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(c).alias("r"), F.col(c).alias("v"))
        image = settle(both.groupBy(F.col("a").alias("node"))
                       .agg(F.least(F.min(rank("b")), F.min(rank("a")))["v"].alias("image")), "images")
        ends = image.select(F.col("node").alias("b"), F.col("image").alias("to"))
        starts = image.select(F.col("node").alias("a"), F.col("image").alias("from"))
        edges = settle(edges.join(starts, "a").join(ends, "b")
                       .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b"))
                       .where("a <> b").distinct(), "links")
        if roots is None:
            roots = image.select("node", F.col("image").alias("root"))
        else:
            step = image.select(F.col("node").alias("root"), "image")
            roots = settle(roots.join(step, "root", "left")
                           .select("node", F.coalesce("image", "root").alias("root")), "roots")
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
