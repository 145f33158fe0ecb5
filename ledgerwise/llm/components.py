"""Connected components of a graph of links, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import stored


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them (and the node).

    ``edges`` are (node, other) rows.  A large star moves the neighbours above the
    node, a small star the node and its neighbours below it.
    """
    least = edges.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    moved = edges.join(least, "node")
    if large:
        return moved.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return (
        moved.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        .unionAll(least.select("node", F.col("least").alias("other")))
    )


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node reachable from every linked node: (node, component).

    ``links`` may hold repeated and reversed pairs, links of a node to itself and
    nulls; only nodes with a link to another node are returned.  Each round is a
    join and two aggregations over the links, written to the shared work folder.
    """
    pair = F.col(a), F.col(b)
    edges = stored(
        links.where(pair[0] != pair[1])
        .select(F.greatest(*pair).alias("node"), F.least(*pair).alias("other")).distinct(),
        "links",
    )
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _stars(both, large=True).where("node != other").distinct()
        edges = stored(_stars(large, large=False).where("node != other").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select("node", F.col("other").alias("component")).unionAll(
        edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    )
