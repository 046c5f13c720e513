"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewright.sources.tables import reliable_checkpoint


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum of their hashes, which stay the same once the links do."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``edges``, whose columns are ``a`` and ``b``.

    Alternates two steps until nothing changes. The first links each node's
    larger neighbours to its least neighbour; the second links a node and its
    smaller neighbours to the least of them. Both keep the components as they are,
    and the number of rounds grows with the logarithm of the longest chain. A node
    with very many neighbours costs one pre-aggregated minimum and a join that can
    be split. Rows with a null are ignored; an edge from a node to itself makes it
    a component of its own.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null")
    alone = edges.where("a = b").select(F.col("a").alias("node"))
    links = reliable_checkpoint(edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
        links = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        links = (
            links.join(least, "high")
            .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
            .select("link.*").where("high != low").distinct()
        )
        links = reliable_checkpoint(links, "links")
        before, state = state, _state(links)
        if state == before:
            break
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    labelled = nodes.unionByName(roots)
    return labelled.unionByName(alone.distinct().join(labelled, "node", "left_anti").select("node", F.col("node").alias("component")))
