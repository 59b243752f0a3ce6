"""Connected components of a large graph, as repeated Spark joins.

Alternates two rewirings until nothing changes: every node hands its larger
neighbours to its smallest one, then its smaller neighbours.  Each turn keeps
components intact and flattens them towards stars around their smallest node,
in about as many turns as the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored


def _rewired(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to the smallest of all."""
    both = edges.union(edges.select("b", "a")) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two bigint columns, in any order and with repeats.

    Returns ``node`` and ``component`` (the smallest node it is connected to)
    for every linked node other than the smallest of each component.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges = stored(edges, "components")
    before = _state(edges)
    while True:
        edges = stored(_rewired(_rewired(edges, larger=True), larger=False), "components")
        after = _state(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
