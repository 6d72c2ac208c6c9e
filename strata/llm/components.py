"""Connected components of a graph given as links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved, with_facts


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b of type long).

    The component is its smallest node.  Each round points every node at the
    smallest neighbour of its neighbour, then joins the neighbours of a node to
    the smallest of them.  Both steps look up per-node minima, which are aggregated
    before they are shuffled, and those of nodes with very many links are sent to the
    links instead, so no node's links meet in one task.
    Links with a null end and links of a node to itself are ignored.
    """
    up = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"), "a", "b")
    edges = saved(up.where("a is not null and b is not null and u > v").select("u", "v").distinct(), "links")
    state = _digest(edges)
    while state[0]:
        lowest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "v")
        pointed_at = edges.groupBy("v").agg(F.count(F.lit(1)).alias("__rows"))
        jumped = with_facts(edges, lowest.join(pointed_at, "v"), "v", state[0]).select("u", F.coalesce("m", "v").alias("v")).distinct()
        lowest = jumped.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("__rows"))
        siblings = with_facts(jumped, lowest, "u", state[0]).where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(siblings.union(lowest.select("u", "m")).distinct(), "links")
        before, state = state, _digest(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _digest(edges: DataFrame) -> tuple[int, int | None]:
    """Number of links and a checksum of them; equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
