"""A budget handed down a tree that has too many leaves to plan on one machine."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved, with_facts


def spread_budget(
    leaves: DataFrame, budget: float, weights: Sequence[Mapping[str | None, float]], max_epochs: int
) -> DataFrame:
    """``leaves`` (__path, n tokens, __rows) with __budget, the tokens to take from each of them.

    The rules are those of :func:`strata.llm.mixing.leaf_budgets`, applied to all nodes of
    a level at once.  Only ``weights`` are sent to all tasks.
    """
    total = leaves.count()
    weighted = leaves
    for i, known in enumerate(weights):
        table = leaves.sparkSession.createDataFrame([(v, float(w)) for v, w in known.items()], "__value string, __weight double")
        weighted = weighted.join(F.broadcast(table), F.col("__path")[i].eqNullSafe(F.col("__value")), "left")
        weighted = weighted.withColumn(f"__w{i}", F.greatest(F.coalesce("__weight", F.lit(1.0)), F.lit(0.0))).drop("__value", "__weight")
    weighted = saved(weighted, "weighted_leaves")
    amounts = None
    for i in range(len(weights)):
        gives = F.lit(True)
        for j in range(i, len(weights)):
            gives &= F.col(f"__w{j}") > 0
        nodes = weighted.groupBy(F.slice("__path", 1, i + 1).alias("node")).agg(
            F.first(f"__w{i}").alias("weight"),
            F.sum(F.when(gives, F.col("n").cast("double") * max_epochs).otherwise(0.0)).alias("limit"),
            F.count(F.lit(1)).alias("leaves"),
        ).withColumn("parent", F.slice("node", 1, i))
        if amounts is None:
            nodes = nodes.withColumn("amount", F.lit(float(budget)))
        else:
            nodes = with_facts(nodes, amounts, "parent", total)
        shared = _shared_out(saved(nodes, "tree_nodes"))
        amounts = shared.select(F.col("node").alias("parent"), F.col("share").alias("amount"), F.col("leaves").alias("__rows"))
    budgets = amounts.select(F.col("parent").alias("__path"), F.col("amount").alias("__budget"))
    return leaves.join(budgets, "__path")


def _shared_out(nodes: DataFrame) -> DataFrame:
    """``nodes`` with share: each parent's amount split by weight, none above its limit.

    A child gets its weight times a level that it shares with its siblings, or its limit
    where that is less.  Each round raises the levels to what the children below their
    limits can share, until no further child reaches its limit.  A round at least
    quarters the product of what is left to share and the weight that can still take
    some, so a few rounds do, and each reads one row per node.
    """
    total, reached = nodes.count(), -1
    nodes = nodes.withColumn("level", F.lit(0.0))
    full: Column = F.col("limit") <= F.col("weight") * F.col("level")
    while (now := nodes.where(full).count()) > reached:
        reached = now
        left = F.first("amount") - F.sum(F.when(full, F.col("limit")).otherwise(0.0))
        # Where all children are full, nothing limits the level.
        level = F.coalesce(F.try_divide(left, F.sum(F.when(full, 0.0).otherwise(F.col("weight")))), F.lit(float("inf")))
        levels = nodes.groupBy("parent").agg(F.greatest(F.max("level"), level).alias("level"), F.count(F.lit(1)).alias("__rows"))
        nodes = saved(with_facts(nodes.drop("level"), levels, "parent", total), "tree_levels")
    return nodes.withColumn("share", F.when(full, F.col("limit")).otherwise(F.col("weight") * F.col("level")))
