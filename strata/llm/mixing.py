"""Mixing sources to target weights by budgets handed down a tree."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved, with_facts
from strata.llm.tree_shares import spread_budget

SEED = 17
MAX_EPOCHS = 4
#: Up to this many leaves are planned at once and the plan is sent to every task; more are planned by Spark jobs.
MAX_LEAVES = 100_000
#: Parts of the hash order of a leaf; the exact end of its selection is sought in one of them.
PART_BITS = 12

WORDS = r"[^ \t\n\x0B\f\r]+"

#: Targets for a corpus in several languages; languages without a weight count as one each.
CORPUS_WEIGHTS = {"lang": {"en": 8.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def corpus_levels(collections: int = 4) -> dict[str, Column]:
    """Domain, language and source of a table with columns lang and source.

    Such a table names no domain, so sources are grouped into ``collections`` by a
    checksum of their name.
    """
    name = F.coalesce(F.col("source"), F.lit("")).cast("binary")
    return {"domain": F.concat(F.lit("collection"), F.crc32(name) % collections), "lang": F.col("lang"), "source": F.col("source")}


def share_out(amount: float, weights: Sequence[float], limits: Sequence[float]) -> list[float]:
    """``amount`` split by ``weights``, none above its limit; what one cannot take goes to the others by weight."""
    shares = [0.0] * len(weights)
    open_ = [i for i, w in enumerate(weights) if w > 0 and limits[i] > 0]
    while open_ and amount > 1e-9:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if shares[i] + amount * weights[i] / total >= limits[i]]
        if not full:
            for i in open_:
                shares[i] += amount * weights[i] / total
            return shares
        for i in full:
            amount -= limits[i] - shares[i]
            shares[i] = limits[i]
        open_ = [i for i in open_ if i not in set(full)]
    return shares


def leaf_budgets(
    tokens: Mapping[tuple, int],
    budget: float,
    weights: Sequence[Mapping[str | None, float]],
    max_epochs: int = MAX_EPOCHS,
) -> dict[tuple, float]:
    """Tokens to take from each leaf of the tree whose paths are the keys of ``tokens``.

    The budget is handed down level by level.  ``weights`` has the weights of each
    level's values; siblings share by weight, and a value without one has weight 1.
    No leaf gives more than ``max_epochs`` times its tokens.  What it cannot give
    its siblings take over, and only what all of them cannot give goes to the
    siblings of their parent.
    """

    def down(paths: list[tuple], level: int, amount: float) -> dict[tuple, float]:
        if level == len(weights):
            return dict.fromkeys(paths, amount)
        below: dict[str | None, list[tuple]] = {}
        for path in paths:
            below.setdefault(path[level], []).append(path)
        limits = [limit(group, level + 1) for group in below.values()]
        shares = share_out(amount, [weights[level].get(v, 1.0) for v in below], limits)
        return {p: x for group, share in zip(below.values(), shares, strict=True) for p, x in down(group, level + 1, share).items()}

    def limit(paths: list[tuple], level: int) -> float:
        """What a node can give; values of weight 0 give nothing."""
        return sum(max_epochs * tokens[p] for p in paths
                   if all(weights[i].get(p[i], 1.0) > 0 for i in range(level, len(weights))))

    return down(sorted(tokens, key=repr), 0, budget)


def leaf_targets(tokens: Mapping[tuple, int], weights: Sequence[Mapping[str | None, float]]) -> dict[tuple, float]:
    """What each leaf would hold if all ``tokens`` were spread by ``weights``, or all it has where that is less."""
    total = sum(tokens.values())
    return {p: min(x, tokens[p]) for p, x in leaf_budgets(tokens, total, weights, total + 1).items()}


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str | None, float]],
    budget_share: float | None = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` mixed to ``weights``: all its columns, with __epoch (from 0) and __tokens.

    ``levels`` names the levels of the tree, from the top, and gives each one's
    column; null is a value of its own.  ``weights`` has the weights of a level's
    values (see :func:`leaf_budgets`).  The budget is ``budget_share`` times all
    tokens (words between ASCII white space) of ``docs``.  Without a share no
    document is repeated, and a leaf loses only what exceeds its target (see
    :func:`leaf_targets`).

    A leaf puts its documents in a new seeded order for each epoch.  It gives whole
    epochs while its budget lasts, then the longest run from the start of the next
    epoch that fits what is left.  A document taken in several epochs has as many
    rows.  Null and empty texts have no tokens and go with the run they stand in.
    Rows that share a doc_id (or have none) stand at one place of the order, so a leaf
    takes all of them or none; repeated rows each count.  Columns of ``docs`` named
    __epoch or __tokens give way to the new ones, and other names are free.
    """
    path = F.array(*[c.cast("string") for c in levels.values()])
    counted = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    # The columns of docs travel under numbers, so their names can't meet those used here.
    own = {f"__column{i}": c for i, c in enumerate(docs.columns) if c not in ("__epoch", "__tokens")}
    rows = docs.select("doc_id", path.alias("__path"), counted.alias("__tokens"), *[F.col(f"`{c}`").alias(x) for x, c in own.items()])
    narrow = saved(rows.select("doc_id", "__path", "__tokens"), "leaf_tokens")
    spark = docs.sparkSession
    by_level = [weights.get(x, {}) for x in levels]
    leaves = narrow.groupBy("__path").agg(F.sum("__tokens").alias("n"), F.count(F.lit(1)).alias("__rows"))
    sizes = leaves.limit(MAX_LEAVES + 1).collect()
    few = len(sizes) <= MAX_LEAVES
    if few:
        tokens = {tuple(r["__path"]): r.n for r in sizes}
        if budget_share is None:
            budgets = leaf_targets(tokens, by_level)
        else:
            budgets = leaf_budgets(tokens, budget_share * sum(tokens.values()), by_level, max_epochs)
        plan = [(list(p), *map(int, divmod(round(b), tokens[p]) if tokens[p] else (1, 0))) for p, b in budgets.items()]
        whole = spark.createDataFrame(plan, "__path array<string>, __whole int, __rest long")
    else:
        leaves = saved(leaves, "leaves")
        total, n_rows = leaves.agg(F.sum("n"), F.sum("__rows")).first()
        if budget_share is None:
            spread = spread_budget(leaves, total, by_level, total + 1).withColumn("__budget", F.least("__budget", "n"))
        else:
            spread = spread_budget(leaves, budget_share * total, by_level, max_epochs)
        spread = spread.withColumn("__budget", F.bround("__budget").cast("long"))
        whole = saved(spread.selectExpr(
            "__path", "if(n > 0, __budget div n, 1L)::int as __whole", "if(n > 0, __budget % n, 0L) as __rest"), "leaf_plan")

    def told(df: DataFrame, facts: DataFrame) -> DataFrame:
        """``df`` with what ``facts`` tells of each row's leaf."""
        if few:
            return df.join(F.broadcast(facts), "__path", "left")
        return with_facts(df, facts.join(leaves.select("__path", "__rows"), "__path"), "__path", n_rows)

    # The order of an epoch is that of a hash, so its selection ends at one hash value.
    def ordered(df: DataFrame) -> DataFrame:
        place = F.xxhash64("doc_id", F.lit(seed), "__whole")
        return told(df, whole).withColumn("__place", place).withColumn(
            "__part", F.shiftright("__place", 64 - PART_BITS)
        )

    parts = ordered(narrow).groupBy("__path", "__part").agg(F.sum("__tokens").alias("n"), F.first("__rest").alias("__rest"))
    parts = parts.withColumn("upto", F.expr("sum(n) over (partition by __path order by __part)"))
    last_part = parts.where("upto > __rest").groupBy("__path").agg(
        F.min("__part").alias("__last"), F.min(F.struct("__part", (F.col("__rest") - F.col("upto") + F.col("n")).alias("left"))).alias("at")
    )
    last_part = last_part.select("__path", "__last", F.col("at.left").alias("__left"))
    last_part = saved(last_part, "last_parts")
    inside = told(ordered(narrow), last_part).where("__part = __last")
    ends = (
        inside.groupBy("__path", "__place", "__left").agg(F.sum("__tokens").alias("n"))
        .withColumn("upto", F.expr("sum(n) over (partition by __path order by __place)"))
        .where("upto <= __left").groupBy("__path").agg(F.max("__place").alias("__end"))
    )
    ends = saved(last_part.join(ends, "__path", "left").select("__path", "__last", "__end"), "selection_ends")
    chosen = F.expr("__last is null or __part < __last or (__part = __last and __place <= __end)")
    times = F.col("__whole") + F.when((F.col("__rest") > 0) & chosen, 1).otherwise(0)
    mixed = told(ordered(rows), ends).withColumn("__times", times).where("__times > 0")
    return mixed.select(*[F.col(x).alias(c) for x, c in own.items()], F.explode(F.expr("sequence(0, __times - 1)")).alias("__epoch"), "__tokens")
