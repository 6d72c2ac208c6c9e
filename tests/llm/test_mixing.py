import random

import pytest
from pyspark.sql import functions as F

from strata.llm.mixing import SEED, leaf_budgets, leaf_targets, mix, share_out
from strata.llm.tree_shares import spread_budget


def test_what_one_cannot_take_goes_to_the_others():
    assert share_out(90, [1, 1, 1], [100, 100, 100]) == [30, 30, 30]
    assert share_out(90, [1, 1, 1], [10, 100, 100]) == [10, 40, 40]
    assert share_out(90, [2, 1, 0], [10, 20, 99]) == [10, 20, 0]


def test_siblings_take_over_before_their_parent_does():
    tokens = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 100}
    budgets = leaf_budgets(tokens, 100, [{}, {}], max_epochs=1)
    assert budgets == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 50}
    budgets = leaf_budgets({("a", "x"): 10, ("b", "x"): 100}, 100, [{}, {}], max_epochs=1)
    assert budgets == {("a", "x"): 10, ("b", "x"): 90}


def table(spark):
    rows = [(i, " ".join(["w"] * (i % 7 + 1)), ["en", "de", None][i % 3], i) for i in range(900)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long")


def test_each_leaf_gives_its_budget(spark):
    docs = table(spark)
    mixed = mix(docs, {"lang": F.col("lang")}, {"lang": {"en": 6.0, "de": 1.0, None: 1.0}}, budget_share=1.0)
    assert mixed.columns == [*docs.columns, "__epoch", "__tokens"]
    total = docs.selectExpr("sum(size(split(text, ' ')))").first()[0]
    taken = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum("__tokens").alias("n")).collect()}
    for lang, share in (("en", 6 / 8), ("de", 1 / 8), (None, 1 / 8)):
        assert total * share - 7 <= taken[lang] <= total * share + 1
    epochs = {r["__epoch"]: r.n for r in mixed.where("lang = 'en'").groupBy("__epoch").agg(F.countDistinct("doc_id").alias("n")).collect()}
    assert epochs[0] == epochs[1] == 300 and 0 < epochs[2] < 300


def test_same_seed_same_choice(spark):
    def chosen(seed):
        mixed = mix(table(spark), {"lang": F.col("lang")}, {}, budget_share=0.5, max_epochs=1, seed=seed)
        return sorted(r.doc_id for r in mixed.collect())

    assert chosen(1) == chosen(1) != chosen(2)


def test_odd_rows_and_empty_table(documents, odd_rows):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    assert mix(documents(odd_rows), levels, {}, max_epochs=1).count() == len(odd_rows)
    assert mix(documents([]), levels, {}).count() == 0


def test_columns_may_have_any_name(spark):
    names = ["__path", "__tokens", "__epoch", "__whole", "__rest", "__part", "__last", "n", "upto", "__column0"]
    docs = table(spark).limit(50).select("doc_id", "text", "lang", *[F.lit(f"own {x}").alias(x) for x in names])
    mixed = mix(docs, {"lang": F.col("lang")}, {}, max_epochs=1)
    kept = [x for x in names if x not in ("__epoch", "__tokens")]
    assert mixed.columns == ["doc_id", "text", "lang", *kept, "__epoch", "__tokens"]
    assert mixed.count() == 50 and {tuple(r) for r in mixed.select(*kept).collect()} == {tuple(f"own {x}" for x in kept)}


def test_repeated_rows_stay_together(spark):
    docs = table(spark).limit(40)
    mixed = mix(docs.union(docs), {"lang": F.col("lang")}, {}, budget_share=0.5, max_epochs=1)
    assert {r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {2}


WEIGHTS = {"lang": {"en": 6.0, None: 0.5}, "site": {"s1": 3.0, "s2": 0.0}}


def small_sites(spark):
    """Made-up documents of 40 sites, one of which holds a third of them; some texts are empty."""
    rows = [(i, " ".join(["w"] * (i * 7 % 11)), ["en", "de", None][i % 3], f"s{0 if i % 3 == 1 else i % 40}") for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, site string")


def taken(docs, budget_share, max_epochs=2):
    levels = {"lang": F.col("lang"), "site": F.col("site")}
    return sorted((r.doc_id, r["__epoch"]) for r in mix(docs, levels, WEIGHTS, budget_share, max_epochs).collect())


@pytest.mark.parametrize("budget_share", [0.3, 1.7, None])
def test_each_leaf_gives_the_longest_run_that_fits(spark, monkeypatch, budget_share):
    docs = small_sites(spark)
    leaves = {}
    for r in docs.collect():
        leaves.setdefault((r.lang, r.site), {})[r.doc_id] = len(r.text.split())
    tokens = {p: sum(d.values()) for p, d in leaves.items()}
    by_level = list(WEIGHTS.values())
    budgets = leaf_targets(tokens, by_level) if budget_share is None else leaf_budgets(tokens, budget_share * sum(tokens.values()), by_level, 2)
    order = {(r.doc_id, r.e): r.place for r in docs.select("doc_id", F.explode(F.array(*map(F.lit, range(3)))).alias("e"))
             .withColumn("place", F.xxhash64("doc_id", F.lit(SEED), "e")).collect()}
    expected = []
    for path, sizes in leaves.items():
        epoch, left = 0, round(budgets[path])
        while tokens[path] and left >= tokens[path]:
            expected += [(i, epoch) for i in sizes]
            epoch, left = epoch + 1, left - tokens[path]
        for i in sorted(sizes, key=lambda i: order[i, epoch]) if left else []:
            left -= sizes[i]
            if left < 0:
                break
            expected.append((i, epoch))
        if not tokens[path]:
            expected += [(i, 0) for i in sizes]
    assert taken(docs, budget_share) == sorted(expected)
    # The same without a plan that fits one machine.
    monkeypatch.setattr("strata.llm.mixing.MAX_LEAVES", 10)
    assert taken(docs, budget_share) == sorted(expected)


@pytest.mark.parametrize("share", [0.0, 0.4, 1.0, 9.0])
def test_large_trees_are_shared_out_like_small_ones(spark, share):
    rng = random.Random(4)
    tokens = {(rng.choice("abc"), rng.choice([None, "en", "de"]), f"s{i}"): rng.choice([0, 1, 7, 50, 4000]) for i in range(150)}
    weights = [{"a": 5.0}, {None: 0.0, "en": 2.5}, {f"s{i}": float(i % 5) for i in range(60)}]
    budget = share * sum(tokens.values())
    leaves = spark.createDataFrame([(list(p), n, 1) for p, n in tokens.items()], "__path array<string>, n long, __rows long")
    found = {tuple(r["__path"]): r["__budget"] for r in spread_budget(leaves, budget, weights, 3).collect()}
    assert found == pytest.approx(leaf_budgets(tokens, budget, weights, 3), abs=1e-6)
