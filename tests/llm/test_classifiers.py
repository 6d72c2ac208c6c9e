"""Quality and toxicity: accuracy on labels that the models have not seen, and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import queries, quality, toxicity
from strata.llm.toxicity import maximal_segments


@pytest.fixture(scope="module")
def labelled_dir(data_root):
    path = os.path.join(data_root, "sf0.1")
    if not os.path.isdir(path):
        pytest.skip("test tables sf0.1 are not under TEST_DATA_DIR")
    return path


@pytest.mark.parametrize("query, mark, recall", [(queries.quality_scores, "quality", 0.85), (queries.toxicity_scores, "toxic", 0.85)])
def test_held_out_accuracy(spark, labelled_dir, query, mark, recall):
    labels = spark.read.parquet(f"{labelled_dir}/labels.parquet")
    scored = query(spark, labelled_dir).where("held_out").join(labels, "doc_id")
    n = {(r[mark], r.predicted): r["count"] for r in scored.groupBy(mark, "predicted").count().collect()}
    bad = 0 if mark == "quality" else 1
    assert n.get((bad, bad), 0) >= recall * (n.get((bad, bad), 0) + n.get((bad, 1 - bad), 0))
    assert n.get((1 - bad, bad), 0) <= 0.01 * n[1 - bad, 1 - bad]


def slow_segments(scores):
    """Maximal segments by their definition: the best run, then the same on both sides of it."""
    best = max(((sum(scores[i:j]), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    a, b = -best[2], -best[2] - best[1]
    return slow_segments(scores[:a]) + [(best[0], a, b - 1)] + [(s, x + b, y + b) for s, x, y in slow_segments(scores[b:])]


def test_segments_match_their_definition():
    import random

    rng = random.Random(8)
    for _ in range(300):
        scores = [rng.choice([-1.0, -1.0, 1.5, 2.25, 4.125]) for _ in range(rng.randint(0, 14))]
        places = [i for i, s in enumerate(scores) if s > 0]
        found = maximal_segments([scores[i] for i in places], places, 1.0)
        assert [s for s, _, _ in found] == pytest.approx([s for s, _, _ in slow_segments(scores)])


def labels_of(spark, docs, mark):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias(mark))


def test_odd_rows(spark, documents, odd_rows):
    docs = documents(odd_rows)
    network = quality.fit(docs, labels_of(spark, docs, "quality"))
    model = toxicity.fit(docs, labels_of(spark, docs, "toxic"))
    for scored in (quality.score_documents(docs, network), toxicity.score_documents(docs, model)):
        rows = scored.collect()
        assert len(rows) == len(odd_rows) and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


def test_nothing_to_learn_from(spark, documents):
    docs, labels = documents([(1, "text")]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_documents(docs, quality.fit(docs, labels)).first().score == 0.5
    assert toxicity.score_documents(docs, toxicity.fit(docs, labels)).first().predicted == 0
    assert quality.score_documents(documents([]), None).count() == 0


def test_long_text_scores_as_its_parts_do():
    network = quality.QualityNetwork.random()
    text = bytes(range(32, 127)) * 500
    whole = network.scores([text, b"short"])
    quality.AT_ONCE, usual = 1024, quality.AT_ONCE
    try:
        assert network.scores([text, b"short"]) == pytest.approx(whole)
    finally:
        quality.AT_ONCE = usual


def test_quality_is_learnt_from_whole_texts(spark, documents, monkeypatch):
    texts = ["a good word " * 5_000, "a good word " * 5_000 + "and a bad end"]
    seen = []
    monkeypatch.setattr(quality, "train", lambda bodies, marks: seen.extend(zip(bodies, marks)))
    quality.fit(documents(enumerate(texts)), spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int"))
    assert sorted(seen) == sorted((t.encode(), 1 - i) for i, t in enumerate(texts))


def test_parts_of_long_texts_train_the_same_network(monkeypatch):
    texts = [b"some words and others " * n + mark * 40 for n, mark in ((1, b"A"), (300, b"B"), (2, b"C"), (150, b"D"))]
    marks = np.array([1, 0, 1, 0], "f4")
    whole = quality.train(texts, marks, epochs=2)
    monkeypatch.setattr(quality, "AT_ONCE", 512)
    parts = quality.train(texts, marks, epochs=2)
    assert parts.scores(texts) == pytest.approx(whole.scores(texts), abs=1e-3)
