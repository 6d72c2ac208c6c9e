import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.llm.embedding_dedup import _meetings, linked_in_cell, may_link, near_vectors
from tests.test_plans import _plan

ODD = [(900, None), (901, []), (902, [0.0] * 8), (903, [1.0] * 7 + [None]), (904, [float("nan")] + [1.0] * 7),
       (905, [float("inf")] + [1.0] * 7), (906, [1.0, 2.0]), (None, [5.0] * 8)]


def brute_force(rows):
    sound = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    near = {n: [m for m, (_, w) in enumerate(sound) if m != n and len(v) == len(w)
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.9] for n, (_, v) in enumerate(sound)}
    out = [(i, 0, i) for i, v in rows if not (v and None not in v and np.isfinite(v).all() and any(v))]
    for n, (i, _) in enumerate(sound):
        seen, todo = {n}, [n]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        out.append((i, len(near[n]), min((sound[m][0] for m in seen if sound[m][0] is not None), default=None)))
    return out


@pytest.mark.parametrize("cell_rows", [4096, 20])
def test_links_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(scale=0.25, size=8)).tolist()) for i in range(240)]
    rows += [(300 + i, rows[0][1]) for i in range(30)] + ODD
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, node int")
    found = near_vectors(table, cell_rows=cell_rows).collect()
    assert sorted(str(tuple(r)[:3]) for r in found) == sorted(map(str, brute_force(rows)))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_signed_zeros_are_equal(spark):
    rows = [(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (3, [0.0, 1.0]), (3, [1.0, -0.0]), (4, None), (4, None)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (3, 2, 1, False), (4, 0, 4, True), (4, 0, 4, True)]


def test_rows_find_their_links_without_moving_vectors(spark):
    table = spark.range(50).selectExpr("id as vec_id", "array(cos(id), sin(id)) as embedding")
    joined = [line for line in _plan(near_vectors(table)).splitlines() if "FileScan parquet" in line]
    assert joined and not any("array<" in line for line in joined)


def test_vectors_go_once_to_a_pair_of_groups(spark):
    rng = np.random.default_rng(4)
    table = spark.createDataFrame([(i, rng.normal(size=16).tolist(), 1) for i in range(2000)], "node long, vector array<double>, copies long")
    sent = _meetings(table, 2000, math.acos(0.9), 50).cache()
    assert sent.select("node", "low", "high").distinct().count() == sent.count()
    # Unrelated directions have to be compared with every part, which is far more often than they are sent.
    assert sent.count() < sent.select(F.explode("parts")).count() / 4


def test_full_cells_are_compared_in_little_memory():
    units = np.tile([1.0, 0.0], (4096, 1))
    cell = pd.DataFrame({"node": range(4096), "copies": 1, "vector": list(units)})
    tracemalloc.start()
    found = linked_in_cell(cell, None, 0.9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found["degree"] == 4095).all() and (found["peer"] == 0).all()
    # A number of eight bytes for each pair would take 134 MB.
    assert peak < 80e6


def test_single_precision_misses_no_link():
    rng = np.random.default_rng(6)
    a = rng.normal(size=(700, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    aside = rng.normal(size=a.shape)
    aside -= (aside * a).sum(axis=1, keepdims=True) * a
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    # Every second pair has a cosine just above the bound, the others are clearly below it.
    cosine = np.where(np.arange(700) % 2, 0.9 + 1e-12, 0.89)[:, None]
    b = cosine * a + np.sqrt(1 - cosine**2) * aside
    for found in may_link(a, b, 0.9):
        assert (found == (np.arange(700) % 2 == 1)).all()
    assert not any(found.any() for found in may_link(a, a, 0.9))
    frames = [pd.DataFrame({"node": np.arange(700) + start, "copies": 1, "vector": list(x)}) for start, x in ((0, a), (1000, b))]
    both = pd.concat(frames)
    for found in (linked_in_cell(*frames, 0.9), linked_in_cell(both, None, 0.9)):
        assert sorted(found["node"]) == [*range(1, 700, 2), *range(1001, 1700, 2)]
        assert (found["peer"] == found["node"] % 1000).all() and (found["degree"] == 1).all()


def test_single_precision_is_kept_while_vectors_are_moved(spark):
    rng = np.random.default_rng(8)
    rows = [(i, (np.eye(8)[i % 8] + rng.normal(scale=0.2, size=8)).astype(np.float32).tolist(), 1) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, copies long")
    sent = _meetings(table.withColumnsRenamed({"vec_id": "node", "embedding": "vector"}), 200, math.acos(0.9), 50)
    assert dict(sent.dtypes)["vector"] == "array<float>"
    found = near_vectors(table, cell_rows=50).collect()
    assert sorted(str(tuple(r)[:3]) for r in found) == sorted(map(str, brute_force([r[:2] for r in rows])))
