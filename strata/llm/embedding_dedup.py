"""Near-duplicate vectors by an exact range join in a metric space."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import saved, with_facts
from strata.llm.components import connected_components

MIN_COSINE = 0.9
#: Vectors of one cell that are compared at once; fuller cells are divided.
CELL_ROWS = 4096
#: Rows of a cell whose cosines are in memory at once.
COSINE_ROWS = 512
#: Numbers in the vectors of neighbouring cells that go to tasks as one group.
GROUP_NUMBERS = 2**21
#: Pivots at most; they are sent to every task.
MAX_PIVOTS = 4096
#: Room for rounding where distances are compared with bounds.
SLACK = 1e-9

#: Vectors, counted for each part that they are compared with, that a task sends on at once.
SENT_ROWS = 20_000

NO_LINKS = pd.DataFrame({"node": [], "degree": [], "peer": []}, dtype=np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of a column of equally long arrays without nulls."""
    return _units(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    # The largest component is taken out first, so that squares neither vanish nor overflow.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Angles between unit vectors: a metric, unlike the cosine itself."""
    return np.arccos(np.clip(a @ b.T, -1.0, 1.0))


def may_link(a: np.ndarray, b: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Which unit vectors of ``a`` and of ``b`` may have a link; those of one array (``b is a``) are not linked to themselves.

    Cosines have single precision, which takes half the time.  The bound is lowered by
    their largest error, so none with a link is missing, and a few may have none.
    """
    single_a = a.astype(np.float32)
    single_b = single_a if b is a else b.astype(np.float32)
    least = min_cosine - (a.shape[1] + 4) * float(np.finfo(np.float32).eps)
    rows, columns = np.zeros(len(a), bool), np.zeros(len(b), bool)
    for i in range(0, len(a), COSINE_ROWS):
        near = single_a[i:i + COSINE_ROWS] @ single_b.T >= least
        if b is a:
            np.fill_diagonal(near[:, i:], False)
        rows[i:i + COSINE_ROWS] = near.any(axis=1)
        columns |= near.any(axis=0)
    return (rows | columns,) * 2 if b is a else (rows, columns)


def linked_in_cell(one: pd.DataFrame, other: pd.DataFrame | None, min_cosine: float) -> pd.DataFrame:
    """Links among the rows of ``one``, or between ``one`` and ``other``.

    Per linked row: node, degree (vectors linked to it here, counting ``copies``)
    and peer, such that node-peer links connect what the links connect.
    """
    a = _units(np.stack(one["vector"]))
    b = a if other is None else _units(np.stack(other["vector"]))
    rows, columns = may_link(a, b, min_cosine)
    a, ids_a, copies_a = a[rows], one["node"].to_numpy()[rows], one["copies"].to_numpy()[rows]
    if other is None:
        b, ids_b, copies_b = a, ids_a, copies_a
    else:
        b, ids_b, copies_b = b[columns], other["node"].to_numpy()[columns], other["copies"].to_numpy()[columns]
    if not len(a) or not len(b):
        return NO_LINKS
    near = np.concatenate([a[i:i + COSINE_ROWS] @ b.T >= min_cosine for i in range(0, len(a), COSINE_ROWS)])
    if other is None:
        near |= near.T  # rounding may differ between the two
        np.fill_diagonal(near, False)

    # With where=, nothing of the size of all pairs is made.
    def by_row(values: np.ndarray) -> np.ndarray:
        return np.broadcast_to(values[:, None], near.shape)

    def by_column(values: np.ndarray) -> np.ndarray:
        return np.broadcast_to(values, near.shape)

    # The smallest name spreads along the links until each component has one.
    last = np.iinfo(np.int64).max
    names_a, names_b = ids_a.copy(), ids_b.copy()
    while True:
        new_b = np.minimum(names_b, np.min(by_row(names_a), axis=0, where=near, initial=last))
        new_a = np.minimum(names_a, np.min(by_column(new_b), axis=1, where=near, initial=last))
        if (new_a == names_a).all() and (new_b == names_b).all():
            break
        names_a, names_b = (new_a, new_b) if other is not None else (np.minimum(new_a, new_b),) * 2
    found = pd.DataFrame({"node": ids_a, "degree": np.sum(by_column(copies_b), axis=1, where=near), "peer": names_a})
    if other is not None:
        degrees_b = np.sum(by_row(copies_a), axis=0, where=near)
        found = pd.concat([found, pd.DataFrame({"node": ids_b, "degree": degrees_b, "peer": names_b})])
    return found[found["degree"] > 0]


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Every vector with its links to vectors of cosine ``min_cosine`` or more.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest
    vec_id that links reach, itself included) and kept (whether that is its own).
    Needs vec_id and embedding; other columns are ignored.  Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, nor do
    vectors of different length.  Rows with equal vectors are linked with each other
    and compared as one; a repeated vec_id counts as often as it stands there.

    Vectors lie in the cell of their nearest pivot.  Angles obey the triangle
    inequality, so a vector can only have links in cells whose pivot is at most
    twice the search angle further away than its own, and at most the search angle
    beyond the cell's radius.  Each pair of cells is compared on its own.  Several
    cells form a group, and a vector is sent once to each pair of groups that holds
    such cells, not once to each pair of cells.
    """
    reach = math.acos(min_cosine)
    # Numbers of single precision stay so while they are moved.
    single = vectors.select("embedding").dtypes[0][1] == "array<float>"
    value = F.col("embedding").cast("array<float>" if single else "array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(sound, value).alias("vector"))
    # Two hashes of 64 bits stand for a vector where its numbers are not needed.
    hashes = F.struct(F.xxhash64("vector").alias("node"), F.xxhash64(F.lit(1), "vector").alias("more"))
    groups = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = saved(groups.withColumn("hashes", hashes).withColumn("node", F.col("hashes.node")), "distinct_vectors")
    every_size = distinct.groupBy(F.size("vector").alias("size")).count().collect()
    found = [_links(distinct.where(F.size("vector") == r["size"]), r["count"], reach, min_cosine, cell_rows) for r in every_size]
    links = found[0] if found else vectors.sparkSession.createDataFrame([], "node long, degree long, peer long")
    for more in found[1:]:
        links = links.union(more)
    links = saved(links, "vector_links")
    joined = connected_components(links.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    degrees = links.groupBy("node").agg(F.sum("degree").alias("degree"))
    named = distinct.select("node", "hashes", "first_id", "copies").join(joined, "node", "left").join(degrees, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = named.join(smallest, "component").select(
        "hashes", (F.coalesce("degree", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id",
        F.col("copies").alias("__rows")
    )
    names = saved(names, "vector_groups")
    hashed = rows.select("vec_id", F.when(F.col("vector").isNotNull(), hashes).alias("hashes"))
    return (
        with_facts(hashed, names, "hashes", rows.count())
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def compared(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links within and between the cells of two groups (see :func:`_meetings`), each pair of cells on its own."""
    pairs = rows[["own", "parts"]].reset_index(drop=True).explode("parts").astype("int32")
    found = [NO_LINKS]
    for (low, high), met in pairs.groupby([pairs.min(axis=1), pairs.max(axis=1)]):
        one, other = (rows.iloc[met.index[met.own == part]] for part in (low, high))
        if low == high:
            found.append(linked_in_cell(one, None, min_cosine))
        elif len(one) and len(other):
            found.append(linked_in_cell(one, other, min_cosine))
    return pd.concat(found)


def _links(distinct: DataFrame, n_rows: int, reach: float, min_cosine: float, cell_rows: int) -> DataFrame:
    """node, degree and peer (see :func:`linked_in_cell`) for distinct vectors of one length."""
    meetings = _meetings(distinct, n_rows, reach, cell_rows).groupBy("low", "high")
    return meetings.applyInPandas(lambda rows: compared(rows, min_cosine), "node long, degree long, peer long")


def _meetings(distinct: DataFrame, n_rows: int, reach: float, cell_rows: int) -> DataFrame:
    """Distinct vectors of one length, once for each pair of groups (low, high) in which they can have links.

    Column own has the part of a cell that the vector lies in, and parts those that it is compared with there.
    """
    n_pivots = min(MAX_PIVOTS, max(1, n_rows // cell_rows))
    sample = distinct.orderBy("node").limit(n_pivots).select("vector").toArrow()
    pivots = _matrix(sample.column(0).combine_chunks())
    kind = distinct.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_matrix(batch.column(1)), pivots)
            home = angles.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(1), pa.array(home, pa.int32()), pa.array(angles.min(axis=1))],
                ["node", "copies", "vector", "home", "away"],
            )

    placed = saved(
        distinct.select("node", "vector", "copies").mapInArrow(
            place, f"node long, copies long, vector {kind}, home int, away double"
        ),
        "placed_vectors",
    )
    cells = placed.groupBy("home").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()
    counts, radius = np.zeros(len(pivots), np.int64), np.full(len(pivots), -np.inf)
    for c in cells:
        counts[c.home], radius[c.home] = c.n, c.radius
    # Cells are divided into parts, which have their numbers in the order of the cells.
    n_parts = -(-counts // cell_rows)
    first = np.cumsum(n_parts) - n_parts
    cell_of = np.repeat(np.arange(len(pivots)), n_parts)
    part_rows = counts[cell_of] / n_parts[cell_of]
    # Small tables make at least about two pairs of groups for each core.
    n_groups = 2 * math.sqrt(distinct.sparkSession.sparkContext.defaultParallelism)
    group_rows = min(GROUP_NUMBERS / pivots.shape[1], n_rows / n_groups)
    group_of = ((np.cumsum(part_rows) - part_rows) // group_rows).astype(np.int64)
    rows_at_once = max(1, SENT_ROWS // len(cell_of))

    def sent(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes, homes = batch.column(0).to_numpy(), batch.column(3).to_numpy()
        angles = _angles(_matrix(batch.column(2)), pivots)
        away = batch.column(4).to_numpy()[:, None]
        near = (angles <= away + 2 * reach + SLACK) & (angles <= radius[None, :] + reach + SLACK)
        own = first[homes] + nodes % n_parts[homes]
        row, part = np.nonzero(near[:, cell_of])
        # The parts of one group follow each other, so each run of them makes a row.
        starts = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(group_of[part], prepend=-1) != 0))
        picked, there = row[starts], group_of[part[starts]]
        here = group_of[own[picked]]
        parts = pa.ListArray.from_arrays(pa.array(np.append(starts, len(part)), pa.int32()), pa.array(part, pa.int32()))
        vectors = batch.select(["node", "copies", "vector"]).take(pa.array(picked))
        keys = [pa.array(x, pa.int32()) for x in (np.minimum(here, there), np.maximum(here, there), own[picked])]
        return pa.RecordBatch.from_arrays([*vectors.columns, *keys, parts], ["node", "copies", "vector", "low", "high", "own", "parts"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector to every pair of groups in which it can have a link, with the parts to compare it with there."""
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                yield sent(batch.slice(start, rows_at_once))

    return placed.mapInArrow(send, f"node long, copies long, vector {kind}, low int, high int, own int, parts array<int>")
