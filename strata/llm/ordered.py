"""Folding the rows of each group in order, with one Arrow batch in memory however large a group is."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def runs(keys: pa.Array) -> Iterator[tuple[object, int, int]]:
    """(key, start, stop) of each run of equal neighbours; null equals null."""
    if len(keys):
        numbered = pc.fill_null(keys.dictionary_encode().indices, -1).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(numbered[1:] != numbered[:-1]) + 1).tolist(), len(keys)]
        for start, stop in zip(edges, edges[1:]):
            yield keys[start].as_py(), start, stop


def _bytes(column: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Offsets and UTF-8 bytes of a string column whose nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    places = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return places, memoryview(data or b"")


def fold_in_order(rows: DataFrame, key: str, order: Sequence[str] = (), *, hashed: Mapping[str, int] | None = None,
                  summed: Sequence[str] = (), joined: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``: SHA-256, sums and concatenations of its columns, row after row.

    Rows are taken by ``order``, and shuffled only if those of a key are not together
    yet.  Without ``order`` they must stand together in one partition, and are taken as
    they stand.  ``hashed`` maps text columns to the
    length of the separator that each non-empty value begins with; a group's first
    separator is left out of its digest.  Columns keep their names.  Null text counts
    as empty, a null number as 0.
    """
    hashed = dict(hashed or {})

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current = None  # key, digests, sums, texts of the group that may go on in the next batch

        def close() -> None:
            if current:
                name, digests, sums, texts = current
                done.append((name, *(d.hexdigest() for d in digests), *sums, *map("".join, texts)))

        for batch in batches:
            texts = {c: _bytes(batch.column(c)) for c in (*hashed, *joined)}
            numbers = {c: pc.fill_null(batch.column(c), 0).to_numpy(zero_copy_only=False) for c in summed}
            for name, start, stop in runs(batch.column(key)):
                if current is None or current[0] != name:
                    close()
                    current = name, [hashlib.sha256() for _ in hashed], [0] * len(summed), [[] for _ in joined]
                    fresh = dict(hashed)
                for digest, column in zip(current[1], hashed):
                    places, data = texts[column]
                    first, last = places[start], places[stop]
                    if last > first:
                        digest.update(data[first + fresh[column] : last])
                        fresh[column] = 0
                for i, column in enumerate(summed):
                    current[2][i] += int(numbers[column][start:stop].sum())
                for parts, column in zip(current[3], joined):
                    places, data = texts[column]
                    parts.append(str(data[places[start] : places[stop]], "utf-8"))
            if done:
                yield _rows(done)
                done.clear()
        close()
        if done:
            yield _rows(done)

    types = dict(rows.dtypes)
    names = [key, *hashed, *summed, *joined]
    kinds = [types[key], *["string"] * len(hashed), *["long"] * len(summed), *["string"] * len(joined)]
    arrow = {"string": pa.string(), "long": pa.int64(), "bigint": pa.int64(), "binary": pa.binary()}

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(values, arrow[kind]) for values, kind in zip(zip(*done), kinds)]
        return pa.RecordBatch.from_arrays(columns, names=names)

    schema = ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds))
    taken = [F.col(c) for c in names]
    if order:
        # Numbering brings a key's rows together in order; the sort can spill.
        taken.append(F.row_number().over(Window.partitionBy(key).orderBy(*order)).alias("__place"))
    return rows.select(*taken).mapInArrow(fold, schema)
