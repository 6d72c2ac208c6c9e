"""As-of joins against a plain search."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from strata.operators.asof import differing, in_force_at

START = datetime.datetime(2026, 1, 1)


def test_last_row_before_each_question(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([1, 1, 1, 2, None]), START + datetime.timedelta(minutes=20 * rng.randint(0, 60)), rng.random() < 0.3, rng.choice("ab"))
            for i in range(400)]
    table = spark.createDataFrame(rows, "arrival_id long, id long, arrived_at timestamp, asks boolean, v string")
    found = {r.arrival_id: r for r in in_force_at(table, F.col("asks")).withColumn("changed", differing(["v"], "held")).collect()}
    assert found.keys() == {r[0] for r in rows if r[3]}
    for i, key, at, asks, value in rows:
        if asks:
            before = [(r[2], r[0], r[4]) for r in rows if not r[3] and key is not None and r[1] == key and r[2] <= at]
            held = max(before, default=None)
            assert (found[i].held.arrival_id if found[i].held else None) == (held[1] if held else None)
            assert found[i].changed == (None if held is None else [] if held[2] == value else ["v"])
    ties = [r for r in rows if r[3] and any(o[2] == r[2] and not o[3] and o[1] == r[1] for o in rows)]
    assert len(ties) > 20
