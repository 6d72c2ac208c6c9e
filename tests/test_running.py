"""Running maxima in id ranges."""

from __future__ import annotations

import datetime

from strata.operators.running import late_rows


def test_late_rows_agree_with_a_plain_scan(spark):
    base = datetime.datetime(2026, 1, 1)
    # Made-up arrivals: mostly in order, with some rows arriving hours or days behind.
    rows = []
    for i in range(2000):
        lag = datetime.timedelta(0)
        if i % 97 == 5:
            lag = datetime.timedelta(days=3)
        elif i % 41 == 7:
            lag = datetime.timedelta(hours=2)
        rows.append((i * 7 + (10**9 if i > 1000 else 0), f"f{i // 50}", base + datetime.timedelta(minutes=i) - lag))
    df = spark.createDataFrame(rows, "arrival_id long, file_name string, arrived_at timestamp")
    got = {r.arrival_id: r.lag_us for r in late_rows(df, rows_per_range=150).collect()}
    expected, seen = {}, None
    for aid, _, at in sorted(rows):
        if seen is not None and (seen - at) > datetime.timedelta(hours=1):
            expected[aid] = int((seen - at) / datetime.timedelta(microseconds=1))
        seen = at if seen is None else max(seen, at)
    assert got == expected
