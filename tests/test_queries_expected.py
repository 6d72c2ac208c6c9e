"""Jobs checked against DuckDB plus a plain-Python date reading.

The expected silver rows are built in DuckDB with the plain-Python date parser
registered as a function, so no Spark code is involved in the expected rows.
"""

from __future__ import annotations

import pytest

from strata.jobs import bronze, gold, profiles, silver
from tests import python_dates
from tests.conftest import duck_over, table_folder

COLUMNS = ["id", "title", "date_added", "release_year", "type", "rating", "director",
           "cast_members", "country", "duration", "listed_in", "description"]
BRONZE = "SELECT * FROM title_batch_a UNION ALL BY NAME SELECT * FROM title_batch_b"


def _fill(c: str) -> str:
    text = f"CAST({c} AS VARCHAR)"
    return f"CASE WHEN {c} IS NULL OR trim({text}, ' ') = '' THEN 'notIns' ELSE {text} END AS {c}"


SILVER = "SELECT " + ", ".join(
    "coalesce(CAST(py_date(date_added) AS VARCHAR), 'noIns') AS date_added" if c == "date_added" else _fill(c)
    for c in COLUMNS
) + f" FROM ({BRONZE})"


def _duck(folder):
    con = duck_over(folder)
    con.create_function("py_date", python_dates.parse, ["VARCHAR"], "DATE", null_handling="special")
    con.create_function("py_strip", lambda s: None if s is None else s.strip(), ["VARCHAR"], "VARCHAR",
                        null_handling="special")
    con.execute(f"CREATE VIEW silver AS {SILVER}")
    con.execute(f"CREATE VIEW bronze AS {BRONZE}")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    path = table_folder(data_root, folder)
    got = {r.column_name: r.distinct_estimate for r in profiles.approx_distinct_per_column(spark, path).collect()}
    con = _duck(path)
    for c in COLUMNS:
        exact = con.execute(f"SELECT count(DISTINCT CAST({c} AS VARCHAR)) FROM bronze").fetchone()[0]
        assert abs(got[c] - exact) <= 0.05 * exact, (c, got[c], exact)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_release_year_quartiles_have_allowed_ranks(spark, data_root, folder):
    path = table_folder(data_root, folder)
    out = {r.type: r for r in profiles.release_year_quantiles(spark, path).collect()}
    con = _duck(path)
    groups = con.execute("SELECT type, list(release_year ORDER BY release_year) FILTER "
                         "(WHERE release_year IS NOT NULL) FROM bronze GROUP BY type").fetchall()
    assert set(out) == {g[0] for g in groups}
    for t, values in groups:
        values = values or []
        n = len(values)
        for q, got in ((0.25, out[t].q25), (0.5, out[t].q50), (0.75, out[t].q75)):
            if n == 0:
                assert got is None
                continue
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            slack = max(1, 0.01 * n)
            assert ranks and any(abs(r - q * n) <= slack for r in ranks), (t, q, got, n)


def _whole_number(text):
    text = None if text is None else text.strip()
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return int(value) if value.is_integer() else None


def test_drift_batch_conform(spark, odd_dir):
    out = bronze.drift_batch_conform(spark, odd_dir)
    a = spark.read.parquet(f"{odd_dir}/title_batch_a.parquet")
    assert out.schema == a.schema
    drift = spark.read.parquet(f"{odd_dir}/title_batch_drift.parquet").collect()
    codes = spark.read.parquet(f"{odd_dir}/country_codes.parquet").where("country_id is not null").collect()
    names = {r.country_code: r.country for r in sorted(codes, key=lambda r: -r.country_id)}  # the least id wins
    got = sorted((tuple(r) for r in out.collect()), key=str)
    want = sorted(((r.id, r.Title, r.date_added, _whole_number(r.release_year), r.type, r.rating, r.director,
                    r.cast_members, names.get(r.country_code, r.country_code), r.duration, None, r.description) for r in drift), key=str)
    assert got == want


def test_gold_refresh_counts_every_silver_row(spark, small_dir):
    out = gold.gold_refresh(spark, small_dir)
    total = _duck(small_dir).execute("SELECT count(*) FROM silver").fetchone()[0]
    assert sum(r.rows for r in out.collect()) == total


def test_date_shape_census_covers_every_row(spark, odd_dir):
    out = silver.date_shape_census(spark, odd_dir).collect()
    con = _duck(odd_dir)
    assert sum(r.rows for r in out) == con.execute("SELECT count(*) FROM bronze").fetchone()[0]
    assert sum(r.parsed_rows for r in out) == con.execute(
        "SELECT count(*) FROM bronze WHERE py_date(date_added) IS NOT NULL").fetchone()[0]
