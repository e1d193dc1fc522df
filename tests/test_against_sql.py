"""Every job whose expected result is stated in SQL agrees with DuckDB over whole tables."""

from __future__ import annotations

import pytest

from callcast.operators import duckdb_sql
from callcast.plans import folder

from .oracle_compare import mismatches

# Jobs that append to a copy of bronze are checked where that copy is staged.
STAGED = {"daily_refresh_job", "stream_ingest_pages"}

JOBS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(duckdb_sql)
    if name.endswith("_SQL") and name.isupper() and name[: -len("_SQL")].lower() not in STAGED
)


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_root, snapshot, job):
    tables = f"{data_root}/{snapshot}"
    df = getattr(folder, job)(spark, tables)
    sql = getattr(duckdb_sql, f"{job.upper()}_SQL")
    bad = mismatches(df, tables, sql, ordered=(job == "ordered_series"))
    assert not bad, bad[:3]


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_map_features_carry_the_matched_totals_and_shapes(spark, data_root, snapshot):
    import json

    tables = f"{data_root}/{snapshot}"
    totals = {r.District: r for r in folder.boundary_totals(spark, tables).collect()}
    features = folder.district_map_features(spark, tables).collect()
    assert sorted(r.District for r in features) == sorted(totals)
    colors = {f"District {i}": c for i, c in enumerate(
        ["#636EFA", "#EF553B", "#00CC96", "#AB63FA", "#FFA15A", "#19D3F3", "#FF6692"], start=1)}
    for r in features:
        parsed = json.loads(r.feature)
        t = totals[r.District]
        assert parsed["type"] == "Feature" and parsed["id"] == r.District
        assert parsed["properties"] == {"District": r.District, "incidents": t.incidents,
                                        "high_priority_cells": t.high_priority_cells}
        assert parsed["geometry"]["type"] == t.geometry.type
        assert parsed["geometry"]["coordinates"] == [[list(p) for p in ring] for ring in t.geometry.coordinates]
        assert r.district_color == colors.get(r.District)
