"""The panel's places, from small tables made up for these tests."""

from __future__ import annotations

import os

import pytest

from tessera.operators.cleaning import conform_schema
from tessera.plans import enrichment
from tessera.plans.places import FOOD_FLAGS
from tessera.sources.schema import PANEL_COLUMNS, PANEL_TYPES


@pytest.fixture
def places_folder(spark, tmp_path, monkeypatch):
    """Two tracts side by side, a route in the first, and schools A and B in them; C has no location."""
    flags = ", ".join(f"{c} int" for c in FOOD_FLAGS)
    square = "POLYGON (({0} 0, {1} 0, {1} 1, {0} 1, {0} 0))"
    tables = {
        "tracts": ([(f"1000000000{i}", f"Tract {i}", 4326, square.format(i, i + 1), 100.0) for i in (1, 2)],
                   "tract_id string, tract_label string, srid int, wkt string, pop20 double"),
        "routes": ([("r", "Route", "LINESTRING (1.2 0.5, 1.4 0.5)")], "route_id string, route_name string, the_geom string"),
        "school_locations": ([("1", "School A", "LK", 0.5, 1.5), ("2", "School B", "LK", 0.5, 2.5)],
                             "NCESSCH string, NAME string, STATE string, LAT double, LON double"),
        "coord_patches": ([], "school_name string, lat double, lon double"),
        "food_access": ([("10000000001", "Lakeland", *[1] * len(FOOD_FLAGS))], f"CensusTract string, State string, {flags}"),
        "tract_income": ([(10000000001, 2022, 50000.0, 10.0, 0.1)], "geoid long, year int, median_hh_income double, "
                                                                    "total_n_hh double, pov_share_under_1_00 double"),
        "year_map": ([(2024, 2022), (2025, 2023)], "school_year int, acs_end_year int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    panel = spark.createDataFrame([(s, y, f"School {s}") for s in "ABC" for y in (2024, 2025)],
                                  "school_id string, year int, school_name string")
    panel = conform_schema(panel, PANEL_COLUMNS, PANEL_TYPES)
    monkeypatch.setattr(enrichment, "school_panel", lambda *_: panel)
    return str(tmp_path)


def test_aligned_rows_have_the_places_of_their_schools(spark, places_folder):
    rows = {(r["school_id"], r["year"]): r for r in enrichment.aligned_panel(spark, places_folder).collect()}
    assert len(rows) == 6
    for year in (2024, 2025):
        a, b, c = (rows[s, year] for s in "ABC")
        assert (a["TRACTID"], b["TRACTID"], c["TRACTID"]) == ("10000000001", "10000000002", None)
        assert (a["x_tract_median_hh_income"], b["x_tract_median_hh_income"]) == (50000.0, None)
        assert a["x_tract_transit_length"] == pytest.approx(0.2 * 111319.49, rel=1e-4)
        assert (b["x_tract_transit_length"], c["x_tract_transit_length"]) == (0.0, None)
        assert (a["acs_end_year"], a["acs_carried"]) == (2022, year == 2025)


def test_panel_plan_holds_no_spatial_join(spark, places_folder):
    read = " ".join(enrichment.enriched_panel(spark, places_folder).inputFiles())
    assert "tracts.parquet" not in read and "routes.parquet" not in read
