"""Table operators against brute-force Python on small hand-built tables."""

from __future__ import annotations

import math
import random
import time

import numpy as np
from pyspark.sql import functions as F

from tessera.functions import geometry as geo
from tessera.operators import spatial
from tessera.operators.ranking import exact_percentiles, global_rank, quantile_classes, rank_bins
from tessera.operators.segregation import dissimilarity_contributions, dissimilarity_index, reconcile_index


def test_dissimilarity_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for year in (2020, 2021):
        for i in range(40):
            a = None if i % 9 == 0 else float(rnd.randint(0, 50))
            rows.append((f"s{i}", year, a, float(rnd.randint(0, 50))))
    rows.append(("z0", 2022, 0.0, 5.0))  # a year whose A total is 0 gives no row
    df = spark.createDataFrame(rows, "school string, year int, a double, b double")
    got = {(r["year"]): (r["d"], r["n_units"]) for r in
           dissimilarity_index(df, [("ab", "a", "b")], ["year"]).collect()}
    assert 2022 not in got
    for year in (2020, 2021):
        sub = [r for r in rows if r[1] == year]
        A = sum(r[2] for r in sub if r[2] is not None)
        B = sum(r[3] for r in sub)
        d = sum(0.5 * abs((r[2] or 0.0) / A - r[3] / B) for r in sub)
        assert math.isclose(got[year][0], d, rel_tol=1e-12)
        assert got[year][1] == len(sub)
    contrib = dissimilarity_contributions(df, [("ab", "a", "b")], ["year"], ["school"])
    gaps = reconcile_index(contrib, ["year"]).collect()
    assert all(abs(r["gap"]) < 1e-12 for r in gaps)


def test_exact_percentiles_match_numpy(spark):
    rnd = np.random.default_rng(3)
    vals = np.concatenate([rnd.normal(size=500), np.repeat(1.5, 40)])
    df = spark.createDataFrame([(int(i % 3), float(v)) for i, v in enumerate(vals)] + [(0, None)], "g int, v double")
    probs = [0.05, 0.2, 0.5, 0.95]
    got = {(r["g"], r["prob"]): r["value"] for r in exact_percentiles(df, "v", probs, ["g"]).collect()}
    for g in range(3):
        sub = vals[np.arange(len(vals)) % 3 == g]
        for p in probs:
            assert math.isclose(got[(g, p)], float(np.quantile(sub, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_rank_bins_formula_and_nulls(spark):
    rows = [(f"k{i}", float(i // 2)) for i in range(7)] + [("null", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["bin"], r["label"]) for r in rank_bins(df, "v", [F.col("k")], 5).collect()}
    assert [got[f"k{i}"][0] for i in range(7)] == [1, 1, 2, 3, 4, 5, 5]
    assert got["null"] == (None, None)


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    ranked = global_rank(df, [F.col("v")], partitions=7).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 1001))
    assert all(r["rank"] == r["v"] + 1 for r in ranked)


def test_quantile_classes_keep_ties(spark):
    rows = [(i, 2020, float(v)) for i, v in enumerate([1, 1, 1, 1, 2, 3, 4, 5, 6, 7])] + [(99, 2020, None)]
    df = spark.createDataFrame(rows, "id int, year int, v double")
    got = {r["id"]: r["class"] for r in quantile_classes(df, "v", ["year"]).collect()}
    assert got[0] == got[1] == got[2] == got[3]
    assert got[99] is None
    vals = np.array([1, 1, 1, 1, 2, 3, 4, 5, 6, 7], dtype=float)
    breaks = sorted(set(np.quantile(vals, [0.2, 0.4, 0.6, 0.8])))
    for i, v in enumerate(vals):
        assert got[i] == 1 + sum(b < v for b in breaks)


def _layer(spark, rows, srid=0):
    df = spark.createDataFrame(rows, "id string, wkt string")
    return df.select("id", geo.parse_wkt(F.col("wkt"), srid).alias("geom"))


def test_overlay_areas_and_touching(spark):
    left = _layer(spark, [
        ("sq", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"),
        ("holed", "POLYGON ((10 0, 14 0, 14 4, 10 4, 10 0), (11 1, 11 3, 13 3, 13 1, 11 1))"),
        ("concave", "POLYGON ((20 0, 24 0, 24 4, 22 1, 20 4, 20 0))"),
    ]).withColumnRenamed("id", "lid")
    right = _layer(spark, [
        ("half", "POLYGON ((2 0, 6 0, 6 4, 2 4, 2 0))"),
        ("touch", "POLYGON ((4 0, 5 0, 5 1, 4 1, 4 0))"),
        ("cover", "POLYGON ((9 -1, 15 -1, 15 5, 9 5, 9 -1))"),
        ("tri", "POLYGON ((20 0, 24 0, 22 4, 20 0))"),
    ]).withColumnRenamed("id", "rid")
    got = {(r["lid"], r["rid"]): (r["piece_area"], r["touches_only"])
           for r in spatial.overlay_pairs(left, "lid", right, "rid", cell=1.5).collect()}
    assert math.isclose(got[("sq", "half")][0], 8.0, rel_tol=1e-9)
    assert got[("sq", "touch")] == (0.0, True)
    assert math.isclose(got[("holed", "cover")][0], 12.0, rel_tol=1e-9)
    assert ("sq", "cover") not in got
    # concave polygon (area 10) against the triangle (area 8); brute force by sampling a fine grid
    n = 400
    inside = 0
    for i in range(n):
        for j in range(n):
            x, y = 20 + 4 * (i + 0.5) / n, 4 * (j + 0.5) / n
            in_tri = y <= 2 * (x - 20) and y <= 2 * (24 - x)
            in_concave = not (y > 1 + 1.5 * abs(x - 22))
            inside += in_tri and in_concave
    approx = inside * 16 / n / n
    assert abs(got[("concave", "tri")][0] - approx) < 0.05


def test_points_in_polygons_edges_and_holes(spark):
    polys = _layer(spark, [
        ("a", "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"),
        ("b", "POLYGON ((2 0, 4 0, 4 2, 2 2, 2 0))"),
        ("h", "POLYGON ((10 0, 14 0, 14 4, 10 4, 10 0), (11 1, 13 1, 13 3, 11 3, 11 1))"),
    ])
    pts = spark.createDataFrame([("in_a", 1.0, 1.0), ("edge", 2.0, 1.0), ("corner", 2.0, 2.0),
                                 ("hole", 12.0, 2.0), ("ring", 10.5, 0.5), ("out", 7.0, 7.0)],
                                "pid string, px double, py double")
    got = {(r["pid"], r["id"]) for r in spatial.points_in_polygons(pts, "pid", polys, "id", cell=1.0).collect()}
    assert ("in_a", "a") in got and ("in_a", "b") not in got
    assert ("edge", "a") in got and ("edge", "b") in got
    assert ("corner", "a") in got and ("corner", "b") in got
    assert not any(p == "hole" for p, _ in got)
    assert ("ring", "h") in got
    assert not any(p == "out" for p, _ in got)


def test_mercator_round_trip(spark):
    df = spark.createDataFrame([(-87.65, 41.85), (0.0, 0.0), (-88.2, 42.1)], "lon double, lat double")
    x, y = geo.mercator_xy(F.col("lon"), F.col("lat"))
    back = df.select(x.alias("x"), y.alias("y"), "lon", "lat")
    lon2, lat2 = geo.mercator_inverse_xy(F.col("x"), F.col("y"))
    for r in back.select(lon2.alias("lon2"), lat2.alias("lat2"), "lon", "lat").collect():
        assert math.isclose(r["lon2"], r["lon"], abs_tol=1e-9)
        assert math.isclose(r["lat2"], r["lat"], abs_tol=1e-9)


def test_exact_percentiles_without_groups_and_with_weights(spark):
    values = np.random.default_rng(5).integers(0, 400, 900).astype(float)
    df = spark.createDataFrame([(float(v), 1 + i % 3) for i, v in enumerate(values)] + [(None, 5), (7.0, 0)],
                               "v double, w int").repartition(7)
    repeated = np.repeat(values, 1 + np.arange(len(values)) % 3)
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    for r in exact_percentiles(df, "v", probs, weight="w").collect():
        assert r["n"] == len(repeated)
        assert math.isclose(r["value"], float(np.quantile(repeated, r["prob"])), rel_tol=1e-12, abs_tol=1e-12)
    assert exact_percentiles(df.filter("v < 0"), "v", probs).count() == 0


def test_spatial_joins_keep_exploded_geometry_off_the_driver(spark, capsys, tmp_path):
    square = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))"
    polygons = spark.createDataFrame([("a", square), ("b", "POLYGON ((4 0, 8 0, 8 4, 4 4, 4 0))")], "tract string, wkt string")
    lines = spark.createDataFrame(
        [("inside", "LINESTRING (0.2 0.2, 0.5 0.5)"), ("hole", "LINESTRING (1.5 1.5, 2.5 2.5)"),
         ("edge", "LINESTRING (4 1, 4 2)"), ("through", "LINESTRING (-1 2, 9 2)"), ("apart", "LINESTRING (9 9, 10 10)")],
        "route string, wkt string")
    polygons.write.parquet(f"{tmp_path}/polygons")
    lines.write.parquet(f"{tmp_path}/lines")
    polygons = spark.read.parquet(f"{tmp_path}/polygons").select("tract", geo.parse_wkt("wkt", 4326).alias("geom"))
    lines = spark.read.parquet(f"{tmp_path}/lines").select("route", geo.parse_wkt("wkt", 4326).alias("geom"))
    met = spatial.lines_touching_polygons(lines, "route", polygons, "tract")
    assert sorted(map(tuple, met.collect())) == [
        ("edge", "a"), ("edge", "b"), ("inside", "a"), ("through", "a"), ("through", "b")]
    points = spark.createDataFrame([(1, 0.5, 0.5), (2, 2.0, 2.0)], "id long, px double, py double")
    held = spatial.points_in_polygons(points, "id", polygons, "tract")
    assert [tuple(r) for r in held.collect()] == [(1, "a")]
    for joined in (met, held, spatial.overlay_pairs(polygons, "tract", polygons.withColumnRenamed("tract", "zone"), "zone"),
                   spatial.ring_self_crossings(polygons, "tract")):
        joined.explain()
        assert "Broadcast" not in capsys.readouterr().out
