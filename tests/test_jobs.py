"""Jobs over the test tables: reference SQL in DuckDB, brute force and invariants."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import enrichment, panel, places, segregation

TABLES = ["tract_income", "food_access", "tracts", "school_locations"]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _rows(df_rows, cols):
    out = []
    for r in df_rows:
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in (r[c] for c in cols)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,sql", [
    (places.tract_key_normalization, places.TRACT_KEY_SQL),
    (places.mercator_points, places.MERCATOR_POINTS_SQL),
    (places.load_tract_income, places.TRACT_INCOME_SQL),
])
def test_jobs_equal_reference_sql(spark, folder, job, sql):
    got = job(spark, folder)
    cols = got.columns
    want = _duck(folder).execute(sql).df()
    want_rows = [tuple(None if pd.isna(v) else v for v in row)
                 for row in want[cols].astype(object).itertuples(index=False)]
    assert _rows(got.collect(), cols) == _rows([dict(zip(cols, r)) for r in want_rows], cols)


@pytest.mark.parametrize("job,sql,key", [
    (places.load_food_access, places.FOOD_ACCESS_SQL, ["tract_id"]),
])
def test_dimensions_equal_reference_sql_where_determined(spark, folder, job, sql, key):
    """Keys equal the SQL's; values are compared where a key has a single distinct row."""
    got = job(spark, folder)
    cols = got.columns
    want = _duck(folder).execute(sql).df().astype(object)
    want = want.where(want.notna(), None)
    got_rows = {tuple(r[k] for k in key): r for r in got.collect()}
    assert len(got_rows) == got.count()
    groups = want.groupby(key, dropna=False)
    assert set(got_rows) == {k if isinstance(k, tuple) else (k,) for k in groups.groups}
    for k, g in groups:
        k = k if isinstance(k, tuple) else (k,)
        if len(g) == 1:
            expected = g.iloc[0]
            for c in cols:
                a, b = got_rows[k][c], expected[c]
                assert (a is None and b is None) or math.isclose(float(a), float(b), rel_tol=1e-12) \
                    if c not in key else a == b


def test_panel_is_unique_and_enrichment_adds_no_rows(spark, folder):
    p = panel.build_school_panel(spark, folder)
    n = p.count()
    assert n == p.select("school_id", "year").distinct().count()
    assert enrichment.enrich_panel(spark, folder).count() == n
    latest = p.groupBy("school_id").agg(F.max("year").alias("y")).filter(F.col("y") != 2025).count()
    assert latest == 0


def test_dissimilarity_contributions_reconcile(spark, folder):
    gaps = segregation.dissimilarity_reconciliation(spark, folder).collect()
    assert all(abs(r["gap"]) < 1e-9 for r in gaps)


def _clip(subject, clip):
    """Sutherland-Hodgman: subject ring clipped by a convex counter-clockwise ring."""
    def inside(p, a, b):
        return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) >= 0

    def cross(p, q, a, b):
        x1, y1, x2, y2 = p[0], p[1], q[0], q[1]
        x3, y3, x4, y4 = a[0], a[1], b[0], b[1]
        den = (x1 - x2) * (y3 - y4) - (y1 - y2) * (x3 - x4)
        t = ((x1 - x3) * (y3 - y4) - (y1 - y3) * (x3 - x4)) / den
        return (x1 + t * (x2 - x1), y1 + t * (y2 - y1))

    out = subject
    for i in range(len(clip)):
        a, b = clip[i], clip[(i + 1) % len(clip)]
        src, out = out, []
        for j in range(len(src)):
            p, q = src[j], src[(j + 1) % len(src)]
            if inside(q, a, b):
                if not inside(p, a, b):
                    out.append(cross(p, q, a, b))
                out.append(q)
            elif inside(p, a, b):
                out.append(cross(p, q, a, b))
        if not out:
            break
    return out


def _area(ring):
    return 0.5 * sum(ring[i][0] * ring[(i + 1) % len(ring)][1] - ring[(i + 1) % len(ring)][0] * ring[i][1]
                     for i in range(len(ring)))


def _open(ring):
    pts = [(v["x"], v["y"]) for v in ring]
    return pts[:-1] if len(pts) > 1 and pts[0] == pts[-1] else pts
