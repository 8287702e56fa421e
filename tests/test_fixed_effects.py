"""Two-way effects against least squares with one column per unit and period."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators.fixed_effects import two_way_effects

NAMES = {"a": ["change", "lasting", "levels", "income"], "b": ["income"]}


def made_up_panel(seed=3):
    """Units seen in some periods only; one feature never changes, one is unit plus period level."""
    rng = np.random.default_rng(seed)
    rows = []
    for unit in range(40):
        lasting = rng.normal()
        for period in range(2015, 2021):
            if rng.random() < 0.7:
                change, income = rng.normal(), 60000 + 9000 * rng.normal()
                y = 2 * change + income / 1e4 + 5 * lasting + (period % 3) + rng.normal()
                rows.append(("a", f"u{unit}", period, y, [change, lasting, 0.1 * unit + 0.3 * (period % 4), income]))
                rows.append(("b", f"u{unit}", period, y * 2, [income]))
    return rows


def by_dummies(rows, target, used):
    """Estimates, clustered errors and within R^2 from the full design."""
    rows = [r for r in rows if r[0] == target]
    units, periods = (np.array([r[k] for r in rows]) for k in (1, 2))
    levels = np.hstack([units[:, None] == np.unique(units), periods[:, None] == np.unique(periods)]).astype(float)
    x, y = np.array([r[4] for r in rows])[:, used], np.array([r[3] for r in rows])
    x, y = (v - levels @ np.linalg.lstsq(levels, v, rcond=None)[0] for v in (x, y))
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    e, inverse = y - x @ beta, np.linalg.inv(x.T @ x)
    scores = np.array([x[units == u].T @ e[units == u] for u in np.unique(units)])
    g, n, k = len(scores), *x.shape
    spread = g / (g - 1) * (n - 1) / (n - k) * inverse @ scores.T @ scores @ inverse
    return beta, np.sqrt(np.diag(spread)), 1 - e @ e / (y @ y), n, g


def found(spark, rows):
    table = spark.createDataFrame(rows, "target string, unit string, period int, y double, x array<double>")
    return {(r["target"], r["feature"]): r for r in two_way_effects(table, NAMES, "unit", "period").collect()}


def test_equals_full_design(spark):
    rows = made_up_panel()
    result = found(spark, rows)
    assert len(result) == 5
    for target, used in (("a", [0, 3]), ("b", [0])):
        beta, error, r2, n, g = by_dummies(rows, target, used)
        for j, b, s in zip(used, beta, error):
            r = result[target, NAMES[target][j]]
            assert (r["estimate"], r["std_error"], r["within_r2"]) == pytest.approx((b, s, r2), rel=1e-6)
            assert (r["n_rows"], r["n_units"]) == (n, g)
    for name in ("lasting", "levels"):
        assert result["a", name]["estimate"] is None and result["a", name]["std_error"] is None


def test_levels_do_not_count(spark):
    rows = made_up_panel()
    moved = [(t, u, p, y + 1000 * (u == "u3") - 70 * (p == 2017), x) for t, u, p, y, x in rows]
    before, after = found(spark, rows), found(spark, moved)
    for key, r in before.items():
        assert after[key]["estimate"] == (r["estimate"] and pytest.approx(r["estimate"], rel=1e-6))


def test_outcome_without_change(spark):
    rows = [("b", u, p, float(len(u)), [float(p * k)]) for k, u in enumerate(("x", "yy", "zzz")) for p in range(4)]
    (r,) = found(spark, rows).values()
    assert r["within_r2"] is None and r["estimate"] == 0 and r["std_error"] == 0
    assert found(spark, []) == {}
