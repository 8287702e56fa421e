"""Least squares with a free level for every unit and every period of a panel."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import linear

#: A feature is made of levels if they leave less than this share of its variance within units.
NOTHING_LEFT = 1e-10


def _within_units(rows: DataFrame, columns: list[str], unit: str) -> DataFrame:
    """Subtract each unit's mean; what never changes within a unit becomes exactly zero."""
    means = rows.groupBy("target", unit).agg(*[
        F.when(F.min(c) < F.max(c), F.avg(c)).alias(f"{c}_mean") for c in columns])
    return rows.join(means, ["target", unit]).select(
        "target", unit, "_one", *[F.coalesce(F.col(c) - F.col(f"{c}_mean"), F.lit(0.0)).alias(c) for c in columns])


def _solve(moments: np.ndarray, k: int, y: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float | None]:
    """Estimates, inverse, linear forms of residuals, and R^2 from the moments of [features, y, periods].

    The forms turn a row into its first k features less their levels and the model's residual.
    """
    own, periods = [*range(k), y], slice(y + 1, None)
    levels = np.linalg.pinv(moments[periods, periods], rcond=1e-10, hermitian=True) @ moments[periods][:, own]
    forms = np.zeros((k + 1, len(moments)))
    forms[np.arange(k + 1), own] = 1.0
    forms[:, periods] = -levels.T
    left = forms @ moments @ forms.T
    varies = np.diag(left) > NOTHING_LEFT * np.diag(moments)[own]
    kept = np.flatnonzero(varies[:k])
    beta, inverse = np.full(k, np.nan), np.full((k, k), np.nan)
    scale = np.sqrt(np.diag(left)[kept])
    inv = np.linalg.pinv(left[np.ix_(kept, kept)] / np.outer(scale, scale), rcond=1e-10, hermitian=True) \
        / np.outer(scale, scale)
    beta[kept], inverse[np.ix_(kept, kept)] = inv @ left[kept, k], inv
    forms[k] -= np.nan_to_num(beta) @ forms[:k]
    r2 = 1 - float(forms[k] @ moments @ forms[k]) / float(left[k, k]) if varies[k] else None
    return beta, inverse, forms, r2


def two_way_effects(rows: DataFrame, features: dict[str, list[str]], unit: str, period: str) -> DataFrame:
    """Effects of features on each target, free of lasting differences between units and of common shocks.

    ``rows`` needs target, the unit, the period, y and x, an array in the order of the target's
    ``features``; nothing of it may be null. Standard errors are clustered by unit. A feature
    that unit and period levels reproduce has neither estimate nor error.

    Units may be many: their means are subtracted on Spark. Periods are few and enter the
    moments, whose size depends on features and periods only.
    """
    spark, most = rows.sparkSession, max(map(len, features.values()), default=0)
    periods = [r[0] for r in rows.select(period).distinct().orderBy(period).collect()]
    columns = [*(f"_x{j}" for j in range(most)), "_y", *(f"_p{j}" for j in range(len(periods)))]
    flat = rows.select("target", unit, F.lit(1.0).alias("_one"), *[
        F.coalesce(F.get("x", F.lit(j)), F.lit(0.0)).alias(f"_x{j}") for j in range(most)],
        F.col("y").cast("double").alias("_y"), *[
        (F.col(period) == p).cast("double").alias(f"_p{j}") for j, p in enumerate(periods)])
    within = _within_units(flat, columns, unit)
    fits, forms = {}, []
    for r in linear.moment_sums(within, ["target"], ["_one", *columns]).collect():
        moments, k = linear.as_matrix(r["m"], len(columns) + 1), len(features[r["target"]])
        beta, inverse, form, r2 = _solve(moments[1:, 1:], k, most)
        fits[r["target"]] = moments[0, 0], beta, inverse, r2
        forms.append((r["target"], form[:k].tolist(), form[k].tolist()))
    forms = F.broadcast(spark.createDataFrame(forms, "target string, features array<array<double>>, residual array<double>"))

    def product(form):
        return F.aggregate(F.zip_with(form, F.array(*columns), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)

    scores = within.join(forms, "target").select("target", unit, product(F.col("residual")).alias("e"),
                                                 F.transform("features", product).alias("x"))
    names = [f"_s{j}" for j in range(most)]
    scores = scores.groupBy("target", unit).agg(F.lit(1.0).alias("_one"), *[
        F.sum(F.coalesce(F.get("x", F.lit(j)), F.lit(0.0)) * F.col("e")).alias(s) for j, s in enumerate(names)])
    out = []
    for r in linear.moment_sums(scores, ["target"], ["_one", *names]).collect():
        n, beta, inverse, r2 = fits[r["target"]]
        meat, kept = linear.as_matrix(r["m"], most + 1), np.flatnonzero(~np.isnan(beta))
        units, error = meat[0, 0], np.full(len(beta), np.nan)
        if units > 1 and n > len(kept):
            inv = inverse[np.ix_(kept, kept)]
            spread = inv @ meat[np.ix_(kept + 1, kept + 1)] @ inv * units / (units - 1) * (n - 1) / (n - len(kept))
            error[kept] = np.sqrt(np.clip(np.diag(spread), 0, None))
        out += [(r["target"], f, *(None if math.isnan(v) else float(v) for v in (b, s)), int(n), int(units), r2)
                for f, b, s in zip(features[r["target"]], beta, error)]
    return spark.createDataFrame(out, "target string, feature string, estimate double, std_error double, "
                                      "n_rows long, n_units long, within_r2 double")
