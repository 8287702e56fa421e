"""Linear models from distributed moment matrices.

Every pass over rows runs on Spark: a model only needs, per group (target,
fold), the raw moment matrix of u = [1, x0, m, y], where x0 are the zero-filled
features and m their missing flags. An imputed feature is x0 + median x m, so
the training and validation moments of any fold, under any fold's medians,
means and scales, are linear transforms of these matrices, and no imputed
value ever leaks across folds. The partial sums are computed per Arrow batch
on executors (``mapInPandas``) and reduced with an ordinary aggregate; only
the (2p + 2)^2 sums per group reach the solver.

The solver is coordinate descent with covariance updates (Friedman, Hastie and
Tibshirani 2010), run for a whole grid of penalties and folds at once as one
batched NumPy computation, inside ``applyInPandas`` on the executor that holds
the target's moments.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType


# ------------------------------------------------------------------ moments on Spark

def moment_sums(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per group of ``keys``: ``m``, the row-major flattened sum of u u' over rows, u = ``cols``.

    Columns must be non-null doubles. Partial sums are formed per Arrow batch
    and summed with a regular aggregate (bounded by the number of batches).
    """
    key_fields = [df.schema[k] for k in keys]
    schema = StructType([StructField(f.name, f.dataType) for f in key_fields] +
                        [StructField("m", ArrayType(DoubleType()))])
    d = len(cols)

    def partial(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[cols].to_numpy(dtype=float)
            groups = pdf.groupby(keys, sort=False).indices if keys else {(): np.arange(len(pdf))}
            out = {k: [] for k in keys}
            out["m"] = []
            for key, idx in groups.items():
                key = key if isinstance(key, tuple) else (key,)
                u = x[idx]
                for k, v in zip(keys, key):
                    out[k].append(v)
                out["m"].append((u.T @ u).ravel())
            yield pd.DataFrame(out)

    parts = df.select(*keys, *[F.col(c).cast("double") for c in cols]).mapInPandas(partial, schema)
    long = parts.select(*keys, F.posexplode("m").alias("pos", "v")).groupBy(*keys, "pos").agg(F.sum("v").alias("v"))
    mat = long.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("_m"))
    return mat.select(*keys, F.transform("_m", lambda s: s["v"]).alias("m"), F.lit(d).alias("dim"))


def augmented_columns(df: DataFrame, features: list[str], y: str = "y", prefix: str = "_u") -> tuple[DataFrame, list[str]]:
    """Add u = [1, zero-filled features, missing flags, y] as columns; return their names."""
    names = [f"{prefix}0"]
    out = df.withColumn(names[0], F.lit(1.0))
    for j, f in enumerate(features):
        c = f"{prefix}x{j}"
        out = out.withColumn(c, F.coalesce(F.col(f).cast("double"), F.lit(0.0)))
        names.append(c)
    for j, f in enumerate(features):
        c = f"{prefix}m{j}"
        out = out.withColumn(c, F.col(f).isNull().cast("double"))
        names.append(c)
    out = out.withColumn(f"{prefix}y", F.col(y).cast("double"))
    names.append(f"{prefix}y")
    return out, names


# ------------------------------------------------------------------ NumPy kernels

def imputation_map(p: int, medians: np.ndarray) -> np.ndarray:
    """A with x' = A u for u = [1, x0, m, y]: x'_j = x0_j + median_j m_j (NaN median -> 0)."""
    d = 2 * p + 2
    a = np.zeros((p, d))
    med = np.nan_to_num(np.asarray(medians, dtype=float), nan=0.0)
    for j in range(p):
        a[j, 1 + j] = 1.0
        a[j, 1 + p + j] = med[j]
    return a


def standardized_problem(t: np.ndarray, a: np.ndarray, yi: int):
    """From raw moments ``t`` and feature map ``a``: mean, scale, y mean, Gram G and c = z'y/n."""
    n = t[0, 0]
    sx = a @ t[:, 0]
    sxx = a @ t @ a.T
    sy = t[0, yi]
    sxy = a @ t[:, yi]
    mu = sx / n
    cov = sxx / n - np.outer(mu, mu)
    var = np.clip(np.diag(cov), 0.0, None)
    scale = np.sqrt(var)
    const = var <= 1e-12 * (1.0 + mu * mu)
    scale = np.where(const, 1.0, scale)
    ybar = sy / n
    cxy = sxy / n - mu * ybar
    g = cov / np.outer(scale, scale)
    g[const, :] = 0.0
    g[:, const] = 0.0
    c = np.where(const, 0.0, cxy / scale)
    return mu, scale, ybar, g, c


def elastic_net_cd(g: np.ndarray, c: np.ndarray, l1: np.ndarray, l2: np.ndarray,
                   tol: float = 1e-10, max_sweeps: int = 20000) -> np.ndarray:
    """Minimise 1/2 b'Gb - c'b + l1 |b|_1 + l2/2 |b|^2 for many problems at once.

    ``g`` (S, p, p) and ``c`` (S, p) are per data set; ``l1``, ``l2`` are per
    penalty (B,), or per penalty and feature (B, p). Fails if it does not converge. Returns b with shape (S, B, p). With G the centred Gram matrix / n
    this is the elastic net RSS/2n + alpha rho |b|_1 + alpha (1 - rho)/2 |b|^2.
    """
    s, p = c.shape
    b = np.zeros((s, len(l1), p))
    q = np.zeros_like(b)
    diag = np.einsum("sii->si", g)
    l1, l2 = (np.broadcast_to(x if x.ndim == 2 else x[:, None], (len(x), p))[None]
              for x in (np.asarray(l1, dtype=float), np.asarray(l2, dtype=float)))
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            old = b[:, :, j]
            dj = diag[:, j][:, None]
            r = c[:, j][:, None] - q[:, :, j] + dj * old
            den = dj + l2[:, :, j]
            new = np.where(den > 0, np.sign(r) * np.maximum(np.abs(r) - l1[:, :, j], 0.0) / np.where(den > 0, den, 1.0), 0.0)
            delta = new - old
            step = np.abs(delta).max()
            if step > 0:
                b[:, :, j] = new
                q += delta[:, :, None] * g[:, j, :][:, None, :]
                biggest = max(biggest, step)
        if biggest < tol:
            return b
    raise ArithmeticError(f"coordinate descent still moves by {biggest:.1e} after {max_sweeps} sweeps")


def residual_forms(beta: np.ndarray, mu: np.ndarray, scale: np.ndarray, ybar: float, intercept: float | None,
                   a: np.ndarray, yi: int) -> np.ndarray:
    """g with residual = g'u for predictions intercept + b'(A u - mu)/scale; shape (B, d)."""
    w = beta / scale[None, :]
    b0 = ybar if intercept is None else intercept
    const = b0 - w @ mu
    g = -(w @ a)
    g[:, 0] -= const
    g[:, yi] += 1.0
    return g


def quad_sse(g: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Sum of squared residuals g'u over the rows summarised by moments ``v``."""
    return np.einsum("bd,de,be->b", g, v, g)


def ols_from_moments(xtx: np.ndarray, xty: np.ndarray, yty: float, n: float):
    """OLS (intercept included in X) by pseudo-inverse: minimum-norm estimates for collinear designs."""
    inv = np.linalg.pinv(xtx)
    beta = inv @ xty
    sse = float(yty - 2 * beta @ xty + beta @ xtx @ beta)
    return beta, inv, max(sse, 0.0)


def as_matrix(m, dim: int) -> np.ndarray:
    return np.asarray(m, dtype=float).reshape(dim, dim)


def centered_fits(moments: list[np.ndarray], l1: np.ndarray, l2: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Elastic nets with a free intercept from raw moments of [1, z, y] (z already scaled).

    Returns (betas (B, p), intercepts (B,)) for each of ``moments``; all are solved together.
    """
    if not moments:
        return []
    t = np.stack(moments)
    t = t / t[:, :1, :1]
    mean, my = t[:, 0, 1:-1], t[:, 0, -1]
    g = t[:, 1:-1, 1:-1] - mean[:, :, None] * mean[:, None, :]
    c = t[:, 1:-1, -1] - mean * my[:, None]
    return [(beta, y - beta @ m) for beta, m, y in zip(elastic_net_cd(g, c, l1, l2), mean, my)]


def centered_fit(t: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``centered_fits`` for a single table of moments."""
    return centered_fits([t], l1, l2)[0]
