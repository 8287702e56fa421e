"""Model jobs on the aligned school panel: folds, elastic-net tuning, scoring and inference.

Row-level work (fold assignment, medians, moment matrices, scoring, residual
sums) runs on Spark. Fitted parameters, which are a few numbers per target and
feature, are collected where a later job needs them as literals (scoring is
then one linear expression per target, inside whole-stage code generation).
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tessera.functions.distributions import normal_two_sided_p, t_quantile, t_two_sided_p
from tessera.operators import linear
from tessera.operators.fixed_effects import two_way_effects
from tessera.operators.folds import contiguous_fold_of, group_folds as assign_group_folds, temporal_split as split_by_period
from tessera.operators.ranking import exact_percentiles, group_rank
from tessera.plans.enrichment import aligned_panel
from tessera.plans.panel import school_panel
from tessera.plans.stages import shared_stage
from tessera.session import scratch_path
from tessera.sources.model_files import read_models, write_models
from tessera.sources.schema import ENTITY, PERIOD

ALPHAS = [float(a) for a in np.logspace(-4, 0, 50)]
L1_RATIOS = [round(0.1 * i, 1) for i in range(1, 10)]
FOLDS = 5
HOLDOUT = 0
MIN_ROWS = 100
LAST_TRAIN_YEAR = 2023
TEST_FOLD = -1
ALL_TRAIN = FOLDS


def model_features(df: DataFrame) -> list[str]:
    """Feature columns: every ``x_*`` column of double type."""
    return [c for c, t in df.dtypes if c.startswith("x_") and t == "double"]


def model_targets(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("y_")]


def target_long(df: DataFrame, targets: list[str], keep: list[str]) -> DataFrame:
    """One row per (target, row) with the target's value as ``y``; NULL targets dropped."""
    arr = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("y")) for t in targets])
    return df.select(*keep, F.inline(arr)).filter(F.col("y").isNotNull())


# ------------------------------------------------------------------ eligibility and folds

def eligible_counts(df: DataFrame) -> DataFrame:
    targets = model_targets(df)
    wide = df.agg(*[F.count(F.col(t)).alias(t) for t in targets])
    arr = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).cast("long").alias("n_rows")) for t in targets])
    return wide.select(F.inline(arr)).withColumn("eligible", F.col("n_rows") >= MIN_ROWS)


def eligible_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null rows per outcome and whether there are enough to model."""
    return eligible_counts(aligned_panel(spark, folder))


def eligible_target_names(spark: SparkSession, folder: str) -> list[str]:
    return [r["target"] for r in eligible_targets(spark, folder).filter("eligible").collect()]


def group_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five school folds over the graduation-rate rows, by the greedy size rule."""
    rows = aligned_panel(spark, folder).filter(F.col("y_grad_4yr").isNotNull())
    return assign_group_folds(rows, ENTITY, FOLDS)


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each panel row labelled train (up to 2023) or test (2024 on)."""
    return split_by_period(school_panel(spark, folder), PERIOD, LAST_TRAIN_YEAR).select(ENTITY, PERIOD, "split")


def design_with_folds(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str], list[str]]:
    """Target-long design rows with ``fold``: -1 for the holdout, 0..4 for inner folds (persisted)."""
    panel = aligned_panel(spark, folder)
    features = model_features(panel)
    targets = eligible_target_names(spark, folder)

    def build():
        d = target_long(panel, targets, [ENTITY, PERIOD, *features])
        outer = assign_group_folds(d, ENTITY, FOLDS, by=["target"], fold_col="outer")
        d = d.join(outer.select("target", ENTITY, "outer"), ["target", ENTITY])
        inner = assign_group_folds(d.filter(F.col("outer") != HOLDOUT), ENTITY, FOLDS, by=["target"],
                                   fold_col="inner")
        d = d.join(inner.select("target", ENTITY, "inner"), ["target", ENTITY], "left")
        return d.withColumn("fold", F.when(F.col("outer") == HOLDOUT, F.lit(TEST_FOLD)).otherwise(F.col("inner")))

    return shared_stage(spark, folder, "model_design", build), features, targets


# ------------------------------------------------------------------ fold medians and moments

def fold_set_medians(design: DataFrame, features: list[str]) -> DataFrame:
    """Exact medians per (target, training set, feature index).

    Set s < 5 is the inner training set without fold s; set 5 is all training rows.
    Medians come from per-fold value histograms summed over each set's folds.
    """
    arr = F.array(*[F.col(f).cast("double") for f in features])
    long = design.filter(F.col("fold") >= 0).select("target", "fold", F.posexplode(arr).alias("j", "v")) \
        .filter(F.col("v").isNotNull())
    hist = long.groupBy("target", "fold", "j", "v").agg(F.count("*").alias("w"))
    sets = F.filter(F.array(*[F.lit(i) for i in range(FOLDS + 1)]), lambda s: s != F.col("fold"))
    per_set = hist.withColumn("set", F.explode(sets)).groupBy("target", "set", "j", "v").agg(F.sum("w").alias("w"))
    med = exact_percentiles(per_set, "v", [0.5], ["target", "set", "j"], weight="w")
    return med.select("target", "set", "j", F.col("value").alias("median"))


def fold_moments(design: DataFrame, features: list[str]) -> DataFrame:
    aug, cols = linear.augmented_columns(design, features)
    return linear.moment_sums(aug, ["target", "fold"], cols)


MODEL_ROW_SCHEMA = StructType([
    StructField("target", StringType()), StructField("rec", StringType()), StructField("feature", StringType()),
    StructField("intercept", DoubleType()), StructField("train_mse", DoubleType()),
    StructField("test_mse", DoubleType()), StructField("r2_test", DoubleType()),
    StructField("best_alpha", DoubleType()), StructField("best_l1_ratio", DoubleType()),
    StructField("n_train", LongType()), StructField("n_test", LongType()),
    StructField("mean", DoubleType()), StructField("scale", DoubleType()), StructField("median", DoubleType()),
    StructField("coefficient_scaled", DoubleType()), StructField("coefficient_original_units", DoubleType()),
    StructField("rank", IntegerType()),
])


def tune_target(features: list[str], mats: dict[int, np.ndarray], meds: dict[int, np.ndarray],
                alphas: list[float], ratios: list[float]) -> dict:
    """Grid-search one target from its fold moments and set medians; refit on all training folds."""
    p = len(features)
    yi = 2 * p + 1
    inner = sorted(f for f in mats if f >= 0)
    grid = [(a, r) for a in alphas for r in ratios]
    l1 = np.array([a * r for a, r in grid])
    l2 = np.array([a * (1 - r) for a, r in grid])
    sets = [s for s in inner if any(f != s for f in inner)] + [ALL_TRAIN]
    probs = []
    for s in sets:
        train = sum(mats[f] for f in inner if f != s)
        a = linear.imputation_map(p, meds.get(s, np.full(p, np.nan)))
        probs.append((s, train, a) + linear.standardized_problem(train, a, yi))
    g = np.stack([pr[6] for pr in probs])
    c = np.stack([pr[7] for pr in probs])
    betas = linear.elastic_net_cd(g, c, l1, l2)
    scores = []
    for i, (s, train, a, mu, scale, ybar, _, _) in enumerate(probs):
        if s == ALL_TRAIN:
            continue
        v = mats[s]
        form = linear.residual_forms(betas[i], mu, scale, ybar, None, a, yi)
        scores.append(linear.quad_sse(form, v) / v[0, 0])
    mean_mse = np.mean(np.stack(scores), axis=0) if scores else np.zeros(len(grid))
    best = int(np.argmin(mean_mse))
    s_all, train, a, mu, scale, ybar, _, _ = probs[-1]
    beta = betas[-1, best]
    form = linear.residual_forms(beta[None], mu, scale, ybar, None, a, yi)
    train_mse = float(linear.quad_sse(form, train)[0] / train[0, 0])
    test = mats.get(TEST_FOLD)
    if test is not None and test[0, 0] > 0:
        sse = float(linear.quad_sse(form, test)[0])
        n_t = test[0, 0]
        sst = test[yi, yi] - test[0, yi] ** 2 / n_t
        test_mse, r2 = sse / n_t, (1 - sse / sst if sst > 0 else float("nan"))
    else:
        test_mse, r2, n_t = float("nan"), float("nan"), 0.0
    return {"alpha": grid[best][0], "l1_ratio": grid[best][1], "beta": beta, "mu": mu, "scale": scale,
            "intercept": ybar, "train_mse": train_mse, "test_mse": test_mse, "r2": r2,
            "n_train": int(round(train[0, 0])), "n_test": int(round(n_t)), "medians": meds.get(ALL_TRAIN)}


def _model_rows(target: str, features: list[str], res: dict) -> pd.DataFrame:
    order = sorted(range(len(features)), key=lambda j: (-abs(res["beta"][j]), features[j]))
    rank = {j: i + 1 for i, j in enumerate(order)}
    rows = [{"target": target, "rec": "model", "intercept": res["intercept"], "train_mse": res["train_mse"],
             "test_mse": res["test_mse"], "r2_test": res["r2"], "best_alpha": res["alpha"],
             "best_l1_ratio": res["l1_ratio"], "n_train": res["n_train"], "n_test": res["n_test"]}]
    med = res["medians"] if res["medians"] is not None else np.full(len(features), np.nan)
    for j, f in enumerate(features):
        b = float(res["beta"][j])
        rows.append({"target": target, "rec": "feature", "feature": f, "mean": float(res["mu"][j]),
                     "scale": float(res["scale"][j]), "median": None if np.isnan(med[j]) else float(med[j]),
                     "coefficient_scaled": b, "coefficient_original_units": b / float(res["scale"][j]),
                     "rank": rank[j]})
    out = pd.DataFrame(rows, columns=[f.name for f in MODEL_ROW_SCHEMA.fields])
    return out.astype({"n_train": "Int64", "n_test": "Int64", "rank": "Int64"})


def model_records(spark: SparkSession, folder: str) -> DataFrame:
    """Long model records (one 'model' row and one row per feature per target), persisted."""
    def build():
        design, features, _ = design_with_folds(spark, folder)
        moments = fold_moments(design, features)
        medians = fold_set_medians(design, features)
        d = 2 * len(features) + 2

        def solve(key, mom: pd.DataFrame, med: pd.DataFrame) -> pd.DataFrame:
            target = key[0]
            mats = {int(r.fold): linear.as_matrix(r.m, d) for r in mom.itertuples()}
            meds: dict[int, np.ndarray] = {}
            for r in med.itertuples():
                meds.setdefault(int(r.set), np.full(len(features), np.nan))[int(r.j)] = r.median
            return _model_rows(target, features, tune_target(features, mats, meds, ALPHAS, L1_RATIOS))

        return moments.groupBy("target").cogroup(medians.groupBy("target")).applyInPandas(solve, MODEL_ROW_SCHEMA)

    return shared_stage(spark, folder, "model_records", build)


def models_from_records(records: DataFrame) -> DataFrame:
    """Assemble one nested row per target from long model records."""
    models = records.filter(F.col("rec") == "model").select(
        "target", "intercept", "train_mse", "test_mse", "r2_test", "best_alpha", "best_l1_ratio", "n_train", "n_test")
    feats = records.filter(F.col("rec") == "feature")
    coef = F.struct(F.col("feature").alias("feature"), F.col("coefficient_scaled").alias("coefficient_scaled"),
                    F.col("coefficient_original_units").alias("coefficient_original_units"))
    nested = feats.groupBy("target").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "mean"))).alias("scaler_mean"),
        F.map_from_entries(F.collect_list(F.struct("feature", "scale"))).alias("scaler_scale"),
        F.map_from_entries(F.collect_list(F.struct("feature", "median"))).alias("medians"),
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("rank"), coef.alias("c")))),
                    lambda s: s["c"]).alias("coefficients"))
    return models.join(nested, "target")


def fit_elastic_net_models(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tuned elastic net per eligible outcome, with scaler, medians and ranked coefficients.

    The models are also written as nested JSON to ``out``, by default a fresh folder in
    the session's checkpoint folder.
    """
    models = models_from_records(model_records(spark, folder))
    write_models(models, out or scratch_path(spark, f"models-{uuid.uuid4().hex}"))
    return models


def coefficient_path(spark: SparkSession, folder: str, highlighted: int = 10) -> DataFrame:
    """Each outcome's coefficients in original units along the grid of penalties.

    All rows with the outcome take part, at the mix of penalties that its tuned model
    chose. The features with the largest coefficients at the smallest penalty are
    highlighted.
    """
    ratios = {r["target"]: r["best_l1_ratio"] for r in
              model_records(spark, folder).filter("rec = 'model'").select("target", "best_l1_ratio").collect()}
    panel = aligned_panel(spark, folder)
    features = model_features(panel)
    rows = target_long(panel, sorted(ratios), [ENTITY, PERIOD, *features])
    arr = F.array(*[F.col(f).cast("double") for f in features])
    medians = exact_percentiles(rows.select("target", F.posexplode(arr).alias("j", "v")), "v", [0.5], ["target", "j"])
    moments = linear.moment_sums(*_augmented(rows, features))
    p = len(features)

    def trace(key, mom: pd.DataFrame, med: pd.DataFrame) -> pd.DataFrame:
        ratio, alphas, fill = ratios[key[0]], np.array(ALPHAS), np.full(p, np.nan)
        fill[med.j.to_numpy(dtype=int)] = med.value.to_numpy(dtype=float)
        problem = linear.standardized_problem(linear.as_matrix(mom.m.iloc[0], 2 * p + 2), linear.imputation_map(p, fill), 2 * p + 1)
        scale, gram, cross = problem[1], problem[3], problem[4]
        # In standardised units a feature's penalty shrinks with its scale.
        beta = linear.elastic_net_cd(gram[None], cross[None], np.outer(alphas * ratio, 1 / scale),
                                     np.outer(alphas * (1 - ratio), 1 / scale ** 2))[0] / scale
        top = sorted(range(p), key=lambda j: (-abs(beta[0, j]), features[j]))[:highlighted]
        return pd.DataFrame({
            "target": key[0], "feature": np.repeat(features, len(alphas)), "step": np.tile(np.arange(len(alphas)), p),
            "alpha": np.tile(alphas, p), "l1_ratio": ratio, "coefficient": beta.T.ravel(),
            "highlighted": np.repeat(np.isin(np.arange(p), top), len(alphas))})

    return moments.groupBy("target").cogroup(medians.groupBy("target")).applyInPandas(
        trace, "target string, feature string, step int, alpha double, l1_ratio double, coefficient double, "
               "highlighted boolean")


def _augmented(rows: DataFrame, features: list[str]) -> tuple[DataFrame, list[str], list[str]]:
    aug, cols = linear.augmented_columns(rows, features)
    return aug, ["target"], cols


def coefficient_rows(spark: SparkSession, folder: str) -> DataFrame:
    return model_records(spark, folder).filter(F.col("rec") == "feature").select(
        "target", "feature", "coefficient_scaled", "coefficient_original_units", "rank", "mean", "scale", "median")


def coefficient_table(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled and original-unit coefficients per target with their rank."""
    return coefficient_rows(spark, folder).select(
        "target", "feature", "coefficient_scaled", "coefficient_original_units", F.col("rank").cast("int"))


def top_features(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` features with the largest absolute scaled coefficient per target."""
    return coefficient_rows(spark, folder).filter(F.col("rank") <= k).select(
        "target", F.col("rank").cast("int"), "feature", "coefficient_scaled", "coefficient_original_units")


def sparsity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Features, zeroed features and retained features of each target's own model."""
    c = coefficient_rows(spark, folder)
    return c.groupBy("target").agg(F.count("*").cast("long").alias("n_features"),
                                   F.count_if(F.col("coefficient_scaled") == 0).cast("long").alias("n_zero")) \
        .withColumn("n_retained", F.col("n_features") - F.col("n_zero"))


# ------------------------------------------------------------------ scoring

def fitted_parameters(spark: SparkSession, folder: str) -> dict[str, dict]:
    """Per target: intercept and per-feature (median, mean, scale, coefficient) — a few numbers."""
    rec = model_records(spark, folder).collect()
    out: dict[str, dict] = {}
    for r in rec:
        m = out.setdefault(r["target"], {"features": {}})
        if r["rec"] == "model":
            m["intercept"] = r["intercept"]
        else:
            m["features"][r["feature"]] = (r["median"], r["mean"], r["scale"], r["coefficient_scaled"],
                                          r["coefficient_original_units"], r["rank"])
    return out


def score_expression(params: dict, overrides: dict | None = None):
    """intercept + sum coef x (coalesce(x, median) - mean) / scale as one column expression."""
    overrides = overrides or {}
    expr = F.lit(params["intercept"])
    for f, (med, mean, scale, coef, _, _) in params["features"].items():
        if coef == 0:
            continue
        x = overrides.get(f, F.col(f))
        filled = F.coalesce(x, F.lit(med)) if med is not None else x
        expr = expr + F.lit(coef) * ((filled - F.lit(mean)) / F.lit(scale))
    return expr


def scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    panel = aligned_panel(spark, folder)
    params = fitted_parameters(spark, folder)
    arr = F.array(*[F.struct(F.lit(t).alias("target"), score_expression(p).alias("prediction"))
                    for t, p in sorted(params.items())])
    return panel.select(ENTITY, PERIOD, *model_targets(panel), F.inline(arr))


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction of every aligned row under each target's fitted model."""
    return scored_rows(spark, folder).select(ENTITY, PERIOD, "target", "prediction")


def regression_metrics_of(df: DataFrame, by: list[str]) -> DataFrame:
    """n, MSE, RMSE, MAE and R^2 about the group's own mean, from ``y`` and ``prediction``."""
    e = F.col("y") - F.col("prediction")
    agg = df.groupBy(*by).agg(F.count("*").cast("long").alias("n"), F.avg(e * e).alias("mse"),
                              F.avg(F.abs(e)).alias("mae"), F.sum(e * e).alias("_sse"),
                              F.var_pop("y").alias("_var"))
    sst = F.col("_var") * F.col("n")
    return agg.select(*by, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
                      F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Error and fit per target on the holdout schools ('test') and the rest ('train')."""
    scored = scored_rows(spark, folder)
    design, _, _ = design_with_folds(spark, folder)
    obs = design.select("target", ENTITY, PERIOD, "y",
                        F.when(F.col("fold") == TEST_FOLD, "test").otherwise("train").alias("split"))
    j = obs.join(scored.select("target", ENTITY, PERIOD, "prediction"), ["target", ENTITY, PERIOD])
    return regression_metrics_of(j, ["target", "split"]).select("target", "split", "n", "mse", "rmse", "mae", "r2")


def model_file_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the fitted models as nested JSON and read them back with their schema."""
    path = path or scratch_path(spark, f"models-{uuid.uuid4().hex}")
    fit_elastic_net_models(spark, folder, path)
    back = read_models(spark, path)
    return back.select("target", "best_alpha", "best_l1_ratio", "coefficients")


# ------------------------------------------------------------------ imputation and fixed fits

def filled_moments(long: DataFrame, medians: DataFrame) -> DataFrame:
    """Per feature the mean and population deviation of its values, NULLs filled with its median.

    ``medians`` has one row per feature; broadcast, it spares a shuffle of all values.
    """
    return long.join(F.broadcast(medians), "feature", "left").withColumn("f", F.coalesce("v", "median")) \
        .groupBy("feature").agg(F.avg("f").alias("mean"), F.stddev_pop("f").alias("sd"), F.max("median").alias("median"))


def standardizer(train: DataFrame, features: list[str]) -> dict[str, tuple]:
    """Exact training medians, then mean and population deviation of the filled values."""
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])
    long = train.select(F.inline(arr))
    med = exact_percentiles(long, "v", [0.5], ["feature"]).select("feature", F.col("value").alias("median"))
    out = {}
    for r in filled_moments(long, med).collect():
        sd = r["sd"]
        scale = 1.0 if sd is None or sd == 0 or (r["mean"] is not None and sd <= 1e-12 * (1 + abs(r["mean"]))) else sd
        out[r["feature"]] = (r["median"], r["mean"], scale)
    for f in features:
        out.setdefault(f, (None, None, 1.0))
    return out


def z_expression(f: str, params: tuple):
    med, mean, scale = params
    if med is None or mean is None:
        return F.lit(None).cast("double")
    return (F.coalesce(F.col(f).cast("double"), F.lit(med)) - F.lit(mean)) / F.lit(scale)


def impute_and_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised features of every panel row with training medians and moments."""
    panel = split_by_period(school_panel(spark, folder), PERIOD, LAST_TRAIN_YEAR)
    features = [c for c, t in panel.dtypes if c.startswith("x_") and t == "double"]
    params = standardizer(panel.filter(F.col("split") == "train"), features)
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), z_expression(f, params[f]).alias("z")) for f in features])
    return panel.select(ENTITY, PERIOD, F.inline(arr))


def elastic_net_fit(spark: SparkSession, folder: str, target: str = "y_grad_4yr",
                    alpha: float = 0.01, l1_ratio: float = 0.5) -> DataFrame:
    """One elastic net at a fixed penalty on the training years, coefficients on the z scale."""
    panel = split_by_period(school_panel(spark, folder), PERIOD, LAST_TRAIN_YEAR)
    features = [c for c, t in panel.dtypes if c.startswith("x_") and t == "double"]
    train = panel.filter(F.col("split") == "train")
    params = standardizer(train, features)
    rows = train.filter(F.col(target).isNotNull()).select(
        F.lit(1.0).alias("_one"),
        *[F.coalesce(z_expression(f, params[f]), F.lit(0.0)).alias(f"_z{j}") for j, f in enumerate(features)],
        F.col(target).cast("double").alias("_y"), F.lit(0).alias("_k"))
    cols = ["_one"] + [f"_z{j}" for j in range(len(features))] + ["_y"]
    m = linear.moment_sums(rows, ["_k"], cols).first()
    t = linear.as_matrix(m["m"], len(cols))
    beta, b0 = linear.centered_fit(t, np.array([alpha * l1_ratio]), np.array([alpha * (1 - l1_ratio)]))
    data = [(f, float(beta[0, j])) for j, f in enumerate(features)] + [("(intercept)", float(b0[0]))]
    return spark.createDataFrame(data, "feature string, coefficient_scaled double")


# ------------------------------------------------------------------ inference on selected features

def selected_features(spark: SparkSession, folder: str, k: int = 10) -> dict[str, list[str]]:
    """Per target, its top ``k`` features by |scaled coefficient| among the non-zero ones."""
    params = fitted_parameters(spark, folder)
    out = {}
    for t, p in params.items():
        feats = [(v[5], f) for f, v in p["features"].items() if v[3] != 0]
        out[t] = [f for _, f in sorted(feats)[:k]]
    return out


def _selected_design(spark: SparkSession, folder: str, sel: dict[str, list[str]]) -> DataFrame:
    """Rows (target, school, year, y, x array in selection order), complete in y and x, all years."""
    panel = aligned_panel(spark, folder)
    targets = [t for t in sel if sel[t]]
    d = target_long(panel, targets, [ENTITY, PERIOD, *model_features(panel)])
    xs = None
    for t in targets:
        arr = F.array(*[F.col(f).cast("double") for f in sel[t]])
        xs = F.when(F.col("target") == t, arr) if xs is None else xs.when(F.col("target") == t, arr)
    d = d.withColumn("x", xs)
    return d.filter(F.forall("x", lambda v: v.isNotNull()))


def _ols_inputs(design: DataFrame, kmax: int) -> DataFrame:
    cols = ["_one"] + [f"_x{j}" for j in range(kmax)] + ["_y"]
    rows = design.select("target", F.lit(1.0).alias("_one"),
                         *[F.coalesce(F.try_element_at("x", F.lit(j + 1)), F.lit(0.0)).alias(f"_x{j}")
                           for j in range(kmax)], F.col("y").alias("_y"))
    return linear.moment_sums(rows, ["target"], cols)


def ols_fits(spark: SparkSession, folder: str) -> tuple[dict, dict[str, list[str]]]:
    """OLS per target on its selected features: estimates, covariance pieces and fit stats."""
    sel = selected_features(spark, folder)
    kmax = max([len(v) for v in sel.values()] + [1])
    design = _selected_design(spark, folder, sel)
    fits = {}
    for r in _ols_inputs(design, kmax).collect():
        t = r["target"]
        k = len(sel[t])
        m = linear.as_matrix(r["m"], kmax + 2)
        idx = list(range(0, k + 1))
        yi = kmax + 1
        xtx = m[np.ix_(idx, idx)]
        xty = m[idx, yi]
        n = m[0, 0]
        beta, inv, sse = linear.ols_from_moments(xtx, xty, m[yi, yi], n)
        sst = m[yi, yi] - m[0, yi] ** 2 / n
        fits[t] = {"beta": beta, "inv": inv, "sse": sse, "n": n, "k": k, "sst": sst}
    return fits, sel


def post_selection_ols(spark: SparkSession, folder: str) -> DataFrame:
    """OLS with classical errors on each target's ten strongest non-zero features."""
    fits, sel = ols_fits(spark, folder)
    rows = []
    for t, f in fits.items():
        dof = f["n"] - f["k"] - 1
        sigma2 = f["sse"] / dof if dof > 0 else float("nan")
        se = np.sqrt(np.clip(np.diag(f["inv"]) * sigma2, 0, None))
        tstat = f["beta"] / np.where(se > 0, se, np.nan)
        p = t_two_sided_p(tstat, np.full(len(tstat), dof))
        crit = t_quantile(0.975, dof)
        r2 = 1 - f["sse"] / f["sst"] if f["sst"] > 0 else float("nan")
        for i, term in enumerate(["const"] + sel[t]):
            rows.append((t, term, float(f["beta"][i]), _num(se[i]), _num(tstat[i]), _num(p[i]),
                         _num(f["beta"][i] - crit * se[i]), _num(f["beta"][i] + crit * se[i]), int(f["n"]), _num(r2)))
    schema = ("target string, term string, estimate double, std_error double, t double, p_value double, "
              "ci_low double, ci_high double, n long, r2 double")
    return spark.createDataFrame(rows, schema)


def _num(v) -> float | None:
    v = float(v)
    return None if math.isnan(v) or math.isinf(v) else v


def clustered_standard_errors(spark: SparkSession, folder: str, cluster: str = ENTITY) -> DataFrame:
    """School-clustered (sandwich) errors for the post-selection OLS fits, normal p-values."""
    fits, sel = ols_fits(spark, folder)
    kmax = max([len(v) for v in sel.values()] + [1])
    design = _selected_design(spark, folder, sel)
    resid = None
    for t, f in fits.items():
        pred = F.lit(float(f["beta"][0]))
        for j in range(f["k"]):
            pred = pred + F.lit(float(f["beta"][j + 1])) * F.col("x")[j]
        resid = F.when(F.col("target") == t, F.col("y") - pred) if resid is None else resid.when(F.col("target") == t, F.col("y") - pred)
    e = design.withColumn("_e", resid)
    score = e.groupBy("target", cluster).agg(
        F.sum("_e").alias("_s0"), *[F.sum(F.coalesce(F.try_element_at("x", F.lit(j + 1)), F.lit(0.0)) * F.col("_e")).alias(f"_s{j + 1}")
                                    for j in range(kmax)])
    cols = [f"_s{j}" for j in range(kmax + 1)]
    meat = linear.moment_sums(score.withColumn("_one", F.lit(1.0)), ["target"], ["_one"] + cols)
    rows = []
    for r in meat.collect():
        t = r["target"]
        f = fits[t]
        k = f["k"]
        m = linear.as_matrix(r["m"], kmax + 2)
        groups = m[0, 0]
        s = m[1:k + 2, 1:k + 2]
        kk = k + 1
        c = groups / (groups - 1) * (f["n"] - 1) / (f["n"] - kk) if groups > 1 and f["n"] > kk else float("nan")
        v = c * f["inv"] @ s @ f["inv"]
        se = np.sqrt(np.clip(np.diag(v), 0, None))
        z = f["beta"] / np.where(se > 0, se, np.nan)
        p = normal_two_sided_p(z)
        for i, term in enumerate(["const"] + sel[t]):
            rows.append((t, term, float(f["beta"][i]), _num(se[i]), _num(z[i]), _num(p[i])))
    return spark.createDataFrame(rows, "target string, term string, estimate double, std_error double, "
                                       "z double, p_value double")


def within_school_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How outcomes move when a school's own circumstances change.

    Same features and rows as ``post_selection_ols``, with a free level for every school and
    every year, so neither lasting differences between schools nor a year's shocks count.
    """
    sel = selected_features(spark, folder)
    design = _selected_design(spark, folder, sel)
    return two_way_effects(design, sel, ENTITY, PERIOD).withColumnRenamed("n_units", "n_schools")


def cross_validated_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Five school-fold R^2 of OLS on the selected features with training-fold medians."""
    panel = aligned_panel(spark, folder)
    sel = selected_features(spark, folder)
    targets = [t for t in eligible_target_names(spark, folder) if sel.get(t)]
    kmax = max([len(sel[t]) for t in targets] + [1])
    d = target_long(panel, targets, [ENTITY, PERIOD, *model_features(panel)])
    xs = None
    for t in targets:
        arr = F.array(*[F.col(f).cast("double") for f in sel[t]] + [F.lit(None).cast("double")] * (kmax - len(sel[t])))
        xs = F.when(F.col("target") == t, arr) if xs is None else xs.when(F.col("target") == t, arr)
    d = d.withColumn("x", xs)
    folds = assign_group_folds(d, ENTITY, FOLDS, by=["target"])
    d = d.join(folds.select("target", ENTITY, "fold"), ["target", ENTITY])
    feats = [f"_f{j}" for j in range(kmax)]
    d = d.select("target", "fold", "y", *[F.col("x")[j].alias(feats[j]) for j in range(kmax)])
    hist = d.select("target", "fold", F.posexplode(F.array(*feats)).alias("j", "v")).filter(F.col("v").isNotNull()) \
        .groupBy("target", "fold", "j", "v").agg(F.count("*").alias("w"))
    sets = F.filter(F.array(*[F.lit(i) for i in range(FOLDS)]), lambda s: s != F.col("fold"))
    per_set = hist.withColumn("set", F.explode(sets)).groupBy("target", "set", "j", "v").agg(F.sum("w").alias("w"))
    meds = exact_percentiles(per_set, "v", [0.5], ["target", "set", "j"], weight="w").collect()
    aug, cols = linear.augmented_columns(d, feats)
    mom = linear.moment_sums(aug, ["target", "fold"], cols).collect()
    med_map: dict[tuple, float] = {(r["target"], r["set"], r["j"]): r["value"] for r in meds}
    mats: dict[str, dict[int, np.ndarray]] = {}
    for r in mom:
        mats.setdefault(r["target"], {})[int(r["fold"])] = linear.as_matrix(r["m"], len(cols))
    rows = []
    p = kmax
    yi = 2 * p + 1
    for t in targets:
        k = len(sel[t])
        r2s = []
        for fold in range(FOLDS):
            if fold not in mats.get(t, {}):
                continue
            train = sum(m for f, m in mats[t].items() if f != fold)
            med = np.array([med_map.get((t, fold, j), np.nan) for j in range(p)])
            a = linear.imputation_map(p, med)[:k]
            x_map = np.vstack([np.eye(1, 2 * p + 2, 0), a])
            xtx = x_map @ train @ x_map.T
            xty = x_map @ train[:, yi]
            beta, _, _ = linear.ols_from_moments(xtx, xty, train[yi, yi], train[0, 0])
            g = -(beta @ x_map)
            g[yi] += 1.0
            v = mats[t][fold]
            sse = float(g @ v @ g)
            sst = v[yi, yi] - v[0, yi] ** 2 / v[0, 0]
            r2s.append((fold, 1 - sse / sst if sst > 0 else float("nan")))
        vals = np.array([r for _, r in r2s])
        mean_r2, std_r2 = float(np.mean(vals)), float(np.std(vals))
        rows += [(t, f, _num(r), _num(mean_r2), _num(std_r2)) for f, r in r2s]
    return spark.createDataFrame(rows, "target string, fold int, r2 double, mean_r2 double, std_r2 double")


def lasso_from_moments(mats: dict[int, np.ndarray], n_alphas: int = 100,
                       eps: float = 1e-3) -> tuple[float, np.ndarray, float]:
    """Penalty with the least error on left-out folds, then coefficients and intercept of a refit on all.

    ``mats`` holds each fold's moments of [1, standardised features, y].
    """
    total = sum(mats.values())
    width = len(total)
    p = width - 2
    n = total[0, 0]
    mz = total[0, 1:1 + p] / n
    my = total[0, -1] / n
    xty = total[1:1 + p, -1] / n - mz * my
    alpha_max = float(np.max(np.abs(xty))) if p else 0.0
    alphas = np.logspace(np.log10(alpha_max), np.log10(alpha_max * eps), n_alphas) if alpha_max > 0 else np.zeros(1)
    left_out = [v for v in mats.values() if 0 < v[0, 0] < n]
    mse = np.zeros(len(alphas))
    for v, (beta, b0) in zip(left_out, linear.centered_fits([total - v for v in left_out], alphas, np.zeros(len(alphas)))):
        g = np.zeros((len(alphas), width))
        g[:, 0] = -b0
        g[:, 1:1 + p] = -beta
        g[:, -1] = 1.0
        mse += linear.quad_sse(g, v) / v[0, 0]
    best = float(alphas[int(np.argmin(mse))])
    beta, b0 = linear.centered_fit(total, np.array([best]), np.array([0.0]))
    return best, beta[0], float(b0[0])


def lasso_cv(spark: SparkSession, folder: str, n_alphas: int = 100, eps: float = 1e-3) -> DataFrame:
    """Lasso per target with the penalty chosen on five contiguous folds, refit on all rows."""
    panel = aligned_panel(spark, folder)
    features = model_features(panel)
    targets = eligible_target_names(spark, folder)
    d = target_long(panel, targets, [ENTITY, PERIOD, *features])
    ranks = group_rank(d.select("target", ENTITY, PERIOD), ["target"], [F.col(ENTITY), F.col(PERIOD)], name="_r")
    ranked = d.join(ranks, ["target", ENTITY, PERIOD])
    ranked = ranked.withColumn("fold", contiguous_fold_of(F.col("_r"), F.col("_gn"), FOLDS))
    rows = []
    for t in targets:
        sub = ranked.filter(F.col("target") == t)
        params = standardizer(sub, features)
        z = sub.select(F.col("fold"), F.lit(1.0).alias("_one"),
                       *[F.coalesce(z_expression(f, params[f]), F.lit(0.0)).alias(f"_z{j}") for j, f in enumerate(features)],
                       F.col("y").alias("_y"))
        cols = ["_one"] + [f"_z{j}" for j in range(len(features))] + ["_y"]
        mats = {int(r["fold"]): linear.as_matrix(r["m"], len(cols)) for r in linear.moment_sums(z, ["fold"], cols).collect()}
        best, beta, _ = lasso_from_moments(mats, n_alphas, eps)
        rows += [(t, f, float(beta[j]), best) for j, f in enumerate(features)]
    return spark.createDataFrame(rows, "target string, feature string, coefficient_scaled double, best_alpha double")

