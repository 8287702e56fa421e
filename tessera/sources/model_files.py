"""Model artefacts as nested JSON files: one record per target, coefficients in rank order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MODEL_SCHEMA = (
    "target string, intercept double, train_mse double, test_mse double, r2_test double, "
    "best_alpha double, best_l1_ratio double, n_train long, n_test long, "
    "scaler_mean map<string,double>, scaler_scale map<string,double>, medians map<string,double>, "
    "coefficients array<struct<feature:string,coefficient_scaled:double,coefficient_original_units:double>>"
)


def write_models(models: DataFrame, path: str) -> None:
    """Write one JSON record per target (maps and the ranked coefficient list nested)."""
    models.coalesce(1).write.option("ignoreNullFields", "false").json(path)


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """Read model records back with their declared schema; array order is preserved."""
    return spark.read.schema(MODEL_SCHEMA).json(path)
