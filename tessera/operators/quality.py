"""Data-quality operators: uniqueness guards, contract checks and profiles.

Guards are lazy: ``require_unique`` adds a filter whose predicate raises when a
key repeats, so the check runs inside the job that produces the table instead
of as a separate pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.common import qcol


class ContractViolation(RuntimeError):
    """Raised by strict contract checks."""


def require_unique(df: DataFrame, keys: list[str], label: str = "table") -> DataFrame:
    """Pass rows through, failing the job if any key repeats."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    message = F.lit(f"{label}: repeated key ({', '.join(keys)})")
    return (
        df.withColumn("_key_rows", n)
        .filter(F.when(F.col("_key_rows") > 1, F.raise_error(message)).otherwise(F.lit(True)))
        .drop("_key_rows")
    )


def duplicate_keys(df: DataFrame, keys: list[str], sentinel_key: str = "ALL_UNIQUE") -> DataFrame:
    """Keys that repeat, with ``n_rows``; a clean table yields one sentinel row holding the row count."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    dups = counts.filter(F.col("n_rows") > 1)
    summary = counts.agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_if(F.col("n_rows") > 1).alias("_n_dup"),
    )
    first, rest = keys[0], keys[1:]
    sentinel = summary.filter(F.col("_n_dup") == 0).select(
        F.lit(sentinel_key).cast(df.schema[first].dataType).alias(first),
        *[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in rest],
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
    )
    return dups.select(*keys, F.col("n_rows").cast("long")).unionByName(sentinel)


def contract_counts(df: DataFrame, stage: str, keys: list[str], period: str | None = None,
                    period_range: tuple | None = None, domain_cols: list[str] | None = None,
                    domain: tuple = (0, 100)) -> DataFrame:
    """Violation counts per rule for one stage; 0 means the rule holds.

    Rules: unique_key (rows whose key repeats, all copies counted), non_empty
    (1 if there are no rows), year_domain (rows outside ``period_range``),
    pct_domain (non-null values of ``domain_cols`` outside ``domain``, counted
    per value) and null_key (rows with a NULL key part).
    """
    domain_cols = domain_cols or []
    lo, hi = domain
    pct = None
    for c in domain_cols:
        term = F.when((qcol(c) < lo) | (qcol(c) > hi), 1).otherwise(0)
        pct = term if pct is None else pct + term
    pct = pct if pct is not None else F.lit(0)
    group_keys = list(keys) + ([period] if period and period not in keys else [])
    per_key = df.groupBy(*group_keys).agg(F.count("*").alias("_n"), F.sum(pct).alias("_pct"))
    null_key = None
    for k in keys:
        cond = F.col(k).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    # Repeats are counted on the contract key, not on the period helper column.
    dup_n = F.sum(F.col("_n")).over(Window.partitionBy(*keys)) if group_keys != list(keys) else F.col("_n")
    per_key = per_key.withColumn("_key_n", dup_n)
    aggs = [
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("_key_n") > 1, F.col("_n"))), F.lit(0)).alias("unique_key"),
        F.coalesce(F.sum(F.when(null_key, F.col("_n"))), F.lit(0)).alias("null_key"),
        F.coalesce(F.sum("_pct"), F.lit(0)).alias("pct_domain"),
    ]
    if period and period_range:
        outside = ~F.coalesce(F.col(period).between(*period_range), F.lit(False))
        aggs.append(F.coalesce(F.sum(F.when(outside, F.col("_n"))), F.lit(0)).alias("year_domain"))
    stats = per_key.agg(*aggs)
    rules = ["unique_key", "non_empty"]
    if period and period_range:
        rules.append("year_domain")
    rules += ["pct_domain", "null_key"]
    exprs = []
    for r in rules:
        value = F.when(F.col("_rows") == 0, 1).otherwise(0) if r == "non_empty" else F.col(r)
        exprs.append(F.struct(F.lit(r).alias("rule"), value.cast("long").alias("violations")))
    return stats.select(F.lit(stage).alias("stage"), F.inline(F.array(*exprs)))


def enforce_contracts(df: DataFrame, report: DataFrame, offenders_path: str, keys: list[str],
                      period: str | None = None, period_range: tuple | None = None,
                      domain_cols: list[str] | None = None, lo: float = 0.0, hi: float = 100.0) -> None:
    """Strict mode: save offending rows under ``offenders_path`` and raise if any rule fails.

    An existing folder is never overwritten.
    """
    failed = [r["rule"] for r in report.filter(F.col("violations") > 0).select("rule").collect()]
    if not failed:
        return
    bad = F.lit(False)
    if "unique_key" in failed:
        n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
        df = df.withColumn("_n", n)
        bad = bad | (F.col("_n") > 1)
    if "null_key" in failed:
        for k in keys:
            bad = bad | F.col(k).isNull()
    if "year_domain" in failed and period and period_range:
        bad = bad | ~F.col(period).between(*period_range)
    for c in domain_cols or []:
        bad = bad | F.coalesce((qcol(c) < lo) | (qcol(c) > hi), F.lit(False))
    df.filter(F.coalesce(bad, F.lit(True))).drop("_n").write.parquet(offenders_path)
    raise ContractViolation(f"contract rules failed: {', '.join(failed)}")


def missingness(df: DataFrame, cols: list[str], keep_complete: bool = False) -> DataFrame:
    """Null count and percentage per column; complete columns are left out by default."""
    aggs = [F.count("*").alias("_rows")] + [F.count_if(qcol(c).isNull()).alias(c) for c in cols]
    wide = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("long").alias("n_missing")) for c in cols])
    long = wide.select("_rows", F.inline(arr))
    out = long.select(
        "variable", "n_missing",
        F.try_divide(100.0 * F.col("n_missing"), F.col("_rows")).alias("pct_missing"))
    return out if keep_complete else out.filter(F.col("n_missing") > 0)


def missingness_by_period(df: DataFrame, period: str, cols: list[str]) -> DataFrame:
    """Null percentage per period and column, 0 included."""
    aggs = [F.count("*").alias("_rows")] + [F.count_if(qcol(c).isNull()).alias(c) for c in cols]
    wide = df.groupBy(period).agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("_nulls")) for c in cols])
    return wide.select(period, "_rows", F.inline(arr)).select(
        period, "variable", F.try_divide(100.0 * F.col("_nulls"), F.col("_rows")).alias("pct_missing"))


def range_check(df: DataFrame, cols: list[str], lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Minimum, maximum and count of values strictly outside [lo, hi] per column."""
    aggs = []
    for c in cols:
        v = qcol(c).cast("double")
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 F.count_if((v < lo) | (v > hi)).alias(f"{c}__out")]
    wide = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"`{c}__min`").alias("min"),
                             F.col(f"`{c}__max`").alias("max"),
                             F.col(f"`{c}__out`").cast("long").alias("n_outside")) for c in cols])
    return wide.select(F.inline(arr))


def variable_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Valid and missing counts, missing percentage and range per column."""
    aggs = [F.count("*").alias("_rows")]
    for c in cols:
        v = qcol(c)
        aggs += [F.count(v).alias(f"{c}__valid"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    arr = F.array(*[F.struct(
        F.lit(c).alias("variable"),
        F.col(f"`{c}__valid`").cast("long").alias("n_valid"),
        (F.col("_rows") - F.col(f"`{c}__valid`")).cast("long").alias("n_missing"),
        F.try_divide(100.0 * (F.col("_rows") - F.col(f"`{c}__valid`")), F.col("_rows")).alias("pct_missing"),
        F.col(f"`{c}__min`").cast("double").alias("min"),
        F.col(f"`{c}__max`").cast("double").alias("max")) for c in cols])
    return wide.select(F.inline(arr))


def panel_coverage(df: DataFrame, entity: str, period: str) -> DataFrame:
    """Rows and distinct entities per period, plus an overall row with period NULL.

    Distinct counts are exact: entities are de-duplicated per period first,
    so the final aggregates work on one row per entity and period.
    """
    per = df.groupBy(period, entity).agg(F.count("*").alias("_n"))
    by_period = per.groupBy(period).agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count("*").cast("long").alias("n_schools"),
        F.lit(None).cast("long").alias("n_years"))
    overall = per.agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count_distinct(F.col(entity)).cast("long").alias("n_schools"),
        F.count_distinct(F.col(period)).cast("long").alias("n_years"),
    ).select(F.lit(None).cast(df.schema[period].dataType).alias(period), "n_rows", "n_schools", "n_years")
    return by_period.unionByName(overall)


def null_shares(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULL share of every column (one aggregate), long form (column, null_share)."""
    cols = cols or df.columns
    aggs = [F.count("*").alias("_rows")] + [F.count_if(qcol(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("_n")) for i, c in enumerate(cols)])
    return wide.select("_rows", F.inline(arr)).select(
        "column", F.try_divide(F.col("_n").cast("double"), F.col("_rows")).alias("null_share"))


def drop_sparse_report(df: DataFrame, max_null: float = 0.5) -> DataFrame:
    """Every column with its NULL share and whether it is kept (share at most ``max_null``)."""
    shares = null_shares(df)
    return shares.withColumn("kept", F.coalesce(F.col("null_share") <= max_null, F.lit(True)))


def drop_sparse_columns(df: DataFrame, max_null: float = 0.5) -> DataFrame:
    """Keep the columns whose NULL share is at most ``max_null`` (one aggregate decides the schema)."""
    kept = [r["column"] for r in drop_sparse_report(df, max_null).filter("kept").collect()]
    return df.select(*[qcol(c) for c in df.columns if c in kept])
