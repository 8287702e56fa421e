"""Ranks, exact quantiles and rank-based bins without single-task windows.

Spark's ``percentile`` keeps every value of a group in one buffer, and a window
without a partition key sorts every row in one task. The helpers here stay
distributed at any size:

* ``exact_percentiles`` counts equal values, range-partitions the counts by group and
  value, adds up each partition, and looks only into the partitions that hold a wanted
  rank.
* ``global_rank`` range-partitions and sorts rows, numbers them inside each
  partition, and adds the counts of earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.common import qcol
from tessera.session import checkpoint_dir

_ID_BITS = 33


def _key(by: list[str] | None):
    return list(by) if by else []


def exact_percentiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None,
                      weight: str | None = None) -> DataFrame:
    """Exact percentiles with linear interpolation (position (n - 1) p), per group.

    Returns ``by + [prob, n, value]``. NULL values are ignored; a group without
    values gives no rows, and the columns ``by`` must not be NULL. With ``weight`` the
    input is already a histogram: each row stands for ``weight`` copies of its value.
    """
    by = _key(by)
    w = qcol(weight).cast("long") if weight else F.lit(1).cast("long")
    counts = df.select(*[qcol(c) for c in by], qcol(value).cast("double").alias("_v"), w.alias("_w")) \
        .filter(F.col("_v").isNotNull() & (F.col("_w") > 0)).groupBy(*by, "_v").agg(F.sum("_w").alias("_c"))
    # Range bounds come from a sample, so the partitions are written once and read from there.
    checkpoint_dir(df.sparkSession)
    counts = counts.repartitionByRange(*by, "_v").withColumn("_part", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*by)
    before = F.sum("_in").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = counts.groupBy(*by, "_part").agg(F.sum("_c").alias("_in")) \
        .withColumns({"n": F.sum("_in").over(group), "_before": before - F.col("_in")})
    wanted = parts.withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs]))) \
        .withColumn("_at", (F.col("n") - 1) * F.col("prob")) \
        .withColumn("_rank", F.explode(F.array(F.floor("_at"), F.ceil("_at")))) \
        .filter((F.col("_before") <= F.col("_rank")) & (F.col("_rank") < F.col("_before") + F.col("_in")))
    inside = Window.partitionBy(*by, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = counts.join(wanted.select(*by, "_part").distinct(), [*by, "_part"], "left_semi") \
        .withColumn("_end", F.sum("_c").over(inside))
    offset = F.col("_rank") - F.col("_before")
    found = near.join(wanted.drop("_in"), [*by, "_part"]) \
        .filter((offset < F.col("_end")) & (offset >= F.col("_end") - F.col("_c")))
    share = F.max("_at") - F.floor(F.max("_at"))
    return found.groupBy(*by, "prob").agg(
        F.max("n").alias("n"), (F.min("_v") + share * (F.max("_v") - F.min("_v"))).alias("value"))


def global_rank(df: DataFrame, order: list[Column], partitions: int | None = None,
                name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` (row number) over the total order ``order``.

    The order should be total (break ties with key columns) so the numbering
    is deterministic. Rows are range-partitioned and sorted, numbered within
    their partition, and shifted by the counts of all earlier partitions.
    """
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ID_BITS))
    # Range bounds come from a sample whose input order is not fixed after a
    # shuffle, so the numbered rows are materialised once (a reliable
    # checkpoint in the session's checkpoint folder) and both the partition
    # counts and the final rows are read from that single copy.
    checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg((F.max("_idx") + 1).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.withColumn("_off", F.sum("_cnt").over(w) - F.col("_cnt")).select("_pid", "_off")
    return tagged.join(F.broadcast(offsets), "_pid", "inner") \
        .withColumn(name, F.col("_off") + F.col("_idx") + 1).drop("_pid", "_idx", "_off")


def group_rank(df: DataFrame, by: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """1-based rank within each group of ``by`` under ``order`` (distributed, see ``global_rank``)."""
    ranked = global_rank(df, [F.col(c) for c in by] + order, name="_grank")
    starts = ranked.groupBy(*by).agg(F.min("_grank").alias("_gstart"), F.count("*").alias("_gn"))
    return ranked.join(starts, by, "inner") \
        .withColumn(name, F.col("_grank") - F.col("_gstart") + 1).drop("_grank", "_gstart")


def best_per_group(df: DataFrame, by: list[str], value: str, order: list[Column]) -> DataFrame:
    """The row with the largest ``value`` of each group; of equals the first under ``order``.

    Rows without a value take no part. Groups are reduced before the shuffle.
    """
    present = df.filter(qcol(value).isNotNull() & ~F.isnan(qcol(value).cast("double")))
    key = F.struct(-qcol(value).cast("double"), *order)
    best = present.groupBy(*[qcol(c) for c in by]).agg(F.min_by(F.struct(*[qcol(c) for c in df.columns]), key).alias("_row"))
    return best.select("_row.*")


def rank_bins(df: DataFrame, value: str, order: list[Column], k: int = 5,
              labels: list[str] | None = None) -> DataFrame:
    """Equal-count bins of the ordinal rank: bin = max(1, ceil(k (r - 1) / (n - 1))).

    Ties are split by ``order``. Rows with a NULL value get a NULL bin and label.
    """
    present = df.filter(qcol(value).isNotNull())
    missing = df.filter(qcol(value).isNull())
    ranked = global_rank(present, [qcol(value)] + order, name="_r")
    n = present.agg(F.count("*").alias("_n")).withColumn("_k0", F.lit(0))
    ranked = ranked.withColumn("_k0", F.lit(0)).join(F.broadcast(n), "_k0", "inner")
    num = F.lit(k) * (F.col("_r") - 1)
    den = F.col("_n") - 1
    ceil_div = F.floor((num + den - 1) / den)
    bin_ = F.when(F.col("_n") > 1, F.greatest(F.lit(1), ceil_div)).otherwise(F.lit(1)).cast("int")
    labels = labels or [f"Q{i}" for i in range(1, k + 1)]
    label_map = F.create_map(*[x for i, lab in enumerate(labels, 1) for x in (F.lit(i), F.lit(lab))])
    binned = ranked.withColumn("bin", bin_).withColumn("label", label_map[F.col("bin")]) \
        .drop("_r", "_n", "_k0")
    return binned.unionByName(missing.withColumn("bin", F.lit(None).cast("int"))
                              .withColumn("label", F.lit(None).cast("string")))


def quantile_classes(df: DataFrame, value: str, by: list[str], k: int = 5) -> DataFrame:
    """Map classes from exact value quantiles; equal values share a class, upper bounds inclusive.

    Breaks are the exact i/k quantiles with repeats removed; class = 1 + the
    number of breaks strictly below the value. NULL values get a NULL class.
    """
    probs = [i / k for i in range(1, k)]
    q = exact_percentiles(df, value, probs, by)
    breaks = q.groupBy(*by).agg(F.array_distinct(F.transform(
        F.array_sort(F.collect_list(F.struct("prob", "value"))), lambda s: s["value"])).alias("_breaks"))
    joined = df.join(breaks, by, "left")
    cls = F.when(qcol(value).isNotNull(), 1 + F.size(F.filter(
        F.coalesce(F.col("_breaks"), F.array().cast("array<double>")), lambda b: b < qcol(value))))
    return joined.withColumn("class", cls.cast("int")).drop("_breaks")


def auto_percent(df: DataFrame, cols: list[str], threshold: float = 1.0, prob: float = 0.95) -> DataFrame:
    """Multiply all ``cols`` by 100 if the exact ``prob`` quantile of their pooled values is <= threshold."""
    arr = F.array(*[qcol(c).cast("double") for c in cols])
    pooled = df.select(F.explode(arr).alias("_v"))
    q = exact_percentiles(pooled, "_v", [prob])
    flag = q.select((F.col("value") <= threshold).alias("_scale"), F.lit(0).alias("_k"))
    joined = df.withColumn("_k", F.lit(0)).join(F.broadcast(flag), "_k", "left")
    scale = F.coalesce(F.col("_scale"), F.lit(False))
    for c in cols:
        joined = joined.withColumn(c, F.when(scale, qcol(c) * 100.0).otherwise(qcol(c)))
    return joined.drop("_k", "_scale")


def latest_snapshot(df: DataFrame, entity: str, period: str, cols: list[str]) -> DataFrame:
    """Per entity and column: the value of the latest period where it is not NULL, and that period."""
    aggs = []
    for c in cols:
        when_present = F.when(qcol(c).isNotNull(), F.col(period))
        aggs += [F.max_by(qcol(c), when_present).alias(f"{c}__v"), F.max(when_present).alias(f"{c}__y")]
    wide = df.groupBy(entity).agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"`{c}__v`").cast("double").alias("value"),
                             F.col(f"`{c}__y`").alias("value_year")) for c in cols])
    return wide.select(entity, F.inline(arr))
