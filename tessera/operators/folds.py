"""Fold assignment: grouped greedy folds, contiguous folds and temporal splits.

Greedy group folds (largest group first, each to the currently lightest fold)
look sequential, but the schedule depends only on the histogram of group
sizes: within one size, every step adds the same amount, so after a short
catch-up the assignment cycles. The schedule is derived from the histogram
(one row per distinct size, a small table), then joined to each group by its
rank within its size, which is computed with a distributed rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tessera.operators.ranking import group_rank


def size_schedule(sizes_desc: list[tuple[int, int]], k: int) -> list[tuple[int, list[int], list[int]]]:
    """For (size, count) pairs in descending size, the fold of each rank within the size.

    Returns (size, head, cycle): rank r (1-based) goes to ``head[r - 1]`` while
    r <= len(head), else to ``cycle[(r - 1 - len(head)) % len(cycle)]``.
    Ties in load go to the lowest fold number.
    """
    loads = [0] * k
    out = []
    for size, count in sizes_desc:
        seen: dict[tuple, int] = {}
        steps: list[int] = []
        load_hist: list[list[int]] = []
        head, cycle = None, None
        t = 0
        while t < count:
            base = min(loads)
            state = tuple(x - base for x in loads)
            if state in seen:
                i = seen[state]
                head, cycle = steps[:i], steps[i:t]
                start_loads = load_hist[i]
                per_cycle = [loads[f] - start_loads[f] for f in range(k)]
                remaining = count - i
                full, rem = divmod(remaining, len(cycle))
                new_loads = [start_loads[f] + full * per_cycle[f] for f in range(k)]
                for f in cycle[:rem]:
                    new_loads[f] += size
                loads = new_loads
                break
            seen[state] = t
            load_hist.append(list(loads))
            f = min(range(k), key=lambda j: (loads[j], j))
            steps.append(f)
            loads[f] += size
            t += 1
        if head is None:
            head, cycle = steps, []
        out.append((size, head, cycle))
    return out


def group_folds(df: DataFrame, group: str, k: int = 5, by: list[str] | None = None,
                fold_col: str = "fold") -> DataFrame:
    """Assign each group (per ``by`` key) to one of ``k`` folds by the greedy size rule.

    Returns ``by + [group, n_rows, fold]``: groups sorted by row count
    descending (ties by group key ascending) each go to the fold with the
    fewest rows so far (ties to the lowest fold).
    """
    by = list(by or [])
    spark = df.sparkSession
    sizes = df.groupBy(*by, group).agg(F.count("*").alias("n_rows"))
    hist = sizes.groupBy(*by, "n_rows").agg(F.count("*").alias("_m")).collect()
    per_key: dict[tuple, list[tuple[int, int]]] = {}
    for r in hist:
        key = tuple(r[c] for c in by)
        per_key.setdefault(key, []).append((int(r["n_rows"]), int(r["_m"])))
    rows = []
    for key, pairs in per_key.items():
        pairs.sort(key=lambda p: -p[0])
        for size, head, cycle in size_schedule(pairs, k):
            rows.append((*key, size, head, cycle))
    key_fields = [StructField(c, sizes.schema[c].dataType) for c in by]
    schema = StructType(key_fields + [StructField("n_rows", LongType()),
                                      StructField("_head", ArrayType(IntegerType())),
                                      StructField("_cycle", ArrayType(IntegerType()))])
    sched = spark.createDataFrame(rows, schema)
    ranked = group_rank(sizes, by + ["n_rows"], [F.col(group)], name="_r")
    j = ranked.join(F.broadcast(sched), by + ["n_rows"], "inner")
    idx = F.col("_r") - 1
    nh = F.size("_head")
    fold = F.when(idx < nh, F.element_at("_head", (idx + 1).cast("int"))).otherwise(
        F.element_at("_cycle", (F.pmod(idx - nh, F.nullif(F.size("_cycle"), F.lit(0))) + 1).cast("int")))
    return j.select(*by, group, F.col("n_rows").cast("long"), fold.cast("int").alias(fold_col))


def contiguous_fold_of(rank, n, k: int = 5):
    """Fold of the 1-based ``rank`` among ``n`` ordered rows split into k contiguous folds."""
    i = rank - 1
    q = F.floor(n / k)
    rem = n - q * k
    boundary = rem * (q + 1)
    return F.when(i < boundary, F.floor(i / (q + 1))).otherwise(rem + F.floor((i - boundary) / q)).cast("int")


def temporal_split(df: DataFrame, period: str, last_train, name: str = "split") -> DataFrame:
    """'train' for periods up to ``last_train``, 'test' after."""
    return df.withColumn(name, F.when(F.col(period) <= last_train, F.lit("train"))
                         .when(F.col(period) > last_train, F.lit("test")))
