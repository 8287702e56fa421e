"""Segregation measures over units (schools) grouped by region and period.

For unit i of one group ``by`` (e.g. a year): t_i is enrolment, a_i and b_i are
group counts, and T, A, B their totals. The totals of all measures are computed with
one grouped aggregate and broadcast, since they are one row per region and period;
units are never shuffled by these few, large groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.common import qcol


def counts_from_percent(df: DataFrame, total: str, pct_cols: dict[str, str], prefix: str = "n_") -> DataFrame:
    """Drop rows without a total; count = round-half-even(pct / 100 x total) as a long.

    A NULL percentage gives a NULL count.
    """
    out = df.filter(qcol(total).isNotNull())
    for group, col in pct_cols.items():
        out = out.withColumn(f"{prefix}{group}", F.bround(qcol(col) / 100.0 * qcol(total), 0).cast("long"))
    return out


def complement_count(df: DataFrame, total: str, part: str, name: str) -> DataFrame:
    """max(total - part, 0) with a missing part taken as 0."""
    return df.withColumn(name, F.greatest(qcol(total) - F.coalesce(qcol(part), F.lit(0)), F.lit(0)).cast("long"))


def attach_totals(units: DataFrame, by: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add grouped sums to every unit; there is one row of sums per region and period."""
    totals = units.groupBy(*by).agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    return units.join(F.broadcast(totals), by)


def _pairs(units: DataFrame, pairs: list[tuple[str, str, str]], by: list[str], keep: list[str]) -> DataFrame:
    """One row per unit and pair with both counts and totals; pairs without members are left out."""
    sums = {f"_{side}{i}": qcol(c).cast("double") for i, (_, a, b) in enumerate(pairs) for side, c in (("a", a), ("b", b))}
    rows = F.array(*[F.struct(F.lit(name).alias("pair"), qcol(a).cast("double").alias("a"), qcol(b).cast("double").alias("b"),
                              F.col(f"_a{i}").alias("tot_a"), F.col(f"_b{i}").alias("tot_b"))
                     for i, (name, a, b) in enumerate(pairs)])
    return attach_totals(units, by, sums).select(*[qcol(c) for c in dict.fromkeys(keep + by)], F.inline(rows)) \
        .filter((F.col("tot_a") > 0) & (F.col("tot_b") > 0)) \
        .withColumn("a_share", F.coalesce(F.col("a"), F.lit(0.0)) / F.col("tot_a")) \
        .withColumn("b_share", F.coalesce(F.col("b"), F.lit(0.0)) / F.col("tot_b")) \
        .withColumn("contribution", 0.5 * F.abs(F.col("a_share") - F.col("b_share")))


def dissimilarity_contributions(units: DataFrame, pairs: list[tuple[str, str, str]], by: list[str],
                                unit_keys: list[str]) -> DataFrame:
    """Per unit and pair: a/A, b/B, 0.5 x |a/A - b/B| and the group's index d.

    Groups where A or B is NULL or not positive are dropped. NULL counts are 0.
    """
    rows = _pairs(units, pairs, by, unit_keys).drop("a", "b", "tot_a", "tot_b")
    return rows.join(F.broadcast(dissimilarity_index(units, pairs, by)), by + ["pair"])


def dissimilarity_index(units: DataFrame, pairs: list[tuple[str, str, str]], by: list[str]) -> DataFrame:
    """D per group and pair: sum over units of 0.5 x |a/A - b/B|, with the number of units."""
    return _pairs(units, pairs, by, []).groupBy(*by, "pair") \
        .agg(F.sum("contribution").alias("d"), F.count("*").alias("n_units"))


def reconcile_index(contributions: DataFrame, by: list[str]) -> DataFrame:
    """Sum of unit contributions minus the index per group and pair; should be 0."""
    return contributions.groupBy(*by, "pair").agg(
        F.sum("contribution").alias("contribution_sum"), F.max("d").alias("_d")
    ).select(*by, "pair", "contribution_sum", (F.col("contribution_sum") - F.col("_d")).alias("gap"))


def composition_shares(units: DataFrame, unit_keys: list[str], by: list[str], total: str,
                       groups: dict[str, str]) -> DataFrame:
    """Unit share a/t and regional share A/T per group; T includes units whose a is NULL."""
    sums = {"_t": qcol(total).cast("double")} | {f"_{g}": qcol(c).cast("double") for g, c in groups.items()}
    rows = F.array(*[F.struct(
        F.lit(g).alias("group"), F.try_divide(qcol(c).cast("double"), qcol(total).cast("double")).alias("unit_share"),
        F.try_divide(F.col(f"_{g}"), F.col("_t")).alias("region_share")) for g, c in groups.items()])
    return attach_totals(units, by, sums).select(*[qcol(c) for c in dict.fromkeys(unit_keys + by)], F.inline(rows))


def location_quotient(units: DataFrame, unit_keys: list[str], by: list[str], total: str,
                      groups: dict[str, str]) -> DataFrame:
    """(a/t) / (A/T); NULL when a is NULL or a denominator is 0."""
    shares = composition_shares(units, unit_keys, by, total, groups)
    return shares.select(*unit_keys, *[c for c in by if c not in unit_keys], "group",
                         F.try_divide(F.col("unit_share"), F.col("region_share")).alias("lq"))


def exposure_index(units: DataFrame, unit_keys: list[str], by: list[str], total: str,
                   groups: dict[str, str]) -> DataFrame:
    """Exposure of group a to group b per region: sum of (a_i/A)(b_i/t_i), joined back to units.

    Terms with a NULL a or b are skipped, but a non-null a still counts in A.
    The index is NULL when A is 0.
    """
    pairs = [(a, b) for a in groups for b in groups if a != b]
    count = lambda g: qcol(groups[g]).cast("double")
    sums = {f"_{g}": count(g) for g in groups} | {
        f"_{a}_{b}": count(a) * F.try_divide(count(b), qcol(total).cast("double")) for a, b in pairs}
    rows = F.array(*[F.struct(
        F.lit(a).alias("group_a"), F.lit(b).alias("group_b"),
        F.try_divide(F.coalesce(F.col(f"_{a}_{b}"), F.lit(0.0)), F.col(f"_{a}")).alias("exposure")) for a, b in pairs])
    return attach_totals(units, by, sums).select(*[qcol(c) for c in dict.fromkeys(unit_keys + by)], F.inline(rows))


def complete_case_totals(df: DataFrame, by: list[str], total: str, pct_cols: dict[str, str]) -> DataFrame:
    """Unrounded group totals over rows that report the total and every percentage."""
    rows = df.na.drop(subset=[total] + list(pct_cols.values()))
    arr = F.array(*[F.struct(F.lit(g).alias("group"), (qcol(c) / 100.0 * qcol(total)).alias("_v"))
                    for g, c in pct_cols.items()])
    long = rows.select(*by, F.inline(arr))
    return long.groupBy(*by, "group").agg(F.sum("_v").alias("total"), F.count("*").alias("n_units"))
