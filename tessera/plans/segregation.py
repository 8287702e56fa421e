"""Segregation indices of the school panel, per year across all panel schools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import segregation as seg
from tessera.plans.panel import school_panel
from tessera.sources.outputs import write_result
from tessera.sources.schema import ENTITY, PCT_COLUMNS, PERIOD

TOTAL = "x_enrollment"
# Group name -> panel percentage column.
GROUP_PCT = {"white": "x_pct_white", "black": "x_pct_black", "hispanic": "x_pct_hispanic",
             "asian": "x_pct_asian", "low_income": "x_pct_low_income"}
# Index pair name -> (group a count, group b count).
DISSIMILARITY_PAIRS = [("black_white", "n_black", "n_white"),
                       ("white_hispanic", "n_white", "n_hispanic"),
                       ("lowincome_notlowincome", "n_low_income", "n_not_low_income")]
QUOTIENT_GROUPS = ["white", "black", "hispanic", "asian", "low_income"]
EXPOSURE_GROUPS = ["white", "black", "hispanic", "low_income"]


def school_units(panel: DataFrame) -> DataFrame:
    """Panel rows with an enrolment, their rounded group counts and the two complements."""
    units = seg.counts_from_percent(panel.select(ENTITY, PERIOD, TOTAL, *PCT_COLUMNS), TOTAL, GROUP_PCT)
    units = seg.complement_count(units, TOTAL, "n_white", "n_nonwhite")
    return seg.complement_count(units, TOTAL, "n_low_income", "n_not_low_income")


def _units(spark: SparkSession, folder: str) -> DataFrame:
    return school_units(school_panel(spark, folder))


def dissimilarity_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Yearly dissimilarity index per group pair, with the number of schools used, written to ``out``."""
    index = seg.dissimilarity_index(_units(spark, folder), DISSIMILARITY_PAIRS, [PERIOD])
    return write_result(index.select(PERIOD, "pair", "d", F.col("n_units").cast("long")), "dissimilarity", out)


def dissimilarity_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Each school's group shares and its contribution to the yearly index."""
    out = seg.dissimilarity_contributions(_units(spark, folder), DISSIMILARITY_PAIRS, [PERIOD], [ENTITY])
    return out.select(ENTITY, PERIOD, "pair", "a_share", "b_share", "contribution", "d")


def dissimilarity_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Contribution sums against each year's index; the gap is 0 up to rounding."""
    contrib = seg.dissimilarity_contributions(_units(spark, folder), DISSIMILARITY_PAIRS, [PERIOD], [ENTITY])
    return seg.reconcile_index(contrib, [PERIOD])


def _count_groups(names: list[str]) -> dict[str, str]:
    return {g: f"n_{g}" for g in names}


def location_quotients(spark: SparkSession, folder: str) -> DataFrame:
    """Location quotient of each group for every school-year."""
    return seg.location_quotient(_units(spark, folder), [ENTITY], [PERIOD], TOTAL, _count_groups(QUOTIENT_GROUPS))


def composition_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Group share of each school and of the whole year."""
    return seg.composition_shares(_units(spark, folder), [ENTITY], [PERIOD], TOTAL, _count_groups(QUOTIENT_GROUPS))


def exposure_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure of each group to each other group per year, on every school-year."""
    out = seg.exposure_index(_units(spark, folder), [ENTITY], [PERIOD], TOTAL, _count_groups(EXPOSURE_GROUPS))
    return out.select(ENTITY, PERIOD, "group_a", "group_b", "exposure")


def complete_case_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded yearly group totals over schools reporting every percentage."""
    return seg.complete_case_totals(school_panel(spark, folder), [PERIOD], TOTAL, GROUP_PCT)


#: Exposure columns of the wide table: name -> (group, group it is exposed to).
EXPOSURES = {"exp_black_white": ("black", "white"), "exp_white_black": ("white", "black"),
             "exp_black_hisp": ("black", "hispanic"), "exp_hisp_white": ("hispanic", "white")}


def segregation_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per school-year with enrolment: counts, shares, representation and the year's indices."""
    panel = school_panel(spark, folder)
    units = school_units(panel).join(panel.select(ENTITY, PERIOD, "school_name"), [ENTITY, PERIOD])
    count = {g: F.col(f"n_{g}") for g in EXPOSURE_GROUPS}
    rows = seg.attach_totals(units, [PERIOD], {"county_enrollment": F.col(TOTAL)} | {f"_{g}": c for g, c in count.items()})
    dissimilarity = seg.dissimilarity_index(units, DISSIMILARITY_PAIRS, [PERIOD]).groupBy(PERIOD).agg(
        *[F.max(F.when(F.col("pair") == pair, F.col("d"))).alias(f"d_{pair}") for pair, _, _ in DISSIMILARITY_PAIRS])
    exposure = seg.exposure_index(units, [], [PERIOD], TOTAL, _count_groups(EXPOSURE_GROUPS)).groupBy(PERIOD).agg(
        *[F.max(F.when((F.col("group_a") == a) & (F.col("group_b") == b), F.col("exposure"))).alias(name)
          for name, (a, b) in EXPOSURES.items()])
    share = {g: F.try_divide(c.cast("double"), F.col(TOTAL)) for g, c in count.items()}
    county = {g: F.try_divide(F.col(f"_{g}").cast("double"), F.col("county_enrollment")) for g in count}
    return rows.join(F.broadcast(dissimilarity), PERIOD, "left").join(F.broadcast(exposure), PERIOD, "left").select(
        ENTITY, PERIOD, "school_name", TOTAL, "county_enrollment", *[f"n_{g}" for g in count],
        *[F.coalesce(f"_{g}", F.lit(0)).alias(f"county_n_{g}") for g in count],
        *[share[g].alias(f"pct_{g}_school") for g in count], *[county[g].alias(f"pct_{g}_county") for g in count],
        *[F.try_divide(share[g], county[g]).alias(f"rr_{g}") for g in count],
        *[f"d_{pair}" for pair, _, _ in DISSIMILARITY_PAIRS], *EXPOSURES)


def segregation_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The wide segregation table per school and year, written to ``out``."""
    return write_result(segregation_table(spark, folder), "segregation", out)
