"""Raw report files to the checked school x year panel, and the panel's quality reports.

Every job takes ``(spark, folder)`` where ``folder`` holds the input tables as
``<name>.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.grades import compact_grades, grade_label
from tessera.functions.numeric import to_number
from tessera.functions.text import format_code, strip, undash
from tessera.operators import cleaning, quality
from tessera.operators.ranking import exact_percentiles
from tessera.sources import reconciliation, text_reports, workbooks
from tessera.sources.outputs import write_result
from tessera.sources.schema import (ENTITY, MEASURES, PANEL_COLUMNS, PANEL_TYPES, PCT_COLUMNS, PERIOD, TARGETS)
from tessera.sources.tables import Tables
from tessera.plans.stages import shared_stage

ANCHOR_YEAR = 2025
PANEL_YEARS = (2016, 2025)


def workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return workbooks.ingest_workbooks(t.sheet_rows, t.sheet_headers)


def text_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return text_reports.ingest_text_reports(Tables(spark, folder).text_lines)


def stacked_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """All vintages stacked by column name, before the cohort filter.

    Written once per session and folder: the cohort is looked up in the same rows.
    """
    return shared_stage(spark, folder, "stacked_vintages", lambda: cleaning.stack_vintages(
        [text_report_rows(spark, folder), workbook_rows(spark, folder)]))


def unchecked_panel(spark: SparkSession, folder: str, anchor: int = ANCHOR_YEAR) -> DataFrame:
    """The 2025 cohort's full history, conformed to the 27 panel columns, not yet key-checked."""
    stacked = stacked_vintages(spark, folder)
    cohort = cleaning.keep_cohort(stacked, ENTITY, PERIOD, anchor)
    return cleaning.conform_schema(cohort, PANEL_COLUMNS, PANEL_TYPES)


def school_panel(spark: SparkSession, folder: str, anchor: int = ANCHOR_YEAR) -> DataFrame:
    """The checked panel: one row per school and year; a repeated key fails the job.

    Written once per session and folder, since most jobs start from it.
    """
    return shared_stage(spark, folder, f"school_panel-{anchor}", lambda: quality.require_unique(
        unchecked_panel(spark, folder, anchor), [ENTITY, PERIOD], "school panel"))


# ---------------------------------------------------------------- registered jobs

def ingest_workbooks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Workbook sheets (2018 onwards) to one typed row per school and year, written to ``out``."""
    rows = quality.require_unique(workbook_rows(spark, folder), [ENTITY, PERIOD], "workbook vintages")
    return write_result(rows, "workbook-rows", out)


def ingest_text_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Headerless text files (2016-2017) to one typed row per school and year, written to ``out``."""
    rows = quality.require_unique(text_report_rows(spark, folder), [ENTITY, PERIOD], "text vintages")
    return write_result(rows, "text-report-rows", out)


def build_school_panel(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The checked school x year panel of the anchor-year cohort, written to ``out`` by school and year.

    Rows and schools per year are reported by ``panel_coverage``.
    """
    return write_result(school_panel(spark, folder).orderBy(ENTITY, PERIOD), "school-panel", out)


def ingest_reconciliation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How many raw rows of each file and sheet were used, or dropped and why.

    The dropped rows are written to ``out`` as (source_file, sheet, row_no, status).
    """
    t = Tables(spark, folder)
    rows = shared_stage(spark, folder, "row_status", lambda: reconciliation.text_line_status(t.text_lines).unionByName(
        reconciliation.sheet_row_status(t.sheet_rows, t.sheet_headers)))
    write_result(rows.where(F.col("status") != reconciliation.USED), "dropped-rows", out)
    return rows.groupBy("source_file", "sheet", "status").agg(F.count("*").alias("n_rows"))


def header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Which column each canonical field is read from, per chosen sheet."""
    return workbooks.header_mapping(Tables(spark, folder).sheet_headers)


def keep_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the rows kept by the anchor-year cohort filter."""
    stacked = stacked_vintages(spark, folder)
    return cleaning.keep_cohort(stacked, ENTITY, PERIOD, ANCHOR_YEAR).select(ENTITY, F.col(PERIOD).cast("int"))


def leaf_level_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the school-level rows of the chosen sheets (roll-ups removed)."""
    t = Tables(spark, folder)
    return workbooks.leaf_row_keys(t.sheet_rows, t.sheet_headers)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook school-years with more than one leaf row, or one ALL_UNIQUE row."""
    t = Tables(spark, folder)
    counts = workbooks.duplicate_workbook_keys(t.sheet_rows, t.sheet_headers)
    dups = counts.filter(F.col("n_rows") > 1).select("school_id", "year", F.col("n_rows").cast("long"))
    summary = counts.agg(F.sum("n_rows").alias("n_rows"), F.count_if(F.col("n_rows") > 1).alias("_d"))
    sentinel = summary.filter(F.col("_d") == 0).select(
        F.lit("ALL_UNIQUE").alias("school_id"), F.lit(None).cast("int").alias("year"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))
    return dups.unionByName(sentinel)


def panel_contract_checks(spark: SparkSession, folder: str, offenders: str | None = None) -> DataFrame:
    """Violation counts of the panel's contracts, computed before its own uniqueness guard.

    With ``offenders``, a new folder, a failed rule stops the job after the offending rows
    are saved there.
    """
    panel = unchecked_panel(spark, folder)
    pct = [c for c in PANEL_COLUMNS if c.startswith("x_pct_")]
    report = quality.contract_counts(panel, "panel", [ENTITY, PERIOD], PERIOD, PANEL_YEARS, pct)
    if offenders:
        quality.enforce_contracts(panel, report, offenders, [ENTITY, PERIOD], PERIOD, PANEL_YEARS, pct)
    return report


def missingness_report(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count and share of every incomplete panel column."""
    return quality.missingness(school_panel(spark, folder), PANEL_COLUMNS)


def missingness_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """NULL share per year of each measure."""
    return quality.missingness_by_period(school_panel(spark, folder), PERIOD, MEASURES)


RANGE_EXEMPT = {"x_enrollment", "x_ap_coursework", "x_mobility_rate", "x_suspension_rate"}


def range_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Range of each percentage-like measure and its count outside 0-100."""
    cols = [c for c in MEASURES if c not in RANGE_EXEMPT]
    return quality.range_check(school_panel(spark, folder), cols, 0.0, 100.0)


def variable_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, missing and range of each panel measure."""
    return quality.variable_profile(school_panel(spark, folder), MEASURES)


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and schools per year plus the overall row."""
    return quality.panel_coverage(school_panel(spark, folder), ENTITY, PERIOD)


def measure_distribution_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, range and exact quartiles of every measure per year.

    Years whose units or columns changed stand out. A measure without values keeps its row.
    """
    arr = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("value")) for c in MEASURES])
    long = school_panel(spark, folder).select(PERIOD, F.inline(arr))
    stats = long.groupBy(PERIOD, "variable").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = exact_percentiles(long, "value", [0.25, 0.5, 0.75], [PERIOD, "variable"]) \
        .groupBy(PERIOD, "variable").agg(*[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(name)
                                           for p, name in ((0.25, "q25"), (0.5, "median"), (0.75, "q75"))])
    return stats.join(quartiles, [PERIOD, "variable"], "left") \
        .select(PERIOD, "variable", "n", "mean", "std", "min", "q25", "median", "q75", "max")


def cohort_attrition(spark: SparkSession, folder: str, anchor: int = ANCHOR_YEAR) -> DataFrame:
    """Schools that the cohort rule keeps and drops per year, with the mean outcomes of both sides."""
    rows = stacked_vintages(spark, folder).select(ENTITY, F.col(PERIOD).cast("int").alias(PERIOD), *TARGETS)
    cohort = rows.filter(F.col(PERIOD) == anchor).select(ENTITY).distinct().withColumn("_in", F.lit(True))
    kept = F.coalesce(F.col("_in"), F.lit(False))
    sides = rows.join(cohort, ENTITY, "left").groupBy(PERIOD).agg(
        F.count_if(kept).alias("n_kept"), F.count_if(~kept).alias("n_dropped"),
        *[F.avg(F.when(side, F.col(t).cast("double"))).alias(f"{name}_{t}")
          for t in TARGETS for name, side in (("kept", kept), ("dropped", ~kept))])
    arr = F.array(*[F.struct(F.lit(t).alias("outcome"), "n_kept", "n_dropped", F.col(f"kept_{t}").alias("mean_kept"),
                             F.col(f"dropped_{t}").alias("mean_dropped")) for t in TARGETS])
    return sides.select(PERIOD, F.inline(arr))


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """NULL share of every panel column and whether it survives the 0.5 threshold."""
    return quality.drop_sparse_report(school_panel(spark, folder), 0.5)


def high_school_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows of schools whose grades span 9 through 12."""
    return cleaning.filter_grade_span(school_panel(spark, folder)).select(ENTITY, PERIOD)


def grade_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display label of each distinct grade range of the panel."""
    g = school_panel(spark, folder).select("grades_served").distinct()
    return g.select("grades_served", grade_label("grades_served").alias("label"))


def format_school_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Dashed and undashed forms of every raw workbook school code."""
    t = Tables(spark, folder)
    codes = workbooks.workbook_codes(t.sheet_rows, t.sheet_headers)
    return codes.select("raw", format_code("raw").alias("dashed"), undash("raw").alias("undashed"))


def compact_grade_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Compact form of every distinct grade list, per file form."""
    t = Tables(spark, folder)
    text = text_reports.grade_cells(t.text_lines).select(F.lit("text").alias("form"), strip("raw").alias("raw"))
    wb = workbooks.workbook_cells(t.sheet_rows, t.sheet_headers, ["grades_served"]) \
        .filter(F.col("year") <= workbooks.PREFIXED_GRADES_UNTIL) \
        .select(F.lit("workbook").alias("form"), strip("raw").alias("raw"))
    both = text.unionByName(wb).distinct()
    compact = F.when(F.col("form") == "workbook", compact_grades("raw", drop_prefix=True)) \
        .otherwise(compact_grades("raw"))
    return both.select("form", "raw", compact.alias("compact"))


def coerce_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed value of every distinct raw measure cell, per file form."""
    t = Tables(spark, folder)
    text = text_reports.measure_cells(t.text_lines).select(F.lit("text").alias("form"), "raw")
    measure_fields = [f for f, _ in workbooks.GENERAL_FIELDS if f in MEASURES]
    gen = workbooks.workbook_cells(t.sheet_rows, t.sheet_headers, measure_fields, "general")
    prof = workbooks.workbook_cells(t.sheet_rows, t.sheet_headers, ["y_ela_prof", "y_math_prof"], "proficiency")
    wb = gen.unionByName(prof).select(F.lit("workbook").alias("form"), "raw")
    both = text.unionByName(wb).filter(F.col("raw").isNotNull()).distinct()
    value = F.when(F.col("form") == "text", to_number("raw", thousands=True)).otherwise(to_number("raw"))
    return both.select("form", "raw", value.alias("value"))


def auto_percent(spark: SparkSession, folder: str) -> DataFrame:
    """The panel's share columns, rescaled to percent if they are stored as fractions."""
    from tessera.operators.ranking import auto_percent as rescale
    panel = school_panel(spark, folder)
    return rescale(panel, PCT_COLUMNS).select(ENTITY, PERIOD, *PCT_COLUMNS)
