"""Headerless ``;``-separated report files (one line per school).

Input table: text_lines(source_file, line_no, line).

Fields are split on ``;`` outside double quotes, in native array expressions:
the line is split on quotes, separators inside quoted segments are masked,
and the result is split on ``;``. Each year has its own 0-based field map,
supplied as data, and a minimum width below which a (truncated) line is
skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.grades import compact_grades
from tessera.functions.numeric import to_number
from tessera.functions.text import strip, undash
from tessera.sources.schema import MEASURES, PANEL_COLUMNS

# 0-based field positions of the general files, per year.
GENERAL_FIELD_MAP = {
    2016: {
        "school_id": 0, "school_name": 3, "district": 4, "city": 5, "county": 6,
        "school_type": 11, "grades_served": 12, "x_pct_white": 13, "x_pct_black": 14,
        "x_pct_hispanic": 15, "x_pct_asian": 16, "x_enrollment": 20, "x_pct_el": 45,
        "x_pct_iep": 49, "x_pct_low_income": 53, "x_pct_homeless": 57,
        "x_attendance_rate": 69, "x_mobility_rate": 125, "y_chronic_abs": 133,
        "x_dropout_rate": 137, "y_grad_4yr": 141, "x_teacher_retention": 571,
        "x_teacher_attendance": 1418,
    },
    2017: {
        "school_id": 0, "school_name": 3, "district": 4, "city": 5, "county": 6,
        "school_type": 11, "grades_served": 12, "x_pct_white": 13, "x_pct_black": 14,
        "x_pct_hispanic": 15, "x_pct_asian": 16, "x_enrollment": 20, "x_pct_el": 45,
        "x_pct_iep": 49, "x_pct_low_income": 53, "x_pct_homeless": 57,
        "x_attendance_rate": 69, "x_mobility_rate": 125, "y_chronic_abs": 181,
        "x_dropout_rate": 185, "y_grad_4yr": 241, "x_teacher_retention": 615,
        "x_teacher_attendance": 1462,
    },
}

# 0-based field positions of the assessment files, per year.
ASSESSMENT_FIELD_MAP = {
    2016: {"school_id": 0, "y_ela_prof": 258, "y_math_prof": 262},
    2017: {"school_id": 0, "y_ela_prof": 262, "y_math_prof": 266},
}

# Field counts of complete lines, per (kind, year).
LINE_WIDTHS = {("general", 2016): 1425, ("general", 2017): 1470,
               ("assessment", 2016): 270, ("assessment", 2017): 274}

_MASK = "\u0001"


def split_fields(line: Column) -> Column:
    """Split on ``;`` outside double quotes and drop the quotes."""
    segments = F.split(line, '"')
    masked = F.transform(
        segments, lambda s, i: F.when(i % 2 == 1, F.replace(s, F.lit(";"), F.lit(_MASK))).otherwise(s))
    fields = F.split(F.array_join(masked, ""), ";")
    unmasked = F.transform(fields, lambda f: F.replace(f, F.lit(_MASK), F.lit(";")))
    return F.when(line.contains('"'), unmasked).otherwise(F.split(line, ";"))


def field_count(line: Column) -> Column:
    """How many fields ``split_fields`` gives; a line without quotes is not split for it."""
    separators = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(";")))
    return F.when(line.contains('"'), F.size(split_fields(line))).otherwise(separators + 1)


def _file_kind():
    return F.when(F.lower(F.col("source_file")).contains("assessment"), "assessment").otherwise("general")


def _file_year():
    return (F.lit(2000) + F.regexp_extract(F.col("source_file"), r"([0-9]{2})", 1).try_cast("int")).cast("int")


def _pick(field_map: dict[int, dict[str, int]], field: str) -> Column:
    expr = None
    for year, positions in field_map.items():
        if field not in positions:
            continue
        value = F.try_element_at(F.col("fields"), F.lit(positions[field] + 1))
        expr = F.when(F.col("year") == year, value) if expr is None else expr.when(F.col("year") == year, value)
    return expr if expr is not None else F.lit(None).cast("string")


def parsed_lines(lines: DataFrame, widths: dict | None = None) -> DataFrame:
    """Complete lines with their kind, year and split fields; short lines are skipped.

    Lines are measured before they are split, since Spark would split them once for the
    filter and again for the fields.
    """
    widths = widths or LINE_WIDTHS
    df = lines.select("source_file", "line_no", "line").withColumn("kind", _file_kind()) \
        .withColumn("year", _file_year())
    width = None
    for (kind, year), w in widths.items():
        cond = (F.col("kind") == kind) & (F.col("year") == year)
        width = F.when(cond, F.lit(w)) if width is None else width.when(cond, F.lit(w))
    return df.filter(field_count(F.col("line")) >= width).withColumn("fields", split_fields(F.col("line")))


def ingest_text_reports(lines: DataFrame, general_map: dict | None = None,
                        assessment_map: dict | None = None, widths: dict | None = None) -> DataFrame:
    """One typed panel row per general line kept; proficiency from the last assessment line."""
    general_map = general_map or GENERAL_FIELD_MAP
    assessment_map = assessment_map or ASSESSMENT_FIELD_MAP
    parsed = parsed_lines(lines, widths)
    general = parsed.filter(F.col("kind") == "general")
    assessment = parsed.filter(F.col("kind") == "assessment")

    scores = (
        assessment.select(
            undash(_pick(assessment_map, "school_id")).alias("school_id"), "year", "line_no",
            to_number(_pick(assessment_map, "y_ela_prof"), thousands=True).alias("y_ela_prof"),
            to_number(_pick(assessment_map, "y_math_prof"), thousands=True).alias("y_math_prof"),
        )
        .groupBy("school_id", "year")
        .agg(F.max_by(F.struct("y_ela_prof", "y_math_prof"), "line_no").alias("_v"))
        .select("school_id", "year", "_v.*")
    )

    cols = []
    for c in PANEL_COLUMNS:
        if c == "school_id":
            cols.append(undash(_pick(general_map, "school_id")).alias(c))
        elif c == "year":
            cols.append(F.col("year"))
        elif c == "grades_served":
            cols.append(compact_grades(_pick(general_map, c)).alias(c))
        elif c in ("y_ela_prof", "y_math_prof"):
            continue
        elif c in MEASURES:
            cols.append(to_number(_pick(general_map, c), thousands=True).alias(c))
        else:
            cols.append(strip(_pick(general_map, c)).alias(c))
    base = general.select(*cols)
    return base.join(scores, ["school_id", "year"], "left").select(*PANEL_COLUMNS)


def grade_cells(lines: DataFrame, general_map: dict | None = None, widths: dict | None = None) -> DataFrame:
    """Raw grade-list field of every complete general line."""
    general_map = general_map or GENERAL_FIELD_MAP
    parsed = parsed_lines(lines, widths).filter(F.col("kind") == "general")
    return parsed.select(_pick(general_map, "grades_served").alias("raw"))


def measure_cells(lines: DataFrame, general_map: dict | None = None,
                  assessment_map: dict | None = None, widths: dict | None = None) -> DataFrame:
    """Raw measure fields of every complete line (long form: field, raw)."""
    general_map = general_map or GENERAL_FIELD_MAP
    assessment_map = assessment_map or ASSESSMENT_FIELD_MAP
    parsed = parsed_lines(lines, widths)
    gen_fields = sorted({f for m in general_map.values() for f in m if f in MEASURES})
    ass_fields = sorted({f for m in assessment_map.values() for f in m if f in MEASURES})
    gen = parsed.filter(F.col("kind") == "general").select(F.inline(F.array(
        *[F.struct(F.lit(f).alias("field"), _pick(general_map, f).alias("raw")) for f in gen_fields])))
    ass = parsed.filter(F.col("kind") == "assessment").select(F.inline(F.array(
        *[F.struct(F.lit(f).alias("field"), _pick(assessment_map, f).alias("raw")) for f in ass_fields])))
    return gen.unionByName(ass)
