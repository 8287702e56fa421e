"""Yearly report-card workbooks landed as sheet cells plus first-row headers.

Input tables:
  sheet_rows(source_file, sheet, row_no, cells array<string>)
  sheet_headers(source_file, sheet, col_no, header)

Headers drift from year to year, so each canonical field is resolved per sheet
as the leftmost header that contains one of its patterns (case-folded). The
resolution runs as one aggregate over the small header table; the resulting
per-sheet column map is broadcast (after a size check) onto the large row
table, where each field is one ``try_element_at`` on the cell array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.grades import compact_grades
from tessera.functions.numeric import to_number
from tessera.functions.text import fold, strip, undash
from tessera.sources.schema import MEASURES, PANEL_COLUMNS, TEXT_COLUMNS

# Canonical field -> case-folded header substrings of the general sheet.
GENERAL_FIELDS = [
    ("school_id", ["rcdts"]),
    ("school_name", ["school name"]),
    ("district", ["district"]),
    ("county", ["county"]),
    ("school_type", ["school type"]),
    ("grades_served", ["grades"]),
    ("x_enrollment", ["# student enrollment"]),
    ("x_pct_white", ["white"]),
    ("x_pct_black", ["black"]),
    ("x_pct_hispanic", ["hispanic"]),
    ("x_pct_asian", ["asian"]),
    ("x_pct_low_income", ["low income", "low-income"]),
    ("x_pct_el", ["- el"]),
    ("x_pct_iep", ["iep"]),
    ("x_pct_homeless", ["homeless"]),
    ("x_attendance_rate", ["student attendance", "attendance rate (students)"]),
    ("x_mobility_rate", ["mobility"]),
    ("y_chronic_abs", ["chronic"]),
    ("x_dropout_rate", ["dropout"]),
    ("y_grad_4yr", ["4-year graduation"]),
    ("x_teacher_attendance", ["teacher attendance"]),
    ("x_teacher_retention", ["teacher retention"]),
    ("x_ap_coursework", ["ap courses"]),
    ("x_suspension_rate", ["suspension"]),
]

# Canonical field -> case-folded header substrings of the proficiency sheet.
PROFICIENCY_FIELDS = [
    ("school_id", ["rcdts"]),
    ("y_ela_prof", ["ela"]),
    ("y_math_prof", ["math"]),
]

# Exact (trimmed, case-folded) headers of a level column.
LEVEL_HEADERS = ["level", "type"]

# Workbooks up to this year prefix grade lists with words such as "Grades".
PREFIXED_GRADES_UNTIL = 2018


def file_year(col="source_file"):
    """The 4-digit school year in a workbook file name."""
    return F.regexp_extract(F.col(col), r"([0-9]{4})", 1).try_cast("int")


def choose_sheets(headers: DataFrame) -> DataFrame:
    """One row per workbook and role ('general', 'proficiency') naming the chosen sheet.

    The general sheet is the one named exactly 'general' (trimmed, any case),
    else the first (by name) containing 'general' but not 'notes'. The
    proficiency sheet is the first containing 'prof' or 'ela'.
    """
    sheets = headers.select("source_file", "sheet").distinct()
    name = fold("sheet")
    general = (
        sheets.filter(name.contains("general") & ~name.contains("notes"))
        .withColumn("_rank", F.when(name == "general", 0).otherwise(1))
        .groupBy("source_file")
        .agg(F.min_by("sheet", F.struct("_rank", "sheet")).alias("sheet"))
        .withColumn("role", F.lit("general"))
    )
    proficiency = (
        sheets.filter(name.contains("prof") | name.contains("ela"))
        .groupBy("source_file")
        .agg(F.min("sheet").alias("sheet"))
        .withColumn("role", F.lit("proficiency"))
    )
    return general.unionByName(proficiency).withColumn("year", file_year())


def _leftmost(patterns: list[str]):
    h = F.lower(F.col("header"))
    hit = None
    for p in patterns:
        cond = h.contains(p)
        hit = cond if hit is None else (hit | cond)
    return hit


def _field_specs(role: str):
    fields = GENERAL_FIELDS if role == "general" else PROFICIENCY_FIELDS
    return fields


def column_map(headers: DataFrame) -> DataFrame:
    """Per chosen sheet: 0-based ``c_<field>`` column numbers and ``h_<field>`` headers.

    One aggregate over the header table; a field without a matching header is NULL.
    """
    chosen = choose_sheets(headers)
    joined = headers.join(chosen, ["source_file", "sheet"], "inner")
    all_fields = {}
    for role in ("general", "proficiency"):
        for field, patterns in _field_specs(role):
            all_fields.setdefault(field, set()).add(role)
    aggs = []
    for role in ("general", "proficiency"):
        for field, patterns in _field_specs(role):
            cond = (F.col("role") == role) & _leftmost(patterns)
            aggs.append(F.min(F.when(cond, F.col("col_no"))).alias(f"c_{role}_{field}"))
    level_cond = fold("header").isin(LEVEL_HEADERS)
    aggs.append(F.min(F.when(level_cond, F.col("col_no"))).alias("c_level"))
    wide = joined.groupBy("source_file", "sheet", "role", "year").agg(*aggs)
    # Collapse the role-specific columns into one c_<field> per field.
    cols = [F.col("source_file"), F.col("sheet"), F.col("role"), F.col("year"), F.col("c_level")]
    for field, roles in all_fields.items():
        expr = None
        for role in sorted(roles):
            part = F.when(F.col("role") == role, F.col(f"c_{role}_{field}"))
            expr = part if expr is None else F.coalesce(expr, part)
        cols.append(expr.alias(f"c_{field}"))
    return wide.select(*cols)


def header_mapping(headers: DataFrame) -> DataFrame:
    """Long form of the column map: (source_file, sheet, column, col_no, header)."""
    cmap = column_map(headers)
    rows = []
    for role in ("general", "proficiency"):
        for field, _ in _field_specs(role):
            rows.append((role, field))
        rows.append((role, "level"))
    stacked = []
    for role, field in rows:
        c = "c_level" if field == "level" else f"c_{field}"
        stacked.append(
            cmap.filter(F.col("role") == role).select(
                "source_file", "sheet", F.lit(field).alias("column"), F.col(c).cast("int").alias("col_no"))
        )
    long = stacked[0]
    for part in stacked[1:]:
        long = long.unionByName(part)
    named = long.join(
        headers.select("source_file", "sheet", F.col("col_no").cast("int").alias("col_no"), "header"),
        ["source_file", "sheet", "col_no"], "left")
    return named.select("source_file", "sheet", "column", "col_no", "header")


def _cell(field: str):
    return F.try_element_at(F.col("cells"), F.col(f"c_{field}") + 1)


def is_leaf_row():
    """Keep school rows: by the level column when the sheet has one, else by code.

    Without a level column, a 15-digit code ending in ``0000`` is a district or
    state roll-up; codes that are not 15 digits stay.
    """
    level = F.try_element_at(F.col("cells"), F.col("c_level") + 1)
    code = undash(_cell("school_id"))
    by_code = ~(code.rlike(r"^[0-9]{15}$") & code.endswith("0000"))
    return F.when(F.col("c_level").isNotNull(), F.coalesce(fold(level) == "school", F.lit(False))) \
        .otherwise(F.coalesce(by_code, F.lit(True)))


def sheet_cells(rows: DataFrame, headers: DataFrame, role: str) -> DataFrame:
    """Rows of the chosen sheets of one role, joined to their column map."""
    cmap = column_map(headers).filter(F.col("role") == role)
    return rows.join(cmap, ["source_file", "sheet"], "inner")


def leaf_rows(rows: DataFrame, headers: DataFrame, role: str = "general") -> DataFrame:
    """Leaf (school-level) rows of the chosen sheets, with ``school_id`` and ``year``."""
    cells = sheet_cells(rows, headers, role)
    return cells.filter(is_leaf_row()).withColumn("school_id", undash(_cell("school_id")))


def leaf_row_keys(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Keys of the kept leaf rows of both chosen sheets of every workbook."""
    gen = leaf_rows(rows, headers, "general")
    prof = leaf_rows(rows, headers, "proficiency")
    return gen.select("source_file", "sheet", "row_no").unionByName(prof.select("source_file", "sheet", "row_no"))


def _first_per_school(df: DataFrame, fields: list[str]) -> DataFrame:
    """Per school and sheet the lowest ``row_no`` wins.

    Rows are dealt by school and year, as the join of both kinds of sheet needs them.
    """
    payload = F.struct(*fields)
    return (
        df.select("school_id", "source_file", "sheet", "year", "row_no", *[_cell(f).alias(f) for f in fields])
        .repartition("school_id", "year")
        .groupBy("school_id", "source_file", "sheet", "year")
        .agg(F.min_by(payload, "row_no").alias("_v"))
        .select("school_id", "year", "_v.*")
    )


def ingest_workbooks(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """One typed panel row per school and year from the workbook vintages."""
    gen_fields = [f for f, _ in GENERAL_FIELDS if f != "school_id"]
    general = _first_per_school(leaf_rows(rows, headers, "general"), gen_fields)
    prof = _first_per_school(leaf_rows(rows, headers, "proficiency"), ["y_ela_prof", "y_math_prof"])
    joined = general.join(prof, ["school_id", "year"], "left")
    out = []
    for c in PANEL_COLUMNS:
        if c == "school_id":
            out.append(F.col("school_id"))
        elif c == "year":
            out.append(F.col("year").cast("int").alias("year"))
        elif c == "grades_served":
            out.append(
                F.when(F.col("year") <= PREFIXED_GRADES_UNTIL, compact_grades("grades_served", drop_prefix=True))
                .otherwise(strip("grades_served")).alias(c))
        elif c in TEXT_COLUMNS:
            out.append(strip(c).alias(c))
        elif c in MEASURES:
            out.append(to_number(c, thousands=False).alias(c))
    return joined.select(*out)


def duplicate_workbook_keys(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Leaf general rows per (school_id, year) before the first-row choice, with ``n_rows``."""
    leaf = leaf_rows(rows, headers, "general")
    return leaf.groupBy("school_id", F.col("year").cast("int").alias("year")).agg(F.count("*").alias("n_rows"))


def workbook_codes(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct raw code cells of the chosen general sheets."""
    cells = sheet_cells(rows, headers, "general")
    return cells.select(_cell("school_id").alias("raw")).filter(F.col("raw").isNotNull()).distinct()


def workbook_cells(rows: DataFrame, headers: DataFrame, fields: list[str], role: str = "general") -> DataFrame:
    """Raw cell text of the named fields for every row of the chosen sheets (long form)."""
    cells = sheet_cells(rows, headers, role)
    arr = F.array(*[F.struct(F.lit(f).alias("field"), _cell(f).alias("raw")) for f in fields])
    return cells.select("year", F.inline(arr))
