"""What became of every raw report-card row: used in the typed tables, or dropped and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import undash
from tessera.sources.text_reports import parsed_lines
from tessera.sources.workbooks import column_map, leaf_rows

OTHER_SHEET, SHORT_LINE, ROLL_UP = "other_sheet", "short_line", "roll_up"
REPEATED, UNMATCHED, USED = "repeated", "unmatched", "used"


def _settled(kept: DataFrame, keys: list[str], detail: str) -> DataFrame:
    """Status of rows that reached the choice of one row per school.

    ``kept`` has ``keys``, kind, year, school_id and order; the row with the smallest order
    of its school and file wins. Rows of the kind ``detail`` also need a used general row of
    the same school and year. A NULL school_id stands for a school of its own.
    """
    school = Window.partitionBy("year", "school_id")
    place = Window.partitionBy("source_file", "sheet", "kind", "year", "school_id")
    known = F.col("year").isNotNull() & F.col("school_id").isNotNull()
    return kept.withColumn("_general", known & F.max(F.col("kind") != detail).over(school)) \
        .withColumn("_first", F.min("order").over(place)).select(
        *keys, F.when(F.col("order") != F.col("_first"), REPEATED)
        .when((F.col("kind") == detail) & ~F.col("_general"), UNMATCHED).otherwise(USED).alias("status"))


def text_line_status(lines: DataFrame) -> DataFrame:
    """(source_file, sheet, row_no, status) of every line of the text files; sheet is NULL."""
    keys = ["source_file", "sheet", "row_no"]
    rows = lines.select("source_file", F.lit(None).cast("string").alias("sheet"), F.col("line_no").alias("row_no"))
    # The last assessment line of a school counts; every general line does.
    kept = parsed_lines(lines).select(
        "source_file", F.lit(None).cast("string").alias("sheet"), F.col("line_no").alias("row_no"), "kind", "year",
        undash(F.col("fields")[0]).alias("school_id"),
        F.when(F.col("kind") == "assessment", -F.col("line_no")).otherwise(F.lit(0)).alias("order"))
    settled = _settled(kept, keys, "assessment").drop("sheet")
    return rows.join(settled, ["source_file", "row_no"], "left") \
        .select(*keys, F.coalesce("status", F.lit(SHORT_LINE)).alias("status"))


def sheet_row_status(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """(source_file, sheet, row_no, status) of every row of the workbook sheets."""
    keys = ["source_file", "sheet", "row_no"]
    sheets = column_map(headers).select("source_file", "sheet", F.lit(True).alias("_chosen")).distinct()
    kept = None
    for role in ("general", "proficiency"):
        part = leaf_rows(rows, headers, role).select(
            *keys, F.lit(role).alias("kind"), F.col("year").cast("int").alias("year"), "school_id",
            F.col("row_no").alias("order"))
        kept = part if kept is None else kept.unionByName(part)
    return rows.select(*keys).join(F.broadcast(sheets), ["source_file", "sheet"], "left") \
        .join(_settled(kept, keys, "proficiency"), keys, "left") \
        .select(*keys, F.when(F.col("_chosen").isNull(), OTHER_SHEET)
                .otherwise(F.coalesce("status", F.lit(ROLL_UP))).alias("status"))
