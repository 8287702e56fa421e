"""Projection, filtering and cleaning operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.common import qcol
from tessera.functions.grades import grade_bounds


def conform_schema(df: DataFrame, columns: list[str], types: dict[str, str]) -> DataFrame:
    """Fix column order and types; missing columns become typed NULLs, extras go."""
    cols = []
    for c in columns:
        t = types.get(c, "string")
        if c in df.columns:
            cols.append(qcol(c).cast(t).alias(c))
        else:
            cols.append(F.lit(None).cast(t).alias(c))
    return df.select(*cols)


def stack_vintages(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; a column absent from a frame is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def keep_cohort(df: DataFrame, entity: str, period: str, anchor) -> DataFrame:
    """Full history of the entities present in the anchor period (a semi-join)."""
    present = df.filter(F.col(period) == anchor).select(entity).distinct()
    return df.join(present, entity, "left_semi")


def filter_grade_span(df: DataFrame, grades: str = "grades_served", name: str = "school_name",
                      low: int = 9, high: int = 12) -> DataFrame:
    """Rows of schools serving grades ``low`` through ``high``.

    The lowest grade must be at most ``low`` and the highest at least ``high``
    (K and PK count below grade 1). Without a grade list, a name containing
    the word HIGH (any case) qualifies.
    """
    lo, hi = grade_bounds(grades)
    by_name = F.upper(F.col(name)).rlike(r"\bHIGH\b")
    keep = F.when(F.col(grades).isNull(), F.coalesce(by_name, F.lit(False))) \
        .otherwise(F.coalesce((lo <= low) & (hi >= high), F.lit(False)))
    return df.filter(keep)
