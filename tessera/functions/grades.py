"""Grade-list expressions: compaction to ranges and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.common import as_col, bind
from tessera.functions.text import strip

_INT_TOKEN = r"^[+-]?[0-9]+$"


def _int_tokens(s: Column) -> Column:
    tokens = F.split(s, r"\s+")
    ints = F.filter(tokens, lambda t: t.rlike(_INT_TOKEN))
    return F.transform(ints, lambda t: t.cast("int").cast("string"))


def compact_grades(col, drop_prefix: bool = False) -> Column:
    """Shorten a grade list such as ``9 10 11 12`` to ``9 - 12``.

    Only integer tokens count: the first and last are joined as ``first - last``
    when they differ, else the single integer is kept. With ``drop_prefix``
    (older workbooks) a leading run of non-numeric tokens such as ``Grades`` is
    removed first. A list without integers is returned trimmed; NULL stays NULL.
    """
    s = strip(col)
    if drop_prefix:
        rest = F.regexp_replace(s, r"^([^\s]*[^0-9\s+-][^\s]*\s+)+", "")
    else:
        rest = s

    def compact(ints: Column) -> Column:
        first, last = F.element_at(ints, 1), F.element_at(ints, -1)
        return F.when(F.size(ints) == 0, s).when(first == last, first).otherwise(F.concat_ws(" - ", first, last))

    return F.when(s.isNotNull(), bind(_int_tokens(rest), compact))


def grade_label(col) -> Column:
    """``Grade first - last`` for a compact range of two or more parts, else ``Grade value``."""
    c = as_col(col)
    parts = F.split(c, " - ")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.size(parts) >= 2,
              F.concat(F.lit("Grade "), F.element_at(parts, 1), F.lit(" - "), F.element_at(parts, -1)))
        .otherwise(F.concat(F.lit("Grade "), c))
    )


def grade_bounds(col) -> tuple[Column, Column]:
    """Lowest and highest grade of a grade text, with K and PK below grade 1."""
    c = F.upper(strip(col))
    tokens = F.split(F.regexp_replace(c, r"\s*-\s*", " "), r"\s+")
    nums = F.transform(
        tokens,
        lambda t: F.when(t == "PK", F.lit(-1)).when(t == "K", F.lit(0))
        .when(t.rlike(_INT_TOKEN), t.cast("int")),
    )
    nums = F.filter(nums, lambda v: v.isNotNull())
    return F.array_min(nums), F.array_max(nums)
