"""Text and key column expressions (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.common import as_col


_BLANKS = " \t\n\x0b\f\r"


def strip(col) -> Column:
    """Remove outer whitespace, tabs and line breaks included; inner spaces stay."""
    return F.btrim(as_col(col), F.lit(_BLANKS))


def fold(col) -> Column:
    """Strip, then lower-case: the form names and labels are compared in."""
    return F.lower(strip(col))


def normalize_text(col, case: str | None = None) -> Column:
    """Strip outer whitespace and optionally fold case to ``upper`` or ``lower``."""
    out = strip(col)
    if case == "upper":
        return F.upper(out)
    if case == "lower":
        return F.lower(out)
    return out


def undash(col) -> Column:
    """A code without its dashes and blanks."""
    return F.translate(as_col(col), "-" + _BLANKS, "")


def format_code(col) -> Column:
    """Render a school code in the dashed 2-3-4-2-rest form.

    A trimmed code that already holds a dash and is 19 or more characters long
    passes unchanged. Otherwise dashes and blanks go; a 15-character result is
    dashed, and any other result stays undashed.
    """
    raw = strip(col)
    bare = undash(col)
    dashed = F.concat_ws(
        "-",
        F.substring(bare, 1, 2),
        F.substring(bare, 3, 3),
        F.substring(bare, 6, 4),
        F.substring(bare, 10, 2),
        F.substring(bare, 12, 1 << 20),
    )
    return (
        F.when(raw.contains("-") & (F.length(raw) >= 19), raw)
        .when(F.length(bare) == 15, dashed)
        .otherwise(bare)
    )


def tract_key(col, numeric: bool = False) -> Column:
    """Reconcile tract ids written as integers, decimals or text.

    Numbers are cast to a long first (avoiding exponent notation); text is
    trimmed and loses a trailing ``.0``.
    """
    c = as_col(col)
    if numeric:
        return c.cast("long").cast("string")
    return F.regexp_replace(strip(c), r"\.0$", "")
