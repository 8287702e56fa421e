"""Numeric parsing of raw report cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.common import as_col

# Optional sign, digits with an optional point (or a point and digits), optional exponent;
# outer whitespace is allowed, as the cast to a number ignores it.
DECIMAL_PATTERN = r"^\s*+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*$"


def to_number(col, thousands: bool = False) -> Column:
    """Parse report text into a double; anything that is not a decimal number is NULL.

    With ``thousands`` (the text-file form) commas are removed before trimming,
    so ``1,234`` reads as 1234; the workbook form keeps them, so it reads as NULL.
    Suppression tokens such as ``*``, ``N/A``, ``.`` and blanks give NULL.
    """
    c = as_col(col)
    if thousands:
        c = F.replace(c, F.lit(","))
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
