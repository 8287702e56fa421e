"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn(value)`` with ``value`` computed once.

    Spark computes an expression inside a lambda anew for every element, and in every
    place that names it; a lambda's own variable holds its value.
    """
    return F.transform(F.array(value), fn)[0]


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots and spaces resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    """Column by literal name, safe for generated names such as ``hh_under_0.5_pov``."""
    return F.col(quoted(name))
