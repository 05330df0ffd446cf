"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


# Java regex for leading or trailing white space, Unicode-aware so that
# no-break spaces and other Unicode blanks count, as Python's str.strip() does.
OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_outer_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of every kind, not only blanks."""
    return F.regexp_replace(as_col(c), OUTER_SPACE, "")
