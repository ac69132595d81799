"""Text predicates used by the scope filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(col: Column | str) -> Column:
    """NULL or exactly ''. A single blank ' ' is a value, not blank."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))


def not_blank(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))
