"""Repair of missing or absurd lot dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.config import DEFAULT_EXPIRY, LOT_YEAR_MAX, LOT_YEAR_MIN


def _plausible(c: Column) -> Column:
    return F.year(c).between(LOT_YEAR_MIN, LOT_YEAR_MAX)


def repaired_prod_date(col: Column | str, run_date: _dt.date) -> Column:
    """Production date kept when its year is 1000-2099, else the run date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull() & _plausible(c), c).otherwise(F.lit(run_date))


def repaired_expiry(col: Column | str) -> Column:
    """Expiry date kept when its year is 1000-2099, else 2099-01-01."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull() & _plausible(c), c).otherwise(F.lit(DEFAULT_EXPIRY))
