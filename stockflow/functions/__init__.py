"""Column expressions for cleaning report values (all built-in Spark SQL)."""

from stockflow.functions.amounts import (
    TEXT_NUMBER_PATTERN,
    magnitude,
    text_money,
    text_money_valid,
)
from stockflow.functions.dates import repaired_expiry, repaired_prod_date
from stockflow.functions.text import is_blank, not_blank

__all__ = [
    "TEXT_NUMBER_PATTERN",
    "magnitude",
    "text_money",
    "text_money_valid",
    "repaired_expiry",
    "repaired_prod_date",
    "is_blank",
    "not_blank",
]
