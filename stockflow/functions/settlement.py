"""Settlement values of a retail insurance record, from a sale line and its header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.schemas import DEC, PRODUCT_DEC


def pay_flag(col: str = "yb_pay_flag") -> Column:
    """1 when the header's insurance pay flag is true, else 0 (false or NULL)."""
    return F.when(F.col(col).eqNullSafe(True), F.lit(1)).otherwise(F.lit(0)).cast("int")


def resa_sex(col: str = "yb_resa_sex") -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("int")


def individual_account_pay(col: str = "yb_pay_money") -> Column:
    """The header's insurance payment as a magnitude, NULL giving 0."""
    return F.coalesce(F.abs(F.col(col)), F.lit(0)).cast(DEC)


def receive_money(qty: str, price: str) -> Column:
    """abs(quantity) x abs(unit price), exact (decimal(37,8)); 0 when either is NULL."""
    product = (F.abs(F.col(qty)) * F.abs(F.col(price))).cast(PRODUCT_DEC)
    return F.when(F.col(qty).isNull() | F.col(price).isNull(), F.lit(0).cast(PRODUCT_DEC)).otherwise(
        product
    )
