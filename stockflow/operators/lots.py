"""Where each lot went, so that a recalled one can be found at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.dates import repaired_expiry
from stockflow.operators import movements, state
from stockflow.operators.balances import INCOMING_BILLS, OUTGOING_BILLS
from stockflow.schemas import SUM_DEC
from stockflow.sources.tables import Sources


def trace_lots(src: Sources) -> DataFrame:
    """What came in, went out and was sold of each item's lots, by printed lot number and place.

    Every active movement with a bill type and a source line counts, reported or not; opening
    stock does not. A recall names the number printed on the box, so lots that share it share
    a row. A missing number, item or place is a group of its own. ``sold_expired`` was sold on
    a day after the lot's expiry date; lots without a master row never expire.
    """
    active = src.ledger_doc.filter((F.col("status") == 1) & ~state.is_opening())
    lots = src.lot_master.select(
        "tenant_id", F.col("id").alias("lot_id"), "lot_no", repaired_expiry("invalid_date").alias("expiry")
    )
    moved = movements.classified_movements(src.replace(ledger_doc=active)).filter("line_id is not null")
    rows = moved.join(lots, ["tenant_id", "lot_id"], "left")
    bill, day = F.col("bill_type"), F.to_date("busi_date")

    def total(condition):
        return F.sum(F.when(condition, F.coalesce(F.abs("line_qty"), F.lit(0))).otherwise(0)).cast(SUM_DEC)

    return rows.groupBy(
        "tenant_id", F.col("line_goods_id").alias("goods_id"), "lot_no", F.col("create_dept_id").alias("dept_id")
    ).agg(
        total(bill.isin(*INCOMING_BILLS)).alias("qty_in"),
        total(bill.isin(*OUTGOING_BILLS)).alias("qty_out"),
        total(bill == 1).alias("sold"),
        total(bill == 2).alias("returned"),
        total((bill == 1) & (day > F.col("expiry"))).alias("sold_expired"),
        F.max(F.when(bill == 1, day)).alias("last_sold"),
    )
