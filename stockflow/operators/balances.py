"""Stock of each store and item over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators import movements, scope, state
from stockflow.schemas import SUM_DEC
from stockflow.sources.tables import Sources

# Bill types that bring goods into a store, and that take them out.
INCOMING_BILLS = (2, 3, 7, 9)
OUTGOING_BILLS = (1, 4, 8, 10)


def stock_rows(src: Sources) -> DataFrame:
    """Active ledger rows of stores that are opening stock or a movement with a bill type.

    ``signed`` and ``moved`` sum their ledger lines' quantities, with and without signs (0
    without lines). ``price`` and ``money`` are those of a movement's source document.
    """
    stores = src.store_master.filter("is_retail").select("tenant_id", F.col("id").alias("create_dept_id"))
    active = src.ledger_doc.filter(F.col("status") == 1)
    rows = scope.distinct_ledger(active).join(stores, ["tenant_id", "create_dept_id"], "left_semi")
    rows = rows.select(
        "tenant_id",
        F.col("id").alias("ledger_id"),
        F.col("create_dept_id").alias("store_id"),
        "goods_id",
        "busi_date",
        F.trunc(F.col("busi_date").cast("date"), "month").alias("month"),
        state.is_opening().alias("is_opening"),
    )
    moved = movements.classified_movements(src.replace(ledger_doc=active.filter(~state.is_opening())))
    lines = src.ledger_dtl.groupBy("tenant_id", F.col("doc_id").alias("ledger_id")).agg(
        F.sum("goods_qty").alias("signed"), F.sum(F.abs("goods_qty")).alias("moved")
    )
    key = ["tenant_id", "ledger_id"]
    rows = rows.join(moved.select(*key, "bill_type", "price", "money"), key, "left")
    rows = rows.filter("is_opening or bill_type is not null").join(lines, key, "left")
    return rows.withColumns({name: F.coalesce(name, F.lit(0)).cast(SUM_DEC) for name in ("signed", "moved")})


def stock_roll_forward(src: Sources) -> DataFrame:
    """Opening stock, movements and closing stock per store, item and month.

    Every active ledger row of a store counts, whether reported or not, if it is opening
    stock or a movement with a bill type. Amounts come from its ledger lines; rows without
    lines, and missing quantities, count as 0 but still give their month a row. Closing stock
    sums all months up to a row's own. It falls below 0 where a store hands out more than it
    ever received. A missing item or month is a group of its own, the missing month the last.
    """
    group = ["tenant_id", "store_id", "goods_id", "month"]

    def total(condition, amount: str):
        return F.sum(F.when(condition, F.col(amount)).otherwise(0)).cast(SUM_DEC)

    sums = stock_rows(src).groupBy(*group).agg(
        total(F.col("is_opening"), "signed").alias("opening_qty"),
        total(F.col("bill_type").isin(*INCOMING_BILLS), "moved").alias("qty_in"),
        total(F.col("bill_type").isin(*OUTGOING_BILLS), "moved").alias("qty_out"),
    )
    so_far = Window.partitionBy(*group[:3]).orderBy(F.col("month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("opening_qty") + F.col("qty_in") - F.col("qty_out")
    return sums.withColumn("closing_qty", F.sum(change).over(so_far).cast(SUM_DEC))
