"""What sales earn: revenue against the cost of the goods sold, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.operators.balances import INCOMING_BILLS, stock_rows
from stockflow.schemas import DEC, SUM_DEC
from stockflow.session import stage
from stockflow.sources.tables import Sources

# Receipts whose document states what the goods cost: transfers, stock gains and purchases.
PRICED_BILLS = (3, 7, 9)
# Wide enough for exact products of a price and a quantity, and for their sums.
UNITS = T.DecimalType(19, 4)
COST = T.DecimalType(37, 8)


def _stock_moves(src: Sources) -> DataFrame:
    """Each store's receipts and issues of an item. Structs serve as keys, as they are equal
    where the same fields are missing."""
    opening, bill = F.col("is_opening"), F.col("bill_type")
    return stock_rows(src).select(
        F.struct("tenant_id", "store_id", "goods_id").alias("stock"),
        F.struct(F.col("month").isNull().alias("undated"), "month").alias("part"),
        "busi_date",
        "ledger_id",
        F.when(opening, F.col("signed") >= 0).otherwise(bill.isin(*INCOMING_BILLS)).alias("incoming"),
        F.when(opening, F.abs("signed")).otherwise(F.col("moved")).alias("qty"),
        (bill == 1).alias("sale"),
        F.when(bill.isin(*PRICED_BILLS), F.abs("price")).cast(DEC).alias("price"),
        F.coalesce(F.abs("money"), F.lit(0)).cast(SUM_DEC).alias("money"),
    )


def _with_totals_before(moves: DataFrame) -> DataFrame:
    """Add what earlier rows of the same stock and direction sum to: units, priced units, cost.

    Months are summed first and each month goes on from those before it, so that one item
    of one store, however busy, is spread over as many tasks as it has months.
    """
    amounts = {
        "qty": (F.col("qty"), SUM_DEC),
        "priced": (F.when(F.col("price").isNotNull(), F.col("qty")).otherwise(0), SUM_DEC),
        "cost": (F.coalesce("price", F.lit(0).cast(DEC)) * F.col("qty").cast(UNITS), COST),
    }
    moves = moves.withColumns({name: value.cast(kind) for name, (value, kind) in amounts.items()})
    group = ["stock", "incoming"]
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*group, "part").orderBy(F.col("busi_date").asc_nulls_last(), "ledger_id")
    within = within.rowsBetween(Window.unboundedPreceding, -1)
    months = moves.groupBy(*group, "part").agg(*[F.sum(n).cast(kind).alias(n) for n, (_, kind) in amounts.items()])

    def before(name: str, window, kind):
        return F.coalesce(F.sum(name).over(window), F.lit(0)).cast(kind)

    months = months.select(*group, "part", *[before(n, earlier, kind).alias(f"{n}_so_far") for n, (_, kind) in amounts.items()])
    sums = {f"{n}_before": (F.col(f"{n}_so_far") + before(n, within, kind)).cast(kind) for n, (_, kind) in amounts.items()}
    return moves.join(months, [*group, "part"]).withColumns(sums)


def fifo_sales_margin(src: Sources) -> DataFrame:
    """Quantity, revenue and first-in-first-out cost of what each store sold, per item and month.

    Receipts and issues are lined up unit by unit: the n-th unit that left a store is the n-th
    that came in, even if it came in later. A sale's cost is thus the difference of two running
    totals of receipts, one where its units end and one where they begin. ``uncosted_qty``
    came in without a known price (opening stock, sale returns) or never came in. Returns are
    not taken off. Undated rows come last; a missing item or month is a group of its own.
    """
    moves = _with_totals_before(stage(_stock_moves(src), "stock-moves"))
    receipts = moves.filter("incoming and qty > 0")
    months = receipts.groupBy("stock", "part").agg(
        F.min("qty_before").alias("start"), F.max(F.col("qty_before") + F.col("qty")).cast(SUM_DEC).alias("end")
    )
    # One short array for each stock: its months.
    months = months.groupBy("stock").agg(F.collect_list(F.struct("start", "part")).alias("months"), F.max("end").alias("end"))

    nothing = F.lit(0).cast(SUM_DEC)
    first = F.struct(F.col("qty_before").alias("at"), F.lit(-1).alias("sign"), nothing.alias("qty"), nothing.alias("money"))
    last = F.struct((F.col("qty_before") + F.col("qty")).cast(SUM_DEC).alias("at"), F.lit(1).alias("sign"), "qty", "money")
    ends = moves.filter("sale").select("stock", F.col("part.month").alias("month"), F.inline(F.array(first, last)))
    ends = ends.join(months, "stock", "left").withColumn("at", F.least("at", F.coalesce("end", nothing)))
    received_in = F.array_max(F.filter("months", lambda m: m["start"] <= F.col("at")))["part"]
    # Sales that follow each other, or for which nothing was left, meet at the same point.
    ends = ends.groupBy("stock", received_in.alias("part"), "month", "at").agg(
        F.sum("sign").alias("sign"), F.sum("qty").cast(SUM_DEC).alias("qty"), F.sum("money").cast(SUM_DEC).alias("money")
    )

    receipt = F.struct("qty_before", "qty", "priced_before", "cost_before", "price").alias("receipt")
    line = receipts.select("stock", "part", F.col("qty_before").alias("at"), receipt).unionByName(ends, allowMissingColumns=True)
    reached = Window.partitionBy("stock", "part").orderBy("at", F.col("sign").asc_nulls_first())
    reached = reached.rowsBetween(Window.unboundedPreceding, 0)
    line = line.withColumn("receipt", F.last("receipt", ignorenulls=True).over(reached)).filter("sign is not null")
    units = F.least(F.col("at") - F.col("receipt.qty_before"), F.col("receipt.qty")).cast(UNITS)
    price = F.col("receipt.price")
    cost = F.col("receipt.cost_before") + (F.coalesce(price, F.lit(0).cast(DEC)) * units).cast(COST)
    priced = F.col("receipt.priced_before") + F.when(price.isNotNull(), units).otherwise(0)
    sums = line.groupBy("stock", "month").agg(
        F.sum("qty").cast(SUM_DEC).alias("sold_qty"),
        F.sum("money").cast(SUM_DEC).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("sign") > 0, cost).when(F.col("sign") < 0, -cost)), F.lit(0)).cast("decimal(38,8)").alias("cost"),
        F.coalesce(F.sum(F.when(F.col("sign") > 0, priced).when(F.col("sign") < 0, -priced)), F.lit(0)).cast(SUM_DEC).alias("priced"),
    )
    return sums.select(
        "stock.*", "month", "sold_qty", "revenue", "cost", (F.col("sold_qty") - F.col("priced")).cast(SUM_DEC).alias("uncosted_qty")
    )
