"""Insurance settlement money of reported retail documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators import scope
from stockflow.schemas import SUM_DEC

RETAIL_BILLS = (1, 2)
AMOUNTS = ("yb_cash_money", "yb_pay_money", "yb_own_pay", "yb_own_expense", "yb_tc_money", "yb_gwy_money")
TEXT_AMOUNTS = ("yb_sb_money", "yb_db_money")


def insured_payment_totals(records: DataFrame, ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """Documents and settlement money per store code, business day and sale or return.

    A document's money stands on each of its ``records``: one for every line, insurer code
    and enrolment. It counts once for each store code. ``ledger`` and ``lines`` tell which
    document a record comes from. A missing store code or day is a group of its own. Sales and
    returns are not netted, and no personal data is read.
    """
    key = ["tenant_id", "ledger_id"]
    sold = records.filter(F.col("bill_type").isin(*RETAIL_BILLS)).select(
        *key, "retail_code", F.to_date("busi_date").alias("busi_day"), "bill_type", *AMOUNTS, *[F.abs(F.col(c).cast("double")).alias(c) for c in TEXT_AMOUNTS]
    )
    source = scope.distinct_ledger(ledger).select("tenant_id", F.col("id").alias("ledger_id"), "source_id")
    document = lines.filter(F.col("family") == "rsa_resa").select("tenant_id", F.col("id").alias("source_id"), "doc_id")
    group = ["tenant_id", "retail_code", "busi_day", "bill_type"]
    once = sold.join(source, key).join(document, ["tenant_id", "source_id"]).groupBy(*group, "doc_id").agg(*[F.max(c).alias(c) for c in AMOUNTS + TEXT_AMOUNTS])
    return once.groupBy(*group).agg(
        F.count(F.lit(1)).alias("documents"),
        *[F.sum(F.coalesce(c, F.lit(0))).cast(SUM_DEC).alias(c) for c in AMOUNTS],
        *[F.sum(F.coalesce(c, F.lit(0.0))).alias(c) for c in TEXT_AMOUNTS],
    )
