"""Cleaning and projection of report records.

The whole-table cleaning steps (amount magnitudes, text money, lot dates,
retail settlement values) and the 49-column movement record layout, whose
retail settlement columns are filled for bill types 1 and 2 only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import settlement
from stockflow.functions.amounts import magnitude, text_money, text_money_valid
from stockflow.functions.dates import repaired_expiry, repaired_prod_date
from stockflow.schemas import DEC, RECORD_COMMON_COLUMNS, SETTLEMENT_COLUMNS
from stockflow.sources.tables import Sources

LINE_AMOUNTS = ("goods_qty", "unit_price", "amount_money", "real_money", "sk_unit_price", "sk_amount_money")
HEADER_AMOUNTS = ("yb_cash_money", "yb_pay_money", "yb_own_pay", "yb_own_expense", "yb_tc_money", "yb_gwy_money")
TEXT_AMOUNTS = ("yb_sb_money", "yb_db_money")
RETAIL_BILLS = (1, 2)


def normalize_amounts(df: DataFrame, cols=LINE_AMOUNTS) -> DataFrame:
    """Replace each amount column by its magnitude (scale kept), NULL giving 0."""
    return df.withColumns({c: magnitude(c).cast(DEC) for c in cols})


def normalize_line_amounts(src: Sources) -> DataFrame:
    """Every document line with its quantities, prices and money as magnitudes."""
    lines = src.doc_lines.select("family", "tenant_id", F.col("id").alias("line_id"), *LINE_AMOUNTS)
    return normalize_amounts(lines)


def normalize_text_amounts(df: DataFrame, cols=TEXT_AMOUNTS) -> DataFrame:
    """Clean text money columns and add ``valid`` (false when any is malformed).

    Blank gives '0', a nonzero negative its magnitude, zero and positives
    pass verbatim; when ``valid`` is false every cleaned column is NULL.
    """
    valid = F.lit(True)
    for c in cols:
        valid = valid & text_money_valid(c)
    return df.withColumn("valid", valid).withColumns(
        {c: F.when(F.col("valid"), text_money(c)) for c in cols}
    )


def normalize_retail_text_amounts(src: Sources) -> DataFrame:
    headers = src.doc_headers.filter(F.col("family") == "rsa_resa").select(
        "tenant_id", F.col("id").alias("doc_id"), *TEXT_AMOUNTS
    )
    return normalize_text_amounts(headers)


def repair_lot_dates(lots: DataFrame, run_date: _dt.date) -> DataFrame:
    """Lot dates with implausible years (outside 1000-2099) or NULL replaced:
    production date by the run date, expiry by 2099-01-01."""
    return lots.select(
        "tenant_id",
        F.col("id").alias("lot_id"),
        repaired_prod_date("prod_date", run_date).alias("prod_date"),
        repaired_expiry("invalid_date").alias("invalid_date"),
    )


def derive_settlement(src: Sources) -> DataFrame:
    """Settlement values of every retail line, with its header (missing: NULLs)."""
    lines = src.doc_lines.filter(F.col("family") == "rsa_resa").select(
        "tenant_id", F.col("id").alias("line_id"), "doc_id", "goods_qty", "unit_price"
    )
    headers = src.doc_headers.filter(F.col("family") == "rsa_resa").select(
        "tenant_id", F.col("id").alias("doc_id"), "yb_pay_flag", "yb_resa_sex", "yb_pay_money"
    )
    return lines.join(headers, ["tenant_id", "doc_id"], "left").select(
        "tenant_id",
        "line_id",
        settlement.pay_flag().alias("yb_pay_flag"),
        settlement.resa_sex().alias("yb_resa_sex"),
        settlement.individual_account_pay().alias("individual_account_pay"),
        settlement.receive_money("goods_qty", "unit_price").alias("receive_money"),
    )


def _settlement_values() -> dict:
    """Expressions of the 24 retail settlement columns over a movement row."""
    return {
        **{c: magnitude(c).cast(DEC) for c in HEADER_AMOUNTS},
        **{c: text_money(c) for c in TEXT_AMOUNTS},
        "yb_id_card": F.col("yb_id_card"),
        "yb_user_name": F.col("yb_user_name"),
        "yb_invoice_no": F.col("yb_invoice_no"),
        "yb_trade_no": F.col("yb_trade_no"),
        "yb_cycle_no": F.col("yb_cycle_no"),
        "yb_person_type": F.col("yb_person_type"),
        "yb_area": F.col("yb_area"),
        "yb_user_code": F.col("user_code"),
        "medical_card_number": F.col("medical_insurance_no"),
        "yb_pay_flag": settlement.pay_flag(),
        "yb_resa_sex": settlement.resa_sex(),
        "individual_account_pay": settlement.individual_account_pay(),
        "receive_money": settlement.receive_money("line_qty", "price"),
        "resa_price": magnitude("resa_price").cast(DEC),
        "pack_qty": magnitude("pack_qty").cast(DEC),
        "pack_name": F.col("pack_name"),
    }


def retail_settlement_records(rows: DataFrame) -> DataFrame:
    """Settlement columns of retail movement rows (sales and returns, fan-out kept).

    ``rows`` are movement rows without rejected ledger rows.
    """
    values = _settlement_values()
    retail = rows.filter(F.col("bill_type").isin(*RETAIL_BILLS))
    return retail.select(
        "tenant_id",
        "ledger_id",
        "bill_type",
        "goods_code",
        *[values[name].cast(dtype).alias(name) for name, dtype in SETTLEMENT_COLUMNS],
    )


def with_lots(rows: DataFrame, src: Sources) -> DataFrame:
    """Movement rows with number and raw dates of the line's lot (none: NULL)."""
    lots = src.lot_master.select("tenant_id", F.col("id").alias("lot_id"), "lot_no", "prod_date", "invalid_date")
    return rows.join(lots, ["tenant_id", "lot_id"], "left")


def to_movement_records(rows: DataFrame, src: Sources, run_date: _dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project numbered movement rows onto the 49-column movement record.

    ``rows`` carry ``record_id``, the movement columns, ``software_name`` and
    ``customerurl``. Lots join by the line's lot id, unless :func:`with_lots` has
    joined them before, and have their dates repaired; settlement columns are NULL
    unless the bill type is 1 or 2. ``tenant_id``, ``ledger_id``, ``feed`` and the
    columns in ``keep`` ride alongside.
    """
    with_lot = rows if "lot_no" in rows.columns else with_lots(rows, src)
    common = {
        "id": F.col("record_id"),
        "busi_date": F.col("busi_date"),
        "document_code": F.col("document_code"),
        "supply_name": F.col("supply_name"),
        "retail_name": F.col("retail_name"),
        "retail_code": F.col("retail_code"),
        "goods_code": F.col("goods_code"),
        "erp_goods_code": F.col("erp_goods_code"),
        "goods_name": F.col("goods_name"),
        "goods_spec": F.col("goods_spec"),
        "goods_type": F.col("goods_type"),
        "goods_unit": F.col("goods_unit"),
        "goods_rx_flag": F.col("rx_flag"),
        "goods_qty": magnitude("line_qty").cast(DEC),
        "unit_price": magnitude("price").cast(DEC),
        "money": magnitude("money").cast(DEC),
        "lot_no": F.col("lot_no"),
        "prod_date": repaired_prod_date("prod_date", run_date),
        "invalid_date": repaired_expiry("invalid_date"),
        "software_name": F.col("software_name"),
        "bill_type": F.col("bill_type"),
        "customerid": F.col("tenant_id"),
        "customerurl": F.col("customerurl"),
        "busi_doc_id": F.col("ledger_id"),
        "busi_dtl_id": F.lit(0),
    }
    values = _settlement_values()
    retail = F.col("bill_type").isin(*RETAIL_BILLS)
    return with_lot.select(
        "tenant_id",
        "ledger_id",
        "feed",
        *keep,
        *[common[name].cast(dtype).alias(name) for name, dtype in RECORD_COMMON_COLUMNS],
        *[F.when(retail, values[name]).cast(dtype).alias(name) for name, dtype in SETTLEMENT_COLUMNS],
    )
