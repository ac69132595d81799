"""Declared schemas of the tenant tables and of the report records.

Every source table is read with its schema, so a type change in an extract
fails the load instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampNTZType()
DEC = T.DecimalType(18, 4)
SUM_DEC = T.DecimalType(28, 4)
PRODUCT_DEC = T.DecimalType(37, 8)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


COMPANY_ENTRY = _struct(("third_party", I), ("software_name", S))

TABLES: dict[str, T.StructType] = {
    "tenants": _struct(
        ("tenant_id", L),
        ("schema_name", S),
        ("db_name", S),
        ("login_url", S),
        ("company", T.ArrayType(COMPANY_ENTRY, True)),
        ("hidden_goods", T.ArrayType(L, True)),
    ),
    "store_master": _struct(
        ("tenant_id", L),
        ("id", L),
        ("retail_code", S),
        ("retail_name", S),
        ("ybshopcode", S),
        ("is_retail", B),
        ("is_dept", B),
    ),
    "supply_master": _struct(
        ("tenant_id", L), ("id", L), ("supply_name", S), ("self_flag", B)
    ),
    "goods_master": _struct(
        ("tenant_id", L),
        ("id", L),
        ("def_supply_id", L),
        ("goods_code", S),
        ("goods_name", S),
        ("goods_spec", S),
        ("goods_type", S),
        ("goods_unit", S),
        ("rx_flag", S),
    ),
    "lot_master": _struct(
        ("tenant_id", L), ("id", L), ("lot_no", S), ("prod_date", D), ("invalid_date", D)
    ),
    "goods_mapping": _struct(
        ("tenant_id", L), ("goods_id", L), ("yb_type_code", S), ("yb_goods_code", S)
    ),
    "store_enrolment": _struct(
        ("tenant_id", L), ("id", L), ("retail_id", L), ("_version", I), ("yb_type_code", S)
    ),
    "ledger_doc": _struct(
        ("tenant_id", L),
        ("id", L),
        ("create_dept_id", L),
        ("retail_id", L),
        ("goods_id", L),
        ("come_from", S),
        ("source_entity", S),
        ("source_id", L),
        ("_version", I),
        ("status", I),
        ("inout_flag", I),
        ("retail_flag", B),
        ("yb_complete_flag", B),
        ("busi_date", TS),
        ("create_time", TS),
    ),
    "ledger_dtl": _struct(
        ("tenant_id", L),
        ("id", L),
        ("doc_id", L),
        ("create_dept_id", L),
        ("_version", I),
        ("goods_qty", DEC),
    ),
    "stock_history": _struct(
        ("tenant_id", L),
        ("id", L),
        ("dept_id", L),
        ("goods_id", L),
        ("goods_qty", DEC),
        ("busi_date", TS),
        ("memo", S),
        ("yb_complete_flag", B),
    ),
    "doc_headers": _struct(
        ("family", S),
        ("tenant_id", L),
        ("id", L),
        ("busi_date", TS),
        ("document_code", S),
        ("create_dept_id", L),
        ("retail_id", L),
        ("dept_id", L),
        ("supply_id", L),
        ("pur_type", I),
        ("resa_type", I),
        ("yb_cash_money", DEC),
        ("yb_pay_money", DEC),
        ("yb_own_pay", DEC),
        ("yb_own_expense", DEC),
        ("yb_tc_money", DEC),
        ("yb_gwy_money", DEC),
        ("yb_sb_money", S),
        ("yb_db_money", S),
        ("yb_id_card", S),
        ("user_code", S),
        ("yb_user_name", S),
        ("yb_invoice_no", S),
        ("yb_trade_no", S),
        ("yb_cycle_no", S),
        ("medical_insurance_no", S),
        ("yb_person_type", S),
        ("yb_area", S),
        ("yb_card_no", S),
        ("yb_pay_flag", B),
        ("yb_resa_sex", I),
    ),
    "doc_lines": _struct(
        ("family", S),
        ("tenant_id", L),
        ("id", L),
        ("doc_id", L),
        ("goods_id", L),
        ("lot_id", L),
        ("goods_qty", DEC),
        ("unit_price", DEC),
        ("amount_money", DEC),
        ("real_money", DEC),
        ("resa_price", DEC),
        ("pack_qty", DEC),
        ("pack_name", S),
        ("sk_unit_price", DEC),
        ("sk_amount_money", DEC),
    ),
}

# Columns of an exported movement (the common part of every feed).
MOVEMENT_COLUMNS = [
    "tenant_id",
    "ledger_id",
    "bill_type",
    "busi_date",
    "document_code",
    "goods_code",
    "erp_goods_code",
    "retail_code",
    "supply_name",
    "goods_qty",
    "unit_price",
    "money",
]

# Settlement columns carried by retail records (bill types 1 and 2).
SETTLEMENT_COLUMNS = [
    ("yb_cash_money", DEC),
    ("yb_pay_money", DEC),
    ("yb_own_pay", DEC),
    ("yb_own_expense", DEC),
    ("yb_tc_money", DEC),
    ("yb_gwy_money", DEC),
    ("yb_sb_money", S),
    ("yb_db_money", S),
    ("yb_id_card", S),
    ("yb_user_name", S),
    ("yb_invoice_no", S),
    ("yb_trade_no", S),
    ("yb_cycle_no", S),
    ("yb_person_type", S),
    ("yb_area", S),
    ("yb_user_code", S),
    ("medical_card_number", S),
    ("yb_pay_flag", I),
    ("yb_resa_sex", I),
    ("individual_account_pay", DEC),
    ("receive_money", PRODUCT_DEC),
    ("resa_price", DEC),
    ("pack_qty", DEC),
    ("pack_name", S),
]

# The 25 columns every movement record layout shares, in report order.
RECORD_COMMON_COLUMNS = [
    ("id", L),
    ("busi_date", TS),
    ("document_code", S),
    ("supply_name", S),
    ("retail_name", S),
    ("retail_code", S),
    ("goods_code", S),
    ("erp_goods_code", S),
    ("goods_name", S),
    ("goods_spec", S),
    ("goods_type", S),
    ("goods_unit", S),
    ("goods_rx_flag", S),
    ("goods_qty", DEC),
    ("unit_price", DEC),
    ("money", DEC),
    ("lot_no", S),
    ("prod_date", D),
    ("invalid_date", D),
    ("software_name", S),
    ("bill_type", I),
    ("customerid", L),
    ("customerurl", S),
    ("busi_doc_id", L),
    ("busi_dtl_id", L),
]

OPENING_RECORD_COLUMNS = [
    "tenant_id",
    "ledger_id",
    "id",
    "retail_code",
    "retail_name",
    "goods_code",
    "goods_name",
    "goods_spec",
    "goods_type",
    "goods_unit",
    "goods_rx_flag",
    "goods_qty",
    "upload_date",
    "software_name",
    "create_date",
    "erp_goods_code",
]

REBUILD_FEED_COLUMNS = [
    "tenant_id",
    "source_id",
    "dept_id",
    "goods_id",
    "goods_qty",
    "busi_date",
    "bill_type",
]
