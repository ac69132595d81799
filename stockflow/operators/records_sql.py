"""Plain SQL statements of the cleaning steps and the opening-stock export,
for testing the Spark operators over tables registered under their names."""

from stockflow.operators.movements_sql import SCOPE_CTES, TEXT_NUMBER_REGEX

# Line amounts as magnitudes, NULL giving 0.
NORMALIZE_AMOUNTS_SQL = """
SELECT family, tenant_id, id AS line_id,
       CAST(coalesce(abs(goods_qty), 0) AS DECIMAL(18,4)) AS goods_qty,
       CAST(coalesce(abs(unit_price), 0) AS DECIMAL(18,4)) AS unit_price,
       CAST(coalesce(abs(amount_money), 0) AS DECIMAL(18,4)) AS amount_money,
       CAST(coalesce(abs(real_money), 0) AS DECIMAL(18,4)) AS real_money,
       CAST(coalesce(abs(sk_unit_price), 0) AS DECIMAL(18,4)) AS sk_unit_price,
       CAST(coalesce(abs(sk_amount_money), 0) AS DECIMAL(18,4)) AS sk_amount_money
FROM doc_lines
"""


def _clean_text(col: str) -> str:
    """Blank to '0'; a nonzero negative to its magnitude without leading zeros."""
    zero = f"regexp_full_match({col}, '[+-]?[0.]*([eE].*)?')"
    unsigned = f"ltrim(substr({col}, 2), '0')"
    return (
        f"CASE WHEN {col} IS NULL OR {col} = '' THEN '0'"
        f" WHEN starts_with({col}, '-') AND NOT {zero} THEN"
        f" CASE WHEN starts_with({unsigned}, '.') THEN '0' || {unsigned} ELSE {unsigned} END"
        f" ELSE {col} END"
    )


def _valid(col: str) -> str:
    return f"({col} IS NULL OR {col} = '' OR regexp_full_match({col}, '{TEXT_NUMBER_REGEX}'))"


# Retail text money cleaned, with a validity flag.
NORMALIZE_TEXT_AMOUNTS_SQL = f"""
SELECT tenant_id, id AS doc_id,
       CASE WHEN valid THEN {_clean_text('yb_sb_money')} END AS yb_sb_money,
       CASE WHEN valid THEN {_clean_text('yb_db_money')} END AS yb_db_money,
       valid
FROM (SELECT *, {_valid('yb_sb_money')} AND {_valid('yb_db_money')} AS valid
      FROM doc_headers WHERE family = 'rsa_resa') h
"""

# Lot dates repaired for a run on 2025-01-01.
REPAIR_LOT_DATES_SQL = """
SELECT tenant_id, id AS lot_id,
       CASE WHEN year(prod_date) BETWEEN 1000 AND 2099 THEN prod_date ELSE DATE '2025-01-01' END AS prod_date,
       CASE WHEN year(invalid_date) BETWEEN 1000 AND 2099 THEN invalid_date ELSE DATE '2099-01-01' END
           AS invalid_date
FROM lot_master
"""

# Settlement values of each retail line.
DERIVE_SETTLEMENT_SQL = """
SELECT d.tenant_id, d.id AS line_id,
       CAST(CASE WHEN h.yb_pay_flag THEN 1 ELSE 0 END AS INTEGER) AS yb_pay_flag,
       CAST(coalesce(h.yb_resa_sex, 0) AS INTEGER) AS yb_resa_sex,
       CAST(coalesce(abs(h.yb_pay_money), 0) AS DECIMAL(18,4)) AS individual_account_pay,
       CAST(CASE WHEN d.goods_qty IS NULL OR d.unit_price IS NULL THEN 0
                 ELSE abs(d.goods_qty) * abs(d.unit_price) END AS DECIMAL(37,8)) AS receive_money
FROM doc_lines d
LEFT JOIN doc_headers h ON h.tenant_id = d.tenant_id AND h.family = 'rsa_resa' AND h.id = d.doc_id
WHERE d.family = 'rsa_resa'
"""

# Opening stock per ledger row and insurer code.
EXPORT_OPENING_STOCK_SQL = SCOPE_CTES + """
, opening AS (
    SELECT l.* FROM scoped l
    JOIN store_master s ON s.tenant_id = l.tenant_id AND s.id = l.create_dept_id
    WHERE l.source_entity = 'InitStqtyLst' AND s.is_dept AND s.is_retail
)
SELECT o.tenant_id, o.id AS ledger_id, m.yb_goods_code AS goods_code, s.ybshopcode AS retail_code,
       s.retail_name, g.goods_code AS erp_goods_code, g.goods_name,
       CAST(sum(d.goods_qty) AS DECIMAL(28,4)) AS goods_qty
FROM opening o
JOIN store_master s ON s.tenant_id = o.tenant_id AND s.id = o.create_dept_id
JOIN goods_mapping m ON m.tenant_id = o.tenant_id AND m.goods_id = o.goods_id
LEFT JOIN ledger_dtl d ON d.tenant_id = o.tenant_id AND d.doc_id = o.id
LEFT JOIN goods_master g ON g.tenant_id = o.tenant_id AND g.id = o.goods_id
GROUP BY o.tenant_id, o.id, m.yb_goods_code, s.ybshopcode, s.retail_name, g.goods_code, g.goods_name
"""
