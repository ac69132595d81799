"""Plain SQL statements of the ledger-rebuild feeds (mode 'auto'), for testing
the Spark operators over tables registered under their own names."""

from stockflow.operators.movements_sql import SCOPE_CTES

_REBUILD_CTES = SCOPE_CTES + """
, coded AS (
    SELECT tenant_id, id FROM store_master
    WHERE is_retail AND ybshopcode IS NOT NULL AND ybshopcode <> ''
),
resolved AS (
    SELECT g.tenant_id, CAST(count(c.id) AS BIGINT) AS coded_stores,
           CASE WHEN count(c.id) = 0 THEN 'skip' WHEN count(c.id) = 1 THEN 'single' ELSE 'chain' END
               AS result,
           CASE WHEN count(c.id) = 1 THEN max(c.id) END AS store_id
    FROM gate g LEFT JOIN coded c ON c.tenant_id = g.tenant_id
    WHERE g.third_party = 1
    GROUP BY g.tenant_id
),
lh AS (
    SELECT d.family, d.tenant_id, d.id AS source_id, d.goods_id, d.goods_qty, d.doc_id,
           h.busi_date, h.create_dept_id, h.retail_id, h.dept_id, h.supply_id, h.pur_type, h.resa_type,
           h.id AS header_id
    FROM doc_lines d
    LEFT JOIN doc_headers h ON h.tenant_id = d.tenant_id AND h.family = d.family AND h.id = d.doc_id
),
own_default AS (
    SELECT g.tenant_id, g.id AS goods_id FROM goods_master g
    JOIN supply_master s ON s.tenant_id = g.tenant_id AND s.id = g.def_supply_id
    WHERE s.self_flag
)
"""

# Resolution of each third-party tenant's rebuild mode.
RESOLVE_SINGLE_STORE_SQL = _REBUILD_CTES + """
SELECT tenant_id, coded_stores, result, store_id FROM resolved
"""


def _chain(family: str, store: str, dept: str, bill: int, tenants: str, where: str = "TRUE",
           known_items: bool = False) -> str:
    item_join = (
        "JOIN goods_master gm ON gm.tenant_id = x.tenant_id AND gm.id = x.goods_id" if known_items else ""
    )
    return _REBUILD_CTES + f"""
SELECT x.tenant_id, x.source_id, x.{dept} AS dept_id, x.goods_id, x.goods_qty, x.busi_date,
       CAST({bill} AS INTEGER) AS bill_type
FROM lh x
JOIN resolved r ON r.tenant_id = x.tenant_id AND r.result IN ({tenants})
{item_join}
JOIN codes m ON m.tenant_id = x.tenant_id AND m.goods_id = x.goods_id
WHERE x.family = '{family}' AND x.header_id IS NOT NULL AND ({where})
  AND EXISTS (SELECT 1 FROM insured i WHERE i.tenant_id = x.tenant_id AND i.goods_id = x.goods_id)
  AND NOT EXISTS (SELECT 1 FROM hidden h WHERE h.tenant_id = x.tenant_id AND h.goods_id = x.goods_id)
  AND EXISTS (SELECT 1 FROM coded c WHERE c.tenant_id = x.tenant_id AND c.id = x.{store})
"""


def _single(family: str, bill: int, where: str = "TRUE") -> str:
    return _REBUILD_CTES + f"""
SELECT x.tenant_id, x.source_id, r.store_id AS dept_id, x.goods_id, x.goods_qty, x.busi_date,
       CAST({bill} AS INTEGER) AS bill_type
FROM lh x JOIN resolved r ON r.tenant_id = x.tenant_id AND r.result = 'single'
WHERE x.family = '{family}' AND ({where})
"""


_BOTH = "'single', 'chain'"
_EXTERNAL_DEFAULT = (
    "NOT EXISTS (SELECT 1 FROM own_default o WHERE o.tenant_id = x.tenant_id AND o.goods_id = x.goods_id)"
)
_EXTERNAL_DOC = (
    "NOT EXISTS (SELECT 1 FROM supply_master s WHERE s.tenant_id = x.tenant_id AND s.id = x.supply_id"
    " AND s.self_flag)"
)

# Opening balances from stock history, times the item's mapping rows.
REBUILD_OPENING_SQL = _REBUILD_CTES + f"""
SELECT s.tenant_id, s.id AS source_id, s.dept_id, s.goods_id,
       CAST(s.goods_qty * (SELECT count(*) FROM goods_mapping m
                           WHERE m.tenant_id = s.tenant_id AND m.goods_id = s.goods_id) AS DECIMAL(28,4))
           AS goods_qty,
       s.busi_date, CAST(0 AS INTEGER) AS bill_type
FROM stock_history s
JOIN resolved r ON r.tenant_id = s.tenant_id AND r.result IN ({_BOTH})
WHERE s.memo = '期初' AND s.yb_complete_flag IS NOT TRUE
  AND EXISTS (SELECT 1 FROM insured i WHERE i.tenant_id = s.tenant_id AND i.goods_id = s.goods_id)
  AND NOT EXISTS (SELECT 1 FROM hidden h WHERE h.tenant_id = s.tenant_id AND h.goods_id = s.goods_id)
  AND EXISTS (SELECT 1 FROM store_master d WHERE d.tenant_id = s.tenant_id AND d.id = s.dept_id
              AND d.is_dept AND d.is_retail AND d.ybshopcode IS NOT NULL AND d.ybshopcode <> '')
  AND EXISTS (SELECT 1 FROM goods_mapping m WHERE m.tenant_id = s.tenant_id AND m.goods_id = s.goods_id)
"""
REBUILD_DELIVERY_SQL = _chain("dis_gpcs_delivery", "retail_id", "retail_id", 3, _BOTH, known_items=True)
REBUILD_PURCHASE_RETURN_SQL = _chain(
    "pur_purchase", "create_dept_id", "dept_id", 10, "'chain'",
    f"x.pur_type = 2 AND {_EXTERNAL_DEFAULT}", known_items=True)
REBUILD_SALE_RETURN_SQL = _chain("rsa_resa", "retail_id", "retail_id", 2, _BOTH, "x.resa_type = 2")
REBUILD_SALE_SQL = _chain("rsa_resa", "retail_id", "retail_id", 1, _BOTH, "x.resa_type = 1")
REBUILD_PURCHASE_SQL = _chain(
    "pur_purchase", "create_dept_id", "create_dept_id", 9, "'chain'", f"x.pur_type = 1 AND {_EXTERNAL_DOC}")
REBUILD_DISTRIBUTION_RETURN_SQL = _chain(
    "dis_gpcs_back", "create_dept_id", "create_dept_id", 4, _BOTH, known_items=True)
REBUILD_STOCK_GAIN_SQL = _chain("war_stof", "create_dept_id", "create_dept_id", 7, "'chain'")
REBUILD_STOCK_LOSS_SQL = _chain("war_stls", "create_dept_id", "create_dept_id", 8, "'chain'")
REBUILD_PURCHASE_RETURN_SINGLE_SQL = _single("pur_purchase", 10, f"x.pur_type = 2 AND {_EXTERNAL_DEFAULT}")
REBUILD_PURCHASE_SINGLE_SQL = _single("pur_purchase", 9, f"x.pur_type = 1 AND {_EXTERNAL_DEFAULT}")
REBUILD_STOCK_GAIN_SINGLE_SQL = _single("war_stof", 7)
REBUILD_STOCK_LOSS_SINGLE_SQL = _single("war_stls", 8)

_FEEDS = [
    REBUILD_OPENING_SQL, REBUILD_DELIVERY_SQL, REBUILD_SALE_RETURN_SQL, REBUILD_SALE_SQL,
    REBUILD_DISTRIBUTION_RETURN_SQL, REBUILD_PURCHASE_RETURN_SQL, REBUILD_PURCHASE_SQL,
    REBUILD_STOCK_GAIN_SQL, REBUILD_STOCK_LOSS_SQL, REBUILD_PURCHASE_RETURN_SINGLE_SQL,
    REBUILD_PURCHASE_SINGLE_SQL, REBUILD_STOCK_GAIN_SINGLE_SQL, REBUILD_STOCK_LOSS_SINGLE_SQL,
]
_UNION = " UNION ALL ".join(f"SELECT * FROM ({q}) f{i}" for i, q in enumerate(_FEEDS))

# Rebuilt ledger rows: the feeds minus NULL quantities, cleaned for the ledger.
REBUILD_LEDGER_SQL = f"""
SELECT tenant_id, bill_type,
       CASE bill_type WHEN 0 THEN 'Stini' WHEN 1 THEN 'ResaDoc' WHEN 2 THEN 'ResaDoc'
            WHEN 3 THEN 'StTransfer' WHEN 4 THEN 'GpcsBack' WHEN 7 THEN 'StOf' WHEN 8 THEN 'StLs'
            WHEN 9 THEN 'SuPur' WHEN 10 THEN 'SuBack' END AS come_from,
       CASE WHEN bill_type = 0 THEN 'InitStqtyLst' ELSE '' END AS source_entity,
       source_id, CAST(coalesce(dept_id, 0) AS BIGINT) AS dept_id,
       CAST(coalesce(goods_id, 0) AS BIGINT) AS goods_id,
       CAST(abs(goods_qty) AS DECIMAL(18,4)) AS goods_qty, CAST(busi_date AS DATE) AS busi_date
FROM ({_UNION}) u WHERE goods_qty IS NOT NULL
"""

# Feed rows refused for a missing quantity.
REBUILD_REJECTS_SQL = f"""
SELECT tenant_id, bill_type, source_id, dept_id, 'null_quantity' AS reason
FROM ({_UNION}) u WHERE goods_qty IS NULL
"""
