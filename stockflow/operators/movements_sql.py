"""Plain SQL statements of the movement feeds, written feed by feed.

They state the same results as the single Spark plan in ``movements`` in the
simplest per-feed form (one query per feed, as a reporting database would run
them) and are used to test that plan on DuckDB or Spark SQL over tables
registered under their own names.
"""

# Shared scope: exported tenants, insured items, enrolled stores, blocklist,
# pending de-duplicated ledger rows, and rows the opening export reports.
_SCOPE_CTES = """
WITH entries AS (
    SELECT tenant_id, e.third_party AS third_party, e.software_name AS software_name,
           row_number() OVER (PARTITION BY tenant_id
                              ORDER BY e.third_party ASC NULLS LAST,
                                       e.software_name ASC NULLS LAST) AS rn
    FROM (SELECT tenant_id, unnest(company) AS e FROM tenants) x
    WHERE e IS NOT NULL
),
gate AS (
    SELECT t.tenant_id,
           CAST(coalesce(f.third_party, 0) AS INTEGER) AS third_party,
           CASE WHEN f.software_name IS NULL OR f.software_name = '' THEN ''
                ELSE f.software_name END AS software_name,
           coalesce(f.third_party, 0) <> 1 AS exported
    FROM tenants t LEFT JOIN entries f ON f.tenant_id = t.tenant_id AND f.rn = 1
),
insured AS (
    SELECT DISTINCT tenant_id, goods_id FROM goods_mapping
    WHERE goods_id IS NOT NULL AND yb_type_code LIKE 'YB_LYG_JG%'
      AND yb_goods_code IS NOT NULL AND yb_goods_code <> ''
),
enrolled AS (
    SELECT DISTINCT e.tenant_id, e.retail_id AS store_id
    FROM store_enrolment e
    JOIN store_master s ON s.tenant_id = e.tenant_id AND s.id = e.retail_id
    WHERE e.yb_type_code LIKE 'YB_LYG_JG%' AND s.is_retail
      AND s.ybshopcode IS NOT NULL AND s.ybshopcode <> ''
),
hidden AS (
    SELECT DISTINCT tenant_id, h AS goods_id
    FROM (SELECT tenant_id, unnest(hidden_goods) AS h FROM tenants) x
    WHERE h IS NOT NULL
),
led AS ({ledger}),
scoped AS (
    SELECT l.* FROM led l
    JOIN gate g ON g.tenant_id = l.tenant_id AND g.exported
    WHERE l.status = 1
      AND EXISTS (SELECT 1 FROM insured i WHERE i.tenant_id = l.tenant_id AND i.goods_id = l.goods_id)
      AND EXISTS (SELECT 1 FROM enrolled r WHERE r.tenant_id = l.tenant_id AND r.store_id = l.create_dept_id)
      AND NOT EXISTS (SELECT 1 FROM hidden h WHERE h.tenant_id = l.tenant_id AND h.goods_id = l.goods_id)
),
opening_ids AS (
    SELECT l.tenant_id, l.id FROM scoped l
    JOIN store_master s ON s.tenant_id = l.tenant_id AND s.id = l.create_dept_id
    WHERE l.source_entity = 'InitStqtyLst' AND s.is_dept AND s.is_retail
),
base AS (
    SELECT l.* FROM scoped l
    WHERE l.yb_complete_flag IS NOT TRUE AND l.retail_flag IS TRUE
      AND NOT EXISTS (SELECT 1 FROM opening_ids o WHERE o.tenant_id = l.tenant_id AND o.id = l.id)
),
codes AS (
    SELECT * FROM goods_mapping WHERE yb_goods_code IS NOT NULL AND yb_goods_code <> ''
),
stores AS (
    SELECT s.tenant_id, s.id, s.ybshopcode, s.retail_name
    FROM store_master s JOIN store_enrolment e ON e.tenant_id = s.tenant_id AND e.retail_id = s.id
    WHERE s.is_retail
)
"""

# A plain decimal number: optional sign, digits with optional fraction or a
# fraction alone, optional exponent.
TEXT_NUMBER_REGEX = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_LEDGER = "SELECT DISTINCT * FROM ledger_doc"
_REOPENED_LEDGER = (
    "SELECT DISTINCT * REPLACE (CASE WHEN source_entity = 'InitStqtyLst' THEN false"
    " ELSE yb_complete_flag END AS yb_complete_flag) FROM ledger_doc"
)


def scope_ctes(reopen: bool = False) -> str:
    """The shared CTEs; ``reopen`` marks opening rows not yet reported first."""
    return _SCOPE_CTES.replace("{ledger}", _REOPENED_LEDGER if reopen else _LEDGER)


SCOPE_CTES = scope_ctes()


def _valid_text(col: str) -> str:
    return f"({col} IS NULL OR {col} = '' OR regexp_full_match({col}, '{TEXT_NUMBER_REGEX}'))"


def _reject_field(h: str = "h") -> str:
    sb, db = _valid_text(f"{h}.yb_sb_money"), _valid_text(f"{h}.yb_db_money")
    return (
        f"CASE WHEN NOT {sb} AND NOT {db} THEN 'both' WHEN NOT {sb} THEN 'yb_sb_money'"
        f" WHEN NOT {db} THEN 'yb_db_money' END"
    )


def _ledger_item_feed(family: str, where: str, bill_type: int, extra: bool = False) -> str:
    """A feed that reports the ledger's item and keeps rows whose line is missing."""
    more = ", CAST(NULL AS VARCHAR) AS reject_field" if extra else ""
    return f"""
SELECT b.tenant_id, b.id AS ledger_id, CAST({bill_type} AS INTEGER) AS bill_type,
       h.busi_date, h.document_code, m.yb_goods_code AS goods_code,
       g.goods_code AS erp_goods_code, s.ybshopcode AS retail_code, sp.supply_name,
       CAST(coalesce(abs(d.goods_qty), 0) AS DECIMAL(18,4)) AS goods_qty,
       CAST(coalesce(abs(d.unit_price), 0) AS DECIMAL(18,4)) AS unit_price,
       CAST(coalesce(abs(d.amount_money), 0) AS DECIMAL(18,4)) AS money{more}
FROM base b
JOIN goods_master g ON g.tenant_id = b.tenant_id AND g.id = b.goods_id
LEFT JOIN supply_master sp ON sp.tenant_id = b.tenant_id AND sp.id = g.def_supply_id
LEFT JOIN doc_lines d ON d.tenant_id = b.tenant_id AND d.family = '{family}' AND d.id = b.source_id
LEFT JOIN doc_headers h ON h.tenant_id = b.tenant_id AND h.family = '{family}' AND h.id = d.doc_id
JOIN codes m ON m.tenant_id = b.tenant_id AND m.goods_id = b.goods_id
JOIN stores s ON s.tenant_id = b.tenant_id AND s.id = b.create_dept_id
WHERE {where}
"""


def _line_item_feed(family: str, where: str, bill_type: int, price: str, money: str,
                    supplier: str = "g.def_supply_id", extra: bool = False) -> str:
    """A feed that reports the source line's item; a missing line gives no row."""
    more = ""
    if extra:
        more = ", " + (_reject_field() if family == "rsa_resa" else "CAST(NULL AS VARCHAR)") + " AS reject_field"
    return f"""
SELECT b.tenant_id, b.id AS ledger_id, CAST({bill_type} AS INTEGER) AS bill_type,
       h.busi_date, h.document_code, m.yb_goods_code AS goods_code,
       g.goods_code AS erp_goods_code, s.ybshopcode AS retail_code, sp.supply_name,
       CAST(coalesce(abs(d.goods_qty), 0) AS DECIMAL(18,4)) AS goods_qty,
       CAST(coalesce(abs(d.{price}), 0) AS DECIMAL(18,4)) AS unit_price,
       CAST(coalesce(abs(d.{money}), 0) AS DECIMAL(18,4)) AS money{more}
FROM base b
JOIN doc_lines d ON d.tenant_id = b.tenant_id AND d.family = '{family}' AND d.id = b.source_id
LEFT JOIN doc_headers h ON h.tenant_id = b.tenant_id AND h.family = '{family}' AND h.id = d.doc_id
LEFT JOIN goods_master g ON g.tenant_id = b.tenant_id AND g.id = b.goods_id
LEFT JOIN supply_master sp ON sp.tenant_id = b.tenant_id AND sp.id = {supplier}
JOIN codes m ON m.tenant_id = b.tenant_id AND m.goods_id = d.goods_id
JOIN stores s ON s.tenant_id = b.tenant_id AND s.id = b.create_dept_id
WHERE {where}
"""


_OWN_DEFAULT_SUPPLIER = (
    "EXISTS (SELECT 1 FROM goods_master g2 JOIN supply_master s2"
    " ON s2.tenant_id = g2.tenant_id AND s2.id = g2.def_supply_id"
    " WHERE g2.tenant_id = b.tenant_id AND g2.id = b.goods_id AND s2.self_flag)"
)
_OWN_DOC_SUPPLIER = (
    "EXISTS (SELECT 1 FROM supply_master s2 WHERE s2.tenant_id = b.tenant_id"
    " AND s2.id = h.supply_id AND s2.self_flag)"
)

def feed_bodies(extra: bool = False) -> dict[str, str]:
    """Per-feed SELECTs; ``extra`` adds ``reject_field`` (malformed retail text money)."""
    own_default, own_doc = _OWN_DEFAULT_SUPPLIER, _OWN_DOC_SUPPLIER
    return {
        "transfer_in": _ledger_item_feed(
            "war_transfer", "b.come_from = 'StTransfer' AND b.inout_flag = 1", 3, extra),
        "transfer_back": _ledger_item_feed(
            "dis_gpcs_back", "b.come_from = 'StTransfer' AND b.inout_flag <> 1", 4, extra),
        "internal_purchase_return": _ledger_item_feed(
            "pur_purchase", f"b.come_from = 'SuBack' AND {own_default}", 4, extra),
        "purchase_return": _ledger_item_feed(
            "pur_purchase", f"b.come_from = 'SuBack' AND NOT {own_default}", 10, extra),
        "sale_return": _line_item_feed(
            "rsa_resa", "b.come_from = 'ResaDoc' AND h.resa_type = 2", 2,
            "unit_price", "real_money", extra=extra),
        "sale": _line_item_feed(
            "rsa_resa", "b.come_from = 'ResaDoc' AND h.resa_type = 1", 1,
            "unit_price", "real_money", extra=extra),
        "internal_purchase": _line_item_feed(
            "pur_purchase", f"b.come_from = 'SuPur' AND {own_doc}", 3,
            "unit_price", "amount_money", supplier="h.supply_id", extra=extra),
        "purchase": _line_item_feed(
            "pur_purchase", f"b.come_from = 'SuPur' AND NOT {own_doc}", 9,
            "unit_price", "amount_money", supplier="h.supply_id", extra=extra),
        "distribution_return": _ledger_item_feed(
            "dis_gpcs_back", "b.come_from = 'GpcsBack'", 4, extra),
        "stock_gain": _line_item_feed(
            "war_stof", "b.come_from = 'StOf'", 7, "unit_price", "amount_money", extra=extra),
        "stock_loss": _line_item_feed(
            "war_stls", "b.come_from = 'StLs'", 8, "sk_unit_price", "sk_amount_money", extra=extra),
    }


FEED_SQL_BODIES = feed_bodies()

EXPORT_TRANSFER_IN_SQL = SCOPE_CTES + FEED_SQL_BODIES["transfer_in"]
EXPORT_TRANSFER_BACK_SQL = SCOPE_CTES + FEED_SQL_BODIES["transfer_back"]
EXPORT_INTERNAL_PURCHASE_RETURN_SQL = SCOPE_CTES + FEED_SQL_BODIES["internal_purchase_return"]
EXPORT_PURCHASE_RETURN_SQL = SCOPE_CTES + FEED_SQL_BODIES["purchase_return"]
EXPORT_SALE_RETURN_SQL = SCOPE_CTES + FEED_SQL_BODIES["sale_return"]
EXPORT_SALE_SQL = SCOPE_CTES + FEED_SQL_BODIES["sale"]
EXPORT_INTERNAL_PURCHASE_SQL = SCOPE_CTES + FEED_SQL_BODIES["internal_purchase"]
EXPORT_PURCHASE_SQL = SCOPE_CTES + FEED_SQL_BODIES["purchase"]
EXPORT_DISTRIBUTION_RETURN_SQL = SCOPE_CTES + FEED_SQL_BODIES["distribution_return"]
EXPORT_STOCK_GAIN_SQL = SCOPE_CTES + FEED_SQL_BODIES["stock_gain"]
EXPORT_STOCK_LOSS_SQL = SCOPE_CTES + FEED_SQL_BODIES["stock_loss"]

FEED_RANKS = {name: i for i, name in enumerate(FEED_SQL_BODIES)}


def movements_union(extra: bool = False) -> str:
    """Every feed in one result, with the feed's full name and export rank."""
    return "\nUNION ALL\n".join(
        f"SELECT *, 'export_{name}' AS feed, {FEED_RANKS[name]} AS feed_rank FROM ({body}) f_{name}"
        for name, body in feed_bodies(extra).items()
    )


def movements_cte(reopen: bool = False, extra: bool = False) -> str:
    """Scope CTEs plus ``movements``, the union of every feed."""
    return scope_ctes(reopen) + f", movements AS ({movements_union(extra)})\n"


_FEED_COLS = (
    "tenant_id, ledger_id, bill_type, busi_date, document_code, goods_code, erp_goods_code,"
    " retail_code, supply_name, goods_qty, unit_price, money"
)

# Every feed in one result, with the feed's name.
EXPORT_MOVEMENTS_SQL = movements_cte() + f"SELECT {_FEED_COLS}, feed FROM movements"

# Movement record ids: per tenant by feed, business date (NULLs last), ledger id, code.
ASSIGN_RECORD_IDS_SQL = movements_cte() + """
SELECT tenant_id,
       row_number() OVER (PARTITION BY tenant_id
                          ORDER BY feed_rank, busi_date ASC NULLS LAST, ledger_id, goods_code) AS record_id,
       ledger_id, feed, busi_date, goods_code
FROM movements
"""

# Each tenant's 100 oldest ledger ids with all their records.
NEXT_EXPORT_BATCH_SQL = movements_cte() + f"""
, ranked AS (
    SELECT tenant_id, ledger_id,
           row_number() OVER (PARTITION BY tenant_id ORDER BY busi_date ASC NULLS LAST, ledger_id) AS k
    FROM (SELECT DISTINCT tenant_id, ledger_id, busi_date FROM movements) x
)
SELECT {_FEED_COLS}, feed FROM movements m
WHERE EXISTS (SELECT 1 FROM ranked r WHERE r.tenant_id = m.tenant_id AND r.ledger_id = m.ledger_id
              AND r.k <= 100)
"""

# Batch of every record a first run writes when sent 100 ledger rows per tenant at a time.
DRAIN_EXPORT_BATCHES_SQL = movements_cte(reopen=True, extra=True) + """
, sent AS (
    SELECT * FROM movements m WHERE NOT EXISTS (
        SELECT 1 FROM movements r WHERE r.tenant_id = m.tenant_id AND r.ledger_id = m.ledger_id
          AND r.reject_field IS NOT NULL)
),
ranked AS (
    SELECT tenant_id, ledger_id,
           row_number() OVER (PARTITION BY tenant_id ORDER BY busi_date ASC NULLS LAST, ledger_id) AS k
    FROM (SELECT DISTINCT tenant_id, ledger_id, busi_date FROM sent) x
)
SELECT s.tenant_id, s.ledger_id, CAST(ceil(r.k / 100.0) AS INTEGER) AS batch_no, s.feed, s.bill_type,
       s.goods_code
FROM sent s JOIN ranked r ON r.tenant_id = s.tenant_id AND r.ledger_id = s.ledger_id
"""

# Ledger rows the export refuses for malformed retail text money.
EXPORT_REJECTS_SQL = movements_cte(extra=True) + """
SELECT DISTINCT tenant_id, ledger_id, feed, reject_field AS field, 'malformed_text_money' AS reason
FROM movements WHERE reject_field IS NOT NULL
"""

# Ledger ids reported more than once.
FANOUT_REPORT_SQL = movements_cte() + """
SELECT tenant_id, ledger_id, min(feed) AS feed, count(*) AS records, count(DISTINCT goods_code) AS codes
FROM movements GROUP BY tenant_id, ledger_id HAVING count(*) > 1
"""

# Source family of a ledger row, by its come_from and transfer direction.
_FAMILY = """CASE WHEN come_from = 'ResaDoc' THEN 'rsa_resa'
     WHEN come_from IN ('SuPur', 'SuBack') THEN 'pur_purchase'
     WHEN come_from = 'StTransfer' AND inout_flag = 1 THEN 'war_transfer'
     WHEN come_from = 'StTransfer' AND inout_flag <> 1 THEN 'dis_gpcs_back'
     WHEN come_from = 'GpcsBack' THEN 'dis_gpcs_back'
     WHEN come_from = 'StOf' THEN 'war_stof'
     WHEN come_from = 'StLs' THEN 'war_stls' END"""

_LINKED = f"""
WITH led AS (SELECT DISTINCT tenant_id, id, come_from, source_id, inout_flag, goods_id,
                    {_FAMILY} AS family FROM ledger_doc),
linked AS (
    SELECT l.*, d.id AS line_id, d.doc_id, d.goods_id AS line_goods_id, d.goods_qty AS line_qty,
           CASE WHEN l.family = 'war_stls' THEN d.sk_unit_price ELSE d.unit_price END AS price,
           CASE WHEN l.family = 'rsa_resa' THEN d.real_money
                WHEN l.family = 'war_stls' THEN d.sk_amount_money ELSE d.amount_money END AS money,
           h.id AS header_id, h.busi_date, h.document_code, h.resa_type, h.supply_id
    FROM led l
    LEFT JOIN doc_lines d ON d.tenant_id = l.tenant_id AND d.family = l.family AND d.id = l.source_id
    LEFT JOIN doc_headers h ON h.tenant_id = l.tenant_id AND h.family = l.family AND h.id = d.doc_id
    WHERE l.family IS NOT NULL
)
"""

# Each movement ledger row with its source line and header.
ATTACH_SOURCE_DOCUMENTS_SQL = _LINKED + """
SELECT tenant_id, id AS ledger_id, family, line_id, doc_id, busi_date, document_code,
       line_goods_id, line_qty, price, money
FROM linked
"""

# Ledger movements whose line or header is missing.
ORPHAN_LEDGER_LINKS_SQL = _LINKED + """
SELECT tenant_id, id AS ledger_id, come_from, source_id,
       CASE WHEN line_id IS NULL THEN 'no_line' ELSE 'no_header' END AS problem
FROM linked WHERE line_id IS NULL OR header_id IS NULL
"""

# Feed and bill type of every ledger row that matches a rule.
CLASSIFY_MOVEMENTS_SQL = _LINKED + """
, judged AS (
    SELECT k.tenant_id, k.id AS ledger_id,
      CASE WHEN k.come_from = 'StTransfer' AND k.inout_flag = 1 THEN 'transfer_in'
           WHEN k.come_from = 'StTransfer' AND k.inout_flag <> 1 THEN 'transfer_back'
           WHEN k.come_from = 'SuBack' AND ds.self_flag IS TRUE THEN 'internal_purchase_return'
           WHEN k.come_from = 'SuBack' THEN 'purchase_return'
           WHEN k.come_from = 'ResaDoc' AND k.resa_type = 1 THEN 'sale'
           WHEN k.come_from = 'ResaDoc' AND k.resa_type = 2 THEN 'sale_return'
           WHEN k.come_from = 'SuPur' AND hs.self_flag IS TRUE THEN 'internal_purchase'
           WHEN k.come_from = 'SuPur' THEN 'purchase'
           WHEN k.come_from = 'GpcsBack' THEN 'distribution_return'
           WHEN k.come_from = 'StOf' THEN 'stock_gain'
           WHEN k.come_from = 'StLs' THEN 'stock_loss' END AS feed
    FROM linked k
    LEFT JOIN goods_master g ON g.tenant_id = k.tenant_id AND g.id = k.goods_id
    LEFT JOIN supply_master ds ON ds.tenant_id = k.tenant_id AND ds.id = g.def_supply_id
    LEFT JOIN supply_master hs ON hs.tenant_id = k.tenant_id AND hs.id = k.supply_id
)
SELECT tenant_id, ledger_id, feed,
       CAST(CASE feed WHEN 'transfer_in' THEN 3 WHEN 'transfer_back' THEN 4
            WHEN 'internal_purchase_return' THEN 4 WHEN 'purchase_return' THEN 10
            WHEN 'sale' THEN 1 WHEN 'sale_return' THEN 2 WHEN 'internal_purchase' THEN 3
            WHEN 'purchase' THEN 9 WHEN 'distribution_return' THEN 4 WHEN 'stock_gain' THEN 7
            WHEN 'stock_loss' THEN 8 END AS INTEGER) AS bill_type
FROM judged WHERE feed IS NOT NULL
"""
