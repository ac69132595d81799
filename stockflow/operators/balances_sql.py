"""Plain SQL statements of stock balances, lots and margins, for testing the Spark operators."""

from stockflow.operators.movements_sql import ATTACH_SOURCE_DOCUMENTS_SQL, CLASSIFY_MOVEMENTS_SQL

# Stock per store, item and month: opening, in, out, and what is left after it.
STOCK_ROLL_FORWARD_SQL = f"""
WITH classified AS ({CLASSIFY_MOVEMENTS_SQL}),
own AS (
    SELECT l.tenant_id, l.create_dept_id AS store_id, l.goods_id,
           CAST(date_trunc('month', l.busi_date) AS DATE) AS month,
           CASE WHEN l.source_entity = 'InitStqtyLst' THEN 0 ELSE c.bill_type END AS bill, d.goods_qty
    FROM (SELECT DISTINCT * FROM ledger_doc WHERE status = 1) l
    LEFT JOIN classified c ON c.tenant_id = l.tenant_id AND c.ledger_id = l.id
    LEFT JOIN ledger_dtl d ON d.tenant_id = l.tenant_id AND d.doc_id = l.id
    WHERE EXISTS (SELECT 1 FROM store_master s WHERE s.is_retail AND s.tenant_id = l.tenant_id AND s.id = l.create_dept_id)
),
months AS (
    SELECT tenant_id, store_id, goods_id, month,
           coalesce(sum(goods_qty) FILTER (WHERE bill = 0), 0) AS opening_qty,
           coalesce(sum(abs(goods_qty)) FILTER (WHERE bill IN (2, 3, 7, 9)), 0) AS qty_in,
           coalesce(sum(abs(goods_qty)) FILTER (WHERE bill IN (1, 4, 8, 10)), 0) AS qty_out
    FROM own WHERE bill IS NOT NULL GROUP BY ALL
)
SELECT *, sum(opening_qty + qty_in - qty_out) OVER (
    PARTITION BY tenant_id, store_id, goods_id ORDER BY month NULLS LAST ROWS UNBOUNDED PRECEDING) AS closing_qty
FROM months
"""

# Quantity, revenue and first-in-first-out cost of sales per store, item and month: every
# receipt is joined to every issue that it shares units with.
FIFO_SALES_MARGIN_SQL = f"""
WITH classified AS ({CLASSIFY_MOVEMENTS_SQL}),
documents AS ({ATTACH_SOURCE_DOCUMENTS_SQL}),
amounts AS (
    SELECT tenant_id, doc_id, sum(goods_qty) AS signed, sum(abs(goods_qty)) AS moved FROM ledger_dtl GROUP BY ALL
),
own AS (
    SELECT l.tenant_id, l.create_dept_id AS store_id, l.goods_id, l.id, l.busi_date, abs(d.price) AS price, abs(d.money) AS money,
           CASE WHEN l.source_entity = 'InitStqtyLst' THEN 0 ELSE c.bill_type END AS bill,
           CASE WHEN l.source_entity = 'InitStqtyLst' THEN coalesce(a.signed, 0)
                WHEN c.bill_type IN (1, 4, 8, 10) THEN -coalesce(a.moved, 0) ELSE coalesce(a.moved, 0) END AS change
    FROM (SELECT DISTINCT * FROM ledger_doc WHERE status = 1) l
    LEFT JOIN classified c ON c.tenant_id = l.tenant_id AND c.ledger_id = l.id
    LEFT JOIN documents d ON d.tenant_id = l.tenant_id AND d.ledger_id = l.id
    LEFT JOIN amounts a ON a.tenant_id = l.tenant_id AND a.doc_id = l.id
    WHERE EXISTS (SELECT 1 FROM store_master s WHERE s.is_retail AND s.tenant_id = l.tenant_id AND s.id = l.create_dept_id)
),
placed AS (
    SELECT *, change < 0 OR bill IN (1, 4, 8, 10) AS issued, abs(change) AS qty,
           sum(abs(change)) OVER (PARTITION BY tenant_id, store_id, goods_id, change < 0 OR bill IN (1, 4, 8, 10)
                                  ORDER BY busi_date NULLS LAST, id ROWS UNBOUNDED PRECEDING) AS upto
    FROM own WHERE bill IS NOT NULL
),
costs AS (
    SELECT o.tenant_id, o.id, sum(CAST(least(i.upto, o.upto) - greatest(i.upto - i.qty, o.upto - o.qty) AS DECIMAL(19, 4))) AS units,
           sum(CAST(least(i.upto, o.upto) - greatest(i.upto - i.qty, o.upto - o.qty) AS DECIMAL(19, 4)) * i.price) AS cost
    FROM placed o JOIN placed i ON i.tenant_id = o.tenant_id AND i.store_id = o.store_id AND i.goods_id IS NOT DISTINCT FROM o.goods_id
        AND i.upto > o.upto - o.qty AND i.upto - i.qty < o.upto
    WHERE o.bill = 1 AND NOT i.issued AND i.bill IN (3, 7, 9) AND i.price IS NOT NULL GROUP BY ALL
)
SELECT p.tenant_id, p.store_id, p.goods_id, CAST(date_trunc('month', p.busi_date) AS DATE) AS month,
       sum(p.qty) AS sold_qty, coalesce(sum(p.money), 0) AS revenue, coalesce(sum(c.cost), 0) AS cost,
       sum(p.qty) - coalesce(sum(c.units), 0) AS uncosted_qty
FROM placed p LEFT JOIN costs c ON c.tenant_id = p.tenant_id AND c.id = p.id
WHERE p.bill = 1 GROUP BY ALL
"""

# What came in, went out and was sold of each item's lots, by printed number and place.
TRACE_LOTS_SQL = f"""
WITH classified AS ({CLASSIFY_MOVEMENTS_SQL}),
documents AS ({ATTACH_SOURCE_DOCUMENTS_SQL}),
moved AS (
    SELECT l.tenant_id, d.line_goods_id AS goods_id, t.lot_no, l.create_dept_id AS dept_id, c.bill_type AS bill,
           coalesce(abs(d.line_qty), 0) AS qty, CAST(d.busi_date AS DATE) AS day,
           CASE WHEN year(t.invalid_date) BETWEEN 1000 AND 2099 THEN t.invalid_date
                WHEN t.id IS NOT NULL THEN DATE '2099-01-01' END AS expiry
    FROM (SELECT DISTINCT * FROM ledger_doc WHERE status = 1 AND source_entity IS DISTINCT FROM 'InitStqtyLst') l
    JOIN classified c ON c.tenant_id = l.tenant_id AND c.ledger_id = l.id
    JOIN documents d ON d.tenant_id = l.tenant_id AND d.ledger_id = l.id
    JOIN doc_lines s ON s.tenant_id = d.tenant_id AND s.family = d.family AND s.id = d.line_id
    LEFT JOIN lot_master t ON t.tenant_id = s.tenant_id AND t.id = s.lot_id
)
SELECT tenant_id, goods_id, lot_no, dept_id,
       coalesce(sum(qty) FILTER (WHERE bill IN (2, 3, 7, 9)), 0) AS qty_in,
       coalesce(sum(qty) FILTER (WHERE bill IN (1, 4, 8, 10)), 0) AS qty_out,
       coalesce(sum(qty) FILTER (WHERE bill = 1), 0) AS sold,
       coalesce(sum(qty) FILTER (WHERE bill = 2), 0) AS returned,
       coalesce(sum(qty) FILTER (WHERE bill = 1 AND day > expiry), 0) AS sold_expired,
       max(day) FILTER (WHERE bill = 1) AS last_sold
FROM moved GROUP BY ALL
"""
