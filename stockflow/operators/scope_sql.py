"""Plain SQL statements of the scope reports, for testing the Spark operators
on DuckDB or Spark SQL over tables registered under their own names."""

from stockflow.operators.movements_sql import SCOPE_CTES, scope_ctes

# Per tenant: first settings entry, export flag and software label.
GATE_TENANTS_SQL = SCOPE_CTES + """
SELECT tenant_id, third_party, software_name, exported FROM gate
"""

# Items with a non-blank insurer code under the scheme.
INSURED_GOODS_SQL = SCOPE_CTES + "SELECT tenant_id, goods_id FROM insured"

# Enrolled stores holding an insurer store code.
ENROLLED_STORES_SQL = SCOPE_CTES + """
SELECT r.tenant_id, r.store_id, s.ybshopcode
FROM enrolled r JOIN store_master s ON s.tenant_id = r.tenant_id AND s.id = r.store_id AND s.is_retail
"""

# Distinct ledger rows whose item is not on their tenant's blocklist.
VISIBLE_GOODS_SQL = SCOPE_CTES + """
SELECT DISTINCT l.tenant_id, l.id AS ledger_id, l.goods_id FROM ledger_doc l
WHERE NOT EXISTS (SELECT 1 FROM hidden h WHERE h.tenant_id = l.tenant_id AND h.goods_id = l.goods_id)
"""

# Distinct pending retail ledger rows.
PENDING_LEDGER_SQL = """
SELECT DISTINCT tenant_id, id AS ledger_id, come_from, source_id, goods_id, create_dept_id
FROM ledger_doc
WHERE status = 1 AND yb_complete_flag IS NOT TRUE AND retail_flag IS TRUE
"""

# Ledger flags once opening stock is reopened.
REOPEN_OPENING_STOCK_SQL = scope_ctes(reopen=True) + """
SELECT tenant_id, id AS ledger_id, source_entity, yb_complete_flag FROM led
"""

# The manifest with each tenant's source server.
LOAD_TENANT_SOURCES_SQL = """
SELECT tenant_id, schema_name, db_name, login_url,
       CASE WHEN db_name = 'db1' THEN 'db1' WHEN db_name = 'db2' THEN 'db2' ELSE 'other' END AS route
FROM tenants
"""
