"""stockflow: multi-tenant stock-movement reporting on Spark.

The library turns the ledgers and business documents of many pharmacies into
insurance-reporting records (an incremental export) and can regenerate a
missing stock ledger from historical documents (a rebuild). Every operator is
a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, with
``tenant_id`` carried on every row and in every join key.
"""

__all__ = ["config", "schemas"]
