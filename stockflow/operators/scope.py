"""Which tenants, items, stores and ledger rows are in scope of a report.

All operators take whole multi-tenant DataFrames and match ``tenant_id`` in
every join, because ids repeat across tenants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.config import DEFAULT_SCHEME
from stockflow.functions.text import not_blank

LEDGER_KEY = ["tenant_id", "id"]


def gate_tenants(tenants: DataFrame, default_vendor: str = "") -> DataFrame:
    """Per tenant: its settings entry, whether it is exported, its software label.

    The first company entry by ``(third_party, software_name)`` ascending with
    NULLs last decides. ``third_party`` defaults to 0; a NULL or '' name (or no
    entry) takes ``default_vendor``. Third-party tenants (``third_party = 1``)
    are not exported. Returns ``tenant_id, third_party int, software_name,
    exported``.
    """
    keyed = F.transform(
        F.coalesce(F.col("company"), F.array()),
        lambda e: F.struct(
            e["third_party"].isNull().alias("tp_null"),
            e["third_party"].alias("third_party"),
            e["software_name"].isNull().alias("name_null"),
            e["software_name"].alias("software_name"),
        ),
    )
    first = F.array_min(F.filter(keyed, lambda e: e.isNotNull()))
    name = first["software_name"]
    third = F.coalesce(first["third_party"], F.lit(0)).cast("int")
    return tenants.select(
        "tenant_id",
        third.alias("third_party"),
        F.when(name.isNull() | (name == F.lit("")), F.lit(default_vendor))
        .otherwise(name)
        .alias("software_name"),
        (third != F.lit(1)).alias("exported"),
    )


def exported_tenants(tenants: DataFrame, default_vendor: str = "") -> DataFrame:
    """First-party tenants with their label and login URL."""
    gate = gate_tenants(tenants, default_vendor).filter("exported")
    return gate.join(tenants.select("tenant_id", "login_url"), "tenant_id").select(
        "tenant_id", "software_name", F.col("login_url").alias("customerurl")
    )


def labelled_tenants(tenants: DataFrame, chosen: DataFrame, default_vendor: str = "") -> DataFrame:
    """The chosen tenants (any gate result) with their label and login URL."""
    gate = gate_tenants(tenants, default_vendor).join(chosen.select("tenant_id"), "tenant_id", "left_semi")
    return gate.join(tenants.select("tenant_id", "login_url"), "tenant_id").select(
        "tenant_id", "software_name", F.col("login_url").alias("customerurl")
    )


def third_party_tenants(tenants: DataFrame) -> DataFrame:
    """Tenants whose data come from third-party software (the rebuild candidates)."""
    return gate_tenants(tenants).filter(F.col("third_party") == 1).select("tenant_id")


def insured_goods(mapping: DataFrame, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Distinct ``(tenant_id, goods_id)`` with a non-blank insurer code under ``scheme``.

    ``scheme`` is a case-sensitive SQL LIKE pattern ('_' is a wildcard).
    """
    return (
        mapping.filter(
            F.col("goods_id").isNotNull()
            & F.col("yb_type_code").like(scheme)
            & not_blank("yb_goods_code")
        )
        .select("tenant_id", "goods_id")
        .distinct()
    )


def item_codes(mapping: DataFrame, blank_codes: bool = False) -> DataFrame:
    """Insurer codes of each item, any scheme, with how many mapping rows carry them.

    Returns ``tenant_id, goods_id, goods_code, n_map``. Repeated mapping rows
    are counted, because each one multiplies the reported rows. Blank codes
    (NULL or '') are left out unless ``blank_codes``.
    """
    rows = mapping.filter(F.col("goods_id").isNotNull())
    if not blank_codes:
        rows = rows.filter(not_blank("yb_goods_code"))
    return rows.groupBy("tenant_id", "goods_id", F.col("yb_goods_code").alias("goods_code")).agg(
        F.count(F.lit(1)).alias("n_map")
    )


def coded_stores(stores: DataFrame) -> DataFrame:
    """Store rows (``is_retail``) holding a non-blank insurer store code."""
    return stores.filter(F.col("is_retail") & not_blank("ybshopcode"))


def enrolled_stores(
    enrolment: DataFrame, stores: DataFrame, scheme: str = DEFAULT_SCHEME
) -> DataFrame:
    """Distinct ``(tenant_id, store_id, ybshopcode)`` enrolled under ``scheme`` with a code."""
    enrolled = (
        enrolment.filter(F.col("yb_type_code").like(scheme) & F.col("retail_id").isNotNull())
        .select("tenant_id", F.col("retail_id").alias("store_id"))
        .distinct()
    )
    return enrolled.join(
        coded_stores(stores).select("tenant_id", F.col("id").alias("store_id"), "ybshopcode"),
        ["tenant_id", "store_id"],
    )


def enrolment_counts(enrolment: DataFrame) -> DataFrame:
    """Number of enrolment rows per store, any scheme, repeats counted."""
    return (
        enrolment.filter(F.col("retail_id").isNotNull())
        .groupBy("tenant_id", F.col("retail_id").alias("store_id"))
        .agg(F.count(F.lit(1)).alias("n_enrol"))
    )


def store_scope(enrolment: DataFrame, stores: DataFrame, scheme: str = DEFAULT_SCHEME) -> DataFrame:
    """Enrolled coded stores with the attributes a report needs.

    Returns ``tenant_id, store_id, ybshopcode, retail_name, is_dept, n_enrol``;
    ``n_enrol`` counts the store's enrolment rows of any scheme (each one
    repeats the store's records).
    """
    attrs = stores.filter("is_retail").select(
        "tenant_id", F.col("id").alias("store_id"), "retail_name", "is_dept"
    )
    return (
        enrolled_stores(enrolment, stores, scheme)
        .join(attrs, ["tenant_id", "store_id"])
        .join(enrolment_counts(enrolment), ["tenant_id", "store_id"])
    )


def hidden_goods(tenants: DataFrame) -> DataFrame:
    """Distinct blocklisted ``(tenant_id, goods_id)``; NULL list entries hide nothing."""
    return (
        tenants.select("tenant_id", F.explode("hidden_goods").alias("goods_id"))
        .filter(F.col("goods_id").isNotNull())
        .distinct()
    )


def distinct_ledger(ledger: DataFrame) -> DataFrame:
    """One row per ledger key; a row landed twice is identical, so either copy serves."""
    return ledger.dropDuplicates(LEDGER_KEY)


def visible_goods(ledger: DataFrame, tenants: DataFrame) -> DataFrame:
    """Distinct ledger rows whose item is not on their own tenant's blocklist."""
    rows = distinct_ledger(ledger.select("tenant_id", "id", "goods_id"))
    return rows.join(hidden_goods(tenants), ["tenant_id", "goods_id"], "left_anti").select(
        "tenant_id", F.col("id").alias("ledger_id"), "goods_id"
    )


def pending_predicate(retail_only: bool = True):
    """Active rows not yet reported (``yb_complete_flag`` NULL or false)."""
    cond = (F.col("status") == 1) & ~F.col("yb_complete_flag").eqNullSafe(True)
    if retail_only:
        cond = cond & F.col("retail_flag").eqNullSafe(True)
    return cond


def pending_ledger(
    ledger: DataFrame, acks: DataFrame | None = None, retail_only: bool = True
) -> DataFrame:
    """Distinct ledger rows still waiting to be reported.

    ``acks`` holds ``(tenant_id, ledger_id)`` acknowledged by earlier
    committed runs; those rows are not pending.
    """
    rows = distinct_ledger(ledger.filter(pending_predicate(retail_only)))
    if acks is not None:
        rows = rows.join(
            acks.select("tenant_id", F.col("ledger_id").alias("id")), LEDGER_KEY, "left_anti"
        )
    return rows.select(
        "tenant_id",
        F.col("id").alias("ledger_id"),
        "come_from",
        "source_id",
        "goods_id",
        "create_dept_id",
    )
