"""Ledger rebuild for tenants whose data came from third-party software.

The ledger is regenerated from stock history (opening balances) and the
business documents. Each feed returns ``(tenant_id, source_id, dept_id,
goods_id, goods_qty, busi_date, bill_type)``. Chain feeds keep insured,
visible items at coded stores and repeat a line once per non-blank insurer
code of its item; single-store feeds credit every line to the tenant's one
store. ``build_ledger`` turns feed rows into ledger headers and lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.config import (
    OPENING_ENTITY,
    OPENING_MEMO,
    REBUILD_COME_FROM,
    REBUILD_SCHEME_CODE,
    RunConfig,
)
from stockflow.operators import scope
from stockflow.operators.ordering import number_by_ranges
from stockflow.schemas import DEC, REBUILD_FEED_COLUMNS, SUM_DEC
from stockflow.sources.tables import Sources

MODES = ("auto", "single", "chain")


def resolve_single_store(tenants: DataFrame, stores: DataFrame, mode: str = "auto") -> DataFrame:
    """Per third-party tenant: how its rebuild credits stores.

    ``result`` is 'skip' without a coded store; otherwise 'auto' gives
    'single' for exactly one coded store and 'chain' for more, and 'single'
    or 'chain' force that result. ``store_id`` is the largest coded store id
    in single mode.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    coded = (
        scope.coded_stores(stores)
        .groupBy("tenant_id")
        .agg(F.count(F.lit(1)).alias("coded_stores"), F.max("id").alias("max_store"))
    )
    n = F.coalesce(F.col("coded_stores"), F.lit(0)).cast("bigint")
    if mode == "auto":
        chosen = F.when(n == 1, F.lit("single")).otherwise(F.lit("chain"))
    else:
        chosen = F.lit(mode)
    result = F.when(n == 0, F.lit("skip")).otherwise(chosen)
    return (
        scope.third_party_tenants(tenants)
        .join(coded, "tenant_id", "left")
        .select(
            "tenant_id",
            n.alias("coded_stores"),
            result.alias("result"),
            F.when(result == "single", F.col("max_store")).alias("store_id"),
        )
    )


def derive_enrolment(tenants: DataFrame, stores: DataFrame) -> DataFrame:
    """One enrolment under the rebuild scheme per coded store of each third-party tenant.

    Ids number a tenant's coded stores by store id.
    """
    coded = scope.coded_stores(stores).join(scope.third_party_tenants(tenants), "tenant_id", "left_semi")
    return coded.select(
        "tenant_id",
        F.row_number().over(Window.partitionBy("tenant_id").orderBy("id")).cast("bigint").alias("id"),
        F.col("id").alias("retail_id"),
        F.lit(0).alias("_version"),
        F.lit(REBUILD_SCHEME_CODE).alias("yb_type_code"),
    )


def _tenants(resolved: DataFrame, *results: str) -> DataFrame:
    return resolved.filter(F.col("result").isin(*results)).select("tenant_id", "store_id")


# Document families the rebuild reads.
REBUILD_FAMILIES = ("dis_gpcs_delivery", "pur_purchase", "rsa_resa", "dis_gpcs_back", "war_stof", "war_stls")
# Bill types whose lines a single-store tenant credits to its one store,
# unscoped; every other feed row is scoped like the export.
SINGLE_STORE_BILLS = (7, 8, 9, 10)
# Bill types whose scoped rows need the line's item in the item master.
KNOWN_ITEM_BILLS = (3, 4, 10)
# Bill types whose store is the header's retail_id (others: create_dept_id).
RETAIL_STORE_BILLS = (1, 2, 3)


def rebuild_opening(src: Sources, resolved: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Opening balances from stock history marked as opening, as bill-type 0 rows.

    The quantity is multiplied by the item's number of mapping rows (any
    scheme, blank codes included); a NULL quantity stays NULL.
    """
    hist = src.stock_history.filter(
        (F.col("memo") == F.lit(OPENING_MEMO)) & ~F.col("yb_complete_flag").eqNullSafe(True)
    )
    hist = hist.join(_tenants(resolved, "single", "chain").select("tenant_id"), "tenant_id", "left_semi")
    hist = hist.join(scope.insured_goods(src.goods_mapping, cfg.scheme), ["tenant_id", "goods_id"], "left_semi")
    hist = hist.join(scope.hidden_goods(src.tenants), ["tenant_id", "goods_id"], "left_anti")
    dept_stores = scope.coded_stores(src.store_master).filter(F.col("is_dept").eqNullSafe(True)).select(
        "tenant_id", F.col("id").alias("dept_id")
    )
    hist = hist.join(dept_stores, ["tenant_id", "dept_id"], "left_semi")
    mapped = (
        src.goods_mapping.filter(F.col("goods_id").isNotNull())
        .groupBy("tenant_id", "goods_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return hist.join(mapped, ["tenant_id", "goods_id"]).select(
        "tenant_id",
        F.col("id").alias("source_id"),
        "dept_id",
        "goods_id",
        (F.col("goods_qty") * F.col("_n")).cast(SUM_DEC).alias("goods_qty"),
        "busi_date",
        F.lit(0).alias("bill_type"),
    )


def document_feed_rows(
    src: Sources,
    resolved: DataFrame,
    cfg: RunConfig = RunConfig(),
    families: tuple[str, ...] = REBUILD_FAMILIES,
) -> DataFrame:
    """Every document-based rebuild feed of every rebuilt tenant, in one pass.

    Document lines are joined to their headers once; expressions then give
    each line its bill type, store and supplier test, and the scope checks
    (insured item, not blocklisted, coded store, one row per insurer code)
    run once for all feeds as joins against small per-tenant sets. Each line
    falls in at most one feed, decided by its family, its header's type and
    whether its tenant is rebuilt as a single store or a chain:

    * deliveries (3), sale returns (2), sales (1) and returns to head office
      (4) are scoped for both kinds of tenant;
    * purchase returns (10), purchases (9), stock gains (7) and losses (8)
      are scoped for chains and credited unscoped to the one store of a
      single-store tenant; there stock lines need no header.

    Purchase returns test the item's default supplier and are credited to the
    header's ``dept_id``; chain purchases test the document's supplier,
    single-store purchases the item's default supplier. ``families`` limits
    the scans. Returns the feed columns plus ``single_store`` (bool).
    """
    fam = F.col("family")
    lines = src.doc_lines.filter(fam.isin(*families)).select(
        "tenant_id",
        "family",
        F.col("id").alias("source_id"),
        "doc_id",
        "goods_id",
        "goods_qty",
    )
    headers = src.doc_headers.filter(fam.isin(*families)).select(
        "tenant_id",
        "family",
        F.col("id").alias("doc_id"),
        "busi_date",
        "create_dept_id",
        "retail_id",
        "dept_id",
        "supply_id",
        "pur_type",
        "resa_type",
        F.lit(True).alias("_header"),
    )
    modes = resolved.filter(F.col("result").isin("single", "chain")).select("tenant_id", "result", "store_id")
    rows = lines.join(modes, "tenant_id").join(headers, ["tenant_id", "family", "doc_id"], "left")

    single = F.col("result") == "single"
    pur, resa = F.col("pur_type"), F.col("resa_type")
    bill = (
        F.when(fam == "dis_gpcs_delivery", F.lit(3))
        .when((fam == "pur_purchase") & (pur == 2), F.lit(10))
        .when((fam == "pur_purchase") & (pur == 1), F.lit(9))
        .when((fam == "rsa_resa") & (resa == 2), F.lit(2))
        .when((fam == "rsa_resa") & (resa == 1), F.lit(1))
        .when(fam == "dis_gpcs_back", F.lit(4))
        .when(fam == "war_stof", F.lit(7))
        .when(fam == "war_stls", F.lit(8))
    )
    rows = rows.withColumn("bill_type", bill).withColumn(
        "single_store", single & F.col("bill_type").isin(*SINGLE_STORE_BILLS)
    )
    # A line without its header only counts in a single-store stock feed.
    rows = rows.filter(
        F.col("bill_type").isNotNull()
        & (F.col("_header").isNotNull() | (F.col("single_store") & F.col("bill_type").isin(7, 8)))
    )

    goods = src.goods_master.select(
        "tenant_id", F.col("id").alias("goods_id"), "def_supply_id", F.lit(True).alias("_known")
    )
    rows = rows.join(goods, ["tenant_id", "goods_id"], "left")
    b = F.col("bill_type")
    supplier = F.when(b == 10, F.col("def_supply_id")).when(
        b == 9, F.when(F.col("single_store"), F.col("def_supply_id")).otherwise(F.col("supply_id"))
    )
    own = src.supply_master.filter(F.col("self_flag").eqNullSafe(True)).select(
        "tenant_id", F.col("id").alias("_supplier")
    )
    rows = rows.withColumn("_supplier", supplier).join(own, ["tenant_id", "_supplier"], "left_anti")

    scoped = ~F.col("single_store")
    store = F.when(b.isin(*RETAIL_STORE_BILLS), F.col("retail_id")).otherwise(F.col("create_dept_id"))
    insured = scope.insured_goods(src.goods_mapping, cfg.scheme).withColumn("_insured", F.lit(True))
    hidden = scope.hidden_goods(src.tenants).withColumn("_hidden", F.lit(True))
    coded = (
        scope.coded_stores(src.store_master)
        .select("tenant_id", F.col("id").alias("_store"), F.lit(True).alias("_coded"))
        .distinct()
    )
    copies = (
        scope.item_codes(src.goods_mapping)
        .groupBy("tenant_id", "goods_id")
        .agg(F.sum("n_map").cast("int").alias("_copies"))
    )
    rows = (
        rows.withColumn("_store", store)
        .join(insured, ["tenant_id", "goods_id"], "left")
        .join(hidden, ["tenant_id", "goods_id"], "left")
        .join(coded, ["tenant_id", "_store"], "left")
        .join(copies, ["tenant_id", "goods_id"], "left")
    )
    n_copies = F.when(b.isin(*KNOWN_ITEM_BILLS), F.when(F.col("_known"), F.col("_copies"))).otherwise(
        F.col("_copies")
    )
    in_scope = (
        F.col("_insured").eqNullSafe(True)
        & F.col("_hidden").isNull()
        & F.col("_coded").eqNullSafe(True)
        & n_copies.isNotNull()
    )
    rows = rows.filter(~scoped | in_scope).withColumn(
        "_n", F.when(scoped, n_copies).otherwise(F.lit(1))
    )
    dept = (
        F.when(F.col("single_store"), F.col("store_id"))
        .when(b == 10, F.col("dept_id"))
        .otherwise(F.col("_store"))
    )
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))).select(
        "tenant_id",
        "source_id",
        dept.cast("bigint").alias("dept_id"),
        "goods_id",
        "goods_qty",
        "busi_date",
        "bill_type",
        "single_store",
    )


def _one_feed(
    src: Sources, resolved: DataFrame, cfg: RunConfig, family: str, bill_type: int, single_store: bool
) -> DataFrame:
    rows = document_feed_rows(src, resolved, cfg, families=(family,))
    rows = rows.filter((F.col("bill_type") == bill_type) & (F.col("single_store") == single_store))
    return rows.drop("single_store")


def rebuild_delivery(src, resolved, cfg=RunConfig()):
    """Deliveries from head office to coded stores (bill type 3)."""
    return _one_feed(src, resolved, cfg, "dis_gpcs_delivery", 3, False)


def rebuild_purchase_return(src, resolved, cfg=RunConfig()):
    """Purchase returns to outside suppliers at coded stores of chain tenants (bill type 10).

    Tested on the document's ``create_dept_id`` but credited to its ``dept_id``.
    """
    return _one_feed(src, resolved, cfg, "pur_purchase", 10, False)


def rebuild_sale_return(src, resolved, cfg=RunConfig()):
    """Retail sale returns at coded stores (bill type 2)."""
    return _one_feed(src, resolved, cfg, "rsa_resa", 2, False)


def rebuild_sale(src, resolved, cfg=RunConfig()):
    """Retail sales at coded stores (bill type 1)."""
    return _one_feed(src, resolved, cfg, "rsa_resa", 1, False)


def rebuild_purchase(src, resolved, cfg=RunConfig()):
    """Purchases from outside suppliers (the document's supplier) at coded stores (bill type 9)."""
    return _one_feed(src, resolved, cfg, "pur_purchase", 9, False)


def rebuild_distribution_return(src, resolved, cfg=RunConfig()):
    """Returns to head office from coded stores (bill type 4)."""
    return _one_feed(src, resolved, cfg, "dis_gpcs_back", 4, False)


def rebuild_stock_gain(src, resolved, cfg=RunConfig()):
    """Stock gains at coded stores of chain tenants (bill type 7)."""
    return _one_feed(src, resolved, cfg, "war_stof", 7, False)


def rebuild_stock_loss(src, resolved, cfg=RunConfig()):
    """Stock losses at coded stores of chain tenants (bill type 8)."""
    return _one_feed(src, resolved, cfg, "war_stls", 8, False)


def rebuild_purchase_return_single(src, resolved, cfg=RunConfig()):
    """Every purchase return line whose item's default supplier is external, at the one store."""
    return _one_feed(src, resolved, cfg, "pur_purchase", 10, True)


def rebuild_purchase_single(src, resolved, cfg=RunConfig()):
    """Every purchase line whose item's default supplier is external, at the one store."""
    return _one_feed(src, resolved, cfg, "pur_purchase", 9, True)


def rebuild_stock_gain_single(src, resolved, cfg=RunConfig()):
    """Every stock gain line (header optional) at the one store."""
    return _one_feed(src, resolved, cfg, "war_stof", 7, True)


def rebuild_stock_loss_single(src, resolved, cfg=RunConfig()):
    """Every stock loss line (header optional) at the one store."""
    return _one_feed(src, resolved, cfg, "war_stls", 8, True)


def rebuild_feed_rows(src: Sources, mode: str = "auto", cfg: RunConfig = RunConfig()) -> DataFrame:
    """Opening balances and every document feed for every rebuilt tenant (repeats kept)."""
    resolved = resolve_single_store(src.tenants, src.store_master, mode)
    opening_rows = rebuild_opening(src, resolved, cfg).select(*REBUILD_FEED_COLUMNS)
    documents = document_feed_rows(src, resolved, cfg).select(*REBUILD_FEED_COLUMNS)
    return opening_rows.unionByName(documents.withColumn("goods_qty", F.col("goods_qty").cast(SUM_DEC)))


def rebuild_rejects(feed_rows: DataFrame) -> DataFrame:
    """Feed rows that cannot become ledger rows because their quantity is missing."""
    return feed_rows.filter(F.col("goods_qty").isNull()).select(
        "tenant_id", "bill_type", "source_id", "dept_id", F.lit("null_quantity").alias("reason")
    )


def _come_from() -> Column:
    mapping = F.create_map(*[x for bill, cf in REBUILD_COME_FROM.items() for x in (F.lit(bill), F.lit(cf))])
    return mapping[F.col("bill_type")]


def rebuild_ledger(feed_rows: DataFrame) -> DataFrame:
    """Feed rows as ledger rows: quantity magnitude, date cut to a day, NULL ids as 0."""
    return feed_rows.filter(F.col("goods_qty").isNotNull()).select(
        "tenant_id",
        "bill_type",
        _come_from().alias("come_from"),
        F.when(F.col("bill_type") == 0, F.lit(OPENING_ENTITY)).otherwise(F.lit("")).alias("source_entity"),
        "source_id",
        F.coalesce("dept_id", F.lit(0)).cast("bigint").alias("dept_id"),
        F.coalesce("goods_id", F.lit(0)).cast("bigint").alias("goods_id"),
        F.abs("goods_qty").cast(DEC).alias("goods_qty"),
        F.to_date("busi_date").alias("busi_date"),
    )


def build_ledger(feed_rows: DataFrame) -> DataFrame:
    """One new ledger header and one line per kept feed row, linked by a new id.

    Ids number each tenant's rows by bill type, date, source id, store and
    item; a header and its line share the number.
    """
    return number_ledger_rows(rebuild_ledger(feed_rows))


def number_ledger_rows(rows: DataFrame) -> DataFrame:
    """Ledger rows (:func:`rebuild_ledger`) numbered as headers and lines.

    Nearly all opening rows of a tenant can share one date, so rows are numbered by ranges.
    """
    day = F.coalesce(F.col("busi_date"), F.lit("9999-12-31").cast("date"))
    order = [F.col("bill_type"), day, F.col("source_id").asc_nulls_last(), F.col("dept_id"), F.col("goods_id"), F.col("goods_qty")]
    numbered = number_by_ranges(rows, ["tenant_id"], order, "header_id")
    return numbered.select(
        "tenant_id",
        "header_id",
        F.col("header_id").alias("line_id"),
        "come_from",
        "source_entity",
        "source_id",
        F.lit(1).alias("status"),
        F.lit(0).alias("_version"),
        F.lit(True).alias("retail_flag"),
        F.col("dept_id").alias("create_dept_id"),
        F.col("dept_id").alias("retail_id"),
        "goods_id",
        "busi_date",
        "goods_qty",
    )
