"""Stock movements: link ledger rows to their documents, classify, enrich, export.

All eleven movement feeds are one plan. A ledger row's ``come_from`` (and for
transfers its ``inout_flag``) names the document family its ``source_id``
points into; the feeds differ only in a few keys, held in the rule tables
below, and a feed is the shared result filtered to one rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.config import FEED_ORDER, FEED_PREFIX, MOVEMENT_FEEDS, OPENING_ENTITY, RunConfig, feed_name
from stockflow.functions.amounts import magnitude, text_money_valid
from stockflow.operators import scope
from stockflow.operators.listing import listed
from stockflow.schemas import DEC, MOVEMENT_COLUMNS
from stockflow.session import stage
from stockflow.sources.tables import Sources

# Document families a movement can point into.
MOVEMENT_FAMILIES = (
    "rsa_resa",
    "pur_purchase",
    "war_transfer",
    "dis_gpcs_back",
    "war_stof",
    "war_stls",
)
# Ledger come_from values whose report item is the ledger's own item (when the
# item master has it); the others report the item of the source line.
LEDGER_ITEM_SOURCES = ("StTransfer", "GpcsBack", "SuBack")
# Settlement columns of a retail header copied onto the linked rows.
HEADER_SETTLEMENT = (
    "yb_cash_money",
    "yb_pay_money",
    "yb_own_pay",
    "yb_own_expense",
    "yb_tc_money",
    "yb_gwy_money",
    "yb_sb_money",
    "yb_db_money",
    "yb_id_card",
    "user_code",
    "yb_user_name",
    "yb_invoice_no",
    "yb_trade_no",
    "yb_cycle_no",
    "medical_insurance_no",
    "yb_person_type",
    "yb_area",
    "yb_pay_flag",
    "yb_resa_sex",
)


def ledger_family() -> Column:
    """The document family a ledger row's ``source_id`` points into (NULL: none)."""
    cf = F.col("come_from")
    io = F.col("inout_flag")
    return (
        F.when(cf == "ResaDoc", F.lit("rsa_resa"))
        .when(cf.isin("SuPur", "SuBack"), F.lit("pur_purchase"))
        .when((cf == "StTransfer") & (io == 1), F.lit("war_transfer"))
        .when((cf == "StTransfer") & io.isNotNull() & (io != 1), F.lit("dis_gpcs_back"))
        .when(cf == "GpcsBack", F.lit("dis_gpcs_back"))
        .when(cf == "StOf", F.lit("war_stof"))
        .when(cf == "StLs", F.lit("war_stls"))
    )


# Ledger come_from and document family each movement feed reads.
FEED_SOURCES = {
    "export_transfer_in": ("StTransfer", "war_transfer"),
    "export_transfer_back": ("StTransfer", "dis_gpcs_back"),
    "export_internal_purchase_return": ("SuBack", "pur_purchase"),
    "export_purchase_return": ("SuBack", "pur_purchase"),
    "export_sale_return": ("ResaDoc", "rsa_resa"),
    "export_sale": ("ResaDoc", "rsa_resa"),
    "export_internal_purchase": ("SuPur", "pur_purchase"),
    "export_purchase": ("SuPur", "pur_purchase"),
    "export_distribution_return": ("GpcsBack", "dis_gpcs_back"),
    "export_stock_gain": ("StOf", "war_stof"),
    "export_stock_loss": ("StLs", "war_stls"),
}


def _feed_rules() -> list[tuple[str, Column]]:
    """(feed, condition) in export order; conditions read the linked, enriched row."""
    cf = F.col("come_from")
    io = F.col("inout_flag")
    own_supplier = F.col("self_flag").eqNullSafe(True)
    resa = F.col("resa_type")
    conditions = {
        "export_transfer_in": (cf == "StTransfer") & (io == 1),
        "export_transfer_back": (cf == "StTransfer") & io.isNotNull() & (io != 1),
        "export_internal_purchase_return": (cf == "SuBack") & own_supplier,
        "export_purchase_return": (cf == "SuBack") & ~own_supplier,
        "export_sale_return": (cf == "ResaDoc") & (resa == 2),
        "export_sale": (cf == "ResaDoc") & (resa == 1),
        "export_internal_purchase": (cf == "SuPur") & own_supplier,
        "export_purchase": (cf == "SuPur") & ~own_supplier,
        "export_distribution_return": cf == "GpcsBack",
        "export_stock_gain": cf == "StOf",
        "export_stock_loss": cf == "StLs",
    }
    return [(name, conditions[name]) for name, _ in MOVEMENT_FEEDS]


def _classified(df: DataFrame) -> DataFrame:
    """Add ``feed``, ``feed_rank`` and ``bill_type`` (NULL when no rule matches)."""
    feed = None
    for name, cond in _feed_rules():
        feed = F.when(cond, F.lit(name)) if feed is None else feed.when(cond, F.lit(name))
    bills = F.create_map(*[x for name, bill in MOVEMENT_FEEDS for x in (F.lit(name), F.lit(bill))])
    ranks = F.create_map(*[x for name, r in FEED_ORDER.items() for x in (F.lit(name), F.lit(r))])
    return (
        df.withColumn("feed", feed)
        .withColumn("bill_type", bills[F.col("feed")].cast("int"))
        .withColumn("feed_rank", ranks[F.col("feed")].cast("int"))
    )


# Partitions over which ledger rows without a source id are spread.
UNLINKED_SPREAD = 256
# Line columns that hold price and money in the families that differ; other
# families use unit_price and amount_money.
PRICE_COLUMN = {"war_stls": "sk_unit_price"}
MONEY_COLUMN = {"rsa_resa": "real_money", "war_stls": "sk_amount_money"}


def _per_family(families: tuple[str, ...], special: dict[str, str], default: str) -> Column:
    """The column each of ``families`` keeps a value in, naming no other family's
    columns, so that the scan reads only what those families need."""
    chosen = {f: special.get(f, default) for f in families}
    if len(set(chosen.values())) == 1:
        return F.col(next(iter(chosen.values())))
    expr = None
    for family, column in chosen.items():
        if column != default:
            cond = F.col("family") == family
            expr = F.when(cond, F.col(column)) if expr is None else expr.when(cond, F.col(column))
    return expr.otherwise(F.col(default))


def _lines(src: Sources, families: tuple[str, ...] = MOVEMENT_FAMILIES) -> DataFrame:
    """Movement document lines keyed for the ledger join, with the family's price and money."""
    fam = F.col("family")
    price = _per_family(families, PRICE_COLUMN, "unit_price")
    money = _per_family(families, MONEY_COLUMN, "amount_money")
    return src.doc_lines.filter(fam.isin(*families)).select(
        "tenant_id",
        "family",
        F.col("id").alias("source_id"),
        F.col("id").alias("line_id"),
        "doc_id",
        F.col("goods_id").alias("line_goods_id"),
        "lot_id",
        F.col("goods_qty").alias("line_qty"),
        price.alias("price"),
        money.alias("money"),
        "resa_price",
        "pack_qty",
        "pack_name",
    )


def _headers(src: Sources, families: tuple[str, ...] = MOVEMENT_FAMILIES) -> DataFrame:
    return src.doc_headers.filter(F.col("family").isin(*families)).select(
        "tenant_id",
        "family",
        F.col("id").alias("doc_id"),
        "busi_date",
        "document_code",
        "resa_type",
        "supply_id",
        *HEADER_SETTLEMENT,
        F.lit(True).alias("header_found"),
    )


def _link_family(reference: str) -> Column:
    """The family to join on; rows without a ``reference`` get one of many labels that no document has."""
    spread = F.pmod(F.xxhash64("ledger_id"), F.lit(UNLINKED_SPREAD)).cast("string")
    return F.when(F.col(reference).isNull(), F.concat(F.lit("unlinked-"), spread)).otherwise(F.col("family"))


def link_documents(
    ledger_rows: DataFrame, src: Sources, families: tuple[str, ...] = MOVEMENT_FAMILIES
) -> DataFrame:
    """Left-join ledger rows (with ``family``) to their source line and that line's header.

    Copies of a ledger row are removed here. Missing lines or headers leave
    their columns NULL. The ledger side is hash-partitioned on the line key
    before de-duplication, so removing copies and joining the lines share
    one shuffle. Rows without a ``source_id`` can link to nothing, nor can rows
    without a line find a header; their join family is an 'unlinked-N' label no
    document carries, spread over many values, so they are dealt over many
    partitions instead of the one a NULL key hashes to. ``families`` limits the
    document scans to the families the ledger rows can point into.
    """
    key = ["tenant_id", "_link_family", "source_id"]
    keyed = ledger_rows.withColumn("_link_family", _link_family("source_id")).repartition(*key).distinct()
    lines = _lines(src, families).withColumnRenamed("family", "_link_family")
    linked = keyed.join(lines, key, "left").withColumn("_link_family", _link_family("doc_id"))
    headers = _headers(src, families).withColumnRenamed("family", "_link_family")
    return linked.join(headers, ["tenant_id", "_link_family", "doc_id"], "left").drop("_link_family")


def needed_documents(ledger_rows: DataFrame, src: Sources) -> Sources:
    """``src`` with those documents only that ``ledger_rows`` point to, and by chance some others.

    ``ledger_rows`` are read several times, so they have to be written already. Most documents
    were reported long ago; they are left out where they are read and never move.
    """

    def chosen(documents: DataFrame, rows: DataFrame, reference: str) -> DataFrame:
        keys = rows.filter(F.col(reference).isNotNull()).select(F.xxhash64("tenant_id", "family", reference).alias("_key"))
        keyed = documents.withColumn("_key", F.xxhash64("tenant_id", "family", "id"))
        return listed(keyed, keys, "_key").filter("listed").select(*documents.columns)

    lines = chosen(src.doc_lines, ledger_rows, "source_id")
    return src.replace(doc_lines=lines, doc_headers=chosen(src.doc_headers, lines, "doc_id"))


def _ledger_columns_all(ledger: DataFrame) -> DataFrame:
    """Ledger columns the movement plan reads, with ``family`` (NULL: unknown)."""
    return ledger.select(
        "tenant_id",
        F.col("id").alias("ledger_id"),
        "come_from",
        "source_entity",
        "source_id",
        "inout_flag",
        "goods_id",
        "create_dept_id",
        "retail_flag",
        "yb_complete_flag",
        ledger_family().alias("family"),
    )


def _ledger_columns(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        "tenant_id",
        F.col("id").alias("ledger_id"),
        "come_from",
        "source_entity",
        "source_id",
        "inout_flag",
        "goods_id",
        "create_dept_id",
        ledger_family().alias("family"),
    ).filter(F.col("family").isNotNull())


def _with_goods_and_supplier(linked: DataFrame, src: Sources) -> DataFrame:
    """Add the ledger item's master data, the report item key and the supplier."""
    goods = src.goods_master.select(
        "tenant_id",
        F.col("id").alias("goods_id"),
        F.col("goods_code").alias("erp_goods_code"),
        "goods_name",
        "goods_spec",
        "goods_type",
        "goods_unit",
        "rx_flag",
        "def_supply_id",
        F.lit(True).alias("item_known"),
    )
    out = linked.join(goods, ["tenant_id", "goods_id"], "left")
    item_key = F.when(
        F.col("come_from").isin(*LEDGER_ITEM_SOURCES),
        F.when(F.col("item_known"), F.col("goods_id")),
    ).otherwise(F.col("line_goods_id"))
    supplier_key = F.when(F.col("come_from") == "SuPur", F.col("supply_id")).otherwise(
        F.col("def_supply_id")
    )
    out = out.withColumn("item_key", item_key).withColumn("supplier_key", supplier_key)
    suppliers = src.supply_master.select(
        "tenant_id", F.col("id").alias("supplier_key"), "supply_name", "self_flag"
    )
    return out.join(suppliers, ["tenant_id", "supplier_key"], "left")


def classify(linked: DataFrame, src: Sources) -> DataFrame:
    """Linked ledger rows with item, supplier, and the feed they belong to (NULL: none)."""
    return _classified(_with_goods_and_supplier(linked, src))


def _reject_field() -> Column:
    """Which retail text money field is malformed ('both' for two), else NULL."""
    sb_bad = ~text_money_valid("yb_sb_money")
    db_bad = ~text_money_valid("yb_db_money")
    return (
        F.when(sb_bad & db_bad, F.lit("both"))
        .when(sb_bad, F.lit("yb_sb_money"))
        .when(db_bad, F.lit("yb_db_money"))
    )


def movement_rows(
    src: Sources,
    cfg: RunConfig = RunConfig(),
    ledger: DataFrame | None = None,
    acks: DataFrame | None = None,
    tenants_in_scope: DataFrame | None = None,
    feeds: tuple[str, ...] | None = None,
    pending_first: bool = False,
) -> DataFrame:
    """All pending insured movements of exported tenants, one row per report record.

    ``ledger`` defaults to ``src.ledger_doc`` (pass the reopened ledger in a
    run); ``acks`` are ledger ids acknowledged by earlier committed runs;
    ``tenants_in_scope`` (``tenant_id``) replaces the exported tenants, for
    example to export rebuilt ledgers; ``feeds`` limits the result to those
    feeds and the ledger and document scans to the rows they can read.
    ``pending_first`` writes the pending ledger rows to the shared folder before they are
    linked, so that only their documents move (:func:`needed_documents`).
    Scope filters run on the ledger before any wide join. The result carries
    every column a report layout needs plus ``feed``, ``feed_rank`` and
    ``reject_field`` (malformed retail text money); fan-out rows (several
    insurer codes or enrolments) are repeated.
    """
    ledger = src.ledger_doc if ledger is None else ledger
    if tenants_in_scope is None:
        tenants = scope.exported_tenants(src.tenants, cfg.default_vendor)
    else:
        tenants = scope.labelled_tenants(src.tenants, tenants_in_scope, cfg.default_vendor)
    families = MOVEMENT_FAMILIES
    rows = ledger.filter(scope.pending_predicate(retail_only=True))
    if feeds is not None:
        sources = [FEED_SOURCES[f] for f in feeds]
        families = tuple(sorted({family for _, family in sources}))
        rows = rows.filter(F.col("come_from").isin(*sorted({cf for cf, _ in sources})))
    rows = _ledger_columns(rows)
    if feeds is not None:
        rows = rows.filter(F.col("family").isin(*families))
    rows = rows.join(tenants, "tenant_id")
    rows = rows.join(scope.insured_goods(src.goods_mapping, cfg.scheme), ["tenant_id", "goods_id"], "left_semi")
    rows = rows.join(scope.hidden_goods(src.tenants), ["tenant_id", "goods_id"], "left_anti")
    stores = scope.store_scope(src.store_enrolment, src.store_master, cfg.scheme).withColumnRenamed(
        "store_id", "create_dept_id"
    )
    rows = rows.join(stores, ["tenant_id", "create_dept_id"])
    # A row the opening-stock export reports is not also a movement.
    rows = rows.filter(
        ~(F.col("source_entity").eqNullSafe(OPENING_ENTITY) & F.col("is_dept").eqNullSafe(True))
    )
    if acks is not None:
        rows = rows.join(acks.select("tenant_id", "ledger_id"), ["tenant_id", "ledger_id"], "left_anti")
    if pending_first:
        rows = stage(rows, "pending")
        src = needed_documents(rows, src)
    classified = classify(link_documents(rows, src, families), src).filter(F.col("feed").isNotNull())
    if feeds is not None:
        classified = classified.filter(F.col("feed").isin(*feeds))
    codes = scope.item_codes(src.goods_mapping).withColumnRenamed("goods_id", "item_key")
    coded = classified.join(codes, ["tenant_id", "item_key"])
    copies = (F.col("n_map") * F.col("n_enrol")).cast("int")
    return (
        coded.withColumn("reject_field", F.when(F.col("family") == "rsa_resa", _reject_field()))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
        .drop("copy")
        .withColumn("retail_code", F.col("ybshopcode"))
    )


def feed_columns(rows: DataFrame) -> DataFrame:
    """Project movement rows to the shared feed columns, amounts as magnitudes."""
    return rows.select(
        "tenant_id",
        "ledger_id",
        "bill_type",
        "busi_date",
        "document_code",
        "goods_code",
        "erp_goods_code",
        "retail_code",
        "supply_name",
        magnitude("line_qty").cast(DEC).alias("goods_qty"),
        magnitude("price").cast(DEC).alias("unit_price"),
        magnitude("money").cast(DEC).alias("money"),
        "feed",
    )


def export_movements(src: Sources, cfg: RunConfig = RunConfig(), **kw) -> DataFrame:
    """Every movement feed in one result, with ``feed`` naming the feed."""
    return feed_columns(movement_rows(src, cfg, **kw))


def export_feed(src: Sources, feed: str, cfg: RunConfig = RunConfig(), **kw) -> DataFrame:
    """One movement feed (for example ``'export_sale'``) in the shared feed columns."""
    feed = feed_name(feed)
    if feed not in FEED_ORDER:
        raise ValueError(f"unknown feed {feed}")
    rows = movement_rows(src, cfg, feeds=(feed,), **kw)
    return feed_columns(rows).select(*MOVEMENT_COLUMNS)


def attach_source_documents(src: Sources) -> DataFrame:
    """Each distinct movement ledger row with its source line and header (left joins)."""
    rows = link_documents(_ledger_columns(src.ledger_doc), src)
    return rows.select(
        "tenant_id",
        "ledger_id",
        "family",
        "line_id",
        "doc_id",
        "busi_date",
        "document_code",
        "line_goods_id",
        "line_qty",
        "price",
        "money",
    )


def classified_movements(src: Sources) -> DataFrame:
    """Every distinct ledger row that matches a rule, with its feed, document and master data."""
    linked = link_documents(_ledger_columns(src.ledger_doc), src)
    return classify(linked, src).filter(F.col("feed").isNotNull())


def classify_movements(src: Sources) -> DataFrame:
    """Feed and bill type of every distinct ledger row that matches a rule."""
    return classified_movements(src).select(
        "tenant_id", "ledger_id", F.regexp_replace("feed", f"^{FEED_PREFIX}", "").alias("feed"), "bill_type"
    )


def enrich_movements(src: Sources) -> DataFrame:
    """Linked movements with item, insurer code, supplier, lot and store data.

    One row per linked ledger row x non-blank mapping row of its report item x
    enrolment row of its store (no enrolment: one row, store columns NULL).
    Dates are raw.
    """
    linked = _with_goods_and_supplier(link_documents(_ledger_columns(src.ledger_doc), src), src)
    codes = scope.item_codes(src.goods_mapping).withColumnRenamed("goods_id", "item_key")
    coded = linked.join(codes, ["tenant_id", "item_key"])
    enrolments = scope.enrolment_counts(src.store_enrolment).withColumnRenamed("store_id", "create_dept_id")
    stores = src.store_master.filter("is_retail").select(
        "tenant_id",
        F.col("id").alias("create_dept_id"),
        F.col("ybshopcode").alias("retail_code"),
        "retail_name",
    )
    # An enrolment counts even where its store has no retail row.
    enrolled = enrolments.join(stores, ["tenant_id", "create_dept_id"], "left")
    with_store = coded.join(enrolled, ["tenant_id", "create_dept_id"], "left")
    lots = src.lot_master.select(
        "tenant_id", F.col("id").alias("lot_id"), "lot_no", "prod_date", "invalid_date"
    )
    copies = (F.col("n_map") * F.coalesce(F.col("n_enrol"), F.lit(1))).cast("int")
    return (
        with_store.join(lots, ["tenant_id", "lot_id"], "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
        .select(
            "tenant_id",
            "ledger_id",
            "goods_code",
            "erp_goods_code",
            "goods_name",
            "supply_name",
            "lot_no",
            "prod_date",
            "invalid_date",
            "retail_code",
            "retail_name",
        )
    )
