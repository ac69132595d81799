"""Reports that explain an export: rejects, unexported backlog, broken links, fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.config import MOVEMENT_FEEDS, OPENING_FEED, RunConfig
from stockflow.operators import movements, scope, state
from stockflow.sources.tables import Sources

RETAIL_FEEDS = ("export_sale", "export_sale_return")


def export_rejects(rows: DataFrame) -> DataFrame:
    """Distinct retail ledger rows refused for malformed text money.

    ``rows`` are movement rows (:func:`movements.movement_rows`). The raw
    values and personal data are not output.
    """
    return (
        rows.filter(F.col("reject_field").isNotNull() & F.col("feed").isin(*RETAIL_FEEDS))
        .select(
            "tenant_id",
            "ledger_id",
            "feed",
            F.col("reject_field").alias("field"),
            F.lit("malformed_text_money").alias("reason"),
        )
        .distinct()
    )


def orphan_ledger_links(src: Sources) -> DataFrame:
    """Ledger rows (any status) whose source line, or that line's header, is missing."""
    linked = movements.link_documents(movements._ledger_columns(src.ledger_doc), src)
    problem = F.when(F.col("line_id").isNull(), F.lit("no_line")).when(
        F.col("header_found").isNull(), F.lit("no_header")
    )
    return (
        linked.withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select("tenant_id", "ledger_id", "come_from", "source_id", "problem")
    )


def fanout_report(feed_rows: DataFrame) -> DataFrame:
    """Ledger ids reported more than once: their feed, record count and distinct codes."""
    return (
        feed_rows.groupBy("tenant_id", "ledger_id")
        .agg(
            F.first("feed").alias("feed"),
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("goods_code").alias("codes"),
        )
        .filter(F.col("records") > 1)
    )


def pending_backlog_by_reason(src: Sources, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Why each waiting ledger row of an exported tenant produced no record.

    Rows: active rows (status 1) of exported tenants that are opening rows or
    not yet reported, and that neither the opening export nor a movement feed
    reports. The first failing test names the reason. The ledger and its documents
    are read once: each row is tested here by the rules that both exports apply.
    """
    opening_row, unreported = state.is_opening(), ~F.col("yb_complete_flag").eqNullSafe(True)
    waiting = src.ledger_doc.filter((F.col("status") == 1) & (opening_row | unreported))
    exported = scope.exported_tenants(src.tenants, cfg.default_vendor).select("tenant_id")
    rows = movements._ledger_columns_all(waiting).join(exported, "tenant_id", "left_semi")
    found = F.lit(True)
    insured = scope.insured_goods(src.goods_mapping, cfg.scheme).withColumn("_insured", found)
    hidden = scope.hidden_goods(src.tenants).withColumn("_hidden", found)
    codes = scope.item_codes(src.goods_mapping).select("tenant_id", F.col("goods_id").alias("item_key")).distinct()
    stores = scope.store_scope(src.store_enrolment, src.store_master, cfg.scheme).select(
        "tenant_id", F.col("store_id").alias("create_dept_id"), "is_dept", found.alias("_enrolled")
    )
    joined = (
        movements.classify(movements.link_documents(rows, src), src)
        .join(insured, ["tenant_id", "goods_id"], "left")
        .join(stores, ["tenant_id", "create_dept_id"], "left")
        .join(hidden, ["tenant_id", "goods_id"], "left")
        .join(codes.withColumn("_coded", found), ["tenant_id", "item_key"], "left")
    )
    retail, ruled = F.col("retail_flag").eqNullSafe(True), F.col("feed").isNotNull()
    is_balance = opening_row & F.col("is_dept").eqNullSafe(True)
    reason = (
        F.when(~opening_row & ~retail, F.lit("not_retail"))
        .when(F.col("_insured").isNull(), F.lit("not_insured"))
        .when(F.col("_enrolled").isNull(), F.lit("not_enrolled"))
        .when(F.col("_hidden").isNotNull(), F.lit("hidden"))
        .when(~opening_row & ~ruled, F.lit("no_rule"))
        .when(~(is_balance | (unreported & retail & ruled & F.col("_coded").isNotNull())), F.lit("no_record"))
    )
    return joined.select("tenant_id", "ledger_id", "come_from", reason.alias("reason")).filter(F.col("reason").isNotNull())


def run_report(
    tenants: DataFrame,
    records: DataFrame,
    opening_rows: DataFrame,
    rejects: DataFrame,
    default_vendor: str = "",
    failed: DataFrame | None = None,
) -> DataFrame:
    """Per exported tenant and feed: records, distinct ledger rows and rejected rows.

    Every exported tenant whose data could be read gets one row per feed (opening stock and the eleven
    movement feeds), zero counts included, status 'exported'; other tenants
    one row with feed NULL and status 'skipped' ('failed' when listed in
    ``failed``). No personal data is read.
    """
    feeds = F.array(*[F.lit(name) for name in (OPENING_FEED, *[n for n, _ in MOVEMENT_FEEDS])])
    gate = scope.gate_tenants(tenants, default_vendor).withColumn("status", F.lit("skipped"))
    if failed is not None:
        marks = failed.select("tenant_id", F.lit("failed").alias("_failed")).distinct()
        gate = gate.join(marks, "tenant_id", "left")
        gate = gate.withColumn("exported", F.col("exported") & F.col("_failed").isNull())
        gate = gate.withColumn("status", F.coalesce("_failed", "status"))
    grid = gate.filter("exported").select("tenant_id", F.explode(feeds).alias("feed"))
    counts = (
        records.select("tenant_id", "feed", "ledger_id")
        .unionByName(opening_rows.select("tenant_id", F.lit(OPENING_FEED).alias("feed"), "ledger_id"))
        .groupBy("tenant_id", "feed")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("ledger_id").alias("ledger_rows"))
    )
    rejected = rejects.groupBy("tenant_id", "feed").agg(F.countDistinct("ledger_id").alias("rejected"))
    done = (
        grid.join(counts, ["tenant_id", "feed"], "left")
        .join(rejected, ["tenant_id", "feed"], "left")
        .select(
            "tenant_id",
            "feed",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
            F.lit("exported").alias("status"),
        )
    )
    skipped = gate.filter(~F.col("exported")).select(
        "tenant_id",
        F.lit(None).cast("string").alias("feed"),
        F.lit(0).cast("bigint").alias("records"),
        F.lit(0).cast("bigint").alias("ledger_rows"),
        F.lit(0).cast("bigint").alias("rejected"),
        "status",
    )
    return done.unionByName(skipped)
