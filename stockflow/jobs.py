"""Job entry points: each reads the tenant tables under ``root`` and runs one report.

Every function takes ``(spark, root)`` and returns a DataFrame; parameters
take their documented defaults (``RunConfig``). Jobs that write reports keep
them in a fresh folder inside the session's shared folder
(``spark.checkpoint.dir``), so repeated calls never see each other's runs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.config import RunConfig
from stockflow.operators import balances, coverage, diagnostics, lots, margins, movements, opening, ordering, payments, records, scope, state
from stockflow.operators import rebuild as _rebuild
from stockflow.plans import export as export_plan
from stockflow.plans import history
from stockflow.plans import rebuild as rebuild_plan
from stockflow.session import apply_recommended_conf, new_work_dir, stage
from stockflow.sinks.store import ReportStore, merge_into, merged_rows
from stockflow.sources import documents
from stockflow.sources.tables import load_sources
from stockflow.sources.tenants import load_tenant_sources as _load_tenant_sources

DEFAULT_RUN = RunConfig(run_id="run-0001")
# Ledger rows per tenant in one bounded export batch.
DEFAULT_BATCH_ROWS = 100
# When the runs of a history were made: at the turn of two years, and after everything.
YEARLY_RUNS = (dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1), None)
# Columns of the keyed report table that runs merge their records into.
MERGED_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("tenant_id", "record_id", "ledger_id")]
    + [T.StructField("feed", T.StringType()), T.StructField("bill_type", T.IntegerType())]
    + [T.StructField(n, T.StringType()) for n in ("goods_code", "record_run_id")]
)


def _src(spark: SparkSession, root: str):
    apply_recommended_conf(spark)
    return load_sources(spark, root)


def _store(spark: SparkSession) -> ReportStore:
    return ReportStore(spark, new_work_dir(spark, "reports"))


# ---- scope ---------------------------------------------------------------
def gate_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: exported or not, and the software label of its records."""
    return scope.gate_tenants(_src(spark, root).tenants)


def insured_goods(spark: SparkSession, root: str) -> DataFrame:
    """Items with a usable insurer code under the reporting scheme."""
    return scope.insured_goods(_src(spark, root).goods_mapping)


def enrolled_stores(spark: SparkSession, root: str) -> DataFrame:
    """Stores enrolled in the reporting scheme that hold an insurer store code."""
    src = _src(spark, root)
    return scope.enrolled_stores(src.store_enrolment, src.store_master)


def visible_goods(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows whose item is not on the tenant's blocklist."""
    src = _src(spark, root)
    return scope.visible_goods(src.ledger_doc, src.tenants)


def pending_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows still waiting to be reported (retail rows only)."""
    return scope.pending_ledger(_src(spark, root).ledger_doc)


def load_tenant_sources(spark: SparkSession, root: str) -> DataFrame:
    """Validated, routed tenant manifest (fails on any schema mismatch)."""
    apply_recommended_conf(spark)
    return _load_tenant_sources(spark, root)


# ---- cleaning ------------------------------------------------------------
def normalize_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Document-line quantities, prices and money as reported magnitudes."""
    return records.normalize_line_amounts(_src(spark, root))


def normalize_text_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text money of retail settlements, with a validity flag."""
    return records.normalize_retail_text_amounts(_src(spark, root))


def repair_lot_dates(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Lot dates with missing or absurd years replaced by the reporting defaults."""
    return records.repair_lot_dates(_src(spark, root).lot_master, cfg.run_date)


def derive_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Settlement values of every retail sale and return line."""
    return records.derive_settlement(_src(spark, root))


# ---- movements -----------------------------------------------------------
def _feed_job(feed: str):
    def job(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
        return movements.export_feed(_src(spark, root), feed, cfg)

    job.__name__ = f"export_{feed}"
    job.__doc__ = f"Pending insured movements of feed 'export_{feed}' as insurance records."
    return job


export_transfer_in = _feed_job("transfer_in")
export_transfer_back = _feed_job("transfer_back")
export_internal_purchase_return = _feed_job("internal_purchase_return")
export_purchase_return = _feed_job("purchase_return")
export_sale_return = _feed_job("sale_return")
export_sale = _feed_job("sale")
export_internal_purchase = _feed_job("internal_purchase")
export_purchase = _feed_job("purchase")
export_distribution_return = _feed_job("distribution_return")
export_stock_gain = _feed_job("stock_gain")
export_stock_loss = _feed_job("stock_loss")


def export_movements(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """All movement feeds of all exported tenants in one result."""
    return movements.export_movements(_src(spark, root), cfg)


def export_landed_documents(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """All movement feeds, linked to documents that were landed in bucketed tables."""
    src, folder = _src(spark, root), new_work_dir(spark, "documents")
    name = folder.rsplit("/", 1)[-1].replace("-", "_")
    documents.land_documents(src, folder, name)
    return movements.export_movements(documents.landed_documents(src, name), cfg)


def attach_source_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each movement ledger row with its source document line and header."""
    return movements.attach_source_documents(_src(spark, root))


def classify_movements(spark: SparkSession, root: str) -> DataFrame:
    """Export feed and bill type of each ledger movement."""
    return movements.classify_movements(_src(spark, root))


def enrich_movements(spark: SparkSession, root: str) -> DataFrame:
    """Linked movements with item, insurer code, supplier, lot and store data."""
    return movements.enrich_movements(_src(spark, root))


def export_opening_stock(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Opening stock per ledger row and insurer code."""
    return opening.export_opening_stock(_src(spark, root), cfg)


def opening_records(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Opening stock as 14-column opening report records."""
    return opening.opening_records(_src(spark, root), cfg)


def _run_rows(src, cfg: RunConfig) -> DataFrame:
    """Movement rows a first run sends: opening rows reopened, rejected rows left out."""
    rows = movements.movement_rows(src, cfg, ledger=state.reopen_opening_stock(src.ledger_doc))
    return rows.filter(F.col("reject_field").isNull())


def movement_records(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """A first run's movement records in the 49-column report layout."""
    src = _src(spark, root)
    numbered = ordering.assign_record_ids(stage(_run_rows(src, cfg), "movement-rows"))
    return records.to_movement_records(numbered, src, cfg.run_date)


def retail_settlement_records(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Settlement columns of every exported retail sale and return record."""
    rows = movements.movement_rows(_src(spark, root), cfg, feeds=diagnostics.RETAIL_FEEDS)
    return records.retail_settlement_records(rows.filter(F.col("reject_field").isNull()))


def assign_record_ids(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Record ids of all movement records, by feed, business date, ledger id and code."""
    rows = stage(movements.movement_rows(_src(spark, root), cfg), "movement-rows")
    return ordering.assign_record_ids(rows).select(
        "tenant_id", "record_id", "ledger_id", "feed", "busi_date", "goods_code"
    )


def next_export_batch(
    spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN, n: int = DEFAULT_BATCH_ROWS
) -> DataFrame:
    """Records of each tenant's oldest ``n`` pending ledger rows."""
    return ordering.next_export_batch(stage(movements.export_movements(_src(spark, root), cfg), "movements"), n)


def drain_export_batches(
    spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN, n: int = DEFAULT_BATCH_ROWS
) -> DataFrame:
    """Export everything pending, ``n`` ledger rows per tenant at a time; the records written."""
    return export_plan.drain_export_batches(_src(spark, root), _store(spark), cfg, n).select(
        "tenant_id", "ledger_id", "batch_no", "feed", "bill_type", "goods_code"
    )


def export_rejects(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Retail ledger rows refused for malformed text money."""
    rows = movements.movement_rows(_src(spark, root), cfg, feeds=diagnostics.RETAIL_FEEDS)
    return diagnostics.export_rejects(rows)


def orphan_ledger_links(spark: SparkSession, root: str) -> DataFrame:
    """Ledger movements whose source line or header is missing."""
    return diagnostics.orphan_ledger_links(_src(spark, root))


def fanout_report(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Ledger rows reported more than once, with their record and code counts."""
    return diagnostics.fanout_report(movements.export_movements(_src(spark, root), cfg))


def pending_backlog_by_reason(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Why each waiting ledger row produced no report record."""
    return diagnostics.pending_backlog_by_reason(_src(spark, root), cfg)


def reopen_opening_stock(spark: SparkSession, root: str) -> DataFrame:
    """Ledger flags after opening stock is reopened for a run."""
    led = scope.distinct_ledger(state.reopen_opening_stock(_src(spark, root).ledger_doc))
    return led.select("tenant_id", F.col("id").alias("ledger_id"), "source_entity", "yb_complete_flag")


# ---- runs ----------------------------------------------------------------
def export_run(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """One full incremental export run; returns the movement records written."""
    return export_plan.export_run(_src(spark, root), _store(spark), cfg)


def write_movement_records(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """A run's movement records as a reader of the report table sees them after commit."""
    store = _store(spark)
    export_plan.export_run(_src(spark, root), store, cfg)
    recs = export_plan.committed_movement_records(store).filter(F.col("run_id") == cfg.run_id)
    return recs.select(
        "tenant_id", F.col("id").alias("record_id"), "ledger_id", "feed", "bill_type", "goods_code", "run_id"
    )


def write_opening_stock(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """A run's opening-stock snapshot as a reader sees it after commit."""
    store = _store(spark)
    export_plan.export_run(_src(spark, root), store, cfg)
    snap = export_plan.opening_snapshots(store).filter(F.col("run_id") == cfg.run_id)
    return snap.select(
        "tenant_id", "ledger_id", "id", "retail_code", "retail_name", "goods_code", "goods_name",
        "goods_spec", "goods_type", "goods_unit", "goods_rx_flag", "goods_qty", "upload_date",
        "software_name", "create_date", "erp_goods_code", "run_id",
    )


def export_retry_after_failure(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """A run stopped before its commit, then retried: the committed records."""
    src = _src(spark, root)
    store = _store(spark)
    try:
        export_plan.export_run(src, store, cfg, stop_before_commit=True)
    except export_plan.RunInterrupted:
        pass
    return export_plan.export_run(src, store, cfg)


def second_export_run(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Per exported tenant: opening and movement records of a second run after a first."""
    src = _src(spark, root)
    store = _store(spark)
    export_plan.export_run(src, store, cfg)
    second = replace(cfg, run_id=f"{cfg.run_id}-second")
    recs = export_plan.export_run(src, store, second)
    snap = export_plan.opening_snapshots(store).filter(F.col("run_id") == second.run_id)
    tenants = scope.exported_tenants(src.tenants, cfg.default_vendor).select("tenant_id")
    o = snap.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("opening_records"))
    m = recs.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("movement_records"))
    return (
        tenants.join(o, "tenant_id", "left")
        .join(m, "tenant_id", "left")
        .select(
            "tenant_id",
            F.coalesce("opening_records", F.lit(0)).cast("bigint").alias("opening_records"),
            F.coalesce("movement_records", F.lit(0)).cast("bigint").alias("movement_records"),
        )
    )


def acknowledge_exported(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Ledger flags after a committed first run."""
    src = _src(spark, root)
    store = _store(spark)
    export_plan.export_run(src, store, cfg)
    acks = export_plan.run_acknowledgements(store, cfg.run_id)
    return state.acknowledge_exported(src.ledger_doc, acks)


def merge_acknowledgements(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """The acknowledgement table after merging a committed run (twice)."""
    src = _src(spark, root)
    store = _store(spark)
    export_plan.export_run(src, store, cfg)
    export_plan.export_run(src, store, cfg)
    earlier = store.acknowledgements(export_plan.ACK_SCHEMA, exclude_run=cfg.run_id)
    run_acks = export_plan.run_acknowledgements(store, cfg.run_id)
    return state.merge_acknowledgements(earlier, run_acks, cfg.run_id)


def merge_movement_records(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """A run's records merged twice into a keyed report table before they are acknowledged."""
    store, keys = _store(spark), ["tenant_id", "record_id"]

    def merge(written: DataFrame) -> None:
        staged = written.select(
            "tenant_id", F.col("id").alias("record_id"), "ledger_id", "feed", "bill_type", "goods_code",
            F.lit(cfg.run_id).alias("record_run_id"),
        )
        for version in ("merge", "merge-again"):
            merge_into(store, "merged_movements", staged, keys, f"{cfg.run_id}-{version}")

    export_plan.export_run(_src(spark, root), store, cfg, deliver=merge)
    merged = merged_rows(store, "merged_movements", MERGED_SCHEMA).select(*MERGED_SCHEMA.fieldNames())
    return merged.filter(F.col("record_run_id") == cfg.run_id).withColumnRenamed("record_run_id", "run_id")


def store_day_summary(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Reported totals per store, day and bill type of all committed runs."""
    store = _store(spark)
    export_plan.export_run(_src(spark, root), store, cfg)
    return export_plan.store_day_summary(export_plan.committed_movement_records(store))


def latest_opening_snapshot(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Each exported tenant's opening stock from its latest committed run."""
    store = _store(spark)
    export_plan.export_run(_src(spark, root), store, cfg)
    return export_plan.latest_opening_snapshot(store).select(
        "tenant_id", "ledger_id", "goods_code", "retail_code", "goods_qty", "run_id"
    )


def run_report(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Records, ledger rows and rejects per tenant and feed of one run; skipped tenants."""
    src = _src(spark, root)
    store = _store(spark)
    recs = export_plan.export_run(src, store, cfg)
    snap = export_plan.opening_snapshots(store).filter(F.col("run_id") == cfg.run_id)
    rejects = export_plan.run_rejects(store, cfg.run_id)
    failed = export_plan.run_failures(store, cfg.run_id)
    return diagnostics.run_report(src.tenants, recs, snap, rejects, cfg.default_vendor, failed)


def insured_payment_totals(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Insurance settlement money of all committed runs, each retail document counted once."""
    src, store = _src(spark, root), _store(spark)
    export_plan.export_run(src, store, cfg)
    return payments.insured_payment_totals(export_plan.committed_movement_records(store), src.ledger_doc, src.doc_lines)


def _runs_over_time(src, store: ReportStore, cfg: RunConfig, cuts: tuple[dt.datetime | None, ...]) -> None:
    """Runs '1', '2', ..., each over the ledger rows created before its cut (None: all)."""
    for number, cut in enumerate(cuts, 1):
        seen = src.ledger_doc if cut is None else src.ledger_doc.filter(F.col("create_time") < F.lit(cut))
        export_plan.export_run(src.replace(ledger_doc=seen), store, replace(cfg, run_id=str(number)))


def withdraw_export_run(
    spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN, cuts: tuple[dt.datetime | None, ...] = YEARLY_RUNS
) -> DataFrame:
    """Records readers see after the second of several runs is withdrawn and one more run follows."""
    src, store = _src(spark, root), _store(spark)
    _runs_over_time(src, store, cfg, cuts)
    store.withdraw("2")
    export_plan.export_run(src, store, replace(cfg, run_id=str(len(cuts) + 1)))
    return export_plan.sent_records(store).select(
        "tenant_id", "record_id", "run_id", "ledger_id", "feed", "bill_type", "goods_code", "goods_qty", "money"
    )


def acknowledged_history(
    spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN, cuts: tuple[dt.datetime | None, ...] = YEARLY_RUNS
) -> DataFrame:
    """Ledger rows sent and left by successive runs, each made when ``cuts`` says."""
    src, store = _src(spark, root), _store(spark)
    _runs_over_time(src, store, cfg, cuts)
    runs = spark.createDataFrame([(str(n), cut) for n, cut in enumerate(cuts, 1)], "run_id string, seen_before timestamp_ntz")
    return history.acknowledged_history(src, store, runs)


def stock_roll_forward(spark: SparkSession, root: str) -> DataFrame:
    """Stock of each store and item by month, from opening stock and movements."""
    return balances.stock_roll_forward(_src(spark, root))


def fifo_sales_margin(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and first-in-first-out cost of each store's sales, by item and month."""
    return margins.fifo_sales_margin(_src(spark, root))


def trace_lots(spark: SparkSession, root: str) -> DataFrame:
    """Where each lot of each item went, and what was sold of it, also after expiry."""
    return lots.trace_lots(_src(spark, root))


# ---- rebuild -------------------------------------------------------------


def resolve_single_store(spark: SparkSession, root: str, mode: str = "auto") -> DataFrame:
    """Per third-party tenant: single-store, chain or skipped rebuild."""
    src = _src(spark, root)
    return _rebuild.resolve_single_store(src.tenants, src.store_master, mode)


def derive_enrolment(spark: SparkSession, root: str) -> DataFrame:
    """Enrolment of every coded store of the third-party tenants."""
    src = _src(spark, root)
    return _rebuild.derive_enrolment(src.tenants, src.store_master)


def _rebuild_feed_job(feed):
    def job(spark: SparkSession, root: str, mode: str = "auto", cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
        src = _src(spark, root)
        resolved = _rebuild.resolve_single_store(src.tenants, src.store_master, mode)
        return feed(src, resolved, cfg)

    job.__name__ = feed.__name__
    job.__doc__ = feed.__doc__
    return job


rebuild_opening = _rebuild_feed_job(_rebuild.rebuild_opening)
rebuild_delivery = _rebuild_feed_job(_rebuild.rebuild_delivery)
rebuild_purchase_return = _rebuild_feed_job(_rebuild.rebuild_purchase_return)
rebuild_sale_return = _rebuild_feed_job(_rebuild.rebuild_sale_return)
rebuild_sale = _rebuild_feed_job(_rebuild.rebuild_sale)
rebuild_purchase = _rebuild_feed_job(_rebuild.rebuild_purchase)
rebuild_distribution_return = _rebuild_feed_job(_rebuild.rebuild_distribution_return)
rebuild_stock_gain = _rebuild_feed_job(_rebuild.rebuild_stock_gain)
rebuild_stock_loss = _rebuild_feed_job(_rebuild.rebuild_stock_loss)
rebuild_purchase_return_single = _rebuild_feed_job(_rebuild.rebuild_purchase_return_single)
rebuild_purchase_single = _rebuild_feed_job(_rebuild.rebuild_purchase_single)
rebuild_stock_gain_single = _rebuild_feed_job(_rebuild.rebuild_stock_gain_single)
rebuild_stock_loss_single = _rebuild_feed_job(_rebuild.rebuild_stock_loss_single)


def rebuild_ledger(spark: SparkSession, root: str, mode: str = "auto", cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Replace the ledger of every third-party tenant with a coded store; the rows written."""
    store, run = _store(spark), replace(cfg, run_id=f"{cfg.run_id}-rebuild")
    rebuild_plan.replace_ledger(_src(spark, root), store, run, mode)
    return rebuild_plan.rebuilt_rows(store, run.run_id)


def rebuild_ledger_single_mode(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Rebuilt ledger rows with every tenant credited to its highest coded store."""
    return rebuild_ledger(spark, root, "single", cfg)


def rebuild_rejects(spark: SparkSession, root: str, mode: str = "auto", cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Rebuild feed rows left out for a missing quantity."""
    return _rebuild.rebuild_rejects(_rebuild.rebuild_feed_rows(_src(spark, root), mode, cfg))


def rebuild_coverage(spark: SparkSession, root: str, mode: str = "auto", cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Ledger rows that a rebuild would lose or add, before anything is replaced."""
    src = _src(spark, root)
    rows = stage(_rebuild.rebuild_ledger(_rebuild.rebuild_feed_rows(src, mode, cfg)), "rebuilt-rows")
    resolved = _rebuild.resolve_single_store(src.tenants, src.store_master, mode)
    return coverage.rebuild_coverage(src, rows, resolved, cfg)


def build_ledger(spark: SparkSession, root: str, mode: str = "auto", cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """New ledger headers and lines of the rebuilt tenants."""
    return _rebuild.build_ledger(_rebuild.rebuild_feed_rows(_src(spark, root), mode, cfg))


def replace_ledger(spark: SparkSession, root: str, mode: str = "auto", cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Per tenant ledger and enrolment counts after the rebuilt ledgers replace the old ones."""
    src = _src(spark, root)
    store = _store(spark)
    rebuild_plan.replace_ledger(src, store, replace(cfg, run_id=f"{cfg.run_id}-rebuild"), mode)
    return rebuild_plan.ledger_counts(rebuild_plan.current_sources(src, store))


def rebuild_then_export(spark: SparkSession, root: str, mode: str = "auto", cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """What the rebuilt tenants' new ledgers report when exported."""
    src = _src(spark, root)
    store = _store(spark)
    tenants = rebuild_plan.replace_ledger(src, store, replace(cfg, run_id=f"{cfg.run_id}-rebuild"), mode)
    current = rebuild_plan.current_sources(src, store)
    rebuilt = spark.createDataFrame([(t,) for t in tenants], "tenant_id bigint")
    return movements.export_movements(current, cfg, tenants_in_scope=rebuilt)
