"""The ledger rebuild as a run: derive enrolment, rebuild, replace, and read back.

A rebuild writes, per rebuilt tenant, new ledger headers, lines and store
enrolment under its run id and commits a marker naming every rebuilt tenant,
including tenants whose new ledger is empty. :func:`current_sources` then
gives the tables a later export reads: each rebuilt tenant's rows come from
its latest committed rebuild, every other tenant's from the source tables.
The rebuild's commit also retires the tenant's earlier acknowledgements (see
``ReportStore.acknowledgements``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.config import RunConfig
from stockflow.operators import rebuild
from stockflow.schemas import TABLES, TS
from stockflow.sinks.store import ReportStore
from stockflow.sources.tables import Sources

REPLACED_TABLES = ("ledger_doc", "ledger_dtl", "store_enrolment")


def rebuilt_tables(
    src: Sources, mode: str, cfg: RunConfig, ledger: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The new ledger headers, lines and enrolment of every rebuilt tenant.

    ``ledger`` is the numbered ledger (:func:`rebuild.build_ledger`), built
    here when not given.
    """
    if ledger is None:
        ledger = rebuild.build_ledger(rebuild.rebuild_feed_rows(src, mode, cfg))
    headers = ledger.select(
        "tenant_id",
        F.col("header_id").alias("id"),
        "create_dept_id",
        "retail_id",
        "goods_id",
        "come_from",
        "source_entity",
        "source_id",
        "_version",
        "status",
        F.lit(None).cast("int").alias("inout_flag"),
        "retail_flag",
        F.lit(None).cast("boolean").alias("yb_complete_flag"),
        F.col("busi_date").cast(TS).alias("busi_date"),
        F.lit(cfg.run_ts).cast(TS).alias("create_time"),
    )
    lines = ledger.select(
        "tenant_id",
        F.col("line_id").alias("id"),
        F.col("header_id").alias("doc_id"),
        "create_dept_id",
        "_version",
        "goods_qty",
    )
    resolved = rebuild.resolve_single_store(src.tenants, src.store_master, mode)
    rebuilt = resolved.filter(F.col("result") != "skip").select("tenant_id")
    enrolment = rebuild.derive_enrolment(src.tenants, src.store_master).join(rebuilt, "tenant_id", "left_semi")
    return {"ledger_doc": headers, "ledger_dtl": lines, "store_enrolment": enrolment}


def replace_ledger(src: Sources, store: ReportStore, cfg: RunConfig, mode: str = "auto") -> list[int]:
    """Write the rebuilt ledger of every rebuilt tenant and commit; returns those tenants.

    A run id that already committed is not rebuilt again.
    """
    if not cfg.run_id:
        raise ValueError("a rebuild needs a run_id")
    resolved = rebuild.resolve_single_store(src.tenants, src.store_master, mode)
    tenants = sorted(
        r["tenant_id"] for r in resolved.filter(F.col("result") != "skip").select("tenant_id").collect()
    )
    if store.committed_attempt(cfg.run_id, "rebuild") is not None:
        return tenants
    attempt = store.new_attempt()
    # Stage the ledger rows, then number them once from the written copy;
    # headers and lines both read the written numbering.
    rows = rebuild.rebuild_ledger(rebuild.rebuild_feed_rows(src, mode, cfg))
    staged = _write_and_read(store, "rebuild_rows", rows, cfg.run_id, attempt)
    numbered = _write_and_read(store, "rebuild_numbered", rebuild.number_ledger_rows(staged), cfg.run_id, attempt)
    # Tenants without a coded store keep their ledger; the run says which.
    store.write("rebuild_skipped", resolved.filter(F.col("result") == "skip").select("tenant_id"), cfg.run_id, attempt, partition_by=())
    for name, df in rebuilt_tables(src, mode, cfg, numbered).items():
        store.write(f"rebuild_{name}", df.select(*TABLES[name].fieldNames()), cfg.run_id, attempt)
    store.commit(cfg.run_id, attempt, cfg.run_ts, kind="rebuild", tenants=tenants)
    return tenants


def rebuilt_rows(store: ReportStore, run_id: str) -> DataFrame:
    """The ledger rows that a committed rebuild wrote."""
    attempt = store.committed_attempt(run_id, "rebuild")
    if attempt is None:
        raise ValueError(f"no committed rebuild {run_id}")
    return store.spark.read.parquet(store.path("rebuild_rows", run_id, attempt))


def skipped_tenants(store: ReportStore, run_id: str) -> DataFrame:
    """Third-party tenants that a committed rebuild left as they were, having no coded store."""
    attempt = store.committed_attempt(run_id, "rebuild")
    if attempt is None:
        raise ValueError(f"no committed rebuild {run_id}")
    return store.spark.read.schema("tenant_id bigint").parquet(store.path("rebuild_skipped", run_id, attempt))


def _write_and_read(store: ReportStore, table: str, df: DataFrame, run_id: str, attempt: str) -> DataFrame:
    store.write(table, df, run_id, attempt, partition_by=())
    return store.spark.read.schema(df.schema).parquet(store.path(table, run_id, attempt))


def current_sources(src: Sources, store: ReportStore) -> Sources:
    """Source tables with each rebuilt tenant's ledger and enrolment swapped in."""
    latest = store.rebuilt_tenants()
    frames = {}
    for name in REPLACED_TABLES:
        schema = TABLES[name]
        new = store._read(f"rebuild_{name}", schema).join(
            latest.select(
                "tenant_id", F.col("rebuild_run_id").alias("run_id"), F.col("rebuild_attempt").alias("attempt")
            ),
            ["tenant_id", "run_id", "attempt"],
            "left_semi",
        )
        old = src[name].join(latest.select("tenant_id"), "tenant_id", "left_anti")
        frames[name] = old.unionByName(new.select(*schema.fieldNames()))
    return src.replace(**frames)


def ledger_counts(src: Sources) -> DataFrame:
    """Per tenant: distinct ledger headers, ledger lines and enrolment rows."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.select("tenant_id", "id").distinct().groupBy("tenant_id").agg(F.count(F.lit(1)).alias(name))

    out = src.tenants.select("tenant_id")
    for df, name in (
        (src.ledger_doc, "ledger_headers"),
        (src.ledger_dtl, "ledger_lines"),
        (src.store_enrolment, "enrolments"),
    ):
        out = out.join(count(df, name), "tenant_id", "left")
    return out.select(
        "tenant_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("ledger_headers", "ledger_lines", "enrolments")],
    )
