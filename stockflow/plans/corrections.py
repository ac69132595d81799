"""Corrects what was reported after its source data was changed or cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.config import RunConfig
from stockflow.operators import movements, ordering, records
from stockflow.plans import export
from stockflow.sinks.store import ReportStore
from stockflow.sources.tables import Sources

KEY = ["tenant_id", "ledger_id"]


def correct_reported(src: Sources, store: ReportStore, cfg: RunConfig) -> DataFrame:
    """Withdraw outdated movement records and send what replaces them, in one commit.

    Each reported ledger row's records are compared, repeats counted, with those it would
    give if it were still pending. If any differ, all its old records are withdrawn and all
    new ones, possibly none, are sent under new ids. The ledger row stays acknowledged. Ledger
    rows never reported wait for the next export. A second correction over the same tables
    finds nothing to change, and a run id that has committed is not run again. Returns
    :func:`corrections` of the run.
    """
    if not cfg.run_id:
        raise ValueError("a correction needs a run_id")
    if store.committed_attempt(cfg.run_id) is None:
        _correct(src, store, cfg, store.new_attempt())
    return corrections(store, cfg.run_id)


def _correct(src: Sources, store: ReportStore, cfg: RunConfig, attempt: str) -> None:
    spark, run_id = store.spark, cfg.run_id
    current = export.committed_movement_records(store)
    reported = current.select("tenant_id", F.col("ledger_id").alias("id")).distinct()
    ledger = src.ledger_doc.join(reported, ["tenant_id", "id"], "left_semi").withColumn("yb_complete_flag", F.lit(False))
    rows = movements.movement_rows(src, cfg, ledger=ledger, pending_first=True).filter("reject_field is null")
    store.write("staged", rows, run_id, attempt, partition_by=())
    staged = spark.read.schema(rows.schema).parquet(store.path("staged", run_id, attempt))

    unnumbered = staged.withColumn("record_id", F.lit(None).cast("bigint"))
    changed = _changed(current, records.to_movement_records(unnumbered, src, cfg.run_date), store, cfg)
    openings = export.opening_ids(src)
    acks = changed.join(openings, KEY, "left").select(*KEY, F.coalesce("_opening", F.lit(False)).alias("is_opening"))
    store.write("acks", acks, run_id, attempt)
    changed = store.read_attempt("acks", export.ACK_SCHEMA, run_id, attempt).select(*KEY)

    outdated = current.join(changed, KEY, "left_semi").select("tenant_id", "ledger_id", "id")
    store.write("replaced", outdated, run_id, attempt)
    numbered = ordering.assign_record_ids(staged.join(changed, KEY, "left_semi"), export.highest_committed_ids(store))
    store.write("movements", records.to_movement_records(numbered, src, cfg.run_date), run_id, attempt)
    written = store.read_attempt("movements", export.MOVEMENT_RECORD_SCHEMA, run_id, attempt)
    store.write("highwater", written.groupBy("tenant_id").agg(F.max("id").alias("max_record_id")), run_id, attempt)
    store.commit(run_id, attempt, cfg.run_ts, kind="export")


def _changed(old: DataFrame, new: DataFrame, store: ReportStore, cfg: RunConfig) -> DataFrame:
    """Ledger rows whose old and new records differ in more than their ids.

    A lot without a production date gets that of the run, so the date of any run counts as none.
    """
    # One row for each run.
    runs = [r["run_ts"].date() for r in store.commits("export").select("run_ts").distinct().collect()]
    made = F.when(~F.col("prod_date").isin(*runs, cfg.run_date), F.col("prod_date")).alias("prod_date")
    compared = [made if n == "prod_date" else F.col(n) for n in new.columns if n != "id"]
    both = old.select(*compared, F.lit(1).alias("_side")).unionByName(new.select(*compared, F.lit(-1).alias("_side")))
    names = [n for n in both.columns if n != "_side"]
    return both.groupBy(*names).agg(F.sum("_side").alias("_left")).filter("_left != 0").select(*KEY).distinct()


def corrections(store: ReportStore, run_id: str) -> DataFrame:
    """Records that a committed correction withdrew and sent, told apart by ``action``."""
    records_of_all = store.read_committed("movements", export.MOVEMENT_RECORD_SCHEMA, "export")
    replaced = store.read_committed("replaced", export.REPLACED_SCHEMA, "export").filter(F.col("run_id") == run_id)
    old = records_of_all.join(replaced.select("tenant_id", "id"), ["tenant_id", "id"], "left_semi")
    new = records_of_all.filter(F.col("run_id") == run_id)
    values = ["ledger_id", "feed", "bill_type", "goods_code", "goods_qty", "money"]

    def part(rows: DataFrame, action: str) -> DataFrame:
        return rows.select("tenant_id", F.col("id").alias("record_id"), F.lit(action).alias("action"), *values)

    return part(old, "withdraw").unionByName(part(new, "send"))
