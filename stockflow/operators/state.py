"""Incremental export state: reopening opening stock and acknowledging what was sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.config import OPENING_ENTITY
from stockflow.operators.scope import distinct_ledger


def is_opening() -> F.Column:
    """Opening-stock ledger row: ``source_entity`` exactly 'InitStqtyLst'."""
    return F.col("source_entity").eqNullSafe(OPENING_ENTITY)


def reopen_opening_stock(ledger: DataFrame) -> DataFrame:
    """The ledger with every opening-stock row marked not yet reported.

    Opening stock is resent on every run; movement rows keep their flag.
    """
    return ledger.withColumn(
        "yb_complete_flag", F.when(is_opening(), F.lit(False)).otherwise(F.col("yb_complete_flag"))
    )


def acknowledge_exported(ledger: DataFrame, acknowledged: DataFrame) -> DataFrame:
    """Ledger flags after a run: true for every ledger id the run wrote a record for.

    ``acknowledged`` holds ``(tenant_id, ledger_id)`` (repeats allowed).
    Other opening rows read false (they were reopened); all other rows keep
    their flag and stay pending when it is not true.
    """
    rows = distinct_ledger(reopen_opening_stock(ledger)).select(
        "tenant_id", F.col("id").alias("ledger_id"), "yb_complete_flag"
    )
    sent = acknowledged.select("tenant_id", "ledger_id").distinct().withColumn("_sent", F.lit(True))
    return rows.join(sent, ["tenant_id", "ledger_id"], "left").select(
        "tenant_id",
        "ledger_id",
        F.when(F.col("_sent"), F.lit(True)).otherwise(F.col("yb_complete_flag")).alias("yb_complete_flag"),
    )


def merge_acknowledgements(
    existing: DataFrame | None, run_acks: DataFrame, run_id: str
) -> DataFrame:
    """Upsert one run's acknowledged ledger ids into the acknowledgement table.

    ``existing`` is ``(tenant_id, ledger_id, first_run_id)`` of earlier runs,
    with opening entries already removed; an id already present keeps its
    first run, a new one takes ``run_id``. Merging the same run twice gives
    the same table.
    """
    new = run_acks.select("tenant_id", "ledger_id").distinct().withColumn("first_run_id", F.lit(run_id))
    if existing is None:
        return new
    kept = existing.select("tenant_id", "ledger_id", "first_run_id")
    return kept.unionByName(new.join(kept, ["tenant_id", "ledger_id"], "left_anti"))
