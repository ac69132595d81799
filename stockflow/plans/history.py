"""What was sent by, and what was left after, each committed export run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators import scope, state
from stockflow.plans.export import ACK_SCHEMA
from stockflow.sinks.store import ReportStore
from stockflow.sources.tables import Sources


def acknowledged_history(src: Sources, store: ReportStore, seen_before: DataFrame) -> DataFrame:
    """Ledger rows sent, sent again and still pending, per exported tenant and committed run.

    ``seen_before`` gives each ``run_id`` the ``create_time`` from which on it saw no ledger
    rows (NULL: it saw all); a run sees all that earlier ones did. Opening rows are sent in
    every run, so they are pending after a run that did not send them. Other rows are pending
    until a run sends them. Runs that never committed count for nothing.

    Each ledger row is counted once, at the run that first saw it and at the one that sent
    it, and the counts are then summed up over the runs.
    """
    order = Window.orderBy("committed_at", "run_id")
    runs = store.commits("export").select("run_id", "committed_at").withColumn("n", F.row_number().over(order)).drop("committed_at")
    # One row for each run: small, as the table of commits is.
    runs = runs.join(seen_before.select("run_id", F.col("seen_before").alias("until")), "run_id", "left")
    key = ["tenant_id", "ledger_id"]
    exported = scope.exported_tenants(src.tenants).select("tenant_id")
    ledger = scope.distinct_ledger(src.ledger_doc).join(exported, "tenant_id", "left_semi").select(
        "tenant_id",
        F.col("id").alias("ledger_id"),
        "create_time",
        (F.col("status") == 1).alias("active"),
        state.is_opening().alias("opening"),
        F.col("yb_complete_flag").eqNullSafe(True).alias("reported"),
    )
    cuts = F.array(*[F.struct(F.lit(r["n"]).alias("n"), F.lit(r["until"]).alias("until")) for r in runs.orderBy("n").collect()])
    seen = F.filter(cuts, lambda r: r["until"].isNull() | (F.col("create_time") < r["until"]))
    ledger = ledger.withColumn("seen", F.get(seen, F.lit(0))["n"])

    sent = store.read_committed("acks", ACK_SCHEMA, "export").select(*key, "run_id").distinct().join(runs.select("run_id", "n"), "run_id")
    sent = sent.withColumn("first", F.min("n").over(Window.partitionBy(*key))).join(ledger, key)
    again = F.col("opening") & (F.col("reported") | (F.col("first") < F.col("n")))
    by_run = sent.groupBy("tenant_id", "n").agg(
        F.count(F.lit(1)).alias("acknowledged"),
        F.count(F.when(again, 1)).alias("resent_opening"),
        F.count(F.when(F.col("opening") & F.col("active"), 1)).alias("opened"),
    )
    # Rows become pending when first seen; other than opening rows, they cease to be when sent.
    waiting = ledger.filter("active and seen is not null and (opening or not reported)")
    arrived = waiting.groupBy("tenant_id", F.col("seen").alias("n")).agg(F.count(F.lit(1)).alias("change"))
    done = sent.filter("n = first and active and not opening and not reported")
    left = done.groupBy("tenant_id", "n").agg((-F.count(F.lit(1))).alias("change"))
    changes = arrived.unionByName(left).groupBy("tenant_id", "n").agg(F.sum("change").alias("change"))

    grid = exported.join(runs.select("run_id", "n"), how="cross")
    so_far = Window.partitionBy("tenant_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    counted = grid.join(by_run, ["tenant_id", "n"], "left").join(changes, ["tenant_id", "n"], "left").fillna(0)
    pending = F.sum("change").over(so_far) - F.col("opened")
    return counted.select("tenant_id", "run_id", "acknowledged", "resent_opening", pending.alias("pending"))
