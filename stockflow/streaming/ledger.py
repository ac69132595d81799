"""Streaming ingestion of the ledger and a continuously running movement export.

Ledger rows arrive in any order, some months after they were written and some
twice. No row is dropped for lateness: each micro-batch is compared with the
rows already landed, of which only those written on the same days are read,
since the two copies of a row share their ``create_time``.

The export stream evaluates each micro-batch of new ledger rows, together
with rows that earlier batches could not report yet, against the whole
master, scope and document tables with the same plan as the batch export.
Rows reported by an earlier batch are skipped; rows still without a record
are carried to the next batch, so a row that becomes reportable later is
sent then. Each batch's output is written under its batch id and committed
with a marker, so a restart from the checkpoint neither repeats nor loses
records.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockflow.config import RunConfig
from stockflow.operators import movements, scope
from stockflow.schemas import DEC, I, L, S, TABLES, TS
from stockflow.sinks.store import ReportStore
from stockflow.sources.tables import Sources

LANDED_SCHEMA = T.StructType([*TABLES["ledger_doc"].fields, T.StructField("create_day", T.StringType())])
FEED_COLUMNS = [
    "tenant_id",
    "ledger_id",
    "bill_type",
    "busi_date",
    "document_code",
    "goods_code",
    "erp_goods_code",
    "retail_code",
    "supply_name",
    "goods_qty",
    "unit_price",
    "money",
    "feed",
]


def read_ledger_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of ledger files under ``path`` with the declared schema."""
    reader = spark.readStream.schema(TABLES["ledger_doc"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def land_batch(store: ReportStore, batch: DataFrame, batch_id: int) -> None:
    """Land the rows of one micro-batch that are not there yet; idempotent per batch id."""
    run_id = f"land-{batch_id:012d}"
    if store.committed_attempt(run_id, "land") is not None:
        return
    day = F.coalesce(F.date_format("create_time", "yyyy-MM-dd"), F.lit("none"))
    rows = batch.select(*TABLES["ledger_doc"].fieldNames(), day.alias("create_day"))
    days = [r["create_day"] for r in rows.select("create_day").distinct().collect()]
    landed = store.read_committed("landed", LANDED_SCHEMA, "land").filter(F.col("create_day").isin(days))
    new = rows.dropDuplicates(["tenant_id", "id"]).join(landed.select("tenant_id", "id"), ["tenant_id", "id"], "left_anti")
    attempt = store.new_attempt()
    new = new.select(*LANDED_SCHEMA.fieldNames()).repartition("create_day", F.pmod(F.xxhash64("id"), F.lit(8)))
    store.write("landed", new, run_id, attempt, partition_by=("create_day",))
    store.commit(run_id, attempt, _dt.datetime(1970, 1, 1), kind="land")


def land_ledger(stream: DataFrame, store: ReportStore, checkpoint: str) -> StreamingQuery:
    """Land each ledger row once until the source is drained, also across restarts."""
    return (
        stream.writeStream.foreachBatch(lambda batch, batch_id: land_batch(store, batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def landed_ledger(store: ReportStore) -> DataFrame:
    """The landed ledger (only batches the stream committed)."""
    return store.read_committed("landed", LANDED_SCHEMA, "land").select(*TABLES["ledger_doc"].fieldNames())


def _pending_carry(ledger: DataFrame, cfg: RunConfig, src: Sources) -> DataFrame:
    """Rows that could still be reported later: active, unreported retail rows of a
    known family for exported tenants (master data decides the rest)."""
    rows = ledger.filter(scope.pending_predicate(retail_only=True) & movements.ledger_family().isNotNull())
    return rows.join(scope.exported_tenants(src.tenants, cfg.default_vendor).select("tenant_id"), "tenant_id", "left_semi")


def export_batch(src: Sources, store: ReportStore, cfg: RunConfig, batch: DataFrame, batch_id: int) -> None:
    """Export one micro-batch of ledger rows (see the module text); idempotent per batch id."""
    run_id = f"stream-{batch_id:012d}"
    if store.committed_attempt(run_id, "stream") is not None:
        return
    schema = TABLES["ledger_doc"]
    latest = store.commits("stream").agg(F.max("run_id").alias("run_id"))
    carried = (
        store.read_committed("stream_pending", schema, "stream")
        .join(latest, "run_id", "left_semi")
        .select(*schema.fieldNames())
    )
    arrived = batch.select(*schema.fieldNames()).unionByName(carried)
    # Records sent by earlier batches grow without bound, so they are only
    # probed with this batch's keys (a small side that can be broadcast)
    # rather than shuffled whole on every batch.
    keys = arrived.select("tenant_id", "id").distinct()
    sent = (
        store.read_committed("stream_records", _record_schema(), "stream")
        .select("tenant_id", F.col("ledger_id").alias("id"))
        .join(keys, ["tenant_id", "id"], "left_semi")
        .distinct()
    )
    candidates = arrived.join(sent, ["tenant_id", "id"], "left_anti")
    candidates = _pending_carry(candidates, cfg, src).dropDuplicates(["tenant_id", "id"])
    attempt = store.new_attempt()
    store.write("stream_candidates", candidates, run_id, attempt)
    staged = store.read_attempt("stream_candidates", schema, run_id, attempt).select(*schema.fieldNames())
    records = movements.export_movements(src, cfg, ledger=staged, pending_first=True)
    store.write("stream_records", records, run_id, attempt)
    written = store.read_attempt("stream_records", _record_schema(), run_id, attempt)
    still = staged.join(
        written.select("tenant_id", F.col("ledger_id").alias("id")).distinct(), ["tenant_id", "id"], "left_anti"
    )
    store.write("stream_pending", still, run_id, attempt)
    store.commit(run_id, attempt, cfg.run_ts, kind="stream")


def _record_schema() -> T.StructType:
    types = {
        "tenant_id": L, "ledger_id": L, "bill_type": I, "busi_date": TS, "document_code": S,
        "goods_code": S, "erp_goods_code": S, "retail_code": S, "supply_name": S,
        "goods_qty": DEC, "unit_price": DEC, "money": DEC, "feed": S,
    }
    return T.StructType([T.StructField(c, types[c]) for c in FEED_COLUMNS])


def start_export_stream(
    src: Sources,
    store: ReportStore,
    stream: DataFrame,
    checkpoint: str,
    cfg: RunConfig = RunConfig(),
) -> StreamingQuery:
    """Run the movement export over a ledger stream until the source is drained."""
    return (
        stream.writeStream.foreachBatch(lambda batch, batch_id: export_batch(src, store, cfg, batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def streamed_records(store: ReportStore) -> DataFrame:
    """Every committed record of the export stream, in the feed columns."""
    return store.read_committed("stream_records", _record_schema(), "stream").select(*FEED_COLUMNS)
