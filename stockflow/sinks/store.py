"""A report store on a shared file system, made safe for retries without deletes.

Every run writes each output under ``<table>/run_id=<run>/attempt=<attempt>/``
(partitioned by ``tenant_id`` below that) and finally a commit marker under
``commits/``. Readers only see attempts that have a marker, so a run that
stopped before committing leaves nothing visible, and a retry writes a new
attempt beside it; nothing is ever deleted or rewritten in place. Opening
stock is one snapshot per run, movement records an append per run, and the
acknowledgement table is the union of committed runs' acknowledgements.
Ledger rebuilds are stored the same way and replace a tenant's ledger
logically: readers take the latest committed rebuild of a rebuilt tenant
instead of its source rows. A run that sent wrong records is withdrawn by one
more marker, which hides everything it wrote at once.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("tenants", T.ArrayType(T.LongType())),
        T.StructField("withdraws", T.ArrayType(T.StringType())),
    ]
)
PARTITION_FIELDS = [
    T.StructField("run_id", T.StringType()),
    T.StructField("attempt", T.StringType()),
]

# Ids of one tenant that a merge rewrites together.
MERGE_SPAN = 1_000_000


class ReportStore:
    """Committed, retry-safe report tables under ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @staticmethod
    def new_attempt() -> str:
        return uuid.uuid4().hex[:16]

    def path(self, table: str, run_id: str | None = None, attempt: str | None = None) -> str:
        base = f"{self.root}/{table}"
        if run_id is None:
            return base
        return f"{base}/run_id={run_id}/attempt={attempt}"

    # ---- writing -------------------------------------------------------
    def write(
        self,
        table: str,
        df: DataFrame,
        run_id: str,
        attempt: str,
        partition_by: tuple[str, ...] = ("tenant_id",),
        together: bool = False,
    ) -> None:
        """Write one attempt's rows of ``table``; an attempt folder is written once.

        Rows of a partition are brought together first, or every task would write a file to
        each; Spark splits partitions that are too large for one task. ``together`` says that
        few tasks hold rows of any one partition as it is.
        """
        if partition_by and not together:
            df = df.hint("rebalance", *[F.col(name) for name in partition_by])
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table, run_id, attempt))

    def commit(
        self,
        run_id: str,
        attempt: str,
        run_ts: _dt.datetime,
        kind: str = "export",
        tenants: list[int] | None = None,
    ) -> None:
        """Write the commit marker of an attempt; call it after every other write."""
        self._mark(run_id, attempt, kind, run_ts, tenants, None)

    def withdraw(self, run_id: str, kind: str = "export") -> bool:
        """Hide all that a committed run wrote; False if there is no such run to withdraw.

        The marker names the withdrawn attempts and stays as a note of them. No file of any
        run is touched. The run id can be used again.
        """
        marks = self.commits(kind).filter(F.col("run_id") == run_id).select("run_ts").collect()
        if marks:
            attempts = self._read("commits", COMMIT_SCHEMA, "json").filter((F.col("run_id") == run_id) & (F.col("kind") == kind))
            names = [r["attempt"] for r in attempts.filter(F.col("withdraws").isNull()).select("attempt").collect()]
            self._mark(run_id, self.new_attempt(), kind, marks[0]["run_ts"], None, names)
        return bool(marks)

    def _mark(self, run_id: str, attempt: str, kind: str, run_ts, tenants, withdraws) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        marker = self.spark.createDataFrame([(kind, run_ts, now, tenants, withdraws)], COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("errorifexists").json(self.path("commits", run_id, attempt))

    # ---- reading -------------------------------------------------------
    def _read(self, table: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
        full = T.StructType(list(schema.fields) + PARTITION_FIELDS)
        try:
            reader = self.spark.read.schema(full).option("basePath", self.path(table))
            return reader.format(fmt).load(self.path(table))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                # Catalyst drops a relation without rows from the plan, and joins with it.
                return self.spark.createDataFrame([], full).limit(0)
            raise

    def commits(self, kind: str | None = None, withdrawn: bool = False) -> DataFrame:
        """Committed attempts: one per kind and run id (the first to commit), with run_ts.

        ``withdrawn`` gives every committed attempt instead, those of withdrawn runs included.
        """
        marks = self._read("commits", COMMIT_SCHEMA, "json")
        if kind is not None:
            marks = marks.filter(F.col("kind") == kind)
        if withdrawn:
            return marks.filter(F.col("withdraws").isNull())
        run = Window.partitionBy("kind", "run_id")
        hidden = F.flatten(F.collect_list("withdraws").over(run))
        marks = marks.withColumn("_hidden", hidden).filter(F.col("withdraws").isNull() & ~F.array_contains("_hidden", F.col("attempt")))
        first = run.orderBy("committed_at", "attempt")
        return (
            marks.drop("_hidden")
            .withColumn("_n", F.row_number().over(first))
            .filter(F.col("_n") == 1)
            .drop("_n")
        )

    def committed_attempt(self, run_id: str, kind: str = "export") -> str | None:
        """The committed attempt of a ``kind`` of run, if any (reads the small marker table)."""
        rows = self.commits(kind).filter(F.col("run_id") == run_id).select("attempt").collect()
        return rows[0]["attempt"] if rows else None

    def read_committed(
        self, table: str, schema: T.StructType, kind: str | None = None, withdrawn: bool = False
    ) -> DataFrame:
        """Rows of ``table`` from committed attempts only, with run_id and run_ts."""
        marks = self.commits(kind, withdrawn).select("run_id", "attempt", "run_ts", "committed_at")
        return self._read(table, schema).join(marks, ["run_id", "attempt"])

    def read_attempt(self, table: str, schema: T.StructType, run_id: str, attempt: str) -> DataFrame:
        """Rows one attempt wrote (committed or not), for deriving later outputs."""
        full = T.StructType(list(schema.fields))
        return (
            self.spark.read.schema(full)
            .parquet(self.path(table, run_id, attempt))
            .withColumn("run_id", F.lit(run_id))
            .withColumn("attempt", F.lit(attempt))
        )

    # ---- derived state -------------------------------------------------
    def rebuilt_tenants(self) -> DataFrame:
        """``(tenant_id, rebuild_run_id, rebuilt_at)`` of each tenant's latest committed rebuild."""
        marks = self.commits("rebuild").select(
            "run_id", "attempt", "committed_at", F.explode("tenants").alias("tenant_id")
        )
        latest = Window.partitionBy("tenant_id").orderBy(F.col("committed_at").desc(), F.col("run_id").desc())
        return (
            marks.withColumn("_n", F.row_number().over(latest))
            .filter(F.col("_n") == 1)
            .select(
                "tenant_id",
                F.col("run_id").alias("rebuild_run_id"),
                F.col("attempt").alias("rebuild_attempt"),
                F.col("committed_at").alias("rebuilt_at"),
            )
        )

    def acknowledgements(self, ack_schema: T.StructType, exclude_run: str | None = None) -> DataFrame:
        """The acknowledgement table: ``(tenant_id, ledger_id, first_run_id)``.

        Union of committed export runs' acknowledgements, first run kept per
        ledger id; opening entries are dropped (every run reopens them) and
        so are entries made before the tenant's latest rebuild.
        """
        acks = self.read_committed("acks", ack_schema, "export").filter(~F.col("is_opening"))
        if exclude_run is not None:
            acks = acks.filter(F.col("run_id") != exclude_run)
        rebuilt = self.rebuilt_tenants().select("tenant_id", "rebuilt_at")
        acks = acks.join(rebuilt, "tenant_id", "left").filter(
            F.col("rebuilt_at").isNull() | (F.col("committed_at") > F.col("rebuilt_at"))
        )
        # Earliest committed run per ledger id, aggregated map-side before the shuffle.
        first = acks.groupBy("tenant_id", "ledger_id").agg(F.min(F.struct("committed_at", "run_id")).alias("_first"))
        return first.select("tenant_id", "ledger_id", F.col("_first.run_id").alias("first_run_id"))


def merge_into(
    store: ReportStore,
    table: str,
    staged: DataFrame,
    keys: list[str],
    version_id: str,
    span: int = MERGE_SPAN,
) -> DataFrame:
    """Upsert ``staged`` into the keyed table ``table`` as a new committed version.

    A staged row replaces the one with its key, if any; all others stay. The first of
    ``keys`` is the tenant and the last an integer id. Rows are kept by tenant and range of
    ``span`` ids, and a version holds only the ranges that staged keys fall into, so a merge
    rewrites nothing else; ``span`` has to stay the same for a table. A version id already
    committed is not merged again, so repeating a merge never duplicates rows. Returns the
    current rows.
    """
    schema, kind = staged.schema, f"merge:{table}"
    if store.committed_attempt(version_id, kind) is None:
        attempt = store.new_attempt()
        part = [keys[0], "id_range"]
        ranged = staged.withColumn("id_range", F.col(keys[-1]) - F.pmod(keys[-1], F.lit(span).cast("long")))
        store.write(f"{table}_ranges", ranged.select(*part).distinct(), version_id, attempt, partition_by=())
        touched = store.spark.read.schema(_ranges(schema, keys[0])).parquet(store.path(f"{table}_ranges", version_id, attempt))
        kept = _current_rows(store, table, schema, keys[0]).join(touched, part, "left_semi")
        merged = kept.join(staged.select(*keys).distinct(), keys, "left_anti").unionByName(ranged)
        store.write(table, merged, version_id, attempt, partition_by=tuple(part))
        store.commit(version_id, attempt, _dt.datetime(1970, 1, 1), kind=kind)
    return merged_rows(store, table, schema, keys[0])


def merged_rows(store: ReportStore, table: str, schema: T.StructType, tenant: str = "tenant_id") -> DataFrame:
    """The current rows of a table that :func:`merge_into` has written."""
    return _current_rows(store, table, schema, tenant).select(*schema.fieldNames())


def _ranges(schema: T.StructType, tenant: str) -> T.StructType:
    return T.StructType([schema[tenant], T.StructField("id_range", T.LongType())])


def _current_rows(store: ReportStore, table: str, schema: T.StructType, tenant: str) -> DataFrame:
    """Each id range as the last version that touched it wrote it, with ``id_range``."""
    part = [tenant, "id_range"]
    touched = store.read_committed(f"{table}_ranges", _ranges(schema, tenant), f"merge:{table}")
    latest = touched.groupBy(*part).agg(F.max(F.struct("committed_at", "run_id", "attempt")).alias("_last"))
    latest = latest.select(*part, "_last.run_id", "_last.attempt")
    rows = store._read(table, T.StructType([*schema.fields, T.StructField("id_range", T.LongType())]))
    return rows.join(latest, [*part, "run_id", "attempt"], "left_semi").drop("run_id", "attempt")
