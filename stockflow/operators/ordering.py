"""Gap-free record ids in a total order, and bounded export batches.

Ids are assigned in two levels so that no window spans a large tenant: rows
are grouped into buckets that are contiguous runs of the total order (for
movements: feed, then month of business date), and bucket sizes are summed per
tenant into starting offsets over a small table. Neighbouring buckets form
slices, and each slice is numbered on its own. Rows move once for this and stay
together by tenant, so that they can be written by tenant as they are. Ids depend
only on the data, never on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import stage

# Rows with no business date are split into buckets of this many ledger ids.
_NULL_DATE_LEDGER_BUCKET = 4096
# Batches that are numbered together, and rows from which on a slice is full.
_BATCH_BUCKET = 64
SLICE_ROWS = 250_000


def assign_ordered_ids(
    df: DataFrame,
    partition_cols: list[str],
    bucket_cols: list[Column],
    order_cols: list[Column],
    start: DataFrame | None = None,
    id_col: str = "record_id",
) -> DataFrame:
    """Number rows ``start+1, start+2, ...`` per partition in the order of
    ``bucket_cols`` then ``order_cols``.

    ``bucket_cols`` must be non-NULL expressions that are a coarse prefix of
    the order (each bucket a contiguous run). ``start`` holds
    ``partition_cols`` plus ``start`` (missing partitions start at 0). The offsets
    are written first: Spark then knows how few they are, and joins them without
    moving the rows.
    """
    names = [f"_bucket{i}" for i in range(len(bucket_cols))]
    keyed = df.select("*", *[c.alias(n) for c, n in zip(bucket_cols, names)])
    counts = keyed.groupBy(*partition_cols, *names).agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy(*partition_cols)
        .orderBy(*names)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if start is not None:
        offsets = offsets.join(start.select(*partition_cols, "start"), partition_cols, "left")
        offsets = offsets.withColumn("_offset", F.col("_offset") + F.coalesce("start", F.lit(0)))
    sliced = [*partition_cols, "_slice"]
    offsets = offsets.withColumn("_slice", F.floor(F.col("_offset") / SLICE_ROWS))
    offsets = offsets.withColumn("_offset", F.min("_offset").over(Window.partitionBy(*sliced)))
    offsets = stage(offsets.select(*partition_cols, *names, "_slice", "_offset"), "offsets")
    within = Window.partitionBy(*sliced).orderBy(*names, *order_cols)
    return (
        keyed.join(offsets, [*partition_cols, *names])
        .withColumn(id_col, (F.row_number().over(within) + F.col("_offset")).cast("bigint"))
        .drop(*names, "_slice", "_offset")
    )


def _date_buckets() -> list[Column]:
    busi = F.col("busi_date")
    return [
        busi.isNull().cast("int"),
        F.coalesce(F.date_trunc("month", busi), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")),
        F.when(busi.isNull(), F.floor(F.col("ledger_id") / _NULL_DATE_LEDGER_BUCKET)).otherwise(
            F.lit(0)
        ),
    ]


def assign_record_ids(
    records: DataFrame, start: DataFrame | None = None, batch: str | None = None
) -> DataFrame:
    """Per tenant, ids ``start+1..`` by feed order, busi_date (NULLs last), ledger id, code.

    ``records`` need ``tenant_id, feed_rank, busi_date, ledger_id,
    goods_code``; ``start`` is ``(tenant_id, start)``, the highest committed
    id (0 when absent). The number in the column ``batch``, if given, comes before the feed.
    """
    buckets = [F.col("feed_rank"), *_date_buckets()]
    order = [
        F.col("busi_date").asc_nulls_last(),
        F.col("ledger_id").asc(),
        F.col("goods_code").asc_nulls_last(),
    ]
    if batch is not None:
        buckets, order = [F.floor(F.col(batch) / _BATCH_BUCKET)], [F.col(batch), F.col("feed_rank"), *order]
    return assign_ordered_ids(records, ["tenant_id"], buckets, order, start)


def ledger_ranks(records: DataFrame) -> DataFrame:
    """Rank of each distinct ledger id per tenant by (busi_date NULLs last, ledger_id)."""
    keys = records.select("tenant_id", "ledger_id", "busi_date").distinct()
    order = [F.col("busi_date").asc_nulls_last(), F.col("ledger_id").asc()]
    return assign_ordered_ids(keys, ["tenant_id"], _date_buckets(), order, id_col="ledger_rank")


def next_export_batch(records: DataFrame, n: int, salts: int = 16) -> DataFrame:
    """Records of each tenant's ``n`` oldest ledger ids (busi_date NULLs last, then id).

    A ledger id's fan-out records stay together; the rest wait for the next
    batch. Top-n runs in two phases (per tenant and hash salt, then per
    tenant over at most ``n x salts`` candidates) so a large tenant is not
    sorted in one task.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    keys = records.select("tenant_id", "ledger_id", "busi_date").distinct()
    order = [F.col("busi_date").asc_nulls_last(), F.col("ledger_id").asc()]
    salted = keys.withColumn("_salt", F.pmod(F.xxhash64("ledger_id"), F.lit(salts)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("tenant_id", "_salt").orderBy(*order))
    ).filter(F.col("_r") <= n)
    top = first.withColumn(
        "_r", F.row_number().over(Window.partitionBy("tenant_id").orderBy(*order))
    ).filter(F.col("_r") <= n)
    return records.join(top.select("tenant_id", "ledger_id"), ["tenant_id", "ledger_id"], "left_semi")


def plan_export_batches(records: DataFrame, n: int) -> DataFrame:
    """``batch_no = ceil(rank / n)`` for every record, rank as in :func:`ledger_ranks`.

    Equals draining with :func:`next_export_batch` until empty: batch k holds
    the ledger ids ranked ``(k-1)n+1 .. kn``.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    ranks = ledger_ranks(records).select(
        "tenant_id",
        "ledger_id",
        F.ceil(F.col("ledger_rank") / F.lit(n)).cast("int").alias("batch_no"),
    )
    return records.join(ranks, ["tenant_id", "ledger_id"])


def number_by_ranges(rows: DataFrame, groups: list[str], order: list[Column], id_col: str) -> DataFrame:
    """``rows`` numbered from 1 within ``groups`` in the full ``order``.

    Rows are dealt to tasks by sampled ranges of that order, so that a group, or a day,
    that holds nearly all rows is numbered by many tasks. They are written once in order, and
    each range goes on from the counts of those before it. ``groups`` are not NULL.
    """
    by = [*map(F.col, groups), *order]
    place = {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    placed = stage(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumns(place), "ordered")
    ranges = placed.groupBy(*groups, "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy(*groups).orderBy("_range"))
    starts = ranges.select(*groups, "_range", (so_far - F.col("_n") - F.col("_first") + 1).alias("_start"))
    numbered = placed.join(starts, [*groups, "_range"])
    return numbered.select(*rows.columns, (F.col("_row") + F.col("_start")).alias(id_col))
