"""Compares what a receiver holds with what was sent, record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["tenant_id", "record_id"]


def reconcile(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Records that are lost, unknown, altered or repeated in ``received``, with the reason.

    ``sent`` has one row for each ``tenant_id`` and ``record_id``; ``received`` may be any table
    with the same columns. Empty and missing text count as equal, as some databases keep no
    empty text; all else is compared as stored. ``sent`` and ``received`` in the result count
    rows. ``changed`` names, in ascending order, the columns in which any received row differs.
    Received rows without an id are unknown, one result row for each tenant.
    """
    columns = sorted(set(sent.columns) - set(KEY))
    text = {name for name, kind in sent.dtypes if kind == "string"}

    def values(side: str):
        return F.struct(*[(F.nullif(c, F.lit("")) if c in text else F.col(c)).alias(c) for c in columns]).alias(side)

    both = sent.select(*KEY, values("_sent")).join(received.select(*KEY, values("_received")), KEY, "full")
    compared = F.col("_sent").isNotNull() & F.col("_received").isNotNull()
    differs = [F.max(compared & ~F.col(f"_sent.{c}").eqNullSafe(F.col(f"_received.{c}"))).alias(f"_{i}") for i, c in enumerate(columns)]
    counted = both.groupBy(*KEY).agg(
        F.count_if(F.col("_received").isNotNull()).alias("received"), F.max(F.col("_sent").isNotNull()).cast("bigint").alias("sent"), *differs
    )
    changed = F.array_compact(F.array(*[F.when(F.col(f"_{i}"), F.lit(c)) for i, c in enumerate(columns)]))
    problem = (
        F.when(F.col("received") == 0, "lost").when(F.col("sent") == 0, "unknown").when(F.size("changed") > 0, "altered")
    ).otherwise("repeated")
    found = counted.withColumn("changed", changed).filter("sent = 0 or received != 1 or size(changed) > 0")
    return found.select(*KEY, problem.alias("problem"), "sent", "received", "changed")
