"""Spark session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that change results or plan quality. Time zone and datetime
# rebase modes keep old lot dates (years 1000-1582) exact; AQE re-plans joins
# from measured sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the settings above on a running session (they are all runtime SQL conf)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``; raises when the session names none, so
    a job never falls back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    For inputs that a later step reads more than once (numbering reads its
    input for group counts and again to number), so the upstream plan runs
    once and the lineage is cut.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
