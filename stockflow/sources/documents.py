"""Business documents kept in bucketed tables, so that no run shuffles them again.

Every export links pending ledger rows to all document lines and headers. Documents hardly
change once they are written, so they are laid out by the key of that join once. Runs that
read them from here move only their own ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.tables import Sources

DOCUMENT_TABLES = ("doc_lines", "doc_headers")
DOCUMENT_KEY = ("tenant_id", "family", "id")


def land_documents(src: Sources, folder: str, name: str, buckets: int | None = None) -> None:
    """Add the documents of ``src`` to the tables ``<name>_doc_lines`` and ``<name>_doc_headers``.

    Their files are under ``folder``, which the whole cluster has to share. A document that a
    table has already is not added again, so a landing that was stopped can be repeated, and
    later ones can pass the whole tables; a changed document keeps its landed form.
    ``buckets`` counts for new tables. It defaults to ``spark.sql.shuffle.partitions``; with
    fewer, runs use no more tasks than there are buckets to link documents.
    """
    spark = src.spark
    for table in DOCUMENT_TABLES:
        target, rows = f"{name}_{table}", src[table]
        count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if spark.catalog.tableExists(target):
            count = _buckets(spark, target)
            rows = rows.join(spark.table(target).select(*DOCUMENT_KEY), list(DOCUMENT_KEY), "left_anti").select(*rows.columns)
        # One task writes all of a bucket, so that each landing adds one file to it.
        writer = rows.repartition(count, *DOCUMENT_KEY).write.mode("append").format("parquet").option("path", f"{folder}/{target}")
        writer.bucketBy(count, *DOCUMENT_KEY).sortBy(*DOCUMENT_KEY).saveAsTable(target)


def landed_documents(src: Sources, name: str) -> Sources:
    """``src`` with its documents read from the tables that :func:`land_documents` wrote."""
    return src.replace(**{table: src.spark.table(f"{name}_{table}") for table in DOCUMENT_TABLES})


def _buckets(spark: SparkSession, table: str) -> int:
    details: DataFrame = spark.sql(f"DESCRIBE EXTENDED {table}")
    return int(details.filter("col_name = 'Num Buckets'").first()["data_type"])
