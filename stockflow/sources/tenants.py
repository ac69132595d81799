"""The tenant manifest, server routing and per-tenant extraction.

A tenant lives in its own database schema on one of several source servers.
The manifest names each tenant's schema and server; ``route_tenants`` assigns
the server, and ``read_tenant_table_jdbc`` lands one table for many tenants as
a single DataFrame with ``tenant_id`` added.
"""

from __future__ import annotations

from collections.abc import Mapping
from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.schemas import TABLES
from stockflow.sources.tables import read_table

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("tenant_id", T.LongType(), False),
        T.StructField("schema_name", T.StringType(), False),
        T.StructField("db_name", T.StringType(), False),
        T.StructField("login_url", T.StringType(), True),
    ]
)

# Files of a table whose schemas are read at the same time.
FOOTER_READERS = 16

# Server names that have their own connection; any other value goes to 'other'.
KNOWN_ROUTES = ("db1", "db2")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless UTF-8 manifest ``tenant_id,schema_name,db_name,login_url``.

    A malformed line fails the whole read (``FAILFAST``) rather than leaving a
    partial tenant list, whichever columns are read.
    """
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("columnPruning", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def route_tenants(tenants: DataFrame) -> DataFrame:
    """Add ``route``: the exact server name for known servers, else 'other'."""
    db = F.col("db_name")
    route = F.lit("other")
    for name in reversed(KNOWN_ROUTES):
        route = F.when(db == F.lit(name), F.lit(name)).otherwise(route)
    return tenants.withColumn("route", route)


def check_schema(df: DataFrame, name: str) -> None:
    """Raise when a table's stored columns differ in name or type from its declaration."""
    declared = {f.name: f.dataType for f in TABLES[name].fields}
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = sorted(set(declared) - set(actual))
    wrong = sorted(c for c in declared if c in actual and actual[c] != declared[c])
    if missing or wrong:
        raise ValueError(f"table {name}: missing columns {missing}, wrong types {wrong}")


def check_files(spark: SparkSession, path: str, name: str) -> None:
    """Raise when any file of the table at ``path`` differs from the declaration of ``name``.

    Spark takes a table's schema from one of its files, so each file's is read on its own.
    """
    stored = spark.read.parquet(path)
    check_schema(stored, name)
    files = stored.inputFiles()
    if len(files) < 2:
        return

    def check(file: str) -> None:
        try:
            check_schema(spark.read.option("basePath", path).parquet(unquote(file)), name)
        except ValueError as err:
            raise ValueError(f"{err} in {file}") from err

    with ThreadPool(min(FOOTER_READERS, len(files))) as pool:
        for _ in pool.imap_unordered(check, files):
            pass


def load_tenant_sources(
    spark: SparkSession, root: str, tables: tuple[str, ...] | None = None
) -> DataFrame:
    """Validate every tenant table under ``root`` and return the routed manifest.

    The stored schema of every file of a table (the Parquet footer only) is compared
    with its declaration; any mismatch or a NULL tenant id in the manifest fails the
    load. Returns one row per tenant: ``tenant_id, schema_name, db_name,
    login_url, route``.
    """
    for name in tables or tuple(TABLES):
        check_files(spark, f"{root.rstrip('/')}/{name}.parquet", name)
    manifest = read_table(spark, root, "tenants").select(
        "tenant_id", "schema_name", "db_name", "login_url"
    )
    checked = manifest.withColumn(
        "tenant_id",
        F.when(F.col("tenant_id").isNotNull(), F.col("tenant_id")).otherwise(
            F.raise_error(F.lit("manifest row without tenant_id"))
        ).cast("bigint"),
    )
    return route_tenants(checked)


def read_tenant_table_jdbc(
    spark: SparkSession,
    manifest_rows: list,
    table: str,
    urls: Mapping[str, str],
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = "id",
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Land one table of many tenants from their JDBC servers as one DataFrame.

    ``manifest_rows`` are rows of :func:`route_tenants` (``tenant_id``,
    ``schema_name``, ``route``); ``urls`` maps a route to its JDBC URL. Each
    tenant's table is read in ``num_partitions`` ranges of
    ``partition_column`` when ``bounds`` are given, cast to the declared
    schema, stamped with its ``tenant_id`` and unioned by name. Land the
    result as Parquet partitioned by ``tenant_id`` before running reports, so
    a run has a fixed input.
    """
    schema = TABLES[table]
    props = dict(properties or {})
    parts = []
    for row in manifest_rows:
        url = urls[row["route"]]
        reader = spark.read.format("jdbc").option("url", url).options(**props)
        reader = reader.option("dbtable", f"{row['schema_name']}.{table}")
        if partition_column and bounds:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", str(bounds[0]))
                .option("upperBound", str(bounds[1]))
                .option("numPartitions", str(num_partitions))
            )
        df = reader.load()
        cols = []
        for field in schema.fields:
            if field.name == "tenant_id":
                cols.append(F.lit(row["tenant_id"]).cast("bigint").alias("tenant_id"))
            else:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        parts.append(df.select(*cols))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
