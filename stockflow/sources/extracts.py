"""Tenant tables that were landed tenant by tenant, some of which may be unreadable.

``<folder>/<table>.parquet/tenant_id=<id>/`` holds the rows that one tenant has in a table.
A tenant without such a folder has no rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from stockflow.schemas import TABLES
from stockflow.sources.tables import Sources, read_table

#: Tables that an export reads besides the tenants themselves.
EXTRACT_TABLES = (
    "store_master", "supply_master", "goods_master", "lot_master", "goods_mapping",
    "store_enrolment", "ledger_doc", "ledger_dtl", "doc_headers", "doc_lines",
)
CAUSE_LENGTH = 300


class Failure(NamedTuple):
    """A tenant's extract of a table that could not be read, and why."""

    tenant_id: int
    table_name: str
    cause: str


def write_extracts(src: Sources, folder: str, tables: Iterable[str] = EXTRACT_TABLES) -> None:
    """Land each tenant's rows of each table in a folder of their own."""
    for name in tables:
        src[name].repartition("tenant_id", F.pmod(F.xxhash64("id" if "id" in src[name].columns else "goods_id"), F.lit(8))).write.partitionBy("tenant_id").parquet(f"{folder}/{name}.parquet")


def _read_all(table: DataFrame, tenants: list[int]) -> str | None:
    """Read every value of some tenants; the cause if that fails."""
    columns = [F.count(c) for c in table.columns]
    try:
        table.filter(F.col("tenant_id").isin(tenants)).agg(*columns).collect()
    except (PySparkException, Py4JJavaError) as error:
        lines = [line for line in str(error).splitlines() if line.strip()]
        return next((line for line in lines if "Caused by" in line), lines[0])[:CAUSE_LENGTH]
    return None


def find_failures(spark: SparkSession, folder: str, tenants: list[int], tables: Iterable[str] = EXTRACT_TABLES) -> list[Failure]:
    """Read all extracts once and return those that fail.

    All tenants' extracts of a table are read together. Where that fails, halves of them are
    tried, until each failing tenant stands alone.
    """
    found = []
    for name in tables:
        table, groups = read_table(spark, folder, name), [tenants] if tenants else []
        while groups:
            group = groups.pop()
            cause = _read_all(table, group)
            if cause and len(group) == 1:
                found.append(Failure(group[0], name, cause))
            elif cause:
                groups += [group[: len(group) // 2], group[len(group) // 2 :]]
    return found


def read_extracts(spark: SparkSession, folder: str, tenants: DataFrame, failures: Iterable[Failure]) -> Sources:
    """The tables of all tenants without a failure; no other tenant's files are opened."""
    failed = sorted({f.tenant_id for f in failures})
    kept = ~F.col("tenant_id").isin(failed)
    frames = {name: read_table(spark, folder, name).filter(kept).select(*TABLES[name].fieldNames()) for name in EXTRACT_TABLES}
    return Sources(spark, None, frames | {"tenants": tenants.filter(kept)})
