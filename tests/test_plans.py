"""Plan-shape checks: the properties that keep the jobs fast on large tables.

Each test plans a job over the smallest tables without running it and reads
the formatted physical plan.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from stockflow import jobs
from stockflow.operators import rebuild
from stockflow.sources.tables import load_sources

from .conftest import tables_root

# Jobs that return a plan (some after staging the rows they number).
PLANNED_JOBS = [
    "export_movements",
    "export_opening_stock",
    "export_sale",
    "opening_records",
    "movement_records",
    "assign_record_ids",
    "next_export_batch",
    "drain_export_batches",
    "retail_settlement_records",
    "export_rejects",
    "pending_backlog_by_reason",
    "orphan_ledger_links",
    "fanout_report",
    "classify_movements",
    "attach_source_documents",
    "enrich_movements",
    "rebuild_ledger",
    "build_ledger",
    "rebuild_rejects",
    "derive_settlement",
    "normalize_amounts",
    "normalize_text_amounts",
    "repair_lot_dates",
]


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans(plan: str, table: str) -> list[str]:
    """The formatted blocks of every Parquet scan of ``table``."""
    blocks = re.split(r"\n(?=\(\d+\) )", plan)
    return [b for b in blocks if b.split("\n", 1)[0].startswith(tuple(f"({i}) Scan parquet" for i in range(1000)))
            and f"/{table}.parquet" in b]


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_plan_has_no_python_and_no_single_partition(spark, name):
    plan = formatted_plan(getattr(jobs, name)(spark, tables_root("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    # A global sort or window would funnel every row through one task.
    assert "SinglePartition" not in plan


def test_single_feed_reads_only_its_sources(spark):
    plan = formatted_plan(jobs.export_sale(spark, tables_root("sf0.001")))
    ledger = scans(plan, "ledger_doc")
    assert ledger and all("EqualTo(come_from,ResaDoc)" in b for b in ledger)
    lines = scans(plan, "doc_lines")
    assert len(lines) == 1
    assert "rsa_resa" in lines[0] and "pur_purchase" not in lines[0]


def test_every_table_is_scanned_once_per_movement_export(spark):
    plan = formatted_plan(jobs.export_movements(spark, tables_root("sf0.001")))
    for table in ("ledger_doc", "doc_lines", "doc_headers"):
        assert len(scans(plan, table)) == 1, table


def test_rebuild_reads_documents_once(spark):
    rows = rebuild.rebuild_feed_rows(load_sources(spark, tables_root("sf0.001")), "auto", jobs.DEFAULT_RUN)
    plan = formatted_plan(rebuild.rebuild_ledger(rows))
    assert not re.search("EvalPython|InPandas|SinglePartition", plan)
    assert len(scans(plan, "doc_lines")) == 1
    assert len(scans(plan, "doc_headers")) == 1


def test_scans_read_only_needed_columns(spark):
    plan = formatted_plan(jobs.export_sale(spark, tables_root("sf0.001")))
    (lines,) = scans(plan, "doc_lines")
    read = re.search(r"ReadSchema: struct<(.*)>", lines).group(1)
    assert "sk_amount_money" not in read and "pack_name" not in read


def test_opening_stock_reads_the_ledger_once(spark):
    plan = formatted_plan(jobs.export_opening_stock(spark, tables_root("sf0.001")))
    assert len(scans(plan, "ledger_doc")) == 1
    assert len(scans(plan, "ledger_dtl")) == 1


def test_ledger_is_shuffled_once_before_the_line_join(spark):
    # With broadcasts off, as for large tables, removing ledger copies and the
    # join to document lines must share the ledger's single shuffle.
    before = {k: spark.conf.get(k) for k in (
        "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for key in before:
            spark.conf.set(key, "-1")
        plan = formatted_plan(jobs.attach_source_documents(spark, tables_root("sf0.001")))
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    shuffles = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    keys = [tuple(re.sub(r"#\d+L?", "", k.strip()) for k in s.split(",")[:-1]) for s in shuffles]
    line_key = ("tenant_id", "_link_family", "source_id")
    header_key = ("tenant_id", "_link_family", "doc_id")
    # One shuffle per side of each join; none of them repartitions the ledger again.
    assert sorted(keys) == sorted([line_key, line_key, header_key, header_key])


def test_backlog_reads_ledger_and_documents_once(spark):
    plan = formatted_plan(jobs.pending_backlog_by_reason(spark, tables_root("sf0.001")))
    for table in ("ledger_doc", "doc_lines", "doc_headers"):
        assert len(scans(plan, table)) == 1, table


def test_landed_documents_are_not_shuffled(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = formatted_plan(jobs.export_landed_documents(spark, tables_root("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Bucketed: true") == 2
    shuffles = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    keys = [tuple(re.sub(r"#\d+L?", "", k.strip()) for k in s.split(",")[:-1]) for s in shuffles]
    # The ledger rows move once to the lines and once to the headers; neither of these moves.
    assert keys.count(("tenant_id", "_link_family", "source_id")) == 1
    assert keys.count(("tenant_id", "_link_family", "doc_id")) == 1
