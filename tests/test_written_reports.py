"""What runs and rebuilds write, against SQL over the same tables.

A run first reopens opening stock, so the SQL reads a ledger whose opening rows are unreported.
"""

from __future__ import annotations

import pytest

from stockflow import jobs
from stockflow.operators.movements_sql import EXPORT_MOVEMENTS_SQL, EXPORT_REJECTS_SQL
from stockflow.operators.rebuild_sql import REBUILD_LEDGER_SQL, RESOLVE_SINGLE_STORE_SQL
from stockflow.operators.records_sql import EXPORT_OPENING_STOCK_SQL
from stockflow.session import new_work_dir
from stockflow.sinks.store import ReportStore

from .compare import diff, duck_bag, spark_bag
from .conftest import duck, tables_root

OPENING = "source_entity = 'InitStqtyLst'"
CODED = "is_retail AND ybshopcode <> ''"


@pytest.fixture(scope="module")
def con():
    con = duck(tables_root("sf0.001"))
    con.execute("CREATE TABLE original AS SELECT DISTINCT * FROM ledger_doc")
    con.execute(
        f"CREATE OR REPLACE VIEW ledger_doc AS SELECT * REPLACE (yb_complete_flag AND NOT coalesce({OPENING}, false) AS yb_complete_flag) FROM original"
    )
    con.execute(f"CREATE TABLE opening AS {EXPORT_OPENING_STOCK_SQL}")
    con.execute(f"CREATE TABLE sent AS SELECT * FROM ({EXPORT_MOVEMENTS_SQL}) m ANTI JOIN ({EXPORT_REJECTS_SQL}) r USING (tenant_id, ledger_id)")
    con.execute("CREATE TABLE reported AS SELECT tenant_id, ledger_id FROM opening UNION SELECT tenant_id, ledger_id FROM sent")
    con.execute(f"CREATE TABLE resolved AS {RESOLVE_SINGLE_STORE_SQL}")
    return con


@pytest.fixture(scope="module")
def store(spark):
    return ReportStore(spark, new_work_dir(spark, "reports"))


@pytest.fixture
def one_run(store, monkeypatch):
    """Jobs share a store, in which the first of them runs the export and the others find it committed."""
    monkeypatch.setattr(jobs, "_store", lambda session: store)


def assert_same(frame, con, sql, columns=None):
    got, columns = spark_bag(frame, columns)
    want = duck_bag(con, sql, columns)
    assert want, "the tables have no such rows"
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["write_movement_records", "merge_movement_records", "export_retry_after_failure"])
def test_each_record_is_written_once(spark, con, name):
    rows = getattr(jobs, name)(spark, tables_root("sf0.001")).collect()
    frame = spark.createDataFrame(rows)
    assert_same(frame, con, "SELECT * FROM sent", ["tenant_id", "ledger_id", "feed", "bill_type", "goods_code"])
    assert len({(r.tenant_id, r.record_id) for r in rows}) == len(rows)


@pytest.mark.parametrize("name", ["write_opening_stock", "latest_opening_snapshot"])
def test_opening_stock_is_one_snapshot(spark, con, one_run, name):
    frame = getattr(jobs, name)(spark, tables_root("sf0.001"))
    assert_same(frame, con, "SELECT * FROM opening", ["tenant_id", "ledger_id", "goods_code", "retail_code", "goods_qty"])


def test_reported_rows_are_acknowledged(spark, con, one_run):
    root = tables_root("sf0.001")
    assert_same(jobs.merge_acknowledgements(spark, root), con, f"SELECT *, '{jobs.DEFAULT_RUN.run_id}' AS first_run_id FROM reported")
    flags = """SELECT d.tenant_id, id AS ledger_id, r.ledger_id IS NOT NULL OR yb_complete_flag AS yb_complete_flag
               FROM ledger_doc d LEFT JOIN reported r ON r.tenant_id = d.tenant_id AND r.ledger_id = d.id"""
    assert_same(jobs.acknowledge_exported(spark, root), con, flags)


def test_second_run_sends_only_opening_stock_again(spark, con, one_run):
    again = f"""SELECT tenant_id, (SELECT count(*) FROM opening o WHERE o.tenant_id = t.tenant_id) AS opening_records,
                (SELECT count(*) FROM sent s JOIN original d ON d.tenant_id = s.tenant_id AND d.id = s.ledger_id
                 WHERE s.tenant_id = t.tenant_id AND {OPENING}) AS movement_records
                FROM tenants t WHERE tenant_id NOT IN (SELECT tenant_id FROM resolved)"""
    assert_same(jobs.second_export_run(spark, tables_root("sf0.001")), con, again)


def test_every_coded_store_of_a_rebuilt_tenant_is_enrolled(spark, con):
    rows = jobs.derive_enrolment(spark, tables_root("sf0.001"))
    stores = f"""SELECT tenant_id, id AS retail_id, 0 AS _version, 'YB_LYG_JG' AS yb_type_code
                 FROM store_master WHERE {CODED} AND tenant_id IN (SELECT tenant_id FROM resolved)"""
    assert_same(rows, con, stores, ["tenant_id", "retail_id", "_version", "yb_type_code"])
    assert rows.select("tenant_id", "id").distinct().count() == rows.count()


def test_only_rebuilt_ledgers_are_replaced(spark, con):
    def count(table, where="true"):
        return f"(SELECT count(*) FROM {table} x WHERE x.tenant_id = t.tenant_id AND {where})"

    new = "t.tenant_id IN (SELECT tenant_id FROM resolved WHERE result <> 'skip')"
    con.execute(f"CREATE TABLE rebuilt AS {REBUILD_LEDGER_SQL}")
    old = {table: f"(SELECT DISTINCT * FROM {table})" for table in ("ledger_dtl", "store_enrolment")}
    counts = f"""SELECT tenant_id,
                 CASE WHEN {new} THEN {count("rebuilt")} ELSE {count("original")} END AS ledger_headers,
                 CASE WHEN {new} THEN {count("rebuilt")} ELSE {count(old["ledger_dtl"])} END AS ledger_lines,
                 CASE WHEN {new} THEN {count("store_master", CODED)} ELSE {count(old["store_enrolment"])} END AS enrolments
                 FROM tenants t"""
    assert_same(jobs.replace_ledger(spark, tables_root("sf0.001")), con, counts)
