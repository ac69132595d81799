"""Reports over runs, balances and extracts on hand-built rows, with expected values by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockflow.config import RunConfig
from stockflow.operators import balances, coverage, rebuild
from stockflow.operators.reconciliation import reconcile
from stockflow.plans import rebuild as rebuild_plan
from stockflow.session import new_work_dir
from stockflow.sinks.store import ReportStore
from stockflow.sources import extracts

from .test_cases import base
from .tiny import  header, ledger, line, sources, tenant

OPENING = {"entity": "InitStqtyLst"}


def reports(spark):
    return ReportStore(spark, new_work_dir(spark, "runs"))


def test_stock_rolls_on_over_months_and_ends_with_the_missing_one(spark):
    january, may = dt.datetime(2023, 1, 31), dt.datetime(2023, 5, 1)
    own = [ledger(1, 1, "Stini", 1, busi=january, **OPENING), ledger(1, 2, "StOf", 2, busi=may), ledger(1, 3, "StLs", 3, busi=may), ledger(1, 4, "StLs", 4, busi=None), ledger(1, 5, "Other", 5, busi=may), ledger(1, 6, "StOf", 6, busi=january, status=0)]
    quantities = [(1, "-2"), (1, "5"), (2, "4"), (2, "-1"), (3, "6"), (5, "100"), (6, "100")]
    lines = [{"tenant_id": 1, "id": i, "doc_id": doc, "goods_qty": Decimal(q)} for i, (doc, q) in enumerate(quantities)]
    rows = balances.stock_roll_forward(sources(spark, **base(ledger_doc=own + own[:1], ledger_dtl=lines))).collect()
    assert {r.month: tuple(map(int, r[4:])) for r in rows} == {dt.date(2023, 1, 1): (3, 0, 0, 3), dt.date(2023, 5, 1): (0, 5, 6, 2), None: (0, 0, 0, 2)}


def test_rebuild_is_compared_with_the_ledger_it_would_replace(spark):
    t = base(
        tenants=[tenant(1, third_party=1), tenant(2, third_party=1)],
        ledger_doc=[ledger(1, 10, "StOf", 100), ledger(1, 11, "StOf", 999), ledger(1, 12, "StLs", 100), ledger(1, 13, "Other", 100, goods_id=9), ledger(1, 14, "StOf", None), ledger(2, 1, "StOf", 100)],
        doc_lines=[line("war_stof", 1, 100, 5), line("war_stof", 1, 101, 5)],
        doc_headers=[header("war_stof", 1, 5)],
    )
    src = sources(spark, **t)
    resolved = rebuild.resolve_single_store(src.tenants, src.store_master)
    rows = coverage.rebuild_coverage(src, rebuild.rebuild_ledger(rebuild.rebuild_feed_rows(src)), resolved).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in rows} == {(1, 7): (3, 2, 2, 2, 1), (1, 8): (1, 0, 1, 1, 0), (1, None): (1, 0, 1, 0, 0)}
    kept = reports(spark)
    assert rebuild_plan.replace_ledger(src, kept, RunConfig(run_id="r")) == [1]
    assert [r.tenant_id for r in rebuild_plan.skipped_tenants(kept, "r").collect()] == [2]


def test_received_records_are_compared_with_what_was_sent(spark):
    schema = "tenant_id long, record_id long, code string, money decimal(18,4)"
    row = (Decimal(5),)
    sent = [(1, 1, "a", *row), (1, 2, "a", *row), (1, 3, "", *row), (1, 4, "a", None), (1, 5, "a", *row), (2, 1, None, None)]
    got = [(1, 2, "a", *row), (1, 2, "a", *row), (1, 3, None, *row), (1, 4, "a ", *row), (1, 5, "a", *row), (1, 5, "b", *row), (2, 1, "", None), (2, 9, "a", *row), (2, None, "a", *row)]
    found = reconcile(spark.createDataFrame(sent, schema), spark.createDataFrame(got, schema)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == {
        (1, 1): ("lost", 1, 0, []),
        (1, 2): ("repeated", 1, 2, []),
        (1, 4): ("altered", 1, 1, ["code", "money"]),
        (1, 5): ("altered", 1, 2, ["code"]),
        (2, 9): ("unknown", 0, 1, []),
        (2, None): ("unknown", 0, 1, []),
    }
