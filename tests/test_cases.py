"""Hand-written cases of the export and rebuild rules, on made-up tenants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockflow.config import RunConfig
from stockflow.operators import movements, opening, ordering, rebuild, scope

from .tiny import T0, enrol, goods, header, ledger, line, mapping, sources, store, tenant


def base(**extra):
    tables = {
        "tenants": [tenant(1)],
        "store_master": [store(1, 1)],
        "goods_master": [goods(1, 1, supplier=7), goods(1, 2, supplier=7)],
        "supply_master": [{"tenant_id": 1, "id": 7, "supply_name": "own", "self_flag": True},
                          {"tenant_id": 1, "id": 8, "supply_name": "outside", "self_flag": False}],
        "goods_mapping": [mapping(1, 1, "A"), mapping(1, 2, "B")],
        "store_enrolment": [enrol(1, 1, 1)],
    }
    tables.update(extra)
    return tables


def test_fanout_two_codes_two_enrolments(spark):
    t = base(
        goods_mapping=[mapping(1, 1, "A"), mapping(1, 1, "X", scheme="OTHER")],
        store_enrolment=[enrol(1, 1, 1), enrol(1, 2, 1, scheme="OTHER")],
        ledger_doc=[ledger(1, 10, "StOf", 100)],
        doc_lines=[line("war_stof", 1, 100, 5)],
        doc_headers=[header("war_stof", 1, 5)],
    )
    rows = movements.export_movements(sources(spark, **t)).collect()
    assert len(rows) == 4
    assert {r.ledger_id for r in rows} == {10}
    assert sorted(r.goods_code for r in rows) == ["A", "A", "X", "X"]


def test_null_transfer_direction_is_not_exported(spark):
    t = base(ledger_doc=[ledger(1, 10, "StTransfer", 100, inout=None)],
             doc_lines=[line("war_transfer", 1, 100, 5)], doc_headers=[header("war_transfer", 1, 5)])
    assert movements.export_movements(sources(spark, **t)).count() == 0


def test_orphan_transfer_is_emitted_with_zero_amounts(spark):
    t = base(ledger_doc=[ledger(1, 10, "StTransfer", 999)])
    rows = movements.export_movements(sources(spark, **t)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.busi_date is None and r.document_code is None and float(r.money) == 0 and r.bill_type == 3


def test_rows_without_source_are_kept_once(spark):
    # Two unlinked transfers (one landed twice) and an unlinked sale: transfers are
    # reported as orphans, the sale has no line to report.
    t = base(ledger_doc=[ledger(1, 10, "StTransfer", None), ledger(1, 10, "StTransfer", None),
                         ledger(1, 11, "StTransfer", None), ledger(1, 12, "ResaDoc", None)])
    rows = movements.export_movements(sources(spark, **t)).collect()
    assert sorted(r.ledger_id for r in rows) == [10, 11]
    assert all(r.document_code is None and float(r.goods_qty) == 0 for r in rows)


def test_purchase_supplier_rules(spark):
    # The document's supplier is the chain itself while the item's default supplier is not.
    t = base(
        goods_master=[goods(1, 1, supplier=8)],
        ledger_doc=[ledger(1, 10, "SuPur", 100), ledger(1, 11, "SuBack", 101)],
        doc_lines=[line("pur_purchase", 1, 100, 5), line("pur_purchase", 1, 101, 5)],
        doc_headers=[header("pur_purchase", 1, 5, supply_id=7, pur_type=1)],
    )
    got = {r.ledger_id: r.bill_type for r in movements.export_movements(sources(spark, **t)).collect()}
    assert got == {10: 3, 11: 10}


def test_item_key_differs_by_feed(spark):
    # Ledger and source line name different items.
    t = base(
        ledger_doc=[ledger(1, 10, "StTransfer", 100, goods_id=1), ledger(1, 11, "ResaDoc", 101, goods_id=1)],
        doc_lines=[line("war_transfer", 1, 100, 5, goods_id=2), line("rsa_resa", 1, 101, 6, goods_id=2)],
        doc_headers=[header("war_transfer", 1, 5), header("rsa_resa", 1, 6, resa_type=1)],
    )
    got = {r.ledger_id: r.goods_code for r in movements.export_movements(sources(spark, **t)).collect()}
    assert got == {10: "A", 11: "B"}


def test_opening_stock_sums_lines_per_code(spark):
    t = base(
        goods_mapping=[mapping(1, 1, "A"), mapping(1, 1, "A", scheme="OTHER"), mapping(1, 1, None)],
        ledger_doc=[ledger(1, 10, "Stini", 0, entity="InitStqtyLst"),
                    ledger(1, 11, "Stini", 0, entity="InitStqtyLst")],
        ledger_dtl=[{"tenant_id": 1, "id": 1, "doc_id": 10, "goods_qty": __import__("decimal").Decimal("5")}],
    )
    got = {(r.ledger_id, r.goods_code): r.goods_qty for r in opening.export_opening_stock(sources(spark, **t)).collect()}
    assert float(got[(10, "A")]) == 10.0 and float(got[(10, None)]) == 5.0
    assert got[(11, "A")] is None


def test_opening_row_is_not_also_a_movement(spark):
    t = base(ledger_doc=[ledger(1, 10, "StOf", 100, entity="InitStqtyLst")],
             doc_lines=[line("war_stof", 1, 100, 5)], doc_headers=[header("war_stof", 1, 5)])
    src = sources(spark, **t)
    assert opening.export_opening_stock(src).count() == 1
    assert movements.export_movements(src).count() == 0


def test_gate_defaults_and_order(spark):
    t = {"tenants": [
        {**tenant(1), "company": None},
        {**tenant(2), "company": [(1, "b"), (0, None), (0, "a")]},
        {**tenant(3), "company": [(None, ""), (None, "z")]},
        {**tenant(4), "company": [(1, " ")]},
    ]}
    got = {r.tenant_id: (r.third_party, r.software_name, r.exported)
           for r in scope.gate_tenants(sources(spark, **t).tenants, "dflt").collect()}
    assert got == {1: (0, "dflt", True), 2: (0, "a", True), 3: (0, "dflt", True), 4: (1, " ", False)}


def test_batches_never_skip_rows(spark):
    days = [T0 + dt.timedelta(days=i) for i in range(5)]
    t = base(ledger_doc=[ledger(1, 10 + i, "StOf", 100 + i, busi=days[i]) for i in range(5)],
             doc_lines=[line("war_stof", 1, 100 + i, 50 + i) for i in range(5)],
             doc_headers=[header("war_stof", 1, 50 + i, busi=days[i]) for i in range(5)])
    recs = movements.export_movements(sources(spark, **t))
    first = {r.ledger_id for r in ordering.next_export_batch(recs, 2).collect()}
    assert first == {10, 11}
    planned = sorted((r.ledger_id, r.batch_no) for r in ordering.plan_export_batches(recs, 2).collect())
    assert planned == [(10, 1), (11, 1), (12, 2), (13, 2), (14, 3)]


def test_record_ids_follow_feed_then_date(spark):
    t = base(
        ledger_doc=[ledger(1, 10, "StOf", 100, busi=T0), ledger(1, 11, "StTransfer", 101, busi=T0 + dt.timedelta(days=9)),
                    ledger(1, 12, "StOf", 102, busi=None)],
        doc_lines=[line("war_stof", 1, 100, 5), line("war_transfer", 1, 101, 6), line("war_stof", 1, 102, 7)],
        doc_headers=[header("war_stof", 1, 5, busi=T0), header("war_transfer", 1, 6, busi=T0),
                     header("war_stof", 1, 7, busi=None)],
    )
    rows = movements.movement_rows(sources(spark, **t))
    start = spark.createDataFrame([(1, 40)], "tenant_id long, start long")
    got = sorted((r.record_id, r.ledger_id) for r in ordering.assign_record_ids(rows, start).collect())
    assert got == [(41, 11), (42, 10), (43, 12)]


def test_single_store_resolution_modes(spark):
    t = {
        "tenants": [tenant(1, third_party=1), tenant(2, third_party=1), tenant(3, third_party=1), tenant(4)],
        "store_master": [store(2, 5), store(3, 5), store(3, 9), store(1, 4, code="")],
    }
    src = sources(spark, **t)
    for mode, want in (("auto", {1: "skip", 2: "single", 3: "chain"}),
                       ("single", {1: "skip", 2: "single", 3: "single"}),
                       ("chain", {1: "skip", 2: "chain", 3: "chain"})):
        got = {r.tenant_id: r.result for r in rebuild.resolve_single_store(src.tenants, src.store_master, mode).collect()}
        assert got == want
    single = {r.tenant_id: r.store_id for r in rebuild.resolve_single_store(src.tenants, src.store_master, "single").collect()}
    assert single[3] == 9


def test_every_rebuilt_header_has_one_line(spark):
    t = {
        "tenants": [tenant(1, third_party=1)],
        "store_master": [store(1, 1)],
        "goods_master": [goods(1, 1)],
        "goods_mapping": [mapping(1, 1, "A"), mapping(1, 1, "B")],
        "doc_lines": [line("war_stof", 1, 100, 5), line("war_stof", 1, 101, 5, qty=None)],
        "doc_headers": [header("war_stof", 1, 5)],
    }
    src = sources(spark, **t)
    feed = rebuild.rebuild_feed_rows(src)
    built = rebuild.build_ledger(feed).collect()
    assert len(built) == 1 and built[0].header_id == built[0].line_id
    assert rebuild.rebuild_rejects(feed).count() == 1


def test_results_do_not_depend_on_partitioning(spark, monkeypatch):
    from .conftest import tables_root

    root = tables_root("sf0.001")
    from stockflow.sources.tables import load_sources

    def ids():
        rows = movements.movement_rows(load_sources(spark, root), RunConfig())
        return sorted(tuple(r) for r in ordering.assign_record_ids(rows).select(
            "tenant_id", "record_id", "ledger_id", "goods_code").collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    first = ids()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert ids() == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert F is not None
