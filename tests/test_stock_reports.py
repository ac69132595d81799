"""Lots and sales margins on hand-built rows, with expected values by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockflow.operators import lots, margins

from .test_cases import base
from .tiny import header, ledger, line, sources

MAY, JUNE = dt.datetime(2023, 5, 10), dt.datetime(2023, 6, 10)


def amounts(quantities):
    return [{"tenant_id": 1, "id": i, "doc_id": doc, "goods_qty": Decimal(q)} for i, (doc, q) in enumerate(quantities)]


def margin(spark, rows, quantities, prices=()):
    """Margins of one store; the n-th row's document line has the n-th price, and money 10."""
    families = {"StOf": "war_stof", "ResaDoc": "rsa_resa"}
    documents = {(families[r["come_from"]], r["source_id"]) for r in rows if r["come_from"] in families}
    t = base(
        ledger_doc=rows,
        ledger_dtl=amounts(quantities),
        doc_lines=[line(f, 1, i, i, price=dict(prices).get(i), money="-10") for f, i in documents],
        doc_headers=[header(f, 1, i, resa_type=1) for f, i in documents],
    )
    found = margins.fifo_sales_margin(sources(spark, **t)).collect()
    return {(r.goods_id, r.month and r.month.month): tuple(map(float, r[4:])) for r in found}


def test_sales_take_the_oldest_units_even_if_they_came_later(spark):
    rows = [
        ledger(1, 1, "Stini", None, busi=MAY, entity="InitStqtyLst"),
        ledger(1, 2, "StOf", 2, busi=MAY),
        ledger(1, 3, "ResaDoc", 3, busi=MAY),
        ledger(1, 4, "ResaDoc", 4, busi=JUNE),
        ledger(1, 5, "StOf", 5, busi=None),
        ledger(1, 6, "ResaDoc", 6, busi=None),
    ]
    # In: 2 without a cost, 3 at 1.5, 2 at 4. Out: 2.5, then 3.5, then 5, of which 1 is left.
    got = margin(spark, rows, [(1, "2"), (2, "3"), (3, "-2.5"), (4, "3.5"), (5, "2"), (6, "5")], [(2, "-1.5"), (5, "4")])
    assert got == {(1, 5): (2.5, 10, 0.75, 2), (1, 6): (3.5, 10, 2.5 * 1.5 + 4, 0), (1, None): (5, 10, 4, 4)}


def test_sales_without_receipts_or_item_have_no_cost(spark):
    rows = [ledger(1, 1, "ResaDoc", 1, busi=MAY, goods_id=2), ledger(1, 2, "ResaDoc", 2, busi=MAY, goods_id=None), ledger(1, 3, "StOf", 3, busi=JUNE, goods_id=None), ledger(1, 4, "ResaDoc", 4, busi=JUNE)]
    got = margin(spark, rows + rows[:1], [(1, "3"), (2, "1"), (3, "1")], [(3, "2")])
    assert got == {(2, 5): (3, 10, 0, 3), (None, 5): (1, 10, 2, 0), (1, 6): (0, 10, 0, 0)}


def test_lots_that_share_a_number_share_a_row(spark):
    expired, absurd = dt.date(2023, 5, 9), dt.date(999, 1, 1)
    t = base(
        ledger_doc=[
            ledger(1, 1, "StOf", 1), ledger(1, 2, "ResaDoc", 2, flag=True), ledger(1, 3, "ResaDoc", 3), ledger(1, 3, "ResaDoc", 3),
            ledger(1, 4, "ResaDoc", 4), ledger(1, 5, "ResaDoc", 99), ledger(1, 6, "StOf", 1, status=0), ledger(1, 7, "StOf", 1, entity="InitStqtyLst"),
        ],
        doc_lines=[
            line("war_stof", 1, 1, 1, qty="9", lot_id=1), line("rsa_resa", 1, 2, 1, qty="-2", lot_id=1),
            line("rsa_resa", 1, 3, 1, qty="3", lot_id=2), line("rsa_resa", 1, 4, 1, qty=None, lot_id=8),
        ],
        doc_headers=[header("war_stof", 1, 1), header("rsa_resa", 1, 1, busi=MAY, resa_type=1)],
        lot_master=[
            {"tenant_id": 1, "id": 1, "lot_no": "L", "invalid_date": expired},
            {"tenant_id": 1, "id": 2, "lot_no": "L", "invalid_date": absurd},
        ],
    )
    rows = lots.trace_lots(sources(spark, **t)).collect()
    assert {r.lot_no: (r.goods_id, r.dept_id, *map(int, r[4:9]), r.last_sold) for r in rows} == {
        "L": (1, 1, 9, 5, 5, 0, 2, MAY.date()),
        None: (1, 1, 0, 0, 0, 0, 0, MAY.date()),
    }
