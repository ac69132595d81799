"""Builds small in-memory tenant tables for hand-written cases.

All rows are made up for the tests; unspecified columns are NULL and
unspecified tables are empty.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stockflow.schemas import TABLES
from stockflow.sources.tables import Sources

T0 = dt.datetime(2023, 5, 1, 10, 0, 0)


def frame(spark, name, rows):
    schema = TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def sources(spark, **tables) -> Sources:
    frames = {name: frame(spark, name, tables.get(name, [])) for name in TABLES}
    return Sources(spark, None, frames)


def tenant(tid, third_party=0, name="vendor", hidden=None, url="t.example.test"):
    return {
        "tenant_id": tid,
        "schema_name": f"s{tid}",
        "db_name": "db1",
        "login_url": url,
        "company": [(third_party, name)],
        "hidden_goods": hidden or [],
    }


def store(tid, sid, code="S1", is_dept=True, name="store"):
    return {"tenant_id": tid, "id": sid, "ybshopcode": code, "retail_name": name,
            "retail_code": f"R{sid}", "is_retail": True, "is_dept": is_dept}


def goods(tid, gid, supplier=None, code=None):
    return {"tenant_id": tid, "id": gid, "def_supply_id": supplier, "goods_code": code or f"G{gid}",
            "goods_name": f"item {gid}"}


def mapping(tid, gid, code, scheme="YB_LYG_JG"):
    return {"tenant_id": tid, "goods_id": gid, "yb_type_code": scheme, "yb_goods_code": code}


def enrol(tid, eid, sid, scheme="YB_LYG_JG"):
    return {"tenant_id": tid, "id": eid, "retail_id": sid, "_version": 0, "yb_type_code": scheme}


def ledger(tid, lid, come_from, source_id, goods_id=1, store_id=1, inout=1, busi=T0,
           flag=None, status=1, entity="", retail=True):
    return {"tenant_id": tid, "id": lid, "create_dept_id": store_id, "retail_id": store_id,
            "goods_id": goods_id, "come_from": come_from, "source_entity": entity,
            "source_id": source_id, "_version": 0, "status": status, "inout_flag": inout,
            "retail_flag": retail, "yb_complete_flag": flag, "busi_date": busi, "create_time": busi}


def _dec(v):
    return None if v is None else Decimal(v)


def line(family, tid, lid, doc_id, goods_id=1, qty="2", price="1.25", money="2.5", lot_id=None):
    d = _dec
    return {"family": family, "tenant_id": tid, "id": lid, "doc_id": doc_id, "goods_id": goods_id,
            "lot_id": lot_id, "goods_qty": d(qty), "unit_price": d(price), "amount_money": d(money),
            "real_money": d(money), "sk_unit_price": d(price), "sk_amount_money": d(money)}


def header(family, tid, hid, busi=T0, **extra):
    row = {"family": family, "tenant_id": tid, "id": hid, "busi_date": busi, "document_code": f"D{hid}"}
    row.update(extra)
    return row
