"""Boundary cases of the cleaning expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockflow.functions.amounts import magnitude, text_money, text_money_valid
from stockflow.functions.dates import repaired_expiry, repaired_prod_date
from stockflow.functions.settlement import receive_money


def test_magnitude(spark):
    df = spark.createDataFrame([(Decimal("-3.5000"),), (Decimal("0"),), (None,)], "v decimal(18,4)")
    got = [r[0] for r in df.select(magnitude("v").cast("decimal(18,4)")).collect()]
    assert got == [Decimal("3.5000"), Decimal("0.0000"), Decimal("0.0000")]


def test_text_money(spark):
    cases = {
        "-007.50": "7.50", "+5": "+5", "007": "007", "-0.00": "-0.00", "": "0", None: "0",
        "-.5": "0.5", "-3": "3", "0": "0", "-0012.0": "12.0", "1e3": "1e3",
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r[0]: r[1] for r in df.select("v", text_money("v")).collect()}
    assert got == cases


def test_malformed_text_money(spark):
    # Deliberately malformed money text, made up for the test.
    bad = [" 5", "abc", "1,200.00", "12.5 ", "--1", "+-1", "."]
    good = ["5", "-5", ".5", "5.", "1E-3", "", None]
    df = spark.createDataFrame([(v,) for v in bad + good], "v string")
    got = {r[0]: r[1] for r in df.select("v", text_money_valid("v")).collect()}
    assert all(got[v] is False for v in bad)
    assert all(got[v] is True for v in good)


def test_lot_dates(spark):
    run = dt.date(2025, 1, 1)
    rows = [(dt.date(1000, 1, 1),), (dt.date(2099, 12, 31),), (dt.date(1582, 10, 10),),
            (dt.date(999, 12, 31),), (dt.date(2100, 1, 1),), (dt.date(1, 1, 1),), (None,)]
    df = spark.createDataFrame(rows, "d date")
    got = df.select(repaired_prod_date("d", run).alias("p"), repaired_expiry("d").alias("e")).collect()
    assert [r.p for r in got[:3]] == [r[0] for r in rows[:3]]
    assert [r.p for r in got[3:]] == [run] * 4
    assert [r.e for r in got[3:]] == [dt.date(2099, 1, 1)] * 4


def test_receive_money(spark):
    df = spark.createDataFrame(
        [(Decimal("-2"), Decimal("1.25")), (Decimal("-2"), None)], "q decimal(18,4), p decimal(18,4)"
    )
    got = [r[0] for r in df.select(receive_money("q", "p")).collect()]
    assert got == [Decimal("2.50000000"), Decimal("0E-8")]
    assert df.select(receive_money("q", "p")).schema[0].dataType.simpleString() == "decimal(37,8)"


def test_scheme_like_is_case_sensitive_with_wildcard(spark):
    from stockflow.operators.scope import insured_goods

    rows = [(1, 1, "YB_LYG_JG", "A"), (1, 2, "YB-LYG-JG2", "B"), (1, 3, "yb_lyg_jg", "C"),
            (1, 4, "YB_LYG_JG01", ""), (1, 5, "OTHER", "E"), (1, 6, "YB_LYG_JG", " ")]
    df = spark.createDataFrame(rows, "tenant_id long, goods_id long, yb_type_code string, yb_goods_code string")
    got = sorted(r.goods_id for r in insured_goods(df).collect())
    assert got == [1, 2, 6]
    assert F is not None
