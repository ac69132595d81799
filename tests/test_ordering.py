"""The distributed ordering operators against a plain sort of the same rows.

Rows are generated (made up for the test) with NULL dates, equal dates, a
dominant tenant, several records per ledger id, and ledger ids far apart so
that NULL-date rows fall in several buckets.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockflow.operators import ordering

SCHEMA = "tenant_id long, feed_rank int, busi_date timestamp_ntz, ledger_id long, goods_code string"
T0 = dt.datetime(2022, 3, 1, 8, 0, 0)


def generate(seed: int, n_ledger: int = 300):
    rnd = random.Random(seed)
    rows, seen = [], set()
    for _ in range(n_ledger):
        tenant = 1 if rnd.random() < 0.6 else rnd.randint(2, 5)
        ledger_id = rnd.choice([rnd.randint(1, 50), rnd.randint(1, 10**7)])
        if (tenant, ledger_id) in seen:
            continue
        seen.add((tenant, ledger_id))
        busi = None if rnd.random() < 0.15 else T0 + dt.timedelta(minutes=rnd.choice([0, 0, 30, 61, 60 * 24 * rnd.randint(0, 400)]))
        feed = rnd.randint(0, 10)
        for code in rnd.sample(["A", "B", None, "C"], rnd.randint(1, 3)):
            rows.append((tenant, feed, busi, ledger_id, code))
    return rows


def _date_key(busi):
    return (busi is None, busi or dt.datetime.min)


def brute_record_ids(rows, start):
    out = {}
    by_tenant = {}
    for r in rows:
        by_tenant.setdefault(r[0], []).append(r)
    for tenant, group in by_tenant.items():
        group.sort(key=lambda r: (r[1], *_date_key(r[2]), r[3], r[4] is None, r[4] or ""))
        for i, r in enumerate(group, 1):
            out[r] = start.get(tenant, 0) + i
    return out


def brute_ledger_ranks(rows):
    keys = sorted({(r[0], r[2], r[3]) for r in rows}, key=lambda k: (k[0], *_date_key(k[1]), k[2]))
    ranks, last, n = {}, None, 0
    for tenant, _, ledger_id in keys:
        n = n + 1 if tenant == last else 1
        last = tenant
        ranks[(tenant, ledger_id)] = n
    return ranks


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_record_ids_equal_a_plain_sort(spark, seed):
    rows = generate(seed)
    start = {1: 1000, 3: 7}
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    start_df = spark.createDataFrame(list(start.items()), "tenant_id long, start long")
    got = {
        (r.tenant_id, r.feed_rank, r.busi_date, r.ledger_id, r.goods_code): r.record_id
        for r in ordering.assign_record_ids(df, start_df).collect()
    }
    assert got == brute_record_ids(rows, start)


def test_record_ids_go_on_from_slice_to_slice(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 5)
    rows = generate(4)
    got = {tuple(r)[:5]: r.record_id for r in ordering.assign_record_ids(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_record_ids(rows, {})


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("n", [1, 7, 40])
def test_next_batch_equals_oldest_n_ledger_rows(spark, seed, n):
    rows = generate(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    ranks = brute_ledger_ranks(rows)
    want = Counter(r for r in rows if ranks[(r[0], r[3])] <= n)
    # Few salts keep every salt group busy, so the second phase has work to do.
    batch = ordering.next_export_batch(df, n, salts=3).select(*df.columns)
    got = Counter(tuple(r) for r in batch.collect())
    assert got == want


@pytest.mark.parametrize("seed", [1, 2])
def test_batch_plan_equals_ranks(spark, seed):
    rows = generate(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    ranks = brute_ledger_ranks(rows)
    got = {(r.tenant_id, r.ledger_id): r.batch_no for r in ordering.plan_export_batches(df, 9).collect()}
    assert got == {k: math.ceil(v / 9) for k, v in ranks.items()}


def test_rows_of_one_day_are_numbered_in_ranges(spark):
    rows = spark.range(20_000).select((F.col("id") % 10 == 0).cast("long").alias("tenant_id"), F.xxhash64("id").alias("key"), F.lit(1).alias("day"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = ordering.number_by_ranges(rows, ["tenant_id"], [F.col("day"), F.col("key")], "number")
        assert len(found.inputFiles()) > 4
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for tenant in (0, 1):
        got = [r.number for r in found.filter(F.col("tenant_id") == tenant).orderBy("key").collect()]
        assert got == list(range(1, len(got) + 1))
