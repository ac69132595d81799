"""Each job against an independent SQL statement of the same result, on DuckDB."""

from __future__ import annotations

import pytest

from stockflow import jobs
from stockflow.operators import balances_sql, movements_sql, rebuild_sql, records_sql, scope_sql

from .compare import diff, duck_bag, spark_bag
from .conftest import duck, tables_root

STATEMENTS = {}
for module in (balances_sql, movements_sql, rebuild_sql, records_sql, scope_sql):
    for attr in dir(module):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[: -len("_SQL")].lower()
            if hasattr(jobs, name):
                STATEMENTS[name] = getattr(module, attr)

ROOTS = ["sf0.001", "odd"]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, name, root):
    path = tables_root(root)
    got, columns = spark_bag(getattr(jobs, name)(spark, path))
    want = duck_bag(duck(path), STATEMENTS[name], columns)
    assert got == want, diff(got, want)


def test_every_feed_is_covered():
    for feed in ("sale", "sale_return", "transfer_in", "transfer_back", "stock_loss"):
        assert f"export_{feed}" in STATEMENTS
