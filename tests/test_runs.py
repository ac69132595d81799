"""Export runs, landing and reports on hand-built rows, with expected values by hand."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from stockflow.functions.amounts import text_money_valid
from stockflow.operators import diagnostics, movements
from stockflow.session import new_work_dir
from stockflow.sinks.store import ReportStore, merge_into, merged_rows
from stockflow.sources import documents
from stockflow.sources.tenants import load_tenant_sources, read_manifest
from stockflow.streaming import ledger as streaming
from .test_cases import base
from .tiny import enrol, frame, header, ledger, line, mapping, sources, tenant


def test_a_run_id_belongs_to_its_kind_of_run(spark):
    reports = ReportStore(spark, new_work_dir(spark, "runs"))
    reports.commit("x", "1", dt.datetime(2025, 1, 1), kind="rebuild", tenants=[1])
    assert reports.committed_attempt("x") is None
    assert reports.committed_attempt("x", "rebuild") == "1"


def test_merge_replaces_a_key_and_keeps_the_others(spark):
    reports = ReportStore(spark, new_work_dir(spark, "runs"))
    for version, rows in (("1", [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")]), ("2", [(1, 2, "new"), (1, 3, "d")])):
        staged = spark.createDataFrame(rows, "tenant_id long, record_id long, v string")
        merge_into(reports, "merged", staged, ["tenant_id", "record_id"], version)
    got = merged_rows(reports, "merged", staged.schema).select("tenant_id", "record_id", "v").collect()
    assert sorted(map(tuple, got)) == [(1, 1, "a"), (1, 2, "new"), (1, 3, "d"), (2, 1, "c")]


def test_merge_writes_only_the_ranges_it_touches(spark):
    reports = ReportStore(spark, new_work_dir(spark, "runs"))
    for version, rows in (("1", [(1, 1), (1, 25), (2, 1)]), ("2", [(1, 27)]), ("3", [(1, -1)])):
        staged = spark.createDataFrame([(*row, version) for row in rows], "tenant_id long, record_id long, v string")
        merge_into(reports, "merged", staged, ["tenant_id", "record_id"], version, span=10)
    files = spark.read.parquet(reports.path("merged"))
    written = files.groupBy("run_id", "tenant_id", "id_range").count().collect()
    assert sorted(map(tuple, written)) == [(1, 1, 0, 1), (1, 1, 20, 1), (1, 2, 0, 1), (2, 1, 20, 2), (3, 1, -10, 1)]
    got = merged_rows(reports, "merged", staged.schema).collect()
    assert sorted(map(tuple, got)) == [(1, -1, "3"), (1, 1, "1"), (1, 25, "1"), (1, 27, "2"), (2, 1, "1")]


def test_a_tenant_is_written_to_one_file_not_to_one_for_each_task(spark):
    reports = ReportStore(spark, new_work_dir(spark, "runs"))
    reports.write("rows", spark.range(0, 4000, 1, 8).select("id", (F.col("id") % 4).alias("tenant_id")), "a", "1")
    rows = spark.read.parquet(reports.path("rows"))
    assert (rows.count(), rows.select(F.input_file_name()).distinct().count()) == (4000, 4)


def test_documents_are_landed_once_and_later_ones_added(spark):
    lines = [line("war_stof", 1, 100 + i, 5) for i in range(3)]
    t = base(
        ledger_doc=[ledger(1, 10 + i, "StOf", 100 + i) for i in range(3)] + [ledger(1, 20, "StOf", None)],
        doc_headers=[header("war_stof", 1, 5)],
    )
    folder = new_work_dir(spark, "documents")
    name = folder.rsplit("/", 1)[-1].replace("-", "_")
    for known in (2, 2, 3):
        src = sources(spark, **t, doc_lines=lines[:known])
        documents.land_documents(src, folder, name, buckets=4)
        landed = documents.landed_documents(src, name)
        assert landed.doc_lines.count() == known and landed.doc_headers.count() == 1
        assert sorted(r.ledger_id for r in movements.export_movements(landed).collect()) == [10, 11, 12][:known]


def test_late_tenant_is_landed_and_copies_are_not(spark):
    work = new_work_dir(spark, "late")
    reports = ReportStore(spark, f"{work}/landed")
    june, march = dt.datetime(2023, 6, 1), dt.datetime(2023, 3, 1)
    uploads = [[ledger(1, 1, "StOf", 1, busi=june)] * 2, [ledger(2, 1, "StOf", 1, busi=march), ledger(1, 1, "StOf", 1, busi=june)]]
    for k, rows in enumerate(uploads):
        frame(spark, "ledger_doc", rows).write.parquet(f"{work}/inbox/part-{k}")
        stream = streaming.read_ledger_stream(spark, f"{work}/inbox/*")
        streaming.land_ledger(stream, reports, f"{work}/checkpoint").awaitTermination()
    assert sorted((r.tenant_id, r.id) for r in streaming.landed_ledger(reports).collect()) == [(1, 1), (2, 1)]


def test_enrolments_of_a_store_without_a_retail_row_repeat_rows(spark):
    t = base(
        store_master=[],
        store_enrolment=[enrol(1, 1, 1), enrol(1, 2, 1)],
        ledger_doc=[ledger(1, 11, "StOf", 101)],
        doc_lines=[line("war_stof", 1, 101, 5)],
        doc_headers=[header("war_stof", 1, 5)],
    )
    got = movements.enrich_movements(sources(spark, **t)).collect()
    assert [(r.ledger_id, r.retail_name) for r in got] == [(11, None)] * 2


def test_failed_tenant_is_reported_as_failed(spark):
    tenants = frame(spark, "tenants", [tenant(1), tenant(2), tenant(3, third_party=1)])
    records = spark.createDataFrame([], "tenant_id long, feed string, ledger_id long")
    failed = spark.createDataFrame([(2,)], "tenant_id long")
    got = diagnostics.run_report(tenants, records, records, records, failed=failed)
    states = {(r.tenant_id, r.status): r["count"] for r in got.groupBy("tenant_id", "status").count().collect()}
    assert states == {(1, "exported"): 12, (2, "failed"): 1, (3, "skipped"): 1}


def test_money_text_with_a_line_end_is_malformed(spark):
    # Malformed money text made up for the test.
    rows = spark.createDataFrame([("5",), ("5\n",), ("-0\n",)], "v string")
    assert [r[0] for r in rows.select(text_money_valid(F.col("v"))).collect()] == [True, False, False]


def test_every_file_of_a_table_is_checked(spark, tmp_path):
    good = frame(spark, "goods_mapping", [mapping(1, 1, "A")])
    others = {"same": good, "wrong": good.withColumn("goods_id", F.col("goods_id").cast("int")), "missing": good.drop("goods_id")}
    for case, other in others.items():
        root = tmp_path / case
        frame(spark, "tenants", [tenant(1), tenant(2)]).repartition(2).write.parquet(f"{root}/tenants.parquet")
        (root / "goods_mapping.parquet").mkdir()
        for file, rows in (("a b.parquet", good), ("c.parquet", other)):
            rows.coalesce(1).write.parquet(f"{root}/{file}")
            shutil.copy(next((root / file).glob("part-*")), root / "goods_mapping.parquet" / file)
        if case == "same":
            assert load_tenant_sources(spark, str(root), ("tenants", "goods_mapping")).count() == 2
        else:
            with pytest.raises(ValueError, match="goods_id"):
                load_tenant_sources(spark, str(root), ("tenants", "goods_mapping"))


def test_malformed_manifest_line_fails_every_read(spark, tmp_path):
    path = tmp_path / "manifest.csv"
    path.write_text("1,s1,db1,t.example.test\nx,s2\n", encoding="utf-8")
    manifest = read_manifest(spark, str(path))
    for read in (manifest.count, manifest.select("schema_name").collect):
        with pytest.raises(Py4JJavaError, match="MALFORMED_CSV_RECORD"):
            read()
