"""Opening stock: the per-ledger-row balances reported on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.config import OPENING_ENTITY, RunConfig
from stockflow.operators import scope
from stockflow.schemas import SUM_DEC, TS
from stockflow.sources.tables import Sources


def opening_ledger_rows(src: Sources, cfg: RunConfig = RunConfig(), ledger: DataFrame | None = None) -> DataFrame:
    """Distinct active opening rows of exported tenants at enrolled department stores
    for insured, visible items, with the store's code and name."""
    ledger = src.ledger_doc if ledger is None else ledger
    rows = ledger.filter(
        (F.col("source_entity") == F.lit(OPENING_ENTITY)) & (F.col("status") == 1)
    ).select("tenant_id", F.col("id").alias("ledger_id"), "goods_id", "create_dept_id")
    rows = rows.join(scope.exported_tenants(src.tenants, cfg.default_vendor), "tenant_id")
    rows = rows.join(scope.insured_goods(src.goods_mapping, cfg.scheme), ["tenant_id", "goods_id"], "left_semi")
    rows = rows.join(scope.hidden_goods(src.tenants), ["tenant_id", "goods_id"], "left_anti")
    stores = (
        scope.store_scope(src.store_enrolment, src.store_master, cfg.scheme)
        .filter(F.col("is_dept").eqNullSafe(True))
        .select(
            "tenant_id",
            F.col("store_id").alias("create_dept_id"),
            F.col("ybshopcode").alias("retail_code"),
            "retail_name",
        )
    )
    return rows.join(stores, ["tenant_id", "create_dept_id"]).distinct()


def export_opening_stock(
    src: Sources, cfg: RunConfig = RunConfig(), ledger: DataFrame | None = None, detail: bool = False
) -> DataFrame:
    """Opening quantity per ledger row and insurer code (blank codes included).

    The quantity is the sum of the row's ledger lines, counted once per
    mapping row that carries the code; NULL quantities are skipped and a row
    without lines gives NULL. Signs are kept.
    """
    rows = opening_ledger_rows(src, cfg, ledger)
    # Lines join to the opening rows and are summed there, so the ledger is
    # read once; grouping on the join key plus row columns needs no new shuffle.
    line_qty = src.ledger_dtl.select("tenant_id", F.col("doc_id").alias("ledger_id"), F.col("goods_qty").alias("_qty"))
    summed = (
        rows.join(line_qty, ["tenant_id", "ledger_id"], "left")
        .groupBy(*rows.columns)
        .agg(F.sum("_qty").alias("line_qty"))
    )
    codes = scope.item_codes(src.goods_mapping, blank_codes=True)
    goods = src.goods_master.select(
        "tenant_id",
        F.col("id").alias("goods_id"),
        F.col("goods_code").alias("erp_goods_code"),
        "goods_name",
        "goods_spec",
        "goods_type",
        "goods_unit",
        "rx_flag",
    )
    out = (
        summed.join(codes, ["tenant_id", "goods_id"])
        .join(goods, ["tenant_id", "goods_id"], "left")
        .withColumn("goods_qty", (F.col("line_qty") * F.col("n_map")).cast(SUM_DEC))
    )
    cols = [
        "tenant_id",
        "ledger_id",
        "goods_code",
        "retail_code",
        "retail_name",
        "erp_goods_code",
        "goods_name",
        "goods_qty",
    ]
    if detail:
        cols += ["goods_spec", "goods_type", "goods_unit", "rx_flag", "software_name", "customerurl"]
    return out.select(*cols)


def opening_records(
    src: Sources,
    cfg: RunConfig = RunConfig(),
    ledger: DataFrame | None = None,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Opening stock shaped as the 14-column opening report record.

    ``tenant_id`` and ``ledger_id`` ride alongside for acknowledgement.
    ``id`` numbers a tenant's records by (ledger_id, goods_code). Numbering
    reads its input twice, so a run passes ``rows``, the
    ``export_opening_stock(..., detail=True)`` rows it has already written.
    """
    from stockflow.operators.ordering import assign_ordered_ids

    if rows is None:
        rows = export_opening_stock(src, cfg, ledger, detail=True)
    ts = F.lit(cfg.run_ts).cast(TS)
    numbered = assign_ordered_ids(
        rows,
        ["tenant_id"],
        [F.floor(F.col("ledger_id") / F.lit(1 << 16))],
        [F.col("ledger_id").asc(), F.col("goods_code").asc_nulls_first()],
        id_col="id",
    )
    return numbered.select(
        "tenant_id",
        "ledger_id",
        "id",
        "retail_code",
        "retail_name",
        "goods_code",
        "goods_name",
        "goods_spec",
        "goods_type",
        "goods_unit",
        F.col("rx_flag").alias("goods_rx_flag"),
        "goods_qty",
        ts.alias("upload_date"),
        "software_name",
        ts.alias("create_date"),
        "erp_goods_code",
    )

