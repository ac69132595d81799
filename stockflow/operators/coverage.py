"""What a rebuilt ledger would lose or add, compared with the one it replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.config import RunConfig
from stockflow.operators import movements, rebuild, scope, state
from stockflow.sources.tables import Sources

# Where the rows of each rebuilt bill type come from.
REBUILT_FROM = {
    0: "stock_history",
    1: "rsa_resa",
    2: "rsa_resa",
    3: "dis_gpcs_delivery",
    4: "dis_gpcs_back",
    7: "war_stof",
    8: "war_stls",
    9: "pur_purchase",
    10: "pur_purchase",
}
_SOURCE = ["tenant_id", "origin", "source_id"]


def rebuild_coverage(src: Sources, rebuilt: DataFrame, resolved: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Original and rebuilt ledger rows per tenant and bill type, and those without a match.

    ``rebuilt`` holds ledger rows (:func:`rebuild.rebuild_ledger`), repeats counted, and
    ``resolved`` how each tenant is rebuilt; skipped tenants are left out. Original rows are
    the active ones, whether reported or not. Rows match if they come from the same row of
    stock history or of the same family of documents, whatever their bill types. Of the
    missing rows, ``missing_in_scope`` counts those with an insured, visible item at a coded
    store. Nothing is written.
    """
    tenants = resolved.filter(F.col("result") != "skip").select("tenant_id")
    active = src.ledger_doc.filter(F.col("status") == 1).join(tenants, "tenant_id", "left_semi")
    moved = movements.classify_movements(src.replace(ledger_doc=active.filter(~state.is_opening())))
    origin = F.when(state.is_opening(), F.lit("stock_history")).otherwise(movements.ledger_family())
    linked = origin.isNotNull() & F.col("source_id").isNotNull()
    rows = scope.distinct_ledger(active).select(
        "tenant_id",
        F.col("id").alias("ledger_id"),
        "goods_id",
        F.col("create_dept_id").alias("store_id"),
        state.is_opening().alias("_opening"),
        # Rows that name no source match nothing and are spread by their own ids.
        F.when(linked, origin).otherwise("none").alias("origin"),
        F.when(linked, F.col("source_id")).otherwise(F.col("id")).alias("source_id"),
    ).join(moved.select("tenant_id", "ledger_id", "bill_type"), ["tenant_id", "ledger_id"], "left")
    rows = rows.withColumn("bill_type", F.when(F.col("_opening"), F.lit(0)).otherwise(F.col("bill_type")))
    families = F.create_map(*[F.lit(x) for pair in REBUILT_FROM.items() for x in pair])
    new = rebuilt.select("tenant_id", "bill_type", families[F.col("bill_type")].alias("origin"), "source_id")

    insured = scope.insured_goods(src.goods_mapping, cfg.scheme).select("tenant_id", "goods_id").distinct().withColumn("_insured", F.lit(True))
    hidden = scope.hidden_goods(src.tenants).withColumn("_hidden", F.lit(True))
    coded = scope.coded_stores(src.store_master).select("tenant_id", F.col("id").alias("store_id")).distinct().withColumn("_coded", F.lit(True))
    missing = rows.join(new.select(*_SOURCE).distinct().withColumn("_new", F.lit(True)), _SOURCE, "left")
    missing = missing.join(insured, ["tenant_id", "goods_id"], "left").join(hidden, ["tenant_id", "goods_id"], "left").join(coded, ["tenant_id", "store_id"], "left")
    extra = new.join(rows.select(*_SOURCE).distinct().withColumn("_old", F.lit(True)), _SOURCE, "left")

    def flag(condition):
        return F.when(condition, F.lit(1)).otherwise(F.lit(0))

    lost, zero, one = F.col("_new").isNull(), F.lit(0), F.lit(1)
    in_scope = lost & F.col("_insured").isNotNull() & F.col("_hidden").isNull() & F.col("_coded").isNotNull()
    names = ("original", "rebuilt", "missing", "missing_in_scope", "extra")
    sides = [
        side.select("tenant_id", "bill_type", *[value.alias(name) for name, value in zip(names, values)])
        for side, values in ((missing, (one, zero, flag(lost), flag(in_scope), zero)), (extra, (zero, one, zero, zero, flag(F.col("_old").isNull()))))
    ]
    return sides[0].unionByName(sides[1]).groupBy("tenant_id", "bill_type").agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
