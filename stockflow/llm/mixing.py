"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. Multiples of the golden ratio fall
evenly on the weights laid end to end, so every stretch of the sequence holds each source
near its share. A source's documents are shuffled, laid end to end and cut into blocks of
one slot each; its k-th slot takes its k-th block, and starts over when all are taken.
Documents come in the order of the slots that take them first.

Only DataFrame functions are used. Ranks and running sums are taken within hashed parts of
a source plus the totals of the parts before, so that no source is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.session import stage

#: Weights of the sources in order of their names, repeated; the unnamed source is last.
WEIGHTS = (5, 2, 1)
#: Words that the mix takes for each word there is.
SHARE = 1.5
#: Most times that a source is taken.
REPEATS = 2
BLOCK_WORDS = 64
#: Parts that a source's documents, and the sequence of slots, are ranked in.
PARTS = 1024

_GOLDEN = 0.6180339887498949
_WORD = r"[^\x20\x09-\x0D]+"


def _targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """One row per source: its number, size and target.

    Targets are proportional to the weights up to ``repeats`` times a source's size; what
    is above goes to the others. Sources fill up in the order of that limit per weight, so
    the level at which filling stops is found from running sums in that order.
    """
    named = Window.orderBy(F.asc_nulls_last("source"))
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.row_number().over(named) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * repeats
    ranked = total.withColumn("weight", weight.cast("double")).withColumn("limit", limit.cast("double")).withColumn("full_at", F.col("limit") / F.col("weight"))
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("full_at", "number").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy("full_at", "number").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(later)
    levels = ranked.withColumn("level", level)
    stop = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "number", "level"))).over(whole)["level"]
    return levels.withColumn("target", F.least("limit", F.coalesce(stop * F.col("weight"), F.col("limit")))).select("source", "number", "source_size", "target")


def _cell(point: str) -> Column:
    return F.floor(F.least(F.col(point), F.lit(1.0)) * PARTS)


def _schedule(spark: SparkSession, sources: DataFrame, slots: int, repeats: int, block: int) -> DataFrame:
    """How often the slots take each block (``uses``), and by which one in each pass over
    the source: ``number`` of the source, ``block``, ``slot0``, ``slot1``, ..."""
    line = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    end = F.sum("target").over(line) / F.sum("target").over(whole)
    shares = sources.where("target > 0").withColumn("end", end).withColumn("begin", F.coalesce(F.lag("end").over(Window.orderBy("number")), F.lit(0.0)))
    last = F.max("number").over(whole)
    shares = shares.withColumn("end", F.when(F.col("number") == last, F.lit(1.1)).otherwise(F.col("end")))
    # Sources and points meet in the cells of a grid, so that the join is on equal keys.
    gridded = shares.withColumn("cell", F.explode(F.sequence(_cell("begin"), _cell("end"))))
    # Two factors keep the fraction exact where slot times ratio has too many digits.
    low, high = F.col("id") % (1 << 20), F.floor(F.col("id") / (1 << 20))
    point = (low * F.lit(_GOLDEN) + high * F.lit((_GOLDEN * (1 << 20)) % 1)) % 1
    points = spark.range(slots).withColumn("point", point).withColumn("cell", _cell("point")).withColumn("part", F.floor(F.col("id") / max(1, -(-slots // PARTS))))
    drawn = points.join(gridded, "cell").where("point >= begin and point < end").select("id", "part", "number", "source_size")
    counts = drawn.groupBy("number", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("number", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("number", "part").orderBy("id")) - 1 + F.col("offset")
    blocks = F.ceil(F.col("source_size") / block)
    ranked = drawn.join(offsets, ["number", "part"]).withColumn("rank", rank).where(F.col("rank") < blocks * repeats)
    passes = F.floor(F.col("rank") / blocks)
    slots_of = [F.min(F.when(passes == k, F.col("id"))).alias(f"slot{k}") for k in range(repeats)]
    return ranked.groupBy("number", (F.col("rank") % blocks).alias("block")).agg(F.count("*").alias("uses"), *slots_of)


def mix(docs: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS, block: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` of the source,
    ``taken``, the words that the mix takes of every row of ``docs``, and ``slots``, its places
    in the mix: the first slot that takes of it in each pass over its source.

    A NULL or blank text has size 0 and nothing is taken of it. Documents without a source
    form one. The order depends on ``seed``, ``doc_id`` and size only, so a rerun gives the
    same mix; rows that are alike in them may swap, and repeated rows are taken each.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    sizes = stage(docs.select("doc_id", "source", size.alias("size")).withColumn("row", F.monotonically_increasing_id()), "sizes")
    sources = stage(_targets(sizes, weights, share, repeats), "sources")
    slots = round((sources.agg(F.sum("target")).first()[0] or 0) / block)
    named = sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    order = F.xxhash64("doc_id", F.lit(seed))
    parted = named.where("size > 0").select("row", "number", "size", "doc_id", order.alias("order"), F.pmod(order, F.lit(PARTS)).alias("part"))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy("number", "part").agg(F.sum("size").alias("n")).select("number", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("number", "part").orderBy("order", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = parted.withColumn("end", F.sum("size").over(within)).join(offsets, ["number", "part"]).select("row", "number", (F.col("offset") + F.col("end") - F.col("size")).alias("begin"), (F.col("offset") + F.col("end")).alias("end"))
    cut = laid.withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("end") - 1) / block))))
    words = F.least("end", (F.col("block") + 1) * block) - F.greatest("begin", F.col("block") * block)
    places = F.array_compact(F.array(*[F.min(f"slot{k}") for k in range(repeats)]))
    taken = cut.join(_schedule(docs.sparkSession, sources, slots, repeats, block), ["number", "block"]).groupBy("row").agg(F.sum(words * F.col("uses")).alias("taken"), places.alias("slots"))
    return named.join(taken, "row", "left").select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("slots", F.array().cast("array<bigint>")).alias("slots"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as often and in the order that the mix takes them, all columns as they are.

    Documents stay whole: one that the mix takes in part is in it if that is at least half.
    A ``doc_id`` that several rows share counts by the first of them.
    """
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    places = mix(docs).where("size > 0").groupBy("doc_id").agg(F.max(F.struct(times.alias("times"), "slots")).alias("of")).where("of.times > 0")
    rows = docs.select(F.col("doc_id"), F.struct(*docs.columns).alias("row")).join(places, "doc_id")
    return rows.select("doc_id", "row", F.explode(F.slice("of.slots", F.lit(1), F.col("of.times"))).alias("slot")).orderBy("slot", "doc_id").select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, and the slot that takes it first."""
    return mix(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken", F.get("slots", F.lit(0)).alias("first_slot"))
