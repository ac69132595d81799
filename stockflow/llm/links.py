"""Groups from links between ids, with hot ids spread over many tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.session import stage

#: Tasks that the rows of one key are dealt to.
PARTS = 32


def part_of(value: str) -> Column:
    """Which of the parts of its key a row belongs to."""
    return F.pmod(F.xxhash64(value), F.lit(PARTS))


def ends(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The least and greatest ``value`` of each ``keys``, ``low`` and ``high``, once for each
    ``part`` of the key that ``rows`` has.

    Joined on the keys and ``part``, they reach all rows of a key without bringing them
    together in one task. The parts of a key are noted as bits, so that rows move once.
    """
    parts = F.bit_or(F.expr("shiftleft(1L, cast(part as int))"))
    by_key = rows.groupBy(*keys).agg(F.min(value).alias("low"), F.max(value).alias("high"), parts.alias("parts"))
    held = F.expr(f"filter(sequence(0L, {PARTS - 1}L), p -> getbit(parts, cast(p as int)) = 1)")
    return by_key.select(*keys, F.explode(held).alias("part"), "low", "high")


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` with ``low``, the least ``b`` of their ``a``."""
    dealt = edges.withColumn("part", part_of("b"))
    return dealt.join(ends(dealt, ["a"], "b").drop("high"), ["a", "part"])


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``component``, the smallest id reachable over ``links`` (a, b).

    Each round hangs every id, and its neighbours, on its smallest neighbour, which
    shortens paths by half. The smallest id of each group has no row.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        far = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        moved = _with_least(far).select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")).select("e.*")
        edges = stage(moved.where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
        before = now


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link for each id, which together connect what links (a, b) connect."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    low, before = np.arange(len(ids)), None
    while before is None or (low != before).any():
        before, low = low, low.copy()
        near = np.minimum(before[a], before[b])
        np.minimum.at(low, a, near)
        np.minimum.at(low, b, near)
        low = low[low]
    moved = low != np.arange(len(ids))
    return ids[low[moved]], ids[moved]
