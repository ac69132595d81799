"""Merkle manifest of a table: one digest that changes when any row does.

Each group of rows has a tree of its own, whose leaves are the digests of its rows in
order, and the groups' digests are the leaves of a last tree. Three neighbours at a time
become one node, the digest of their digests.

Trees grow in blocks of 3**7 neighbours, each in one task; blocks' digests are the leaves of
the next blocks above, so that no task ever holds a whole tree. A leaf that has changed makes
a new version of the tree. It copies only the leaf's ancestors and shares every other node
with the tree that is there: within the block node by node, above it from the neighbours that
all versions of a block have in common.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.session import stage

#: Neighbours that become one node.
RUN = 3
#: Levels of a block; 2,187 leaves are below it.
LEVELS = 7

_STEP = "struct<before:string,after:string>"


def digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values: each its length in bytes, a colon and itself, NULL a ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]).cast("binary"), 256)


def parent(*nodes: str) -> str:
    """Digest of neighbouring nodes, which are hexadecimal text."""
    return sha256("".join(nodes).encode()).hexdigest()


def grow(leaves: list[str], size: int, height: int = LEVELS) -> list[list[str]]:
    """Levels of nodes over the ``leaves`` of a block: up to a single node if its tree, of
    ``size`` leaves, has no other block, and to the ``height`` of all blocks if it has."""
    levels = [leaves]
    while len(levels[-1]) > 1 or (size > RUN**height and len(levels) <= height):
        levels.append([parent(*levels[-1][i : i + RUN]) for i in range(0, len(levels[-1]), RUN)])
    return levels


def neighbours(levels: list[list[str]], leaf: int) -> list[tuple[str, str]]:
    """What stands before and after a leaf and each of its ancestors, in their runs."""
    found = []
    for level in levels[:-1]:
        begin = leaf - leaf % RUN
        found.append(("".join(level[begin:leaf]), "".join(level[leaf + 1 : begin + RUN])))
        leaf //= RUN
    return found


def version(node: str, shared: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version with ``node`` in its place copies: it and its ancestors."""
    copied = [node]
    for before, after in shared:
        copied.append(parent(before, copied[-1], after))
    return copied


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree`` (a number of their ``group`` that rises with it), ``position``
    in the group from 0, and the ``size`` of the group. NULLs come first."""
    by = [F.col(c).asc_nulls_first() for c in (group, *order)]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    placed = stage(placed.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "ordered")
    sizes = placed.groupBy(group, "_part").agg(F.min("_row").alias("begin"), F.count("*").alias("n"))
    own, earlier = Window.partitionBy(group), Window.partitionBy(group).orderBy("_part")
    starts = sizes.select(
        F.col(group).alias("_group"),
        F.col("_part").alias("_at"),
        F.min("begin").over(own).alias("tree"),
        (F.sum("n").over(earlier) - F.col("n") - F.col("begin")).alias("_shift"),
        F.sum("n").over(own).alias("size"),
    )
    here = (F.col("_part") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group"))
    return placed.join(starts, here).select(*rows.columns, "tree", (F.col("_row") + F.col("_shift")).alias("position"), "size")


def _in_blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("position") / RUN**height))


def _grown(table: pa.Table, height: int) -> tuple[pa.Table, list[list[str]]]:
    table = table.sort_by("position")
    return table, grow(table["node"].to_pylist(), table["size"][0].as_py(), height)


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of each block, as ``position`` among those of its tree."""

    def top(table: pa.Table) -> pa.Table:
        _, levels = _grown(table, height)
        return pa.table({"tree": table["tree"][:1], "position": table["block"][:1], "size": pa.array([-(-table["size"][0].as_py() // RUN**height)]), "node": levels[-1]})

    own = _in_blocks(nodes, height).select("tree", "block", "position", "size", "node")
    return stage(own.groupBy("tree", "block").applyInArrow(top, "tree long, position long, size long, node string"), "blocks")


def _above(nodes: DataFrame, height: int) -> DataFrame:
    """``tree``, ``position``, the tree's ``top`` and the steps from the node to it, ``above``."""

    def climb(own: pa.Table, upper: pa.Table | None = None) -> pa.Table:
        own, levels = _grown(own, height)
        rest, top = (upper["above"].to_pylist()[0], upper["top"][0].as_py()) if upper else ([], levels[-1][0])
        steps = [[{"before": b, "after": a} for b, a in neighbours(levels, i)] + rest for i in range(len(own))]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table({"tree": own["tree"], "position": own["position"], "top": pa.array([top] * len(own)), "above": pa.array(steps, kind)})

    kind = f"tree long, position long, top string, above array<{_STEP}>"
    blocks = _in_blocks(nodes, height).select("tree", "block", "position", "size", "node").groupBy("tree", "block")
    if (nodes.agg(F.max("size")).first()[0] or 0) <= RUN**height:
        return blocks.applyInArrow(lambda own: climb(own), kind)
    upper = stage(_above(_tops(nodes, height), height), "trees").withColumnRenamed("position", "block")
    return blocks.cogroup(upper.groupBy("tree", "block")).applyInArrow(lambda own, upper: climb(own, upper), kind)


def verify(leaves: DataFrame, group: str, order: str, *, height: int = LEVELS) -> DataFrame:
    """Grow the trees over ``leaves`` and check each row against them.

    ``leaves`` has the columns ``group`` and ``order``, ``leaf`` (the digest of the row as it
    was) and ``found`` (its digest now, or NULL if it is the same). Returns ``order``, ``leaf``,
    the ``subroot`` of the group, the ``root``, ``proof_sha256`` (digest of all neighbours from
    the leaf to the root, left to right), ``folded_root`` (root of the version with the row as
    found) and ``verified`` (both roots are the same).

    Rows are ordered by ``order``, then ``leaf``, NULL first; repeated rows are leaves of their
    own. Groups are ordered bytewise, NULL first, and NULL is a group like any other.
    ``height`` is the number of levels that one task grows; it changes no digest.
    """
    kept = leaves.select(F.col(group).alias("_own"), F.col(order).alias("_key"), F.col("leaf").alias("node"), "found")
    nodes = numbered(stage(kept, "leaves"), "_own", ["_key", "node"])
    within = stage(_above(_tops(nodes, height), height), "trees").withColumnRenamed("top", "subroot")
    trees = within.where("position = 0").select("tree", F.col("subroot").alias("node"), F.lit(0).alias("all"))
    last = numbered(trees.withColumnRenamed("tree", "own"), "all", ["own"])
    upper = _above(last.select("tree", "position", "size", "node"), height).select(F.col("position").alias("at"), F.col("top").alias("root"), F.col("above").alias("last"))
    upper = last.select(F.col("own").alias("tree"), F.col("position").alias("at")).join(upper, "at").drop("at")
    path = stage(within.join(upper, "tree").select("tree", F.col("position").alias("block"), "subroot", "root", F.concat("above", "last").alias("above")), "paths")

    def check(own: pa.Table, path: pa.Table) -> pa.Table:
        own, levels = _grown(own, height)
        rest = [(s["before"], s["after"]) for s in path["above"].to_pylist()[0]]
        root = path["root"][0].as_py()
        proof, folded = [], []
        for i, (leaf, found) in enumerate(zip(own["node"].to_pylist(), own["found"].to_pylist(), strict=True)):
            shared = neighbours(levels, i) + rest
            proof.append(parent(*(n for step in shared for n in step)))
            folded.append(version(found or leaf, shared)[-1])
        same = np.array(folded) == root
        return pa.table([own["_key"], own["node"], pa.array([path["subroot"][0].as_py()] * len(own)), pa.array([root] * len(own)), pa.array(proof), pa.array(folded), pa.array(same)], names=[order, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    own = _in_blocks(nodes, height).select("tree", "block", "position", "size", "_key", "node", "found").groupBy("tree", "block")
    kind = f"{order} {leaves.schema[order].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return own.cogroup(path.groupBy("tree", "block")).applyInArrow(check, kind)
