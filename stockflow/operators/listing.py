"""Picks rows of a large table by a list of keys without moving the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bits of the table that tells which rows are listed: 16 MB, two million words.
LISTED_BITS = 1 << 27


def listed(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``listed``: false where ``key`` is none of ``ids``, and true where it
    is one, or by chance looks like one.

    A table of bits for hashes of all ids goes to every task, so that the many rows that
    can't be meant stay where they are. It has at most ``LISTED_BITS`` bits.
    """
    size = min(LISTED_BITS, 1 << (16 * max(ids.count(), 64)).bit_length())
    place = F.pmod(F.xxhash64(key), F.lit(size))
    word, bit = F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(pmod(xxhash64({key}), {size}L), 64) as int))")
    words = ids.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    marked = rows.withColumn("word", word).join(F.broadcast(words), "word", "left")
    return marked.withColumn("listed", F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))).drop("word", "bits")
