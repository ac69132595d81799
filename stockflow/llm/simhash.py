"""Near-duplicate documents by the distance of their SimHash fingerprints.

A bit of a fingerprint is that of most hashes of the text's three-word shingles, so
that similar texts differ in few bits. Documents are linked if their fingerprints differ
in ``RADIUS`` bits at most.

Links are found by exact comparison of tiles: exclusive-or and a count of bits for all
pairs of two tiles at once. Two tiles whose numbers of set bits lie further apart than the
radius are skipped. Comparing all fingerprints would take time in the square of their
number. As two changed bits leave two of four quarters as they are, each fingerprint is
laid beside those with which it shares two quarters, once for each choice of quarters.
That misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import links, text
from stockflow.session import stage

SHINGLE_WORDS = 3
SEED = 42
#: Most bits in which linked fingerprints differ. The four quarters are made for two.
RADIUS = 2
TILE = 256
#: Hashes whose bits are counted at once.
HASHES = 1 << 16
#: Fingerprints with the same two quarters that are compared within one task.
BLOCK = 8192


def fingerprints(texts: pa.Array) -> np.ndarray:
    """Fingerprint of each row.

    A text of fewer than three words is one shingle. One without words, or NULL, has
    fingerprint 0. A-Z count as a-z, and white space between words as one space.
    """
    x = text.words(texts)
    flat, offset = text.spans(x.data, x.start, x.end)
    number = np.arange(len(x.start))
    joined = np.full(len(flat) + len(number), 32, np.uint8)
    joined[np.arange(len(flat)) + np.repeat(number, np.diff(offset))] = flat
    many = np.diff(x.first)
    size = np.minimum(many, SHINGLE_WORDS)
    count = np.where(many > 0, many - size + 1, 0)
    first = np.cumsum(count) - count
    row = np.repeat(np.arange(len(many)), count)
    word = np.arange(len(row)) - first[row] + x.first[row]
    last = word + size[row] - 1
    data, shingle = joined.tobytes(), xxhash.xxh64_intdigest
    spans = zip((offset[word] + word).tolist(), (offset[last + 1] + last).tolist(), strict=True)
    hashes = np.fromiter((shingle(data[a:b], SEED) for a, b in spans), "<u8", len(row))
    ones = np.zeros((len(many), 64), np.int64)
    for begin in range(0, len(row), HASHES):
        own = row[begin : begin + HASHES]
        bits = np.unpackbits(hashes[begin : begin + HASHES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        ones[own[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > count[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long of the same bits) of every row."""
    text.prepare(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(fingerprints(part.column("text")).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, "doc_id long, fingerprint long")


class _Tile(NamedTuple):
    group: np.ndarray
    doc: np.ndarray
    bits: np.ndarray
    ones: np.ndarray


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between rows of the same ``group``, in which rows come one after another.

    Rows of two groups in one tile are compared as well: a link is right wherever found.
    """
    earlier: list[_Tile] = []
    for batch in batches:
        group, doc = (batch.column(c).to_numpy() for c in ("group", "head"))
        bits = batch.column("fingerprint").to_numpy().view(np.uint64)
        ones = np.bitwise_count(bits).astype(np.int64)
        for at in range(0, len(bits), TILE):
            own = _Tile(*(v[at : at + TILE] for v in (group, doc, bits, ones)))
            earlier = [t for t in earlier if t.group[-1] == own.group[0]]
            earlier.append(own)
            for other in earlier:
                if max(own.ones.min() - other.ones.max(), other.ones.min() - own.ones.max()) > RADIUS:
                    continue
                a, b = np.nonzero(np.bitwise_count(own.bits[:, None] ^ other.bits) <= RADIUS)
                linked = own.doc[a] != other.doc[b]
                if linked.any():
                    low, high = links.spanning(own.doc[a[linked]], other.doc[b[linked]])
                    yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], ["a", "b"])


def find_links(heads: DataFrame) -> DataFrame:
    """Links (a, b) that connect all rows ``head``, ``fingerprint`` within the radius.

    Both columns are distinct and not NULL. Not every link is returned: those that are
    connect what all of them would.
    """
    quarter = [F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF)) for i in range(4)]
    keys = [F.shiftleft(F.lit(n).cast("long"), 32).bitwiseOR(F.shiftleft(quarter[i], 16)).bitwiseOR(quarter[j]) for n, (i, j) in enumerate(combinations(range(4), 2))]
    members = stage(heads.select("head", "fingerprint", F.explode(F.array(*keys)).alias("bucket")), "quarters")
    # Members of a crowded bucket are cut into blocks, and any two blocks meet in a group.
    crowded = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("head"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)))
    groups = F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(pairs)
    dealt = members.join(crowded, "bucket", "left").select("head", "fingerprint", F.explode(groups).alias("group"))
    ordered = dealt.repartition("group").sortWithinPartitions("group", F.bit_count("fingerprint"))
    return ordered.select("group", "head", "fingerprint").mapInArrow(_compare, "a long, b long").distinct()


def find_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` reachable over links, its own included, of every row of ``docs``.

    NULL and blank texts have fingerprint 0 and are linked like any others. Rows that repeat
    a ``doc_id`` come back as often; they connect what either of them is linked with. A NULL
    ``doc_id`` is linked with nothing.
    """
    every = stage(fingerprint_documents(docs), "fingerprints")
    known = every.where("doc_id is not null").withColumn("part", links.part_of("doc_id"))
    heads = stage(links.ends(known, ["fingerprint"], "doc_id").select("fingerprint", "part", F.col("low").alias("head")), "heads")
    again = known.groupBy("doc_id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).where("x != y").select("doc_id")
    repeated = known.join(again, "doc_id").join(heads, ["fingerprint", "part"]).select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    group = links.components(find_links(heads.select("fingerprint", "head").distinct()).unionByName(repeated))
    found = heads.join(group.withColumnRenamed("doc_id", "head"), "head", "left").select("fingerprint", "part", F.coalesce("component", "head").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return every.withColumn("part", links.part_of("doc_id")).join(found, ["fingerprint", "part"], "left").select("doc_id", digits, component)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return find_groups(spark.read.parquet(f"{root}/documents.parquet"))
