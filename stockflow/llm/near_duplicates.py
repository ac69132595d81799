"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct five-word shingles. Each hash function gives two
signature values, the least and the greatest hash of the set, so that half as many
functions do. Values are cut into bands; documents that agree in a band are candidates,
and every link is confirmed on the full sets.

Groups of copies may be of any size. Equal sets are merged first. In each band's bucket
only the link to its smallest document is tried, which joins most groups. What then still
lies in different groups of a bucket is compared all with all. Documents made from one
template can crowd a bucket without being alike. Those are compared only if they share one
of the rarest quarter of their shingles, and one more, as two sets that are similar enough
always do.

Texts stay where they are read. Only the shingle sets of documents that have to be compared
are moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm import links, text
from stockflow.operators.listing import listed
from stockflow.session import stage

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in hundredths.
SIMILARITY = 75
#: Two documents at the least similarity share no band with a chance of 6 in 100,000.
BANDS, BAND_VALUES = 36, 5
#: Members of a bucket, and shingles of theirs, that a block holds when all are compared.
BLOCK, BLOCK_SHINGLES = 512, 1 << 19
#: Counters of how common shingles are.
COUNTERS = 1 << 16
#: Members that are compared with one copy of a document's set.
FOLLOWERS = 128
#: Bytes of text that a task cuts into shingles at a time.
CUT_BYTES = 1 << 20

_HASHES = BANDS * BAND_VALUES // 2
_FACTORS = np.random.default_rng(5).integers(1, 2**63, _HASHES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = np.random.default_rng(6).integers(1, 2**63, _HASHES).astype(np.uint64)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, row after row, and where rows begin.

    A text of fewer than five words is one shingle; one without words has none.
    """
    x = text.words(texts)
    many = np.diff(x.first)
    size = np.minimum(many, SHINGLE_WORDS)
    count = np.where(many > 0, many - size + 1, 0)
    row = np.repeat(np.arange(len(many)), count)
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + x.first[row]
    hashes = size[row].astype(np.uint64)
    for j in range(SHINGLE_WORDS):
        own = x.key[np.minimum(place + j, len(x.key) - 1)] if len(x.key) else np.zeros(0, np.uint64)
        hashes = np.where(j < size[row], text.mix(hashes * np.uint64(31) + own), hashes)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(many) + 1))


def signature(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Min-max signatures, one row for each non-empty set: minima, then maxima."""
    begin = first[:-1][np.diff(first) > 0]
    low, high = np.zeros((_HASHES, len(begin)), np.uint64), np.zeros((_HASHES, len(begin)), np.uint64)
    for k in range(_HASHES if len(begin) else 0):
        own = (hashes ^ _OFFSETS[k]) * _FACTORS[k]
        own ^= own >> np.uint64(31)
        low[k], high[k] = np.minimum.reduceat(own, begin), np.maximum.reduceat(own, begin)
    return np.concatenate([low, high]).T


def _signed(docs: DataFrame) -> DataFrame:
    """Size, identity, band keys and short signature of every document's set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text", CUT_BYTES):
                hashes, first = shingles(part.column("text"))
                size = np.diff(first)
                full = size > 0
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(v)]) for v in (text.mix(hashes), text.mix(hashes ^ text.mix(hashes + np.uint64(9))))]
                identity = [pa.array((v[first[1:]] - v[first[:-1]]).view(np.int64)) for v in sums]
                values = signature(hashes, first)
                band = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(values), 0)
                for j in range(BAND_VALUES):
                    band = text.mix(band * np.uint64(31) + values[:, j * BANDS : (j + 1) * BANDS])
                where = pa.array((np.concatenate([[0], np.cumsum(full)]) * BANDS).astype(np.int32))
                bands = pa.ListArray.from_arrays(where, pa.array(band.view(np.int64).ravel()))
                brief = np.full(len(part), b"", object)
                brief[full] = [v.tobytes() for v in (values >> np.uint64(13)).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(size), *identity, bands, pa.array(brief, pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "brief"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, brief binary")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of documents whose full sets are similar enough.

    Partners of a document come in several groups if they are many, each with one copy of
    its set.
    """
    dealt = pairs.withColumn("part", links.part_of("b"))
    own = F.sum("n").over(Window.partitionBy("a"))
    parts = dealt.groupBy("a", "part").agg(F.count("*").alias("n")).select("a", "part", F.pmod("part", F.ceil(own / FOLLOWERS)).alias("group"))
    followers = dealt.join(parts, ["a", "part"]).select(F.col("b").alias("doc_id"), "a", "group", F.lit(1).alias("role"))
    leaders = parts.select(F.col("a").alias("doc_id"), "a", "group", F.lit(0).alias("role")).distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, np.uint64)
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            for i, (role, held) in enumerate(zip(batch.column("role").to_pylist(), batch.column("shingles"), strict=True)):
                other = np.frombuffer(held.as_buffer(), np.uint64)
                if role == 0:
                    own = other.copy()
                else:
                    shared = len(own) + len(other) - len(np.union1d(own, other))
                    linked[i] = 100 * shared >= SIMILARITY * (len(own) + len(other) - shared)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("doc_id")], ["a", "b"]).filter(pa.array(linked))

    needed = followers.unionByName(leaders).join(sets, "doc_id").repartition("a", "group").sortWithinPartitions("a", "group", "role")
    return needed.select("a", "doc_id", "role", "shingles").mapInArrow(compare, "a long, b long")


def _with_total(members: DataFrame) -> DataFrame:
    """``members`` with the number of them in their ``bucket``, ``all``. No bucket meets in one task."""
    dealt = members.withColumn("part", links.part_of("doc_id"))
    by_part = dealt.groupBy("bucket", "part").agg(F.count("*").alias("n"))
    totals = by_part.select("bucket", "part", F.sum("n").over(Window.partitionBy("bucket")).alias("all"))
    return dealt.join(totals, ["bucket", "part"]).drop("part")


def _in_blocks(members: DataFrame) -> DataFrame:
    """``members`` of each ``bucket`` in groups (i, j) in which any two of different components meet.

    The members of the bucket's largest component and all others are each cut into blocks of
    about ``BLOCK`` members and ``BLOCK_SHINGLES`` shingles at most. Each two blocks meet in a
    group of their own, other than two of the largest component, as its members are linked
    already. So a large component is not repeated for the few documents beside it.
    """
    key = ["bucket", "component", "part"]
    dealt = members.withColumn("part", links.part_of("doc_id"))
    counts = dealt.groupBy(*key).agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    counts = counts.withColumn("own", F.sum("n").over(Window.partitionBy("bucket", "component")))
    bucket = Window.partitionBy("bucket")
    counts = counts.withColumn("main", F.col("component") == F.max(F.struct("own", "component")).over(bucket)["component"])

    def blocks(where: Column) -> Column:
        members, size = (F.coalesce(F.sum(F.when(where, F.col(c))).over(bucket), F.lit(0)) for c in ("n", "size"))
        return F.greatest(F.ceil(members / BLOCK), F.ceil(size / BLOCK_SHINGLES), F.lit(1))

    cut = counts.select(*key, "main", blocks(F.col("main")).alias("mains"), blocks(~F.col("main")).alias("others"))
    own = F.pmod(F.xxhash64("doc_id"), F.when(F.col("main"), F.col("mains")).otherwise(F.col("others")))
    placed = dealt.join(cut, key).withColumn("own", own)
    mains, others = (F.sequence(F.lit(0).cast("long"), F.col(c) - 1) for c in ("mains", "others"))

    def group(i: Column, j: Column) -> Column:
        return F.struct(i.alias("i"), j.alias("j"))

    with_main = F.transform(mains, lambda k: group(k, F.col("own")))
    apart = F.filter(others, lambda k: k != F.col("own"))
    with_others = F.transform(apart, lambda k: group(-1 - F.least("own", k), F.greatest("own", k)))
    groups = F.when(F.col("main"), F.transform(others, lambda k: group(F.col("own"), k))).otherwise(F.concat(with_main, with_others))
    return placed.withColumn("group", F.explode(groups)).select(*members.columns, "group.i", "group.j")


def _likely_members(members: DataFrame) -> DataFrame:
    """Members that, by their short signatures, may be linked to one of another component in
    the bucket, without these signatures."""

    def compare(_: tuple, table: pa.Table) -> pa.Table:
        group, size = table["component"].to_numpy(), table["n_shingles"].to_numpy()
        brief = np.frombuffer(b"".join(table["brief"].to_pylist()), np.uint8).reshape(len(group), -1)
        likely = np.zeros(len(group), bool)
        for r in range(len(group)):
            at = np.flatnonzero((group != group[r]) & (100 * np.minimum(size, size[r]) >= SIMILARITY * np.maximum(size, size[r])))
            # Six standard deviations below the least similarity.
            likely[r] = ((brief[at] == brief[r]).mean(1) >= SIMILARITY / 100 - 6 * np.sqrt(0.1875 / (2 * _HASHES))).any()
        return table.select(["bucket", "doc_id", "component", "n_shingles"]).filter(pa.array(likely))

    return _in_blocks(members).groupBy("bucket", "i", "j").applyInArrow(compare, "bucket long, doc_id long, component long, n_shingles long").distinct()


def _different_buckets(members: DataFrame, tried: DataFrame) -> DataFrame:
    """``members``, each once, of one bucket among those with the same members.

    Documents that are alike meet in many buckets, but have to be compared in one only, and
    in none if they are two that were ``tried`` (a, b; a is smaller) before.
    """
    marks = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"mark_{i}") for i in range(2)]
    ends = [F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")]
    same = members.groupBy("bucket").agg(*marks, *ends).groupBy("mark_0", "mark_1", "low", "high", "n")
    known = tried.select(F.col("a").alias("low"), F.col("b").alias("high"), F.lit(2).cast("long").alias("n"))
    left = same.agg(F.min("bucket").alias("bucket")).join(known, ["low", "high", "n"], "left_anti")
    return members.join(left.select("bucket"), "bucket", "left_semi")


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``shingles``, eight bytes for each, of ``wanted`` documents
    and of some others."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text", CUT_BYTES):
                hashes, first = shingles(part.column("text"))
                sets = [hashes[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(first)), pa.array(sets, pa.binary())], ["doc_id", "n_shingles", "shingles"])

    chosen = listed(docs.select("doc_id", "text"), wanted).where("listed").select("doc_id", "text")
    return stage(chosen.mapInArrow(collect, "doc_id long, n_shingles long, shingles binary"), "sets")


def _by_rare_shingles(sets: DataFrame) -> DataFrame:
    """``doc_id`` and, as ``bucket``, each of the rarest quarter of its shingles and one more.

    How rare a shingle is, its counter tells. Several share one, but as all documents go by
    the same counters, that only makes them compare more.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for held in batch.column("shingles"):
                total += np.bincount(np.frombuffer(held.as_buffer(), np.uint64) % np.uint64(COUNTERS), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(COUNTERS)), pa.array(total)], ["counter", "n"])

    counted = sets.select("shingles").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(COUNTERS, np.int64)
    total[counted["counter"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for held in batch.column("shingles"):
                own = np.frombuffer(held.as_buffer(), np.uint64)
                lists.append(own[np.lexsort((own, total[own % np.uint64(COUNTERS)]))[: len(own) // 4 + 1]].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lists, pa.list_(pa.int64()))], ["doc_id", "buckets"])

    return sets.select("doc_id", "shingles").mapInArrow(rarest, "doc_id long, buckets array<long>").select("doc_id", F.explode("buckets").alias("bucket"))


def _of_several_groups(members: DataFrame) -> DataFrame:
    """``members`` (bucket, doc_id, component) of buckets with more than one component."""
    dealt = members.withColumn("part", links.part_of("doc_id"))
    mixed = links.ends(dealt, ["bucket"], "component").where("low != high").select("bucket", "part")
    return dealt.join(mixed, ["bucket", "part"]).drop("part")


def _linked_members(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare the full ``sets`` of ``members`` of different components in each bucket.

    Returns a pair (a, b) for each member b that links connect to others in its group, a
    being the first of them, and not every link.
    """

    def connect(_: tuple, table: pa.Table) -> pa.Table:
        doc, size = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
        hashes = np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64)
        _, code, uses = np.unique(hashes, return_inverse=True, return_counts=True)
        common = np.where(uses > 1, np.cumsum(uses > 1) - 1, -1)[code]
        order = np.argsort(common, kind="stable")[(common < 0).sum() :]
        row, common = np.repeat(np.arange(len(doc)), size)[order], common[order]
        shared = np.zeros((len(doc), len(doc)), np.float32)
        for low in range(0, int(common[-1]) + 1 if len(common) else 0, 4096):
            a, b = np.searchsorted(common, [low, low + 4096])
            has = np.zeros((len(doc), 4096), np.float32)
            has[row[a:b], common[a:b] - low] = 1
            shared += has @ has.T
        linked = 100 * shared >= SIMILARITY * (size[:, None] + size - shared)
        np.fill_diagonal(linked, True)
        first, before = np.arange(len(doc)), None
        while before is None or (first != before).any():
            first, before = np.where(linked, first, len(doc)).min(1), first
        b = np.flatnonzero(first != np.arange(len(doc)))
        return pa.table({"a": pa.array(doc[first[b]], pa.int64()), "b": pa.array(doc[b], pa.int64())})

    # Sets come last, as they are large and dealing out blocks moves all columns.
    blocks = _in_blocks(members).join(sets.select("doc_id", "shingles"), "doc_id")
    return blocks.groupBy("bucket", "i", "j").applyInArrow(connect, "a long, b long").distinct()


def find_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over links, its
    own included) and ``kept`` (it is that smallest one) of every row of ``docs``.

    A NULL or blank text has no shingles and is linked with nothing. Rows that repeat a
    ``doc_id`` are one document and come back as often. A NULL ``doc_id`` stands alone and
    is kept.
    """
    text.prepare(docs.sparkSession)
    every = stage(_signed(docs), "signatures")
    full = every.where("n_shingles > 0 and doc_id is not null").withColumn("part", links.part_of("doc_id"))
    identity = ["set_a", "set_b", "n_shingles"]
    firsts = links.ends(full.select(*identity, "part", "doc_id"), identity, "doc_id").where("low != high")
    copies = stage(full.select(*identity, "part", "doc_id").join(firsts, [*identity, "part"]).where("doc_id != low").select(F.col("low").alias("a"), F.col("doc_id").alias("b")).distinct(), "copies")
    single = full.join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")
    banded = single.select("doc_id", "part", F.explode("bands").alias("bucket"))
    # Most buckets hold one document. Their rows need not move a second time.
    shared = stage(links.ends(banded, ["bucket"], "doc_id").where("low != high"), "shared-buckets")
    likely = listed(banded, shared.select("bucket"), "bucket").where("listed")
    crowded = stage(likely.join(shared, ["bucket", "part"]).select("bucket", "doc_id", F.col("low").alias("head")), "buckets")
    held = _sets(docs, crowded.select("doc_id").distinct())
    sets = held.dropDuplicates(["doc_id"])
    tried = crowded.where("doc_id != head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    found = stage(_confirmed(tried, sets), "confirmed")
    group = stage(links.components(found), "groups")

    def with_group(members: DataFrame) -> DataFrame:
        return members.join(group, "doc_id", "left").select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))

    members = stage(_with_total(_of_several_groups(with_group(crowded)).distinct()), "members")
    large = members.where(F.col("all") > BLOCK).select("doc_id").distinct()
    rare = _of_several_groups(with_group(_by_rare_shingles(sets.join(large, "doc_id", "left_semi"))))
    compared = members.where(F.col("all") <= BLOCK).drop("all").unionByName(rare)
    brief = single.select("doc_id", "n_shingles", "brief").dropDuplicates(["doc_id"])
    likely = stage(_likely_members(compared.join(brief, "doc_id")), "likely")
    needed = listed(held, likely.select("doc_id").distinct()).where("listed").drop("listed").dropDuplicates(["doc_id"])
    more = _linked_members(_different_buckets(likely, tried), needed)
    group = links.components(found.unionByName(more).unionByName(copies))
    component = F.coalesce("component", "doc_id")
    return every.select("doc_id", "n_shingles").join(group, "doc_id", "left").select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each group only, all columns as they are."""
    gone = stage(find_groups(docs).where(~F.col("kept")).select("doc_id").distinct(), "duplicates")
    marked = listed(docs, gone)
    doubtful = marked.where("listed").join(gone, "doc_id", "left_anti")
    return marked.where(~F.col("listed")).select(*docs.columns).unionByName(doubtful.select(*docs.columns))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return find_groups(spark.read.parquet(f"{root}/documents.parquet"))
