"""Ranked search for the documents that share most, and the rarest, words with a query.

Documents are read twice. The first reading counts in how many of them each query word is.
The second makes posting lists of the query words for some thousand documents at a time and
answers every query on them, in two steps:

* Short lists are added up, word after word, into accumulators, which from then on are one
  list with one bound: its greatest sum.
* This list and the long ones are read side by side, document after document, in windows.
  Lists whose bounds together can't lift a document into the results so far open no
  document; they are only looked up for documents that others have opened, and only while
  the bounds of what is left could still lift it.

A query's results so far are carried on through all documents that a task reads, so that
ever more of them are skipped. Nothing is skipped that could be among the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm import text

RESULTS = 20
#: Bytes of queries that are answered in one pass over the documents.
QUERY_BYTES = 2 << 20
#: Postings of short lists that are added up for a query, as a share of the documents.
SHORT_SHARE = 0.5
#: Documents, and postings, that posting lists are made for at once.
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 1 << 15, 1 << 21
#: Documents that are read side by side before the least score of the results is renewed.
WINDOW = 4096


class Queries(NamedTuple):
    """Sorted keys of all words of some queries, and each query's words (places in ``key``)
    with how often it has them."""

    key: np.ndarray
    words: list[np.ndarray]
    often: list[np.ndarray]


class _Block(NamedTuple):
    """Documents, each with its id, whether that is NULL, and its number of words; and
    postings by word, then document: ``first[w]`` to ``first[w + 1]`` are those of word w."""

    doc: np.ndarray
    null: np.ndarray
    size: np.ndarray
    first: np.ndarray
    row: np.ndarray
    count: np.ndarray


def as_queries(texts: pa.Array) -> Queries:
    """Words of each text; NULL has none."""
    x = text.words(texts, text.ALPHANUMERIC)
    key, code = np.unique(x.key, return_inverse=True)
    own = [np.unique(code[a:b], return_counts=True) for a, b in zip(x.first, x.first[1:], strict=False)]
    return Queries(key, [w for w, _ in own], [n for _, n in own])


def _postings(key: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word (a place in ``key``), row and count of the words of all texts that are in ``key``,
    in the order of rows, and the number of words of each row."""
    x = text.words(texts, text.ALPHANUMERIC)
    at = np.minimum(np.searchsorted(key, x.key), len(key) - 1)
    hit = np.flatnonzero(key[at] == x.key)
    row = np.searchsorted(x.first, hit, "right") - 1
    pair, count = np.unique(row * len(key) + at[hit], return_counts=True)
    return pair % len(key), pair // len(key), count, np.diff(x.first)


def _statistics(docs: DataFrame, key: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a word, words of all documents, and documents that hold each ``key``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(key) + 2, np.int64)
        for batch in batches:
            for part in text.slices(batch, "text"):
                word, _, _, size = _postings(key, part.column("text"))
                total[:-2] += np.bincount(word, minlength=len(key))
                total[-2:] += (size > 0).sum(), size.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(key) + 2, np.int64)
    total[counted["word"].to_numpy()] = counted["n"].to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


def _blocks(batches: Iterator[pa.RecordBatch], key: np.ndarray) -> Iterator[_Block]:
    def block() -> _Block:
        ids = pa.chunked_array(doc, pa.int64())
        word, row, count = (np.concatenate(v) for v in zip(*found, strict=True))
        order = np.argsort(word, kind="stable")
        first = np.searchsorted(word[order], np.arange(len(key) + 1))
        return _Block(ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(), np.concatenate(sizes), first, row[order], count[order])

    doc, sizes, found, rows, postings = [], [], [], 0, 0
    for batch in batches:
        for part in text.slices(batch, "text"):
            word, row, count, size = _postings(key, part.column("text"))
            doc.append(part.column("doc_id"))
            sizes.append(size)
            found.append((word, row + rows, count))
            rows, postings = rows + len(part), postings + len(word)
            if rows >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                yield block()
                doc, sizes, found, rows, postings = [], [], [], 0, 0
    if rows:
        yield block()


class _Results(NamedTuple):
    score: np.ndarray
    doc: np.ndarray
    null: np.ndarray

    def least(self, limit: int) -> int:
        """Least score that a document needs to be among the results."""
        return int(self.score[-1]) if len(self.score) == limit else 1

    def with_more(self, score: np.ndarray, doc: np.ndarray, null: np.ndarray, limit: int) -> _Results:
        score, doc, null = (np.concatenate(v) for v in zip(self, (score, doc, null), strict=True))
        best = np.lexsort((doc, null, -score))[:limit]
        return _Results(score[best], doc[best], null[best])


_NONE = _Results(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))


def _answer(block: _Block, lists: list[tuple[np.ndarray, np.ndarray]], found: _Results, limit: int) -> _Results:
    """``found`` with the documents of ``block`` that belong among the results.

    Each of ``lists`` has the documents of one query word, ascending, and what it adds to
    their scores.
    """
    documents = len(block.doc)
    lists = sorted((x for x in lists if len(x[0])), key=lambda x: len(x[0]))
    short = int(np.searchsorted(np.cumsum([len(x[0]) for x in lists]), SHORT_SHARE * documents, "right"))
    if short > 1:
        sums = np.zeros(documents, np.int64)
        for row, adds in lists[:short]:
            sums[row] += adds
        row = np.flatnonzero(sums)
        lists = [(row, sums[row]), *lists[short:]]
    lists = sorted(((int(adds.max()), row, adds) for row, adds in lists if len(row)), key=lambda x: x[0])
    bound = np.cumsum([0, *(most for most, _, _ in lists)])
    for begin in range(0, documents, WINDOW):
        least = found.least(limit)
        # Lists before this one can't lift a document into the results by themselves.
        opening = int(np.searchsorted(bound[1:], least))
        if opening == len(lists):
            break
        sums = np.zeros(min(WINDOW, documents - begin), np.int64)
        for _, row, adds in lists[opening:]:
            a, b = np.searchsorted(row, [begin, begin + WINDOW])
            sums[row[a:b] - begin] += adds[a:b]
        open_rows = np.flatnonzero(sums)
        score = sums[open_rows]
        for k in range(opening - 1, -1, -1):
            able = score + bound[k + 1] >= least
            open_rows, score = open_rows[able], score[able]
            if not len(score):
                break
            _, row, adds = lists[k]
            at = np.minimum(np.searchsorted(row, open_rows + begin), len(row) - 1)
            score = score + np.where(row[at] == open_rows + begin, adds[at], 0)
        able = score >= least
        rows = open_rows[able] + begin
        found = found.with_more(score[able], block.doc[rows], block.null[rows], limit)
    return found


def _weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Weight of words that ``holding`` of all ``documents`` hold, in thousandths."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


def _search(docs: DataFrame, queries: Queries, limit: int) -> DataFrame:
    """``query`` (its number), ``doc_id`` and ``score`` of results of each task."""
    documents, words, holding = _statistics(docs, queries.key)
    shared = docs.sparkSession.sparkContext.broadcast((queries, _weights(documents, holding)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = shared.value
        found = [_NONE] * len(queries.words)
        for block in _blocks(batches, queries.key):
            length = 75 + 25 * block.size * documents // max(words, 1)
            adds = np.repeat(weight, np.diff(block.first)) * (10**9 * block.count // (1000 * block.count + 12 * length[block.row]))
            for number, (own, often) in enumerate(zip(queries.words, queries.often, strict=True)):
                spans = [(slice(block.first[w], block.first[w + 1]), n) for w, n in zip(own, often, strict=True)]
                found[number] = _answer(block, [(block.row[at], adds[at] * n) for at, n in spans], found[number], limit)
        score, doc, null = (np.concatenate(v) for v in zip(_NONE, *found, strict=True))
        number = np.repeat(np.arange(len(found)), [len(x.score) for x in found])
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(doc, mask=null), pa.array(score)], ["query", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, "query long, doc_id long, score long")


def _first(rows: DataFrame, limit: int, *within: str) -> DataFrame:
    """``rank`` of the first ``limit`` rows of each query, by score, then ``doc_id``."""
    order = Window.partitionBy("query", *within).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def search(docs: DataFrame, items: DataFrame, *, limit: int = RESULTS, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best documents for each item.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. A word
    adds more the fewer documents hold it, the more often the document has it, and the
    shorter the document is. Documents without any of the item's words are no results, and
    equal scores are ranked by ascending ``doc_id``, NULL last. A NULL text has no words.
    Repeated rows are documents, and items, of their own. Beyond ``query_bytes`` of items,
    documents are read anew for each such part.

    Words are told apart by 64-bit hashes.
    """
    text.prepare(docs.sparkSession)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, found = size // query_bytes + 1, None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).select("item_id", F.col("text").cast("string").alias("text")).toArrow()
        queries = as_queries(pa.chunked_array(own["text"].chunks, pa.string()).combine_chunks() if own.num_rows else pa.array([], pa.string()))
        if not len(queries.key):
            continue
        number = own.select(["item_id"]).append_column("query", pa.array(np.arange(own.num_rows)))
        rows = _search(docs, queries, limit)
        # Every task has results for a query: they are thinned out before they meet.
        rows = _first(rows.withColumn("part", F.spark_partition_id() % 64), limit, "part").drop("part")
        ranked = _first(rows, limit).join(docs.sparkSession.createDataFrame(number), "query")
        found = ranked if found is None else found.unionAll(ranked)
    if found is None:
        found = items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def documents_like_items(spark: SparkSession, root: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
