"""Likelihood of documents under a subword language model.

A text is a sequence of words and one end. The model draws a word as a sequence of
vocabulary pieces and sums over all ways to cut the word into pieces, so that no word,
however rare, has probability 0. The lattice of a word seen in training has one more
path, the word as a whole, weighed by its count less ``DISCOUNT``; what the discounts
free goes to the pieces, which are therefore fitted to distinct words. A plain word
model, smoothed by half a count, is scored beside it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import lattice, text
from stockflow.session import stage

VOCABULARY = "word_bpe_49k.json"
#: Words counted on the executors' side of the join, as every document has them.
FREQUENT_WORDS = 1 << 17

#: Taken from the count of every training word, for the words that training lacks.
DISCOUNT = 0.75

_memo, _known = text.Memo(), {}


def count_words(docs: DataFrame) -> DataFrame:
    """Distinct lower-cased words of ``docs.text``: ``key long``, ``word string``, ``n long``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text", 2 * text.SLICE_BYTES):
                x = text.words(part.column("text"))
                codes, where = text.distinct(x.key)
                word = text.strings(*text.spans(x.data, x.start[where], x.end[where]))
                yield pa.RecordBatch.from_arrays([pa.array(x.key[where].view(np.int64)), word, pa.array(np.bincount(codes, minlength=len(where)))], ["key", "word", "n"])

    parts = docs.select("text").mapInArrow(count, "key long, word string, n long")
    return parts.groupBy("key", "word").agg(F.sum("n").alias("n"))


def _scores(pieces: lattice.Pieces, logp: np.ndarray, model: str, x: text.Words, where: np.ndarray) -> np.ndarray:
    """Log probability of distinct words, worked out once in each Python worker."""
    if _known.get("model") != model:
        _known.update(model=model, scores=np.zeros((0, logp.shape[1])))
        _memo.at = {}
    rows, new, fresh = _memo.find(x.key[where])
    own = lattice.word_scores(pieces, *text.spans(x.data, x.start[where[new]], x.end[where[new]]), logp)
    _known["scores"] = own if fresh else np.concatenate([_known["scores"], own])
    return _known["scores"][rows]


def score_documents(docs: DataFrame, training: Column, vocabulary: str, *, rounds: int = 3, smoothing: float = 0.1, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Score every text by models learned from the rows where ``training`` is true.

    Returns ``doc_id``, ``training``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (plain word model) and ``score``
    (subword model), both log10 probabilities of the whole text.

    A NULL text is an empty one and has only its end. A NULL ``training`` counts as false.
    Repeated rows are scored each. Without any training word, the pieces keep the
    probabilities that their rank in the vocabulary gives them.
    """
    spark = docs.sparkSession
    text.prepare(spark)
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    counted = stage(count_words(docs.where("training")), "word-counts")
    ends = docs.where("training").count()
    seen, different = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, space = seen + ends, seen + ends + 0.5 * (different + (ends > 0) + 1)
    pieces = lattice.Pieces(vocabulary)
    logp = lattice.fit(counted.select("word", F.lit(1).alias("n")), pieces, ["n"], rounds, smoothing)
    top = counted.orderBy(F.desc("n"), "key").select("key", "n").limit(frequent).toArrow()
    top_key = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(top_key)
    top_key, top_n = np.append(top_key[order], np.uint64(2**64 - 1)), np.append(top["n"].to_numpy()[order], 0)
    stop = (ends + 0.5) / (total + 1)
    whole, cut = (1 - stop) / max(seen, 1), (1 - stop) * (DISCOUNT * different / seen if seen else 1)
    shared = spark.sparkContext.broadcast((pieces, logp, top_key, top_n))
    model = os.urandom(8).hex()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, logp, top_key, top_n = shared.value
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in text.slices(batch, "text"):
                x = text.words(part.column("text"))
                codes, where = text.distinct(x.key)
                spelt = cut * np.exp(_scores(pieces, logp, model, x, where)[:, 0])
                at = np.searchsorted(top_key[:-1], x.key[where])
                frequent = top_key[at] == x.key[where]
                n = np.where(frequent, top_n[at], 0)
                base = np.where(frequent, np.log10((n + 0.5) / space), 0.0)
                own = np.where(frequent, np.log10(np.maximum(whole * np.maximum(n - DISCOUNT, 0) + spelt, 1e-300)), 0.0)
                rare = ~frequent[codes]
                many = np.diff(x.first)
                offset = np.concatenate([[0], np.cumsum(rare)])[x.first]
                lists = [pa.ListArray.from_arrays(pa.array(offset.astype(np.int32)), pa.array(v[rare])) for v in (x.key.view(np.int64), spelt[codes])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + len(part))),
                        part.column("doc_id"),
                        part.column("training"),
                        pa.array(many + 1),
                        pa.array(text.row_sums((frequent & (n > 0))[codes], x.first).astype(np.int64) + (ends > 0)),
                        pa.array(text.row_sums(base[codes], x.first) + np.log10((ends + 0.5) / space)),
                        pa.array(text.row_sums(own[codes], x.first) + np.log10(stop)),
                        *lists,
                    ],
                    ["row", "doc_id", "training", "n_tokens", "n_known", "base_score", "score", "rare", "spelt"],
                )
                row += len(part)

    kind = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, training boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>, spelt array<double>"
    scored = stage(docs.mapInArrow(score, kind), "scored")
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("key"), "spelt"))).join(counted.select("key", "n"), "key", "left")
    n = F.coalesce("n", F.lit(0))
    rest = rare.groupBy("row").agg(
        F.sum(F.log10((n + 0.5) / F.lit(space))).alias("more_base"),
        F.sum(F.log10(F.greatest(F.lit(whole) * F.greatest(n - DISCOUNT, F.lit(0)) + F.col("spelt"), F.lit(1e-300)))).alias("more_score"),
        F.count("n").alias("more_known"),
    )
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document, one in five of them held out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    scored = score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 1, vocabulary)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
