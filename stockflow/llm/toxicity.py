"""Toxicity of documents learned from document labels by multiple-instance learning.

A document is toxic if any of its sentences is. A sentence's probability is a logistic
function of its words and word beginnings, and a document's is the noisy-or of what its
sentences add to the probability that any sentence has, so that length alone makes no
document toxic. Only documents have labels, so the fit has to find the sentences itself;
``sentence`` and ``sentence_score`` point at the worst one.

The more sentences a document has, the likelier one of them looks toxic by chance. In
documents much longer than usual, each sentence therefore needs stronger signs, and weak
ones never add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import text
from stockflow.session import stage

#: Most different labelled texts that the weights are fitted to.
TRAINING_DOCUMENTS = 40_000
#: Most words and word beginnings that get a weight.
FEATURES = 4000
#: Standard deviations by which a feature has to be commoner in toxic documents.
SURPRISE = 4.0
THRESHOLD = 0.3
#: What a sentence has to add, in natural logarithms of the chance of a clean document, to count.
LEAST_ADDED = 0.05
#: Times the usual number of sentences from which on a document is long. From there, the odds
#: of each sentence fall as the number rises, down to the given share.
LONG, LEAST_ODDS = 4, 0.01
#: Length in bytes of the word beginnings that count as features besides whole words.
BEGINNING = 4
#: Bytes of text that a task cuts into words at a time. It needs about a hundred times as much memory.
CUT_BYTES = 1 << 20

_ENDS = np.zeros(256, np.int64)
_ENDS[list(b".!?\n")] = 1


class Model(NamedTuple):
    """Sorted feature keys, a weight for each, the weight of any sentence, and how many
    sentences documents usually have."""

    key: np.ndarray
    weight: np.ndarray
    bias: float
    sentences: float


class _Features(NamedTuple):
    key: np.ndarray
    sentence: np.ndarray
    first_sentence: np.ndarray
    words: text.Words


def _features(texts: pa.Array) -> _Features:
    """Keys of all words, then of all beginnings, with the number of their sentence."""
    x = text.words(texts, text.ALPHANUMERIC)
    hashes = text.Hashes(x.data, fold_case=True)
    begin = hashes.of(x.start, np.minimum(x.end, x.start + BEGINNING)) ^ np.uint64(1)
    stops = np.concatenate([[0], np.cumsum(_ENDS[x.data])])
    row = np.repeat(np.arange(len(texts)), np.diff(x.first))
    mark = stops[x.start] + row
    _, sentence = np.unique(mark, return_inverse=True)
    count = int(sentence.max(initial=-1)) + 1
    first = np.append(sentence, count)[x.first]
    return _Features(np.concatenate([x.key, begin]), np.concatenate([sentence, sentence]), first, x)


def _telling_features(sample: DataFrame, most: int, weight: tuple[float, float]) -> np.ndarray:
    """Keys whose share among toxic documents differs most from that among the others.

    A clean and a toxic row count as much as ``weight`` says.
    """

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text", CUT_BYTES):
                x = _features(part.column("text"))
                row = np.searchsorted(x.first_sentence, x.sentence, "right") - 1
                pairs = np.unique(np.stack([x.key.view(np.int64), row]), axis=1) if len(row) else np.zeros((2, 0), np.int64)
                toxic, n = (part.column(c).to_numpy(zero_copy_only=False)[pairs[1]] for c in ("toxic", "n"))
                codes, where = text.distinct(pairs[0])
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0][where]), *(pa.array(np.bincount(codes, v, len(where)).astype(np.int64)) for v in (toxic * n, (1 - toxic) * n))], ["key", "toxic", "clean"])

    toxic, clean = sample.agg(*[F.coalesce(F.sum(F.when(F.col("toxic") == v, F.col("n"))), F.lit(0)) * weight[v] for v in (1, 0)]).first()
    counts = sample.select("text", "toxic", "n").mapInArrow(present, "key long, toxic long, clean long").groupBy("key").agg((F.sum("toxic") * weight[1]).alias("a"), (F.sum("clean") * weight[0]).alias("b"))
    seen = F.col("a") + F.col("b")
    usual = seen * (toxic / max(1, toxic + clean))
    surprise = (F.col("a") - usual) / F.sqrt(usual + 0.5)
    best = counts.where(surprise >= SURPRISE).orderBy(F.desc(surprise), "key").limit(most)
    return np.sort(best.select("key").toArrow()["key"].to_numpy().view(np.uint64))


class _Labelled(NamedTuple):
    """Some documents: features of their sentences one after another, how many each sentence
    has, its document, each document's number of sentences without any, its label, and how
    many documents it stands for."""

    features: np.ndarray
    counts: np.ndarray
    document: np.ndarray
    plain: np.ndarray
    toxic: np.ndarray
    weight: np.ndarray


def _slope(at: np.ndarray, x: _Labelled) -> np.ndarray:
    """Slope of the log-likelihood of the labels by each weight; the last one is the bias."""
    logit = np.clip(at[-1] + np.add.reduceat(at[x.features], np.cumsum(x.counts) - x.counts), -30, 30)
    clean = -np.bincount(x.document, np.logaddexp(0, logit), len(x.plain)) - x.plain * np.logaddexp(0, at[-1])
    # d log-likelihood / d log P(no sentence is toxic)
    pull = np.where(x.toxic == 1, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), 1.0) * x.weight
    by_sentence = -pull[x.document] / (1 + np.exp(-logit))
    own = np.bincount(x.features, np.repeat(by_sentence, x.counts), len(at) - 1)
    return np.append(own, by_sentence.sum() - (pull * x.plain).sum() / (1 + np.exp(-at[-1])))


def _noisy_or(blocks: list[_Labelled], size: int, steps: int) -> tuple[np.ndarray, float]:
    """Weights by gradient ascent (Adam) on the likelihood of the document labels.

    One block is worked on at a time, so that memory beyond the blocks stays small.
    """
    at = np.append(np.zeros(size), -6.0)
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        slope = sum(_slope(at, x) for x in blocks) - 0.02 * np.append(at[:-1], 0)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        at = at + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return at[:-1], float(at[-1])


def _sample(docs: DataFrame, labels: DataFrame | None, most: int) -> tuple[DataFrame, tuple[float, float]]:
    """Different texts (``text``, ``toxic``, ``copies``, and ``n``, how many each stands for),
    and what a clean and a toxic one weigh.

    Texts are chosen by their hashes, so that only those of the sample move.
    """
    copies = F.xxhash64("text", F.lit(9)).alias("copies")
    own = docs.where("text is not null")
    known = own.select(copies, "toxic") if labels is None else own.select("doc_id", copies).join(labels.select("doc_id", "toxic"), "doc_id")
    known = known.select("copies", F.col("toxic").cast("long").alias("toxic")).where("toxic in (0, 1)")
    classes = stage(known.groupBy("copies", "toxic").agg(F.count("*").alias("n")), "labelled-texts")
    sizes = {r["toxic"]: r["count"] for r in classes.groupBy("toxic").count().collect()}
    share = [min(1.0, (most - min(sizes.get(1 - v, 0), most // 2)) / max(1, sizes.get(v, 0))) for v in (0, 1)]
    taken = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]) * (1 << 30)
    # At most about ``most`` rows of three numbers.
    chosen = F.broadcast(classes.where(F.pmod("copies", F.lit(1 << 30)) < taken))
    sample = own.select("text", copies).join(chosen, "copies").dropDuplicates(["copies", "toxic"])
    return stage(sample, "toxicity-sample"), (max(share) / share[0], max(share) / share[1])


def fit(docs: DataFrame, labels: DataFrame | None = None, *, most: int = TRAINING_DOCUMENTS, features: int = FEATURES, steps: int = 300) -> Model:
    """Fit to the ``text`` of ``docs``, and the ``toxic`` of ``labels`` with the same ``doc_id``,
    or of ``docs`` itself. Rows with a NULL, or a label other than 0 and 1, are left out.
    Without a toxic and a clean document every score is near 0.

    Of more than ``most`` different texts about that many are taken, by a hash, and of
    neither label fewer than half of that if it has them. Copies of a text are one text that
    weighs as much as all of them. The driver gets only the occurrences of chosen features.
    """
    text.prepare(docs.sparkSession)
    sample, weight = _sample(docs, labels, most)
    chosen = _telling_features(sample, features, weight)
    if not len(chosen):
        return Model(chosen, np.zeros(0), -12.0, 1.0)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text", CUT_BYTES):
                x = _features(part.column("text"))
                at = np.minimum(np.searchsorted(chosen, x.key), len(chosen) - 1)
                hit = np.unique(np.stack([x.sentence, at])[:, chosen[at] == x.key], axis=1)
                held, counts = np.unique(hit[0], return_counts=True)
                lists = [
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(by, x.first_sentence).astype(np.int32)), pa.array(v.astype(np.int32)))
                    for by, v in ((hit[0], hit[1]), (held, counts))
                ]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("copies", "toxic", "n")), pa.array(np.diff(x.first_sentence)), *lists], ["copies", "toxic", "n", "sentences", "features", "counts"])

    rows = sample.mapInArrow(occurrences, "copies long, toxic long, n long, sentences long, features array<int>, counts array<int>")
    found = rows.orderBy("copies", "toxic").drop("copies").toArrow()
    blocks = []
    for part in found.to_batches():
        document = np.repeat(np.arange(len(part)), part["counts"].value_lengths().to_numpy())
        plain = part["sentences"].to_numpy() - np.bincount(document, minlength=len(part))
        toxic = part["toxic"].to_numpy()
        blocks.append(_Labelled(part["features"].flatten().to_numpy(), part["counts"].flatten().to_numpy(), document, plain, toxic, part["n"].to_numpy() * np.array(weight)[toxic]))
    weights, bias = _noisy_or(blocks, len(chosen), steps)
    often = np.concatenate([x.weight for x in blocks])
    return Model(chosen, weights, bias, float(often @ found["sentences"].to_numpy() / often.sum()))


def _score(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, _Features]:
    """Each row's score, its worst sentence (number in the row) and that one's score."""
    x = _features(texts)
    count, rows = int(x.first_sentence[-1]), len(texts)
    logit = np.full(count, model.bias)
    if len(model.key):
        at = np.minimum(np.searchsorted(model.key, x.key), len(model.key) - 1)
        hit = np.flatnonzero(model.key[at] == x.key)
        pairs = np.unique(np.stack([x.sentence[hit], at[hit]]), axis=1)
        logit += np.bincount(pairs[0], model.weight[pairs[1]], count)
    sentences = np.diff(x.first_sentence)
    row = np.repeat(np.arange(rows), sentences)
    odds = np.clip(LONG * max(model.sentences, 1) / np.maximum(sentences, 1), LEAST_ODDS, 1)
    added = np.logaddexp(0, logit + np.log(odds)[row]) - np.logaddexp(0, model.bias)
    score = -np.expm1(-text.row_sums(np.where(added > LEAST_ADDED, added, 0), x.first_sentence))
    order = np.lexsort((np.arange(count), -logit, row))
    worst, top = np.full(rows, -1), np.zeros(rows)
    some = np.flatnonzero(np.diff(x.first_sentence))
    best = order[x.first_sentence[some]]
    worst[some], top[some] = best - x.first_sentence[some], 1 / (1 + np.exp(-logit[best]))
    return np.clip(score, 0, 1), worst, top, x


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score``, ``sentence`` and ``sentence_score`` of every ``docs.text``.

    ``sentence`` is the text of the likeliest toxic sentence. A text without a letter or
    digit, empty or NULL, has score 0 and no sentence. Equal texts get equal scores.
    """
    text.prepare(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text", CUT_BYTES):
                total, worst, top, x = _score(model, part.column("text"))
                some = worst >= 0
                number = (x.first_sentence[:-1] + worst)[some]
                own = x.sentence[: len(x.words.key)]
                begin, end = x.words.start[np.searchsorted(own, number)], x.words.end[np.searchsorted(own, number, "right") - 1]
                sentence = np.full(len(part), None, object)
                sentence[some] = [x.words.data[a:b].tobytes().decode() for a, b in zip(begin, end, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(total), pa.array(sentence, pa.string()), pa.array(top)], ["doc_id", "score", "sentence", "sentence_score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, sentence string, sentence_score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below ``threshold``."""
    text.prepare(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text", CUT_BYTES):
                yield part.filter(pa.array(_score(model, part.column("text"))[0] < threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, one label in four held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(docs, labels.where(~held_out))
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentence", "sentence_score")
