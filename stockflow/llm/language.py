"""Language of texts by subword unigrams summed over all segmentations.

Each language has its own probabilities for the pieces of one public vocabulary. A text
belongs to the language that makes it most likely.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import lattice, text
from stockflow.llm.likelihood import VOCABULARY, _scores, count_words
from stockflow.session import stage

#: Most different training texts of a language that the piece probabilities are fitted to.
TRAINING_DOCUMENTS = 2000
UNKNOWN = "und"


def _sample(docs: DataFrame, most: int) -> tuple[DataFrame, list[str]]:
    """About ``most`` different texts of each language, chosen by a hash, with all copies."""
    copies = F.xxhash64("text", F.lit(11))
    sizes = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.countDistinct(copies).alias("n")).collect()}
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, most / n))]) if sizes else F.create_map(F.lit(""), F.lit(0.0))
    draw = F.pmod(copies, F.lit(1 << 30)) / float(1 << 30)
    return docs.where(draw < share[F.col("lang")]), sorted(sizes)


def identify_languages(docs: DataFrame, training: Column, vocabulary: str, *, most: int = TRAINING_DOCUMENTS, rounds: int = 2, smoothing: float = 0.5) -> DataFrame:
    """Predict the language of every ``docs.text``: ``doc_id``, ``training``, ``lang_pred``
    and ``score``, the probability of that language given the text.

    Only rows where ``training`` is true and ``lang`` is known are learned from. A text
    that is NULL, empty or without any letter is ``und`` with score 0, and so is every text
    if there is nothing to learn from. Equal texts get equal results.
    """
    spark = docs.sparkSession
    text.prepare(spark)
    docs = docs.select("doc_id", "text", "lang", F.coalesce(training, F.lit(False)).alias("training"))
    sample, languages = _sample(docs.where("training and lang is not null and text is not null"), most)
    sample = stage(sample.select("text", "lang"), "language-sample")
    counts = [count_words(sample.where(F.col("lang") == lang)).select("word", *[(F.col("n") if i == j else F.lit(0)).cast("long").alias(f"n{j}") for j in range(len(languages))]) for i, lang in enumerate(languages)]
    pieces = lattice.Pieces(vocabulary)
    if counts:
        words = counts[0]
        for more in counts[1:]:
            words = words.unionAll(more)
        logp = lattice.fit(stage(words, "language-words"), pieces, [f"n{j}" for j in range(len(languages))], rounds, smoothing)
    else:
        logp = np.zeros((pieces.size, 0))
    shared = spark.sparkContext.broadcast((pieces, logp))
    model = os.urandom(8).hex()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, logp = shared.value
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            for part in text.slices(batch, "text"):
                letters = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best, score = np.full(len(part), len(languages)), np.zeros(len(part))
                if languages:
                    x = text.words(part.column("text"))
                    codes, where = text.distinct(x.key)
                    total = text.row_sums(_scores(pieces, logp, model, x, where)[codes], x.first)
                    odds = np.exp(total - total.max(1, keepdims=True))
                    best = np.where(letters, total.argmax(1), best)
                    score = np.where(letters, 1 / odds.sum(1), score)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("training"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "training", "lang_pred", "score"])

    return docs.select("doc_id", "training", "text").mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, training boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, one in five of them held out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    found = identify_languages(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 0, vocabulary)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "lang_pred", "score")
