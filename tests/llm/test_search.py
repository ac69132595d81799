"""Ranked search against scores added up word by word."""

from __future__ import annotations

import math
import re
from collections import Counter

from stockflow.llm import search
from tests.llm.test_operators import KIND, ODD, frame, prose


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(texts, items, limit=20):
    held = [Counter(terms(t)) for t in texts]
    sizes = [sum(h.values()) for h in held]
    documents, words = sum(n > 0 for n in sizes), sum(sizes)
    within = Counter(w for h in held for w in h)
    for item_id, item in items:
        scores = []
        for i, own in enumerate(held):
            length = 75 + 25 * sizes[i] * documents // words
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * within[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 12 * length)) for w in terms(item))
            if score > 0:
                scores.append((-score, i))
        yield from ((item_id, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:limit], 1))


def rows(found):
    return sorted((r.item_id, r.rank, r.doc_id, r.score) for r in found.collect())


def test_ranking_equals_plain_sums(spark):
    common = "the river the stone " * 3
    texts = [*ODD, *(common + prose(i, 20 + 40 * (i % 5)) for i in range(400)), prose(3), prose(3), "Zebra crossing"]
    items = [(1, common + prose(3, 12)), (2, "ZEBRA zebra!"), (3, None), (4, "..."), (5, "unheard-of"), (6, "the"), (7, prose(9, 50)), (8, "çódé")]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert rows(search.search(frame(spark, texts), table)) == sorted(ranking(texts, items))
    in_parts = search.search(frame(spark, texts).repartition(5), table, limit=3, query_bytes=300)
    assert rows(in_parts) == sorted(ranking(texts, items, 3))


def test_equal_scores_rank_by_id_and_repeated_rows_count(spark):
    docs = spark.createDataFrame([(i, "red fox", None, None, "x") for i in (7, None, 3, 3)] + [(1, "blue", None, None, "x")] * 9, KIND)
    items = spark.createDataFrame([(1, "fox"), (1, "fox"), (None, "fox")], "item_id long, text string")
    found = search.search(docs, items).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in found if r.doc_id) == sorted((i, k, d) for i in (0, 1, 1) for k, d in ((1, 3), (2, 3), (3, 7)))
    assert [r.rank for r in found if r.doc_id is None] == [4] * 3


def test_no_documents_or_items(spark):
    docs, items = frame(spark, ODD), spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert [search.search(d, i).count() for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs, items))] == [0, 0, 1]
