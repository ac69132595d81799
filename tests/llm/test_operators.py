"""Corpus operators on small made-up documents, against brute force, exact round trips
and held-out labels. Odd rows are NULL, blank, repeated and very long texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm import contamination, fingerprints, language, lattice, likelihood, mixing, near_duplicates, secrets, text, token_files, toxicity, warc
from stockflow.session import new_work_dir
from tests.conftest import tables_root

KIND = "doc_id long, text string, lang string, source string, bucket string"
ODD = [None, "", " \n\t", "one", "!?", "Ünï   çódé 😀", "word " * 50_000]


def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), encoding="utf-8") as file:
        return file.read()


def prose(seed: int, size: int = 60, words: str = "river stone cloud paper window garden silver market winter music letter") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(words.split()) + draw.choice(["", "s", "ed", "ing"]) for _ in range(size))


def frame(spark, texts, first=0):
    """Documents with a column whose name operators use inside as well."""
    rows = [(first + i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, KIND)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, [*ODD, *(prose(i) for i in range(30)), prose(1), prose(2) + " end"]).cache()


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    base = [prose(i, 80) for i in range(8)]
    draw, texts = random.Random(3), [*ODD, *base]
    for text in base * 8:
        words = text.split()
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(99)}"
        texts.append(" ".join(words))
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.find_groups(frame(spark, texts)).collect()}
    assert got == {i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_archives_return_every_payload(spark):
    html = ["<p>a</p>", None, "<p>a</p>", "", "x" * 3_000_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://t.test/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    chunks = warc.read_chunks(warc.write_archives(pages, new_work_dir(spark, "warc"))).collect()
    last = {c.page_id: c for c in chunks if c.last}
    assert {i: (c.record_type, c.refers_to) for i, c in last.items()} == {0: ("response", None), 1: ("response", None), 2: ("revisit", 0), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 0)}
    for i, h in enumerate(html):
        body = (h or "").encode()
        assert (last[i].payload_bytes, last[i].payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
    assert b"".join(bytes(c.data) for c in sorted(chunks, key=lambda c: c.chunk) if c.page_id == 4) == b"x" * 3_000_000


def test_edited_items_are_found(spark):
    item = prose(99, 30)
    edited = item.replace("s ", "z ", 2).upper()
    texts = [*ODD, prose(5) + " " + item + " " + prose(6), "Start, " + edited + "!", prose(7), item[: len(item) // 2]]
    items = spark.createDataFrame([(1, item), (2, None), (3, "...")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in contamination.find_items(frame(spark, texts), items).collect()}
    assert found == {(7, 1): 0, (8, 1): 2}
    assert contamination.drop_contaminated(frame(spark, texts), items).count() == len(texts) - 2


def test_items_are_found_as_whole_words_only(spark):
    item = "the river met a silver stone in the winter"
    texts = ["a stone, alone", "stone; One!", "über den Fluß", "say “one”—now", "这是一个测试吗", f"{item}s", f"{item}land", f"x{item}"]
    items = spark.createDataFrame([(1, "one"), (2, "ber"), (3, "一个测试"), (4, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.edits, r.passage) for r in contamination.find_items(frame(spark, texts), items).collect()}
    assert found == {(1, 1): (0, "One"), (3, 1): (0, "one"), (4, 3): (0, "一个测试"), (5, 4): (1, f"{item}s"), (7, 4): (1, f"x{item}")}


def test_items_are_found_whatever_their_quotes_and_capitals(spark):
    item = "It's a test - \"the élan of rivers\" isn't what stones wanted, is it?"
    texts = ["“It’s a test — “the Élan of rivers” isn’t what stones wanted, is it?”", "IT'S A TEST: «THE ÉLAN OF RIVERS» ISN'T WHAT STONES WANTED", "Its a test, the élan of stones"]
    docs, items = frame(spark, texts), spark.createDataFrame([(1, item), (2, "ÉLAN OF RIVERS")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.edits, r.passage) for r in contamination.find_items(docs, items, item_bytes=40).collect()}
    assert found == {(0, 1): (0, texts[0][1:-2]), (0, 2): (0, "Élan of rivers"), (1, 2): (0, "ÉLAN OF RIVERS")}
    assert [r.doc_id for r in contamination.drop_contaminated(docs, items, item_bytes=40).collect()] == [2]


def test_distance_equals_table():
    draw = random.Random(1)
    for _ in range(300):
        item, passage = ("".join(draw.choices("ab ", k=draw.randint(1, 12))) for _ in range(2))
        row = [0] * (len(passage) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(passage, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert contamination.distance(item, passage) == (min(row), row.index(min(row)))
        row = list(range(len(passage) + 1))
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(passage, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert list(contamination._edits(item, passage, True)) == row[1:]


def test_packed_ids_round_trip():
    draw = np.random.default_rng(1)
    for size in (0, 1, 60, 61, 1024, 1025, 3000):
        for top in (1, 2, 50_000, 2**32, 2**64 - 1):
            ids = (draw.random(size) ** 4 * top).astype(np.uint64)
            assert (token_files.unpack(*token_files.pack(ids), size) == ids).all()


def test_token_files_hold_the_tokenizer_ids(docs, spark):
    tokenizer = Tokenizer.from_str(vocabulary())
    manifest = token_files.write_tokens(docs, vocabulary(), new_work_dir(spark, "tokens"))
    got, start = sorted(token_files.read_tokens(manifest).collect()), 0
    for row, doc in zip(got, sorted(docs.collect()), strict=True):
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, token_files.END]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc.doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_word_score_sums_all_segmentations():
    pieces = lattice.Pieces('{"model": {"vocab": {"a": 0, "b": 1, "ab": 2, "a</w>": 3, "b</w>": 4, "ab</w>": 5}}}')
    p = np.array([0.1, 0.2, 0.15, 0.25, 0.2, 0.1])
    got = lattice.word_scores(pieces, np.frombuffer(b"abab", np.uint8), np.array([0, 4]), np.log(p)[:, None])
    want = p[2] * p[5] + p[0] * p[1] * p[5] + p[2] * p[0] * p[4] + p[0] * p[1] * p[0] * p[4]
    assert np.isclose(np.exp(got[0, 0]), want)


def test_likelihood_counts_and_prefers_known_text(docs):
    got = {r.doc_id: r for r in likelihood.score_documents(docs, F.col("doc_id") >= 7, vocabulary()).collect()}
    assert got[0].n_tokens == got[1].n_tokens == 1 and got[6].n_tokens == 50_001
    assert all(np.isfinite(r.score) and r.score <= 0 for r in got.values())
    assert got[10].n_known == got[10].n_tokens and got[10].score / 61 > got[5].score / got[5].n_tokens


def test_languages_of_unseen_texts(spark):
    words = {"en": "the house with many small windows and doors", "de": "das haus mit vielen kleinen fenstern und türen"}
    rows = [(i, prose(i, 20, words[lang]), lang, None, "x") for i, lang in enumerate(["en", "de"] * 20)]
    odd = [(100 + i, t, None, None, "x") for i, t in enumerate(ODD)]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows + odd, KIND), F.col("doc_id") < 30, vocabulary()).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _, _ in rows)
    assert [got[100 + i].lang_pred for i in (0, 1, 2, 4)] == ["und"] * 4


def test_rules_and_network_find_secrets(spark):
    # Credentials made up for the test.
    draw = random.Random(5)
    value = lambda: "".join(draw.choices("0123456789abcdef", k=13))
    texts = [*ODD, f"é x {value()} y", "on 2024-01-01T00 at", 'api_key: "Zz00zz11zz22zz"', "AKIA" + "Q7" * 8]
    texts += [f"{prose(i, 5)} password={value()} {prose(i, 5)} 4{draw.randrange(10**14, 10**15)} z" for i in range(120)]
    got = {r.doc_id: r.spans for r in secrets.find_secrets(frame(spark, texts)).select("doc_id", secrets.as_text("secrets").alias("spans")).collect()}
    assert [got[i] for i in range(7)] == [""] * 7
    assert [got[i] for i in range(7, 11)] == ["network:4:17", "", "assign:0:24", "access:0:20"]
    assert all("assign:" in got[i] and "hex:" in got[i] for i in range(11, len(texts)))


def test_keys_without_digits_are_found_and_long_words_are_not(spark):
    # Credentials made up for the test.
    draw = random.Random(6)
    key = lambda letters: "".join(draw.choices(letters, k=20))
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = [f"{a}{b}" for a in ("counter", "inter", "Electro", "micro") for b in ("revolutionary", "dependencies", "magnetically", "architecture")]
    texts = [f"take {key(letters)} now" for _ in range(40)] + [f"take {draw.choice(words)} now" for _ in range(200)]
    texts += [f"{prose(i, 5)} password={key(letters + '0123456789')} {prose(i, 5)}" for i in range(120)]
    got = [r.spans for r in secrets.find_secrets(frame(spark, texts)).orderBy("doc_id").select(secrets.as_text("secrets").alias("spans")).collect()]
    assert sum(s == "network:5:25" for s in got[:40]) >= 36
    assert got[40:240] == [""] * 200


def test_toxic_sentences_are_learned_from_documents(spark):
    # Insults made up for the test.
    texts = [f"{prose(i, 8)}. {'You grubble snork' if i % 3 == 0 else prose(i + 500, 3)}. {prose(i + 900, 8)}." for i in range(300)]
    rows = frame(spark, texts).withColumn("toxic", (F.col("doc_id") % 3 == 0).cast("int"))
    model = toxicity.fit(rows.where("doc_id < 200"))
    got = {r.doc_id: r for r in toxicity.score_documents(frame(spark, texts + ODD), model).collect()}
    assert all((got[i].score >= toxicity.THRESHOLD) == (i % 3 == 0) for i in range(300))
    assert got[201].sentence == "You grubble snork"
    assert all(got[300 + i].score < toxicity.THRESHOLD for i in range(len(ODD)))
    assert toxicity.drop_toxic(frame(spark, texts), model).count() == 200
    long = frame(spark, ["The river met a stone. " * 100_000, "The river met a stone. " * 100_000 + "You grubble snork."])
    assert [r.doc_id for r in toxicity.drop_toxic(long, model).collect()] == [0]


def test_long_clean_documents_are_kept(spark):
    docs, labels = (spark.read.parquet(f"{tables_root('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels)
    rows = [r.asDict() for r in docs.join(labels, "doc_id").where("text is not null").select("doc_id", "text", "toxic").orderBy(F.xxhash64("doc_id")).collect()]
    clean = [r["text"] for r in rows if r["toxic"] == 0]
    joined = [". ".join(clean[i : i + 100]) for i in range(0, 2000, 100)]
    assert toxicity.drop_toxic(frame(spark, joined), model).count() >= 19
    bad = frame(spark, [r["text"] for r in rows if r["toxic"] == 1])
    worst = toxicity.score_documents(bad, model).orderBy(F.desc("sentence_score"), "doc_id").first().sentence
    assert toxicity.drop_toxic(frame(spark, [f"{t}. {worst}. {clean[0]}" for t in joined]), model).count() == 0


def test_labels_of_few_texts_with_many_copies_are_learned(spark):
    # Credentials and insults made up for the test.
    numbers = [(f"on {10**13 + i} at".encode(), 3, 14, 0) for i in range(300)]
    for i in range(3):
        keys = [(f"password=4f9a{i}c07be21d x".encode(), 9, 14, 1)] * 300
        network = secrets.fit(spark.createDataFrame(numbers + keys, "window binary, skip long, size long, label long"), most=20, steps=60)
        assert network is not None
        texts = [(f"You grubble snork {i}.", 1)] * 300 + [(prose(j), 0) for j in range(300)]
        model = toxicity.fit(spark.createDataFrame(texts, "text string, toxic int"), most=40)
        (row,) = toxicity.score_documents(frame(spark, ["You grubble snork."]), model).collect()
        assert row.score >= toxicity.THRESHOLD
        spoken = spark.createDataFrame([(f"ein haus {i}", "de")] * 300 + [(prose(j), "en") for j in range(300)], "text string, lang string")
        sizes = {r["lang"]: r["count"] for r in language._sample(spoken, 20)[0].groupBy("lang").count().collect()}
        assert sizes["de"] == 300 and 5 <= sizes["en"] <= 40


def test_documents_that_meet_in_many_buckets_are_compared_once(spark):
    groups = {1: [1, 2, 3], 2: [1, 2, 3], 3: [1, 2], 4: [4, 5], 5: [4, 5], 6: [1, 4]}
    members = spark.createDataFrame([(b, d) for b, own in groups.items() for d in own], "bucket long, doc_id long")
    tried = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    left = near_duplicates._different_buckets(members, tried).collect()
    assert sorted((r.bucket, r.doc_id) for r in left) == [(1, 1), (1, 2), (1, 3), (4, 4), (4, 5), (6, 1), (6, 4)]


def test_large_component_is_not_repeated_for_the_few_beside_it(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    # Members and their components: a large one, and more than a block of others.
    component = {d: 0 if d < 200 else d // 2 for d in range(230)}
    for beside in (3, 30):
        own = {d: c for d, c in component.items() if d < 200 + beside}
        members = spark.createDataFrame([(7, d, c, 5) for d, c in own.items()], "bucket long, doc_id long, component long, n_shingles long")
        groups = {}
        for r in near_duplicates._in_blocks(members).collect():
            groups.setdefault((r.i, r.j), []).append(r.doc_id)
        met = {(a, b) for g in groups.values() for a in g for b in g}
        assert all((a, b) in met for a in own for b in own if own[a] != own[b])
        # Once for each block of the others.
        assert sum(0 in g for g in groups.values()) == (1 if beside == 3 else 2)


def test_toxicity_of_a_large_batch_takes_little_memory():
    texts = pa.RecordBatch.from_arrays([pa.array([prose(i, 150) for i in range(100)] * 80)], ["text"])
    model = toxicity.Model(np.arange(9, dtype=np.uint64), np.zeros(9), -6.0, 1.0)
    tracemalloc.start()
    try:
        for part in text.slices(texts, "text", toxicity.CUT_BYTES):
            toxicity._score(model, part.column("text"))
        assert tracemalloc.get_traced_memory()[1] < 150 << 20
    finally:
        tracemalloc.stop()


def test_search_and_encoding_of_a_large_batch_take_little_memory():
    texts = pa.RecordBatch.from_arrays([pa.array([prose(i, 150) for i in range(100)] * 80)], ["text"])
    known = vocabulary()
    steps = ((contamination.CUT_BYTES, contamination.plain), (token_files.CUT_BYTES, lambda part: token_files._token_ids(known, part, 1)))
    for size, work in steps:
        tracemalloc.start()
        try:
            for part in text.slices(texts, "text", size):
                work(part.column("text"))
            assert tracemalloc.get_traced_memory()[1] < 60 << 20
        finally:
            tracemalloc.stop()


def test_network_learns_from_findings_beyond_the_first(spark):
    # Keys made up for the test. Those with a slash are never among the first findings.
    draw = random.Random(8)
    made = lambda letters, n: ["".join(draw.choices(letters, k=14)) for _ in range(n)]
    rows = [(w, 0) for w in made("GHKLMN", 900)] + [(w, 1) for w in made("0123456789", 600)]
    keys = spark.createDataFrame([(w[:7] + "/" + w[8:],) for w in made("GHKLMN", 1200)], "word string")
    late = [r.word for r in keys.where("pmod(xxhash64(cast(word as binary), 5), 1 << 30) >= 1 << 29").collect()]
    rows += [(w, 1) for w in late[50:]]
    network = secrets.fit(spark.createDataFrame([(w.encode(), 0, 14, v) for w, v in rows], "window binary, skip long, size long, label long"), most=60, steps=100)

    def taken(words):
        codes, offset = secrets._codes(pa.array([w.encode() for w in words]), np.zeros(len(words), int), np.full(len(words), 14))
        logit = secrets._logit(network.kernel, network.weight, codes, offset)
        return (secrets._chance(network.scale[0] * logit + network.scale[1]) >= network.threshold[1]).mean()

    assert taken(late[:50]) >= 0.9 and taken(made("GHKLMN", 50)) <= 0.1


def test_mix_meets_its_targets(docs):
    mixed = mixing.mix(docs)
    rows = mixed.collect()
    assert all(0 <= r.taken <= 2 * r.size for r in rows) and len(rows) == docs.count()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3 * mixing.BLOCK_WORDS
    assert sorted(rows, key=lambda r: r.doc_id) == sorted(mixing.mix(docs.repartition(3)).collect(), key=lambda r: r.doc_id)


def test_mix_takes_sources_in_turn(spark):
    texts = [" ".join(["word"] * mixing.BLOCK_WORDS)] * 400
    docs = frame(spark, texts).withColumn("source", F.when(F.col("doc_id") < 200, "a").otherwise("b"))
    order = [r.source for r in mixing.mixed_documents(docs).collect()]
    # Source a may be taken twice at most; b has what is left of about 600 documents.
    assert order.count("a") == 400 and abs(len(order) - 600) <= 3
    assert all(abs(order[:n].count("a") - n * 2 / 3) < 4 for n in range(len(order)))


def test_fingerprints_merge_and_estimate(spark):
    a, b = prose(1, 3000), prose(2, 3000)
    row = spark.createDataFrame([(a, a + " " + b, None)], "a string, both string, none string")
    row = row.select(*[fingerprints.fingerprint(c).alias(c) for c in row.columns])
    got = row.select(fingerprints.resemblance("a", "both"), fingerprints.containment("a", "both"), fingerprints.distinct_shingles("both"), fingerprints.resemblance("a", "none"), F.size("none")).first()
    sets = shingle_set(a), shingle_set(a + " " + b)
    assert abs(got[0] - len(sets[0]) / len(sets[1])) < 0.15 and got[1] > 0.7
    assert abs(got[2] / len(sets[1]) - 1) < 0.3 and got[3] == 0 and got[4] == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    model = toxicity.fit(none.withColumn("toxic", F.lit(1)))
    results = [
        near_duplicates.find_groups(none), contamination.find_items(none, items), contamination.find_items(docs, items), mixing.mix(none), secrets.find_secrets(none),
        likelihood.score_documents(none, F.lit(True), vocabulary()), language.identify_languages(none, F.lit(True), vocabulary()), toxicity.score_documents(none, model),
        token_files.read_tokens(token_files.write_tokens(none, vocabulary(), new_work_dir(spark, "tokens"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
