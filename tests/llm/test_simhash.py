"""SimHash fingerprints and groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from stockflow.llm import links, simhash
from tests.llm.test_operators import KIND, ODD, frame, prose


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The least place that each of ``prints`` reaches over two or fewer changed bits."""
    own = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and own[i] != own[j]:
                low, high = sorted((own[i], own[j]))
                own = [low if g == high else g for g in own]
    return own


def test_groups_equal_all_pairs(spark):
    texts = [*ODD, *(prose(i, 300) for i in range(40)), "Two words", "two\n words"]
    texts += [prose(i, 300) + " end" * (i % 3) for i in range(40)]
    prints = [fingerprint(t) for t in texts]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.find_groups(frame(spark, texts)).collect()}
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups(prints), strict=True))}
    assert len({g for _, g in found.values()}) < len(texts) - 30


def test_links_of_crowded_fingerprints(spark):
    draw = random.Random(2)
    # Many with the same two quarters, so that they are compared in several blocks.
    prints = list({draw.getrandbits(14) | 0xABCD << 48 for _ in range(3000)} | {draw.getrandbits(32) for _ in range(9000)})
    rows = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "head long, fingerprint long")
    found = {r.doc_id: r.component for r in links.components(simhash.find_links(rows)).collect()}
    bits, own = np.array(prints, np.uint64), np.arange(len(prints))
    near = [np.flatnonzero(np.bitwise_count(bits ^ b) <= 2) for b in bits]
    before = None
    while before is None or (own != before).any():
        before, own = own, np.array([own[n].min() for n in near])
    assert found == {i: g for i, g in enumerate(own.tolist()) if g != i}


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c"), (5, "a b c"), (9, "A  b c"), (9, "x y z"), (7, "x y z"), (None, None)]
    docs = spark.createDataFrame([(i, t, None, None, "x") for i, t in rows], KIND)
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.find_groups(docs).collect())
    assert found == [(0, None), (0, None), (5, 5), (7, 5), (9, 5), (9, 5)]
    assert simhash.find_groups(docs.limit(0)).count() == 0
