"""Manifests against trees grown in one piece."""

from __future__ import annotations

from hashlib import sha256

from stockflow.llm import merkle
from tests.llm.test_operators import ODD

KIND = "id long, kind string, leaf string, found string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root of ``nodes`` and, for each of them, its neighbours up to the root."""
    steps, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, own in enumerate(under):
            for leaf in own:
                steps[leaf].append(("".join(nodes[i - i % 3 : i]), "".join(nodes[i + 1 : i - i % 3 + 3])))
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        under = [sum(under[i : i + 3], []) for i in range(0, len(under), 3)]
    return nodes[0], steps


def expected(rows):
    kinds = sorted({r[1] for r in rows}, key=lambda k: (k is not None, (k or "").encode()))
    groups = [sorted((r for r in rows if r[1] == k), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for k in kinds]
    trees = [climb([r[2] for r in own]) for own in groups]
    root, last = climb([top for top, _ in trees])
    for own, (top, steps), upper in zip(groups, trees, last, strict=True):
        for (key, _, leaf, found), within in zip(own, steps, strict=True):
            folded = found or leaf
            for before, after in within + upper:
                folded = digest(before, folded, after)
            yield key, leaf, top, root, digest(*(n for step in within + upper for n in step)), folded, folded == root


def check(spark, rows, **settings):
    found = merkle.verify(spark.createDataFrame(rows, KIND), "kind", "id", **settings)
    order = lambda r: (r[0] is not None, r[0] or 0, *map(str, r[1:]))
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected(rows), key=order)


def test_roots_and_versions_equal_whole_trees(spark):
    kinds = [None, "", "b", "B", "é", *"0123456"]
    rows = [(i, kinds[i % 12] if i % 3 else "big", digest(str(i)), digest(f"new{i}") if i % 5 == 0 else None) for i in range(900)]
    rows += [(None, "b", digest("x"), None), (None, "b", digest("x"), digest("y")), (4, None, digest("z"), digest("z")), (1, "alone", digest("1"), None)]
    check(spark, rows)
    # Small blocks, so that trees grow over three of them.
    check(spark, rows, height=2)


def test_one_row_and_none(spark):
    check(spark, [(1, "a", digest("1"), None)])
    assert merkle.verify(spark.createDataFrame([], KIND), "kind", "id").count() == 0


def test_digest_of_values(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, "a\nb"])], "n long, text string")
    got = rows.select("n", merkle.digest("n", "text").alias("leaf")).collect()
    texts = [*ODD, "a\nb"]
    assert {r.n: r.leaf for r in got} == {i: digest(f"1:{i}", "-" if t is None else f"{len(t.encode())}:{t}") for i, t in enumerate(texts)}
