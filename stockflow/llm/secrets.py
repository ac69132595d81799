"""Secrets in texts: plain rules, and a character network for what the rules miss.

Rules find passwords and tokens by their names, access keys by their prefix and long
hexadecimal strings. A candidate is any run of 12 or more letters, digits and ``+/_-``.
A convolutional network reads each candidate with the characters around it. It learns from
the candidates that rules have labelled, as secrets or as plain numbers, dates and long or
numbered words, once with and once without their surroundings, so that it also knows a
secret that has no name. It reads each secret once more with letters drawn at random in
place of its own characters, as a key can lack digits by chance. It starts on few findings;
then tasks go on from there over all others, and what they learn is averaged. Its scores are
calibrated on all findings set aside, which it has not seen, and its thresholds keep at least
a set share of their secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import text
from stockflow.session import stage

#: Kinds of findings; the last one is the network's.
KINDS = ("assign", "access", "hex", "network")
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
#: Turns from letter to digit or back that plain numbers, dates and numbered words have at
#: most, and turns from small to capital letters that long words have.
CALM_TURNS = 2
LEAST_ASSIGN, LEAST_ACCESS, LEAST_HEX, LEAST_CANDIDATE = 12, 18, 16, 12

#: Different findings of either label, about, that the network learns first.
FIRST_FINDINGS = 6000
#: Findings that a task learns from at a time, and most tasks that learn side by side.
BLOCK_FINDINGS, LEARNERS = 20_000, 64
#: Steps in which scores are counted, in a unit of the logit.
SCORE_STEPS = 256
#: Least share of the secrets among unseen findings that each threshold keeps; it is 0.5,
#: or lower where that takes.
RECALL = 0.98
#: Bytes before and after a candidate that the network reads.
BEFORE, AFTER = 24, 12
FILTERS, WIDTH = 16, 5
#: What tells findings apart.
FINDING = ("window", "skip", "size", "label")


def _table(pattern: bytes) -> np.ndarray:
    return np.array([re.fullmatch(pattern, bytes([b])) is not None for b in range(256)])


_UPPER, _HEX, _DIGIT, _LETTER, _ANY = (_table(p) for p in (rb"[A-Z0-9]", rb"[0-9a-f]", rb"[0-9]", rb"[A-Za-z]", rb"[A-Za-z0-9+/_-]"))


class Network(NamedTuple):
    """One layer of filters over characters, each character told apart by whether it
    belongs to the candidate; their maxima, weighed; calibration; thresholds for
    candidates of hexadecimal digits only and for others."""

    kernel: np.ndarray
    weight: np.ndarray
    scale: tuple[float, float]
    threshold: tuple[float, float]


def _by_rules(data: np.ndarray, offset: np.ndarray) -> list[tuple[int, int, int]]:
    """Kind, begin and end in bytes of what the rules find."""
    found = []
    marks = np.flatnonzero((data == ord(":")) | (data == ord("=")))
    for row in np.unique(np.searchsorted(offset, marks, "right") - 1):
        begin = int(offset[row])
        for m in _ASSIGN.finditer(data[begin : offset[row + 1]].tobytes()):
            if len(m[2]) >= LEAST_ASSIGN:
                found.append((0, begin + m.start(), begin + m.end()))
    start, end = text.runs(data, offset, _UPPER)
    for a, b in zip(start[end - start >= LEAST_ACCESS].tolist(), end[end - start >= LEAST_ACCESS].tolist(), strict=True):
        at = data[a:b].tobytes().find(b"AKIA")
        if at >= 0 and b - a - at >= LEAST_ACCESS:
            found.append((1, a + at, b))
    start, end = text.runs(data, offset, _HEX)
    long = end - start >= LEAST_HEX
    return found + [(2, a, b) for a, b in zip(start[long].tolist(), end[long].tolist(), strict=True)]


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``found`` (rule findings: start, kind, end) and ``candidates`` of each text.

    Places count characters. A candidate has its ``start`` and ``end``, its ``label`` (1 and
    0, or -1 where rules leave it open), the bytes read around it (``window``), where it
    begins there (``skip``), and whether a rule's finding overlaps it (``covered``).
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, "text"):
                data, offset = text.utf8(part.column("text"))
                character = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                rules = np.array(_by_rules(data, offset), np.int64).reshape(-1, 3)
                named, plain = np.zeros(len(data), bool), np.zeros(len(data), bool)
                for kind, a, b in rules.tolist():
                    (plain if kind == 2 else named)[a:b] = True
                start, end = text.runs(data, offset, _ANY)
                keep = end - start >= LEAST_CANDIDATE
                start, end = start[keep], end[keep]

                def share(inside: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
                    sums = np.concatenate([[0], np.cumsum(inside)])
                    return sums[end] - sums[start]

                has_name, has_hex = share(named, start, end) > 0, share(plain, start, end) > 0
                numeric = share(_DIGIT[data], start, end) == end - start
                digit, letter = _DIGIT[data], _LETTER[data]
                small, capital = letter & (data >= ord("a")), letter & (data < ord("a"))
                turn = np.append(digit[:-1] & letter[1:] | letter[:-1] & digit[1:], False)
                rise = np.append(small[:-1] & capital[1:], False)
                word = share(digit, start, end) == 0
                calm = np.where(word, share(rise, start, end - 1), share(turn, start, end - 1)) <= CALM_TURNS
                label = np.where(has_name, 1, np.where(numeric | calm & ~has_hex, 0, -1))
                row = np.searchsorted(offset, start, "right") - 1
                begin, stop = np.maximum(offset[row], start - BEFORE), np.minimum(offset[row + 1], end + AFTER)
                flat, at = text.spans(data, begin, stop, fold_case=False)
                window = pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(flat.tobytes())])

                def lists(begin: np.ndarray, rows: pa.StructArray) -> pa.ListArray:
                    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, offset).astype(np.int32)), rows)

                rules = rules[np.lexsort((rules[:, 0], rules[:, 1]))]
                found = pa.StructArray.from_arrays([pa.array(character[rules[:, 1]]), pa.array(rules[:, 0]), pa.array(character[rules[:, 2]])], ["start", "kind", "end"])
                candidates = pa.StructArray.from_arrays([pa.array(character[start]), pa.array(character[end]), pa.array(label), window, pa.array(start - begin), pa.array(has_name | has_hex)], ["start", "end", "label", "window", "skip", "covered"])
                first = pa.array(character[offset[:-1]])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), first, lists(rules[:, 1], found), lists(start, candidates)], ["doc_id", "first", "found", "candidates"])

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, first long, found array<struct<start:long,kind:long,end:long>>, candidates array<struct<start:long,end:long,label:long,window:binary,skip:long,covered:boolean>>"
    return docs.select("doc_id", "text").mapInArrow(scan, kind)


def _codes(window: pa.Array, skip: np.ndarray, size: np.ndarray, around: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all windows, those of candidates from 256 on, and where windows begin.
    Without ``around``, everything else is blank."""
    data, offset = text.utf8(window)
    row = np.repeat(np.arange(len(skip)), np.diff(offset))
    place = np.arange(len(data)) - offset[row] - skip[row]
    inside = (place >= 0) & (place < size[row])
    return np.where(inside, data.astype(np.int64) + 256, data if around else 32), offset


def _filtered(kernel: np.ndarray, codes: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's value at each place, and its maximum in each window."""
    last = np.repeat(offset[1:], np.diff(offset)) - WIDTH
    at = np.flatnonzero(np.arange(len(codes)) <= last)
    value = np.full((len(codes), FILTERS), -np.inf, np.float32)
    value[at] = sum(kernel[j][codes[at + j]] for j in range(WIDTH))
    return value, np.maximum.reduceat(value, offset[:-1], axis=0)


def _chance(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2


def _logit(kernel: np.ndarray, weight: np.ndarray, codes: np.ndarray, offset: np.ndarray) -> np.ndarray:
    return np.tanh(_filtered(kernel, codes, offset)[1]) @ weight[:-1] + weight[-1]


def _views(findings: pa.Table, seed: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Characters, labels and copies of findings as they are, without their surroundings, and
    with other letters in place of secrets. A finding always gets the same letters."""
    skip, size, label, copies = (findings[c].to_numpy() for c in ("skip", "size", "label", "copies"))
    window = pa.concat_arrays(findings["window"].chunks)
    data, offset = text.utf8(window)
    blank = _codes(window, skip, size, around=False)[0]
    row = np.repeat(np.arange(len(label)), np.diff(offset))
    own = text.Hashes(data).of(offset[:-1], offset[1:])[row] + np.arange(seed, seed + len(data)).astype(np.uint64) - offset[row].astype(np.uint64)
    letters = np.flatnonzero(_LETTER)
    drawn = np.where((blank >= 256) & (label[row] == 1), letters[text.mix(own) % np.uint64(len(letters))] + 256, blank)
    views = (_codes(window, skip, size)[0], blank, drawn)
    return [codes[a:b] for codes in views for a, b in zip(offset, offset[1:], strict=False)], np.tile(label, 3), np.tile(copies, 3)


def _train(codes: list[np.ndarray], label: np.ndarray, copies: np.ndarray, steps: int, seed: int, at: np.ndarray | None = None) -> np.ndarray:
    """Filters and weights, in a row, by stochastic gradient descent (Adam) on the
    log-likelihood, from ``at`` on.

    It takes ``steps``, or as many more as it needs to see every finding. One with many
    copies is seen more often, and weighs as much as all of them.
    """
    draw, cut = np.random.default_rng(seed), WIDTH * 512 * FILTERS
    if at is None:
        at = np.concatenate([draw.normal(0, 0.1, cut), draw.normal(0, 0.3, FILTERS), [0.0]]).astype(np.float32)
    mean, spread, groups = np.zeros_like(at), np.zeros_like(at), []
    for v in (0, 1):
        own = np.flatnonzero(label == v)
        share = copies[own] / copies[own].mean()
        often = np.maximum(1, share.astype(np.int64))
        order = draw.permutation(often.sum())
        groups.append((np.repeat(own, often)[order], np.repeat(share / often, often)[order]))
        steps = max(steps, -(-len(order) // 64))
    groups = [(np.resize(rows, (steps, 64)), np.resize(weighs, (steps, 64))) for rows, weighs in groups]
    for step in range(1, steps + 1):
        rows, weighs = (np.concatenate([g[i][step - 1] for g in groups]) for i in (0, 1))
        own = [codes[r] for r in rows]
        flat, offset = np.concatenate(own), np.cumsum([0, *map(len, own)])
        kernel, weight = at[:cut].reshape(WIDTH, 512, FILTERS), at[cut:]
        value, top = _filtered(kernel, flat, offset)
        seen = np.tanh(top)
        error = weighs * (label[rows] - _chance(seen @ weight[:-1] + weight[-1])) / len(rows)
        back = error[:, None] * weight[:-1] * (1 - seen**2)
        row = np.repeat(np.arange(len(rows)), np.diff(offset))
        place, unit = np.nonzero(value == top[row])
        slope = [np.bincount(flat[place + j] * FILTERS + unit, back[row[place], unit], 512 * FILTERS) for j in range(WIDTH)]
        slope = np.concatenate([*slope, error @ seen, [error.sum()]]) - 1e-5 * at
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        at = (at + 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return at


def _learn_rest(rest: DataFrame, count: int, first: pa.Table, at: np.ndarray, seed: int) -> np.ndarray:
    """Go on from ``at`` over all ``count`` findings of ``rest``, in tasks, and average.

    Each block of findings is learned with some of the ``first`` ones, so that it has both
    labels, however rare one is.
    """
    known = [first.filter(pa.array(first["label"].to_numpy() == v)) for v in (0, 1)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, seen = at, [], 0
        for batch in chain(batches, [None]):
            held += [batch] if batch is not None and len(batch) else []
            size = sum(map(len, held))
            if size >= BLOCK_FINDINGS or (batch is None and size):
                block = pa.concat_tables([pa.Table.from_batches(held), *(k.slice(0, max(100, size // 4)) for k in known)])
                own, held, seen = _train(*_views(block, seed), 0, seed, own), [], seen + size
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([own.tobytes()], pa.binary())], ["seen", "at"])

    dealt = rest.repartition(min(LEARNERS, -(-count // BLOCK_FINDINGS)), "draw").sortWithinPartitions("draw", *FINDING)
    learned = dealt.select(*FINDING, "copies").mapInArrow(learn, "seen long, at binary").toArrow().sort_by([("seen", "ascending"), ("at", "ascending")])
    return np.average([np.frombuffer(v, np.float32) for v in learned["at"].to_pylist()], 0, learned["seen"].to_numpy()).astype(np.float32)


def _scores(findings: DataFrame, kernel: np.ndarray, weight: np.ndarray, seed: int) -> pa.Table:
    """How many ``copies`` of all ``findings`` have each ``label``, shape (``hex``) and
    ``score``, a logit rounded down to steps."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes, label, copies = _views(pa.Table.from_batches([batch]), seed)
                flat, offset = np.concatenate(codes), np.cumsum([0, *map(len, codes)])
                place = np.floor(_logit(kernel, weight, flat, offset) * SCORE_STEPS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (label, _is_hex(flat, offset), place, copies)], ["label", "hex", "score", "copies"])

    scored = findings.select(*FINDING, "copies").mapInArrow(score, "label long, hex boolean, score long, copies long")
    return scored.groupBy("label", "hex", "score").agg(F.sum("copies").alias("copies")).toArrow().sort_by([(c, "ascending") for c in ("label", "hex", "score")])


def _calibrate(logit: np.ndarray, label: np.ndarray, copies: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn logits into probabilities (Platt's method)."""
    secret, other = copies @ label, copies @ (1 - label)
    target = np.where(label == 1, (secret + 1) / (secret + 2), 1 / (other + 2))
    size = float(np.abs(logit).max()) or 1.0
    x, at = np.stack([logit / size, np.ones(len(logit))]), np.zeros(2)
    for _ in range(30):
        p = _chance(at @ x)
        at = at + np.linalg.solve((x * (copies * p * (1 - p))) @ x.T + 0.01 * np.eye(2), x @ (copies * (target - p)) - 0.01 * at)
    return float(at[0]) / size, float(at[1])


def _is_hex(codes: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Whether all characters of a window's candidate are hexadecimal digits."""
    return np.logical_and.reduceat((codes < 256) | _HEX[codes % 256], offset[:-1])


def fit(findings: DataFrame, *, most: int = FIRST_FINDINGS, recall: float = RECALL, steps: int = 600, seed: int = 1) -> Network | None:
    """Learn from findings ``window``, ``skip``, ``size`` with ``label`` 1 (a secret) or 0.

    About ``most`` different ones of a label, by a hash of their window, are learned in the
    first ``steps``, and all others after them. Copies are one finding that weighs as much as
    all of them. A fifth is set aside for calibration and thresholds. Returns None with fewer
    than ten findings of either label.
    """
    known = findings.where("label in (0, 1)").select(*[F.col(c).cast("long").alias(c) if c != "window" else c for c in FINDING])
    known = known.groupBy(*FINDING).agg(F.count("*").alias("copies"))
    unseen = F.pmod(F.xxhash64("window", F.lit(6)), F.lit(5)) == 0
    known = stage(known.select("*", F.xxhash64("window", F.lit(5)).alias("draw"), unseen.alias("unseen")), "findings")
    sizes = {(r["label"], r["unseen"]): r for r in known.groupBy("label", "unseen").agg(F.sum("copies").alias("all"), F.count("*").alias("different")).collect()}

    def total(name: str, label: int, *parts: bool) -> int:
        return sum(sizes[label, p][name] for p in parts if (label, p) in sizes)

    if min(total("all", v, True, False) for v in (0, 1)) < 10:
        return None
    apart = all(total("different", v, False) >= 5 and total("different", v, True) for v in (0, 1))
    learned, tested = (known.where("not unseen"), known.where("unseen")) if apart else (known, known)
    different = [total("different", v, False, *([] if apart else [True])) for v in (0, 1)]
    share = F.when(F.col("label") == 1, F.lit(most / different[1])).otherwise(F.lit(most / different[0]))
    early = F.pmod("draw", F.lit(1 << 30)) / float(1 << 30) < share
    first = learned.where(early).select("draw", *FINDING, "copies").toArrow().sort_by([(c, "ascending") for c in ("draw", *FINDING)]).drop_columns("draw")
    at = _train(*_views(first, seed), steps, seed)
    if len(first) < sum(different):
        at = _learn_rest(learned.where(~early), sum(different) - len(first), first, at, seed)
    kernel, weight = at[: -FILTERS - 1].reshape(WIDTH, 512, FILTERS), at[-FILTERS - 1 :]
    scores = _scores(tested, kernel, weight, seed)
    truth, shape, score, often = (scores[c].to_numpy() for c in ("label", "hex", "score", "copies"))
    scale = _calibrate(score / SCORE_STEPS, truth, often)
    chance = _chance(scale[0] * score / SCORE_STEPS + scale[1])
    threshold = []
    for kind in (True, False):
        own = np.flatnonzero((shape == kind) & (truth == 1))
        own = own[np.argsort(chance[own])]
        # The score of the first secret that may not be missed, copies counted one by one.
        place = np.searchsorted(np.cumsum(often[own]), int((1 - recall) * max(0, often[own].sum() - 1)), "right")
        threshold.append(min(0.5, float(chance[own[place]])) if len(own) else 0.5)
    return Network(kernel, weight, scale, tuple(threshold))


def _new_findings(scanned: DataFrame, network: Network) -> DataFrame:
    """``scanned`` with the column ``more``: candidates that only the network takes."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            lists = part.column("candidates")
            rows = lists.flatten()
            start, end, skip, covered = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("start", "end", "skip", "covered"))
            taken = np.zeros(len(rows), bool)
            if len(rows):
                codes, offset = _codes(rows.field("window"), skip, end - start)
                score = _chance(network.scale[0] * _logit(network.kernel, network.weight, codes, offset) + network.scale[1])
                taken = ~covered & (score >= np.where(_is_hex(codes, offset), *network.threshold))
            where = np.concatenate([[0], np.cumsum(taken)])[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)]
            more = pa.StructArray.from_arrays([pa.array(start[taken]), pa.array(np.full(taken.sum(), 3)), pa.array(end[taken])], ["start", "kind", "end"])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("first"), part.column("found"), pa.ListArray.from_arrays(pa.array(where.astype(np.int32)), more)], ["doc_id", "first", "found", "more"])

    kind = "array<struct<start:long,kind:long,end:long>>"
    return scanned.mapInArrow(judge, f"doc_id {scanned.schema['doc_id'].dataType.simpleString()}, first long, found {kind}, more {kind}")


def find_secrets(docs: DataFrame, **settings: int | float) -> DataFrame:
    """``doc_id`` and the ``secrets`` of every ``docs.text``, sorted, each with ``start``,
    ``kind`` (a number in ``KINDS``) and ``end``, in characters.

    Everything that a rule finds is returned; the network adds candidates that overlap no
    such finding. It adds nothing where too few findings are there to learn from. A NULL or
    empty text has no secrets. ``settings`` are those of ``fit``.
    """
    text.prepare(docs.sparkSession)
    scanned = stage(find_candidates(docs), "candidates")
    findings = scanned.select(F.inline("candidates")).withColumn("size", F.col("end") - F.col("start"))
    network = fit(findings, **settings)
    judged = _new_findings(scanned, network) if network else scanned.withColumn("more", F.slice("found", 1, 0))
    secrets = F.array_sort(F.concat("found", "more"))
    own = F.transform(secrets, lambda s: F.struct((s["start"] - F.col("first")).alias("start"), s["kind"].alias("kind"), (s["end"] - F.col("first")).alias("end")))
    return judged.select("doc_id", own.alias("secrets"))


def as_text(secrets: str | Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"].cast("int")), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document, with counts and a digest of what rules find."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, F.lit(i).cast("long")))).cast("long").alias(f"n_{KINDS[i]}") for i in range(3)]
    ruled = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(as_text(ruled).cast("binary"), 256).alias("base_sha256"), as_text("secrets").alias("spans"))
