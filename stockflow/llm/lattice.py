"""Probability of words summed over all their segmentations into vocabulary pieces.

The vocabulary is a public one and stays as it is; its pieces get probabilities, one set
per language or one for all. Every path through a word's lattice of pieces counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm import text

_FINAL = np.uint64(0x5851F42D4C957F2D)
_SHIFT = np.uint64(44)


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, and the others, in
    ascending order, as the characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Lattice(NamedTuple):
    """Arcs between the nodes of many words, in an order in which sums can run."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    bounds: np.ndarray
    begin: np.ndarray
    end: np.ndarray


class Pieces:
    """Pieces of a byte-level vocabulary whose last pieces of words end in ``</w>``."""

    def __init__(self, vocabulary: str):
        byte, ids = _byte_of_symbol(), json.loads(vocabulary)["model"]["vocab"]
        ranked = sorted(ids, key=ids.get)
        raw = [(bytes(byte[c] for c in p.removesuffix("</w>")), p.endswith("</w>")) for p in ranked]
        self.size = len(raw)
        self.longest = max(len(p) for p, _ in raw)
        end = np.cumsum([len(p) for p, _ in raw])
        start = end - [len(p) for p, _ in raw]
        keys = text.Hashes(np.frombuffer(b"".join(p for p, _ in raw), np.uint8)).of(start, end)
        keys ^= np.where([f for _, f in raw], _FINAL, np.uint64(0))
        order = np.argsort(keys)
        self.ids = np.append(order, 0)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.bucket = np.searchsorted(keys[order], np.arange(2**20, dtype=np.uint64) << _SHIFT)
        self.depth = int(np.diff(np.append(self.bucket, self.size)).max())

    def first_guess(self) -> np.ndarray:
        """Log probabilities by rank in the vocabulary, as in Zipf's law."""
        weight = 1 / (np.arange(self.size) + 100.0)
        return np.log(weight / weight.sum())[:, None]

    def lattice(self, flat: np.ndarray, offset: np.ndarray) -> Lattice:
        """All pieces in the words ``flat[offset[i]:offset[i + 1]]``."""
        length = np.diff(offset)
        word = np.repeat(np.arange(len(length)), length)
        place = np.arange(len(flat)) - offset[word]
        left = length[word] - place
        hashes, found = text.Hashes(flat), []
        for k in range(1, min(self.longest, int(length.max(initial=0))) + 1):
            at = np.flatnonzero(left >= k)
            key = hashes.of(at, at + k)
            key[left[at] == k] ^= _FINAL
            row = self.bucket[(key >> _SHIFT).astype(np.int64)]
            for _ in range(self.depth):
                row += self.keys[row] < key
            hit = self.keys[row] == key
            found.append((at[hit], np.full(hit.sum(), k), self.ids[row[hit]]))
        at, k, piece = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (zip(*found, strict=True) if found else ((), (), ())))
        step = (place[at] + k) * (self.longest + 1) + k
        order = np.argsort(step.astype(np.uint16) if step.max(initial=0) < 2**16 else step, kind="stable")
        at, k, step = at[order], k[order], step[order]
        source = at + word[at]
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(step)) + 1, [len(step)]]) if len(step) else np.zeros(1, np.int64)
        begin = offset[:-1] + np.arange(len(length))
        return Lattice(source, source + k, piece[order], bounds, begin, begin + length)


def _forward(x: Lattice, cost: np.ndarray) -> np.ndarray:
    sums = np.full((int(x.end[-1]) + 1 if len(x.end) else 0, cost.shape[1]), -np.inf)
    sums[x.begin] = 0
    for a, b in zip(x.bounds[:-1], x.bounds[1:], strict=True):
        to = x.target[a:b]
        sums[to] = np.logaddexp(sums[to], sums[x.source[a:b]] + cost[a:b])
    return sums


def word_scores(pieces: Pieces, flat: np.ndarray, offset: np.ndarray, logp: np.ndarray) -> np.ndarray:
    """Log probability of each word for each column of ``logp`` (forward recursion)."""
    x = pieces.lattice(flat, offset)
    return _forward(x, logp[x.piece])[x.end]


def expected_pieces(pieces: Pieces, flat: np.ndarray, offset: np.ndarray, logp: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each piece is used, over all segmentations of words seen ``counts`` times."""
    x = pieces.lattice(flat, offset)
    cost = logp[x.piece]
    ahead = _forward(x, cost)
    back = np.full_like(ahead, -np.inf)
    back[x.end] = 0
    for a, b in zip(x.bounds[-2::-1], x.bounds[:0:-1], strict=True):
        at = x.source[a:b]
        back[at] = np.logaddexp(back[at], back[x.target[a:b]] + cost[a:b])
    word = np.searchsorted(x.begin, x.source, "right") - 1
    used = np.exp(ahead[x.source] + cost + back[x.target] - ahead[x.end][word]) * counts[word]
    return np.stack([np.bincount(x.piece, used[:, j], pieces.size) for j in range(used.shape[1])], 1)


def fit(words: DataFrame, pieces: Pieces, columns: list[str], rounds: int, smoothing: float) -> np.ndarray:
    """Log probabilities of the pieces by expectation maximisation, one column for each
    count column of ``words`` (``word string``, counts ``long``).

    Executors sum the expected uses; the driver gets one row per piece and column.
    """
    logp = np.repeat(pieces.first_guess(), len(columns), 1)
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], logp: np.ndarray = logp) -> Iterator[pa.RecordBatch]:
            total = np.zeros((pieces.size, len(columns)))
            for batch in batches:
                for part in text.slices(batch, "word", 1 << 20):
                    flat, offset = text.utf8(part.column("word"))
                    counts = np.stack([part.column(c).to_numpy(zero_copy_only=False) for c in columns], 1)
                    total += expected_pieces(pieces, flat, offset, logp, counts)
            piece, column = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(column), pa.array(total[piece, column])], ["piece", "column", "uses"])

        sums = words.mapInArrow(expect, "piece long, column long, uses double").groupBy("piece", "column").agg(F.sum("uses").alias("uses")).toArrow()
        uses = np.full((pieces.size, len(columns)), smoothing)
        uses[sums["piece"].to_numpy(), sums["column"].to_numpy()] += sums["uses"].to_numpy()
        logp = np.log(uses / uses.sum(0))
    return logp
