"""Benchmark items that occur in documents, whole but for a few edits.

An item may differ from its passage by a share of its length. Cut into one piece more than
that makes edits, it has a piece that no edit touches. All pieces of all items are looked
up at once, and where one occurs, Myers' bit-parallel distance checks the whole item.
A passage begins and ends with a word, so that a short item is not found inside others.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import text

#: Edits allowed for each character of an item.
ERROR_RATE = 0.05
#: Bytes of items that are looked for in one pass over the documents.
ITEM_BYTES = 2 << 20
#: Bytes of text that a task searches at a time. It needs about twenty times as much memory.
CUT_BYTES = 1 << 20

#: Characters of scripts that write words without spaces between them.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

_built: dict = {}


@lru_cache(maxsize=1)
def _characters() -> np.ndarray:
    """For each character its small letter, itself, or a space if it belongs to no word.

    Beyond this table are only rare ideographs.
    """
    kept = np.arange(0x30000, dtype=np.uint32)
    for i, char in enumerate(map(chr, kept.tolist())):
        small = char.lower()
        kept[i] = 32 if unicodedata.category(char)[0] not in "LMN" else ord(small) if len(small) == 1 else i
    return kept


def plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Small letters and digits with one space between words; where each row begins; the
    place of every character in the texts; and the characters of the texts.

    Any other character, such as a quotation mark or dash of any kind, is a space.
    """
    data, offset = text.utf8(texts)
    source = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    offset = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offset]
    known = _characters()
    flat = np.where(source < len(known), known[np.minimum(source, len(known) - 1)], source)
    own = flat != 32
    keep = own.copy()
    keep[1:] |= own[:-1]
    cuts = offset[(offset > 0) & (offset < len(flat))]
    keep[cuts] = own[cuts]
    place = np.flatnonzero(keep)
    return flat[place], np.searchsorted(place, offset), place, source


def _string(characters: np.ndarray) -> str:
    return characters.astype("<u4").tobytes().decode("utf-32-le")


def _edits(item: str, passage: str, anchored: bool) -> Iterator[int]:
    """Least edits that turn ``item`` into a part of ``passage`` that ends after each of its
    characters, and with ``anchored`` begins where ``passage`` does.

    One machine word, here an integer of the item's length, holds a column of the table.
    """
    peq: dict[str, int] = {}
    for i, c in enumerate(item):
        peq[c] = peq.get(c, 0) | 1 << i
    size = len(item)
    full, top = (1 << size) - 1, 1 << size - 1
    up, down, score = full, 0, size
    for c in passage:
        eq = peq.get(c, 0)
        flat = (((eq & up) + up) ^ up) | eq | down
        rise, fall = down | (full & ~(flat | up)), up & flat
        score += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | anchored) & full, fall << 1 & full
        eq |= down
        up, down = fall | (full & ~(eq | rise)), rise & eq
        yield score


def distance(item: str, passage: str) -> tuple[int, int]:
    """Least edits that turn ``item`` into a part of ``passage``, and where that part ends."""
    best, end = len(item), 0
    for j, score in enumerate(_edits(item, passage, False), 1):
        if score < best:
            best, end = score, j
    return best, end


def _in_word(char: str) -> bool:
    return char != " " and not _UNSPACED.match(char)


def _between_words(body: str, at: int) -> bool:
    """Whether no word goes on across place ``at`` of ``body``."""
    return at <= 0 or at >= len(body) or not (_in_word(body[at - 1]) and _in_word(body[at]))


def _closest(item: str, body: str, begin: int, allowed: int) -> tuple[int, int, int] | None:
    """Edits, begin and end of the whole words near ``begin`` that are closest to ``item``."""
    end = begin + len(item)
    if begin >= 0 and body.startswith(item, begin) and _between_words(body, begin) and _between_words(body, end):
        return 0, begin, end
    low, stop = max(0, begin - allowed), end + allowed
    if not allowed or distance(item, body[low:stop])[0] > allowed:
        return None
    best = None
    for a in range(low, begin + allowed + 1):
        if body[a : a + 1] not in ("", " ") and _between_words(body, a):
            for b, edits in enumerate(_edits(item, body[a:stop], True), a + 1):
                if edits <= allowed and (best is None or edits < best[0]) and body[b - 1] != " " and _between_words(body, b):
                    best = edits, a, b
    return best


def _pieces(item: str, errors: int) -> list[tuple[int, str]]:
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _automaton(token: str, items: list[tuple[int, str]], rate: float) -> ahocorasick.Automaton:
    if token not in _built:
        _built.clear()
        where: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            for at, piece in _pieces(item, int(rate * len(item))):
                where.setdefault(piece, []).append((number, at))
        found = ahocorasick.Automaton()
        for piece, uses in where.items():
            found.add_word(piece, (len(piece), uses))
        found.make_automaton()
        _built[token] = found
    return _built[token]


def _matches(automaton: ahocorasick.Automaton, items: list[tuple[int, str]], rate: float, body: str) -> dict[int, tuple[int, int, int]]:
    """Best match of each item in ``body``: edits, begin and end."""
    best: dict[int, tuple[int, int, int]] = {}
    tried: dict[int, int] = {}
    for last, (length, uses) in automaton.iter(body):
        for number, at in uses:
            item = items[number][1]
            allowed = int(rate * len(item))
            begin = last + 1 - length - at
            if best.get(number, (1,))[0] == 0 or tried.get(number) == begin:
                continue
            tried[number] = begin
            match = _closest(item, body, begin, allowed)
            if match and match[0] < best.get(number, (allowed + 1,))[0]:
                best[number] = match
    return best


class _Search(NamedTuple):
    """Items that are looked for in one pass, with their ids."""

    items: list[tuple[int, str]]
    token: str
    rate: float

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, str]]:
        """Row, id, edits and passage of each item found."""
        automaton = _automaton(self.token, self.items, self.rate)
        flat, first, place, source = plain(texts)
        for row, (a, b) in enumerate(zip(first, first[1:], strict=False)):
            for number, (edits, begin, end) in _matches(automaton, self.items, self.rate, _string(flat[a:b])).items():
                yield row, self.items[number][0], edits, _string(source[place[a + begin] : place[a + end - 1] + 1])


def _searches(benchmark: DataFrame, rate: float, item_bytes: int) -> Iterator[Broadcast]:
    """All items, in parts of bounded size that are sent to every task."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // item_bytes + 1
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).select("item_id", "text").toArrow()
        flat, first, _, _ = plain(pa.chunked_array(rows["text"].chunks, pa.string()).combine_chunks() if rows.num_rows else pa.array([], pa.string()))
        items = [(i, _string(flat[a:b]).strip()) for i, a, b in zip(rows["item_id"].to_pylist(), first, first[1:], strict=False)]
        items = [x for x in items if x[1]]
        if items:
            yield benchmark.sparkSession.sparkContext.broadcast(_Search(items, os.urandom(8).hex(), rate))


def find_items(docs: DataFrame, benchmark: DataFrame, *, rate: float = ERROR_RATE, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``passage`` of every item in every document.

    Case and everything but letters and digits are ignored. A passage is made of whole
    words; scripts without spaces may begin and end it anywhere. Of several passages of an item
    in a document the closest one is returned, the first of equals. Items and texts without
    letters or digits, or NULL, match nothing. Repeated items each match. Any number of
    items goes: beyond ``item_bytes``, documents are read once for each such part.
    """
    text.prepare(docs.sparkSession)
    kinds = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, edits long, passage string"
    item_type = benchmark.select("item_id").limit(0).toArrow().schema.field("item_id").type
    found = docs.sparkSession.createDataFrame([], kinds)
    for shared in _searches(benchmark, rate, item_bytes):

        def search(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text.slices(batch, "text", CUT_BYTES):
                    found = list(shared.value.matches(part.column("text")))
                    row, item, edits, passage = zip(*found, strict=True) if found else [()] * 4
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, item_type), pa.array(edits, pa.int64()), pa.array(passage, pa.string())], ["doc_id", "item_id", "edits", "passage"])

        found = found.unionAll(docs.select("doc_id", "text").mapInArrow(search, kinds))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, rate: float = ERROR_RATE, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, all columns as they are.

    Each document is dropped by the task that reads it.
    """
    text.prepare(docs.sparkSession)
    for shared in _searches(benchmark, rate, item_bytes):

        def keep(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text.slices(batch, "text", CUT_BYTES):
                    clean = np.ones(len(part), bool)
                    clean[[row for row, *_ in shared.value.matches(part.column("text"))]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
