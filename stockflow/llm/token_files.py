"""Token ids of documents in binary files of 64-bit words.

Simple-8b: the upper four bits of a word, its selector, say how many ids the other 60 bits
hold and how wide each is. An id of more than 60 bits has its upper bits in an escape word
before its own. Ids are packed in blocks of ``BLOCK``, and the file lists where each begins,
so that blocks are packed, and read from any place, with array operations.

A file is the words of all blocks; the number of words before each block; ``doc_id``, its
validity and the number of ids of each document; and the numbers of blocks, documents and
ids. All numbers are 64-bit little-endian.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm import files, text
from stockflow.session import new_work_dir

VOCABULARY = "word_bpe_49k.json"
#: Id that ends every document.
END = 1
BLOCK = 1024
#: Blocks that are read at a time.
READ_BLOCKS = 1024
#: Bytes of text that a task encodes at a time.
CUT_BYTES = 1 << 20

#: Selector s packs COUNT[s] ids of WIDTH[s] bits; selector 0 is an escape.
COUNT = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTH = np.array([4, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_SELECTOR = np.uint64(60)
_MARK = "\0"

_worker: dict = {}


def _shifts(selector: int) -> np.ndarray:
    return np.arange(COUNT[selector], dtype=np.uint64) * np.uint64(WIDTH[selector])


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of the blocks of ``ids``, and how many words come before each block.

    Each word takes as many of the next ids as fit; a block's last one may have room left.
    """
    blocks = -(-len(ids) // BLOCK)
    row = BLOCK + int(COUNT.max())
    room = np.zeros((blocks, BLOCK), np.uint64)
    room.ravel()[: len(ids)] = ids
    room = np.pad(room, ((0, 0), (0, row - BLOCK))).ravel()
    choice = np.full(len(room), len(COUNT) - 1, np.int8)
    for s in range(len(COUNT) - 2, 0, -1):
        wider = np.concatenate([[0], np.cumsum(room >> np.uint64(WIDTH[s]) > 0, dtype=np.int32)])
        choice[: len(room) - COUNT[s]][wider[COUNT[s] : -1] == wider[: -COUNT[s] - 1]] = s
    starts, at = np.zeros(len(room), bool), np.arange(blocks) * row
    stop = at + np.minimum(BLOCK, len(ids) - np.arange(blocks) * BLOCK)
    begin = at
    while len(at):
        starts[at] = True
        at = at + COUNT[choice[at]]
        at, stop = at[at < stop], stop[at < stop]
    start = np.flatnonzero(starts)
    selector = choice[start].astype(np.int64)
    words = selector.astype(np.uint64) << _SELECTOR
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        own = room[start[rows, None] + np.arange(COUNT[s])] & np.uint64((1 << int(WIDTH[s])) - 1)
        words[rows] |= np.bitwise_or.reduce(own << _shifts(s), axis=1)
    high = np.where(selector == len(COUNT) - 1, room[start] >> _SELECTOR, np.uint64(0))
    escaped = np.flatnonzero(high)
    before = np.searchsorted(start, begin)
    return np.insert(words, escaped, high[escaped]), before + np.searchsorted(escaped, before)


def unpack(words: np.ndarray, before: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids of the blocks that begin at ``before`` in ``words``."""
    selector = (words >> _SELECTOR).astype(np.int64)
    count = COUNT[selector]
    total = np.concatenate([[0], np.cumsum(count)])
    block = np.searchsorted(before, np.arange(len(words)), "right") - 1
    place = total[:-1] - total[before][block] + block * BLOCK
    stop = np.minimum((block + 1) * BLOCK, size)
    ids = np.zeros(size, np.uint64)
    for s in np.unique(selector[count > 0]):
        rows = np.flatnonzero(selector == s)
        where = place[rows, None] + np.arange(COUNT[s])
        own = words[rows, None] >> _shifts(s) & np.uint64((1 << int(WIDTH[s])) - 1)
        real = where < stop[rows, None]
        ids[where[real]] = own[real]
    escaped = np.flatnonzero(selector == 0)
    ids[place[escaped]] |= words[escaped] << _SELECTOR
    return ids


class _Known(NamedTuple):
    """Ids of the words in a worker's memory: those of word i are ``ids[first[i]:first[i + 1]]``."""

    ids: np.ndarray
    first: np.ndarray


def _encode_words(tokenizer: Tokenizer, mark: int, new: list[str]) -> _Known:
    """Ids of single words. Many are encoded as one text with a mark after each; words that
    contain the mark are encoded alone."""
    plain = [w if _MARK not in w else "" for w in new]
    texts = [f" {_MARK} ".join([*plain[i : i + 64], ""]) for i in range(0, len(plain), 64)]
    flat = np.array([i for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False) for i in e.ids], np.int64)
    marks = np.flatnonzero(flat == mark)
    ids, count = np.delete(flat, marks), np.diff(marks, prepend=-1) - 1
    first = np.concatenate([[0], np.cumsum(count)])
    for i in [i for i, w in enumerate(new) if _MARK in w][::-1]:
        own = tokenizer.encode(new[i], add_special_tokens=False).ids
        ids = np.insert(ids, first[i], own)
        first[i + 1 :] += len(own)
    return _Known(ids, first)


def _token_ids(vocabulary: str, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows, each with ``end`` after it, and how many each row has.

    No token reaches over white space, so each distinct word is encoded once.
    """
    if _worker.get("vocabulary") != vocabulary:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(vocabulary)
        _worker.update(vocabulary=vocabulary, tokenizer=tokenizer, mark=tokenizer.encode(_MARK, add_special_tokens=False).ids[0], memo=text.Memo(), known=_Known(np.zeros(0, np.int64), np.zeros(1, np.int64)))
    x = text.words(texts, fold_case=False)
    codes, where = text.distinct(x.key)
    rows, new, fresh = _worker["memo"].find(x.key[where])
    flat, offset = text.spans(x.data, x.start[where[new]], x.end[where[new]], fold_case=False)
    own, known = _encode_words(_worker["tokenizer"], _worker["mark"], text.strings(flat, offset).to_pylist()), _worker["known"]
    known = own if fresh else _Known(np.concatenate([known.ids, own.ids]), np.concatenate([known.first, known.first[-1] + own.first[1:]]))
    _worker["known"] = known
    word = rows[codes]
    count = known.first[word + 1] - known.first[word]
    before = np.concatenate([[0], np.cumsum(count)])
    ids = known.ids[np.repeat(known.first[word] - before[:-1], count) + np.arange(before[-1])]
    return np.insert(ids, before[x.first[1:]], end), np.diff(before[x.first]) + 1


def write_tokens(docs: DataFrame, vocabulary: str, folder: str, *, end: int = END) -> DataFrame:
    """Write the ids of ``doc_id``, ``text`` rows in ascending ``doc_id`` order.

    Returns the manifest: ``file`` (its place in the order), ``path``, ``documents`` and
    ``tokens``. ``vocabulary`` is the tokenizer's JSON text. A NULL text is an empty one and
    has the ``end`` id only. NULL ids come first; rows with equal ids are all written, in
    the order of a hash of their text.
    """
    text.prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, system, path = files.new_file(folder, ".tokens")
        rest, before, doc, count, words = np.zeros(0, np.uint64), [np.zeros(0, np.int64)], [], [np.zeros(0, np.int64)], 0
        with system.open_output_stream(path, compression=None) as out:

            def put(ids: np.ndarray) -> None:
                nonlocal words
                own, begins = pack(ids)
                out.write(own.astype("<u8").tobytes())
                before.append(begins + words)
                words += len(own)

            for batch in batches:
                for part in text.slices(batch, "text", CUT_BYTES):
                    ids, many = _token_ids(shared.value, part.column("text"), end)
                    ids = np.concatenate([rest, ids.astype(np.uint64)])
                    full = len(ids) // BLOCK * BLOCK
                    put(ids[:full])
                    rest = ids[full:]
                    doc.append(part.column("doc_id").cast(pa.int64()))
                    count.append(many)
            put(rest)
            ids = pa.chunked_array(doc, pa.int64())
            footer = [*before, ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(), *count]
            sizes = [sum(map(len, before)), len(ids), sum(int(c.sum()) for c in count)]
            out.write(np.concatenate([*footer, sizes]).astype("<i8").tobytes())
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (TaskContext.get().partitionId(), name, *sizes[1:])], ["file", "path", "documents", "tokens"])

    tie = F.xxhash64("text")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    return files.committed(ordered.mapInArrow(write, "file long, path string, documents long, tokens long"), "token-manifest")


def read_tokens(manifest: DataFrame, *, ids: bool = True) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) and the ids
    themselves, NULL without ``ids``."""
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).select("path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address, start in ((r["path"], r["start"]) for b in batches for r in b.to_pylist()):
            system, path = fs.FileSystem.from_uri(address)
            with system.open_input_file(path) as file:

                def numbers(begin: int, count: int, kind: str = "<i8", file=file) -> np.ndarray:
                    file.seek(begin)
                    return np.frombuffer(file.read(8 * count), kind)

                blocks, docs, size = numbers(file.size() - 24, 3).tolist()
                table = file.size() - 24 - 8 * (blocks + 3 * docs)
                before, doc, valid, count = np.split(numbers(table, blocks + 3 * docs), [blocks, blocks + docs, blocks + 2 * docs])
                before, ends = np.append(before, table // 8), np.cumsum(count)
                crc, held, at = 0, [], 0
                for b in range(0, blocks, READ_BLOCKS):
                    last = min(blocks, b + READ_BLOCKS)
                    own = unpack(numbers(8 * before[b], before[last] - before[b], "<u8"), before[b:last] - before[b], min(size, last * BLOCK) - b * BLOCK).astype("<u4")
                    done = int(np.searchsorted(ends, min(size, last * BLOCK), "right"))
                    cuts, sums, lists = ends[at:done] - b * BLOCK, [], []
                    for piece in np.split(own, cuts)[: len(cuts)]:
                        sums.append(zlib.crc32(piece, crc))
                        lists.append(np.concatenate([*held, piece]) if ids else None)
                        crc, held = 0, []
                    tail = own[cuts[-1] :] if len(cuts) else own
                    crc, held = zlib.crc32(tail, crc), [*held, tail] if ids else []
                    columns = [pa.array(doc[at:done], mask=valid[at:done] == 0), pa.array(start + ends[at:done] - count[at:done]), pa.array(count[at:done]), pa.array(sums, pa.int64()), pa.array(lists, pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])
                    at = done

    return files.one_task_each(placed).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<long>")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of every document and list what the files hold of each."""
    return encode_documents(spark, spark.read.parquet(f"{root}/documents.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token ids of ``docs`` to the shared folder and list what was written."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    return read_tokens(write_tokens(docs, vocabulary, new_work_dir(spark, "tokens")), ids=False).drop("ids")
