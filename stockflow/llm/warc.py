"""Web pages as WARC archives, read back as a table of payload chunks.

Every page is a gzip member of its own with an HTTP response in it. Pages with equal
payloads are stored once: the one with the smallest ``page_id`` is a ``response`` record,
the others are ``revisit`` records that name it. Payloads are written and read in chunks,
so that no record is held in memory as a whole beside its row.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import files, text
from stockflow.session import new_work_dir

CHUNK_BYTES = 1 << 20
DATE = "2024-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(first: str, fields: dict[str, str]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def write_archives(pages: DataFrame, folder: str, *, least_revisit_bytes: int = 0, date: str = DATE) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` rows to WARC files; returns their manifest.

    A NULL ``html`` is an empty payload. Payloads shorter than ``least_revisit_bytes`` are
    all stored. Line breaks in a URL become spaces, and a NULL URL is left out.
    """
    text.prepare(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    firsts = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least_revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    linked = pages.join(firsts.select("digest", "first"), "digest", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, system, path = files.new_file(folder, ".warc.gz")
        count = 0
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                columns = (batch.column(c) for c in ("page_id", "url", "html", "digest", "first"))
                for page, url, html, digest, first in zip(*columns, strict=True):
                    body = memoryview(html.as_buffer() or b"") if html.is_valid else memoryview(b"")
                    revisit = first.is_valid and first.as_py() != page.as_py()
                    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(body))})
                    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page.as_py()}>", "WARC-Date": date}
                    if url.is_valid:
                        fields["WARC-Target-URI"] = " ".join(url.as_py().splitlines())
                    fields["WARC-Payload-Digest"] = "sha1:" + base64.b32encode(bytes.fromhex(digest.as_py())).decode()
                    if revisit:
                        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{first.as_py()}>"}
                    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(http) + (0 if revisit else len(body)))}
                    member = zlib.compressobj(1, wbits=31)
                    out.write(member.compress(_header("WARC/1.1", fields) + http))
                    for at in range(0, 0 if revisit else len(body), CHUNK_BYTES):
                        out.write(member.compress(body[at : at + CHUNK_BYTES]))
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    count += 1
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count])], ["path", "records"])

    return files.committed(linked.select("page_id", "url", "html", "digest", "first").mapInArrow(write, "path string, records long"), "warc-manifest")


def _fields(file: gzip.GzipFile) -> dict[str, str]:
    lines = iter(lambda: file.readline().rstrip(b"\r\n").decode(), "")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number.lstrip("-").isdigit() else None


def read_chunks(manifest: DataFrame, *, chunk_bytes: int = CHUNK_BYTES, payload: bool = True) -> DataFrame:
    """All records of the archives, a row for each chunk of their payload.

    ``chunk`` counts from 0. ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) cover
    the payload up to and with the chunk, so the row with ``last`` has those of all of it.
    An empty payload is one empty chunk. A revisit is one row without ``data`` that has the
    length and digest of the payload it refers to. ``data`` is NULL without ``payload``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "chunk", "last", "payload_bytes", "payload_digest", "data"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]
        rows: list[tuple] = []
        held = 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for address in (p for b in batches for p in b.column("path").to_pylist()):
            system, path = fs.FileSystem.from_uri(address)
            with system.open_input_file(path) as raw, gzip.GzipFile(fileobj=raw) as file:
                while file.readline():
                    warc = _fields(file)
                    file.readline()
                    http = _fields(file)
                    about = (_page(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], _page(warc.get("warc-refers-to")))
                    left = int(http["content-length"])
                    if warc["warc-type"] == "revisit":
                        rows.append((*about, 0, True, left, warc["warc-payload-digest"].removeprefix("sha1:"), None))
                    else:
                        digest, done, chunk = hashlib.sha1(), 0, 0
                        while left or not chunk:
                            data = file.read(min(left, chunk_bytes))
                            if left and not data:
                                raise EOFError(f"{address} ends within page {about[0]}")
                            digest.update(data)
                            left, done = left - len(data), done + len(data)
                            rows.append((*about, chunk, not left, done, base64.b32encode(digest.digest()).decode(), data if payload else None))
                            chunk, held = chunk + 1, held + len(data) * payload
                            if held >= 16 * CHUNK_BYTES:
                                yield batch_of(rows)
                                rows, held = [], 0
                    file.read(4)
                    if len(rows) >= 5000:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return files.one_task_each(manifest.select("path")).mapInArrow(read, "page_id long, url string, record_type string, refers_to long, chunk long, last boolean, payload_bytes long, payload_digest string, data binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and list what they hold of each."""
    manifest = write_archives(spark.read.parquet(f"{root}/pages.parquet"), new_work_dir(spark, "warc"))
    chunks = read_chunks(manifest, payload=False)
    return chunks.where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", (F.col("chunk") + 1).alias("chunks"))
