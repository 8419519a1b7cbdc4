"""Writes web pages as WARC archives and reads them back.

The same pages give the same archives: records are sorted by page, files are rolled by
compressed size, and every header is computed from the page. Each task writes its files
under temporary names and renames them when complete; a manifest, committed by Spark,
names the files that count, so leftovers of lost tasks are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.llm.storage import bound_batches, open_file, write_file

FILE_BYTES = 64 << 20
# Records carry no clock time, so that repeated runs write equal files.
RECORD_DATE = "1970-01-01T00:00:00Z"

MANIFEST = "file string, records bigint, bytes bigint, sha1 string"
PAGES = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One record, compressed on its own. A revisit keeps the page's HTTP header but not its payload."""
    kind = "response" if original is None else "revisit"
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    target = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}:{digest}>"),
        ("WARC-Date", RECORD_DATE),
        *([("WARC-Target-URI", target)] if url is not None else []),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"),
        *([("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<urn:page:{original}:{digest}>")] if original is not None else []),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, file_bytes: int = FILE_BYTES, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Writes one record per page below ``folder`` and returns the manifest of files.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is a response and the others refer to it; smaller payloads are always responses.
    Null html is an empty payload. A page without an id is a response of its own and is
    never referred to. Rows that share an id are separate records, told apart by their payloads.

    The pages cross the network once, in the sort by id. Which of them repeat others is found
    from ids and digests alone and travels through the same sort, as a mark ahead of the page.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    text = F.coalesce(F.col(html), F.lit(""))
    digest = F.unhex(F.sha1(text.cast("binary"))).alias("digest")
    digests = pages.where(F.col(page_id).isNotNull() & (F.octet_length(text) >= min_revisit_bytes)).select(F.col(page_id).alias("page_id"), digest)
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last != refers_to")
    marks = digests.join(firsts, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = pages.select(F.col(page_id).alias("page_id"), digest, F.col(url).alias("url"), text.alias("html"))
    place = (F.col("page_id").asc_nulls_first(), F.col("digest"))
    records = rows.unionByName(marks, allowMissingColumns=True).repartitionByRange(*place).sortWithinPartitions(*place, F.col("html").isNotNull(), "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        pending, count, first, mark = io.BytesIO(), 0, None, None

        def roll() -> None:
            data = pending.getvalue()
            digest = hashlib.sha1(data).hexdigest()
            name = f"{folder}/pages-{first}-{digest[:16]}.warc.gz"
            write_file(name, lambda out: out.write(data))
            done.append({"file": name, "records": count, "bytes": len(data), "sha1": digest})

        for batch in batches:
            for page, digest, address, text, original in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if text is None:
                    mark = (page, digest, original)
                    continue
                first = first if count else page
                pending.write(_record(page, address, text.encode(), mark[2] if mark and mark[:2] == (page, digest) else None))
                count += 1
                if pending.tell() >= file_bytes:
                    roll()
                    pending, count = io.BytesIO(), 0
        if count:
            roll()
        yield pa.RecordBatch.from_pylist(done, pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha1", pa.string())]))

    records.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _parse(stream: gzip.GzipFile) -> Iterator[dict]:
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the beginning of a record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        stream.read(4)
        if payload_digest(block) != headers["warc-block-digest"].removeprefix("sha1:"):
            raise ValueError(f"damaged record {headers['warc-record-id']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        page, original = (headers.get(k, "").removeprefix("<urn:page:").partition(":")[0] for k in ("warc-record-id", "warc-refers-to"))
        yield {
            "page_id": int(page) if page else None,
            "url": headers.get("warc-target-uri"),
            "payload": payload if headers["warc-type"] == "response" else None,
            "payload_bytes": length,
            "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
            "record_type": headers["warc-type"],
            "refers_to": int(original) if original else None,
        }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives that the manifest in ``folder`` names, one row each.

    A damaged record stops the read. ``payload`` is null for revisits; ``url`` has blanks and
    unprintable characters percent-encoded.
    """
    names = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    files = names.repartition(max(1, names.count()), "file")

    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with open_file(name) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in _parse(stream):
                        rows.append(row)
                        held += row["payload_bytes"]
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(read, PAGES)
