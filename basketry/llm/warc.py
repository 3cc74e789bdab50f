"""WARC archives with an index: write, look up, read only what is needed.

Every task appends its pages to archives of its own and returns the index row
(archive, offset, length, URL, digest) of each record, so payloads are never
shuffled. Readers sort the index rows they want and merge neighbouring byte
ranges into few large reads.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import let_workers_import, read_table, stored
from basketry.settings import shared_dir

# An archive that has reached this size is closed and the next one begun.
ARCHIVE_BYTES = 1 << 30
# Record bytes that one task reads back, on average.
TASK_BYTES = 32 << 20
# Payloads from this size on are stored once; later pages with the same one refer to it.
MIN_SHARED_BYTES = 100
# Ranges of one archive are read together across gaps up to the first, into reads up to the second size.
MAX_GAP = 64 << 10
MAX_READ = 4 << 20
END = "\r\n\r\n"


def _lines(*parts: Column | str) -> Column:
    return F.concat(*[F.lit(part) if isinstance(part, str) else part.cast("string") for part in parts])


def _head(date: str) -> tuple[Column, Column]:
    """The WARC header and the HTTP header of a record, from its index columns."""
    http = _lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ", F.col("payload_bytes"), END)
    stays = F.when(F.col("refers_to").isNull(), F.col("payload_bytes")).otherwise(0)
    refers = _lines("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:", F.col("refers_to"), ">\r\n")
    warc = _lines(
        "WARC/1.1\r\nWARC-Type: ",
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"),
        "\r\nWARC-Record-ID: <urn:page:",
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: ",
        F.col("url"),
        "\r\n",
        F.coalesce(refers, F.lit("")),
        "WARC-Payload-Digest: sha256:",
        F.col("digest"),
        "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ",
        F.octet_length(http) + stays,
        END,
    )
    return warc, http


def _storage(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root if "://" in root or root.startswith("file:") else f"file://{root}")


def write_archives(pages: DataFrame, root: str, date: str = "2000-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) below the new folder ``root``; returns the index, written there too.

    Archives have names of their own. One that a lost or repeated task leaves
    behind is named by no index row and is never read.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), "[\\r\\n]", "")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256)).withColumn("payload_bytes", F.octet_length("html").cast("long"))
    shared = stored(
        rows.filter(F.col("payload_bytes") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    later = F.when(F.col("page_id") != F.col("first_page"), F.col("first_page"))
    warc, http = _head(date)
    record = F.concat(warc, http, F.when(F.col("refers_to").isNull(), F.col("html")).otherwise(""), F.lit(END))
    records = rows.join(shared, "digest", "left").withColumn("refers_to", later).select("page_id", "url", "digest", record.cast("binary").alias("record"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _storage(root)
        files.create_dir(f"{base}/archives", recursive=True)
        archive, out = "", None
        try:
            for batch in batches:
                places = []
                for record in batch.column("record"):
                    if out is None or out.tell() >= archive_bytes:
                        if out is not None:
                            out.close()
                        archive = f"{uuid.uuid4().hex}.warc"
                        out = files.open_output_stream(f"{base}/archives/{archive}")
                    data = record.as_buffer()
                    places.append((archive, out.tell(), data.size))
                    out.write(data)
                names, offsets, lengths = zip(*places, strict=True) if places else ((), (), ())
                found = [pa.array(names, pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
                kept = ["page_id", "url", "digest"]
                yield pa.RecordBatch.from_arrays([*found, *(batch.column(name) for name in kept)], names=["archive", "offset", "length", *kept])
        finally:
            if out is not None:
                out.close()

    let_workers_import(pages.sparkSession)
    index = records.mapInArrow(write, "archive string, offset long, length long, page_id long, url string, digest string")
    index.write.parquet(f"{root}/index")
    return pages.sparkSession.read.schema(index.schema).parquet(f"{root}/index")


_FIELD = re.compile(rb"^([A-Za-z-]+): ?(.*?)\r?$", re.MULTILINE)
_PAGE = re.compile(rb"<urn:page:(-?\d*)>")


def parse_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to); fails on a damaged record."""
    warc, http, payload = record[: -len(END)].split(END.encode(), 2)
    fields, inner = dict(_FIELD.findall(warc)), dict(_FIELD.findall(http))
    kind, size, digest = fields[b"WARC-Type"].decode(), int(inner[b"Content-Length"]), fields[b"WARC-Payload-Digest"].decode().removeprefix("sha256:")
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields[b'WARC-Record-ID'].decode()}")
    page = _PAGE.match(fields[b"WARC-Record-ID"])[1]
    refers = int(_PAGE.match(fields[b"WARC-Refers-To"])[1]) if kind == "revisit" else None
    return int(page) if page else None, size, digest, kind, refers


def merge_ranges(rows: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Groups sorted (archive, offset, length) rows that one read should cover."""
    group: list[tuple[str, int, int]] = []
    for row in rows:
        if group:
            archive, offset, length = group[-1]
            end = row[1] + row[2]
            if row[0] != archive or row[1] - offset - length > MAX_GAP or end - group[0][1] > MAX_READ:
                yield group
                group = []
        group.append(row)
    if group:
        yield group


def read_records(index: DataFrame, root: str) -> DataFrame:
    """Reads the records that ``index`` rows name, by sorted and merged byte ranges."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _storage(root)
        opened: tuple[str, pa.NativeFile] | None = None
        for batch in batches:
            rows = list(zip(*(batch.column(name).to_pylist() for name in ("archive", "offset", "length")), strict=True))
            found = []
            for group in merge_ranges(rows):
                archive, start, _ = group[0]
                if opened is None or opened[0] != archive:
                    opened = archive, files.open_input_file(f"{base}/archives/{archive}")
                data = opened[1].read_at(group[-1][1] + group[-1][2] - start, start)
                found += [parse_record(data[offset - start : offset - start + length]) for _, offset, length in group]
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            columns = zip(*found, strict=True) if found else [()] * 5
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=names)

    let_workers_import(index.sparkSession)
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = -(-total // TASK_BYTES) or 1
    wanted = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return wanted.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to WARC archives and reads them back: which are stored, which refer to another?

    A null html is an empty payload, a null url an empty one. Repeated rows are
    a record each; where they hold a shared payload's first page, each of them
    stores it. An empty table writes nothing and gives an empty result.
    """
    root = f"{shared_dir(spark)}/basketry-corpus/warc-{uuid.uuid4().hex}"
    return read_records(write_archives(read_table(spark, folder, "pages"), root), root)
