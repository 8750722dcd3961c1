"""WARC archives packed in ZIP files: written by Spark tasks, and read back by range without unpacking.

Each ZIP file stores, uncompressed, one member of individually gzipped WARC records and one index member that
gives every record's place in it.  A reader takes the last bytes of the file, follows them to the central
directory (or to its ZIP64 form in large archives), finds the two members, and reads the records' ranges.

Pages with the same payload are stored once: the one with the smallest page_id is a response, the others are
revisits that name it.  Tasks write files under new names and return them, so a retried task leaves nothing half done in the list.

Defined results for unusual rows: a null html is an empty payload; a null page_id counts as the largest; exact
repeats of the row that holds a payload are responses as well; a null url is left out of the record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetops.llm.common import corpus_table, open_read, open_write, spread, stored
from fleetops.session import run_dir

ARCHIVE_BYTES = 64 * 2**20  # payload bytes after which a task starts its next file
READ_BYTES = 4 * 2**20  # neighbouring records are fetched in ranges of about this size
RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
CAPTURED = "2000-01-01T00:00:00Z"  # the pages table holds no capture time

END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit keeps its payload's digest and length in the header only."""
    named = lambda i: f"<urn:page:{i}>"
    head = [("WARC-Type", "revisit" if revisit else "response"),
            ("WARC-Record-ID", named(page_id) if page_id is not None else f"<{uuid.uuid4().urn}>"),
            ("WARC-Date", CAPTURED), ("WARC-Payload-Digest", "sha1:" + payload_digest(payload))]
    if url is not None:
        head.append(("WARC-Target-URI", "".join(url.splitlines())))
    if revisit:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 ("X-Payload-Length", len(payload))]
        if refers_to is not None:
            head.append(("WARC-Refers-To", named(refers_to)))
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    head += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(v[10:-1]) if (v := fields.get(name, "")).startswith("<urn:page:") else None
    if fields["WARC-Type"] == "revisit":
        size, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        size, digest = len(payload), payload_digest(payload)
    return page("WARC-Record-ID"), size, digest, fields["WARC-Type"], page("WARC-Refers-To")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html, revisit, refers_to) rows as ZIP files below ``folder``; returns their paths."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in b.itertuples(index=False))
        row, optional = next(rows, None), lambda x: None if pd.isna(x) else int(x)
        while row is not None:
            path, places, held, at = f"{folder}/{uuid.uuid4().hex}.zip", [], 0, 0
            with open_write(path) as out, zipfile.ZipFile(out, "w") as packed:
                with packed.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and held < ARCHIVE_BYTES:
                        payload = (row.html or "").encode()
                        record = gzip.compress(warc_record(optional(row.page_id), row.url, payload,
                                                           optional(row.refers_to), row.revisit), 1, mtime=0)
                        member.write(record)
                        places.append([at, len(record)])
                        at, held, row = at + len(record), held + len(payload), next(rows, None)
                packed.writestr(INDEX, "\n".join(map(json.dumps, places)))
            yield pd.DataFrame({"path": [path], "records": [len(places)]})

    # Ids as text: a null id among integers would turn its batch into floats.
    ids = {c: F.col(c).cast("string") for c in ("page_id", "refers_to")}
    return stored(pages.withColumns(ids).mapInPandas(write, "path string, records long"), "zip-archives")


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Name -> (start of the data, size) of the stored members of an open ZIP file."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the longest comment, and the end record
    file.seek(tail_at)
    tail = file.read()
    end = tail.rindex(END)
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        file.seek(struct.unpack_from("<Q", tail, tail.rindex(LOCATOR64, 0, end) + 8)[0])
        large = file.read(56)
        assert large[:4] == END64, "no ZIP64 end record"
        count, length, start = struct.unpack_from("<QQQ", large, 32)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    for _ in range(count):
        assert directory[at:at + 4] == ENTRY, "broken central directory"
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, names, extras, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        place, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode()
        extra, end_of_extra = at + 46 + names, at + 46 + names + extras
        while extra < end_of_extra:
            kind, n = struct.unpack_from("<HH", directory, extra)
            if kind == 1:  # ZIP64: only the fields that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", directory, extra + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                place = next(wide) if place == 0xFFFFFFFF else place
            extra += 4 + n
        if method == zipfile.ZIP_STORED:
            file.seek(place)
            local = file.read(30)
            assert local[:4] == LOCAL, "broken member header"
            members[name] = (place + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at = end_of_extra + comment
    return members


def archive_records(path: str) -> Iterator[bytes]:
    """The WARC records of one ZIP file, fetched by the ranges that its index names."""
    with open_read(path) as file:
        members = zip_members(file)
        start, length = members[INDEX]
        file.seek(start)
        places = [json.loads(x) for x in file.read(length).splitlines()]
        start, low = members[RECORDS][0], 0
        while low < len(places):
            high = low + 1
            while high < len(places) and sum(places[high]) - places[low][0] <= READ_BYTES:
                high += 1
            first = places[low][0]
            file.seek(start + first)
            part = file.read(sum(places[high - 1]) - first)
            for at, n in places[low:high]:
                yield gzip.decompress(part[at - first:at - first + n])
            low = high


def read_archives(files: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record in the listed files."""
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for b in batches for p in b["path"]):
            rows = pd.DataFrame(map(parse_record, archive_records(path)), columns=columns)
            yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    return spread(files).mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, "
                                           "record_type string, refers_to long")


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Mark pages that repeat the payload of one with a smaller page_id, for payloads of ``least_bytes`` or more."""
    keyed = pages.withColumn("html", F.coalesce("html", F.lit(""))).withColumn("digest", F.sha1("html"))
    firsts = keyed.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return keyed.join(firsts, "digest", "left").select(
        "page_id", "url", "html", again.alias("revisit"), F.when(again, F.col("first")).alias("refers_to"))


def archive_report(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page, read the archives back, and describe each record found there."""
    pages = with_revisits(corpus_table(spark, base, "pages"))
    return read_archives(write_archives(pages, run_dir(spark, "zip-archive-files")))
