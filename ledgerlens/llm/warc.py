"""Web pages as WARC 1.1 files, the same files for the same pages every time.

Pages are cut into ranges of ids that depend on the ids alone, not on how the
table is stored or how many tasks there are.  Each range is written in order as
gzip files, closed at a given compressed size, one gzip member a record.  A file is written
under a temporary name and renamed when complete; the manifest, written last,
names the files that count, so a lost or repeated task leaves nothing half done
in view.  Headers and digests are made anew from the page, with a fixed date.

Of pages with equal content of at least ``min_revisit_bytes``, the one with the
largest id is stored; the others become revisit records that refer to it.

Defined cases: NULL html is empty; a NULL url is ``about:blank``; repeated rows
are stored as often as they occur; pages without id come first and are always
stored in full; no pages give a manifest without files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.files import file_system
from ledgerlens.session import materialize

MIN_REVISIT_BYTES = 1000
MAX_FILE_BYTES = 256 << 20
RECORD_DATE = "2000-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
# Pages in a range: at least, and at most until there are MAX_RANGES.
RANGE_PAGES = (100, 50_000)
USUAL_RANGES, MAX_RANGES = 200, 10_000
IDS_PER_RANGE = 50
LEVEL = 4


def record_urn(page_id: int | None) -> str:
    """A UUID of version 8 (free content) that holds the page id; all zeros stand for none."""
    number = 0 if page_id is None else 1 << 64 | page_id % 2**64
    # The version takes bits 76 to 79 and the variant bits 62 and 63.
    low, high = number % 2**62, number >> 62
    return uuid.UUID(int=high << 64 | 8 << 76 | 2 << 62 | low).urn


def page_of_urn(urn: str) -> int | None:
    number = uuid.UUID(urn.strip("<>")).int
    value = (number >> 64) % 2**12 << 62 | number % 2**62
    if not value:
        return None
    value %= 2**64
    return value - (value >> 63 << 64)


def _member(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member without a time stamp."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items()), f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", LEVEL, mtime=0)


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """The response record of a page, or its revisit record if it refers to another page."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_urn(page_id)}>",
        "WARC-Date": RECORD_DATE,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Block-Digest": _sha1(block),
        "WARC-Payload-Digest": _sha1(payload),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{record_urn(refers_to)}>"}
    return _member(headers, block)


class _ArchiveFile:
    def __init__(self, folder: str, part: int, number: int):
        self.system, path = file_system(folder)
        self.name = f"pages-{part:06d}-{number:04d}.warc.gz"
        self.final, self.temporary = f"{path}/{self.name}", f"{path}/{self.name}.{uuid.uuid4().hex}.open"
        self.stream = self.system.open_output_stream(self.temporary, compression=None)
        self.bytes = self.records = 0
        self.add(_member({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, self.name).urn}>", "WARC-Date": RECORD_DATE, "WARC-Filename": self.name}, b""))

    def add(self, member: bytes) -> None:
        self.stream.write(member)
        self.bytes += len(member)
        self.records += 1

    def close(self) -> tuple[str, int, int]:
        self.stream.close()
        # Another attempt at this task writes the same bytes under the same name.
        if self.system.get_file_info(self.final).is_file:
            self.system.delete_file(self.temporary)
        else:
            self.system.move(self.temporary, self.final)
        return self.name, self.records - 1, self.bytes


def _with_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``, the page that stores an equal payload."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url"), payload.alias("payload"))
    digest = F.when(F.octet_length("payload") >= min_revisit_bytes, F.sha1("payload"))
    stored = source.select("page_id", digest.alias("digest")).filter("digest IS NOT NULL").groupBy("digest")
    repeated = stored.agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Written once, so that the join sees its size and can split the pages of a very common payload.
    repeated = materialize(repeated, "repeated-payloads")
    refers_to = F.when(F.col("page_id") < F.col("stored_id"), F.col("stored_id"))
    return source.withColumn("digest", digest).join(repeated, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))


def _range_starts(pages: DataFrame) -> list[int]:
    """First ``page_id`` of every range but the first, the same for the same ids.

    They come from the exact page counts of ids that are chosen by their hash.
    """
    ids = pages.select(F.col("page_id").cast("long").alias("page_id")).filter("page_id IS NOT NULL")
    n_pages = ids.count()
    least, most = RANGE_PAGES
    n_ranges = min(n_pages // least, max(USUAL_RANGES, min(n_pages // most, MAX_RANGES)))
    if n_ranges < 2:
        return []
    every = max(1, n_pages // (n_ranges * IDS_PER_RANGE))
    chosen = ids.filter(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).groupBy("page_id").count().collect()
    chosen.sort()
    wanted, before, starts = sum(n for _, n in chosen) / n_ranges, 0, []
    for page_id, n in chosen:
        if before >= wanted * (len(starts) + 1):
            starts.append(page_id)
        before += n
    return starts


def _range_of(page_id: Column, starts: list[int]) -> Column:
    """Number of the range that holds a page, by binary search; pages without id are in the first."""
    if not starts:
        return F.lit(0)
    # One literal, however many ranges there are.
    known = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<long>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(starts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(known, n + step - 1) <= page_id, n + step).otherwise(n))


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, max_file_bytes: int = MAX_FILE_BYTES) -> str:
    """Write all pages (``page_id``, ``url``, ``html``) to a new folder and return it."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, files, part, number = None, [], None, 0
        for batch in batches:
            for page_id, url, payload, refers_to, page_part in zip(*batch.columns, strict=True):
                if page_part.as_py() != part:
                    if file:
                        files.append(file.close())
                    file, part, number = None, page_part.as_py(), 0
                if not file:
                    file, number = _ArchiveFile(folder, part, number), number + 1
                file.add(page_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py()))
                if file.bytes >= max_file_bytes:
                    files.append(file.close())
                    file = None
        if file:
            files.append(file.close())
        if files:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*files, strict=True))), ["name", "records", "bytes"])

    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    parts = _with_references(pages, min_revisit_bytes).withColumn("part", _range_of(F.col("page_id"), _range_starts(pages)))
    ordered = parts.repartition("part").sortWithinPartitions("part", "page_id", "url", "payload")
    ordered.mapInArrow(write, "name string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return folder


def _records(stream: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a file."""
    data, unpacker, text = b"", None, b""
    while data or (data := stream.read(1 << 20)):
        unpacker = unpacker or zlib.decompressobj(wbits=31)
        text += unpacker.decompress(data)
        data = unpacker.unused_data
        if unpacker.eof:
            head, _, rest = text.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[: int(headers["Content-Length"])]
            unpacker, text = None, b""
    if unpacker:
        raise ValueError("the file ends within a record")


def _page(headers: dict[str, str], block: bytes) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    length = int(head.rpartition(b": ")[2])
    digest, kind = headers["WARC-Payload-Digest"], headers["WARC-Type"]
    if headers["WARC-Block-Digest"] != _sha1(block) or kind == "response" and digest != _sha1(payload):
        raise ValueError(f"record {headers['WARC-Record-ID']} does not match its digests")
    refers_to = page_of_urn(headers["WARC-Refers-To"]) if kind == "revisit" else None
    own_payload = payload if kind == "response" else None
    bare_digest = base64.b32decode(digest.removeprefix("sha1:")).hex()
    return page_of_urn(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], kind, refers_to, length, bare_digest, own_payload


PAGE_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All page records of the files in the manifest; revisit records have no ``payload``.

    A file that was cut off or has other records than the manifest says raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        for name, records in (pair for batch in batches for pair in zip(*(column.to_pylist() for column in batch.columns), strict=True)):
            rows: list[tuple] = []
            size = found = 0
            with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for headers, block in _records(stream):
                    if headers["WARC-Type"] == "warcinfo":
                        continue
                    rows.append(_page(headers, block))
                    size += len(block)
                    found += 1
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
            if found != records:
                raise ValueError(f"{name} has {found} records and should have {records}")
            if rows:
                yield _batch(rows)

    files = spark.read.parquet(f"{folder}/manifest").select("name", "records")
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return files.repartition(max(1, files.count()), "name").mapInArrow(read, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), PAGE_SCHEMA, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=PAGE_SCHEMA)
