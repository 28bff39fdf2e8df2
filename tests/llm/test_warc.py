"""WARC files read back whole, with a plain reader, and written twice."""

from __future__ import annotations

import gzip
import io
import hashlib
import random
import zlib
from collections import defaultdict
from pathlib import Path

import pytest

from ledgerlens.llm.warc import _records, page_of_urn, read_archive, record_urn, write_archive


def test_record_ids_hold_page_ids():
    for page_id in [None, 0, 1, -1, 2**61, 2**62, 2**63 - 1, -(2**63)]:
        assert page_of_urn(record_urn(page_id)) == page_id


def expected(pages: list[tuple]) -> dict:
    holders = defaultdict(list)
    for page_id, _, html in pages:
        holders[(html or "").encode()].append(page_id)
    found = defaultdict(list)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        largest = max((i for i in holders[payload] if i is not None), default=None)
        revisit = len(payload) >= 1000 and page_id is not None and page_id < largest
        row = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", largest if revisit else None)
        found[page_id].append((*row, None if revisit else payload))
    return found


@pytest.mark.parametrize("max_file_bytes", [3000, 1 << 28])
def test_pages_come_back(spark, tmp_path, max_file_bytes):
    rng = random.Random(14)
    shared = ["é" * 500, "é" * 499 + "x", "<p>text</p>\r\n\r\n" * 200]
    pages = [(i * 3 - 50, f"http://example.com/{i}?a=ü b", rng.choice([*shared, f"page {i} " * rng.randrange(300)])) for i in range(120)]
    pages += [(1000, None, None), (1001, "line\nbreak", ""), (None, "x", shared[0]), (999, "u", "same " * 300), (999, "u", "same " * 300)]
    frame = spark.createDataFrame([(*page, "x") for page in rng.sample(pages, len(pages))], "page_id long, url string, html string, digest string")
    folders = [write_archive(frame.repartition(n), str(tmp_path / str(n)), max_file_bytes=max_file_bytes) for n in (2, 5)]
    found = defaultdict(list)
    for r in read_archive(spark, folders[0]).collect():
        payload = None if r.payload is None else bytes(r.payload)
        found[r.page_id].append((r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, payload))
    assert found == expected(pages)
    contents = [[path.read_bytes() for path in sorted(Path(folder).glob("*.warc.gz"))] for folder in folders]
    assert contents[0] == contents[1]
    assert b"".join(map(gzip.decompress, contents[0])).count(b"WARC/1.1\r\n") == len(pages) + len(contents[0])
    assert not list(Path(folders[0]).glob("*.open"))


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archive(spark, write_archive(pages, str(tmp_path / "none"))).count() == 0


@pytest.fixture
def uncombined(spark):
    """Keeps Spark from putting small partitions together."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_many_pages_give_the_same_files_however_they_are_dealt_out(spark, tmp_path, uncombined):
    pages = spark.range(40_000).selectExpr("id * id AS page_id", "'u' AS url", "concat('page ', id) AS html")
    contents = []
    for n in (2, 3):
        folder = write_archive(pages.repartition(n), str(tmp_path / str(n)))
        contents.append({path.name: path.read_bytes() for path in Path(folder).glob("*.warc.gz")})
    assert contents[0] == contents[1]
    assert len(contents[0]) == 200
    records = [gzip.decompress(content).count(b"WARC/1.1\r\n") - 1 for content in contents[0].values()]
    assert sum(records) == 40_000 and max(records) < 400


def test_a_file_cut_off_anywhere_is_reported(tmp_path, spark):
    folder = write_archive(spark.createDataFrame([(i, "u", f"page {i}") for i in range(3)], "page_id long, url string, html string").repartition(1), str(tmp_path / "cut"))
    (path,) = (path for path in Path(folder).glob("*.warc.gz") if path.stat().st_size > 900)
    whole = path.read_bytes()
    ends = [0]
    while ends[-1] < len(whole):
        unpacker = zlib.decompressobj(wbits=31)
        unpacker.decompress(whole[ends[-1] :])
        ends.append(len(whole) - len(unpacker.unused_data))
    for size in range(len(whole)):
        if size not in ends:
            with pytest.raises(ValueError, match="within a record"):
                list(_records(io.BytesIO(whole[:size])))
    # Cut between two records, the file looks whole but for their number.
    path.write_bytes(whole[: ends[-2]])
    with pytest.raises(Exception, match="should have"):
        read_archive(spark, folder).collect()
