import base64
import gzip
import hashlib
import io

import pytest

from balcao.llm import warc
from tests.llm.rows import sentence

PAGES = "page_id long, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_come_back_whole(spark, scratch):
    big = "é\r\n\r\n" * 400_000
    rows = [(i, f"http://x/{i}", sentence(i % 7, 20)) for i in range(40)]
    rows += [(100, None, None), (90, "a b\r\nInjected: 1", ""), (101, "u", big), (102, "u", big), (None, "u", "no id"), (103, "u", "no id"), (5, "http://x/5", sentence(5, 20))]
    index = warc.archive_pages(spark.createDataFrame(rows, PAGES).repartition(3), scratch)
    got = warc.read_records(index).collect()
    assert len(got) == len(rows)
    first = {}
    for page, _, html in rows:
        if page is not None:
            first[digest(html)] = min(page, first.get(digest(html), page))
    found = {(r.page_id, r.payload_digest): r for r in got}
    for page, _, html in rows:
        row = found[page, digest(html)]
        kept = page is None or first[digest(html)] == page
        assert row.payload_bytes == len((html or "").encode())
        assert row.record_type == ("response" if kept else "revisit")
        assert row.refers_to == (None if kept else first[digest(html)])
        assert row.payload == ((html or "").encode() if kept else None)
    assert warc.read_records(warc.archive_pages(spark.createDataFrame([], PAGES), f"{scratch}/none")).count() == 0


def test_inflates_any_division_into_members():
    records = [warc.record(i, "u", b"x" * i * 1000, None, "2024-01-01T00:00:00Z") for i in range(5)]
    for packed in (gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))):
        source = warc.Inflated(io.BytesIO(packed))
        for want in records:
            head = source.until(b"\r\n\r\n")
            size = int(warc.parse_fields(head)["content-length"]) + 4
            assert head + b"".join(source.pieces(size)) == want
        assert source.until(b"\r\n\r\n") == b""
    source = warc.Inflated(io.BytesIO(gzip.compress(records[3][:500])))
    source.until(b"\r\n\r\n")
    with pytest.raises(ValueError):
        list(source.pieces(5000))
