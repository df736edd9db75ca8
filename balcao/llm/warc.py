"""WARC archives: writing, one gzip member per record, and reading by offset.

`write_archives` writes each task's records as one gzip stream, the form in
which many archives arrive. Such a file can only be read from its start.
`normalise_archives` inflates each file once, rewrites every record as a gzip
member of its own, and returns where each member lies, so that `read_records`
can fetch any record by itself.

Files are named anew by each attempt of a task, and only the names in the
returned table count; what a lost attempt leaves behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.llm.text import map_batches
from balcao.plans.workspace import new_folder

_CHUNK = 1 << 20
_GZIP = 31  # zlib's window size for gzip with header
_END = b"\r\n\r\n"
_ID = "urn:page:"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path) if ":" in path else f"file://{path}")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{_ID}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + _END


def parse_fields(head: bytes) -> dict[str, str]:
    """Header fields with lower-case names."""
    lines = head.decode().split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def with_first_copies(pages: DataFrame) -> DataFrame:
    """page_id, url, payload and refers_to: the smallest page_id with an equal payload, if it is another one."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    first = pages.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    later = pages.select("page_id", "sha1").join(first, "sha1").filter("page_id != first").select("page_id", "sha1", "first").distinct()
    # Joined by page, not by payload: a payload of many pages stays spread over the tasks.
    return pages.join(later, ["page_id", "sha1"], "left").select("page_id", "url", "payload", F.col("first").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, payload, refers_to) as WARC files of one gzip stream each; returns their paths."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        out, name = None, f"{uuid.uuid4().hex}.warc.gz"
        packer = zlib.compressobj(1, wbits=_GZIP)
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                if out is None:
                    store.create_dir(root)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(packer.compress(record(*(x.as_py() for x in row), date)))
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return pages.select("page_id", "url", "payload", "refers_to").mapInArrow(run, "path string")


class Inflated:
    """Reads an inflated file piece by piece, whatever members its gzip stream has."""

    def __init__(self, source):
        self.source, self.inflater, self.held, self.packed = source, zlib.decompressobj(_GZIP), b"", b""

    def _more(self) -> bool:
        while True:
            if self.inflater.eof:
                self.packed = self.inflater.unused_data
                self.inflater = zlib.decompressobj(_GZIP)
            self.packed = self.packed or self.source.read(_CHUNK)
            if not self.packed:
                return False
            data = self.inflater.decompress(self.packed, _CHUNK)
            self.packed = self.inflater.unconsumed_tail
            if data:
                self.held += data
                return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to and with the mark; nothing at the end of the file."""
        while mark not in self.held:
            if not self._more():
                if self.held.strip():
                    raise ValueError("the archive ends within a record")
                return b""
        data, _, self.held = self.held.partition(mark)
        return data + mark

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next `size` bytes."""
        while size:
            if not self.held and not self._more():
                raise ValueError("the archive ends within a record")
            piece, self.held = self.held[:size], self.held[size:]
            size -= len(piece)
            yield piece


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with one gzip member per record.

    Returns the index: path, offset and length of each member. No record is held
    in memory as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = _open(folder)
        target.create_dir(root)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, place = _open(path)
                name, index, at = f"{uuid.uuid4().hex}.warc.gz", [], 0
                with store.open_input_stream(place, compression=None) as source, target.open_output_stream(f"{root}/{name}", compression=None) as out:
                    records = Inflated(source)
                    while head := records.until(_END):
                        packer, start = zlib.compressobj(1, wbits=_GZIP), at
                        size = int(parse_fields(head)["content-length"]) + len(_END)
                        at += out.write(packer.compress(head))
                        for piece in records.pieces(size):
                            at += out.write(packer.compress(piece))
                        at += out.write(packer.flush())
                        index.append((start, at - start))
                starts, lengths = zip(*index, strict=True) if index else ((), ())
                yield pa.RecordBatch.from_pydict(
                    {
                        "path": pa.array([f"{folder}/{name}"] * len(index), pa.string()),
                        "offset": pa.array(starts, pa.int64()),
                        "length": pa.array(lengths, pa.int64()),
                    }
                )

    return archives.select("path").mapInArrow(run, "path string, offset bigint, length bigint")


def _number(urn: str | None) -> int | None:
    digits = (urn or "").strip("<>").removeprefix(_ID)
    return int(digits) if digits else None


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records that an index lists.

    Returns page_id, url, payload (null for a revisit), payload_bytes and
    payload_digest of the full payload, record_type and refers_to. A payload
    that does not fit its digest is an error.
    """

    def make(batch: pa.RecordBatch):
        rows, path, source = [], None, None
        for next_path, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if next_path != path:
                path = next_path
                store, place = _open(path)
                source = store.open_input_file(place)
            head, _, rest = zlib.decompress(source.read_at(length, offset), _GZIP).partition(_END)
            fields = parse_fields(head)
            http, _, payload = rest[: int(fields["content-length"])].partition(_END)
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            response = fields["warc-type"] == "response"
            if response and _digest(payload) != digest:
                raise ValueError(f"damaged record in {path} at {offset}")
            rows.append(
                {
                    "page_id": _number(fields["warc-record-id"]),
                    "url": fields["warc-target-uri"],
                    "payload": payload if response else None,
                    "payload_bytes": int(parse_fields(http)["content-length"]),
                    "payload_digest": digest,
                    "record_type": fields["warc-type"],
                    "refers_to": _number(fields.get("warc-refers-to")),
                }
            )
            if len(rows) == 256:
                yield columns(rows)
                rows = []
        yield columns(rows)

    def columns(rows):
        return {f.name: pa.array([r[f.name] for r in rows], f.type) for f in types}

    types = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("payload", pa.binary()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
        ]
    )
    schema = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return map_batches(index.select("path", "offset", "length"), schema, make)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to normalised archives below `folder` and return their index.

    Of pages with equal html, that with the smallest page_id is kept in full and
    the others refer to it. A null html counts as empty; a page without an id is
    kept in full.
    """
    spark = pages.sparkSession
    write_archives(with_first_copies(pages), f"{folder}/streams").write.parquet(f"{folder}/stream-list")
    streams = spark.read.parquet(f"{folder}/stream-list")
    streams = streams.repartition(max(1, streams.count()))
    normalise_archives(streams, f"{folder}/archives").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """The pages table written to WARC archives and read back: digest, type and reference of each record."""
    index = archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), new_folder(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
