"""Vectorised work on Arrow text columns.

Spark hands each task its rows as Arrow batches. The helpers here cut a batch
into slices of a megabyte and compute hashes of words, lines and windows
for a whole slice at once, straight on the UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handled at once; one text longer than this is its own slice.
SLICE_BYTES = 1 << 20

#: Places that ids are hashed to; the marks of all places take some tens of megabytes at most.
PLACES = 1 << 26

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Space and the control characters \t \n \v \f \r separate words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out)

    return table(_BASE), table(_BASE_INVERSE)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least `length` places."""
    return _powers(max(2 * SLICE_BYTES, 1 << int(length + 1).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Slice:
    """Some consecutive texts of a batch: `data` holds their bytes end to end,
    text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets
        self.size = len(offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        for a, b in zip(self.offsets[:-1], self.offsets[1:], strict=True):
            yield self.data[a:b]

    def prefix_hash(self, data: np.ndarray | None = None) -> np.ndarray:
        """Running polynomial hash; see `between`."""
        data = self.data if data is None else data
        out = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0][: len(data)], out=out[1:])
        return out

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        total = np.zeros(len(mask) + 1, dtype=np.int64)
        np.cumsum(mask, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def runs(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of marked bytes; none crosses a text's end."""
        edge = np.zeros(len(wanted) + 1, dtype=bool)
        edge[self.offsets] = True
        starts = np.flatnonzero(wanted & (edge[:-1] | ~np.concatenate(([False], wanted[:-1]))))
        ends = np.flatnonzero(wanted & (edge[1:] | ~np.concatenate((wanted[1:], [False])))) + 1
        return starts, ends

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that each byte position belongs to."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def between(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start to its end, equal for equal bytes anywhere."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of `size` words within one text, and its first word's index."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    first = np.flatnonzero(owner[:n] == owner[size - 1 :])
    h = np.zeros(len(first), dtype=np.uint64)
    for i in range(size):
        h = h * np.uint64(0xD6E8FEB86659FD93) + words[first + i]
    return mix(h), first


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a column of texts into slices; a null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield Slice(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def map_batches(
    df: DataFrame, schema: StructType | str, make: Callable[[pa.RecordBatch], Iterable[dict]]
) -> DataFrame:
    """Apply `make` to every Arrow batch; it yields columns as dicts of arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in make(batch):
                yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores in front until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def among(docs: DataFrame, ids: DataFrame, possibly: bool) -> DataFrame:
    """Documents whose doc_id is possibly among `ids`, or those for which that is ruled out.

    Marks at the hashed places of the ids go to every task, so a join with `ids`
    need not shuffle the texts of all other documents. A few others share a
    place with one of the ids, so the join is still needed. Rows without an id
    are ruled out.
    """
    word, marks = free_name(docs, "word"), free_name(docs, "marks")
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(PLACES))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))
    marked = ids.filter("doc_id is not null").groupBy(F.floor(place / 64).alias(word)).agg(F.bit_or(bit).alias(marks))
    here = F.col("doc_id").isNotNull() & (F.coalesce(F.col(marks), F.lit(0)).bitwiseAND(bit) != 0)
    joined = docs.withColumn(word, F.floor(place / 64)).join(F.broadcast(marked), word, "left")
    return joined.filter(here if possibly else ~here).select(*(f"`{c}`" for c in docs.columns))


def ragged(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Lists of the given lengths over consecutive values."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
