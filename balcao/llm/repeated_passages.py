"""Removal of long passages that occur more than once in a corpus.

Every byte covered by a string of `length` bytes that also starts anywhere
else is removed. The strings are judged on the input, so all copies of a
passage go, the first one too.

Comparing every string of a corpus would take one row per byte. Instead:

1. Documents with equal texts are repeated as a whole; one of them stands for all.
2. In each string, the shorter string inside it with the smallest hash is its
   anchor. Equal strings have equal anchors, so a string whose anchor occurs
   once is unique. Only the anchors are sorted and counted over the corpus.
3. Where an anchor occurs again in equal surroundings, the strings around it are
   repeated for sure.
4. Only at the edges of passages, where surroundings differ, the strings
   themselves are compared, one occurrence for each kind of surroundings: they are dealt out and sorted by hash, so
   that equal ones become neighbours. A string found twice within a slice of texts
   is settled there and sent on once, which keeps a frequent passage from filling
   a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.llm.text import Slice, between, map_batches, mix, ragged, slices
from balcao.plans.workspace import new_folder

LENGTH = 400
#: Share of a string that its anchor takes.
ANCHOR_SHARE = 0.6

_STEP = 1 << 22
_PLACE_BITS = 23


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(part: Slice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Strings of `length` bytes of a slice, and their anchors.

    Returns the starts of the strings, the number of the anchor of each, and
    each anchor's place and hash. No string crosses the end of a text.
    """
    sizes = np.diff(part.offsets)
    n = len(part.data) - length + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    size = max(1, int(ANCHOR_SHARE * length))
    width = length - size + 1
    prefix = part.prefix_hash()
    at = np.arange(len(part.data) - size + 1)
    hashes = between(prefix, at, at + size)
    chosen = np.empty(n, dtype=np.int64)
    for a in range(0, n, _STEP):  # the place breaks ties, so the first of equal anchors counts
        some = hashes[a : min(n, a + _STEP) + width - 1]
        ranked = (some >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(some), dtype=np.uint64)
        chosen[a : a + _STEP] = a + (_sliding_min(ranked, width) & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.arange(n) + length <= np.repeat(part.offsets[1:], sizes)[:n])
    chosen = chosen[starts]
    new = np.ones(len(chosen), dtype=bool)
    new[1:] = chosen[1:] != chosen[:-1]
    places = chosen[new]
    return starts, np.cumsum(new) - 1, places, hashes[places]


def surroundings(part: Slice, places: np.ndarray, length: int) -> np.ndarray:
    """Hash of all that the strings around each anchor can contain, and of where the text ends in it."""
    owner = part.owner(places)
    width = length - max(1, int(ANCHOR_SHARE * length))
    starts, ends = np.maximum(places - width, part.offsets[owner]), np.minimum(places + length, part.offsets[owner + 1])
    return mix(between(part.prefix_hash(), starts, ends) + (places - starts).astype(np.uint64))


def _anchored(docs: DataFrame, length: int) -> DataFrame:
    """Digest of every text, and the hashes of its anchors and their surroundings."""

    def make(batch: pa.RecordBatch):
        for part in slices(batch.column(1)):
            _, _, places, hashes = anchors(part, length)
            owner, around = part.owner(places), mix(surroundings(part, places, length) + hashes)
            # Two of a kind show that it is repeated; a text of one word over and over has thousands.
            order = np.lexsort((around, owner))
            hashes, owner, around = hashes[order], owner[order], around[order]
            third = np.zeros(len(order), dtype=bool)
            third[2:] = (around[2:] == around[:-2]) & (owner[2:] == owner[:-2])
            hashes, around = hashes[~third], around[~third]
            counts = np.bincount(owner[~third], minlength=part.size)
            yield {
                "doc_id": batch.column(0).slice(part.first, part.size),
                "n_bytes": pa.array(np.diff(part.offsets)),
                "digest": [hashlib.md5(text).digest() for text in part],
                "anchors": ragged(hashes.view(np.int64), counts),
                "around": ragged(around.view(np.int64), counts),
            }

    schema = "doc_id bigint, n_bytes bigint, digest binary, anchors array<bigint>, around array<bigint>"
    return map_batches(docs, schema, make)


def _among(part: Slice, owner: np.ndarray, hashes: np.ndarray, wanted: pa.Array) -> np.ndarray:
    """Which anchors, told by their surroundings, are in the list of their document."""
    out = np.zeros(len(hashes), dtype=bool)
    edges = np.searchsorted(owner, np.arange(part.size + 1))
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True), part.first):
        if b > a and wanted[i].is_valid:
            out[a:b] = np.isin(hashes[a:b], wanted[i].values.to_numpy().view(np.uint64))
    return out


def thinned(starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the sorted starts are enough to cover the same bytes: the ends of each run, and one in `length` between."""
    if not len(starts):
        return np.zeros(0, dtype=bool)
    new = np.concatenate(([True], np.diff(starts) != 1))
    since = starts - starts[new][np.cumsum(new) - 1]
    return (since % length == 0) | np.append(new[1:], True)


def _strings(docs: DataFrame, length: int) -> DataFrame:
    """Hash and place of each string that is to be compared: `edge` anchors decide.

    Rows without a hash list strings that are known to be repeated.
    """

    def make(batch: pa.RecordBatch):
        for part in slices(batch.column(1)):
            starts, number, places, hashes = anchors(part, length)
            owner = part.owner(places)
            around = mix(surroundings(part, places, length) + hashes)
            inner = starts[_among(part, owner, around, batch.column(2))[number]]
            edge = starts[_among(part, owner, around, batch.column(3))[number]]
            strings = between(part.prefix_hash(), edge, edge + length).view(np.int64)
            _, first, same, times = np.unique(strings, return_index=True, return_inverse=True, return_counts=True)
            known = np.unique(np.concatenate((inner, edge[times[same] > 1])))
            known = known[thinned(known, length)]
            ids = batch.column(0).slice(part.first, part.size)
            owner = part.owner(edge[first])
            yield {
                "string": pa.array(strings[first]),
                "doc_id": ids.take(pa.array(owner)),
                "start": pa.array((edge[first] - part.offsets[owner]).astype(np.int32)),
            }
            owner = part.owner(known)
            yield {
                "string": pa.nulls(len(known), pa.int64()),
                "doc_id": ids.take(pa.array(owner)),
                "start": pa.array((known - part.offsets[owner]).astype(np.int32)),
            }

    return map_batches(docs, "string bigint, doc_id bigint, start int", make)


def _by_document(ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(ids, kind="stable")
    found, counts = np.unique(ids, return_counts=True)
    return pa.RecordBatch.from_pydict({"doc_id": pa.array(found), "starts": ragged(starts[order].astype(np.int32), counts)})


def _found_twice(strings: DataFrame) -> DataFrame:
    """Per document, starts of the strings that have an equal neighbour, and of those that need none (`string` null)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (np.empty(0, np.int64),) * 3
        for batch in batches:
            known = batch.filter(batch.column(0).is_null())
            yield _by_document(known.column(1).to_numpy(), known.column(2).to_numpy())
            batch = batch.filter(batch.column(0).is_valid())
            if not batch.num_rows:
                continue
            strings, ids, starts = (np.concatenate((x, y.to_numpy())) for x, y in zip(last, batch.columns, strict=True))
            same = strings[1:] == strings[:-1]
            twice = np.concatenate(([False], same)) | np.concatenate((same, [False]))
            last = strings[-1:], ids[-1:], starts[-1:]
            yield _by_document(ids[twice], starts[twice])

    dealt = strings.repartition(F.coalesce("string", F.xxhash64("doc_id"))).sortWithinPartitions("string")
    return dealt.mapInArrow(run, "doc_id bigint, starts array<int>")


def spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by strings of `length` bytes at the given starts."""
    if not len(starts):
        return []
    starts = np.sort(starts)
    cut = np.flatnonzero(starts[1:] > starts[:-1] + length)
    firsts, lasts = starts[np.concatenate(([0], cut + 1))], starts[np.concatenate((cut, [len(starts) - 1]))]
    return list(zip(firsts.tolist(), (lasts + length).tolist(), strict=True))


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document with repeated passages: doc_id, `whole` if its text is repeated
    as a whole, and `starts` of its repeated strings of `length` bytes otherwise."""
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        folder = new_folder(spark, name)
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    anchored = written(_anchored(docs, length), "anchors").filter(F.col("n_bytes") >= length)
    first = anchored.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copied = first.filter("copies > 1")
    whole = anchored.select("doc_id", "digest").join(copied, "digest").select("doc_id", (F.col("doc_id") != F.col("first")).alias("later"))
    whole = written(whole, "copies")

    single = anchored.join(whole.filter("later"), "doc_id", "left_anti").select("doc_id", F.explode(F.arrays_zip("anchors", "around")).alias("at"))
    # Dealt out by anchor once; the counts and the join below need no further exchange.
    single = single.select(F.col("at.anchors").alias("anchor"), "at.around", "doc_id").repartition("anchor")
    kinds = single.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min("doc_id").alias("speaker"))
    twice = kinds.groupBy("anchor").agg(F.sum("n").alias("times"), F.count("*").alias("kinds")).filter("times > 1")
    settled, compared = F.col("n") > 1, (F.col("kinds") > 1) & (F.col("doc_id") == F.col("speaker"))
    repeated = (
        single.join(kinds.join(twice, "anchor"), ["anchor", "around"])
        .filter(settled | compared)
        .groupBy("doc_id")
        .agg(F.collect_set(F.when(settled, F.col("around"))).alias("inner"), F.collect_set(F.when(compared, F.col("around"))).alias("edge"))
    )

    strings = _strings(docs.join(repeated, "doc_id").select("doc_id", "text", "inner", "edge"), length)
    starts = _found_twice(strings).groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    starts = written(starts, "repeated-strings")
    whole = whole.select("doc_id", F.lit(True).alias("whole")).distinct()
    return whole.join(starts, "doc_id", "full").select("doc_id", F.coalesce("whole", F.lit(False)).alias("whole"), "starts")


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every text once its repeated passages are gone.

    Returns doc_id, n_bytes, removed (the maximal removed byte ranges) and kept
    (the other bytes end to end), one row per input row. A null text counts as
    empty. Texts without an id, or of rows that share one, are told apart by
    their digest alone: ids must be unique for the ranges to be right.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    joined = docs.join(repeated_strings(docs, length), "doc_id", "left")

    def make(batch: pa.RecordBatch):
        whole, starts = batch.column(2).to_pylist(), batch.column(3)
        for part in slices(batch.column(1)):
            removed, kept = [], []
            for i, text in enumerate(part, part.first):
                found = [(0, len(text))] if whole[i] else spans(starts[i].values.to_numpy(), length) if starts[i].is_valid else []
                edges = [0, *(x for span in found for x in span), len(text)]
                removed.append([{"start": a, "end": b} for a, b in found])
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield {
                "doc_id": batch.column(0).slice(part.first, part.size),
                "n_bytes": pa.array(np.diff(part.offsets)),
                "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary()),
            }

    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    return map_batches(joined.select("doc_id", "text", "whole", "starts"), schema, make)


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans that removing repeated 400-byte passages takes from each document, with a digest of the rest."""
    cleaned = without_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
