"""Benchmark passages in documents, found in spite of small edits.

Each benchmark item is cut into one piece more than the edits allowed, so at
least one piece survives unchanged in any copy. One automaton finds the pieces
of many items in a single pass over a text, and Myers' bit-parallel edit
distance checks the surroundings of each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.llm.text import map_batches

#: Edits allowed for each character of an item.
EDIT_SHARE = 0.08
#: Items with fewer characters resemble other text by chance and count only as exact whole words.
LEAST_CHARS = 24
#: Characters of items that one automaton holds.
BLOCK_CHARS = 4_000_000

_BETWEEN_WORDS = re.compile(r"[\W_]+")


def normalise(text: str | None) -> str:
    """Lower-case words with single spaces; punctuation and layout do not count."""
    return _BETWEEN_WORDS.sub(" ", (text or "").lower()).strip()


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits between `pattern` and any part of `text`, and the end of the first such part."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | (1 << i)
    m = len(pattern)
    full, last = (1 << m) - 1, 1 << (m - 1)
    up, down, score = full, 0, m
    best, end = m, 0
    for j, c in enumerate(text, 1):
        eq = masks.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        more, less = down | (full & ~(diagonal | up)), up & diagonal
        if more & last:
            score += 1
        elif less & last:
            score -= 1
        more, less = (more << 1) & full, (less << 1) & full
        up, down = less | (full & ~((eq | down) | more)), more & (eq | down)
        if score < best:
            best, end = score, j
    return best, end


class Searcher:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(i, t, int(edit_share * len(t)) if len(t) >= LEAST_CHARS else 0) for i, t in items]
        self.automaton = None

    def _build(self) -> None:
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * p // (edits + 1) for p in range(edits + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                places.setdefault(text[a:b], []).append((k, b - 1))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, where)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """Item id, edits and end (in the normalised text) of the best match of each item in the text."""
        if self.automaton is None:
            self._build()
        text = normalise(text)
        padded = f" {text} "
        spots: dict[int, set[int]] = {}
        for end, where in self.automaton.iter(text):
            for k, offset in where:
                spots.setdefault(k, set()).add(end - offset)
        found = []
        for k, starts in spots.items():
            item, pattern, edits = self.items[k]
            if len(pattern) < LEAST_CHARS:
                whole = [a for a in starts if padded[a : a + len(pattern) + 2] == f" {pattern} "]
                if whole:
                    found.append((item, 0, min(whole) + len(pattern)))
                continue
            best = None
            for a, b in _merged(sorted(starts), edits, len(pattern)):
                distance, end = best_match(pattern, text[max(0, a) : b])
                if distance <= edits and (best is None or distance < best[0]):
                    best = distance, max(0, a) + end
            if best:
                found.append((item, *best))
        return found


def _merged(starts: list[int], edits: int, length: int) -> Iterator[tuple[int, int]]:
    """Windows around the supposed starts of a match, joined where they overlap."""
    a = b = None
    for start in starts:
        if b is not None and start - edits <= b:
            b = start + length + edits
            continue
        if b is not None:
            yield a, b
        a, b = start - edits, start + length + edits
    if b is not None:
        yield a, b


def _blocks(items: DataFrame, edit_share: float) -> Iterator[Searcher]:
    """Items in blocks of bounded size, streamed from the table."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").dropna().distinct()
    for item, text in rows.toLocalIterator():
        text = normalise(text)
        if not text:
            continue
        block.append((item, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield Searcher(block, edit_share)
            block, size = [], 0
    if block:
        yield Searcher(block, edit_share)


def find_passages(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Documents that contain a benchmark item, with up to `edit_share` edits per character.

    Returns doc_id, item_id, edits, and match_end, the end of the match in the
    normalised text; one row for each document row and item found. Null and
    empty texts contain nothing, and items without id or text are not looked
    for. Items shorter than `LEAST_CHARS` must occur exactly, as whole words.
    """
    spark = docs.sparkSession
    schema = "doc_id bigint, item_id bigint, edits int, match_end bigint"
    found = spark.createDataFrame([], schema)
    for searcher in _blocks(items, edit_share):
        held = spark.sparkContext.broadcast(searcher)

        def make(batch: pa.RecordBatch, held=held):
            rows = [(i, *hit) for i, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True) for hit in held.value.find(text.as_py())]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield {n: pa.array(c, t) for n, c, t in zip(("doc_id", "item_id", "edits", "match_end"), columns, types, strict=True)}

        found = found.union(map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), schema, make))
    return found


def without_passages(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents that contain no benchmark item, with or without an id; all columns unchanged."""
    items = items.select(F.lit(0).alias("item_id"), "text")
    place = docs.columns.index("text")
    for searcher in _blocks(items, edit_share):
        held = docs.sparkSession.sparkContext.broadcast(searcher)

        def make(batch: pa.RecordBatch, held=held):
            clean = batch.filter(pa.array([not held.value.find(text.as_py()) for text in batch.column(place)], pa.bool_()))
            yield dict(zip(clean.schema.names, clean.columns, strict=True))

        docs = map_batches(docs, docs.schema, make)
    return docs


def benchmark_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a passage of the benchmark table."""
    return find_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
