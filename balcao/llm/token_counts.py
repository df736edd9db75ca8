"""Token counts that follow edits of a text without encoding it anew.

Each document keeps its text in short leaves that begin at places where the
tokenizer always starts a new word. Two segment trees hold the characters and
the tokens below each node. An edit finds its leaves by the character tree,
and only those leaves are encoded again, with the next ones as long as the
edit has made the place between them unsafe.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balcao.llm.text import map_batches, slices

#: How the tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a leaf ends at the next safe place.
LEAF_CHARS = 512

#: A blank between two other characters always begins a new piece.
_SAFE = re.compile(r"(?<=\S) (?=\S)")


class CountedText:
    """A text whose token count is kept up to date."""

    def __init__(self, text: str, encoding: tiktoken.Encoding):
        self.encoding, self.encoded = encoding, 0
        edges = [0]
        while safe := _SAFE.search(text, edges[-1] + LEAF_CHARS):
            edges.append(safe.start())
        self.leaves = [text[a:b] for a, b in zip(edges, [*edges[1:], len(text)], strict=True)]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, leaf in enumerate(self.leaves, self.width):
            self.chars[i], self.tokens[i] = len(leaf), self._count(leaf)
        for i in range(self.width - 1, 0, -1):
            for tree in (self.chars, self.tokens):
                tree[i] = tree[2 * i] + tree[2 * i + 1]

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return len(self.encoding.encode_ordinary(text))

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        i = leaf + self.width
        chars, tokens = len(text) - self.chars[i], tokens - self.tokens[i]
        self.leaves[leaf] = text
        while i:
            self.chars[i] += chars
            self.tokens[i] += tokens
            i //= 2

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character `at`, and the place in it; the last filled leaf for the text's end."""
        at_end = at >= self.chars[1]
        at = min(at, self.chars[1]) - at_end
        i = 1
        while i < self.width:
            i *= 2
            if at >= self.chars[i] and self.chars[i + 1]:
                at -= self.chars[i]
                i += 1
        return i - self.width, max(0, at + at_end)

    def _next(self, leaf: int) -> int | None:
        """The next leaf with text."""
        i = leaf + self.width
        while i > 1:
            if i % 2 == 0 and self.chars[i + 1]:
                i += 1
                while i < self.width:
                    i = 2 * i if self.chars[2 * i] else 2 * i + 1
                return i - self.width
            i //= 2
        return None

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace `removed` characters from place `at` by `inserted`; places beyond the end count as the end."""
        at = max(0, min(at, self.chars[1]))
        removed = max(0, min(removed, self.chars[1] - at))
        leaf, inside = self._find(at)
        if inside == 0 and leaf:  # the edit may change how the leaf before it ends
            before = self._find(at - 1)[0] if at else leaf
            leaf, inside = before, len(self.leaves[before]) if before != leaf else inside
        text, following = self.leaves[leaf], self._next(leaf)
        while following is not None and len(text) < inside + removed:
            text += self.leaves[following]
            self._set(following, "", 0)
            following = self._next(leaf)
        text = text[:inside] + inserted + text[inside + removed :]
        while following is not None and not (text and not text[-1].isspace() and _SAFE.match(text[-1] + self.leaves[following][:2], 1)):
            text += self.leaves[following]
            self._set(following, "", 0)
            following = self._next(leaf)
        self._set(leaf, text, self._count(text))

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, kept by each worker."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def count_after_edits(docs: DataFrame, path: str) -> DataFrame:
    """Tokens of every whole text before and after its edits.

    `docs` has doc_id, text and edits, an array of (at, removed, inserted) that
    apply one after another; `path` names a rank file that the driver can read.
    Returns doc_id, n_tokens_before, n_tokens, n_chars after the edits, and
    n_encoded, the characters encoded for the edits. A null text counts as
    empty; null edits, and nulls within an edit, change nothing.
    """
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def make(batch: pa.RecordBatch):
        coder = encoding(ranks.value)
        for part in slices(batch.column(1)):
            rows = []
            for text, edits in zip(part, batch.column(2).slice(part.first, part.size).to_pylist(), strict=True):
                counted = CountedText(text.tobytes().decode(), coder)
                before, built = counted.n_tokens, counted.encoded
                for edit in edits or []:
                    if edit:
                        counted.edit(edit["at"] or 0, edit["removed"] or 0, edit["inserted"] or "")
                rows.append((before, counted.n_tokens, counted.chars[1], counted.encoded - built))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            names = ("n_tokens_before", "n_tokens", "n_chars", "n_encoded")
            yield {"doc_id": batch.column(0).slice(part.first, part.size)} | {n: pa.array(c) for n, c in zip(names, columns, strict=True)}

    edits = F.col("edits").cast("array<struct<at:int,removed:int,inserted:string>>").alias("edits")
    schema = "doc_id bigint, n_tokens_before bigint, n_tokens bigint, n_chars bigint, n_encoded bigint"
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text", edits), schema, make)


def byte_tokenizer() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
