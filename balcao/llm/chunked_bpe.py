"""BPE encoding and decoding that reuses work on text shared across documents.

A rolling hash cuts texts at places that depend on the bytes around them alone,
so copies fall into the same chunks wherever they stand. Each distinct chunk is
encoded once while it is remembered. A cut can fall inside a word; the word
that spans it is put together again and re-encoded, until it ends at a blank on
both sides, where the tokenizer starts afresh and the result agrees with an
encoding of the whole text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from balcao.llm.text import Slice, between, ragged, slices

#: A cut follows wherever the hash of the last WINDOW bytes has these bits clear.
CUT_BITS = np.uint64((1 << 9) - 1)
WINDOW = 16
#: Words and chunks remembered by a worker; older ones are encoded again.
MOST_WORDS = 400_000
MOST_CHUNKS = 10_000


class Memory:
    """A dictionary of bounded size that forgets what was not asked for lately."""

    def __init__(self, most: int):
        self.most, self.new, self.old = most, {}, {}

    def missing(self, keys: set) -> set:
        """Those of the keys that are not remembered; the others count as asked for."""
        keys = keys.difference(self.new)
        known = [k for k in keys if k in self.old]
        self.new.update((k, self.old[k]) for k in known)
        return keys.difference(known)

    def __contains__(self, key) -> bool:
        return not self.missing({key})

    def __setitem__(self, key, value) -> None:
        self.new[key] = value

    def trim(self) -> None:
        if len(self.new) > self.most // 2:
            self.new, self.old = {}, self.new


class ChunkCoder:
    """Encodes texts with a tokenizer that drops white space between words.

    Remembered ids are kept as the bytes of 32-bit integers, which take a
    fraction of the room of lists or of text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        one, two, both = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("ab", "cd", "ab cd"))
        if one + two != both:
            raise ValueError("the tokenizer does not start afresh after white space")
        self.words, self.chunks = Memory(MOST_WORDS), Memory(MOST_CHUNKS)

    @cached_property
    def decimals(self) -> pa.Array:
        """Each id in decimal, with a blank behind it."""
        return pa.array([f"{i} " for i in range(len(self.tokens))], pa.large_string())

    @cached_property
    def tokens(self) -> pa.Array:
        """The token of each id, with a blank behind it."""
        most = max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        return pa.array([f"{self.tokenizer.id_to_token(i) or ''} " for i in range(most + 1)], pa.large_string())

    def _learn(self, words: set[bytes]) -> None:
        """Encode the words that are not remembered, all in one call but each on its own."""
        new = list(self.words.missing(words))
        code = self.tokenizer.encode([w.decode() for w in new], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(code.ids, dtype=np.int32)
        lengths = np.bincount(np.array(code.word_ids, dtype=np.int64), minlength=len(new))
        ends, raw, start = np.cumsum(lengths * ids.itemsize).tolist(), ids.tobytes(), 0
        for word, end in zip(new, ends, strict=True):
            self.words[word] = raw[start:end]
            start = end

    def encode(self, part: Slice) -> Iterator[np.ndarray]:
        """Token ids of each text of a slice."""
        texts = [cut_chunks(part, i) for i in range(part.size)]
        inner = {c: _inner_words(c) for c in set().union(*texts)}
        spanning = [_spanning_words([inner[c] for c in chunks], chunks) for chunks in texts]
        new = self.chunks.missing(set(inner))
        self._learn(set().union(*(inner[c][1] for c in new), *spanning))
        word_ids, chunk_ids = self.words.new, self.chunks.new
        for chunk in new:
            self.chunks[chunk] = b"".join(map(word_ids.__getitem__, inner[chunk][1]))
        for chunks, words in zip(texts, spanning, strict=True):
            codes = [word_ids[words[0]]]
            for chunk, word in zip(chunks, words[1:], strict=True):
                codes += (chunk_ids[chunk], word_ids[word])
            yield np.frombuffer(b"".join(codes), dtype=np.int32)
        self.words.trim()
        self.chunks.trim()


_BLANKS = b" \t\n\r\x0b\x0c"


def _inner_words(chunk: bytes) -> tuple[bytes, list[bytes], bytes]:
    """What stands before the first blank, the whole words, and what stands after the last blank."""
    words = chunk.split()
    if not words:
        return b"", [], b""
    head = b"" if chunk[0] in _BLANKS else words.pop(0)
    if len(head) == len(chunk):
        return head, [], b""
    tail = b"" if chunk[-1] in _BLANKS or not words else words.pop()
    return head, words, tail


def _spanning_words(parts: list[tuple[bytes, list[bytes], bytes]], chunks: list[bytes]) -> list[bytes]:
    """The words at the cuts, put together: one before each chunk's whole words, and the last."""
    out, open_word = [], b""
    for (head, _, tail), chunk in zip(parts, chunks, strict=True):
        if len(head) == len(chunk):  # no blank: the word goes on
            open_word += head
            out.append(b"")
        else:
            out.append(open_word + head)
            open_word = tail
    return [*out, open_word]


def cut_chunks(part: Slice, i: int) -> list[bytes]:
    """Chunks of text i; a cut never splits a character."""
    if not hasattr(part, "cuts"):
        data = part.data
        prefix = part.prefix_hash()
        ends = np.arange(WINDOW, len(data))
        ends = ends[(data[WINDOW:] & 0xC0) != 0x80] if len(data) > WINDOW else ends[:0]
        part.cuts = ends[(between(prefix, ends - WINDOW, ends) & CUT_BITS) == 0]
        part.raw = data.tobytes()
    a, b = part.offsets[i], part.offsets[i + 1]
    lo, hi = np.searchsorted(part.cuts, [a + WINDOW, b])
    edges = [a, *part.cuts[lo:hi], b]
    return [part.raw[x:y] for x, y in zip(edges[:-1], edges[1:], strict=True)]


def _coded(docs: DataFrame, path: str, schema: str, columns) -> DataFrame:
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark has a worker for each core; threads of the tokenizer's own would only add work.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers live on after a task, so what a coder remembers must go with its task.
        coder = ChunkCoder(definition.value)
        for batch in batches:
            for part in slices(batch.column(1)):
                ids = batch.column(0).slice(part.first, part.size)
                yield pa.RecordBatch.from_pydict({"doc_id": ids} | columns(coder, list(coder.encode(part))))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every whole text: doc_id, n_tokens and ids.

    `path` names a tokenizer file that the driver can read. The ids are those
    of the tokenizer for the whole text, without special tokens added. Null and
    empty texts have none.
    """

    def columns(_, ids):
        lengths = np.array([len(i) for i in ids], dtype=np.int64)
        return {"n_tokens": pa.array(lengths), "ids": ragged(np.concatenate(ids), lengths)}

    return _coded(docs, path, "doc_id bigint, n_tokens bigint, ids array<int>", columns)


def _joined_digests(names: pa.Array, ids: list[np.ndarray], lengths: np.ndarray) -> list[str]:
    """SHA-256 of the names of each text's ids, joined by blanks; every name ends with one."""
    joined = names.take(pa.array(np.concatenate(ids)))
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64) if len(joined) else np.zeros(1, np.int64)
    data = memoryview(joined.buffers()[2] or b"")
    edges = offsets[np.concatenate(([0], np.cumsum(lengths)))].tolist()
    return [hashlib.sha256(data[a : max(a, b - 1)]).hexdigest() for a, b in zip(edges[:-1], edges[1:], strict=True)]


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Number of tokens of every whole text, with SHA-256 digests of its ids and of the decoded text."""

    def columns(coder, ids):
        lengths = np.array([len(i) for i in ids], dtype=np.int64)
        if coder.tokenizer.decoder is None:  # tokens are joined by blanks, as ids are
            decoded = _joined_digests(coder.tokens, ids, lengths)
        else:
            texts = coder.tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)
            decoded = [hashlib.sha256(t.encode()).hexdigest() for t in texts]
        return {
            "n_tokens": pa.array(lengths),
            "ids_sha256": _joined_digests(coder.decimals, ids, lengths),
            "decoded_sha256": decoded,
        }

    return _coded(docs, path, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", columns)


def word_tokenizer() -> str:
    """The word-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    return encoding_digests(spark.read.parquet(f"{folder}/documents.parquet"), word_tokenizer())
