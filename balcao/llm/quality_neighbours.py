"""Quality scores by vote of the most similar labelled documents.

Texts become vectors of hashed byte trigrams and word repetitions, weighted by
how telling each is, and are projected to the main directions of a labelled
sample (latent semantic analysis). Every document is compared with all vectors
of the sample, in blocks, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.llm.text import SPACE, Slice, between, map_batches, slices

#: Labelled documents in the model; bounds what is collected and broadcast.
MOST_LABELLED = 6_000
TERMS = 1024
DIRECTIONS = 48
NEIGHBOURS = 25
#: Votes count with similarity to this power.
SHARPNESS = 8
GOOD_SCORE = 0.3
#: Steps at which a share of repeated words counts as a further term, and that term's weight.
SHARES = np.array([0.05, 0.1, 0.2, 0.4, 0.6, 0.8])
SHARE_WEIGHT = 6
_BLOCK = 1024


def term_weights(part: Slice) -> np.ndarray:
    """Per text, the dampened rate of each term.

    The first terms say how large the shares of words are that repeat the word
    before, and that stand elsewhere in the text; the others are hashed trigrams
    of bytes.
    """
    data, size = part.data.astype(np.uint32), part.size
    counts = np.zeros(size * TERMS)
    if len(data) > 2:
        mixed = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
        owner = np.repeat(np.arange(size), np.diff(part.offsets))
        inside = owner[2:] == owner[:-2]
        terms = 2 * len(SHARES) + (mixed >> np.uint32(12)) % np.uint32(TERMS - 2 * len(SHARES))
        counts = np.bincount(owner[:-2][inside] * TERMS + terms[inside], minlength=size * TERMS).astype(float)
    counts = counts.reshape(size, TERMS)
    starts, ends = part.runs(~SPACE[part.data])
    words, holder = between(part.prefix_hash(), starts, ends), part.owner(starts)
    again = (words[1:] == words[:-1]) & (holder[1:] == holder[:-1])
    order = np.lexsort((words, holder))
    twice = (words[order][1:] == words[order][:-1]) & (holder[order][1:] == holder[order][:-1])
    weights = np.log1p(counts * (1000 / np.maximum(np.diff(part.offsets), 1))[:, None]).astype(np.float32)
    n_words = np.maximum(np.bincount(holder, minlength=size), 1)
    for k, repeats in enumerate((holder[1:][again], holder[order][1:][twice])):
        share = np.bincount(repeats, minlength=size) / n_words
        weights[:, k * len(SHARES) : (k + 1) * len(SHARES)] = SHARE_WEIGHT * (share[:, None] > SHARES)
    return weights


@dataclass(frozen=True)
class Neighbours:
    """Labelled vectors of length 1, their labels, and how to project a text to them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    usual: float

    def project(self, weights: np.ndarray) -> np.ndarray:
        vectors = weights @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Share of label 1 in the weighted vote; the sample's share where nothing is similar."""
        out = np.full(len(weights), self.usual)
        k = min(NEIGHBOURS, len(self.labels))
        if not k:
            return out
        for a in range(0, len(weights), _BLOCK):
            near = self.project(weights[a : a + _BLOCK]) @ self.vectors.T
            best = np.argpartition(near, len(self.labels) - k, axis=1)[:, -k:]
            votes = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(float) ** SHARPNESS
            total = votes.sum(axis=1)
            told = total > 1e-9
            out[a : a + _BLOCK][told] = (votes * self.labels[best]).sum(axis=1)[told] / total[told]
        return np.clip(out, 0, 1)


def fit(weights: np.ndarray, labels: np.ndarray) -> Neighbours:
    """Neighbour model of labelled rows; without any, every score is one half."""
    if not len(labels):
        return Neighbours(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels, 0.5)
    rare = np.log((1 + len(labels)) / (1 + (weights > 0).sum(axis=0))) + 0.1
    centred = (weights - weights.mean(axis=0)) * rare
    _, directions = np.linalg.eigh(centred.T @ centred)
    projection = (rare[:, None] * directions[:, ::-1][:, :DIRECTIONS]).astype(np.float32)
    model = Neighbours(projection, np.zeros((0, 1)), labels, float(labels.mean()))
    return Neighbours(projection, model.project(weights).astype(np.float32), labels, model.usual)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept apart for testing: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Neighbours:
    """Fit on at most `most` labelled documents that are not held out, chosen by a hash of the id."""
    marked = labels.filter(~held_out()).select(F.col("doc_id").alias("__id"), F.col("quality").alias("__quality")).dropna()
    marked = marked.orderBy(F.xxhash64("__id"), "__id").limit(most)
    chosen = docs.select("doc_id", "text").join(F.broadcast(marked), F.col("doc_id") == F.col("__id")).select("__quality", "text")

    def make(batch: pa.RecordBatch):
        for part in slices(batch.column(1)):
            rows = term_weights(part).astype(np.float16)
            yield {"quality": batch.column(0).slice(part.first, part.size), "weights": [r.tobytes() for r in rows]}

    kind = dict(labels.dtypes)["quality"]
    rows = map_batches(chosen, f"quality {kind}, weights binary", make).toPandas()
    weights = np.frombuffer(b"".join(rows["weights"]), np.float16).reshape(-1, TERMS).astype(np.float32)
    return fit(weights, rows["quality"].to_numpy(float))


def score(docs: DataFrame, model: Neighbours) -> DataFrame:
    """doc_id and score (0 to 1, higher for better) of every whole text.

    Only the text counts. Null and empty texts resemble nothing and get the
    share of good documents in the model.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def make(batch: pa.RecordBatch):
        for part in slices(batch.column(1)):
            scores = held.value.scores(term_weights(part))
            scores[np.diff(part.offsets) == 0] = held.value.usual
            yield {"doc_id": batch.column(0).slice(part.first, part.size), "score": pa.array(scores, pa.float64())}

    return map_batches(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), "doc_id bigint, score double", make)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )
