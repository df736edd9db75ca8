"""Fill-in-the-middle samples: documents cut in three and put in another order.

A document is a run of units: words of ASCII letters and single other characters.
To find where any unit ends without keeping an offset for each, a learned index
fits straight lines from unit number to character offset. No line is off by
more than a byte can hold, so one byte per unit corrects the prediction exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.functions import once
from balcao.llm.text import Slice, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Largest distance of a boundary from its line; it must fit a signed byte.
MAX_ERROR = 127

_LETTERS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


def unit_boundaries(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Character offsets of all unit boundaries of a slice of texts.

    Those of text i are ``bounds[firsts[i]:firsts[i + 1]]``: 0, then the end of
    each unit, so a text of n units has n + 1.
    """
    data, size = part.data, part.size
    character = (data & 0xC0) != 0x80
    chars = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(character, out=chars[1:])
    letter = _LETTERS[data]
    inside = np.zeros(len(data), dtype=bool)
    inside[1:] = letter[1:] & letter[:-1]
    inside[part.offsets[:-1][np.diff(part.offsets) > 0]] = False
    starts = np.flatnonzero(character & ~inside)
    counts = np.bincount(part.owner(starts), minlength=size) + 1
    firsts = np.zeros(size + 1, dtype=np.int64)
    np.cumsum(counts, out=firsts[1:])
    bounds = np.empty(firsts[-1], dtype=np.int64)
    closing = np.zeros(len(bounds), dtype=bool)
    closing[firsts[1:] - 1] = True
    bounds[~closing] = chars[starts]
    bounds[closing] = chars[part.offsets[1:]]
    return bounds - np.repeat(chars[part.offsets[:-1]], counts), firsts


class RankIndex:
    """Piecewise-linear index from rank to offset over several rising sequences.

    A line joins the first and last offset of its segment. A segment with a larger
    error than allowed is halved, so lines get short only where offsets jump.
    """

    def __init__(self, bounds: np.ndarray, firsts: np.ndarray):
        self.firsts = firsts
        self.residuals = np.empty(len(bounds), dtype=np.int8)
        begin, end = firsts[:-1], firsts[1:]
        found = []
        while len(begin):
            length = end - begin
            base = bounds[begin]
            slope = (bounds[end - 1] - base) / np.maximum(length - 1, 1)
            heads = np.cumsum(length) - length
            rank = np.arange(length.sum()) - np.repeat(heads, length)
            at = rank + np.repeat(begin, length)
            error = bounds[at] - self._line(np.repeat(base, length), np.repeat(slope, length), rank)
            fits = np.maximum.reduceat(np.abs(error), heads) <= MAX_ERROR
            kept = np.repeat(fits, length)
            self.residuals[at[kept]] = error[kept]
            found.append((begin[fits], base[fits], slope[fits]))
            begin, end = begin[~fits], end[~fits]
            middle = (begin + end) // 2
            begin, end = np.concatenate((begin, middle)), np.concatenate((middle, end))
        begin, base, slope = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.argsort(begin)
        self.begin, self.base, self.slope = begin[order], base[order], slope[order]

    @staticmethod
    def _line(base: np.ndarray, slope: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return base + np.floor(slope * rank).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """For each sequence, the offset of the given rank in it."""
        at = self.firsts[:-1] + ranks
        segment = np.searchsorted(self.begin, at, side="right") - 1
        predicted = self._line(self.base[segment], self.slope[segment], at - self.begin[segment])
        return predicted + self.residuals[at]


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Number of units, and the characters before and between two cuts drawn from two numbers."""
    draws = np.stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)])
    columns = []
    for part in slices(texts):
        bounds, firsts = unit_boundaries(part)
        units = np.diff(firsts) - 1
        low, high = np.sort(draws[:, part.first : part.first + part.size] % (units + 1), axis=0)
        index = RankIndex(bounds, firsts)
        prefix = index.offsets(low)
        columns.append((units, prefix, index.offsets(high) - prefix))
    arrays = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*columns, strict=True)] or [pa.array([], pa.int64())] * 3
    return pa.StructArray.from_arrays(arrays, names=["units", "prefix_chars", "middle_chars"])


def _draw(digest: Column, number: int) -> Column:
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("bigint")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Every document as a sample for learning to fill in a gap.

    Two cuts at unit boundaries, drawn from a hash of `seed` and doc_id, make
    prefix, middle and suffix. The form `psm` puts the middle last, `spm` also the
    suffix first, and `plain` leaves the text as it is. Of the documents,
    100 - `plain_percent` in a hundred stay plain, and so do empty texts and those
    that contain a marker. `suffix_first_percent` is the share of `spm` among the others.

    Returns doc_id, units, form, prefix_chars and middle_chars (null if plain)
    and output, one row per input row. A null text counts as empty, a null id as
    empty text in the hash; rows that share an id get the same draws.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select("doc_id", text.alias("text"), once(*(_draw(digest, i).alias(f"h{i}") for i in range(1, 5))))
    cuts = F.arrow_udf(_cuts, "units bigint, prefix_chars bigint, middle_chars bigint")
    cut = drawn.select("*", cuts("text", "h1", "h2").alias("cut"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.col("h3") % 100 >= plain_percent)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    formed = cut.select("doc_id", "text", "cut.*", once(form.alias("form")))

    before, between = F.col("prefix_chars"), F.col("middle_chars")
    prefix = F.col("text").substr(F.lit(1), before.cast("int"))
    middle = F.col("text").substr((before + 1).cast("int"), between.cast("int"))
    suffix = F.col("text").substr((before + between + 1).cast("int"), F.length("text"))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    )
    cut_up = F.col("form") != "plain"
    return formed.select(
        "doc_id",
        "units",
        "form",
        F.when(cut_up, before).alias("prefix_chars"),
        F.when(cut_up, between).alias("middle_chars"),
        once(output.alias("output")),
    )


def restored(output: str = "output", form: str = "form") -> Column:
    """The document's text, put together again from a sample and its form."""

    def after(marker: str, stop: str | None) -> Column:
        head = F.substring_index(output, stop, 1) if stop else F.col(output)
        return F.substring_index(head, marker, -1)

    psm = F.concat(after(PREFIX, SUFFIX), after(MIDDLE, None), after(SUFFIX, MIDDLE))
    spm = F.concat(after(PREFIX, MIDDLE), after(MIDDLE, None), after(SUFFIX, PREFIX))
    return F.when(F.col(form) == "plain", F.col(output)).when(F.col(form) == "spm", spm).otherwise(psm)


def document_gap_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle sample and of the text restored from it."""
    samples = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return samples.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"),
    )
