"""Mix the sources of a corpus to target weights.

The words of each source are laid end to end and packed into blocks of fixed
length. Each block that the mix takes picks its output shard at random, so the
number of blocks of each source in a shard is a multinomial draw. Slots of the
mix and blocks of the corpus meet by index: a pseudorandom permutation per
source and pass says which block a slot takes. All of it is column arithmetic,
joins and aggregates, and the same input always gives the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balcao.plans.workspace import new_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Documents of a source are laid out in this many independent stretches.
STRETCHES = 4096
#: Slots listed at once for one source, and runs of slots in a task.
SLOT_RUN, TASK_RUNS = 4096, 8


@dataclass(frozen=True)
class Mix:
    """How much of each source the mix takes, and how it is dealt out.

    Sources, ordered by name with null last, take the `weights` in turn. They
    share `total` times the words of the corpus, none more than `most` times its
    own. `block` is the length of a block in words, `shard` that of an output
    shard in blocks.
    """

    weights: tuple[int, ...] = (5, 2, 1)
    total: float = 1.5
    most: int = 2
    block: int = 2048
    shard: int = 4096


def word_count(text: str) -> Column:
    """Words between blanks and line ends; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")).cast("long")


def permuted(index: Column, size: Column, key: Column, rounds: int = 24) -> Column:
    """Where a pseudorandom permutation of 0 to size - 1 sends `index`.

    Each round pairs every index with another one and swaps the pair or not by
    a hash of both, so every round is a permutation whatever the size.
    """

    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), size) - x, size)
        swapped = F.xxhash64(turn, key, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1
        return F.when(swapped, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap)


def source_targets(sized: DataFrame, mix: Mix) -> DataFrame:
    """One row per source: its number by name, its size in words and its target.

    A source whose share would exceed its cap gets the cap, and the excess goes
    to the others by weight. That is one level of words per unit of weight for all
    of them: of the levels left when the sources with the lowest caps are served
    first, the highest. Only these rows, one for each source, are ever sorted as a whole.
    """
    by_name = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", by_name)
    weight = F.get(F.array(*(F.lit(float(w)) for w in mix.weights)), F.col("source_no") % len(mix.weights))
    cap = (mix.most * F.col("source_size")).cast("double")
    sources = sources.select("*", weight.alias("weight"), cap.alias("cap"))
    everything = Window.partitionBy()
    lowest = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    served = F.sum("cap").over(lowest) - F.col("cap")
    left = F.sum("weight").over(everything) - F.sum("weight").over(lowest) + F.col("weight")
    wanted = mix.total * F.sum("source_size").over(everything)
    sources = sources.withColumn("level", (wanted - served) / left)
    target = F.least(F.col("cap"), F.max("level").over(everything) * F.col("weight"))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def _laid_out(sized: DataFrame) -> DataFrame:
    """Each document's first place among the words of its source.

    Documents are ordered within stretches and the stretches within the source,
    so no sort ever holds a whole source.
    """
    cells = sized.filter("size > 0").withColumn("stretch", F.pmod(F.xxhash64("doc_id"), F.lit(STRETCHES)))
    within = Window.partitionBy("source_no", "stretch").orderBy("doc_id", "size", "row")
    before = Window.partitionBy("source_no").orderBy("stretch")
    starts = cells.groupBy("source_no", "stretch").agg(F.sum("size").alias("words"))
    starts = starts.select("source_no", "stretch", (F.sum("words").over(before) - F.col("words")).alias("from"))
    placed = cells.withColumn("place", F.sum("size").over(within) - F.col("size"))
    return placed.join(starts, ["source_no", "stretch"]).withColumn("start", F.col("from") + F.col("place"))


def _pieces(placed: DataFrame, block: int) -> DataFrame:
    """The part of each block that each document fills."""
    start, end = F.col("start"), F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(start / block), F.floor((end - 1) / block))
    at = F.col("block") * block
    return placed.select("row", "doc_id", "source_no", "start", "size", F.explode(blocks).alias("block")).select(
        "row",
        "doc_id",
        "source_no",
        "block",
        F.greatest(start - at, F.lit(0)).alias("from"),
        F.least(end - at, F.lit(block)).alias("to"),
        F.greatest(at - start, F.lit(0)).alias("first_word"),
    )


def _slots(sources: DataFrame, mix: Mix) -> DataFrame:
    """Every slot of the mix, with the block it takes and how many of its words.

    A source is taken in passes over all its blocks, each in an order of its own.
    Its last, shorter block comes first in each pass, so that the words taken add
    up to the target exactly.
    """
    size, taken = F.col("source_size"), F.round("target").cast("long")
    full, tail = F.floor(size / mix.block), size % mix.block
    words = F.least(size, taken - F.col("pass") * size)
    per_pass = sources.filter("source_size > 0").select(
        "source_no", "source_size", "target", F.explode(F.sequence(F.lit(0), F.lit(mix.most - 1))).alias("pass")
    ).select("source_no", "pass", full.alias("full"), tail.alias("tail"), words.alias("words")).filter("words > 0")
    last = F.ceil(F.greatest(F.col("words") - F.col("tail"), F.lit(0)) / mix.block)
    runs = per_pass.select("*", last.alias("last")).select("*", F.explode(F.sequence(F.lit(0), F.col("last"), F.lit(SLOT_RUN))).alias("run"))
    # A run is one short row that becomes many, so the tasks are counted by slots, not by the size of their input.
    blocks = (sources.agg(F.sum("target")).first()[0] or 0) / mix.block
    runs = runs.repartition(ceil(blocks / (SLOT_RUN * TASK_RUNS)) + 1, "source_no", "pass", "run")
    slots = runs.select("*", F.explode(F.sequence("run", F.least("last", F.col("run") + SLOT_RUN - 1))).alias("slot"))
    key = F.xxhash64("source_no", "pass")
    of_full = permuted(F.col("slot") - 1, F.greatest("full", F.lit(1)), key)
    rest = F.col("words") - F.col("tail") - (F.col("slot") - 1) * mix.block
    limit = F.when(F.col("slot") == 0, F.least("tail", "words")).otherwise(F.least(F.lit(mix.block), rest))
    return slots.select(
        "source_no",
        F.when(F.col("slot") == 0, F.col("full")).otherwise(of_full).alias("block"),
        limit.cast("long").alias("limit"),
        F.pmod(F.xxhash64(F.lit("shard"), "source_no", "pass", "slot"), F.lit(ceil(blocks / mix.shard) or 1)).alias("shard"),
        F.xxhash64(F.lit("place"), "source_no", "pass", "slot").alias("place"),
    ).filter("limit > 0")


class SourceMix:
    """The mix of a table of documents (doc_id, text, source).

    Word counts are written once to the shared checkpoint folder. A null text
    has no words. Rows that share an id are documents of their own; other
    columns are not used.
    """

    def __init__(self, docs: DataFrame, mix: Mix = Mix()):
        spark = docs.sparkSession
        folder = new_folder(spark, "document-sizes")
        row = F.monotonically_increasing_id().alias("row")
        docs.select(row, "doc_id", "source", word_count("text").alias("size")).write.parquet(folder)
        sized = spark.read.parquet(folder)
        targets = new_folder(spark, "source-targets")
        source_targets(sized, mix).write.parquet(targets)
        self.mix, self.sources = mix, spark.read.parquet(targets)
        same = sized["source"].eqNullSafe(self.sources["source"])
        self.documents = sized.join(self.sources, same).drop(self.sources["source"])

    def spans(self) -> DataFrame:
        """What the mix is made of: runs of words of documents.

        Returns shard, place (the order of blocks in a shard), source_no, block,
        row, doc_id, first_word (from 0) and words.
        """
        pieces = _pieces(_laid_out(self.documents), self.mix.block)
        words = F.least("to", "limit") - F.col("from")
        joined = _slots(self.sources, self.mix).join(pieces, ["source_no", "block"])
        return joined.select(
            "shard", "place", "source_no", "block", "row", "doc_id", "first_word", words.alias("words")
        ).filter("words > 0")

    def taken(self) -> DataFrame:
        """Each document with its size, that of its source, the source's target and the words taken."""
        counts = self.spans().groupBy("row").agg(F.sum("words").alias("taken"))
        return self.documents.join(counts, "row", "left").select(
            "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
        )


def document_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    return SourceMix(spark.read.parquet(f"{folder}/documents.parquet")).taken()
