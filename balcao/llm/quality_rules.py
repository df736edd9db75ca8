"""Quality rules: decision lists learned from labelled text statistics.

Sequential covering grows one threshold conjunction after another on part of
the labelled rows, prunes each on the rest, and stops when a rule no longer
pays. The list becomes one ordered Spark conditional expression, so that the
verdict is plain column arithmetic over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from balcao.llm.text import SLICE_BYTES, SPACE, between, free_name, slices, window_hashes
from balcao.plans.workspace import new_folder

#: Most labelled rows used for learning.
MAX_LABELLED = 20_000
REPEAT_WINDOW = 8

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper",
    "n_marks",
    "n_digits",
    "n_lines",
    "n_distinct_words",
)

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?"))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_DIGITS = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))

#: What the rules may test: a count over a count.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _distinct(owner: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of each text."""
    order = np.lexsort((hashes, owner))
    o, h = owner[order], hashes[order]
    new = np.ones(len(o), dtype=bool)
    new[1:] = (o[1:] != o[:-1]) | (h[1:] != h[:-1])
    return np.bincount(o[new], minlength=size)


def slice_statistics(part) -> dict[str, np.ndarray]:
    """The counts of each text of a slice."""
    data, size = part.data, part.size
    prefix = part.prefix_hash()
    inside = ~SPACE[data]
    starts, ends = part.runs(inside)
    owner = part.owner(starts)
    words = between(prefix, starts, ends)

    line_starts, line_ends = part.runs(data != 0x0A)
    filled = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(inside, out=filled[1:])
    has_word = filled[line_ends] > filled[line_starts]
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owner = part.owner(line_starts)
    n_lines = np.bincount(line_owner, minlength=size)

    windows, first = window_hashes(words, owner, REPEAT_WINDOW)
    order = np.lexsort((windows, owner[first]))
    w, o = windows[order], owner[first][order]
    same = (w[1:] == w[:-1]) & (o[1:] == o[:-1])
    twice = first[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(w) else first
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + REPEAT_WINDOW, -1)
    repeated = np.cumsum(cover[:-1]) > 0

    return {
        "n_words": np.bincount(owner, minlength=size),
        "word_chars": part.count(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": part.count(_SYMBOLS[data]),
        "n_dup_lines": n_lines - _distinct(line_owner, between(prefix, line_starts, line_ends), size),
        "n_repeat_words": np.bincount(owner[repeated], minlength=size),
        "n_upper": part.count(_UPPER[data]),
        "n_marks": part.count(_MARKS[data]),
        "n_digits": part.count(_DIGITS[data]),
        "n_lines": n_lines,
        "n_distinct_words": _distinct(owner, words, size),
    }


def _statistics(texts: pa.Array) -> pa.Array:
    parts = [slice_statistics(p) for p in slices(texts, SLICE_BYTES // 4)]
    columns = [pa.array(np.concatenate([p[c] for p in parts] or [[]]).astype(np.int64)) for c in COUNTS]
    return pa.StructArray.from_arrays(columns, names=list(COUNTS))


def with_statistics(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """Add a struct column `name` with the counts of every whole text.

    A null text counts as an empty one. Only the text is sent to Python, and only
    the counts come back. They are computed once, whatever is filtered by them:
    Spark would compute a deterministic function anew for each filter.
    """
    counted = F.arrow_udf(_statistics, StructType([StructField(c, LongType()) for c in COUNTS])).asNondeterministic()
    return docs.select("*", counted(docs[f"`{text}`"]).alias(name))


@dataclass(frozen=True)
class Condition:
    """`ratio` at least (`above`) or at most the threshold."""

    ratio: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.ratio] >= self.threshold if self.above else table[self.ratio] <= self.threshold

    def column(self, stats: str) -> Column:
        value = _ratio(stats, self.ratio)
        return value >= F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)


def _ratio(stats: str, name: str) -> Column:
    over, under = (F.col(f"`{stats}`.{c}") for c in RATIOS[name])
    return over.cast("double") / F.greatest(under, F.lit(1)).cast("double")


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int) -> list[Condition]:
    """Add the condition with the largest information gain until only bad rows remain."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < most and (~bad[inside]).any():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best, found = 1e-9, None
        for ratio, values in table.items():
            v, b = values[inside], bad[inside]
            order = np.argsort(v, kind="stable")
            v, b = v[order], b[order]
            cut = np.flatnonzero(v[1:] > v[:-1]) + 1
            below = np.concatenate(([0], np.cumsum(b)))[cut]
            for above in (False, True):
                good = p - below if above else below
                rows = len(v) - cut if above else cut
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(good > 0, good * (np.log2(good / rows) - np.log2(p / (p + n))), 0)
                if len(gain) and gain.max() > best:
                    k = int(gain.argmax())
                    best, found = gain[k], Condition(ratio, above, float((v[cut[k]] + v[cut[k] - 1]) / 2))
        if found is None:
            break
        rule.append(found)
        inside &= found.holds(table)
    return rule


def _covered(rule: list[Condition], table: dict[str, np.ndarray], size: int) -> np.ndarray:
    out = np.ones(size, dtype=bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 16, most_conditions: int = 4, precision: float = 0.9
) -> list[list[Condition]]:
    """An ordered list of rules that reject bad rows.

    Every third row is held back for pruning; a rule is kept while at least
    `precision` of what it rejects there, and in all, is bad. Without a bad or
    a good row there are no rules.
    """
    rules: list[list[Condition]] = []
    left = np.ones(len(bad), dtype=bool)
    held = np.arange(len(bad)) % 3 == 2
    while len(rules) < most_rules and bad[left & ~held].any() and (~bad).any():
        grow, prune = left & ~held, left & held
        rule = _grow({k: v[grow] for k, v in table.items()}, bad[grow], most_conditions)

        def worth(k: int, rule=rule, prune=prune) -> float:
            hit = _covered(rule[:k], table, len(bad)) & prune
            return (bad[hit].sum() - (~bad[hit]).sum()) / max(1, hit.sum())

        rule = rule[: max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))] if rule else rule
        hit = _covered(rule, table, len(bad)) & left
        if not rule or not hit.any() or bad[hit].mean() < precision or worth(len(rule)) < 2 * precision - 1:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def kept_by(rules: list[list[Condition]], stats: str) -> Column:
    """The decision list as one conditional expression: false for the first rule that fits, else true."""
    verdict = None
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column(stats)
        verdict = F.when(test, F.lit(False)) if verdict is None else verdict.when(test, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def base_failed(stats: str) -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated passages."""
    words, repeated = F.col(f"`{stats}`.n_words"), F.col(f"`{stats}`.n_repeat_words")
    return (words < 20) | (100 * repeated > 30 * words)


def _labelled(labels: DataFrame, most_rows: int) -> DataFrame:
    """About twice `most_rows` of the labelled ids, or all, chosen by a hash of the id."""
    marked = labels.select(F.col("doc_id").alias("id"), "quality", F.xxhash64("doc_id").alias("order")).dropna()
    share = min(1.0, 2 * most_rows / max(1, marked.count()))
    return marked.filter(F.pmod("order", F.lit(1_000_000)) < int(1_000_000 * share))


def fit_rules(measured: DataFrame, stats: str, labelled: DataFrame, most_rows: int = MAX_LABELLED) -> list[list[Condition]]:
    """Learn from the labelled rows among `measured` that pass the fixed rules.

    At most `most_rows` of them, the first by a hash of the id, reach the driver.
    """
    rows = (
        measured.select("doc_id", stats)
        .filter(~base_failed(stats))
        .join(labelled, F.col("doc_id") == F.col("id"))
        .select("quality", *(_ratio(stats, r).alias(r) for r in RATIOS), "order", "id")
        .orderBy("order", "id")
        .limit(most_rows)
        .toPandas()
    )
    return learn_rules({r: rows[r].to_numpy(float) for r in RATIOS}, rows["quality"].to_numpy() == 0)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    Returns doc_id, the counts, base_failed and kept, one row per input row.
    Empty and null texts have no words and fail the fixed rules; without
    usable labels the fixed rules decide alone.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "text-statistics")
    with_statistics(docs, "stats").select("doc_id", "stats").write.parquet(folder)
    measured = spark.read.parquet(folder)
    rules = fit_rules(measured, "stats", _labelled(labels, MAX_LABELLED))
    return measured.select(
        "doc_id",
        "stats.*",
        base_failed("stats").alias("base_failed"),
        (~base_failed("stats") & kept_by(rules, "stats")).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the fixed and the learned rules, all columns unchanged.

    The rules are learned from the labelled documents alone. Their ids are few, by
    `MAX_LABELLED`, so they go to every task and no text is shuffled to find them.
    """
    stats = free_name(docs, "stats")
    labelled = _labelled(labels, MAX_LABELLED)
    ids = F.broadcast(labelled.select("id").distinct())
    examples = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("id"), "left_semi")
    rules = fit_rules(with_statistics(examples, "stats"), "stats", labelled)
    judged = with_statistics(docs, stats)
    return judged.filter(~base_failed(stats) & kept_by(rules, stats)).select(*(f"`{c}`" for c in docs.columns))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document by fixed rules and a learned decision list."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
