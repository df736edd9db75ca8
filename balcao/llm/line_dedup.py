"""Removal of lines that repeat across documents, exactly or with one word changed.

Lines are compared as word sequences. A line that equals an earlier one goes.
For lines with one word replaced, inserted or left out, each line emits the
variants with one word deleted as hashed keys; lines that meet under a key are
checked word by word, and the earliest stays. Only lines that share their first
or last words with another line emit variants: one changed word cannot touch
both ends of a line.

Everything runs on Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.functions import once
from balcao.llm.text import free_name
from balcao.plans.workspace import new_folder

#: Lines with one word changed are copies if they share so many words, or words
#: of so many characters: "Chapter one" and "Chapter two" are no evidence of copying.
SHARED_WORDS = 7
SHARED_CHARS = 12

_BLANK = " \t\x0b\f\r"


def _written(df: DataFrame, name: str) -> DataFrame:
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _words(line: str) -> Column:
    """Words of a line. Most lines have single spaces alone, which split without a regex."""
    text = F.col(line)
    uneven = text.startswith(" ") | text.endswith(" ") | text.contains("  ")
    for blank in _BLANK[1:]:
        uneven = uneven | text.contains(blank)
    return F.when(uneven, F.split(F.btrim(text, F.lit(_BLANK)), r"[ \t\x0B\f\r]+")).otherwise(F.split(text, " "))


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no (from 0) and words of each line that is not blank."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.select("doc_id", "line_no", once(_words("line").alias("words"))).filter(F.get("words", F.lit(0)) != "")


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of `wanted` (doc_id, line_no, line hash, ...) with the words of their lines.

    The wanted lines of a document meet its text in one row, so each text is shuffled once.
    """
    others = [c for c in wanted.columns if c != "doc_id"]
    by_document = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*others)).alias("wanted"))
    lines = F.split("text", "\n")
    found = docs.join(by_document, "doc_id").select("doc_id", "wanted", once(lines.alias("lines")))
    found = found.select(
        "doc_id",
        F.explode(F.transform("wanted", lambda w: F.struct(w.alias("row"), F.get("lines", w["line_no"]).alias("text")))).alias("found"),
    )
    found = found.select("doc_id", "found.row.*", F.col("found.text").alias("text"))
    words = found.select("doc_id", *others, once(_words("text").alias("words")))
    return words.filter(F.xxhash64("words") == F.col("line")).dropDuplicates(["doc_id", "line_no"])


def _classes(size: Column) -> Column:
    """Lengths m of the compared ends: the largest power of two up to half the line, at least 1.

    A line at the start of a size class also lists the m of the class below,
    as its counterpart may be one word shorter.
    """
    m = F.pow(2, F.floor(F.log2(F.greatest(size / 2, F.lit(1.0))))).cast("int")
    return F.when((size > 2) & (size.bitwiseAND(size - 1) == 0), F.array(m, (m / 2).cast("int"))).otherwise(F.array(m))


def _ends(size: Column) -> Column:
    """Hashes of the first m words (even places) and of the last m words (odd places)."""

    def hashes(place: int) -> list[Column]:
        m = F.get(_classes(size), F.lit(place))
        return [
            F.xxhash64(F.lit("first"), F.slice("words", F.lit(1), m)),
            F.xxhash64(F.lit("last"), F.slice("words", size - m + 1, m)),
        ]

    return F.when(F.size(_classes(size)) > 1, F.array(*hashes(0), *hashes(1))).otherwise(F.array(*hashes(0)))


def _letters() -> Column:
    """Characters of all words of a line."""
    return F.length(F.array_join("words", ""))


def _enough(words: Column, letters: Column) -> Column:
    """Whether two lines that share so much are copies."""
    return (words >= SHARED_WORDS) | (letters >= SHARED_CHARS)


def _pair(a: Column, b: Column) -> Column:
    # 40 bits each, so that the sum over a line of any length stays in range.
    return F.shiftrightunsigned(F.xxhash64(a, b), 24)


def _word(i: Column) -> Column:
    """Word at place i from 1, null beyond the ends."""
    return F.get("words", i - 1)


def _total(size: Column) -> Column:
    """Key of a word sequence: the sum over its neighbouring words."""
    return F.aggregate(F.sequence(F.lit(1), size + 1), F.lit(0).cast("bigint"), lambda s, i: s + _pair(_word(i - 1), _word(i)))


def _variants(size: Column) -> Column:
    """Keys of a line with one word left out, and of the line itself as one that lacks a word, for each place.

    Leaving out a word is a small correction to the line's `total`. Places
    within an end that the line shares need no variants, and variants with too
    little text to show a copy have no key.
    """
    end = F.element_at(_classes(size), -1)
    first = F.when(F.col("same_last"), F.lit(1)).otherwise(end + 1)
    last = size + 1 - F.when(F.col("same_first"), F.lit(0)).otherwise(end)

    def keys(i: Column) -> Column:
        shorter = F.col("total") - _pair(_word(i - 1), _word(i)) - _pair(_word(i), _word(i + 1)) + _pair(_word(i - 1), _word(i + 1))
        return F.array(
            F.struct(i.alias("place"), F.when(_enough(size, F.col("letters")), F.xxhash64(i, "total")).alias("key")),
            F.struct(i.alias("place"), F.when((i <= size) & _enough(size - 1, F.col("letters") - F.length(_word(i))), F.xxhash64(i, shorter)).alias("key")),
        )

    return F.flatten(F.transform(F.sequence(first, last), keys))


def _one_word_apart() -> Column:
    """Whether `words` and `kept_words` differ in the word at `place` alone."""
    a, b, i = F.col("words"), F.col("kept_words"), F.col("place")
    n, m = F.size(a), F.size(b)

    def rest(words: Column, size: Column, start: Column) -> Column:
        return F.slice(words, start, F.greatest(size - start + 1, F.lit(0)))

    return (F.slice(a, F.lit(1), i - 1) == F.slice(b, F.lit(1), i - 1)) & (
        F.when(n == m, rest(a, n, i + 1) == rest(b, m, i + 1))
        .when(n == m + 1, rest(a, n, i + 1) == rest(b, m, i))
        .when(n + 1 == m, rest(a, n, i) == rest(b, m, i + 1))
        .otherwise(F.lit(False))
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that repeats an earlier one, in order of doc_id and line.

    Lines of any length count, as text without blanks between words has long
    lines of a single word; only blank lines are left alone. Lines with one
    word changed must share `SHARED_WORDS` words or `SHARED_CHARS` characters.

    Returns doc_id, line_no (from 0), kept_doc_id, kept_line_no (the earliest
    line that it repeats) and changed_words (0 or 1). Null and empty texts have
    no lines; rows without an id are left alone; lines of rows that share an id
    count as lines of one document, and a repeated row has no effect of its own.
    """
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    size = F.size("words")
    at = F.struct("doc_id", "line_no")
    ends = F.when(_enough(size, _letters()), _ends(size))
    lines = _written(_lines(docs).select("doc_id", "line_no", F.xxhash64("words").alias("line"), ends.alias("ends")), "lines")
    first = _written(lines.groupBy("line").agg(F.min(at).alias("first"), F.count("*").alias("times")), "distinct-lines")

    ends = lines.select("line", F.posexplode("ends").alias("side", "end"))
    shared = ends.groupBy("end").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a != b").select("end")
    asked = (
        ends.join(shared, "end", "left_semi")
        .groupBy("line")
        .agg(F.max(F.col("side") % 2 == 0).alias("same_first"), F.max(F.col("side") % 2 == 1).alias("same_last"))
        .join(first.select("line", "first.*"), "line")
    )
    asked = _written(_texts_of(docs, asked), "compared-lines")

    emitted = (
        asked.withColumns({"total": _total(size), "letters": _letters()})
        .select("doc_id", "line_no", F.explode(_variants(size)).alias("variant"))
        .select("doc_id", "line_no", "variant.*")
        .filter("key is not null")
    )
    earliest = emitted.groupBy("key").agg(F.min(at).alias("kept"), F.max(at).alias("latest")).filter("kept < latest").select("key", "kept")
    met = emitted.join(earliest, "key").filter(at != F.col("kept")).select("doc_id", "line_no", "place", "kept").distinct()
    changed = (
        met.join(asked.select("doc_id", "line_no", "line", "words"), ["doc_id", "line_no"])
        .join(asked.select(at.alias("kept"), F.col("words").alias("kept_words")), "kept")
        .filter(_one_word_apart())
        .groupBy("line")
        .agg(F.min("kept").alias("kept"))
    )

    kept = first.join(changed, "line", "left").filter("times > 1 or kept is not null")
    return (
        lines.select("doc_id", "line_no", "line")
        .join(kept, "line")
        .filter(F.col("kept").isNotNull() | (at != F.col("first")))
        .select(
            "doc_id",
            "line_no",
            F.coalesce("kept.doc_id", "first.doc_id").alias("kept_doc_id"),
            F.coalesce("kept.line_no", "first.line_no").alias("kept_line_no"),
            F.when(F.col("kept").isNull(), 0).otherwise(1).alias("changed_words"),
        )
        .dropDuplicates(["doc_id", "line_no"])
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that repeat earlier ones.

    All columns stay as they are but `text`, and `n_chars` where there is one.
    Documents of which no word is left go; those that had none before stay.
    """
    gone, rest, key = free_name(docs, "gone"), free_name(docs, "rest"), free_name(docs, "key")
    removed = repeated_lines(docs).groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("line_no").alias(gone))
    lines = F.split("text", "\n")
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i))
    joined = docs.join(removed, docs["doc_id"] == removed[key], "left").withColumn(
        rest, F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    )
    joined = joined.filter(F.col(gone).isNull() | F.col(rest).rlike(r"[^ \t\n\x0B\f\r]"))
    out = {c: F.col(f"`{c}`") for c in docs.columns} | {"text": F.col(rest)}
    if "n_chars" in out:
        out["n_chars"] = F.when(F.col(gone).isNull(), F.col("n_chars")).otherwise(F.length(rest)).cast(docs.schema["n_chars"].dataType)
    return joined.select(*(column.alias(name) for name, column in out.items()))


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of documents that repeat an earlier line, exactly or but for one word."""
    return repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
