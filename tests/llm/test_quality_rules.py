import re

import numpy as np
from pyspark.sql import functions as F

from balcao.llm import quality_rules as rules
from tests.llm.rows import LABELS, ODD_TEXTS, documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    seen, repeated = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    for at in seen.values():
        if len(at) > 1:
            repeated.update(i + k for i in at for k in range(8))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_a_plain_version(spark):
    loop = "one two three four five six seven eight nine "
    texts = [*ODD_TEXTS, loop * 3, f"{loop}#*$ | {loop}", sentence(2, 50) + "\n" + sentence(2, 50)]
    got = {r.doc_id: r for r in rules.judge(documents(spark, texts), spark.createDataFrame([], LABELS)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n_words, *rest = plain_counts(text)
        row = got[i]
        assert [row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words] == [n_words, *rest]
        assert row.base_failed == (n_words < 20 or 100 * rest[-1] > 30 * n_words)
        assert row.kept == (not row.base_failed)


def test_learned_rules_reject_junk_and_keep_prose(spark):
    prose = [sentence(i, 60) for i in range(60)]
    junk = [" ".join(w + "$#*" for w in sentence(100 + i, 60).split()) for i in range(60)]
    docs = documents(spark, prose + junk)
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(0, 120, 2)], LABELS)
    kept = {r.doc_id: r.kept for r in rules.judge(docs, labels).collect()}
    assert kept == {i: i < 60 for i in range(120)}


def test_keep_good_returns_the_columns_as_they_were(spark):
    docs = documents(spark, [sentence(1, 40), None, "short"]).withColumns({c: F.lit(1) for c in ("stats", "id", "__text", "order")})
    out = rules.keep_good(docs, spark.createDataFrame([], LABELS))
    assert out.columns == docs.columns
    assert [r.doc_id for r in out.collect()] == [0]
    assert rules.keep_good(docs.limit(0), spark.createDataFrame([], LABELS)).count() == 0


def test_rules_need_both_kinds_of_rows():
    table = {name: np.arange(10.0) for name in rules.RATIOS}
    assert rules.learn_rules(table, np.zeros(10, dtype=bool)) == []
    assert rules.learn_rules(table, np.ones(10, dtype=bool)) == []


def test_counts_are_computed_once_where_rows_are_filtered_by_them(spark, capsys):
    counted = rules.with_statistics(documents(spark, ["one", "one two"]), "stats").filter("stats.n_words > 1")
    assert [r.stats.n_words for r in counted.collect()] == [2]
    capsys.readouterr()
    counted.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
