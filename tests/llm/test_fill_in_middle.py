"""Fill-in-the-middle samples against a plain version, and the learned rank index. All texts are made up."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from balcao.llm.fill_in_middle import MAX_ERROR, RankIndex, fill_in_middle, restored
from tests.llm.rows import ODD_TEXTS, documents, sentence

TEXTS = [
    *ODD_TEXTS,
    *(sentence(i, 1 + 7 * i) for i in range(60)),
    "a marker <P> in the text",
    "ends with <",
    "<S",
    "M> starts so <",
    "letters " + "z" * 3000 + " and é中\U0001f600 " * 400 + "y" * 2000,
]


def plain_sample(doc_id, text, seed=1):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(draw % (len(units) + 1) for draw in h[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("seed", [1, 2])
def test_samples_equal_the_plain_version(spark, seed):
    docs = documents(spark, TEXTS).repartition(3)
    rows = fill_in_middle(docs, seed).collect()
    assert sorted(map(tuple, rows)) == sorted(plain_sample(i, t, seed) for i, t in enumerate(TEXTS))
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_texts_are_restored_exactly(spark):
    docs = documents(spark, TEXTS)
    back = fill_in_middle(docs).select("doc_id", restored().alias("text")).collect()
    assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_index_finds_every_offset(spark):
    rng = np.random.default_rng(0)
    steps = [rng.integers(1, 9, 5000), np.ones(1, int), rng.choice([1, 4000], 3000, p=[0.99, 0.01]), np.ones(20000, int)]
    runs = [np.concatenate(([0], np.cumsum(s))) for s in steps] + [np.zeros(1, int)]
    firsts = np.concatenate(([0], np.cumsum([len(r) for r in runs])))
    index = RankIndex(np.concatenate(runs), firsts)
    assert np.abs(index.residuals.astype(int)).max() <= MAX_ERROR
    assert len(index.begin) < len(index.residuals) / 50
    for share in np.linspace(0, 1, 101):
        ranks = np.array([int(share * (len(r) - 1)) for r in runs])
        assert index.offsets(ranks).tolist() == [r[k] for r, k in zip(runs, ranks, strict=True)]


def test_odd_tables(spark):
    assert fill_in_middle(documents(spark, [])).count() == 0
    docs = documents(spark, TEXTS[:20]).withColumns({c: F.lit("x") for c in ("h1", "cut", "form", "output", "units")})
    twice = docs.union(docs).withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    rows = fill_in_middle(twice).collect()
    assert len(rows) == 40 and len(set(rows)) <= 20
