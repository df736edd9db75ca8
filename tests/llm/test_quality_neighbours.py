import zlib

import numpy as np

from balcao.llm import quality_neighbours as neighbours
from balcao.llm.text import slices
from tests.llm.rows import LABELS, ODD_TEXTS, documents, sentence


def test_held_out_documents_are_scored_well(spark):
    good = [sentence(i, 80) for i in range(150)]
    bad = [" ".join(f"{w}%%" for w in sentence(200 + i, 80).split()) for i in range(150)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 150), 0) for i in range(300)], LABELS)
    scores = {r.doc_id: r.score for r in neighbours.score(docs, neighbours.learn(docs, labels)).collect()}
    apart = [i for i in range(300) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert {r.doc_id for r in docs.filter(neighbours.held_out()).collect()} == set(apart)
    assert all((scores[i] >= neighbours.GOOD_SCORE) == (i < 150) for i in apart)


def test_votes_match_a_plain_version():
    rng = np.random.default_rng(1)
    model = neighbours.fit(rng.random((60, neighbours.TERMS), np.float32), (rng.random(60) < 0.5).astype(float))
    asked = rng.random((9, neighbours.TERMS), np.float32)
    for row, got in zip(asked, model.scores(asked)):
        v = row @ model.projection
        near = model.vectors @ (v / np.linalg.norm(v))
        best = np.argsort(near)[-neighbours.NEIGHBOURS :]
        votes = np.maximum(near[best], 0).astype(float) ** neighbours.SHARPNESS
        assert abs(got - (votes * model.labels[best]).sum() / votes.sum()) < 1e-3


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    model = neighbours.learn(docs, spark.createDataFrame([], LABELS))
    assert [r.score for r in neighbours.score(docs, model).collect()] == [0.5] * len(ODD_TEXTS)
    model = neighbours.learn(docs, spark.createDataFrame([(i, i % 2, 0) for i in range(len(ODD_TEXTS))] + [(3, None, 0)], LABELS))
    assert all(0 <= r.score <= 1 for r in neighbours.score(docs, model).collect())
    assert neighbours.score(docs.limit(0), model).count() == 0
    assert neighbours.term_weights(next(slices(documents(spark, [""]).toArrow().column(1).combine_chunks()))).sum() == 0
