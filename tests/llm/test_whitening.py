"""Whitening against a dense eigendecomposition, with odd and degenerate vectors."""

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, FloatType, LongType, StructField, StructType

from balcao.llm.whitening import whitened_components

EMBEDDINGS = StructType([StructField("vec_id", LongType()), StructField("embedding", ArrayType(FloatType())), StructField("n", LongType())])


def whitened(spark, vectors, most=16):
    rows = [(i, None if v is None else [None if e is None else float(e) for e in v], 0) for i, v in enumerate(vectors)]
    return whitened_components(spark.createDataFrame(rows, EMBEDDINGS).repartition(3), most).toPandas()


def dense(vectors):
    """Whole steps of each vector, their deviations, variances and components, over distinct vectors."""
    x = np.floor(64 * np.asarray(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, columns = np.linalg.eigh(centred.T @ centred / n)
    return x - sums / n, ((n * x - sums) ** 2).sum(1), values[::-1], columns[:, ::-1]


def test_equals_the_dense_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 9)) * np.arange(1, 10) / 8
    vectors = np.concatenate((vectors, vectors[:50], np.tile(vectors[0], (100, 1))))
    found = whitened(spark, [*vectors, None, [None] * 9, [float("nan")] * 9, [1.0] * 8 + [float("inf")], [1.0], []], most=5)
    centred, deviation, values, columns = dense(vectors)
    want = centred @ columns[:, :5] / np.sqrt(values[:5])
    assert len(found) == 5 * len(vectors) and found.n.unique().tolist() == [300]
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(table * np.sign((table * want).sum(0)) - want).max() < 1e-9
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist() == deviation.tolist()
    assert found[found.vec_id == 0].sort_values("component").explained.tolist() == pytest.approx(values[:5] / values.sum())
    assert found.identity_error.max() < 1e-9


def test_equal_variances_are_all_found(spark):
    corners = [sign * np.eye(4)[i] for i in range(4) for sign in (1, -1)]
    found = whitened(spark, corners)
    assert sorted(found.component.unique()) == [1, 2, 3, 4]
    assert found.explained.tolist() == pytest.approx([0.25] * 32)
    assert found.identity_error.max() < 1e-9


def test_flat_data_has_fewer_components(spark):
    rng = np.random.default_rng(2)
    plane = rng.integers(-5, 6, (60, 2)) @ np.array([[1, 0, 1, 2, 0], [0, 1, 1, 0, 3]])
    found = whitened(spark, plane)
    assert sorted(found.component.unique()) == [1, 2]
    assert found.identity_error.max() < 1e-9


def test_without_variance_there_are_no_rows(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert len(whitened(spark, vectors)) == 0
