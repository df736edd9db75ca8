"""Whitening of embeddings: principal components with unit variance.

Golub-Kahan-Lanczos bidiagonalisation finds the components. Each step is one
pass over the vectors, which Spark keeps in blocks: every task multiplies its
centred rows by a direction, and what comes out by the rows again. Only vectors
of the embedding's width reach Spark's driver, where each new direction is made
orthogonal to all earlier ones and the small bidiagonal matrix is decomposed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from balcao.plans.workspace import new_folder

#: Entries are rounded down to this many steps per unit.
STEPS = 64
#: Vectors with an entry beyond this many steps cannot be used.
MAX_STEPS = 2**40
BLOCK_BYTES = 4 << 20
#: A direction with a smaller share of the variance than this counts as none.
LEAST_SHARE = 1e-12

_INTEGERS = [np.dtype(kind) for kind in ("int8", "int16", "int32", "int64")]


def usable(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector has no null, infinite or undefined entry.

    Vectors must have one length: of several, the most frequent one counts.
    Empty vectors and entries beyond `MAX_STEPS` are left out too.
    """
    column = F.col(f"`{vector}`")
    fine = F.forall(column, lambda entry: F.coalesce(F.abs(entry.cast("double")) < MAX_STEPS / STEPS, F.lit(False)))
    rows = embeddings.filter(column.isNotNull() & fine & (F.size(column) > 0))
    common = rows.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.filter(F.size(column) == (common["width"] if common else 0))


def _steps(vectors: pa.Array) -> np.ndarray:
    """A row of whole steps for each vector."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(entries * STEPS).astype(np.int64).reshape(len(vectors), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's steps as bytes, in the smallest type that holds them, so that equal vectors stay equal."""
    for batch in batches:
        if len(batch):
            steps = _steps(batch.column(1))
            kinds = [next(k for k in _INTEGERS if np.iinfo(k).min <= a and b <= np.iinfo(k).max) for a, b in zip(steps.min(1), steps.max(1))]
            rows = [row.astype(kind).tobytes() for row, kind in zip(steps, kinds)]
            yield pa.RecordBatch.from_pydict({"width": pa.array([steps.shape[1]] * len(rows)), "steps": pa.array(rows, pa.binary())})


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed vectors of one type put together in blocks of a few megabytes."""
    for batch in batches:
        sizes = np.array([len(row.as_buffer()) for row in batch.column("steps")], dtype=np.int64)
        for size in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == size))
            most = max(1, BLOCK_BYTES // int(size))
            for at in range(0, len(rows), most):
                part = rows.slice(at, most)
                data = b"".join(part.column("steps").to_pylist())
                yield pa.RecordBatch.from_pydict(
                    {"rows": pa.array([len(part)]), "width": part.column("width").slice(0, 1), "steps": pa.array([data], pa.binary())}
                )


class DistinctVectors:
    """The distinct vectors of a table, in blocks in the shared checkpoint folder.

    `n` is their number, `sums` the exact sum of each dimension in steps.
    """

    def __init__(self, vectors: DataFrame, vector: str = "embedding"):
        spark = vectors.sparkSession
        folder = new_folder(spark, "vector-blocks")
        packed = vectors.select(F.lit(0), f"`{vector}`").mapInArrow(_packed, "width bigint, steps binary").distinct()
        packed.mapInArrow(_gathered, "rows bigint, width bigint, steps binary").write.parquet(folder)
        self.blocks = spark.read.parquet(folder)
        counted = self.total(lambda steps: np.concatenate(([len(steps)], steps.sum(0, dtype=np.int64))), "bigint")
        self.n, self.sums = (int(counted[0]), [int(s) for s in counted[1:]]) if counted else (0, [])
        self.mean = np.array([s / self.n for s in self.sums])

    def total(self, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
        """The sum over all blocks of the numbers that `part` computes from one.

        Spark adds up the tasks' sums, so the result alone reaches its driver.
        """

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for rows, width, steps in zip(*(batch.column(c).to_pylist() for c in ("rows", "width", "steps")), strict=True):
                    total = total + part(np.frombuffer(steps, f"i{len(steps) // (rows * width)}").reshape(rows, width))
            if np.ndim(total):
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

        exact = F.col("value").cast("decimal(38,0)") if kind == "bigint" else F.col("value")
        sums = self.blocks.mapInArrow(run, f"at bigint, value {kind}").groupBy("at").agg(F.sum(exact).alias("value"))
        return [row["value"] for row in sorted(sums.collect())]


@dataclass(frozen=True)
class Components:
    """Principal components as rows, with their variances and the variance of all dimensions."""

    directions: np.ndarray
    variances: np.ndarray
    trace: float

    @property
    def whitening(self) -> np.ndarray:
        """What centred vectors are multiplied by."""
        return (self.directions / np.sqrt(self.variances)[:, None]).T


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector


def _settled(alphas: list[float], betas: list[float], most: int, norm2: float) -> bool:
    """Whether the first `most` components are exact and no later one can exceed them."""
    if len(alphas) < most:
        return False
    left, values, _ = np.linalg.svd(np.diag(alphas) + np.diag(betas[:-1], 1))
    residuals = np.abs(betas[-1] * left[-1, :most])
    hidden = norm2 - (values**2).sum()
    return residuals.max() <= np.finfo(float).eps * values[0] and hidden < values[most - 1] ** 2


def principal_components(vectors: DistinctVectors, most: int = 16, seed: int = 0) -> Components:
    """The components of largest variance, by Golub-Kahan-Lanczos bidiagonalisation.

    With X the centred vectors, step k finds u = X v - beta * (u before) and then
    Xᵀ u. Every u is X times a vector of coefficients, so one pass over X gives
    both products, and no u is ever stored: its products with earlier ones follow
    from their coefficients. If a direction has no new part, the search goes on from a
    random one, so equal variances are all found. At most one step is made per dimension.
    """
    width, mean = len(vectors.sums), vectors.mean
    norm2 = vectors.total(lambda steps: np.array([((steps - mean) ** 2).sum()]))[0] if vectors.n else 0.0
    if norm2 == 0:
        return Components(np.empty((0, width)), np.empty(0), 0.0)
    tiny = 64 * np.finfo(float).eps * np.sqrt(norm2)
    random = np.random.default_rng(seed)
    basis = np.empty((0, width))
    coefficients, images = np.empty((0, width)), np.empty((0, width))
    alphas: list[float] = []
    betas: list[float] = []
    new, beta = np.zeros(width), 0.0
    while len(alphas) < width and not (alphas and _settled(alphas, betas, most, norm2)):
        if beta == 0:
            new = _orthogonal(random.standard_normal(width), basis)
        new = new / np.linalg.norm(new)
        basis = np.vstack((basis, new))
        wanted = new - beta * coefficients[-1] if beta else new

        def products(steps: np.ndarray, wanted=wanted) -> np.ndarray:
            rows = steps - mean
            return rows.T @ (rows @ wanted)

        image = np.array(vectors.total(products))
        for _ in range(2):
            shared = coefficients @ image
            wanted, image = wanted - coefficients.T @ shared, image - images.T @ shared
        alpha = float(np.sqrt(max(0.0, wanted @ image)))
        if alpha <= tiny:
            alpha, wanted, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            wanted, image = wanted / alpha, image / alpha
        coefficients, images = np.vstack((coefficients, wanted)), np.vstack((images, image))
        new = _orthogonal(image, basis)
        beta = float(np.linalg.norm(new))
        beta = 0.0 if beta <= tiny else beta
        alphas.append(alpha)
        betas.append(beta)
    _, values, right = np.linalg.svd(np.diag(alphas) + np.diag(betas[:-1], 1))
    kept = np.flatnonzero(values**2 > LEAST_SHARE * norm2)[:most]
    return Components(right[kept] @ basis, values[kept] ** 2 / vectors.n, norm2 / vectors.n)


def identity_error(vectors: DistinctVectors, found: Components) -> float:
    """Largest distance of an entry of the whitened vectors' covariance from the identity matrix."""
    mean, whitening, count = vectors.mean, found.whitening, len(found.variances)
    if not count:
        return 0.0

    def moments(steps: np.ndarray) -> np.ndarray:
        white = (steps - mean) @ whitening
        return np.concatenate((white.sum(0), (white.T @ white).ravel()))

    total = np.array(vectors.total(moments)) / vectors.n
    covariance = total[count:].reshape(count, count) - np.outer(total[:count], total[:count])
    return float(np.abs(covariance - np.eye(count)).max())


def whiten(rows: DataFrame, vectors: DistinctVectors, found: Components, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each usable row's `key`, `deviation` and `whitened` vector.

    The deviation is the squared distance from the mean, times the square of the
    number of distinct vectors: a whole number, null if it exceeds 64 bits.
    """
    n, mean, whitening = vectors.n, vectors.mean, found.whitening
    whole = np.array([s // n for s in vectors.sums], dtype=np.int64)
    rest = np.array([s % n for s in vectors.sums], dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            steps = _steps(batch.column(1))
            far = (((steps - mean) * n) ** 2).sum(1) >= 2.0**63
            deviation = ((n * (steps - whole) - rest) ** 2).sum(1)
            white = (steps - mean) @ whitening
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_pydict(
                {
                    key: batch.column(0),
                    "deviation": pa.array(deviation, mask=far),
                    "whitened": pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel())),
                }
            )

    schema = rows.select(f"`{key}`").schema.add("deviation", LongType()).add("whitened", ArrayType(DoubleType()))
    return rows.select(f"`{key}`", f"`{vector}`").mapInArrow(run, schema)


def whitened_components(embeddings: DataFrame, most: int = 16) -> DataFrame:
    """One row per usable vector and component, with the fit's own figures.

    The components are fitted to each distinct vector once. Repeated rows are
    returned as often as they come. Without two different vectors there is no component and no row.
    """
    rows = usable(embeddings)
    vectors = DistinctVectors(rows)
    found = principal_components(vectors, most)
    shares = F.array(*(F.lit(float(v / found.trace)) for v in found.variances)).cast("array<double>")
    return whiten(rows, vectors, found).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(vectors.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(identity_error(vectors, found)).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every embedding."""
    return whitened_components(spark.read.parquet(f"{folder}/embeddings.parquet"))
