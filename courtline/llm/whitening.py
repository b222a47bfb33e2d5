"""Principal components of vectors and their whitened coordinates, by Chebyshev-filtered subspace iteration.

The covariance of the vectors is never built.  A few directions are multiplied by it in one pass over the vectors:
each task adds up Xᵀ(XQ) of its centred vectors, and Spark adds up the tasks' sums.  A Chebyshev polynomial of the
covariance, which is small over the unwanted part of the spectrum and steep above it, turns the directions towards the
leading components.  QR and a Rayleigh-Ritz step then give estimates, and the next passes go on from these until the
residuals certify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import written

#: Directions kept beside the wanted components; the more, the wider the gap that the filter works on.
GUARDS = 12
#: Degree of the filter: passes over the vectors between two estimates.
DEGREE = 8
#: A component is certified when ``|V q - e q|`` is below this share of the largest eigenvalue.
TOLERANCE = 1e-13
#: Without success after so many estimates, the search ends with an error.
ROUNDS = 200
#: Vectors in a packed block.
BLOCK = 8192


class Components(NamedTuple):
    """Leading components of the vectors that they were fitted on."""

    count: int  #: number of vectors
    sums: np.ndarray  #: whole sums of each dimension
    axes: np.ndarray  #: a unit vector in each column, by falling eigenvalue
    variances: np.ndarray  #: eigenvalues of the covariance
    total: float  #: its trace
    identity_error: float  #: largest distance of the whitened vectors' covariance from the identity


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """The vectors in blocks of bytes, so that each pass reads arrays and not rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = _matrix(batch.column("vector").slice(at, BLOCK), size)
                yield pa.RecordBatch.from_pydict({"vectors": pa.array([rows.astype("<i8").tobytes()], pa.binary())})

    return written(vectors.select("vector").mapInArrow(run, "vectors binary"), "packed-vectors")


def _added(blocks: DataFrame, size: int, of, kind: str) -> list[np.ndarray]:
    """Sums over all blocks of the lists of numbers that ``of`` makes of each block; as many rows as ``of`` returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for packed in batch.column("vectors"):
                part = of(np.frombuffer(packed.as_buffer(), "<i8").reshape(-1, size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "parts": pa.array(list(total))})

    added = blocks.mapInArrow(run, f"row int, parts array<{kind}>").select("row", F.posexplode("parts")).groupBy("row", "pos").agg(
        F.sum("col").alias("total"))
    rows = sorted(added.collect())  # as many numbers as one product has, whatever the number of vectors
    width = 1 + max((row["pos"] for row in rows), default=0)
    return [np.array([row["total"] for row in rows[at : at + width]]) for at in range(0, len(rows), width)]


def of_one_length(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has the most frequent length, the greatest of those if several are."""
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return vectors if most is None else vectors.filter(F.size("vector") == most["length"])


def fit_components(vectors: DataFrame, components: int) -> Components | None:
    """The leading components of the rows of ``vectors``, whose column vector holds whole numbers (array of bigint).

    All vectors must have the same length, see :func:`of_one_length`.  Components without variance are left out, so
    there may be fewer.  Without vectors, or without dimensions, the result is None.
    """
    first = vectors.select(F.size("vector").alias("size")).first()
    if first is None or first["size"] == 0:
        return None
    size = first["size"]
    blocks = _packed(vectors, size)
    sums = _added(blocks, size, lambda x: x.sum(axis=0, keepdims=True), "bigint")[0]
    count = blocks.select((F.sum(F.length("vectors")) / (8 * size)).cast("bigint")).first()[0]
    mean = sums / count
    total = float(_added(blocks, size, lambda x: ((x - mean) ** 2).sum(keepdims=True), "double")[0][0]) / count
    if total <= 0:
        return Components(count, sums, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)

    def covariance_times(directions: np.ndarray) -> np.ndarray:
        def product(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ directions)

        return np.array(_added(blocks, size, product, "double")) / count

    directions = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, components + GUARDS))))[0]
    for _ in range(ROUNDS):
        image = covariance_times(directions)
        values, turn = np.linalg.eigh((directions.T @ image + image.T @ directions) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        directions, image = directions @ turn, image @ turn
        kept = int((values[:components] > 1e-12 * total).sum())
        residuals = np.sqrt(((image - directions * values) ** 2).sum(axis=0))[:kept]
        if residuals.max(initial=0) <= TOLERANCE * values[0]:
            axes, variances = directions[:, :kept], values[:kept]
            whitened = (axes.T @ image[:, :kept]) / np.sqrt(np.outer(variances, variances))
            return Components(count, sums, axes, variances, total, float(np.abs(whitened - np.eye(kept)).max(initial=0)))
        directions = np.linalg.qr(_filtered(covariance_times, directions, image, values))[0]
    raise RuntimeError(f"the components are not certified after {ROUNDS} estimates; residuals {residuals}")


def _filtered(covariance_times, directions: np.ndarray, image: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``directions``, scaled to 1 at the largest eigenvalue.

    It stays small from 0 to the least of the estimated ``values``, and grows above.  ``image`` is the first product.
    """
    half = max(values[-1], 1e-6 * values[0]) / 2
    scale = first_scale = half / (values[0] - half)
    before, now = directions, (image - half * directions) * (scale / half)
    for _ in range(DEGREE - 1):
        next_scale = 1 / (2 / first_scale - scale)
        before, now = now, 2 * next_scale / half * (covariance_times(now) - half * now) - scale * next_scale * before
        scale = next_scale
    return now


def whiten(vectors: DataFrame, fitted: Components) -> DataFrame:
    """(vec_id, component, deviation, whitened) for each row of ``vectors`` and each component, counted from 1.

    ``whitened`` is the centred vector along the component, in standard deviations.  ``deviation`` is the squared
    distance from the mean times the square of the number of fitted vectors, a whole number; one beyond 64 bits is an
    error.  Rows keep their ids, repeated and null ones too.
    """
    mean, size = fitted.sums / fitted.count, len(fitted.sums)
    axes = fitted.axes / np.sqrt(fitted.variances)
    kept = axes.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), size)
            largest = float(np.abs(rows).max(initial=0)) * fitted.count + float(np.abs(fitted.sums).max(initial=0))
            exact = rows if largest**2 * size < 2**63 else rows.astype(object)
            deviations = ((exact * fitted.count - fitted.sums) ** 2).sum(axis=1)
            at = np.repeat(np.arange(batch.num_rows), kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(at)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), batch.num_rows)),
                 pa.array(deviations[at], pa.int64()), pa.array(((rows - mean) @ axes).ravel())],
                ["vec_id", "component", "deviation", "whitened"])

    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector").mapInArrow(
        run, "vec_id bigint, component int, deviation bigint, whitened double")


def whole_parts(values: Column, scale: int) -> Column:
    """An array of numbers times ``scale``, rounded down; null unless all of them are finite."""
    plain = F.transform(values, lambda x: x.cast("double"))
    finite = ~F.exists(plain, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(finite, F.transform(plain, lambda x: F.floor(x * scale)))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four leading components of the distinct ones, over entries in 256ths."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    vectors = rows.select("vec_id", whole_parts(F.col("embedding"), 256).alias("vector")).filter(F.col("vector").isNotNull())
    vectors = of_one_length(vectors)
    fitted = fit_components(vectors.select("vector").distinct(), 4)
    if fitted is None:
        fitted = Components(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
        vectors = vectors.limit(0)
    shares = [F.when(F.col("component") == i + 1, float(e) / fitted.total) for i, e in enumerate(fitted.variances)]
    return whiten(vectors, fitted).select(
        "vec_id", "component", F.lit(fitted.count).cast("bigint").alias("n"), "deviation", "whitened",
        F.coalesce(*shares, F.lit(None).cast("double")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
