"""Whitening of embedding vectors: uncorrelated components of variance one, strongest first.

Entries are taken on a grid of fixed width, as whole numbers, so their sums and products are exact
and the result doesn't depend on how Spark deals the rows. Only sums of the size of a covariance
matrix reach the driver, where :mod:`tessera.llm.contour_eigen` finds the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.contour_eigen import leading_eigenpairs

#: Numbers that a task handles at once.
SLICE_VALUES = 1 << 20
#: Entries farther from zero than this grid point count as it.
FARTHEST = 1 << 31
#: Deviations from here on don't fit a 64-bit integer and are null.
TOO_LONG = float(1 << 63) * (1 - 1e-9)


def grid_vectors(column: pa.Array, size: int, grid: int) -> Iterator[tuple[int, np.ndarray]]:
    """Slices of a column of vectors with ``size`` entries, in whole steps of ``1 / grid``, and where each begins."""
    step = max(SLICE_VALUES // size, 1)
    for low in range(0, len(column), step):
        entries = column.slice(low, step).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield low, np.clip(np.floor(entries * grid), -FARTHEST, FARTHEST).astype(np.int64).reshape(-1, size)


def _sum_over(vectors: DataFrame, size: int, grid: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Add up the matrices that ``part`` makes of the vectors, within each task and then in Spark."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, x in grid_vectors(batch.column(0), size, grid):
                total = part(x) if total is None else total + part(x)
        if total is not None:
            rows = pa.array(list(total), pa.list_(pa.from_numpy_dtype(total.dtype)))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), rows], ["i", "row"])

    entries = vectors.mapInArrow(work, f"i long, row array<{kind}>").select("i", F.posexplode("row").alias("j", "value"))
    summed = entries.groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    i, j, value = (summed.column(c).to_numpy() for c in ("i", "j", "value"))
    result = np.zeros((i.max(initial=-1) + 1, j.max(initial=-1) + 1), value.dtype)
    result[i, j] = value
    return result


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whiten(
    embeddings: DataFrame, components: int = 32, vector_col: str = "embedding", grid: int = 64, keep: list[str] | None = None
) -> DataFrame:
    """Project every vector onto the leading principal components, each scaled to variance one.

    The covariance is that of all vectors with divisor n. Adds ``n`` (the number of vectors),
    ``deviation`` (the squared distance from the mean in grid steps, times n squared, exact; null
    beyond 64 bits), ``whitened`` (one number per component), ``explained`` (each component's
    share of the whole variance) and ``identity_error`` (the largest entry of the whitened vectors'
    covariance minus the identity, measured on the vectors).

    Left out are vectors that are null, hold a null or a number that is not finite, or have another
    length than most. There are fewer components if the vectors vary in fewer directions: none at
    all for a single vector or equal ones. Repeated rows count each time, and an empty table gives
    an empty result. ``keep`` names the columns that stay, all but the vector by default; a
    new column replaces one of the same name.
    """
    added = "deviation long, whitened array<double>"
    new = {"n", "deviation", "whitened", "explained", "identity_error"}
    kept = [c for c in (embeddings.columns if keep is None else keep) if c.lower() not in new and (keep or c != vector_col)]
    finite = embeddings.filter(usable(F.col(vector_col)) & (F.size(vector_col) > 0))
    lengths = finite.groupBy(F.size(vector_col).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    size, n = (common["size"], common["n"]) if common else (1, 0)
    finite = finite.filter(F.size(vector_col) == size)
    vectors = finite.select(vector_col)

    sums = _sum_over(vectors, size, grid, lambda x: x.sum(axis=0, keepdims=True), "long")[0] if n else np.zeros(size, np.int64)
    # Products are formed around the grid point next to the mean; ``rest`` is what the mean is off it.
    centre = np.rint(sums / max(n, 1)).astype(np.int64)
    off = sums - n * centre
    rest = off / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - centre).astype(np.float64)
        return centred.T @ centred

    covariance = _sum_over(vectors, size, grid, products, "double") / n - np.outer(rest, rest) if n else np.zeros((size, size))
    values, directions = leading_eigenpairs(covariance, components)
    scaled = directions / np.sqrt(values)

    def white_products(x: np.ndarray) -> np.ndarray:
        white = (x - centre - rest) @ scaled
        return white.T @ white

    error = np.abs(_sum_over(vectors, size, grid, white_products, "double") / n - np.eye(len(values))).max() if len(values) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, x in grid_vectors(batch.column(len(kept)), size, grid):
                steps = n * (x - centre) - off
                long = (steps.astype(np.float64) ** 2).sum(axis=1) >= TOO_LONG
                deviation = pa.array((steps**2).sum(axis=1), mask=long)
                white = (x - centre - rest) @ scaled
                bounds = pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(values))
                lists = pa.ListArray.from_arrays(bounds, pa.array(white.ravel()))
                old = [column.slice(low, len(x)) for column in batch.columns[: len(kept)]]
                yield pa.RecordBatch.from_arrays([*old, deviation, lists], names=schema.names)

    schema = StructType([embeddings.schema[c] for c in kept] + StructType.fromDDL(added).fields)
    shares = F.array(*[F.lit(float(v)) for v in values / max(np.trace(covariance), 1e-300)]).cast("array<double>")
    projected = finite.select(*kept, F.col(vector_col).alias("__vector")).mapInArrow(project, schema)
    return projected.select(
        *kept, F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(float(error)).alias("identity_error")
    )
