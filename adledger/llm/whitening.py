"""Whiten embeddings: uncorrelated components of variance 1, the widest first.

Entries are put on a grid of 1/64, so sums over any number of rows are exact.
Mean and covariance come from the distinct vectors; repeated ones count once.
The covariance matrix is never built: eigenvectors come from products of the
centred vectors with a few directions, each product one pass over the vectors
(``adledger.llm.eigen``).  Only matrices of dimensions x components reach the driver.

Rows are left out if their vector is null, is empty, holds an entry that is null,
not finite or beyond LARGEST, or has another length than most vectors (the longer
at a tie).
Repeated rows and rows with a null id each get their components.  Directions
without variance give no component, so equal vectors alone give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.common import saved
from adledger.llm.eigen import leading_eigenpairs

STEPS_PER_UNIT = 64
# Keeps grid values positive; it cancels out in every result.
OFFSET = 1_000_000
# Larger entries are no embedding's, and 64 bits couldn't hold their sums.
LARGEST = 2.0**24
# Share of the total variance below which a direction counts as having none.
NO_VARIANCE = 1e-12


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def on_grid(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, x): every usable vector as whole numbers of grid steps, plus OFFSET."""
    entries = F.col(vector_column)
    # A comparison with NaN or null is never true here: NaN counts as larger than any number.
    usable = vectors.where(F.forall(entries, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False))) & (F.size(entries) > 0))
    common = usable.groupBy(F.size(entries).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    x = F.transform(entries, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT).cast("long") + OFFSET)
    return usable.where(F.size(entries) == (common.length if common else 0)).select(F.col(id_column).alias("id"), x.alias("x"))


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` distinct vectors with the sums ``total``; one column of ``directions`` per component."""

    n: int
    total: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    identity_error: float

    def apply(self, grid: DataFrame) -> DataFrame:
        """Every row's components: id, component, n, deviation, whitened, explained, identity_error.

        ``deviation`` is the squared distance from the mean in units of 1/n grid
        steps, exact; null where 64 bits can't hold it.
        """
        n, total, width = self.n, self.total, len(self.total)
        scaled = self.directions / np.sqrt(self.variances)
        count = len(self.variances)
        explained = self.variances / self.total_variance if count else self.variances
        error = self.identity_error

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                from_mean = n * _matrix(batch.column("x"), width) - total
                fits = (from_mean.astype(float) ** 2).sum(1) < 2.0**63
                deviation = pa.array((from_mean**2).sum(1), mask=~fits)
                rows = np.repeat(np.arange(len(batch)), count)
                columns = {
                    "id": batch.column("id").take(pa.array(rows)),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch)),
                    "n": np.full(len(rows), n),
                    "deviation": deviation.take(pa.array(rows)),
                    "whitened": ((from_mean / n) @ scaled).ravel(),
                    "explained": np.tile(explained, len(batch)),
                    "identity_error": np.full(len(rows), error),
                }
                yield pa.RecordBatch.from_pydict(columns)

        id_type = grid.schema["id"].dataType.simpleString()
        return grid.mapInArrow(
            whiten, f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )


def fit(grid: DataFrame, components: int = 16) -> Whitening | None:
    """The ``components`` widest directions of the distinct vectors in ``grid``; None without vectors."""
    distinct = saved(grid.select("x").distinct(), "distinct_vectors")
    first = distinct.first()
    if first is None:
        return None
    width = len(first.x)
    sums = distinct.select(F.posexplode("x").alias("place", "entry")).groupBy("place").agg(F.sum("entry").alias("s"), F.count("entry").alias("n"))
    by_place = {r.place: r for r in sums.collect()}
    n, total = by_place[0].n, np.array([by_place[i].s for i in range(width)])

    def product(block: np.ndarray) -> np.ndarray:
        return _centred_product(distinct, n, total, block)[0]

    total_variance = _centred_product(distinct, n, total, np.zeros((width, 0)))[1]
    values, directions = leading_eigenpairs(product, width, components) if total_variance else (np.zeros(1), np.zeros((width, 1)))
    wide = values > NO_VARIANCE * total_variance
    values, directions = values[wide], directions[:, wide]
    covariance = directions.T @ product(directions) / np.sqrt(np.outer(values, values))
    error = float(np.abs(covariance - np.eye(len(values))).max(initial=0))
    return Whitening(n, total, values, directions, total_variance, error)


def _centred_product(distinct: DataFrame, n: int, total: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, float]:
    """Covariance matrix times ``block``, and the matrix's trace: one pass over the vectors.

    Each task sends one sum per cell of the result, and Spark adds these up.
    """
    width, columns = block.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(width * columns + 1)
        for batch in batches:
            centred = (n * _matrix(batch.column("x"), width) - total) / n
            cells[:-1] += (centred.T @ (centred @ block)).ravel()
            cells[-1] += np.einsum("ij,ij->", centred, centred)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(cells)), "part": cells})

    added = distinct.mapInArrow(partial, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("s")).collect()
    cells = np.zeros(width * columns + 1)
    cells[[r.cell for r in added]] = [r.s / n for r in added]
    return cells[:-1].reshape(width, columns), float(cells[-1])


def whitened_components(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 16) -> DataFrame:
    """Fit on ``vectors`` and return each one's components, its id under its own name."""
    grid = saved(on_grid(vectors, id_column, vector_column), "grid_vectors")
    model = fit(grid, components)
    if model is None:
        model = Whitening(1, np.zeros(1, np.int64), np.zeros(0), np.zeros((1, 0)), 0.0, 0.0)
    return model.apply(grid).withColumnRenamed("id", id_column)
