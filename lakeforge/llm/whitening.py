"""Whitening embeddings: principal components over all distinct vectors, each scaled to variance one.

Entries are put on a grid of whole numbers, so counts, sums and distances to the mean are exact.

Tasks take in their distinct vectors one at a time, each a rank-one update of the task's eigendecomposition
(see ``spectrum``).  Eight tasks' results at a time are merged until one is left.  A last pass over
all distinct vectors, a Rayleigh-Ritz step in the basis found, removes what the updates rounded off.

Only matrices of one number per pair of dimensions reach the driver, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.spectrum import EPS, Spectrum
from lakeforge.sources.tables import written

SPECTRUM = "part long, count long, sums array<long>, values array<double>, vectors array<double>"
MERGED_AT_ONCE = 8
LARGEST_ENTRY = 1 << 40


class Whitening(NamedTuple):
    """``components`` are unit eigenvectors, one a column, by falling eigenvalue; signs make the largest entry positive."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(vectors: DataFrame, steps: int) -> DataFrame:
    """``(vec_id, entries)``: entries times ``steps``, rounded down; ``vectors(vec_id, embedding)`` with odd entries are left out."""
    embedding = F.col("embedding").cast("array<double>")
    sound = F.forall(embedding, lambda c: F.coalesce(F.abs(c) < LARGEST_ENTRY, F.lit(False)))  # NaN is above every number
    return (vectors.where(F.size("embedding") > 0).where(sound)
            .select("vec_id", F.transform(embedding, lambda c: F.floor(c * steps)).alias("entries")))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("entries")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _row(part: int, found: Spectrum) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "part": pa.array([part], pa.int64()), "count": pa.array([found.count], pa.int64()),
        "sums": pa.array([found.sums], pa.list_(pa.int64())), "values": pa.array([found.values], pa.list_(pa.float64())),
        "vectors": pa.array([found.vectors.ravel()], pa.list_(pa.float64()))})


def _spectrum(row: dict) -> Spectrum:
    size = len(row["sums"])
    return Spectrum(row["count"], np.array(row["sums"]), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size))


def _decomposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    found = None
    for batch in batches:
        for vector in _matrix(batch) if len(batch) else ():
            found = found or Spectrum.empty(len(vector))
            found.add(vector)
    if found is not None:
        yield _row(TaskContext.get().partitionId(), found)


def _merged(rows: pa.Table) -> pa.Table:
    first, *others = sorted(rows.to_pylist(), key=lambda row: row["part"])
    found = _spectrum(first)
    for row in others:
        found.merge(_spectrum(row))
    return pa.Table.from_batches([_row(first["part"] // MERGED_AT_ONCE, found)])


def spectrum_of(distinct: DataFrame) -> Spectrum | None:
    """The eigendecomposition over all rows of ``distinct(entries)``; None if there are none."""
    parts = written(distinct.mapInArrow(_decomposed, SPECTRUM), "spectra")
    while parts.count() > 1:
        parts = written(parts.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE).alias("of")).applyInArrow(_merged, SPECTRUM), "spectra")
    row = parts.first()
    return _spectrum(row.asDict()) if row else None


def covariance(distinct: DataFrame, count: int, sums: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The covariance of the vectors, centred, along ``directions``, one a column; only sums over tasks are shuffled."""
    size = directions.shape[1]
    i, j = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                along = ((_matrix(batch) * count - sums) / count) @ directions
                total += along.T @ along
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])

    rows = distinct.mapInArrow(run, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    found = np.zeros((size, size))
    found[rows["i"].to_numpy(), rows["j"].to_numpy()] = rows["total"].to_numpy() / count
    return found + np.triu(found, 1).T


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fits at most ``components`` components to the rows of ``distinct(entries)``.

    Directions in which the vectors don't differ have no component.
    """
    found = spectrum_of(distinct)
    if found is None:
        return None
    basis, _ = np.linalg.qr(found.vectors)
    values, turn = np.linalg.eigh(covariance(distinct, found.count, found.sums, basis))
    values, vectors = values[::-1], (basis @ turn)[:, ::-1]
    kept = min(components, int((values > len(values) * EPS * 16 * values[0]).sum()))
    total, values, vectors = values.sum(), values[:kept], vectors[:, :kept]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(kept)])
    error = np.abs(covariance(distinct, found.count, found.sums, vectors / np.sqrt(values)) - np.eye(kept)).max() if kept else 0.0
    return Whitening(found.count, found.sums, vectors, values, values / total if kept else values, float(error))


def whitened_vectors(vectors: DataFrame, components: int = 16, steps: int = 64) -> DataFrame:
    """``(vec_id, n, deviation, whitened, explained, identity_error)`` for the rows of ``vectors(vec_id, embedding)``.

    ``n`` counts the distinct vectors on the grid, which the components are fitted to.  ``whitened`` has up to
    ``components`` numbers, by falling eigenvalue, and ``explained`` their shares of the variance.  ``deviation`` sums up
    the squares of ``n`` times each entry less the entries' sum; it is null beyond the range of a long.
    ``identity_error`` is the largest entry of the whitened vectors' covariance less the identity matrix.

    Null and empty vectors and those with null, non-finite or huge entries (2^40 and up) give no row.  Of vectors
    of several lengths only those of the most common length count, of equally common ones the shorter.
    """
    schema = ("vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
    grid = on_grid(vectors, steps)
    sizes = grid.groupBy(F.size("entries").alias("size")).count().orderBy(F.desc("count"), "size").first()
    spark = vectors.sparkSession
    if sizes is None:
        return spark.createDataFrame([], schema)
    grid = grid.where(F.size("entries") == sizes["size"])
    fitted = fit_whitening(written(grid.select("entries").distinct(), "distinct-vectors"), components)
    scaled = fitted.components / np.sqrt(fitted.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            apart = _matrix(batch) * fitted.count - fitted.sums
            fits = np.square(apart.astype(np.float64)).sum(axis=1) < 2.0 ** 62
            whitened = (apart / fitted.count) @ scaled
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * scaled.shape[1])
            explained = np.tile(fitted.explained, len(batch))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").cast(pa.int64()), pa.array(np.full(len(batch), fitted.count)),
                pa.array(np.square(apart).sum(axis=1), mask=~fits),
                pa.ListArray.from_arrays(ends, pa.array(whitened.ravel())), pa.ListArray.from_arrays(ends, pa.array(explained)),
                pa.array(np.full(len(batch), fitted.identity_error))],
                ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.mapInArrow(run, schema)
