"""Whitening of vectors: projected on their leading principal components, each scaled to unit variance.

Two passes over the rows give the mean and the covariance; every task adds up its
own rows, centred before they are multiplied, and sends one number for each pair
of dimensions. The driver holds only that matrix, finds its leading eigenvectors
and broadcasts them; the rows are projected where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import let_workers_import
from tripmart.llm.eigen import EPS, leading
from tripmart.llm.vectors import matrix


@dataclass
class Whitening:
    """What was learnt from ``n`` vectors: exact sums of each dimension (whole numbers stay whole), the components
    as unit rows with their variances, and the total variance."""

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return (self.variances / self.total_variance).tolist()


def _totals(rows: DataFrame) -> tuple[int, list]:
    """The number of vectors and the sum of each dimension."""
    whole = rows.schema[0].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(0, np.int64 if whole else float)
        for batch in batches:
            sums = matrix(batch.column(0)).sum(axis=0, dtype=total.dtype)
            total = np.pad(total, (0, max(0, len(sums) - len(total))))
            total[:len(sums)] += sums
            n += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(total)), pa.int32()), pa.array([n, *total.tolist()], pa.int64() if whole else pa.float64())], ["place", "total"])

    sums = rows.mapInArrow(add, f"place int, total {'long' if whole else 'double'}").groupBy("place").agg(F.sum("total").alias("total"))
    found = [r["total"] for r in sums.orderBy("place").collect()]  # a row for each dimension
    return (int(found[0]), found[1:]) if found else (0, [])


def covariance(rows: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    """The covariance (divisor ``n``) of the only column of ``rows``, whose mean is known."""
    width = len(mean)
    upper = np.triu_indices(width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = matrix(batch.column(0), width) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(upper[0])), pa.int32()), pa.array(total[upper])], ["place", "total"])

    sums = rows.mapInArrow(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    out = np.zeros((width, width))
    for r in sums.collect():  # a row for each pair of dimensions
        i, j = upper[0][r["place"]], upper[1][r["place"]]
        out[i, j] = out[j, i] = r["total"] / n
    return out


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening:
    """Mean, covariance and leading components of all vectors in ``column`` of ``vectors``.

    The vectors must be complete (see ``vectors.complete``); shorter ones are
    continued with zeros. Repeated rows count each. Components without variance
    are left out, so there are none for an empty table or for equal vectors.
    """
    let_workers_import(vectors.sparkSession)
    rows = vectors.select(column)
    n, sums = _totals(rows)
    if not n or not sums:
        return Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    spread = covariance(rows, n, np.array(sums, float) / n)
    values, axes = leading(spread, components)
    varied = values > EPS * len(sums) * max(values[0], np.finfo(float).tiny)
    return Whitening(n, sums, axes[varied], values[varied], float(np.trace(spread)))


def whitened(vectors: DataFrame, column: str, fitted: Whitening) -> Column:
    """An array with the value of each component for the vector in ``column``, centred and divided by its deviation."""
    shared = vectors.sparkSession.sparkContext.broadcast(
        (np.array(fitted.sums, float) / max(fitted.n, 1), fitted.components.T / np.sqrt(fitted.variances)))  # dimensions x components

    def project(column: pa.Array) -> pa.Array:
        mean, axes = shared.value
        values = (matrix(column, len(mean)) - mean) @ axes
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * axes.shape[1], pa.int32()), pa.array(values.ravel()))

    return F.arrow_udf(project, "array<double>")(column)


def identity_error(vectors: DataFrame, column: str, fitted: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity: its largest deviation in any entry."""
    k = len(fitted.variances)
    if not k:
        return 0.0
    found = covariance(vectors.select(whitened(vectors, column, fitted)), fitted.n, np.zeros(k))
    return float(np.abs(found - np.eye(k)).max())
