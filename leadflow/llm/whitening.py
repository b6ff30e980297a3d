"""Whitening of vectors: centred, turned to principal components and scaled to variance 1.

Spark sums the vectors and then the products of the centred vectors; only these sums, as
many numbers as one vector and one square matrix hold, come to one place. The covariance's
eigenvectors are first taken in single precision. Iterations of matrix products in double
precision then correct them (Ogita and Aishima), about doubling the right digits each
time. Eigenvalues too close to be told apart at that stage form clusters: each one's
small matrix is solved on its own, and the next iteration goes on from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 12
NO_SPREAD = 1e-12  # components below this share of the whole variance have none


def usable(vector: Column) -> Column:
    """True for vectors without null and non-finite entries; false for null."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))), F.lit(False))  # NaN counts as above infinity


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and eigenvectors as columns of a symmetric matrix, to double precision."""
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1.0
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(float)
    norm = np.linalg.norm(a, 2) if size else 0.0
    for _ in range(ROUNDS if size else 0):
        lacks = np.eye(size) - x.T @ x
        turned = x.T @ a @ x
        turned = (turned + turned.T) / 2  # or rounding would spoil right angles between close components
        values = np.diag(turned) / (1 - np.diag(lacks))
        error = 2 * (np.linalg.norm(turned - np.diag(values), 2) + norm * np.linalg.norm(lacks, 2))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > error
        fix = np.where(apart, (turned + values[None, :] * lacks) / np.where(apart, gap, 1), lacks / 2)
        x = x + x @ fix
        order = np.argsort(-values, kind="stable")
        ends = np.flatnonzero(np.r_[-np.diff(values[order]) > error, True]) + 1
        for cluster in np.split(order, ends[:-1]):
            if len(cluster) > 1:
                part = x[:, cluster]
                middle = values[cluster].mean()  # taken off so that small differences keep their digits
                x[:, cluster] = part @ np.linalg.eigh(part.T @ (a @ part - middle * part))[1]
        if np.abs(fix).max() < 4e-16 * size:
            break
    x = x + x @ (np.eye(size) - x.T @ x) / 2  # large corrections within clusters leave angles a little off
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


@dataclass(frozen=True)
class Whitening:
    """``total``: sum of the ``count`` fitted vectors; ``axes``: one column per component, by falling ``variance``."""

    count: int
    total: np.ndarray
    variance: np.ndarray
    axes: np.ndarray

    def explained(self, components: int) -> np.ndarray:
        """Share of the whole variance, per component."""
        return self.variance[:components] / (self.variance.sum() or 1.0)

    def apply(self, vectors: np.ndarray, components: int) -> np.ndarray:
        spread = self.variance[:components]
        some = spread > NO_SPREAD * self.variance.sum()
        return (vectors - self.total / max(self.count, 1)) @ self.axes[:, :components] * np.where(some, 1 / np.sqrt(np.where(some, spread, 1)), 0)


def _summed(parts: DataFrame) -> DataFrame:
    """(key, numbers) with the arrays of each key added up; a task holds one array per key."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, numbers in zip(batch["key"], batch["numbers"]):
                total[key] = total[key] + numbers if key in total else numbers
        if total:
            yield pd.DataFrame({"key": list(total), "numbers": list(total.values())})

    return parts.repartition("key").mapInPandas(add, parts.schema)


def fit_whitening(vectors: DataFrame, *, vector_col: str = "embedding") -> Whitening:
    """Fit on all vectors of the most frequent size, the larger of several such sizes.

    Vectors that are null, empty or hold null or non-finite numbers are left out. Repeated
    rows count as often as they come. Without any vector the result has no components.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(vector.alias("vector")).where(usable(F.col("vector")) & (F.size("vector") > 0))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, same in batch.groupby(batch["vector"].map(len))["vector"]:
                total[size] = total.get(size, 0) + np.r_[len(same), np.stack(same).sum(axis=0)]
        if total:
            yield pd.DataFrame({"key": list(total), "numbers": list(total.values())})

    shape = "key long, numbers array<double>"
    common = _summed(rows.mapInPandas(sums, shape)).orderBy(F.desc(F.element_at("numbers", 1)), F.desc("key")).first()
    if common is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    size, (count, *total) = common
    centre = np.array(total) / count

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matrix = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"]) - centre
                matrix += x.T @ x
        yield pd.DataFrame({"key": np.arange(size), "numbers": list(matrix)})

    parts = _summed(rows.where(F.size("vector") == size).mapInPandas(products, shape)).collect()  # one row per dimension
    covariance = np.array([r["numbers"] for r in sorted(parts)]) / count
    variance, axes = refined_eigenvectors((covariance + covariance.T) / 2)
    return Whitening(int(count), np.array(total), np.maximum(variance, 0), axes)


def with_whitened(vectors: DataFrame, model: Whitening, *, components: int, vector_col: str = "embedding", name: str = "whitened") -> DataFrame:
    """``vectors`` with ``name``: an array of the first ``components`` whitened coordinates, or all if there are fewer.

    It is NULL for vectors that a fit leaves out and for those of another size than the
    fitted ones. Components without spread are 0. A column called ``name`` is replaced.
    """
    known = vectors.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def turn(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            some = batch[batch.notna()]
            done = iter(known.value.apply(np.stack(some), components) if len(some) else ())
            yield pd.Series([None if v is None else next(done) for v in batch], dtype=object)

    vector = F.col(vector_col).cast("array<double>")
    fitting = usable(vector) & (F.size(vector) == len(model.total)) & F.lit(model.count > 0)
    return vectors.withColumn(name, turn(F.when(fitting, vector)))
