"""Whitening embeddings: uncorrelated components of unit variance, strongest first.

Shifted Cholesky QR factors the centred vectors without holding them in one place. Each pass adds up the
Gram matrix of the rows in their tasks and takes its Cholesky factor on the driver; the next pass solves the rows
against that factor, which makes their columns more orthogonal. The first factor is taken of a slightly
shifted matrix, so that nearly dependent columns do not break it. The product R of the factors has the
singular values and directions of all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.corpus import read_table

#: Of a column's variance, what the first factorisation adds to keep it positive definite.
SHIFT = 1e-13
#: Columns that keep less than this of their length after the first pass depend on earlier ones.
DEPENDENT = 1e-4


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors like the ``n`` that it was learned from.

    ``directions`` has a column for each component: a unit eigenvector of the covariance, whose largest entry is
    positive. ``variances`` are their eigenvalues, falling, and ``total`` is the sum of all eigenvalues.
    ``identity_error`` is the largest difference between the whitened vectors' covariance and the identity.
    """

    n: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ (self.directions / np.sqrt(self.variances))


def all_finite(vector: Column | str) -> Column:
    """Whether an array of doubles is there and has finite numbers only."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.coalesce(~F.exists(vector, bad), F.lit(False))


def _sum_over(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows)``, a flat array, over all rows: tasks add up their own, Spark adds these cell by cell."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                column = batch.column(0)
                found = part(column.flatten().to_numpy().reshape(len(column), -1))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total)), "value": total})

    cells = vectors.mapInArrow(add_up, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.toPandas().sort_values("cell")["value"].to_numpy()  # as many as `part` returns


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The rows times the inverse of a triangular factor."""
    return np.linalg.solve(factor.T, rows.T).T


def learn_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening:
    """Learn the ``components`` strongest components of all vectors, in six passes over them.

    Null vectors and those with null or non-finite entries teach nothing, nor do those of another length than most
    (on a tie, the longer). Components without variance don't exist: there are fewer when the vectors are few or depend
    on each other, and none for an empty table. The driver holds a few square matrices of the vectors' length.
    """
    column = F.col(vector_col).cast("array<double>")
    rows = vectors.select(column.alias("vector")).filter(all_finite("vector"))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None or widths["width"] == 0:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    n, width = widths["count"], widths["width"]
    rows = rows.filter(F.size("vector") == width)

    def gram(transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def part(found: np.ndarray) -> np.ndarray:
            q = transform(found)
            return (q.T @ q).ravel()

        cells = _sum_over(rows, part)
        return cells.reshape(round(len(cells) ** 0.5), -1)

    first = rows.first()["vector"]  # close to the mean, so that large common offsets don't cost digits
    mean = first + _sum_over(rows, lambda found: (found - first).sum(axis=0)) / n
    products = gram(lambda found: found - mean)
    total = float(np.trace(products)) / n
    length = np.sqrt(np.diag(products))
    length = np.where(length > 1e-12 * np.abs(mean) * np.sqrt(n), length, np.inf)  # a constant column has no variance
    shifted = products / np.outer(length, length) + SHIFT * width * np.eye(width)
    solved = np.linalg.cholesky(shifted, upper=True)
    products = gram(lambda found: _solve((found - mean) / length, solved))
    kept = np.flatnonzero(np.diag(products) > DEPENDENT)
    if not len(kept):
        return Whitening(n, mean, np.zeros((width, 0)), np.zeros(0), total, 0.0)
    again = np.linalg.cholesky(products[np.ix_(kept, kept)], upper=True)
    products = gram(lambda found: _solve(_solve((found - mean) / length, solved)[:, kept], again))
    r = np.linalg.cholesky(products, upper=True) @ again @ (solved[kept] * np.where(np.isfinite(length), length, 0.0))

    _, spread, directions = np.linalg.svd(r / np.sqrt(n), full_matrices=False)
    strong = np.flatnonzero(spread > 1e-10 * spread[0])[:components]
    directions = directions[strong].T
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(strong))])
    learned = Whitening(n, mean, directions, spread[strong] ** 2, total, 0.0)
    error = np.abs(gram(learned.apply) / n - np.eye(len(strong))).max()
    return Whitening(n, mean, directions, learned.variances, total, float(error))


def whiten(vectors: DataFrame, learned: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add ``whitened``, an array with the value of each component, to every row.

    It is null for vectors that :func:`learn_whitening` would pass over. A column that already has that name is replaced.
    """
    @F.pandas_udf("array<double>")
    def project(batch: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(batch), dtype=object)
        known = [i for i, vector in enumerate(batch) if vector is not None]
        if known:
            out.iloc[known] = list(learned.apply(np.stack([batch.iloc[i] for i in known])))
        return out

    vector = F.col(vector_col).cast("array<double>")
    usable = F.when(all_finite(vector) & (F.size(vector) == len(learned.mean)) & (F.size(vector) > 0), vector)
    return vectors.withColumn("whitened", project(usable))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest components of every embedding, whose entries are first rounded down to 64ths.

    Beside each value stand the component's share of the variance and the vector's exact squared distance from the
    mean, times the number of vectors squared (null beyond a long).
    """
    stored = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("entry"))
    steps = stored.filter(all_finite("entry")).select(
        "vec_id", F.transform("entry", lambda c: F.floor(64 * c) + 1_000_000).alias("x"))
    learned = learn_whitening(steps, "x")
    exact = steps.agg(*(F.coalesce(F.sum(F.get("x", F.lit(i))), F.lit(0)).alias(f"s{i}") for i in range(len(learned.mean))), F.count("*"))
    *sums, n = exact.first()
    gaps = F.zip_with("x", F.lit(sums) if sums else F.expr("array()"), lambda x, s: (n * x - s).cast("decimal(19,0)"))
    squares = F.aggregate(gaps, F.lit(0).cast("decimal(38,0)"), lambda total, gap: (total + gap * gap).cast("decimal(38,0)"))
    shares = (learned.variances / learned.total).tolist() if len(learned.variances) else [0.0]
    return (whiten(steps.withColumn("deviation", squares.try_cast("long")), learned, "x")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("nth", "whitened"))
            .select("vec_id", (F.col("nth") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.lit(shares), "nth").alias("explained"), F.lit(learned.identity_error).alias("identity_error")))
