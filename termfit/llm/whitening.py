"""Whitening vectors: uncorrelated components of unit variance.

The covariance comes from squares alone. The variance of the sum of two dimensions is that of
each plus twice their covariance, so the squared values of every dimension and of the sum of
every two dimensions are enough. They are added up as whole numbers in all partitions, hence
exactly and in any order, and the covariance matrix that they give is rounded only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from termfit.layout import run_dir, write_table
from termfit.llm.batches import slices

#: A vector's entry c is the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Entries of this size or more are as unusable as infinite ones.
TOO_LARGE = 2.0**40
#: Components whose share of the largest variance is below this carry only rounding errors.
LEAST_VARIANCE = 1e-11


def _usable(vector: Column, size: int) -> Column:
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE)
    return F.coalesce((F.size(vector) == size) & F.forall(vector, fits), F.lit(False))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """The whole numbers of a column of vectors that are ``size`` long."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat.reshape(-1, size) * SCALE).astype(np.int64) + SHIFT


def _exact(x: np.ndarray, most: int) -> np.ndarray:
    """``x`` as Python's unbounded numbers if any entry exceeds ``most``, else unchanged."""
    return x.astype(object) if len(x) and np.abs(x).max() > most else x


def squares(x: np.ndarray) -> np.ndarray:
    """Sums of squares of every column, then of the sum of every two columns.

    Exact for up to 4096 rows.
    """
    x = _exact(x, 2**24)
    sums = [(x * x).sum(0)]
    for i in range(x.shape[1] - 1):
        both = x[:, i : i + 1] + x[:, i + 1 :]
        sums.append((both * both).sum(0))
    return np.concatenate(sums)


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], size: int) -> list[int]:
    """``measure`` of all rows together: its numbers are added up by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in slices(batches, 4096):
            sums = measure(_matrix(part.column(0), size)).astype(object)
            total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))],
                names=["place", "total"],
            )

    made = vectors.select("v").mapInArrow(run, "place int, total decimal(38,0)")
    table = made.groupBy("place").agg(F.sum("total").cast("decimal(38,0)").alias("total")).orderBy("place")
    return [int(r.total) for r in table.collect()]


@dataclass
class Whitener:
    """``axes``: one column for each component, which maps centred vectors to whitened ones.

    ``centre + rest / n`` is the mean of the ``n`` fitted vectors.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, n: int, size: int, components: int) -> Whitener:
        """From the column ``v`` of ``n`` vectors that are all ``size`` long."""
        sums = _totals(vectors, lambda x: x.sum(0), size)
        centre = np.array([s // n for s in sums])
        rest = [s % n for s in sums]
        found = _totals(vectors, lambda x: squares(x - centre), size)
        # n * n times a variance is a whole number: the centre is off by rest / n.
        alone = [n * q - r * r for q, r in zip(found, rest)]
        covariance, place = np.diag([v / n**2 for v in alone]), size
        for i in range(size):
            for j in range(i + 1, size):
                both = n * found[place] - (rest[i] + rest[j]) ** 2
                covariance[i, j] = covariance[j, i] = (both - alone[i] - alone[j]) / (2 * n**2)
                place += 1
        values, axes = np.linalg.eigh(covariance)
        best = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_VARIANCE * values.max()]
        return cls(n, centre, np.array(rest), axes[:, best] / np.sqrt(values[best]), values[best] / np.trace(covariance))

    def apply(self, x: np.ndarray) -> tuple[list[int | None], np.ndarray]:
        """For each row its squared distance from the mean, times ``n`` squared, and its components.

        A distance beyond 64 bits is None.
        """
        y = x - self.centre
        apart = _exact(y, (2**62 // self.n)) * self.n - self.rest
        far = (_exact(apart, math.isqrt(2**62 // max(1, x.shape[1]))) ** 2).sum(1)
        return [int(d) if d < 2**63 else None for d in far], (y - self.rest / self.n) @ self.axes


def whiten(vectors: DataFrame, components: int = 8, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector's first ``components`` whitened components, fitted on all vectors.

    Returns a row for each vector and component: ``vec_id, component`` (from 1, by falling
    variance), ``n`` (vectors fitted), ``deviation`` (n squared times the squared distance from
    the mean), ``whitened``, ``explained`` (share of the whole variance) and ``identity_error``
    (how far the covariance of the whitened values is from the identity, measured on them).

    Vectors that are null or hold null, non-finite or huge entries take no part, nor do those
    whose length is not the most frequent one. Components without variance are left out, so
    equal vectors, like an empty table, give no rows. Repeated rows count each time.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "whitened")
    slim = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    sizes = slim.where("size(v) > 0").select(F.size("v").alias("size"), _usable(F.col("v"), F.size("v")).alias("ok"))
    sizes = sizes.where("ok").groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    kind = slim.schema["vec_id"].dataType.simpleString()
    result = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if sizes is None:
        return spark.createDataFrame([], result)
    size, n = sizes["size"], sizes["count"]
    usable = slim.where(_usable(F.col("v"), size))
    whitener = Whitener.fit(usable, n, size, components)
    width = len(whitener.explained)
    if not width:
        return spark.createDataFrame([], result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 4096):
            far, white = whitener.apply(_matrix(part.column(1), size))
            cuts = pa.array(np.arange(len(white) + 1, dtype=np.int32) * width)
            lists = pa.ListArray.from_arrays(cuts, pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(far, pa.int64()), lists], names=["vec_id", "deviation", "white"])

    white = write_table(usable.mapInArrow(run, f"vec_id {kind}, deviation long, white array<double>"), f"{folder}/white")
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    measured = white.agg(*[F.covar_pop(F.col("white")[i], F.col("white")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(measured, pairs))
    explained = F.array(*[F.lit(float(e)) for e in whitener.explained])
    return white.select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
