"""Column expressions over dense vectors stored as ``array<double>``.

Models (centres, means, deviations) are small and known on the driver, so they
enter the plan as literals: every row is scored where it lies, with no join
and no shuffle.

Nearest-centre search compares every row with every centre, k x width
operations per row. Spark's array lambdas are interpreted one element at a
time, so that search runs as an Arrow-batched pandas UDF instead: one matrix
product estimates the distances of a whole batch of rows to all centres, and
exact distances are taken only where the estimate leaves a doubt. Those are added
in position order, as in ``squared_distance``, so both give identical numbers.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDFs, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEAREST_TYPE = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("squared", T.DoubleType()),
])

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked_same_length(a: Column, b: Column) -> Column:
    """``a``, or a runtime error when ``a`` and ``b`` differ in length."""
    return F.when(F.size(a) == F.size(b), a).otherwise(
        F.raise_error(F.lit("vectors of unequal length")).cast("array<double>"))


def squared_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Sum of squared differences, added in position order."""
    a, b = _col(a), _col(b)
    diffs = F.zip_with(_checked_same_length(a, b), b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def euclidean_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Plain Euclidean distance; unequal lengths are an error, never truncated."""
    return F.sqrt(squared_distance(a, b))


def double_array_literal(values: Sequence[float]) -> Column:
    """A literal ``array<double>``, built from one SQL expression (one call, however long)."""
    return F.expr("array(" + ", ".join(f"{float(v)!r}D" for v in values) + ")").cast("array<double>")


def centers_literal(centers: Sequence[Sequence[float]]) -> Column:
    """A literal ``array<array<double>>`` of model centres."""
    inner = ["array(" + ", ".join(f"{float(v)!r}D" for v in c) + ")" for c in centers]
    return F.expr("array(" + ", ".join(inner) + ")").cast("array<array<double>>")


def matrix_of(vectors: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists, none of them null, as the rows of a matrix."""
    width = len(vectors[0]) if len(vectors) else 0
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(vectors) and (vectors.value_lengths().to_numpy() != width).any():
        raise ValueError("vectors of unequal length")
    return values.reshape(len(vectors), width)


def nearest_batch(rows: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the closest centre (first on ties) and its squared distance, per row."""
    if not len(rows):
        return np.zeros(0, np.int64), np.zeros(0)
    best = nearest_index(rows, centers)
    return best, _squared(rows, centers[best])


def nearest_index(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Index of the closest centre (first on ties) per row.

    A matrix product estimates all distances, in single precision first. Only rows for which the
    error bound leaves more than one centre are estimated again in double precision, and only those
    that are still in doubt are compared with every centre exactly.
    """
    best, unclear = _estimated(rows, centers, np.float32)
    if len(unclear):
        best[unclear], doubtful = _estimated(rows[unclear], centers, np.float64)
        unclear = unclear[doubtful]
    if len(unclear):
        best[unclear] = _squared(rows[unclear, None], centers[None]).argmin(axis=1)
    return best


def _estimated(rows: np.ndarray, centers: np.ndarray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The centre that seems closest to each row, and the rows where the estimate leaves a doubt."""
    with np.errstate(over="ignore", invalid="ignore"):  # too large for the type: no number, which leaves a doubt
        rows, centers = rows.astype(kind, copy=False), centers.astype(kind, copy=False)
        norms = np.einsum("ij,ij->i", centers, centers)
        unit = kind(4 * (rows.shape[1] + 4) * np.finfo(kind).eps)
        least = rows @ (-2 * centers.T)
        least += norms * (1 - unit)
        best = least.argmin(axis=1)
        most = least[np.arange(len(rows)), best] + 2 * unit * (norms[best] + np.einsum("ij,ij->i", rows, rows))
        return best, np.flatnonzero(np.count_nonzero(least <= most[:, None], axis=1) != 1)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis, added in position order."""
    if a.shape == b.shape and a.size:
        diff = a - b
        return np.cumsum(np.multiply(diff, diff, out=diff), axis=-1, out=diff)[..., -1].copy()  # row by row, as they lie in memory
    total = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]))
    for i in range(a.shape[-1]):
        diff = a[..., i] - b[..., i]
        total += diff * diff
    return total


def nearest_center_struct(features: ColumnOrName, centers: Sequence[Sequence[float]]) -> Column:
    """``struct(cluster, distance, squared)`` of the closest centre (ties to the lowest number)."""
    model = np.asarray(centers, dtype=np.float64)
    width = model.shape[1]

    @F.pandas_udf(NEAREST_TYPE)
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        present = vectors.notna().to_numpy()
        cluster = np.full(len(vectors), -1, dtype=np.int64)
        squared = np.full(len(vectors), np.nan)
        if present.any():
            kept = vectors[present]
            if (kept.map(len) != width).any():
                raise ValueError("vectors of unequal length")
            idx, best = nearest_batch(np.stack(kept.to_numpy()).astype(np.float64), model)
            cluster[present] = idx
            squared[present] = best
        out = pd.DataFrame({"cluster": pd.array(cluster, dtype="Int32"),
                            "distance": np.sqrt(squared), "squared": squared})
        out.loc[~present, "cluster"] = pd.NA
        return out

    return nearest(_col(features))


def nearest_center(features: ColumnOrName, centers: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """``(cluster, distance)``: index of the closest centre (ties to the lowest) and distance to it.

    Both columns come from one struct; select them from a column holding
    ``nearest_center_struct`` when both are needed, to search only once.
    """
    s = nearest_center_struct(features, centers)
    return s["cluster"], s["distance"]


def with_nearest_center(df, features: str, centers: Sequence[Sequence[float]],
                        cluster_col: str = "cluster", distance_col: str = "distance",
                        squared_col: str | None = None):
    """Add the nearest centre's index and the distance to it, from one search per row."""
    staged = df.withColumn("_nearest", nearest_center_struct(features, centers))
    out = staged.withColumn(cluster_col, F.col("_nearest.cluster"))
    out = out.withColumn(distance_col, F.col("_nearest.distance"))
    if squared_col:
        out = out.withColumn(squared_col, F.col("_nearest.squared"))
    return out.drop("_nearest")


def standardize(features: ColumnOrName, means: Sequence[float], stds: Sequence[float]) -> Column:
    """``(x - mean) / std`` per position, or ``x - mean`` where ``std`` is not positive."""
    mean_arr = double_array_literal(means)
    std_arr = double_array_literal(stds)
    feats = _checked_same_length(_col(features), mean_arr)

    def one(x, i):
        m = F.element_at(mean_arr, i + 1)
        s = F.element_at(std_arr, i + 1)
        return F.when(s > 0, (x - m) / s).otherwise(x - m)

    return F.transform(feats, one)


def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Dot product of two vectors of equal length."""
    a, b = _col(a), _col(b)
    prods = F.zip_with(_checked_same_length(a.cast("array<double>"), b.cast("array<double>")),
                       b.cast("array<double>"), lambda x, y: x * y)
    return F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v)
