"""k-means clustering, cluster quality scores and anomaly ranking.

Centres are model-sized (k x width doubles) and live on the driver between
rounds, as in MLlib; everything that touches rows is a DataFrame job:

* ``lloyd``: repeatable k-means from chosen starting points. All runs advance
  together, one scan and one aggregate per round;
* ``fit_kmeans``: a single fit by MLlib; ``operators.kmeans_runs`` fits many
  starts and values of k together;
* ``assign``: nearest centre and plain Euclidean distance, row-local;
* ``cluster_label_counts``, ``cluster_entropy``, ``weighted_entropy``,
  ``mean_distance``: quality scores of a clustering;
* ``over_threshold``, ``top_anomalies``, ``top_anomalies_per_cluster``: the
  records far from every centre.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbweaver.functions.vectors import matrix_of, nearest_batch, nearest_center, nearest_index, with_nearest_center

Centers = list[list[float]]

CENTERS_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
])


def first_k_centers(points: DataFrame, k: int, key: str = "rec_id", offset: int = 0,
                    features: str = "features") -> Centers:
    """The feature vectors of the rows ranked ``offset+1 .. offset+k`` by ``key``.

    A top-k by key: each task keeps its own best ``offset + k`` rows, so only
    those reach the driver.
    """
    rows = (points.select(key, features).orderBy(F.col(key).asc()).limit(offset + k).collect())
    return [list(map(float, r[features])) for r in rows[offset:offset + k]]


def assign(points: DataFrame, centers: Centers, features: str = "features",
           cluster_col: str = "cluster", distance_col: str = "distance") -> DataFrame:
    """Add the nearest centre (ties to the lowest number) and the plain distance to it."""
    return with_nearest_center(points, features, centers, cluster_col, distance_col)


def _sums_per_task(batches: Iterator[pa.RecordBatch], runs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Of the points of one task: number and sum of those nearest each centre of every run."""
    sizes, sums = [np.zeros(len(run), np.int64) for run in runs], [np.zeros_like(run) for run in runs]
    for batch in batches:
        rows = matrix_of(batch.column(0))
        for run, size, total in zip(runs, sizes, sums) if len(rows) else ():
            cluster = nearest_index(rows, run)
            count = np.bincount(cluster, minlength=len(run))
            size += count
            filled = np.flatnonzero(count)
            total[filled] += np.add.reduceat(rows[np.argsort(cluster, kind="stable")], (np.cumsum(count) - count)[filled])
    yield _sum_rows((r, int(c), int(sizes[r][c]), sums[r][c]) for r in range(len(runs)) for c in np.flatnonzero(sizes[r]))


def _sum_rows(rows: Iterable[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        columns, (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.float64())))], ["run", "cluster", "n", "sums"])


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run and cluster, from those of all tasks."""
    total: dict[tuple[int, int], tuple[int, np.ndarray]] = {}
    for batch in batches:
        for run, cluster, n, sums in zip(*(batch.column(c).to_pylist() for c in range(3)), matrix_of(batch.column(3))):
            before = total.get((run, cluster), (0, 0.0))
            total[run, cluster] = before[0] + n, before[1] + sums
    yield _sum_rows((*key, n, sums) for key, (n, sums) in total.items())


def sums_by_center(points: DataFrame, runs: list[np.ndarray], features: str = "features") -> list[tuple[int, int, int, np.ndarray]]:
    """``(run, cluster, n, sum)`` of the points nearest each centre, for every run, in one scan.

    A task sends one row per centre, however many points it reads. A centre without points has no row.
    """
    schema = "run int, cluster int, n bigint, sums array<double>"
    parts = points.where(F.col(features).isNotNull()).select(features).mapInArrow(lambda batches: _sums_per_task(batches, runs), schema)
    table = parts.repartition("run", "cluster").mapInArrow(_added_up, schema).toArrow().combine_chunks()
    return list(zip(*(table[c].to_pylist() for c in range(3)), matrix_of(table[3].combine_chunks())))


def update_means(points: DataFrame, runs: list[np.ndarray], features: str = "features") -> list[np.ndarray]:
    """One Lloyd step for every run: each centre moves to the mean of the points nearest to it, or stays without any."""
    moved = [run.copy() for run in runs]
    for run, cluster, n, sums in sums_by_center(points, runs, features):
        moved[run][cluster] = sums / n
    return moved


def lloyd(points: DataFrame, starts: list[Centers], rounds: int, features: str = "features") -> list[Centers]:
    """Run Lloyd's k-means from each list of starting centres for ``rounds`` rounds.

    Each round assigns every point to its nearest centre (ties to the lowest
    number) and moves each centre to the mean of its points; a centre with no
    points stays put. All runs share one scan per round. The caller should
    persist ``points``, which is read once per round.
    """
    current = [np.array(run, dtype=np.float64) for run in starts]
    for _ in range(rounds):
        current = update_means(points, current, features)
    return [run.tolist() for run in current]


def cluster_sizes(points: DataFrame, centers: Centers, features: str = "features") -> dict[int, int]:
    """Number of points nearest each centre (every centre listed, possibly 0)."""
    cluster, _ = nearest_center(features, centers)
    rows = points.groupBy(cluster.alias("cluster")).count().collect()
    sizes = {i: 0 for i in range(len(centers))}
    sizes.update({r["cluster"]: int(r["count"]) for r in rows})
    return sizes


def kmeans_cost(points: DataFrame, centers: Centers, features: str = "features") -> float:
    """Sum over points of the squared distance to the nearest centre."""
    return costs_of_runs(points, [centers], features)[0]


def costs_of_runs(points: DataFrame, runs: list[Centers], features: str = "features") -> list[float]:
    """``kmeans_cost`` of several runs in one scan."""
    models = [np.array(run, dtype=np.float64) for run in runs]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = np.zeros(len(models))
        for batch in batches:
            rows = matrix_of(batch.column(0))
            costs += [nearest_batch(rows, model)[1].sum() if len(rows) else 0.0 for model in models]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(models)), pa.int32()), pa.array(costs)], ["run", "cost"])

    parts = points.where(F.col(features).isNotNull()).select(features).mapInArrow(summed, "run int, cost double")
    found = {row["run"]: row["cost"] for row in parts.groupBy("run").agg(F.sum("cost").alias("cost")).collect()}
    return [found.get(r, 0.0) for r in range(len(models))]


def centers_frame(spark: SparkSession, centers: Centers) -> DataFrame:
    return spark.createDataFrame([(i, list(map(float, c))) for i, c in enumerate(centers)], CENTERS_SCHEMA)


@dataclass
class KMeansFit:
    """Centres and training cost of one k-means fit."""

    k: int
    seed: int
    centers: Centers
    cost: float
    iterations: int = 0
    model: object = None
    extra: dict = field(default_factory=dict)


def as_vectors(points: DataFrame, features: str = "features", out: str = "vec") -> DataFrame:
    """Add an MLlib vector column for the fitting boundary."""
    from pyspark.ml.functions import array_to_vector
    return points.withColumn(out, array_to_vector(F.col(features)))


def fit_kmeans(vectors: DataFrame, k: int, max_iter: int = 20, tol: float = 1e-4, seed: int = 1,
               features_col: str = "vec") -> KMeansFit:
    """Euclidean k-means (MLlib, k-means|| start). Fewer than k centres may come back."""
    from pyspark.ml.clustering import KMeans
    model = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol=features_col,
                   predictionCol="_pred").fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    summary = model.summary
    return KMeansFit(k, seed, centers, float(summary.trainingCost), int(summary.numIter), model)


def cluster_label_counts(assigned: DataFrame) -> DataFrame:
    """``(cluster, label, n)`` for every observed pair, ordered by cluster then label."""
    return (assigned.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("cluster", "label"))


def cluster_entropy(counts: DataFrame) -> DataFrame:
    """``(cluster, n, entropy)`` from ``(cluster, label, n)``: ``-sum p ln p`` per cluster."""
    w = Window.partitionBy("cluster")
    with_total = counts.filter(F.col("n") > 0).withColumn("_tot", F.sum("n").over(w))
    p = F.col("n") / F.col("_tot")
    return (with_total.groupBy("cluster")
            .agg(F.first("_tot").alias("n"), (F.sum(-p * F.log(p)) + F.lit(0.0)).alias("entropy"))
            .select(F.col("cluster").cast("int"), F.col("n").cast("bigint"), "entropy"))


def weighted_entropy(entropies: DataFrame) -> DataFrame:
    """``(n, score)``: cluster entropies weighted by cluster size."""
    return entropies.agg(
        F.sum("n").cast("bigint").alias("n"),
        (F.sum(F.col("n") * F.col("entropy")) / F.sum("n")).alias("score"))


def score_clustering(points: DataFrame, centers: Centers, features: str = "features",
                     label: str | None = "label") -> dict:
    """Mean plain distance and, with labels, weighted label entropy, from one pass.

    Every point is assigned to its nearest centre by exact distance (ties to
    the lowest number), so the scores can be recomputed from the saved
    centres alone. One aggregate per (cluster, label) carries both the counts
    and the distance sums; only that k x labels table reaches the driver.
    """
    assigned = assign(points, centers, features)
    keys = ["cluster", label] if label else ["cluster"]
    cells = (assigned.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("dsum")).collect())
    n = sum(int(c["n"]) for c in cells)
    out = {"n": n, "mean_distance": (sum(float(c["dsum"]) for c in cells) / n) if n else 0.0}
    if label:
        per_cluster: dict[int, list[int]] = {}
        for c in cells:
            per_cluster.setdefault(c["cluster"], []).append(int(c["n"]))
        weighted = 0.0
        for counts in per_cluster.values():
            size = sum(counts)
            weighted += size * -sum((x / size) * math.log(x / size) for x in counts if x > 0)
        out["entropy"] = (weighted / n) + 0.0 if n else 0.0
    return out


def mean_distance(assigned: DataFrame) -> DataFrame:
    """``(n, score)``: number of points and mean plain distance to the nearest centre."""
    return assigned.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("distance").alias("score"))


def over_threshold(assigned: DataFrame, threshold: float) -> DataFrame:
    """Rows strictly farther than ``threshold`` from every centre."""
    return assigned.filter(F.col("distance") > F.lit(float(threshold)))


def top_anomalies(assigned: DataFrame, n: int, key: str = "rec_id") -> DataFrame:
    """The ``n`` rows farthest from their centre, ranked 1..n (ties by ``key``).

    ``orderBy().limit()`` plans as a per-task top-n, so only ``n`` rows per task
    move; the final numbering runs over those ``n`` rows alone.
    """
    top = assigned.orderBy(F.col("distance").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("distance").desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_anomalies_per_cluster(assigned: DataFrame, m: int, key: str = "rec_id") -> DataFrame:
    """Per cluster, the ``m`` rows farthest from its centre, ranked 1..m.

    The ``rank <= m`` filter over ``row_number`` lets Spark keep only the best
    ``m`` rows per cluster in each task before the shuffle, so a cluster that
    holds most of the rows costs no more than a small one.
    """
    w = Window.partitionBy("cluster").orderBy(F.col("distance").desc(), F.col(key).asc())
    return (assigned.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= m))


def anomaly_rates(assigned: DataFrame, threshold: float, by: Sequence[str]) -> DataFrame:
    """Per group: records, records strictly beyond ``threshold``, and their share."""
    flagged = (F.col("distance") > F.lit(float(threshold))).cast("int")
    return (assigned.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(flagged).cast("bigint").alias("n_anomalies"))
            .withColumn("rate", F.col("n_anomalies") / F.col("n")))


def cluster_profiles(assigned: DataFrame, width: int, features: str = "features") -> DataFrame:
    """``(cluster, n, top_label, top_share, mean)`` per non-empty cluster.

    ``top_label`` is the most frequent label (ties to the smaller label);
    ``mean`` is the per-position mean of the cluster's vectors. Two
    aggregates over the assigned rows, both combined map-side.
    """
    counts = assigned.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("_c"))
    top = counts.groupBy("cluster").agg(
        F.min_by(F.struct(-F.col("_c"), F.col("label")), F.struct(-F.col("_c"), F.col("label"))).alias("_t"),
        F.sum("_c").alias("_n"))
    means = assigned.groupBy("cluster").agg(
        *[F.avg(F.element_at(features, i + 1)).alias(f"m{i}") for i in range(width)])
    joined = top.join(means, "cluster")
    return joined.select(
        F.col("cluster").cast("int"), F.col("_n").cast("bigint").alias("n"),
        F.col("_t.label").alias("top_label"), (-F.col("_t.col1") / F.col("_n")).alias("top_share"),
        F.array(*[F.col(f"m{i}") for i in range(width)]).alias("mean"))


def persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)
