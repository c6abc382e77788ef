"""Anomaly-detection jobs over raw connection records.

Each ``run_*`` function is one job: it takes a session and the folder holding
the landing tables (``conn_log.parquet``) and returns a DataFrame. Jobs that
save models or tables write to a fresh folder under the session's shared
root (see ``orbweaver.session``).

The path of every job: validate lines (``sources.connections``) -> features
(``operators.features``) -> k-means (``operators.clustering``) -> scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbweaver.functions.vectors import double_array_literal, euclidean_distance
from orbweaver.operators import clustering as C
from orbweaver.operators import features as FE
from orbweaver.operators.kmeans_runs import fit_runs
from orbweaver.session import new_run_dir
from orbweaver.sources import connections as SC
from orbweaver.sources.tables import read_table
from orbweaver.sources.text import LONG_SEPARATOR, scan_lines, write_lines

SEED = 42


# ---------------------------------------------------------------- inputs

def load_conn_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "conn_log")


def valid_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid connection records, each ``rec_id`` once (lazy)."""
    return SC.valid_connections(load_conn_log(spark, base_dir))


def _save_text(spark: SparkSession, text: str, path: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _load_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r["value"] for r in spark.read.text(path).collect())


def save_centers(spark: SparkSession, rows: list[tuple], path: str) -> None:
    """Write centres as ``(k, run, cluster, center)`` rows."""
    schema = T.StructType([
        T.StructField("k", T.IntegerType()), T.StructField("run", T.IntegerType()),
        T.StructField("cluster", T.IntegerType()), T.StructField("center", T.ArrayType(T.DoubleType())),
    ])
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def _center_rows(k: int, run: int, centers: C.Centers) -> list[tuple]:
    return [(k, run, i, list(map(float, c))) for i, c in enumerate(centers)]


# ---------------------------------------------------------------- ingest and counts

def run_ingest_connections(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, drop replays, quarantine bad lines; return the written typed table."""
    out_dir = out_dir or new_run_dir(spark, "ingest_connections")
    report = SC.ingest_connection_table(spark, load_conn_log(spark, base_dir), out_dir)
    _save_text(spark, str(report), f"{out_dir}/report")
    return spark.read.parquet(report.valid_path)


def connection_label_counts(valid: DataFrame) -> DataFrame:
    """``(label, n)``, most frequent first, ties by label."""
    return (valid.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("label").asc()))


def run_connection_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per label, most frequent first, over valid records (labels compared as written)."""
    return connection_label_counts(valid_records(spark, base_dir))


def run_export_connection_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid records as 42-field text lines to a new folder and parse them back.

    Lines go to ``{out_dir}/lines``. Records with a line feed inside a text field go to
    ``{out_dir}/broken_lines``, where a record separator stands before each line's end.
    """
    out_dir = out_dir or new_run_dir(spark, "export_connection_lines")
    valid = valid_records(spark, base_dir)
    line, broken = SC.render_connection_line(valid), SC.holds_line_feed(valid)
    write_lines(valid.filter(~broken), f"{out_dir}/lines", line)
    write_lines(valid.filter(broken), f"{out_dir}/broken_lines", line, separator=LONG_SEPARATOR)
    back = scan_lines(spark, f"{out_dir}/lines").union(scan_lines(spark, f"{out_dir}/broken_lines", LONG_SEPARATOR))
    back = back.withColumnRenamed("value", "line")
    return SC.typed_valid(back).select("protocol", "service", "tcp_state", "label", "features")


# ---------------------------------------------------------------- features

def run_numeric_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 38 numbers of each valid record as one vector, categories dropped, label set aside."""
    return FE.numeric_features(valid_records(spark, base_dir))


def run_category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct protocol, service and tcp_state values numbered from 0 in code-point order."""
    return FE.category_index(valid_records(spark, base_dir))


def run_one_hot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category replaced in place by a full-width 0/1 block over its vocabulary."""
    valid = valid_records(spark, base_dir)
    return FE.one_hot_features(valid, FE.collect_vocabulary(FE.category_counts(valid)))


def run_feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-position count, mean and population deviation of the numeric vectors."""
    stats = FE.compute_feature_stats(FE.numeric_features(valid_records(spark, base_dir)), SC.N_NUMERIC)
    return FE.feature_stats_frame(spark, stats)


def standardized_points(spark: SparkSession, base_dir: str) -> tuple[DataFrame, FE.FeatureStats, DataFrame]:
    """Persisted numeric points, their statistics, and the standardized points (lazy)."""
    points = C.persisted(FE.numeric_features(valid_records(spark, base_dir)))
    stats = FE.compute_feature_stats(points, SC.N_NUMERIC)
    return points, stats, FE.standardize_features(points, stats)


def run_standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric vectors as z-scores (population deviation; x - mean where the deviation is 0)."""
    points = FE.numeric_features(valid_records(spark, base_dir))
    stats = FE.compute_feature_stats(points, SC.N_NUMERIC)
    return FE.standardize_features(points, stats)


def run_distance_to_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each record's raw vector to the mean vector: a model-free outlier score."""
    points = FE.numeric_features(valid_records(spark, base_dir))
    stats = FE.compute_feature_stats(points, SC.N_NUMERIC)
    mean = double_array_literal(stats.means)
    return points.select("rec_id", euclidean_distance("features", mean).alias("distance"))


def build_encoded_standardized(spark: SparkSession, valid: DataFrame, out_dir: str) -> DataFrame:
    """One-hot encode and standardize; write vectors, vocabulary and statistics.

    Returns the written vector table read back, so later fits start from a
    cut lineage. The saved vocabulary makes later records encode the same way;
    an unseen category value fails the encoding.
    """
    valid = C.persisted(valid)
    try:
        counts = C.persisted(FE.category_counts(valid))
        vocab = FE.collect_vocabulary(counts)
        counted = {(r["column"], r["value"]): r["n"] for r in counts.collect()}
        counts.unpersist()
        stats = FE.encoded_stats(FE.compute_feature_stats(valid, SC.N_NUMERIC), counted, vocab)
        FE.standardize_features(FE.one_hot_features(valid, vocab), stats).write.mode("overwrite").parquet(f"{out_dir}/vectors")
        _save_text(spark, vocab.to_json(), f"{out_dir}/vocabulary")
        _save_text(spark, stats.to_json(), f"{out_dir}/stats")
    finally:
        valid.unpersist()
    return spark.read.parquet(f"{out_dir}/vectors")


def load_encoding(spark: SparkSession, out_dir: str) -> tuple[FE.Vocabulary, FE.FeatureStats]:
    """The vocabulary and statistics saved by ``build_encoded_standardized``."""
    return (FE.Vocabulary.from_json(_load_text(spark, f"{out_dir}/vocabulary")),
            FE.FeatureStats.from_json(_load_text(spark, f"{out_dir}/stats")))


def run_encoded_standardized_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-hot encoded, standardized vectors, written with their vocabulary and statistics."""
    out_dir = out_dir or new_run_dir(spark, "encoded_standardized_features")
    return build_encoded_standardized(spark, valid_records(spark, base_dir), out_dir)


def run_unseen_category_values(spark: SparkSession, base_dir: str, cutoff: str = "2026-03-08 00:00:00") -> DataFrame:
    """Category values of new records (event_time >= cutoff) absent from earlier records.

    The known vocabulary is the set of values of records before the
    cutoff; records without event_time belong to neither side.
    """
    # Replays are identical copies, so filtering before they are dropped gives
    # the same rows and lets the null test reach the Parquet scan.
    raw = load_conn_log(spark, base_dir).filter(F.col("event_time").isNotNull())
    valid = SC.valid_connections(raw)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    stacked = valid.select("rec_id", (F.col("event_time") >= cut).alias("is_new"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in SC.CATEGORY_COLUMNS
    ])).alias("cv")).select("rec_id", "is_new", "cv.column", "cv.value")
    per_value = stacked.groupBy("column", "value").agg(
        F.count(F.when(F.col("is_new"), 1)).alias("n"),
        F.count(F.when(~F.col("is_new"), 1)).alias("n_ref"),
        F.min(F.when(F.col("is_new"), F.col("rec_id"))).alias("first_rec_id"))
    return (per_value.filter((F.col("n") > 0) & (F.col("n_ref") == 0))
            .select("column", "value", F.col("n").cast("bigint"), "first_rec_id"))


# ---------------------------------------------------------------- repeatable k-means

def run_kmeans_lloyd(spark: SparkSession, base_dir: str, k: int = 10, rounds: int = 3) -> DataFrame:
    """k-means on standardized vectors from the k lowest-rec_id records, fixed rounds."""
    points, _, std = standardized_points(spark, base_dir)
    try:
        std = C.persisted(std)
        start = C.first_k_centers(std, k)
        final = C.lloyd(std, [start], rounds)[0]
        sizes = C.cluster_sizes(std, final)
        rows = [(i, c, sizes[i]) for i, c in enumerate(final)]
        std.unpersist()
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "cluster int, center array<double>, n bigint")


def run_kmeans_best_of_runs(spark: SparkSession, base_dir: str, k: int = 10, runs: int = 2,
                            rounds: int = 3) -> DataFrame:
    """Several repeatable starts (run r from the records ranked r*k+1..r*k+k); keep the cheapest."""
    points, _, std = standardized_points(spark, base_dir)
    try:
        std = C.persisted(std)
        starts = [C.first_k_centers(std, k, offset=r * k) for r in range(runs)]
        finals = C.lloyd(std, starts, rounds)
        costs = C.costs_of_runs(std, finals)
        best = min(range(runs), key=lambda r: (costs[r], r))
        rows = [(best, i, c, costs[best]) for i, c in enumerate(finals[best])]
        std.unpersist()
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "run int, cluster int, center array<double>, cost double")


# ---------------------------------------------------------------- MLlib k-means jobs

def fit_k2(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, C.KMeansFit]:
    """The first clustering job: k = 2 on raw numeric vectors; model and centres saved."""
    points = C.persisted(FE.numeric_features(valid_records(spark, base_dir)))
    fit = C.fit_kmeans(C.as_vectors(points), 2, 20, 1e-4, SEED)
    fit.model.write().overwrite().save(f"{out_dir}/model")
    save_centers(spark, _center_rows(2, 0, fit.centers), f"{out_dir}/centers")
    return points, fit


def run_kmeans_k2_centers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """First clustering job: k = 2 on raw vectors; centres (saved) and how many points each holds."""
    out_dir = out_dir or new_run_dir(spark, "kmeans_k2")
    points, fit = fit_k2(spark, base_dir, out_dir)
    try:
        sizes = C.cluster_sizes(points, fit.centers)
    finally:
        points.unpersist()
    rows = [(i, c, sizes[i]) for i, c in enumerate(fit.centers)]
    return spark.createDataFrame(rows, "cluster int, center array<double>, n bigint")


def load_centers(spark: SparkSession, path: str) -> C.Centers:
    """Centres written by ``save_centers``, by cluster number."""
    return [list(r["center"]) for r in spark.read.parquet(path).orderBy("cluster").collect()]


def run_kmeans_k2_label_crosstab(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                 model_dir: str | None = None) -> DataFrame:
    """Known labels counted inside each of the two clusters of the first clustering job.

    ``model_dir`` is the ``out_dir`` of an earlier ``run_kmeans_k2_centers``, whose centres are
    then used; without it the job fits them first.
    """
    if model_dir:
        points = FE.numeric_features(valid_records(spark, base_dir))
        return C.cluster_label_counts(C.assign(points, load_centers(spark, f"{model_dir}/centers")))
    out_dir = out_dir or new_run_dir(spark, "kmeans_k2")
    points, fit = fit_k2(spark, base_dir, out_dir)
    try:
        rows = C.cluster_label_counts(C.assign(points, fit.centers)).collect()
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "cluster int, label string, n bigint").orderBy("cluster", "label")


def k_sweep(spark: SparkSession, points: DataFrame, ks: Sequence[int], runs: int, max_iter: int, tol: float,
            out_dir: str, with_entropy: bool = False, seed: int = SEED,
            release_between: bool = False) -> list[dict]:
    """For each k: ``runs`` starts, keep the one with the lowest cost, score it, save its centres.

    Scores are recomputed from the kept centres with plain distances. All starts of a
    sweep share their scans. With ``release_between`` only those of one k do, and the
    vectors are persisted for them and released before the next k.
    """
    label = "label" if with_entropy else None
    results = []
    for group in [[k] for k in ks] if release_between else [list(ks)]:
        vectors = C.persisted(points)
        try:
            fits = fit_runs(vectors, [(k, seed + r) for k in group for r in range(runs)], max_iter, tol)
            for i, k in enumerate(group):
                best = min(fits[i * runs:(i + 1) * runs], key=lambda fit: fit.cost)
                scores = C.score_clustering(vectors, best.centers, label=label)
                save_centers(spark, _center_rows(k, best.seed - seed, best.centers), f"{out_dir}/centers_k{k}")
                results.append({"k": k, "n_centers": len(best.centers), "cost": best.cost, **scores})
        finally:
            vectors.unpersist()
    return results


def run_k_sweep_raw(spark: SparkSession, base_dir: str, ks: Sequence[int] = (10, 20, 30),
                    out_dir: str | None = None) -> DataFrame:
    """One fit per k on raw vectors, scored by mean distance to the nearest centre."""
    out_dir = out_dir or new_run_dir(spark, "k_sweep_raw")
    points = FE.numeric_features(valid_records(spark, base_dir))
    res = k_sweep(spark, points, ks, 1, 20, 1e-4, out_dir)
    return spark.createDataFrame([(r["k"], r["mean_distance"]) for r in res], "k int, score double")


def run_k_sweep_restarts(spark: SparkSession, base_dir: str, ks: Sequence[int] = (30,), runs: int = 10,
                         out_dir: str | None = None) -> DataFrame:
    """Raw vectors, ten starts per k and tolerance 1e-6; the cheapest start is scored."""
    out_dir = out_dir or new_run_dir(spark, "k_sweep_restarts")
    points = FE.numeric_features(valid_records(spark, base_dir))
    res = k_sweep(spark, points, ks, runs, 20, 1e-6, out_dir)
    return spark.createDataFrame([(r["k"], r["mean_distance"]) for r in res], "k int, score double")


def run_k_sweep_standardized(spark: SparkSession, base_dir: str, ks: Sequence[int] = (60,), runs: int = 10,
                             out_dir: str | None = None) -> DataFrame:
    """Standardized raw vectors, ten starts per k and tolerance 1e-6."""
    out_dir = out_dir or new_run_dir(spark, "k_sweep_standardized")
    points, _, std = standardized_points(spark, base_dir)
    try:
        std.write.mode("overwrite").parquet(f"{out_dir}/vectors")
    finally:
        points.unpersist()
    res = k_sweep(spark, spark.read.parquet(f"{out_dir}/vectors"), ks, runs, 20, 1e-6, out_dir)
    return spark.createDataFrame([(r["k"], r["mean_distance"]) for r in res], "k int, score double")


def _encoded_sweep(spark: SparkSession, base_dir: str, job: str, ks, runs, tol, with_entropy, out_dir,
                   release_between: bool = False):
    out_dir = out_dir or new_run_dir(spark, job)
    vectors = build_encoded_standardized(spark, valid_records(spark, base_dir), out_dir)
    return k_sweep(spark, vectors, ks, runs, 20, tol, out_dir, with_entropy=with_entropy,
                   release_between=release_between)


def run_k_sweep_encoded(spark: SparkSession, base_dir: str, ks: Sequence[int] = (30,), runs: int = 10,
                        out_dir: str | None = None) -> DataFrame:
    """One-hot encoded, standardized vectors; ten starts, tolerance 1e-6; mean distance."""
    res = _encoded_sweep(spark, base_dir, "k_sweep_encoded", ks, runs, 1e-6, False, out_dir)
    return spark.createDataFrame([(r["k"], r["mean_distance"]) for r in res], "k int, score double")


def run_k_sweep_entropy(spark: SparkSession, base_dir: str, ks: Sequence[int] = (30,), runs: int = 10,
                        out_dir: str | None = None) -> DataFrame:
    """Encoded vectors, ten starts, tolerance 1e-4; weighted label entropy of the clusters."""
    res = _encoded_sweep(spark, base_dir, "k_sweep_entropy", ks, runs, 1e-4, True, out_dir)
    return spark.createDataFrame([(r["k"], r["entropy"]) for r in res], "k int, score double")


def run_k_sweep_report(spark: SparkSession, base_dir: str, ks: Sequence[int] = (30, 60, 90, 120, 150),
                       runs: int = 10, out_dir: str | None = None) -> DataFrame:
    """One shared sweep reporting both mean distance and weighted entropy per k."""
    res = _encoded_sweep(spark, base_dir, "k_sweep_report", ks, runs, 1e-4, True, out_dir, release_between=True)
    rows = [(r["k"], r["n_centers"], r["mean_distance"], r["entropy"]) for r in res]
    return spark.createDataFrame(rows, "k int, n_centers int, mean_distance double, entropy double")


# ---------------------------------------------------------------- end-to-end anomaly job

def anomaly_report(spark: SparkSession, conn_log: DataFrame, k: int = 10, n: int = 20,
                   out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Standardize, fit k-means, save the model, and rank the ``n`` farthest records.

    Saves ``stats`` (pos, n, mean, std) and ``centers`` (cluster, center) under
    ``out_dir``; ``score_connections`` loads them to score later records.
    """
    out_dir = out_dir or new_run_dir(spark, "anomaly_report")
    points = C.persisted(FE.numeric_features(SC.valid_connections(conn_log)))
    try:
        stats = FE.compute_feature_stats(points, SC.N_NUMERIC)
        # not persisted: the fit keeps its own copy of the vectors, in the form it needs
        std = FE.standardize_features(points, stats)
        fit = C.fit_kmeans(C.as_vectors(std), k, 20, 1e-4, seed)
        FE.feature_stats_frame(spark, stats).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/stats")
        C.centers_frame(spark, fit.centers).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/centers")
        ranked = C.top_anomalies(C.assign(std, fit.centers), n)
        rows = ranked.select("rank", "rec_id", "label", "cluster", "distance").collect()
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "rank int, rec_id bigint, label string, cluster int, distance double")


def run_anomaly_report(spark: SparkSession, base_dir: str, k: int = 10, n: int = 20,
                       out_dir: str | None = None) -> DataFrame:
    """End-to-end anomaly job over the folder's connection table; see ``anomaly_report``."""
    return anomaly_report(spark, load_conn_log(spark, base_dir), k, n, out_dir)


def load_model(spark: SparkSession, model_dir: str) -> tuple[FE.FeatureStats, C.Centers]:
    """Statistics and centres saved by ``anomaly_report``."""
    stats_rows = spark.read.parquet(f"{model_dir}/stats").orderBy("pos").collect()
    center_rows = spark.read.parquet(f"{model_dir}/centers").orderBy("cluster").collect()
    stats = FE.FeatureStats(int(stats_rows[0]["n"]) if stats_rows else 0,
                            [float(r["mean"]) for r in stats_rows], [float(r["std"]) for r in stats_rows])
    return stats, [list(map(float, r["center"])) for r in center_rows]


def score_connections(spark: SparkSession, conn_log: DataFrame, model_dir: str, out_path: str) -> DataFrame:
    """Score every valid record against a saved model; write and return the scores."""
    stats, centers = load_model(spark, model_dir)
    points = SC.valid_connections(conn_log).select("rec_id", "event_time", "label", "features")
    scored = C.assign(FE.standardize_features(points, stats), centers)
    (scored.select("rec_id", "event_time", "label", "cluster", "distance")
     .write.mode("overwrite").parquet(out_path))
    return spark.read.parquet(out_path)


def run_score_connections(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score with a saved model; without one, fit and save it first with ``anomaly_report``."""
    out_dir = new_run_dir(spark, "score_connections")
    if model_dir is None:
        model_dir = f"{out_dir}/model"
        run_anomaly_report(spark, base_dir, out_dir=model_dir)
    return score_connections(spark, load_conn_log(spark, base_dir), model_dir, f"{out_dir}/scores")
