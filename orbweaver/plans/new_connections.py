"""Jobs that judge newly arrived connections by what earlier ones looked like.

Reference records (ingested before a cut-off) fix the encoding, the centres and
whatever else a model needs. All of it is saved, and new records are judged with the
loaded model only, so they never change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbweaver.operators import clustering as C
from orbweaver.operators import features as FE
from orbweaver.operators.ranking import weight_below
from orbweaver.plans.anomaly import (build_encoded_standardized, load_centers, load_encoding, save_centers, standardized_points,
                                     valid_records)
from orbweaver.session import new_run_dir
from orbweaver.sources.connections import CATEGORY_COLUMNS, N_NUMERIC

CUTOFF = "2026-03-08 00:00:00"
N_CENTERS = 10
NORMAL = "normal."


def _split(spark: SparkSession, base_dir: str, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Valid records ingested before the cut-off, and the others."""
    valid, is_new = valid_records(spark, base_dir), F.col("ingest_time") >= F.lit(cutoff).cast("timestamp_ntz")
    return valid.filter(~is_new), valid.filter(is_new)


def _save_first_centers(spark: SparkSession, points: DataFrame, path: str) -> None:
    centers = C.first_k_centers(points, N_CENTERS)
    save_centers(spark, [(len(centers), 0, i, c) for i, c in enumerate(centers)], path)


def _clock_hour(time: str) -> Column:
    """The wall-clock hour of a timestamp without time zone."""
    return F.col(time) - F.make_dt_interval(mins=F.minute(time), secs=F.expr(f"extract(SECOND FROM {time})"))


def unseen_categories(records: DataFrame, vocabulary: FE.Vocabulary) -> DataFrame:
    """``(run, column, value)`` of category values that the saved vocabulary lacks."""
    pairs = records.select("run", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])).alias("c")).select("run", "c.*").distinct()
    known = records.sparkSession.createDataFrame(
        [(c, v) for c in CATEGORY_COLUMNS for v in vocabulary.values[c]], "column string, value string")
    return pairs.join(known, ["column", "value"], "left_anti").select("run", "column", "value")


def run_score_new_records(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Encode new records with the saved encoding and score them against the saved centres.

    Records are scored in runs, one per clock hour of arrival. A run with a category value
    that the vocabulary lacks fails as a whole: it writes no scores, and
    ``{out_dir}/failed_runs`` names the column and value. Other runs go on.
    """
    out_dir = out_dir or new_run_dir(spark, "score_new_records")
    reference, new = _split(spark, base_dir, cutoff)
    _save_first_centers(spark, build_encoded_standardized(spark, reference, out_dir), f"{out_dir}/centers")

    vocabulary, stats = load_encoding(spark, out_dir)
    centers = load_centers(spark, f"{out_dir}/centers")
    columns = ("rec_id", "event_time", "label")
    if centers:
        new = new.withColumn("run", _clock_hour("ingest_time"))
        unseen_categories(new, vocabulary).write.parquet(f"{out_dir}/failed_runs")
        failed = spark.read.parquet(f"{out_dir}/failed_runs").select("run").distinct()
        # stored first, so that no value of a failed run ever reaches the encoding
        new.join(failed, "run", "left_anti").write.parquet(f"{out_dir}/accepted")
        encoded = FE.one_hot_features(spark.read.parquet(f"{out_dir}/accepted"), vocabulary, keep=columns)
        scored = C.assign(FE.standardize_features(encoded, stats), centers)
    else:
        scored = new.limit(0).withColumn("cluster", F.lit(0)).withColumn("distance", F.lit(0.0))
    scored.select(*columns, "cluster", "distance").write.parquet(f"{out_dir}/scores")
    return spark.read.parquet(f"{out_dir}/scores")


def run_triage_new_connections(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Sort new records into the regions of known traffic; those outside every region are unusual.

    A region is a cluster of reference records. It reaches as far as its farthest record and
    bears their most frequent label (ties to the smaller one).
    """
    out_dir = out_dir or new_run_dir(spark, "triage_new_connections")
    reference, new = _split(spark, base_dir, cutoff)
    points = C.persisted(FE.numeric_features(reference))
    try:
        stats = FE.compute_feature_stats(points, N_NUMERIC)
        standardized = FE.standardize_features(points, stats)
        FE.feature_stats_frame(spark, stats).write.parquet(f"{out_dir}/stats")
        _save_first_centers(spark, standardized, f"{out_dir}/centers")
        centers = load_centers(spark, f"{out_dir}/centers")
        if not centers:
            return spark.createDataFrame([], "rec_id bigint, cluster int, distance double, unusual boolean, region_label string")
        by_label = C.assign(standardized, centers).groupBy("cluster", "label").agg(
            F.count(F.lit(1)).alias("n"), F.max("distance").alias("reach"))
        by_label.groupBy("cluster").agg(F.max("reach").alias("reach"), F.min(F.struct(-F.col("n"), "label"))["label"].alias("meaning")).write.parquet(
            f"{out_dir}/regions")
    finally:
        points.unpersist()
    regions = F.broadcast(spark.read.parquet(f"{out_dir}/regions"))  # one row per centre at most
    placed = C.assign(FE.standardize_features(FE.numeric_features(new), stats), centers).join(regions, "cluster", "left")
    unusual = F.coalesce(F.col("distance") > F.col("reach"), F.lit(True))
    return placed.select("rec_id", "cluster", "distance", unusual.alias("unusual"), F.when(~unusual, F.col("meaning")).alias("region_label"))


def run_attack_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How reliably each attack's records lie farther from all clusters than normal ones: an AUC per label."""
    points, _, standardized = standardized_points(spark, base_dir)
    try:
        centers = C.first_k_centers(standardized, N_CENTERS)
        path = new_run_dir(spark, "attack_separation")
        if centers:
            C.assign(standardized, centers).select("label", "distance").write.parquet(path)
    finally:
        points.unpersist()
    if not centers:
        return spark.createDataFrame([], "label string, n bigint, auc double")
    normal = F.col("label") == NORMAL
    scores = spark.read.parquet(path).groupBy("distance", "label").agg(F.count(F.lit(1)).alias("n"))
    below = weight_below(scores.select("distance", F.when(normal, F.col("n")).otherwise(0).alias("normals")), "distance", "normals")
    n_normal = int(below.agg(F.sum("weight")).first()[0] or 0)
    found = scores.filter(~normal).join(below.select("distance", "below"), "distance").groupBy("label").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n").cast("double") * F.col("below")) / F.sum("n") / F.lit(float(n_normal or 1))).alias("auc"))
    return found.filter(F.lit(n_normal > 0))
