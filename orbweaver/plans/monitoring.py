"""Jobs that analysts and operators watch arriving connections with.

* ``attack_episodes``: floods of attack records as a timeline of episodes;
* ``explain_anomalies``: the features that make a record unusual;
* ``field_drift``: how far each input field has moved from earlier records;
* ``update_centers``: a k-means model that takes in one day after another.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbweaver.functions.vectors import double_array_literal
from orbweaver.operators import clustering as C
from orbweaver.operators import features as FE
from orbweaver.operators.ranking import running_total
from orbweaver.plans.anomaly import load_conn_log, valid_records
from orbweaver.plans.new_connections import CUTOFF, N_CENTERS
from orbweaver.session import new_run_dir, shared_root
from orbweaver.sources.connections import CATEGORY_FIELDS, N_NUMERIC, NUMERIC_FIELDS, valid_connections

NORMAL_LABELS = ("normal.", "normal")
CENTER_STATE = ("day date, cluster int, center array<double>, weight bigint, n bigint, "
                "first_day_n bigint, means array<double>, stds array<double>")


def attack_episodes(valid: DataFrame, pause_minutes: int = 30, normal: Sequence[str] = NORMAL_LABELS) -> DataFrame:
    """``(sensor, label, started_at, ended_at, n)``: attack records of one sensor and label, cut where
    more than ``pause_minutes`` pass without one.

    Records without event_time are left out; a null sensor is one sensor. Records of one clock slot
    as long as the pause always belong together, so they are counted before anything is sorted, and
    a flood costs no more than a trickle.
    """
    attacks = valid.where(F.col("event_time").isNotNull() & ~F.col("label").isin(*normal))
    slots = attacks.groupBy("sensor", "label", F.window("event_time", f"{pause_minutes} minutes").alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("sensor", "label").orderBy("first")
    pause = F.col("first") - F.lag("last").over(in_order)
    opens = F.coalesce(pause > F.make_dt_interval(mins=F.lit(pause_minutes)), F.lit(True)).cast("int")
    return slots.withColumn("opens", opens).withColumn("episode", F.sum("opens").over(in_order)).groupBy("sensor", "label", "episode").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n")).drop("episode")


def run_attack_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A timeline of attacks per collector instead of single records."""
    return attack_episodes(valid_records(spark, base_dir))


def explain_anomalies(valid: DataFrame, stats: FE.FeatureStats, centers: C.Centers, threshold: float, n: int = 3) -> DataFrame:
    """``(rec_id, rank, pos, value, above, share)``: for each record farther than ``threshold`` from its
    nearest centre, the ``n`` positions with the largest share of the squared distance.

    ``stats`` and ``centers`` are a saved model; the centres are standardized. ``value`` is the
    record's own number and ``above`` tells whether it exceeds the centre's. Ties go to the lower
    position; positions that add nothing to the distance are never listed.
    """
    if not centers:
        return valid.sparkSession.createDataFrame([], "rec_id bigint, rank int, pos int, value double, above boolean, share double")
    points = FE.standardize_features(valid.select("rec_id", F.col("features").alias("numbers"), "features"), stats)
    far = C.over_threshold(C.assign(points, centers), threshold)
    center = F.get(F.array(*[double_array_literal(c) for c in centers]), F.col("cluster"))
    gaps = F.zip_with("features", "center", lambda x, c: x - c)
    total = F.aggregate("gaps", F.lit(0.0), lambda sum_, gap: sum_ + gap * gap)
    shares = F.transform("gaps", lambda gap, i: F.struct((-gap * gap / F.col("total")).alias("order"), i.alias("pos"), (gap > 0).alias("above")))
    ranked = far.withColumn("center", center).withColumn("gaps", gaps).withColumn("total", total).select(
        "rec_id", "numbers", F.posexplode(F.slice(F.array_sort(shares), 1, n)).alias("rank", "part"))
    return ranked.where("part.order < 0").select(
        "rec_id", (F.col("rank") + 1).alias("rank"), F.col("part.pos").alias("pos"), F.get("numbers", F.col("part.pos")).alias("value"),
        F.col("part.above").alias("above"), (-F.col("part.order")).alias("share"))


def field_drift(valid: DataFrame, is_new: Column) -> DataFrame:
    """``(field, n_reference, n_new, drift)`` per input field: 0 where new and other records are alike, 1 where nothing is.

    For number fields it is the largest difference between the cumulative shares of the two sides
    (Kolmogorov-Smirnov), for category fields half the summed difference of the shares (total
    variation). Without records on either side there are no rows.

    One scan counts the distinct values. A value weighs the number of new records that hold it times
    all reference records, less the reverse. These whole numbers add up to zero over each field, so
    one running total over all fields in order gives every field's cumulative difference.
    """
    shared_root(valid.sparkSession)
    numbers = F.transform("features", lambda x, i: F.struct(
        F.get(F.array(*map(F.lit, NUMERIC_FIELDS)), i).alias("field"), x.alias("number"), F.lit(None).cast("string").alias("text")))
    texts = F.array(*[F.struct(F.lit(at).alias("field"), F.lit(None).cast("double").alias("number"), F.col(name).alias("text"))
                      for name, at in CATEGORY_FIELDS])
    values = valid.select(is_new.cast("int").alias("is_new"), F.explode(F.concat(numbers, texts)).alias("v")).groupBy(
        "v.field", "v.number", "v.text").agg(F.count(F.lit(1)).alias("n"), F.sum("is_new").alias("n_new")).checkpoint(eager=True)
    sizes = values.where(F.col("field") == NUMERIC_FIELDS[0]).agg(F.sum("n").alias("n"), F.sum("n_new").alias("n_new")).first()
    n_new, n_reference = sizes["n_new"] or 0, (sizes["n"] or 0) - (sizes["n_new"] or 0)

    def times(count: Column, n: int) -> Column:
        return count.cast("decimal(18,0)") * F.lit(n).cast("decimal(18,0)")

    weight = (times(F.col("n_new"), n_reference) - times(F.col("n") - F.col("n_new"), n_new)).cast("decimal(38,0)")
    weighted = values.withColumn("weight", weight)
    moved = running_total(weighted.where("number is not null"), "weight", "field", "number").groupBy("field").agg(
        F.max(F.abs("total")).cast("double").alias("most"))
    changed = weighted.where("text is not null").groupBy("field").agg((F.sum(F.abs("weight")).cast("double") / 2).alias("most"))
    return moved.union(changed).where(F.lit(n_new > 0 and n_reference > 0)).select(
        "field", F.lit(n_reference).cast("bigint").alias("n_reference"), F.lit(n_new).cast("bigint").alias("n_new"),
        (F.col("most") / F.lit(float(n_reference or 1)) / F.lit(float(n_new or 1))).alias("drift"))


def run_connection_drift(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Drift of each field between records ingested before the cut-off and the others."""
    return field_drift(valid_records(spark, base_dir), F.col("ingest_time") >= F.lit(cutoff).cast("timestamp_ntz"))


def _saved_state(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(CENTER_STATE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CENTER_STATE)


def _first_day(points: DataFrame) -> tuple[FE.FeatureStats, C.Centers, list[int]]:
    """Statistics, starting centres and how many points are nearest to each."""
    points = C.persisted(points)
    try:
        stats = FE.compute_feature_stats(points, N_NUMERIC)
        standardized = FE.standardize_features(points, stats)
        centers = C.first_k_centers(standardized, N_CENTERS)
        sizes = C.cluster_sizes(standardized, centers) if centers else {}
        return stats, centers, [sizes[i] for i in range(len(centers))]
    finally:
        points.unpersist()


def update_centers(raw: DataFrame, state_dir: str) -> DataFrame:
    """Fold each new day (by ingest_time) of raw connection lines into the saved centres.

    The first day fixes the scaling and the centres. A later day's points go to the nearest centre
    as it stood before that day, and the centre moves to the mean of all points it ever received.

    ``state_dir`` gets one file per day with all that the next day needs. It appears only when it is
    complete, so a run that was stopped, or that meets old days again, counts none twice. Each day
    reads its own records only. Returns ``(day, cluster, center, weight, n)`` of all days.
    """
    spark = raw.sparkSession
    saved = _saved_state(spark, state_dir)
    last = saved.agg(F.max("day")).first()[0]
    state = saved.where(F.col("day") == F.lit(last)).orderBy("cluster").collect() if last else []
    day = F.to_date("ingest_time")
    new = raw.select(day.alias("day")).distinct()
    for (date,) in (new.where(F.col("day") > F.lit(last)) if last else new).orderBy("day").collect():
        begin = dt.datetime.combine(date, dt.time())
        today = (F.col("ingest_time") >= F.lit(str(begin)).cast("timestamp_ntz")) & (
            F.col("ingest_time") < F.lit(str(begin + dt.timedelta(days=1))).cast("timestamp_ntz"))
        points = FE.numeric_features(valid_connections(raw.where(today)))
        if state:
            stats = FE.FeatureStats(state[0]["first_day_n"], state[0]["means"], state[0]["stds"])
            centers, weights = [r["center"] for r in state], [r["weight"] for r in state]
            received = C.sums_by_center(FE.standardize_features(points, stats), [np.array(centers)])
            sizes = [0] * len(centers)
            for _, cluster, n, sums in received:
                centers[cluster] = [(weights[cluster] * c + s) / (weights[cluster] + n) for c, s in zip(centers[cluster], sums.tolist())]
                weights[cluster] += n
                sizes[cluster] = n
        else:
            stats, centers, sizes = _first_day(points)
            weights = sizes
        if not sum(sizes):
            continue  # no valid record that day
        rows = [(date, i, list(c), w, n, stats.n, stats.means, stats.stds) for i, (c, w, n) in enumerate(zip(centers, weights, sizes))]
        state = spark.createDataFrame(rows, CENTER_STATE).coalesce(1)
        state.write.mode("append").parquet(state_dir)
        state = state.orderBy("cluster").collect()
    return _saved_state(spark, state_dir).select("day", "cluster", "center", "weight", "n")


def run_update_centers_daily(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Centres after each day of the connection table; give ``state_dir`` to go on from an earlier run."""
    return update_centers(load_conn_log(spark, base_dir), state_dir or new_run_dir(spark, "update_centers_daily"))
