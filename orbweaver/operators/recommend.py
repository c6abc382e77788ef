"""Implicit-feedback recommendation: split, catalogue, baseline, ALS, AUC, top-n.

Inputs are canonical play lines ``(line_id, user, artist, plays)``. Scores are
DataFrames ``(user, artist, score)``, so the most-played baseline and ALS plug
into the same evaluation.

Per-user AUC is computed from counts per ``(user, score)`` instead of from
every (positive, negative) pair, and negative draws are seeded hashes of
``(user, attempt)`` rather than a per-partition random generator, so results
do not depend on partitioning and no pair product is ever built.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbweaver.functions.hashing import uniform, uniform_index
from orbweaver.functions.vectors import dot
from orbweaver.operators.factors import best_items
from orbweaver.operators.ranking import dense_index, nth_key, rank_in_group, weight_below
from orbweaver.session import shared_root

# Largest lookup table (rows) shipped whole to every task.
BROADCAST_ROWS = 2_000_000
# Random draws of one user that a task makes together.
ATTEMPTS_PER_CHUNK = 4096


def _maybe_broadcast(df: DataFrame, rows: int | None) -> DataFrame:
    return F.broadcast(df) if rows is not None and rows <= BROADCAST_ROWS else df


# ---------------------------------------------------------------- splits and catalogue

def holdout_split(lines: DataFrame, seed: int = 42, cv_fraction: float = 0.1, key: str = "line_id") -> DataFrame:
    """Add ``side``: 'cv' with probability ``cv_fraction``, else 'train', per line.

    The draw is a hash of ``(seed, key)``, so the same seed gives the same
    sides whatever the partitioning or cluster size.
    """
    u = uniform(seed, "split", key)
    return lines.withColumn("side", F.when(u < F.lit(1.0 - cv_fraction), F.lit("train")).otherwise(F.lit("cv")))


def distinct_items(lines: DataFrame, item: str = "artist") -> DataFrame:
    """``(item, idx)``: the catalogue, numbered 0..n-1 by ascending id."""
    return dense_index(lines.select(item), item, "idx").select(F.col(item).cast("int"), "idx")


def item_popularity(train: DataFrame) -> DataFrame:
    """``(artist, total)``: summed plays per artist (plays, not listeners)."""
    return train.groupBy("artist").agg(F.sum("plays").cast("double").alias("total"))


def user_item_sets(lines: DataFrame) -> DataFrame:
    """``(user, items, n_items)``: each user's distinct artists, ascending."""
    pairs = lines.select("user", "artist").distinct()
    return pairs.groupBy("user").agg(
        F.array_sort(F.collect_list("artist")).alias("items"),
        F.count(F.lit(1)).cast("int").alias("n_items"))


def take_users(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` lowest distinct user ids, ascending."""
    return lines.select("user").distinct().orderBy("user").limit(n)


# ---------------------------------------------------------------- scorers

def popularity_scores(pairs: DataFrame, train: DataFrame, catalogue_rows: int | None = None) -> DataFrame:
    """``(user, artist, score)``: the artist's total train plays, 0.0 when it has none."""
    totals = _maybe_broadcast(item_popularity(train), catalogue_rows)
    return (pairs.join(totals, "artist", "left")
            .select("user", "artist", F.coalesce(F.col("total"), F.lit(0.0)).alias("score")))


def score_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """``(user, artist, score)``: dot product of the factor vectors.

    Factors are ``(id, features)``. A pair whose user or artist has no factors
    is dropped, never scored as a missing value.
    """
    uf = user_factors.select(F.col("id").alias("user"), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col("id").alias("artist"), F.col("features").alias("_if"))
    return (pairs.join(uf, "user").join(itf, "artist")
            .select("user", "artist", dot("_uf", "_if").alias("score")))


def fit_als(train: DataFrame, rank: int = 10, max_iter: int = 5, reg: float = 0.01, alpha: float = 1.0,
            seed: int = 42):
    """Implicit-feedback ALS (Hu, Koren and Volinsky) on raw lines, duplicates unsummed."""
    from pyspark.ml.recommendation import ALS
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True,
              userCol="user", itemCol="artist", ratingCol="plays", coldStartStrategy="drop",
              seed=seed)
    return als.fit(train.select("user", "artist", F.col("plays").cast("float").alias("plays")))


def als_scores(model, pairs: DataFrame) -> DataFrame:
    """``(user, artist, score)`` predicted by ``model``; pairs it cannot score are dropped."""
    return (model.transform(pairs.select("user", "artist"))
            .select("user", "artist", F.col("prediction").cast("double").alias("score")))


def persistent_rdd_ids(spark: SparkSession) -> set[int]:
    """Ids of the RDDs currently persisted in this application."""
    return set(spark.sparkContext._jsc.getPersistentRDDs().keySet())


def release_factors_since(spark: SparkSession, before: set[int]) -> int:
    """Unpersist the factors of models that were fitted after ``before`` was taken."""
    persisted = spark.sparkContext._jsc.getPersistentRDDs()
    released = 0
    for rdd_id in list(persisted.keySet()):
        if rdd_id not in before and persisted.get(rdd_id).name() in ("userFactors", "itemFactors"):
            persisted.get(rdd_id).unpersist(False)
            released += 1
    return released


# ---------------------------------------------------------------- negatives and AUC

def negative_draw_index(seed: int, n_items: int, user: str = "user", attempt: str = "attempt") -> Column:
    """Catalogue index drawn at ``attempt`` for ``user``: uniform on [0, n_items), fixed by the seed."""
    return uniform_index(seed, "neg", n_items, F.col(user).cast("bigint"), F.col(attempt).cast("bigint"))


def _attempts(users: DataFrame, start: Column, end: Column, *kept: str) -> DataFrame:
    """One row per user and attempt from ``start`` up to ``end``.

    Attempts are dealt out in chunks, so a user with very many is spread over tasks.
    """
    chunks = users.select("user", *kept, end.alias("_end"), F.explode(F.sequence(start, end - 1, F.lit(ATTEMPTS_PER_CHUNK))).alias("_from"))
    last = F.least(F.col("_from") + ATTEMPTS_PER_CHUNK, F.col("_end")) - 1
    return chunks.repartition("user", "_from").select("user", *kept, F.explode(F.sequence(F.col("_from"), last)).alias("attempt"))


def sample_negatives(positives: DataFrame, items: DataFrame, n_items: int, seed: int = 42,
                     budget_scale: int = 2, budget_extra: int = 16) -> DataFrame:
    """``(user, attempt, artist)``: per user, random catalogue artists it has not played in ``positives``.

    ``m`` = the user's distinct positive artists. Attempt ``a`` draws index
    ``hash(seed, user, a) mod n_items`` uniformly with replacement; a draw
    among the user's positives is rejected. The first ``m`` accepted draws are
    kept, stopping after ``n_items`` attempts. Attempts are generated for a
    budget of ``min(n_items, budget_scale * m + budget_extra)`` first; users
    still short draw the remaining attempts, so the result equals drawing one
    at a time whatever the budget.
    """
    pos = positives.select("user", "artist").distinct()
    quota = pos.groupBy("user").agg(F.count(F.lit(1)).alias("m"))
    first_budget = F.least(F.lit(n_items), budget_scale * F.col("m") + budget_extra)
    catalogue = _maybe_broadcast(items.select(F.col("idx").cast("bigint").alias("_idx"), "artist"), n_items)

    def draws(attempts: DataFrame) -> DataFrame:
        picked = attempts.withColumn("_idx", negative_draw_index(seed, n_items))
        picked = picked.join(catalogue, "_idx").drop("_idx")
        return picked.join(pos, ["user", "artist"], "left_anti")

    if n_items <= 0:
        return positives.sparkSession.createDataFrame([], "user int, attempt int, artist int")
    shared_root(positives.sparkSession)
    first = _attempts(quota, F.lit(0), first_budget, "m")
    accepted = rank_in_group(draws(first), "user", "attempt").checkpoint(eager=True)
    counted = accepted.groupBy("user").agg(F.count(F.lit(1)).alias("_got"))
    short = (quota.join(counted, "user", "left")
             .withColumn("_got", F.coalesce("_got", F.lit(0)))
             .filter((F.col("_got") < F.col("m")) & (first_budget < F.lit(n_items))))
    if short.limit(1).count() > 0:
        rest = _attempts(short, first_budget, F.lit(n_items), "m", "_got")
        more = rank_in_group(draws(rest), "user", "attempt")
        more = more.withColumn("rank", F.col("rank") + F.col("_got")).drop("_got")
        accepted = accepted.unionByName(more)
    return (accepted.filter(F.col("rank") <= F.col("m"))
            .select(F.col("user").cast("int"), F.col("attempt").cast("int"), F.col("artist").cast("int")))


def _score_range(score: str) -> Column:
    """A whole number that never falls as the score rises; 64 of them span a doubling of the score."""
    s = F.col(score)
    return F.when(s == 0, 0).otherwise(F.signum(s) * F.floor((F.log2(F.abs(s)) + 1100) * 64)).cast("int")


def user_auc(pos_scores: DataFrame, neg_scores: DataFrame) -> DataFrame:
    """``(user, correct, total, auc)``: share of (positive, negative) pairs the positive wins strictly.

    Both inputs are ``(user, score)``, one row per positive or negative (repeats
    count). Users lacking either side drop out. Works from counts per
    ``(user, score)`` and running sums, never the pair product. The sums run inside
    ranges of scores first, so no user's scores are all sorted in one task.
    """
    marked = (pos_scores.select("user", "score", F.lit(1).alias("p"), F.lit(0).alias("g"))
              .unionByName(neg_scores.select("user", "score", F.lit(0).alias("p"), F.lit(1).alias("g"))))
    per = marked.groupBy("user", "score").agg(F.sum("p").alias("p"), F.sum("g").alias("g")).withColumn("range", _score_range("score"))
    inside = Window.partitionBy("user", "range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranges = per.withColumn("g_below", F.coalesce(F.sum("g").over(inside), F.lit(0))).groupBy("user", "range").agg(
        F.sum(F.col("p") * F.col("g_below")).alias("won"), F.sum("p").alias("p"), F.sum("g").alias("g"))
    lower = Window.partitionBy("user").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("g_below", F.coalesce(F.sum("g").over(lower), F.lit(0)))
    res = ranges.groupBy("user").agg(
        F.sum(F.col("won") + F.col("p") * F.col("g_below")).cast("bigint").alias("correct"),
        F.sum("p").cast("bigint").alias("_np"), F.sum("g").cast("bigint").alias("_ng"))
    return (res.filter((F.col("_np") > 0) & (F.col("_ng") > 0))
            .select(F.col("user").cast("int"), "correct", (F.col("_np") * F.col("_ng")).alias("total"),
                    (F.col("correct") / (F.col("_np") * F.col("_ng"))).alias("auc")))


def user_auc_all_negatives(pos_lines: DataFrame, catalogue_scores: DataFrame) -> DataFrame:
    """Per-user AUC against every catalogue artist the user has no positive line for.

    ``pos_lines`` is ``(user, artist, score)``, one row per positive line;
    ``catalogue_scores`` is ``(artist, score)`` for every catalogue artist.
    For a positive with score s, the negatives below it are the catalogue
    artists scoring below s minus the user's own positive artists scoring
    below s, so only per-score counts are needed.
    """
    catalogue_scores = catalogue_scores.select("artist", "score").checkpoint(eager=True)
    n_items = catalogue_scores.count()
    below_all = weight_below(catalogue_scores, "score").select("score", F.col("below").alias("_cat_below"))
    below_all = _maybe_broadcast(below_all, n_items)
    own = pos_lines.select("user", "artist", "score").distinct()
    own_counts = own.groupBy("user", "score").agg(F.count(F.lit(1)).alias("_c")).withColumn("_range", _score_range("score"))
    # a user's scores are summed up inside ranges first, so they are never all sorted in one task
    inside = Window.partitionBy("user", "_range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy("user").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = own_counts.groupBy("user", "_range").agg(F.sum("_c").alias("_n")).select(
        "user", "_range", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_lower"))
    own_below = own_counts.withColumn("_inside", F.coalesce(F.sum("_c").over(inside), F.lit(0))).join(ranges, ["user", "_range"]).select(
        "user", "score", (F.col("_inside") + F.col("_lower")).alias("_own_below"))
    n_own = own.groupBy("user").agg(F.count(F.lit(1)).alias("_n_own"))
    lines = pos_lines.groupBy("user", "score").agg(F.count(F.lit(1)).alias("_n_lines"))
    joined = lines.join(own_below, ["user", "score"]).join(below_all, "score")
    per_user = joined.groupBy("user").agg(
        F.sum(F.col("_n_lines") * (F.col("_cat_below") - F.col("_own_below"))).cast("bigint").alias("correct"),
        F.sum("_n_lines").cast("bigint").alias("_np"))
    with_neg = per_user.join(n_own, "user").withColumn("_ng", F.lit(n_items) - F.col("_n_own"))
    total = F.col("_np") * F.col("_ng")
    return (with_neg.filter(F.col("_ng") > 0)
            .select(F.col("user").cast("int"), "correct", total.cast("bigint").alias("total"),
                    (F.col("correct") / total).alias("auc")))


def mean_auc(per_user: DataFrame) -> DataFrame:
    """``(n_users, auc)``: unweighted mean of per-user AUC."""
    return per_user.agg(F.count(F.lit(1)).cast("bigint").alias("n_users"), F.avg("auc").alias("auc"))


def evaluate_scorer(cv: DataFrame, negatives: DataFrame, scorer) -> DataFrame:
    """Mean AUC of ``scorer`` (pairs -> scores) on held-out positives and drawn negatives."""
    pos = scorer(cv.select("user", "artist"))
    neg = scorer(negatives.select("user", "artist"))
    return mean_auc(user_auc(pos, neg))


# ---------------------------------------------------------------- top-n and export

def recommend_for_users(model, users: DataFrame, n: int) -> DataFrame:
    """``(user, rank, artist, score)``: top ``n`` artists per given user; played ones included."""
    wanted = users.select(F.col("user").alias("id")).distinct()
    return best_items(model.userFactors.join(wanted, "id", "left_semi"), model.itemFactors, n)


def recommend_for_all(model, n: int) -> DataFrame:
    """``(user, rank, artist, score)``: top ``n`` artists for every user the model knows."""
    return best_items(model.userFactors, model.itemFactors, n)


def user_top_items(lines: DataFrame, n: int = 10) -> DataFrame:
    """``(user, rank, artist, plays)``: each user's ``n`` most played artists, ties to the lower id.

    Plays are summed per (user, artist) with map-side partial aggregation;
    the ``rank <= n`` filter lets Spark keep only ``n`` rows per user and task
    before the shuffle, so a very active user costs no more than others.
    """
    totals = lines.groupBy("user", "artist").agg(F.sum("plays").cast("bigint").alias("plays"))
    w = Window.partitionBy("user").orderBy(F.col("plays").desc(), F.col("artist").asc())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n)
            .select(F.col("user").cast("int"), "rank", F.col("artist").cast("int"), "plays"))


def format_recommendations(recs: DataFrame) -> DataFrame:
    """``(user, line)``: ``user->artist,artist,...`` in rank order."""
    grouped = recs.groupBy("user").agg(F.array_sort(F.collect_list(F.struct("rank", "artist"))).alias("r"))
    artists = F.array_join(F.transform("r", lambda x: x["artist"].cast("string")), ",")
    return grouped.select(F.col("user").cast("int"),
                          F.concat(F.col("user").cast("string"), F.lit("->"), artists).alias("line"))


# ---------------------------------------------------------------- sketches and prefixes

def approx_listeners(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``(artist, listeners)``: HyperLogLog estimate of distinct users per artist.

    Uses the DataSketches HLL aggregate: a sketch keeps exact hash lists
    while an artist has few listeners, so small counts come back exact, and
    switches to a fixed array of 2**lg_config_k registers (relative error
    about 1.04 / 2**(lg_config_k / 2), 0.8% at 14) for popular artists.
    Sketches merge map-side, so the shuffle carries one bounded sketch per
    artist and task, whatever the number of lines.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user", lg_config_k))
    return lines.groupBy("artist").agg(estimate.cast("bigint").alias("listeners"))


def top_items(lines: DataFrame, n: int = 100) -> DataFrame:
    """``(rank, artist, total)``: the ``n`` most played artists, ties to the lower id.

    Totals are exact: per-artist sums combine map-side, and the top-n keeps
    ``n`` rows per task, so neither step sorts the play data.
    """
    totals = lines.groupBy("artist").agg(F.sum("plays").cast("double").alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col("artist").asc()).limit(n)
    w = Window.orderBy(F.col("total").desc(), F.col("artist").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("artist").cast("int"), "total")


def first_n_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """The rows of the ``n`` smallest distinct ``key`` values (one row per key); rows without a key are left out."""
    if n <= 0:
        return df.limit(0)
    last = nth_key(df, key, n)
    rows = df.where(F.col(key).isNotNull() if last is None else F.col(key) <= F.lit(last))
    return rows.dropDuplicates([key])
