"""Recommendations of artists that a user has not played yet, by three kinds of model.

``played`` is always the distinct ``(user, artist)`` pairs that are known. Each list is
exact: no user gets fewer artists because the best ones were already played.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbweaver.operators.factors import best_items
from orbweaver.operators.ranking import number_sorted

#: Played artists that a task turns into candidates, each by its whole list.
PLAYED_PER_TASK = 50_000


def by_neighbours(played: DataFrame, similar: DataFrame, n: int) -> DataFrame:
    """``(user, rank, artist, score, because)``: artists that stand in the ``similar`` lists
    (artist, similar_artist, similarity) of those a user plays.

    The score sums the similarities; ``because`` is the played artist with the highest one (ties to the
    lower id). Scores are compared by 9 decimals, ties go to the lower id.

    Each played artist travels to its user once, with its whole list and itself as a mark of what is
    played. So candidates are neither shuffled one by one nor joined with the played artists again.
    A task sorts many more candidates than it receives rows, so the number of tasks follows that of ``played``,
    which is therefore counted first and should be at hand.
    """
    tasks = max(played.sparkSession.sparkContext.defaultParallelism, -(-played.count() // PLAYED_PER_TASK))
    # two arrays of numbers take half the room of one array of pairs
    lists = similar.groupBy("artist").agg(F.collect_list(F.struct("similar_artist", "similarity")).alias("similar")).select(
        "artist", "similar.similar_artist", "similar.similarity")
    pairs = F.coalesce(F.arrays_zip("similar_artist", "similarity"), F.array())
    itself = F.array(F.struct(F.col("artist").alias("similar_artist"), F.lit(None).cast("double").alias("similarity")))
    candidates = played.join(lists, "artist", "left").repartition(tasks, "user").select(
        "user", F.col("artist").alias("own"), F.inline(F.concat(itself, pairs)).alias("artist", "similarity"))
    reason = F.max(F.struct("similarity", (-F.col("own")).alias("order")))
    scored = candidates.groupBy("user", "artist").agg(
        F.sum("similarity").alias("score"), reason.alias("reason"), F.bool_or(F.col("own") == F.col("artist")).alias("played"))
    best = Window.partitionBy("user").orderBy(F.round("score", 9).desc(), "artist")
    return scored.where("not played").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "user", "rank", "artist", "score", (-F.col("reason.order")).alias("because"))


def by_popularity(played: DataFrame, totals: DataFrame, n: int) -> DataFrame:
    """``(user, rank, artist)``: the artists with the highest ``totals`` (artist, total), ties to the lower id.

    Artists are numbered by popularity. What a user has not played are the gaps between the numbers
    of played artists, so the first ``n`` are read off the gaps without pairing users and artists.
    """
    ranked = number_sorted(totals.select("artist", "total"), F.col("total").desc(), F.col("artist")).select("artist", "position")
    own = played.join(ranked, "artist").select("user", "position")
    own = own.union(own.select("user", F.lit(-1).cast("bigint")).distinct())  # the gap before the first one
    in_order = Window.partitionBy("user").orderBy("position")
    missed = F.col("position") + 2 - F.row_number().over(in_order)  # unplayed artists before the gap
    gaps = own.select("user", "position", missed.alias("missed"), F.lead("position").over(in_order).alias("next"))
    last = F.least(F.coalesce(F.col("next") - 1, F.lit(2**62)), F.col("position") + n - F.col("missed"))
    places = gaps.withColumn("last", last).where((F.col("missed") < n) & (F.col("last") > F.col("position"))).select(
        "user", "missed", F.col("position").alias("before"), F.explode(F.sequence(F.col("position") + 1, F.col("last"))).alias("position"))
    return places.join(ranked, "position").select("user", (F.col("missed") + F.col("position") - F.col("before")).cast("int").alias("rank"), "artist")


def by_factors(played: DataFrame, users: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """``(user, rank, artist)``: the artists with the highest dot product of factors (id, features), ties to the lower id.

    Played artists are left out during the search, so that it ends as early for users who play many.
    """
    searched = users.join(played.select(F.col("user").alias("id")), "id", "left_semi")
    return best_items(searched, items, n, left_out=played).select("user", "rank", "artist")


def list_quality(lists: DataFrame, taken_up: DataFrame, n: int) -> DataFrame:
    """``(n_users, precision, recall)`` of lists (user, artist) of length ``n``, as means over the users of ``taken_up``.

    ``taken_up`` holds the distinct (user, artist) pairs that the lists should have named.
    """
    hits = lists.select("user", "artist", F.lit(1).alias("hit"))
    users = taken_up.join(hits, ["user", "artist"], "left").groupBy("user").agg(F.count("hit").alias("hits"), F.count(F.lit(1)).alias("wanted"))
    return users.agg(F.count(F.lit(1)).alias("n_users"), F.avg(F.col("hits") / n).alias("precision"), F.avg(F.col("hits") / F.col("wanted")).alias("recall"))
