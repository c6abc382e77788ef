"""Artists that belong together: by shared listeners, and by nearly equal names."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbweaver.operators.ranking import number_sorted
from orbweaver.session import shared_root

#: A user's artists travel in lists of about this many, so that a user with very many makes no huge row.
BLOCK = 1000
#: Pairs of artists of one user that a task counts, about; 2 bytes each, or 4 if the artist is not a common one.
PAIRS_PER_TASK = 50_000_000
#: The artists with the most listeners, whose numbers travel as smallint.
COMMON = 1 << 15


def _count_into(held: tuple[np.ndarray, np.ndarray] | None, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values and how often each occurs, in ``held`` and ``others`` together."""
    values, counts = np.unique(others, return_counts=True)
    if held is None:
        return values, counts
    values, place = np.unique(np.concatenate((held[0], values)), return_inverse=True)
    return values, np.bincount(place, np.concatenate((held[1], counts))).astype(np.int64)


def _closest(own: int, others: np.ndarray, shared: np.ndarray, n: int, first: np.ndarray, listeners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Numbers, shared listeners and similarity of the artists that may be among the ``n`` closest to ``own``.

    Artists are numbered by falling ``listeners``, then by id; those from number ``first[i]`` on have ``listeners[i]``.
    Where both the similarity and the number of listeners are equal, the lower number is thus the lower id.
    """
    others, shared = others[others != own], shared[others != own]
    size, own_size = (listeners[np.searchsorted(first, x, side="right") - 1] for x in (others, own))
    similarity = shared / (own_size + size - shared)
    near = np.flatnonzero(similarity >= np.partition(similarity, -n)[-n]) if len(others) > n else np.arange(len(others))
    order = near[np.lexsort((others[near], -similarity[near]))]
    at = np.arange(len(order))
    tied = (np.diff(similarity[order], prepend=-1) == 0) & (np.diff(size[order], prepend=-1) == 0)
    order = order[at - np.maximum.accumulate(np.where(tied, 0, at)) < n]
    return others[order], shared[order], similarity[order]


def similar_items(lines: DataFrame, n: int = 10) -> DataFrame:
    """``(artist, rank, similar_artist, shared, similarity)``: per artist, the ``n`` others whose
    listeners overlap most with its own.

    Similarity is shared listeners divided by listeners of either; ties go to the lower id.
    Only artists with a shared listener are compared. Every artist is brought together with the lists of
    artists that its listeners play, and counts them one list after the other: no pair of artists is a row.
    These lists are most of what is shuffled. They hold numbers by falling popularity, so that most fit a smallint.
    """
    spark = lines.sparkSession
    shared_root(spark)
    listeners = lines.select("user", "artist").distinct().checkpoint(eager=True)
    ranked = number_sorted(listeners.groupBy("artist").agg(F.count(F.lit(1)).alias("listeners")), F.desc("listeners"), F.col("artist"))
    # far fewer rows than artists: one for each different number of listeners
    sizes = ranked.groupBy("listeners").agg(F.min("position").alias("first")).orderBy("first").collect()
    first, counts = np.array([r["first"] for r in sizes], np.int64), np.array([r["listeners"] for r in sizes], np.int64)

    plays = listeners.join(ranked, "artist").select("user", "artist", F.col("position").cast("int").alias("number")).checkpoint(eager=True)
    users = plays.groupBy("user").agg(F.count(F.lit(1)).alias("held"))
    pairs = users.agg(F.sum(F.col("held") * F.col("held"))).first()[0] or 0
    common = F.col("number") < COMMON
    lists = plays.join(users, "user").groupBy("user", F.pmod(F.xxhash64("artist"), F.ceil(F.col("held") / BLOCK)).alias("list")).agg(
        F.collect_list(F.when(common, F.col("number").cast("smallint"))).alias("common"),
        F.collect_list(F.when(~common, F.col("number"))).alias("rare"))
    tasks = max(spark.sparkContext.defaultParallelism, -(-pairs // PAIRS_PER_TASK))
    met = plays.join(lists, "user").select("artist", "number", "common", "rare").repartition(tasks, "artist").sortWithinPartitions("artist")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None  # artist and number before this batch, and what was counted for them

        def closest(of: list[tuple]) -> pa.RecordBatch:
            found = [_closest(number, *count, n, first, counts) for (_, number), count in of]
            artists = np.repeat([artist for (artist, _), _ in of], [len(f[0]) for f in found])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                (artists, *map(np.concatenate, zip(*found))), (pa.int32(), pa.int32(), pa.int64(), pa.float64()))], ["artist", "number", "shared", "similarity"])

        for batch in batches:
            artist, number = (batch.column(c).to_numpy() for c in range(2))
            parts = [(c.flatten().to_numpy(), np.append(0, np.cumsum(c.value_lengths().to_numpy()))) for c in batch.columns[2:]]
            begins, done = np.flatnonzero(np.diff(artist, prepend=artist[:1] - 1)), []
            for a, b in zip(begins, np.append(begins[1:], len(artist))):
                if last is not None and last[0] != artist[a]:
                    done.append((last, held))
                    held = None
                last, held = (artist[a], number[a]), _count_into(held, np.concatenate([others[ends[a]:ends[b]] for others, ends in parts]))
            if done:
                yield closest(done)
        if last is not None:
            yield closest([(last, held)])

    found = met.mapInArrow(counted, "artist int, number int, shared bigint, similarity double")
    named = found.join(ranked.select(F.col("position").cast("int").alias("number"), F.col("artist").alias("similar_artist")), "number")
    best = Window.partitionBy("artist").orderBy(F.col("similarity").desc(), "similar_artist")
    return named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "artist", "rank", "similar_artist", "shared", "similarity")


def comparable_name(name: str) -> F.Column:
    """Lower case, every run of white space as one blank, none at either end."""
    return F.btrim(F.regexp_replace(F.lower(F.col(name)), r"[ \t\n\r]+", " "))


def propose_aliases(names: DataFrame, lines: DataFrame) -> DataFrame:
    """``(bad_id, good_id, edits)``: artists whose name differs by at most one code point from that
    of an artist with more plays.

    ``names`` is (artist_id, name), ``lines`` (artist, plays). The match with the most plays wins,
    ties to the lower id. Names are not compared in pairs: each is indexed under what is left of it
    without one of its code points. Two names that are equal without their i-th one differ by a
    replacement; a name that is left over from another one differs by an insertion.
    """
    shared_root(names.sparkSession)
    plays = lines.groupBy(F.col("artist").cast("bigint").alias("artist_id")).agg(F.sum("plays").cast("bigint").alias("plays"))
    artists = names.select(F.col("artist_id").cast("bigint").alias("artist_id"), comparable_name("name").alias("name"))
    artists = artists.where("artist_id is not null and name != ''").distinct().join(plays, "artist_id", "left").select(
        "name", F.struct(F.coalesce("plays", F.lit(0)).alias("plays"), (-F.col("artist_id")).alias("order")).alias("artist"))
    by_name = artists.groupBy("name").agg(F.max("artist").alias("best")).checkpoint(eager=True)

    def without(at: F.Column) -> F.Column:
        return F.md5(F.concat(F.substr("name", F.lit(1), at - 1), F.substr("name", at + 1)))

    shortened = by_name.select("name", "best", F.posexplode(F.transform(F.sequence(F.lit(1), F.char_length("name")), without)).alias("at", "rest"))
    replaced = shortened.select("name", F.max("best").over(Window.partitionBy("rest", "at")).alias("best"))
    whole = by_name.select(F.md5("name").alias("rest"), F.col("name").alias("short"), F.col("best").alias("short_best"))
    inserted = shortened.join(whole, "rest").select(F.explode(F.array(
        F.struct("name", F.col("short_best").alias("best")), F.struct(F.col("short").alias("name"), "best"))).alias("m")).select("m.*")

    matches = by_name.union(replaced).union(inserted).groupBy("name").agg(F.max("best").alias("match"))
    found = artists.join(matches.join(by_name, "name"), "name").where("match.plays > artist.plays").select(
        (-F.col("artist.order")).alias("bad_id"), F.struct("match", (F.col("match") == F.col("best")).alias("equal")).alias("choice"))
    return found.groupBy("bad_id").agg(F.max("choice").alias("choice")).select(
        "bad_id", (-F.col("choice.match.order")).alias("good_id"), F.when(F.col("choice.equal"), 0).otherwise(1).alias("edits"))


def name_conflicts(names: DataFrame, lines: DataFrame, alias_map: DataFrame, least_plays: int = 100) -> DataFrame:
    """``(artist_id, name_key, plays, mapped_to)``: artists that share their comparable name with another
    one, while each of them has ``least_plays`` or more.

    Two busy artists of one name are likely homonyms; a misspelt id rarely has many plays. ``mapped_to``
    is where ``alias_map`` (bad_id, good_id) sends the artist, null if nowhere.
    """
    plays = lines.groupBy(F.col("artist").cast("bigint").alias("artist_id")).agg(F.sum("plays").cast("bigint").alias("plays"))
    busy = names.select(F.col("artist_id").cast("bigint").alias("artist_id"), comparable_name("name").alias("name_key")).where(
        "name_key != ''").distinct().join(plays.where(F.col("plays") >= least_plays), "artist_id")
    shared = busy.groupBy("name_key").agg(F.min("artist_id").alias("one"), F.max("artist_id").alias("other")).where("one != other").select("name_key")
    mapped = alias_map.select(F.col("bad_id").alias("artist_id"), F.col("good_id").alias("mapped_to"))
    return busy.join(shared, "name_key").join(mapped, "artist_id", "left").select("artist_id", "name_key", "plays", "mapped_to")
