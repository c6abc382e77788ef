"""Users and items as factor vectors: vectors for new users, and each user's best items.

A user likes an item as much as the dot product of their vectors says. The best
items are found exactly without scoring every pair: items are visited from the
longest vector to the shortest, and a user is done once no remaining item is long
enough to reach the user's n-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbweaver.functions.vectors import matrix_of
from orbweaver.session import new_run_dir, shared_root

#: Bytes of item vectors that meet the users at once; a larger catalogue takes several rounds.
ROUND_BYTES = 32 << 20
#: Items in a stored block, and best items that one task keeps for its users.
BLOCK_ITEMS, GROUP_RESULTS = 8192, 500_000
#: Users and items whose scores are held in memory together.
TILE_USERS, TILE_ITEMS = 64, 2048

BEST_SCHEMA = "user int, features array<double>, left_out array<int>, artists array<int>, scores array<double>"
_BEST_TYPES = {"user": pa.int32(), "features": pa.list_(pa.float64()), "left_out": pa.list_(pa.int32()), "artists": pa.list_(pa.int32()), "scores": pa.list_(pa.float64())}


def _dot(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The score of each user with the item in the same row, summed in position order so that equal vectors get equal scores."""
    scores = np.zeros(len(users))
    for k in range(users.shape[1]):
        scores += users[:, k] * items[:, k]
    return scores


def _first_n(user: np.ndarray, score: np.ndarray, item: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Order by user, falling score and item; returns the order and the place within the user, up to ``n``."""
    order = np.lexsort((item, -score, user))
    ranked = user[order]
    place = np.arange(len(order)) - np.searchsorted(ranked, ranked)
    return order[place < n], place[place < n]


def _improve(vectors: np.ndarray, best: np.ndarray, ids: np.ndarray, items: np.ndarray, item_ids: np.ndarray,
             lengths: np.ndarray, left_out: tuple[np.ndarray, np.ndarray]) -> None:
    """Merge ``items``, longest first, into the best scores and ids of each user (in place).

    ``left_out`` holds users and places of items that they are not to get, in order of place.
    A matrix product estimates all scores; only those that may be among the best are taken exactly.
    """
    n = best.shape[1]
    reach = np.sqrt((vectors ** 2).sum(axis=1)) * (1 + 1e-9)
    unit = 4 * (vectors.shape[1] + 4) * np.finfo(np.float64).eps
    for at in range(0, len(items), TILE_ITEMS):
        active = np.flatnonzero(reach * lengths[at] >= best[:, -1])
        if not len(active):
            return
        part, part_ids = items[at:at + TILE_ITEMS], item_ids[at:at + TILE_ITEMS]
        scores = vectors[active] @ part.T
        first, last = np.searchsorted(left_out[1], (at, at + len(part)))
        row = np.full(len(vectors), -1)
        row[active] = np.arange(len(active))
        row, place = row[left_out[0][first:last]], left_out[1][first:last] - at
        scores[row[row >= 0], place[row >= 0]] = -np.inf
        least = best[active, -1]
        if len(part) > n and np.count_nonzero(scores >= least[:, None]) > 2 * n * len(active):
            least = np.maximum(least, np.partition(scores, -n, axis=1)[:, -n])
        least = np.maximum(least - unit * reach[active] * lengths[at], np.finfo(np.float64).min)
        user, item = np.nonzero(scores >= least[:, None])
        exact = _dot(vectors[active[user]], part[item])
        user = np.concatenate((user, np.repeat(np.arange(len(active)), n)))
        score = np.concatenate((exact, best[active].ravel()))
        item = np.concatenate((part_ids[item], ids[active].ravel()))
        kept, place = _first_n(user, score, item, n)
        best[active[user[kept]], place], ids[active[user[kept]], place] = score[kept], item[kept]


def _stored_blocks(items: DataFrame) -> DataFrame:
    """The catalogue in a table of its own: packed blocks of items, numbered from the longest vectors on."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ITEMS):
                part = batch.slice(at, BLOCK_ITEMS)
                vectors = matrix_of(part.column("features"))
                yield pa.RecordBatch.from_arrays([
                    pa.array([part.column("id").to_numpy().astype(np.int64).tobytes()]), pa.array([vectors.tobytes()]),
                    pa.array([float(np.sqrt((vectors[0] ** 2).sum()))])], ["ids", "vectors", "longest"])

    spark = items.sparkSession
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    blocks = items.orderBy(length.desc(), "id").mapInArrow(packed, "ids binary, vectors binary, longest double")
    path = new_run_dir(spark, "item-blocks")
    # these numbers rise from one partition to the next, as the lengths fall
    blocks.withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _rounds(blocks: DataFrame) -> Iterator[tuple[int, int, float]]:
    """First and last block and greatest vector length of each round; only such numbers reach the driver."""
    held: list[tuple[int, float]] = []
    size = 0
    for row in blocks.select("block", "longest", (F.length("vectors") + F.length("ids")).alias("bytes")).orderBy("block").toLocalIterator():
        held.append((row["block"], row["longest"]))
        size += row["bytes"]
        if size >= ROUND_BYTES:
            yield held[0][0], held[-1][0], held[0][1]
            held, size = [], 0
    if held:
        yield held[0][0], held[-1][0], held[0][1]


def _improved(users: pa.Table, blocks: pa.Table, n: int) -> pa.Table:
    """The best ``n`` items so far of some users, after a round of items."""
    if not users.num_rows:
        return pa.table({name: pa.array([], kind) for name, kind in _BEST_TYPES.items()})
    users, blocks = users.combine_chunks(), blocks.sort_by("block")
    vectors = matrix_of(users["features"].combine_chunks())
    scores, artists = (users[c].combine_chunks() for c in ("scores", "artists"))
    filled = np.arange(n) < scores.value_lengths().to_numpy()[:, None]
    best, ids = np.full(filled.shape, -np.inf), np.full(filled.shape, np.iinfo(np.int64).max)
    best[filled], ids[filled] = scores.flatten().to_numpy(), artists.flatten().to_numpy()
    item_ids = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in blocks["ids"]])
    items = np.concatenate([np.frombuffer(x.as_buffer()) for x in blocks["vectors"]]).reshape(len(item_ids), -1)
    lengths = np.sqrt((items ** 2).sum(axis=1))
    by_id = np.argsort(item_ids)
    left_out = users["left_out"].combine_chunks()
    ends, left_out = np.append(0, np.cumsum(left_out.value_lengths().to_numpy())), left_out.flatten().to_numpy()
    for at in range(0, len(vectors), TILE_USERS):
        tile = slice(at, at + TILE_USERS)
        edges = ends[at:at + TILE_USERS + 1]
        unwanted = left_out[edges[0]:edges[-1]]
        place = by_id[np.minimum(np.searchsorted(item_ids, unwanted, sorter=by_id), len(by_id) - 1)]
        here = np.flatnonzero(item_ids[place] == unwanted)
        here = here[np.argsort(place[here])]
        _improve(vectors[tile], best[tile], ids[tile], items, item_ids, lengths, (np.repeat(np.arange(len(edges) - 1), np.diff(edges))[here], place[here]))
    filled = best > -np.inf
    edges = pa.array(np.append(0, np.cumsum(filled.sum(axis=1))).astype(np.int32))
    return pa.table({"user": users["user"], "features": users["features"], "left_out": users["left_out"],
                     "artists": pa.ListArray.from_arrays(edges, pa.array(ids[filled].astype(np.int32))),
                     "scores": pa.ListArray.from_arrays(edges, pa.array(best[filled]))})


def best_items(users: DataFrame, items: DataFrame, n: int, left_out: DataFrame | None = None) -> DataFrame:
    """``(user, rank, artist, score)``: the ``n`` items with the highest dot product, ties to the lower id.

    Both inputs are ``(id, features)``; rows without features are left out. Users get fewer
    rows only if there are fewer items. ``left_out`` holds distinct pairs (user, artist) that are not to be found.

    Items are stored as blocks in order of vector length. In each round, Spark brings the next
    blocks together with every group of users that are still open; neither passes through the
    driver.
    """
    spark = users.sparkSession
    shared_root(spark)
    vectors = F.col("features").cast("array<double>").alias("features")
    blocks = _stored_blocks(items.where("features is not null").select("id", vectors))
    wanted = users.where("features is not null").select(F.col("id").cast("int").alias("user"), vectors)
    if left_out is None:
        wanted = wanted.withColumn("left_out", F.array().cast("array<int>"))
    else:
        lists = left_out.groupBy(F.col("user").cast("int").alias("user")).agg(F.collect_list(F.col("artist").cast("int")).alias("left_out"))
        wanted = wanted.join(lists, "user", "left").withColumn("left_out", F.coalesce("left_out", F.array().cast("array<int>")))
    found = wanted.select(
        "user", "features", "left_out", F.array().cast("array<int>").alias("artists"),
        F.array().cast("array<double>").alias("scores")).checkpoint(eager=True)
    groups = max(spark.sparkContext.defaultParallelism, -(-found.count() * n // GROUP_RESULTS))
    group = F.pmod(F.xxhash64("user"), F.lit(groups)).cast("int").alias("group")

    finished = []
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)) * (1 + 1e-9)
    for first, last, longest in _rounds(blocks):
        done = (F.size("scores") == n) & (length * longest < F.try_element_at("scores", F.lit(n)))
        finished.append(found.where(done))
        found = found.where(~done)
        if finished[1:] and found.isEmpty():
            break
        dealt = blocks.where(F.col("block").between(first, last)).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        found = found.select("*", group).groupBy("group").cogroup(dealt.groupBy("group")).applyInArrow(
            lambda users, blocks: _improved(users, blocks, n), BEST_SCHEMA).checkpoint(eager=True)
    for part in finished:
        found = found.union(part)
    ranked = found.select("user", F.posexplode(F.arrays_zip("artists", "scores")).alias("pos", "r"))
    return ranked.select("user", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.artists").alias("artist"),
                         F.col("r.scores").alias("score"))


def new_user_factors(lines: DataFrame, items: DataFrame, alpha: float = 1.0, reg: float = 0.01) -> DataFrame:
    """``(id, features)``: the vector that implicit-feedback training would give each user of
    ``lines`` (user, artist, plays), with the ``items`` (id, features) held as they are.

    It minimises ``(1 + alpha * |r|) * (p - x.y)^2`` over all items, plus ``reg * |x|^2``, where r
    is the user's summed plays and p tells whether r is positive. All sums combine before the
    shuffle, so a very active user costs no more than others. A user none of whose artists
    has a vector gets zeros.
    """
    items = items.where("features is not null").select(F.col("id").alias("artist"), F.col("features").cast("array<double>").alias("y"))
    width = items.select(F.max(F.size("y"))).first()[0] or 0
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    y = [F.get("y", F.lit(i)) for i in range(width)]
    shared = np.zeros((width, width))
    for (i, j), total in zip(pairs, items.agg(F.array(*[F.sum(y[i] * y[j]) for i, j in pairs])).first()[0] or []):
        shared[i, j] = shared[j, i] = total

    played = lines.groupBy("user", "artist").agg(F.sum("plays").cast("double").alias("r")).join(items, "artist", "left")
    weight, liked = alpha * F.abs("r"), F.when(F.col("r") > 0, 1 + alpha * F.col("r")).otherwise(0.0)
    sums = [F.sum(weight * y[i] * y[j]) for i, j in pairs] + [F.sum(liked * y[i]) for i in range(width)]
    per_user = played.groupBy(F.col("user").alias("id")).agg(F.array(*[F.coalesce(s, F.lit(0.0)) for s in sums]).alias("sums"))

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sums = matrix_of(batch.column("sums"))
            left = np.tile(shared + reg * np.eye(width), (len(sums), 1, 1))
            for k, (i, j) in enumerate(pairs):
                left[:, i, j] += sums[:, k]
                left[:, j, i] = left[:, i, j]
            x = np.linalg.solve(left, sums[:, len(pairs):, None])[:, :, 0]
            edges = pa.array(np.arange(0, x.size + 1, width, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(edges, pa.array(x.ravel()))], ["id", "features"])

    return per_user.mapInArrow(solved, "id int, features array<double>")
