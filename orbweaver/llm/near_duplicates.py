"""Groups of near-duplicate documents: MinHash candidates, confirmed on full shingle sets.

1. Texts become sets of shingles, of three words unless asked otherwise. Equal sets are grouped first, so
   copies cost nothing further.
2. The minima of many universal hash functions are cut into bands, so many that two sets
   at the least similarity share at least one band with a probability above 1 - 1e-6.
3. In each bucket of equal bands, every set is compared with the bucket's first one:
   by its minima, then by the full sets. Links join into components by alternating
   large-star and small-star steps.
4. Buckets that still hold several components are searched completely, in blocks:
   sets outside the bucket's largest component are compared with all its members,
   and one link per pair of components is kept. So no link is lost to the choice
   of the first set, and no group is turned into all its pairs.

Two documents are linked if ``100 * |A & B| >= least_percent * |A | B|``, with 85 unless
asked otherwise. Texts with fewer words than a shingle form one; null and empty texts are linked with nothing. Rows
that share a doc_id are one document; rows without one are never linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbweaver.llm import textbatch as tb
from orbweaver.llm.components import connected_components
from orbweaver.llm.frames import free_name, read_corpus, small_batches, small_side, stored

BAND_ROWS = 5
#: Members of a bucket that one task compares with each other.
BLOCK = 400


@dataclass(frozen=True)
class Likeness:
    """When two texts count as near duplicates."""

    shingle_words: int = 3
    least_percent: int = 85

    @property
    def bands(self) -> int:
        """So many that a pair at the limit misses all of them with a probability of 5e-7 at most."""
        share = min(self.least_percent / 100, 0.99)
        return math.ceil(math.log(5e-7) / math.log(1 - share ** BAND_ROWS))

    @property
    def least_agreement(self) -> float:
        """Pairs whose minima agree less than this are not compared in full; 4.5 standard errors below the limit."""
        share = self.least_percent / 100
        return math.floor(100 * (share - 4.5 * math.sqrt(share * (1 - share) / (self.bands * BAND_ROWS)))) / 100

    def similar(self, common: np.ndarray, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray:
        return 100 * common >= self.least_percent * (a + b - common)


@lru_cache(maxsize=2)
def _hash_functions(bands: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(85)
    draw = lambda: rng.integers(0, 2**63, bands * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return draw(), draw()


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within it, and ``len + 1`` edges between texts."""
    words = tb.split_words(tb.LOWER[data], offsets)
    codes, at = tb.shingles(words, shingle_words)
    text = words.text[at]
    count = np.diff(words.first)
    for i in np.flatnonzero((count > 0) & (count < shingle_words)):
        whole = words.code[words.first[i]:words.first[i + 1]]
        code = tb.mix(np.array([(whole * tb.mix(np.arange(1, len(whole) + 1, dtype=np.uint64))).sum() + np.uint64(len(whole))]))
        codes, text = np.append(codes, code), np.append(text, i)
    order = np.lexsort((codes, text))
    codes, text = codes[order], text[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    return codes[new], np.searchsorted(text[new], np.arange(len(offsets)))


def _set_keys(codes: np.ndarray, edges: np.ndarray) -> list[bytes | None]:
    """16 bytes that identify each set; None for an empty one."""
    sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)))[edges] for x in (codes, tb.mix(codes + np.uint64(1)))]
    keys = np.stack([np.diff(s) for s in sums], axis=1).astype(">u8")
    return [k.tobytes() if n else None for k, n in zip(keys, np.diff(edges))]


def _signatures(batches: Iterator[pa.RecordBatch], like: Likeness) -> Iterator[pa.RecordBatch]:
    n_bands = like.bands
    times, plus = _hash_functions(n_bands)
    for batch in batches:
        for first, end, data, offsets in tb.slices(batch.column("text")):
            codes, edges = shingle_sets(data, offsets, like.shingle_words)
            filled = np.flatnonzero(np.diff(edges))
            minima = np.zeros((len(offsets) - 1, len(times)), np.uint32)
            for k in range(len(times)):
                if len(filled):
                    minima[filled, k] = np.minimum.reduceat((codes * times[k] + plus[k]) >> np.uint64(32), edges[filled])
            wide = minima.reshape(len(minima), n_bands, BAND_ROWS).astype(np.uint64)
            bands = np.zeros((len(minima), n_bands), np.uint64) + np.arange(1, n_bands + 1, dtype=np.uint64)
            for r in range(BAND_ROWS):
                bands = tb.mix(bands * np.uint64(0x9E3779B97F4A7C15) + wide[:, :, r])
            short = minima.astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, end - first), pa.array(np.diff(edges), pa.int64()),
                pa.array(_set_keys(codes, edges), pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, n_bands, dtype=np.int32), bands.view(np.int64).ravel()),
                pa.array([m.tobytes() for m in short], pa.binary())], ["doc_id", "n_shingles", "set", "bands", "minima"])


def _sets(batches: Iterator[pa.RecordBatch], like: Likeness) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in tb.slices(batch.column("text")):
            codes, edges = shingle_sets(data, offsets, like.shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), pa.array(
                [codes[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())], ["doc", "shingles"])


def _agreeing(batches: Iterator[pa.RecordBatch], like: Likeness) -> Iterator[pa.RecordBatch]:
    """Pairs whose minima agree often enough for the limit."""
    for batch in batches:
        a, b = (tb.text_buffer(batch.column(c))[0].reshape(batch.num_rows, -1) for c in ("minima_a", "minima_b"))
        yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= like.least_agreement))


def _confirmed(batches: Iterator[pa.RecordBatch], like: Likeness) -> Iterator[pa.RecordBatch]:
    """Pairs that are similar on their full sets."""
    for batch in batches:
        good = []
        for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.concatenate((a, b))
            both.sort()
            good.append(bool(like.similar(np.count_nonzero(both[1:] == both[:-1]), len(a), len(b))))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _links_in_block(table: pa.Table, like: Likeness) -> pa.Table:
    """One link from each searching set to each other component that holds a similar member."""
    codes, offsets = tb.text_buffer(table["shingles"])
    ids = np.unique(codes.view(np.uint64), return_inverse=True)[1]
    edges, size = offsets // 8, np.diff(offsets) // 8
    searching = table["searching"].to_numpy()
    component = table["component"].to_numpy()
    members = np.flatnonzero(~searching)
    member_ids = np.concatenate([ids[edges[m]:edges[m + 1]] for m in members])
    member_edges = np.cumsum(size[members]) - size[members]
    held = np.zeros(len(codes), np.int32)
    links: set[tuple[int, int]] = set()
    for q in np.flatnonzero(searching):
        own = ids[edges[q]:edges[q + 1]]
        held[own] = 1
        similar = like.similar(np.add.reduceat(held[member_ids], member_edges), size[members], size[q])
        held[own] = 0
        links.update((int(component[q]), int(c)) for c in np.unique(component[members[similar]]) if c != component[q])
    return pa.table({c: pa.array([x[i] for x in links], pa.int64()) for i, c in enumerate("ab")})


def _with_both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """``pairs`` (a, b) with ``value`` of both sides, from ``table`` (doc, value).

    Only the ids are ever broadcast, and the two halves meet on the whole pair, so
    a document with many partners is spread out.
    """
    pairs = stored(pairs, "near-pairs")
    halves = [table.select(F.col("doc").alias(side), F.col(value).alias(f"{value}_{side}")).join(small_side(pairs), side) for side in "ab"]
    return halves[0].join(halves[1], ["a", "b"])


def _links_left(members: DataFrame, components: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """Links between components that still share a bucket of ``members`` (band, doc)."""
    labelled = members.join(small_side(components), F.col("doc") == F.col("vertex"), "left").select(
        "band", "doc", F.coalesce("component", "doc").alias("component"))
    labelled = stored(labelled, "near-labelled")
    parts = labelled.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("doc") % (1 << 40)).alias("mark"))
    open_buckets = parts.groupBy("band").agg(
        F.sum("n").alias("n"), F.sum("mark").alias("mark"), F.max(F.struct("n", "component")).alias("main"),
        F.count(F.lit(1)).alias("components")).where("components > 1 and n > 2")
    # bands that put the same documents together are searched once
    open_buckets = open_buckets.groupBy("n", "mark").agg(F.min(F.struct("band", "main")).alias("one")).select(
        "one.band", F.col("one.main.component").alias("main"),
        F.ceil(F.col("n") / BLOCK).alias("member_blocks"), F.ceil((F.col("n") - F.col("one.main.n")) / BLOCK).alias("search_blocks"))
    rows = labelled.join(small_side(stored(open_buckets, "near-open")), "band")

    def dealt(own: str, others: str, searching: bool) -> DataFrame:
        """Each document in its own block, once for every block of the other kind."""
        kind = rows.where("component != main") if searching else rows
        return kind.select("band", "doc", "component", F.lit(searching).alias("searching"),
                           F.pmod(F.xxhash64("doc"), F.col(own)).alias(own), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(others) - 1)).alias(others))

    blocks = dealt("search_blocks", "member_blocks", True).unionByName(dealt("member_blocks", "search_blocks", False))
    return blocks.join(sets, "doc").groupBy("band", "search_blocks", "member_blocks").applyInArrow(
        lambda table: _links_in_block(table, like), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (whether it is that document)."""
    signed = stored(small_batches(docs).select("doc_id", "text").mapInArrow(
        lambda batches: _signatures(batches, like), "doc_id bigint, n_shingles bigint, set binary, bands array<bigint>, minima binary"), "near-signatures")
    known = signed.where("doc_id is not null and set is not null")
    sets_of_copies = stored(known.groupBy("set").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first != last").drop("last"), "near-copies")
    placed = signed.join(small_side(sets_of_copies), "set", "left").withColumn("first", F.coalesce("first", "doc_id"))
    firsts = placed.where("doc_id = first and set is not null").select(F.col("doc_id").alias("doc"), "bands", "minima")

    banded = firsts.select("doc", F.explode("bands").alias("band"))
    buckets = stored(banded.groupBy("band").agg(F.min("doc").alias("hub"), F.max("doc").alias("last")).where("hub != last").drop("last"), "near-buckets")
    members = stored(banded.join(small_side(buckets), "band"), "near-members")

    sets = stored(docs.select("doc_id", "text").join(small_side(stored(members.select(F.col("doc").alias("doc_id")).distinct(), "near-involved")),
                                                     "doc_id", "left_semi").mapInArrow(lambda batches: _sets(batches, like), "doc bigint, shingles binary"), "near-sets")
    pairs = members.where("doc != hub").select(F.col("doc").alias("a"), F.col("hub").alias("b")).distinct()
    close = _with_both(pairs, firsts, "minima").mapInArrow(lambda batches: _agreeing(batches, like), "a bigint, b bigint")
    links = _with_both(close, sets, "shingles").mapInArrow(lambda batches: _confirmed(batches, like), "a bigint, b bigint")

    # several texts under one id belong together
    several = known.groupBy("doc_id").agg(F.min("set").alias("one"), F.max("set").alias("other")).where("one != other").select("doc_id")
    same_id = placed.join(small_side(stored(several, "near-same-id")), "doc_id", "left_semi").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    links = stored(links.union(same_id), "near-links")

    components = stored(connected_components(links), "near-components")
    more = stored(_links_left(members.select("band", "doc"), components, sets, like), "near-more-links")
    if not more.isEmpty():
        components = stored(connected_components(links.union(more)), "near-components")
    return placed.join(small_side(components), F.col("first") == F.col("vertex"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """``docs`` without the documents that are near duplicates of one with a smaller doc_id."""
    key = free_name(docs, "dropped_id")
    dropped = stored(near_duplicates(docs, like).where("not kept").select(F.col("doc_id").alias(key)).distinct(), "near-dropped")
    return docs.join(small_side(dropped), F.col("doc_id") == F.col(key), "left_anti")


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of every document of the corpus."""
    return near_duplicates(read_corpus(spark, base_dir, "documents"))
