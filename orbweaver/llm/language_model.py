"""Log-probabilities of texts under an interpolated modified Kneser-Ney bigram model.

Tokens are words in lower case (ASCII) and one end mark per text.

1. Tasks count the bigrams of the training texts. Spark shuffles them in packed, sorted
   blocks, each to the bucket that the leading bits of the bigram's hash name, and the
   counts are written as sorted hash arrays.
2. A second pass maps these arrays into memory and sums up, for every word, how often
   it occurs and how many different words precede and follow it. An occurrence of a
   bigram that was seen c times counts 1/c, so that each bigram counts once.
3. Scoring maps all arrays, looks up the words and bigrams of whole texts in batches,
   and adds up the logarithms.

All arrays lie in a folder below ``spark.checkpoint.dir``, which every executor must
have mounted: workers map the pages that they need, and the system shares and drops
them. Nothing is pruned, so the model grows with the corpus.

Null texts count as empty and hold just the end mark. A text of any length is scored
whole. Repeated rows count as often as they occur. Without training texts, every token
has the probability of an unknown word.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbweaver.llm import textbatch as tb
from orbweaver.llm.frames import read_corpus, small_batches
from orbweaver.session import new_run_dir

BEGIN, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_CONTEXT = np.uint64(0x2545F4914F6CDD1D)

SLICE_BYTES = 4 << 20
#: A task sorts and merges about this many bigrams before it passes them on.
HELD_TOKENS = 4_000_000
#: Added to every count in the base score.
BASE_SMOOTHING = 0.1
#: Discounts of counts 1, 2 and more, where a corpus is too small to estimate them.
USUAL_DISCOUNTS = (0.5, 1.0, 1.5)

#: What is known of each word: its occurrences; how many bigrams that it begins occur once, twice, more often; how many bigrams it ends.
WORD_FIELDS = ("count", "once", "twice", "more", "preceded")


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all tokens, the code before each one, and ``len + 1`` edges between texts."""
    start, end = tb.word_bounds(data, offsets)
    first = np.searchsorted(start, offsets)
    edges = first + np.arange(len(offsets))
    codes = np.full(edges[-1], END)
    inside = np.ones(len(codes), dtype=bool)
    inside[edges[1:] - 1] = False
    codes[inside] = _hashes(data, start, end)
    before = np.empty_like(codes)
    before[1:] = codes[:-1]
    before[edges[:-1]] = BEGIN
    return codes, before, edges


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of words; those of a long text in parts, since hashing takes eight bytes for each one of text."""
    parts, i = [np.zeros(0, np.uint64)], 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + SLICE_BYTES, side="right")))
        parts.append(tb.hash_spans(tb.LOWER[data[start[i]:end[j - 1]]], start[i:j] - start[i], end[i:j] - start[i]))
        i = j
    return np.concatenate(parts)


def bigrams(codes: np.ndarray, before: np.ndarray) -> np.ndarray:
    return tb.mix(before * _CONTEXT + codes)


def add_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sums of their rows of ``values``."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(values, first) if len(first) else values


@dataclass(frozen=True)
class SortedArrays:
    """Sorted hashes with a row of values for each, in one pair of files per bucket of leading hash bits."""

    folder: str
    bits: int

    def pack(self, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        """Sorted keys and their values, as one row per bucket."""
        edges = self._edges(keys)
        filled = np.flatnonzero(np.diff(edges))
        parts = [[x[edges[b]:edges[b + 1]].tobytes() for b in filled] for x in (keys, values)]
        return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *[pa.array(p, pa.binary()) for p in parts]], ["bucket", "keys", "values"])

    def write(self, bucket: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write one bucket. A repeated attempt replaces the files by equal ones."""
        os.makedirs(self.folder, exist_ok=True)
        for kind, array in (("values", values), ("keys", keys)):
            path = self._path(bucket, kind)
            partial = f"{path}.{uuid.uuid4().hex}"
            with open(partial, "wb") as file:
                np.save(file, array)
            os.replace(partial, path)

    def find(self, keys: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """The values of each key; ``otherwise`` for those that are not there."""
        order = np.argsort(keys)
        wanted, edges = keys[order], self._edges(keys[order])
        found = np.empty((len(keys), len(otherwise)), otherwise.dtype)
        found[:] = otherwise
        for bucket in np.flatnonzero(np.diff(edges)):
            held, values = _mapped(self._path(bucket, "keys")), _mapped(self._path(bucket, "values"))
            if held is None or not len(held):
                continue
            part = slice(edges[bucket], edges[bucket + 1])
            at = np.minimum(np.searchsorted(held, wanted[part]), len(held) - 1)
            hit = held[at] == wanted[part]
            found[order[part][hit]] = values[at[hit]]
        return found

    def _edges(self, ordered: np.ndarray) -> np.ndarray:
        firsts = np.arange(1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits)
        return np.append(np.searchsorted(ordered, firsts), len(ordered))

    def _path(self, bucket: int, kind: str) -> str:
        return os.path.join(self.folder, f"{bucket}.{kind}.npy")


@lru_cache(maxsize=4096)
def _mapped(path: str) -> np.ndarray | None:
    return np.load(path, mmap_mode="r").view(np.ndarray) if os.path.exists(path) else None


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in column])


def _smallest(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max())))


def _counts_of_counts(counts: np.ndarray, total: int) -> pa.Table:
    often = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
    return pa.table({**{f"n{k + 1}": [int(n)] for k, n in enumerate(often)}, "distinct": [len(counts)], "total": [total]})


_SUMMARY = "n1 bigint, n2 bigint, n3 bigint, n4 bigint, distinct bigint, total bigint"


def _summary(packed: DataFrame, write: Callable[[pa.Table], pa.Table]) -> dict[str, int]:
    """Let one task at a time merge and write each bucket; returns the sums over all buckets."""
    row = packed.groupBy("bucket").applyInArrow(write, _SUMMARY).agg(*[F.sum(c).alias(c) for c in ("n1", "n2", "n3", "n4", "distinct", "total")]).first()
    return {name: value or 0 for name, value in row.asDict().items()}


def _packed(batches: Iterator[pa.RecordBatch], arrays: SortedArrays, count: Callable[..., tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """What ``count`` finds in each slice of texts, merged until there is much of it, in packed blocks."""
    held, size = [], 0
    for batch in batches:
        for _, _, data, offsets in tb.slices(batch.column("text"), SLICE_BYTES):
            held.append(add_up(*count(*tokens(data, offsets)[:2])))
            size += len(held[-1][0])
            if size > HELD_TOKENS:
                yield arrays.pack(*add_up(*map(np.concatenate, zip(*held))))
                held, size = [], 0
    if held:
        yield arrays.pack(*add_up(*map(np.concatenate, zip(*held))))


def discounts(n1: int, n2: int, n3: int, n4: int, **_: int) -> tuple[float, float, float]:
    """What to take from counts of 1, 2 and more, by how many things were counted 1, 2, 3 and 4 times."""
    if min(n1, n2, n3, n4) > 0:
        y = n1 / (n1 + 2 * n2)
        taken = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
        if all(0 < d <= k for k, d in enumerate(taken, 1)):
            return taken
    return USUAL_DISCOUNTS


@dataclass(frozen=True)
class BigramModel:
    """Where the counts lie, and the sums that every probability needs."""

    words: SortedArrays
    bigrams: SortedArrays
    n_tokens: int
    n_words: int
    n_bigrams: int
    discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    #: Share of the probability of single words that goes to all words alike, the unknown one included.
    spread: float

    def log_probabilities(self, codes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its count, and its logarithms under single-word counts and under this model."""
        distinct, at = np.unique(np.concatenate((codes, before)), return_inverse=True)
        known = self.words.find(distinct, np.zeros(len(WORD_FIELDS)))
        word, context = known[at[:len(codes)]], known[at[len(codes):]]
        count, preceded = word[:, 0], word[:, 4]
        base = np.log10((count + BASE_SMOOTHING) / (self.n_tokens + BASE_SMOOTHING * (self.n_words + 1)))

        taken = np.array([0.0, *self.word_discounts])[np.minimum(preceded, 3).astype(int)]
        alone = (preceded - taken) / max(self.n_bigrams, 1) + self.spread / (self.n_words + 1)
        pair = self.bigrams.find(bigrams(codes, before), np.zeros(1))[:, 0]
        taken = np.array([0.0, *self.discounts])[np.minimum(pair, 3).astype(int)]
        spread = context[:, 1:4] @ np.array(self.discounts)
        followed = np.maximum(context[:, 0], 1)
        return count, base, np.log10(np.where(context[:, 0] > 0, (pair - taken + spread * alone) / followed, alone))

    def score(self, text: Column) -> Column:
        """Of each text: n_tokens, n_known (tokens that occur in the training texts), base_score and score."""
        def scored(texts: pa.Array) -> pa.Array:
            parts = [np.zeros((0, 4))]
            for _, _, data, offsets in tb.slices(texts, SLICE_BYTES):
                codes, before, edges = tokens(data, offsets)
                count, base, own = self.log_probabilities(codes, before)
                parts.append(np.stack([np.diff(edges), *[np.add.reduceat(x, edges[:-1]) for x in ((count > 0).astype(float), base, own)]], axis=1))
            n, known, base, own = np.concatenate(parts).T
            return pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(own)],
                                              ["n_tokens", "n_known", "base_score", "score"])

        return F.arrow_udf(scored, "n_tokens bigint, n_known bigint, base_score double, score double")(F.coalesce(text, F.lit("")))


def _mounted(path: str) -> str:
    """The folder of ``path`` as workers see it."""
    place = urlparse(path)
    if place.scheme not in ("", "file"):
        raise ValueError(f"workers map the model into memory, so spark.checkpoint.dir must be a folder that all executors have mounted, not {path}")
    return unquote(place.path) if place.scheme else path


def fit(docs: DataFrame, buckets: int | None = None) -> BigramModel:
    """Count the bigrams of ``docs`` (text).

    The counts are spread over ``buckets`` parts, each of which one task merges in memory. By
    default there are as many as the session has shuffle partitions, up to the next power of two.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (buckets - 1).bit_length())
    folder = _mounted(new_run_dir(spark, "language-model"))
    pairs, words = SortedArrays(os.path.join(folder, "bigrams"), bits), SortedArrays(os.path.join(folder, "words"), bits)
    texts = small_batches(docs).select(F.coalesce("text", F.lit("")).alias("text"))
    packed = "bucket int, keys binary, values binary"

    def count_pairs(codes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return bigrams(codes, before), np.ones((len(codes), 1), np.int64)

    def write_pairs(table: pa.Table) -> pa.Table:
        keys, counts = add_up(_joined(table["keys"], np.uint64), _joined(table["values"], np.int64)[:, None])
        pairs.write(table["bucket"][0].as_py(), keys, _smallest(counts))
        return _counts_of_counts(counts[:, 0], int(counts.sum()))

    def count_words(codes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = pairs.find(bigrams(codes, before), np.zeros(1))[:, 0]
        own, context = np.zeros((2, len(codes), len(WORD_FIELDS)))
        own[:, 0], own[:, 4] = 1, 1 / seen
        context[:, 0] = before == BEGIN
        context[np.arange(len(codes)), np.minimum(seen, 3).astype(int)] = 1 / seen
        return np.concatenate((codes, before)), np.concatenate((own, context))

    def write_words(table: pa.Table) -> pa.Table:
        keys, sums = add_up(_joined(table["keys"], np.uint64), _joined(table["values"], float).reshape(-1, len(WORD_FIELDS)))
        sums = np.rint(sums).astype(np.int64)
        words.write(table["bucket"][0].as_py(), keys, _smallest(sums))
        sums = sums[keys != BEGIN]
        return _counts_of_counts(sums[:, 4], int(sums[:, 0].sum()))

    of_pairs = _summary(texts.mapInArrow(lambda batches: _packed(batches, pairs, count_pairs), packed), write_pairs)
    of_words = _summary(texts.mapInArrow(lambda batches: _packed(batches, words, count_words), packed), write_words)
    taken = discounts(**of_words)
    n1, n2 = of_words["n1"], of_words["n2"]
    lost = np.dot(taken, (n1, n2, of_words["distinct"] - n1 - n2))
    return BigramModel(words, pairs, of_words["total"], of_words["distinct"], of_pairs["distinct"], discounts(**of_pairs), taken,
                       float(lost / of_pairs["distinct"]) if of_pairs["distinct"] else 1.0)


def run_language_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a model of nine tenths of them; the other tenth is held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    model = fit(docs.where(~held_out))
    return docs.withColumn("scores", model.score(F.col("text"))).select(
        "doc_id", held_out.alias("held_out"), "scores.n_tokens", "scores.n_known", F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "scores.base_score", "scores.score")
