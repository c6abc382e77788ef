"""A byte-level convolutional network that scores text quality.

A document is cut into overlapping chunks that cover it from the first byte to
the last. Learned filters slide over the byte embeddings of each chunk, their
strongest responses (max-pooling) and the chunk's share of repeated bytes give
the chunk's log-odds, and the length-weighted mean over the chunks gives one
probability for the document. The language, source and id never enter a score.

The network is fitted with numpy on at most ``TRAINING_DOCUMENTS`` labelled
documents and ``CHUNKS_PER_DOCUMENT`` chunks of each, and then applied to whole
texts in parallel. Null and empty texts count as one chunk of padding. With
labels of one kind only, every score is that kind's smoothed share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbweaver.llm import textbatch as tb
from orbweaver.llm.frames import read_corpus, small_batches

CHUNK = 512
OVERLAP = 64
EMBEDDING = 6
WIDTH = 8
STRIDE = 2
FILTERS = 24
SHARE_SCALE = 8

#: Bounds of the training sample; the labelled documents with the lowest hashes are taken, half of each kind.
TRAINING_DOCUMENTS = 6000
CHUNKS_PER_DOCUMENT = 4
EPOCHS = 8
#: Documents scoring at least this much are predicted to be good.
CUT_OFF = 0.3


def chunk_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All chunks of the texts (padded with zero bytes), the text of each, and its number of bytes."""
    step = CHUNK - OVERLAP
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - OVERLAP) // step))
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = offsets[text] + nth * step
    length = np.minimum(CHUNK, offsets[text + 1] - begin)
    padded = np.concatenate((data, np.zeros(CHUNK, np.uint8)))
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[begin].copy()
    for i in np.flatnonzero(length < CHUNK):
        chunks[i, length[i]:] = 0
    return chunks, text, length


def repeated_share(chunks: np.ndarray) -> np.ndarray:
    """How much of each chunk, padding aside, consists of 8-byte strings that it holds more than once,
    scaled to the size of the filters' responses."""
    codes = np.lib.stride_tricks.sliding_window_view(chunks, 8, axis=1).copy().view(np.uint64)[..., 0]
    codes.sort(axis=1)
    again = (codes[:, 1:] == codes[:, :-1]) & (codes[:, 1:] != 0)
    return (SHARE_SCALE * again.sum(axis=1) / np.maximum((codes != 0).sum(axis=1), 1)).astype(np.float32)


@dataclass
class ByteNetwork:
    """Weights of the network; ``prior`` replaces it where nothing could be learned."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    prior: float | None = None

    @classmethod
    def initial(cls, rng: np.random.Generator) -> ByteNetwork:
        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        return cls(normal(256, EMBEDDING, scale=0.5), normal(WIDTH * EMBEDDING, FILTERS, scale=0.15),
                   np.zeros(FILTERS, np.float32), normal(FILTERS + 1, scale=0.1), np.zeros(1, np.float32))

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        flat = self.embedding[chunks].reshape(len(chunks), CHUNK * EMBEDDING)
        view = np.lib.stride_tricks.sliding_window_view(flat, WIDTH * EMBEDDING, axis=1)
        return np.ascontiguousarray(view[:, ::STRIDE * EMBEDDING])

    def features(self, chunks: np.ndarray, batch: int = 256) -> np.ndarray:
        pooled = np.empty((len(chunks), FILTERS + 1), np.float32)
        for i in range(0, len(chunks), batch):
            response = self.windows(chunks[i:i + batch]) @ self.filters
            pooled[i:i + batch, :-1] = np.maximum(response.max(axis=1) + self.filter_bias, 0)
        pooled[:, -1] = repeated_share(chunks)
        return pooled

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        scores = [np.zeros(0)]
        for _, _, data, offsets in tb.slices(texts):
            if self.prior is not None:
                scores.append(np.full(len(offsets) - 1, self.prior))
                continue
            chunks, text, length = chunk_bytes(data, offsets)
            odds = self.features(chunks) @ self.output + self.output_bias
            weight = np.maximum(length, 1)
            mean = np.bincount(text, odds * weight) / np.bincount(text, weight)
            scores.append(1 / (1 + np.exp(-np.clip(mean, -30, 30))))
        return np.concatenate(scores)


def fit_network(chunks: np.ndarray, good: np.ndarray, weight: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> ByteNetwork:
    """Fit by Adam on the logistic loss of single chunks."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork.initial(rng)
    if not len(good) or good.min() == good.max():
        net.prior = float((good.sum() + 1) / (len(good) + 2))
        return net
    params = [net.embedding, net.filters, net.filter_bias, net.output, net.output_bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    shares, step, batch = repeated_share(chunks), 0, 64
    for epoch in range(epochs):
        order = rng.permutation(len(chunks))
        rate = 0.004 * (1 - epoch / epochs)
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            x = net.windows(chunks[rows])
            response = x @ net.filters
            best = response.argmax(axis=1)
            top = np.take_along_axis(response, best[:, None], axis=1)[:, 0] + net.filter_bias
            pooled = np.concatenate((np.maximum(top, 0), shares[rows, None]), axis=1)
            odds = pooled @ net.output + net.output_bias
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - good[rows]) * weight[rows] / len(rows)
            back = np.outer(error, net.output[:-1]) * (top > 0)
            chosen = x[np.arange(len(rows))[:, None], best]                       # row, filter, window
            by_window = back[:, :, None] * net.filters.T[None]
            by_byte = by_window.reshape(-1, EMBEDDING)
            at = (best * STRIDE)[:, :, None] + np.arange(WIDTH)
            seen = chunks[rows[:, None, None], at].ravel()
            by_embedding = np.stack([np.bincount(seen, by_byte[:, e], 256) for e in range(EMBEDDING)], axis=1)
            gradients = [by_embedding, np.einsum("rf,rfw->wf", back, chosen), back.sum(0), pooled.T @ error, error.sum(keepdims=True)]
            step += 1
            for p, g, (m, v) in zip(params, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return net


def _sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = batch.column("good").to_numpy(zero_copy_only=False)
        for first, _, data, offsets in tb.slices(batch.column("text")):
            chunks, text, _ = chunk_bytes(data, offsets)
            total = np.bincount(text)
            nth = np.arange(len(text)) - np.searchsorted(text, text)
            spread = np.minimum(total, CHUNKS_PER_DOCUMENT)[text]
            keep = np.flatnonzero((nth + 1) * spread // total[text] > nth * spread // total[text])  # evenly over the text
            yield pa.RecordBatch.from_arrays(
                [pa.array([c.tobytes() for c in chunks[keep]], pa.binary()), pa.array(good[first + text[keep]], pa.float64())],
                ["chunk", "good"])


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ByteNetwork:
    """Fit on ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) mark 1 or 0.

    Uses at most ``most`` documents, so the sample fits the session's driver at any corpus size.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("good"))
    order = [F.xxhash64(F.lit("sample"), "doc_id"), "doc_id"]
    halves = [known.where(F.col("good") == kind).orderBy(*order).limit(most // 2) for kind in (0, 1)]
    chosen = F.broadcast(halves[0].unionByName(halves[1]))  # at most `most` rows
    rows = small_batches(docs).select("doc_id", "text").join(chosen, "doc_id").select("text", "good").mapInArrow(
        _sample_chunks, "chunk binary, good double").toArrow()
    if not rows.num_rows:
        return fit_network(np.zeros((0, CHUNK), np.uint8), np.zeros(0), np.zeros(0))
    rows = rows.sort_by([("chunk", "ascending"), ("good", "ascending")])  # the same order however they arrived
    data, _ = tb.text_buffer(rows["chunk"])
    good = rows["good"].to_numpy().astype(np.float32)
    share = np.where(good > 0, good.mean(), 1 - good.mean())
    return fit_network(data.reshape(-1, CHUNK), good, (0.5 / share).astype(np.float32))


def score(text: Column, network: ByteNetwork) -> Column:
    """Probability that a text is good, as a column."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(network.score_texts(texts))

    return scored(text)


def run_quality_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a network fitted on four fifths of the labels; the other fifth is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_corpus(spark, base_dir, "documents")
    network = fit(docs, read_corpus(spark, base_dir, "labels").where(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score(F.col("text"), network).alias("score")).withColumn(
        "predicted", (F.col("score") >= CUT_OFF).cast("int"))
