"""Fill-in-middle training texts: a passage is moved to the end of its document.

Each text is cut at two random character positions into prefix, middle and suffix,
and written with markers in one of two orders: ``<P>prefix<S>suffix<M>middle`` (psm)
or ``<S>suffix<P>prefix<M>middle`` (spm). Some texts stay plain, and so do empty ones
and those that hold a marker themselves, so every output can be turned back.

Cuts are positions of characters, while texts are bytes of UTF-8. A learned index
finds the byte of each cut: line segments, fitted to the byte offsets of all character
boundaries with a bounded error, predict the offset, and a stored one-byte residual
corrects it exactly.

The draw depends on the seed and the doc_id alone. Rows without a doc_id share one
draw, null texts count as empty, and a text of any length is handled whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbweaver.llm import textbatch as tb
from orbweaver.llm.frames import free_name, read_corpus, small_batches

#: Largest distance in bytes between a segment and the boundaries it covers; residuals fit one byte.
MOST_ERROR = 100
#: The index is fitted to this many bytes at a time.
BLOCK_BYTES = 1 << 20

MARKERS = ("<P>", "<S>", "<M>")

FILL_IN_MIDDLE_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
           sha256('1:' || coalesce(CAST(doc_id AS VARCHAR), '')) AS h
    FROM documents
), numbers AS (
    SELECT doc_id, text, n,
           ('0x' || h[1:8])::BIGINT % (n + 1) AS a, ('0x' || h[9:16])::BIGINT % (n + 1) AS b,
           ('0x' || h[17:24])::BIGINT % 100 AS plain, ('0x' || h[25:32])::BIGINT % 100 AS suffix_first
    FROM drawn
), cut AS (
    SELECT doc_id, text, n, least(a, b) AS a, greatest(a, b) AS b,
           CASE WHEN n = 0 OR plain >= 90 OR regexp_matches(text, '<[PSM]>') THEN 'plain'
                WHEN suffix_first < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM numbers
)
SELECT doc_id, n, form,
       CASE WHEN form != 'plain' THEN a END AS prefix_chars,
       CASE WHEN form != 'plain' THEN b - a END AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN text
                        WHEN 'psm' THEN '<P>' || substr(text, 1, a) || '<S>' || substr(text, b + 1) || '<M>' || substr(text, a + 1, b - a)
                        ELSE '<S>' || substr(text, b + 1) || '<P>' || substr(text, 1, a) || '<M>' || substr(text, a + 1, b - a) END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM cut
"""


def fit_segments(offsets: np.ndarray, most_error: int = MOST_ERROR) -> tuple[np.ndarray, np.ndarray]:
    """First rank and slope of lines that each pass within ``most_error`` of all their ``offsets``.

    A line starts exactly on an offset and runs on for as long as one slope fits.
    """
    starts, slopes, first = [], [], 0
    while first < len(offsets):
        low, high, end, width = -np.inf, np.inf, first + 1, 1024
        while end < len(offsets):
            run = np.arange(end - first, min(end + width, len(offsets)) - first)
            rise = offsets[first + run] - offsets[first]
            lows = np.maximum(np.maximum.accumulate((rise - most_error) / run), low)
            highs = np.minimum(np.minimum.accumulate((rise + most_error) / run), high)
            fits = int(np.argmax(lows > highs)) if lows[-1] > highs[-1] else len(run)
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            end += fits
            if fits < len(run):
                break
            width = min(2 * width, 1 << 16)
        starts.append(first)
        slopes.append((low + high) / 2 if np.isfinite(low) else 0.0)
        first = end
    return np.array(starts, np.int64), np.array(slopes)


@dataclass
class BoundaryIndex:
    """Byte offset of every character boundary of some UTF-8 text, by the boundary's rank."""

    start: np.ndarray      # rank of each segment's first boundary
    offset: np.ndarray     # its byte offset
    slope: np.ndarray      # bytes per character
    residual: np.ndarray   # per boundary: true offset less the predicted one

    @classmethod
    def fit(cls, data: np.ndarray) -> BoundaryIndex:
        parts, rank = [], 0
        for at in range(0, len(data) + 1, BLOCK_BYTES):
            block = data[at:at + BLOCK_BYTES]
            offsets = np.flatnonzero((block & 0xC0) != 0x80) + at
            if at + BLOCK_BYTES > len(data):
                offsets = np.append(offsets, len(data))
            start, slope = fit_segments(offsets)
            index = cls(start, offsets[start], slope, np.zeros(len(offsets), np.int8))
            index.residual = (offsets - index.find(np.arange(len(offsets)))).astype(np.int8)
            index.start += rank
            rank += len(offsets)
            parts.append(index)
        return cls(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("start", "offset", "slope", "residual")))

    def find(self, rank: np.ndarray) -> np.ndarray:
        """Predict the byte offset of each boundary, then correct it."""
        segment = np.searchsorted(self.start, rank, side="right") - 1
        predicted = self.offset[segment] + np.rint(self.slope[segment] * (rank - self.start[segment])).astype(np.int64)
        return predicted + self.residual[rank]


def _rearranged(texts: pa.Array, begin: pa.Array, end: pa.Array, form: pa.Array) -> pa.Array:
    """Each text in its form, its middle lying between the characters ``begin`` and ``end``."""
    begins, ends, forms, out = begin.to_numpy(), end.to_numpy(), form.to_pylist(), []
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in MARKERS)
    for first, last, data, offsets in tb.slices(texts):
        index = BoundaryIndex.fit(data)
        raw = data.tobytes()
        chars = [np.count_nonzero((data[a:b] & 0xC0) != 0x80) for a, b in zip(offsets, offsets[1:])]
        rank = np.concatenate(([0], np.cumsum(chars, dtype=np.int64)))[:-1]
        cuts = zip(offsets, index.find(rank + begins[first:last]), index.find(rank + ends[first:last]), offsets[1:], forms[first:last])
        for start, a, b, stop, kind in cuts:
            if kind == "plain":
                out.append(raw[start:stop])
                continue
            prefix, suffix = prefix_mark + raw[start:a], suffix_mark + raw[b:stop]
            out.append((prefix + suffix if kind == "psm" else suffix + prefix) + middle_mark + raw[a:b])
    return pa.array(out, pa.binary()).cast(pa.string())


def restore(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    part = F.split(output, "<[PSM]>", -1)
    prefix, suffix = (F.when(form == "psm", part[a]).otherwise(part[b]) for a, b in ((1, 2), (2, 1)))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, part[3], suffix))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> tuple[DataFrame, str]:
    """``docs`` (doc_id, text, ...) with one more column, whose name is returned: a struct of n (characters),
    form, prefix_chars, middle_chars (null where plain) and output (the rearranged text)."""
    text = F.coalesce("text", F.lit(""))
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digits, 1 + 8 * k, 8), 16, 10).cast("bigint") for k in range(4)]
    n = F.char_length(text).cast("bigint")
    holds_marker = text.contains(MARKERS[0]) | text.contains(MARKERS[1]) | text.contains(MARKERS[2])
    form = (F.when((n == 0) | holds_marker | (draw[2] % 100 >= 100 - plain_percent), "plain")
            .when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cuts = draw[0] % (n + 1), draw[1] % (n + 1)

    name, drawn = free_name(docs, "fill_in_middle"), free_name(docs, "drawn")
    rearranged = F.arrow_udf(_rearranged, "string")
    rows = small_batches(docs).withColumn(drawn, F.struct(n.alias("n"), form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b")))
    d = {c: F.col(f"{drawn}.{c}") for c in ("n", "form", "a", "b")}
    cut = d["form"] != "plain"
    return rows.withColumn(name, F.struct(
        d["n"], d["form"], F.when(cut, d["a"]).alias("prefix_chars"), F.when(cut, d["b"] - d["a"]).alias("middle_chars"),
        rearranged(text, d["a"], d["b"], d["form"]).alias("output"))).drop(drawn), name


def run_fill_in_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rearrange every document; return its cuts, and digests of the output and of the text restored from it."""
    docs, m = fill_in_middle(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
    output, form = F.col(f"{m}.output"), F.col(f"{m}.form")
    return docs.select("doc_id", *[F.col(f"{m}.{c}").alias(c) for c in ("n", "form", "prefix_chars", "middle_chars")],
                       F.sha2(output, 256).alias("output_sha256"), F.sha2(restore(output, form), 256).alias("restored_sha256"))
