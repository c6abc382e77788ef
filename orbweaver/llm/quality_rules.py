"""Quality rules whose cut-offs follow each language and source.

Fixed limits ("at most 10% symbols") fit one kind of text and misjudge others.
Here every document is measured, each (language, source) pair keeps a mergeable
quantile sketch of every measure, and a document is rejected when a measure lies
far outside the usual range of its own pair. The fewer documents a pair has, the more
its range leans on the merged sketch of its language, and that one on the whole corpus.

A null text has no words and fails the base rules. Null languages and sources
form groups of their own. Rows are judged one by one, so repeated rows and
repeated ids each get their verdict, and further columns are left alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbweaver.llm import textbatch as tb
from orbweaver.llm.frames import free_name, read_corpus, small_batches, small_side, stored

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_echoes")
MEASURES_TYPE = "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">"

#: Per signal: the least spread assumed, so that a group of very uniform texts doesn't reject small deviations.
SIGNALS = {"word_length": 0.35, "symbol_share": 0.01, "capital_share": 0.03, "echo_share": 0.01}
#: How many spreads (median to upper or lower quartile) a signal may lie from the median.
REACH = 6.0
#: The next larger group counts as this many documents in the range of a smaller one.
BORROWED_DOCUMENTS = 200

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def _measure_slice(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    words = tb.split_words(data, offsets)
    letters = ((data & 0xC0) != 0x80) & ~tb.IS_SPACE[data]
    windows, at = tb.shingles(words, 5)
    shared, _ = tb.repeats(windows, words.text[at])
    covered = np.zeros(len(words.code), dtype=bool)
    for k in range(5):
        covered[at[shared] + k] = True

    echoes = np.zeros(len(words.code), dtype=bool)
    echoes[1:] = (words.code[1:] == words.code[:-1]) & (words.text[1:] == words.text[:-1])

    # lines that hold a word, compared as written
    breaks = np.flatnonzero(data == 10)
    begin = np.union1d(offsets[:-1], breaks + 1)
    begin = begin[begin < len(data)]
    end = np.append(begin[1:], len(data))[:len(begin)]
    end = end - (data[end - 1] == 10)
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    begin, end = begin[filled], end[filled]
    line_text = np.searchsorted(offsets, begin, side="right") - 1
    _, again = tb.repeats(tb.hash_spans(data, begin, end), line_text)

    texts = len(offsets) - 1
    return [
        np.diff(words.first),
        tb.sums_between(letters, offsets),
        tb.sums_between(_IS_SYMBOL[data], offsets),
        np.bincount(line_text[again], minlength=texts),
        tb.sums_between(covered, words.first),
        tb.sums_between(_IS_CAPITAL[data], offsets),
        tb.sums_between(echoes, words.first),
    ]


def measure_texts(texts: pa.Array) -> pa.Array:
    """The ``MEASURES`` of each text: counts of words, characters in words, symbols,
    repeated lines, words inside repeated 5-word windows, A-Z letters, and words equal to the one before."""
    parts = [_measure_slice(data, offsets) for _, _, data, offsets in tb.slices(texts)]
    columns = [np.concatenate([p[i] for p in parts] or [np.zeros(0)]).astype(np.int64) for i in range(len(MEASURES))]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(MEASURES))


def measures(text: Column) -> Column:
    """Column of measures; see ``measure_texts``."""
    @F.arrow_udf(MEASURES_TYPE)
    def measured(texts: pa.Array) -> pa.Array:
        return measure_texts(texts)

    return measured(text)


def base_failed(m: str) -> Column:
    """Too short, or more than a fifth of the words inside repeated windows."""
    return (F.col(f"{m}.n_words") < 10) | (100 * F.col(f"{m}.n_repeat_words") > 20 * F.col(f"{m}.n_words"))


def _signals(m: str) -> dict[str, Column]:
    chars = F.greatest(F.col(f"{m}.word_chars"), F.lit(1))
    return {
        "word_length": F.col(f"{m}.word_chars") / F.greatest(F.col(f"{m}.n_words"), F.lit(1)),
        "symbol_share": F.col(f"{m}.n_symbols") / chars,
        "capital_share": F.col(f"{m}.n_capitals") / chars,
        "echo_share": F.col(f"{m}.n_echoes") / F.greatest(F.col(f"{m}.n_words"), F.lit(1)),
    }


def fit_thresholds(measured: DataFrame, m: str = "m") -> DataFrame:
    """Allowed range of every signal per (lang, source), from mergeable quantile sketches.

    ``measured`` has columns lang, source and the measures ``m``. Returns lang, source and
    ``<signal>_low`` / ``<signal>_high``; one row per pair.
    """
    judged = measured.where(~base_failed(m)).select("lang", "source", *[c.alias(s) for s, c in _signals(m).items()])
    pairs = stored(judged.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(s).alias(s) for s in SIGNALS]), "quality-sketches")

    def merged(keys: list[str], prefix: str) -> DataFrame:
        sums = [F.sum("n").alias(f"{prefix}n"), *[F.kll_merge_agg_double(s).alias(prefix + s) for s in SIGNALS]]
        return pairs.groupBy(*keys).agg(*sums)

    by_lang = merged(["lang"], "lang_").withColumnRenamed("lang", "lang_key")
    everything = merged([], "all_")
    joined = pairs.join(by_lang, F.col("lang").eqNullSafe(F.col("lang_key"))).join(F.broadcast(everything))

    def quantile(signal: str, q: float) -> Column:
        own, in_lang, overall = (F.kll_sketch_get_quantile_double(prefix + signal, F.lit(q)) for prefix in ("", "lang_", "all_"))
        wider = (F.col("lang_n") * in_lang + BORROWED_DOCUMENTS * overall) / (F.col("lang_n") + BORROWED_DOCUMENTS)
        return (F.col("n") * own + BORROWED_DOCUMENTS * wider) / (F.col("n") + BORROWED_DOCUMENTS)

    out = [F.col("lang"), F.col("source")]
    for signal, least in SIGNALS.items():
        low, mid, high = (quantile(signal, q) for q in (0.25, 0.5, 0.75))
        out.append((mid - REACH * F.greatest(mid - low, F.lit(least))).alias(f"{signal}_low"))
        out.append((mid + REACH * F.greatest(high - mid, F.lit(least))).alias(f"{signal}_high"))
    return joined.select(*out)


def judge(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """``docs`` with two added columns, whose names are returned: the measures, and whether to keep the row.

    One pass measures all texts for the sketches, a second one applies the ranges,
    so no text is shuffled.
    """
    m, kept = free_name(docs, "measures"), free_name(docs, "kept")
    measured = stored(small_batches(docs).select("lang", "source", measures(F.col("text")).alias("m")), "quality-measures")
    limits = stored(fit_thresholds(measured), "quality-limits")
    limits = limits.select(F.struct("lang", "source").alias("limit_key"), F.struct(*limits.columns[2:]).alias("limit"))
    pair, limit = free_name(docs, "limit_key"), free_name(docs, "limit")
    limits = limits.toDF(pair + "_", limit)

    rows = docs.withColumn(m, measures(F.col("text"))).withColumn(pair, F.struct("lang", "source"))
    rows = rows.join(small_side(limits), F.col(pair).eqNullSafe(F.col(pair + "_")), "left")
    within = F.lit(True)
    for signal, value in _signals(m).items():
        within &= value.between(F.col(f"{limit}.{signal}_low"), F.col(f"{limit}.{signal}_high"))
    verdict = ~base_failed(m) & F.coalesce(within, F.lit(True))
    return rows.withColumn(kept, verdict).select(*[F.col(f"`{c}`") for c in docs.columns], m, kept), m, kept


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and lie in the range of their language and source."""
    judged, _, kept = judge(docs)
    return judged.where(F.col(kept)).select(*[F.col(f"`{c}`") for c in docs.columns])


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document of the corpus."""
    judged, m, kept = judge(read_corpus(spark, base_dir, "documents").select("doc_id", "text", "lang", "source"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[F.col(f"{m}.{n}").alias(n) for n in names],
                         base_failed(m).alias("base_failed"), F.col(kept).alias("kept"))
