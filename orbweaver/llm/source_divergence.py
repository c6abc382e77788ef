"""How differently the sources of each language use words.

A term is a run of letters (ASCII letters, of which capitals count as small, and all
other characters beyond ASCII). Tasks build a pointer to the start of every term in
the raw bytes of their texts and sort the pointers by multikey quicksort: by eight
bytes at a time, going on only inside runs that are still equal. Each run of equal
terms then yields its documents and occurrences per source. Spark adds these up, so
only distinct terms are shuffled.

Each language keeps the terms that occur in enough of its documents. From their
smoothed shares, in whole billionths, follow

* for each pair of sources of a language, the sum of all differences between shares,
* for each source, the terms that it uses more than its language does.

Every row counts as a document. Null texts, languages and sources count as empty. A
term of any length is compared whole. Sources without any term take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbweaver.llm import textbatch as tb
from orbweaver.llm.frames import read_corpus, small_batches, small_side, stored

LEAST_DOCUMENTS = 30
#: Occurrences added to every count before shares are taken.
SMOOTHING = 5
#: Most unusual terms reported for each source.
TOP_TERMS = 50
SHARE_UNIT = 1_000_000_000

SLICE_BYTES = 4 << 20
#: Terms that are equal for this many bytes are compared whole from there on.
LONG_TERM = 64

#: Letters in lower case; everything that separates terms becomes a blank.
_FOLDED = np.where((tb.LOWER >= 97) & (tb.LOWER <= 122) | (tb.LOWER >= 128), tb.LOWER, 32).astype(np.uint8)
_LEADING = np.array([0] + [(1 << 64) - (1 << (64 - 8 * k)) for k in range(1, 9)], np.uint64)

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
), terms AS (
    SELECT id, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM docs
), kept AS (
    SELECT lang, term FROM terms GROUP BY ALL HAVING count(DISTINCT id) >= 30
), size AS (
    SELECT lang, count(*) AS v FROM kept GROUP BY lang
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM terms JOIN kept USING (lang, term) GROUP BY ALL
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), filled AS (
    SELECT s.lang, s.source, k.term, coalesce(n, 0)::HUGEINT AS n, v
    FROM sources s JOIN kept k USING (lang) JOIN size USING (lang) LEFT JOIN counts USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, n, 1 + (1000000000 * (n + 5)) // (sum(n) OVER (PARTITION BY lang, source)::HUGEINT + 5 * v) AS p FROM filled
), by_lang AS (
    SELECT lang, term, 1 + (1000000000 * (sum(n)::HUGEINT + 5)) // ((sum(sum(n)) OVER (PARTITION BY lang))::HUGEINT + 5 * any_value(v)) AS q
    FROM filled GROUP BY lang, term
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0)::BIGINT AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN (SELECT x.lang, x.source AS one, y.source AS other, sum(abs(x.p - y.p)) AS value
               FROM shares x JOIN shares y USING (lang, term) GROUP BY ALL) d ON d.lang = a.lang AND d.one = a.source AND d.other = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares JOIN by_lang USING (lang, term) WHERE n > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank FROM found
)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 50
"""


def sort_terms(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort pointers to the terms ``data[start:end]``: their order, and the number of the run of equal terms each is in."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    windows = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    length = end - start

    def keys(pointers: np.ndarray, depth: int) -> np.ndarray:
        left = np.minimum(length[pointers] - depth, 8)
        return windows[start[pointers] + depth].astype(np.uint64) & _LEADING[left]

    first = keys(np.arange(len(start)), 0)
    order = np.argsort(first, kind="quicksort")
    begins = np.ones(len(order), dtype=bool)
    begins[1:] = first[order][1:] != first[order][:-1]
    for depth in range(8, LONG_TERM + 1, 8):
        run = np.cumsum(begins) - 1
        goes_on = np.bincount(run, length[order] > depth) > 0
        left = np.flatnonzero(goes_on[run] & (np.bincount(run)[run] > 1))
        if not len(left):
            break
        pointers, run = order[left], run[left]
        if depth < LONG_TERM:
            key = keys(pointers, depth)
        else:
            whole = [data[start[p]:end[p]].tobytes() for p in pointers]
            number = {term: i for i, term in enumerate(sorted(set(whole)))}
            key = np.array([number[term] for term in whole])
        within = np.lexsort((key, run))
        order[left], key = pointers[within], key[within]
        begins[left[1:]] |= key[1:] != key[:-1]
    return order, np.cumsum(begins) - 1


def _cut_out(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges as strings."""
    length = end - start
    edges = np.concatenate(([0], np.cumsum(length)))
    at = np.arange(edges[-1]) + np.repeat(start - edges[:-1], length)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data[at]))


def _runs_of_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of texts: the documents and occurrences of every term, per language and source."""
    for batch in batches:
        groups = batch.select(["lang", "source"]).to_struct_array().to_pylist()
        numbers = {g: i for i, g in enumerate(dict.fromkeys((g["lang"], g["source"]) for g in groups))}
        langs, sources = (pa.array([g[k] for g in numbers], pa.string()) for k in (0, 1))
        group = np.array([numbers[g["lang"], g["source"]] for g in groups], np.int64)
        for first, last, data, offsets in tb.slices(batch.column("text"), SLICE_BYTES):
            data = _FOLDED[data]
            start, end = tb.word_bounds(data, offsets)
            if not len(start):
                continue
            order, run = sort_terms(data, start, end)
            text = np.searchsorted(offsets, start[order], side="right") - 1
            in_text, occurrences = np.unique(run * (last - first) + text, return_counts=True)
            run_of, text_of = np.divmod(in_text, last - first)
            in_group, where = np.unique(run_of * len(numbers) + group[first + text_of], return_inverse=True)
            run_of, group_of = np.divmod(in_group, len(numbers))
            one = order[np.searchsorted(run, run_of)]
            yield pa.RecordBatch.from_arrays([
                langs.take(pa.array(group_of)), sources.take(pa.array(group_of)), _cut_out(data, start[one], end[one]),
                pa.array(np.bincount(where), pa.int64()), pa.array(np.bincount(where, occurrences).astype(np.int64))],
                ["lang", "source", "term", "docs", "n"])


def _share(count: Column, total: Column, kept: Column) -> Column:
    """1 + floor(10^9 (count + 5) / (total + 5 kept)), without rounding."""
    wide = "decimal(28,0)"
    return 1 + F.call_function("div", (count + SMOOTHING).cast(wide) * F.lit(SHARE_UNIT).cast("decimal(10,0)"), (total + SMOOTHING * kept).cast(wide))


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the differences between the shares of each two sources, over the terms of a task.

    A task holds one number for each pair of a language's sources, as the result does.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in dict.fromkeys(langs):
            rows = batch.filter(pa.array(langs == lang))
            shares = rows.column("p").flatten().to_numpy().reshape(rows.num_rows, -1)
            total = sums.setdefault(lang, np.zeros((shares.shape[1],) * 2, np.int64))
            for i in range(len(total)):
                total[i] += np.abs(shares - shares[:, i:i + 1]).sum(axis=0)
    for lang, total in sums.items():
        for i, values in enumerate(total):
            n = len(values)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * n, pa.string()), pa.array([i] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(values)],
                                             ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare the sources of each language of ``docs`` (text, lang, source).

    Returns lang, source, part, item, value and rank. In part ``pair``, item is another source of
    the language and value their difference; in part ``term``, item is a term that the source uses
    more than its language, and value by how much. Values are in billionths.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = small_batches(texts).mapInArrow(_runs_of_terms, "lang string, source string, term string, docs bigint, n bigint").groupBy(
        "lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    terms = stored(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source")).where(
        F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), "divergence-terms")

    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("n").alias("total"))
    totals = terms.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    languages = stored(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("sources")).join(sizes, "lang", "left"), "divergence-languages")

    held = lambda s: F.coalesce(F.element_at("by_source", s["source"]), F.lit(0).cast("bigint"))
    shares = terms.join(small_side(languages), "lang").select(
        "lang", "term", "by_source", "sources", _share(F.col("n"), F.col("total"), F.col("kept")).alias("q"),
        F.transform("sources", lambda s: _share(held(s), s["n"], F.col("kept"))).alias("p"))

    sums = shares.select("lang", "p").mapInArrow(_differences, "lang string, a int, b int, value bigint").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = languages.select("lang", "sources", F.posexplode("sources").alias("a", "one")).select(
        "lang", "a", "one", F.posexplode("sources").alias("b", "other")).where("a != b").join(sums, ["lang", "a", "b"], "left").select(
        "lang", F.col("one.source").alias("source"), F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
    unusual = shares.select("lang", "term", "by_source", "sources", "q", F.posexplode("p").alias("a", "share")).select(
        "lang", F.col("sources")[F.col("a")]["source"].alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - F.col("q")).alias("value"), "by_source").where(
        (F.col("value") > 0) & F.map_contains_key("by_source", F.col("source"))).drop("by_source")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        unusual.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS))


def run_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Differences between the sources of every language, and the terms that mark each source."""
    return source_divergence(read_corpus(spark, base_dir, "documents"))
