"""Delete runs of lines that already stand earlier in the corpus.

A run counts if its lines hold ``LEAST_CHARACTERS`` characters or more; shorter
coincidences ("And so on.") stay. Comparing every run with every other is out of
the question, so lines are winnowed: of each shortest window that is long enough,
the line with the smallest hash is its fingerprint. Equal runs hold an equal
window and so share a fingerprint, which makes the selection a guarantee and not a
sample. Positions that share fingerprints are joined, each match is extended to
the windows before and after it, and a window is deleted where an equal one comes
earlier (a smaller doc_id, or the same document further up).

The work is expressed in DataFrame functions alone. Blank lines never match; one
inside a deleted window goes with it. A null text stays null. Rows that repeat both id and text count as one
document and are treated alike; a null id comes before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orbweaver.llm.frames import free_name, read_corpus, small_side, stored

LEAST_CHARACTERS = 40


def _document(docs: DataFrame) -> Column:
    """Identity and order of a document: its id, then its text's hash."""
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def line_windows(docs: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """The shortest long-enough windows from and up to every line: document, first, last,
    the hash of all lines, and the fingerprint (hash and position of one line)."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), _document(docs).alias("document"), "text")
    lines = rows.select("row", "document", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.where(F.trim(F.translate("content", "\t\r\x0b\x0c", "    ")) != "").select(
        "row", "document", "line", F.xxhash64("content").alias("code"), F.char_length("content").alias("size"))
    in_order = Window.partitionBy("row").orderBy("line")
    lines = lines.withColumn("end", F.sum("size").over(in_order)).withColumn("start", F.col("end") - F.col("size"))

    onward = Window.partitionBy("row").orderBy("start").rangeBetween(0, least - 1)
    back = Window.partitionBy("row").orderBy("end").rangeBetween(-(least - 1), 0)

    def window(frame: Window, kind: str) -> Column:
        return F.struct(F.min("line").over(frame).alias("first"), F.max("line").over(frame).alias("last"),
                        F.sum("size").over(frame).alias("size"), F.xxhash64(F.collect_list("code").over(frame)).alias("window"),
                        F.min(F.struct("code", "line")).over(frame).alias("mark")).alias(kind)

    both = lines.select("document", "size", window(onward, "onward"), window(back, "back"))
    # a line that is long enough is its own window in both directions
    found = both.select("document", F.explode(F.when(F.col("size") >= least, F.array("onward")).otherwise(F.array("onward", "back"))).alias("w"))
    return found.where(F.col("w.size") >= least).select(
        "document", "w.first", "w.last", "w.window", F.col("w.mark.code").alias("mark"), F.col("w.mark.line").alias("mark_line"))


def repeated_runs(docs: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """Per document with repeats: the runs (first and last line) to delete, in order."""
    windows = stored(line_windows(docs, least), "line-windows")
    place = F.struct("document", "mark_line")
    shared = stored(windows.groupBy("mark").agg(F.min(place).alias("one"), F.max(place).alias("other")).where(
        "one != other").select("mark"), "line-marks")
    matched = windows.join(small_side(shared), "mark", "left_semi")

    # stored apart from the join, so that a window which fills a large part of the corpus can be split
    origin = stored(matched.groupBy("window").agg(
        F.min(F.struct("document", "first")).alias("origin"),
        F.max(F.struct("document", "first")).alias("latest")).where("origin != latest").drop("latest"), "line-origins")
    later = matched.join(small_side(origin), "window").where(F.struct("document", "first") > F.col("origin"))

    # windows that touch form one run
    upward = Window.partitionBy("document").orderBy("first", "last")
    reach = F.max("last").over(upward.rowsBetween(Window.unboundedPreceding, -1))
    runs = later.select("document", "first", "last").distinct().withColumn("opens", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("opens").over(upward)).groupBy("document", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    return runs.groupBy("document").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))


def delete_repeated_runs(docs: DataFrame, least: int = LEAST_CHARACTERS) -> tuple[DataFrame, str]:
    """``docs`` with repeated runs cut out of ``text``, and a column, whose name is returned,
    with the deleted runs (array of first and last line, null if none)."""
    document, removed = free_name(docs, "document"), free_name(docs, "deleted_runs")
    runs = stored(repeated_runs(docs, least), "line-runs").toDF(document + "_", removed)
    joined = docs.withColumn(document, _document(docs)).join(small_side(runs), F.col(document).eqNullSafe(F.col(document + "_")), "left")

    lines, gone = F.split("text", "\n"), F.col(removed)
    # what stays: before the first run, between runs, and after the last
    stays = F.transform(F.sequence(F.lit(0), F.size(gone)), lambda k: F.slice(
        lines,
        F.when(k == 0, 1).otherwise(F.get(gone, k - 1)["last"] + 2),
        F.greatest(F.lit(0), F.coalesce(F.get(gone, k)["first"], F.size(lines))
                   - F.when(k == 0, 0).otherwise(F.get(gone, k - 1)["last"] + 1))))
    text = F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(F.flatten(stays), "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns], removed), removed


def run_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its repeated runs of lines, and which lines went."""
    docs, removed = delete_repeated_runs(read_corpus(spark, base_dir, "documents").select("doc_id", "text"))
    gone = F.aggregate(F.coalesce(removed, F.array().cast(docs.schema[removed].dataType)), F.lit(0),
                       lambda n, run: n + run["last"] - run["first"] + 1)
    return docs.select("doc_id", gone.alias("n_deleted_lines"), F.col(removed).alias("deleted_runs"), "text")
