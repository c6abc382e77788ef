"""Find benchmark questions in a corpus, also ones asked again with other numbers or names.

Texts are turned into templates: numbers, units behind them, and names become typed
placeholders. A capital that opens a sentence may or may not mark a name, so there is a
template for either reading. Five-word windows of the templates and of the plain words
in lower case are joined by hash with those of the benchmark. Placeholders alone would also match texts
that only share a form, so the values behind them are compared: within one copy of
a question, a value of the benchmark must always stand for the same value of the
document. A document is contaminated by an item if it holds 80% of its windows.

Items under five words have no such window; they are looked for whole.

The work is expressed in DataFrame functions alone. Null and blank texts match nothing.
Rows that repeat both id and text count as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbweaver.llm.frames import free_name, read_corpus, small_side, stored

WINDOW = 5
LEAST_SHARE = 0.8
#: Share of an item's values that must each stand for a single value of the document.
LEAST_CONSISTENT = 0.8

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
UNITS = ("%", "€", "$", "£", "mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "mph", "km/h", "kb", "mb", "gb",
         "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "meter", "meters", "metre", "metres", "kilometers",
         "gram", "grams", "kilograms", "pound", "pounds", "ounce", "ounces", "ton", "tons", "liter", "liters", "litre", "litres",
         "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
         "cent", "cents", "dollar", "dollars", "euro", "euros", "percent", "degree", "degrees")
SPACES = " \t\n\x0b\f\r"


def template(text: Column, openings: bool = False) -> Column:
    """``text`` in lower case with placeholders; it has as many words as before.

    With ``openings``, capitals that open a sentence count as names too.
    """
    units = "|".join(u.replace("$", r"\$") for u in sorted(UNITS, key=len, reverse=True))
    number = r"[+-]?\d+(?:[.,:/]\d+)*"
    before = r"(?<![\p{L}\p{N}'’-])" if openings else r"(?<=\p{Ll}[,;]?\s{1,2})"
    # looking for a capital first spares most characters the look back
    text = F.regexp_replace(text, rf"(?=\p{{Lu}}){before}\p{{Lu}}[\p{{L}}'’-]*", NAME)
    text = F.regexp_replace(text, rf"(?i){number}(\s?)(?:{units})(?!\p{{L}})", f"{NUMBER}$1{UNIT}")
    return F.lower(F.regexp_replace(text, number, NUMBER))


def words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(SPACES)), r"[\x20\x09-\x0D]+")


def _windows(rows: DataFrame, key: str, at: str, size: int = WINDOW) -> DataFrame:
    """Hashes of all windows of ``size`` words of ``rows`` (key, text) in each form, with the first word of each."""
    text = F.col("text")
    forms = {"plain": F.lower(text), "inside": template(text), "anywhere": template(text, openings=True)}
    tokens = rows.select(key, *[words(form).alias(name) for name, form in forms.items()]).where(F.size("plain") >= size)
    hashes = F.transform(F.sequence(F.lit(0), F.size("plain") - size), lambda i: F.array_distinct(
        F.array(*[F.xxhash64(*[F.get(name, i + k) for k in range(size)]) for name in forms])))
    return tokens.select(key, F.posexplode(hashes).alias(at, "hashes")).select(key, at, F.explode("hashes").alias("window"))


def _slots(rows: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """The words of ``rows`` (key, text) that became placeholders, as written, and whether only as an ``opening``."""
    text = F.col("text")
    pairs = F.arrays_zip(words(template(text, openings=True)).alias("form"), words(template(text)).alias("inside"), words(text).alias("word"))
    return rows.select(key, F.posexplode(pairs).alias(at, "pair")).where(F.col("pair.form").contains("<")).select(
        key, at, F.lower("pair.word").alias(value), (~F.col("pair.inside").contains("<")).alias("opening"))


def _identified(rows: DataFrame, number: str, key: str) -> DataFrame:
    return rows.select(F.struct(F.col(number).alias("id"), F.xxhash64("text").alias("text_hash")).alias(key), "text")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of ``document`` and ``item`` (each a struct of id and text_hash) with the ``share``
    of the item's windows that the document holds."""
    documents = _identified(docs, "doc_id", "document")
    items = _identified(benchmark, "item_id", "item").distinct()
    length = F.when(F.btrim("text", F.lit(SPACES)) != "", F.size(words(F.col("text"))))
    short = sorted(r["n"] for r in items.select(length.alias("n")).where(F.col("n") < WINDOW).distinct().collect())
    found = _windows(items, "item", "item_at")
    places = _windows(documents, "document", "at")
    for n in short:  # at most four lengths
        found = found.union(_windows(items.where(length == n), "item", "item_at", n))
        places = places.union(_windows(documents, "document", "at", n))
    item_windows = stored(found, "benchmark-windows")
    sizes = item_windows.groupBy("item").agg(F.count_distinct("item_at").alias("item_windows"))

    hits = stored(places.join(small_side(item_windows), "window").select(
        "document", "item", "item_at", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "benchmark-hits")

    def held(found: DataFrame) -> DataFrame:
        counts = found.groupBy("document", "item").agg(F.count_distinct("item_at").alias("n"))
        return counts.join(sizes, "item").withColumn("share", F.col("n") / F.col("item_windows")).where(F.col("share") >= LEAST_SHARE)

    likely = stored(held(hits).select("document", "item"), "benchmark-likely")

    # values behind the placeholders, for each copy (shift) of an item in a document
    item_slots = stored(_slots(items, "item", "slot", "item_value"), "benchmark-slots")
    filled = small_side(likely.join(item_slots, "item", "left_semi").select("document").distinct())
    values = _slots(documents.join(filled, "document", "left_semi"), "document", "place", "value").drop("opening")
    in_copy = hits.join(likely, ["document", "item"], "left_semi").join(item_slots, "item").where(
        F.col("slot").between(F.col("item_at"), F.col("item_at") + WINDOW - 1)).select(
        "document", "item", "shift", "item_value", "opening", (F.col("slot") + F.col("shift")).alias("place"))
    meanings = in_copy.join(values, ["document", "place"]).groupBy("document", "item", "shift", "item_value").agg(
        F.count_distinct("value").alias("n"), F.bool_or(~F.col("opening") | (F.col("value") != F.col("item_value"))).alias("telling")).where(
        "telling")  # an unchanged opening word is no value
    unlike = meanings.groupBy("document", "item", "shift").agg(F.avg((F.col("n") == 1).cast("int")).alias("consistent")).where(
        F.col("consistent") < LEAST_CONSISTENT)
    return held(hits.join(likely, ["document", "item"], "left_semi").join(unlike, ["document", "item", "shift"], "left_anti")).select(
        "document", "item", "share")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    key = free_name(docs, "document")
    found = stored(contaminated(docs, benchmark).select(F.col("document").alias(key + "_")).distinct(), "benchmark-documents")
    identity = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    return docs.withColumn(key, identity).join(small_side(found), F.col(key) == F.col(key + "_"), "left_anti").drop(key)


def run_benchmark_decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    found = contaminated(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
    return found.select(F.col("document.id").alias("doc_id"), F.col("item.id").alias("item_id"), "share").distinct()
