"""Connection records: parse, validate and ingest raw comma-separated lines.

A clean line has 42 comma-separated fields: field 0 is a number, fields 1-3 are
the categories protocol, service and tcp_state, fields 4-40 are numbers and
field 41 is the label (normally ending with a dot). Everything is done with
column expressions, so parsing runs inside whole-stage code generation and
filters on the raw columns still reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

N_FIELDS = 42
LABEL_FIELD = 41
CATEGORY_FIELDS = (("protocol", 1), ("service", 2), ("tcp_state", 3))
CATEGORY_COLUMNS = tuple(name for name, _ in CATEGORY_FIELDS)
# 0-based field positions of the 38 numbers, in the order they enter a vector.
NUMERIC_FIELDS = (0,) + tuple(range(4, 41))
N_NUMERIC = len(NUMERIC_FIELDS)

# A finite decimal number: optional sign, digits with an optional fraction,
# optional exponent, blanks allowed around it.
NUMBER_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
# A valid raw line: a number, three non-empty text fields, 37 numbers and a
# non-empty label (42 fields), then any trailing commas and at most one
# carriage return, which cleaning removes (so it can't be the label itself).
RAW_LINE_PATTERN = (r"\A" + NUMBER_PATTERN + r"(,[^,]+){3}(," + NUMBER_PATTERN + r"){37},(?!\r\z)[^,]+,*\r?\z")
# Only a number with a 3-digit exponent or 200 digits can overflow a double:
# 200 digits with a 2-digit exponent stay below 1e300.
MAY_OVERFLOW_PATTERN = r"[eE][+-]?[0-9]*[0-9]{3}|[0-9]{200}"

VALID_COLUMNS = ("rec_id", "sensor", "event_time", "ingest_time",
                 "protocol", "service", "tcp_state", "label", "features")
QUARANTINE_COLUMNS = ("rec_id", "line", "reason")


def clean_connection_line(line: Column) -> Column:
    """Drop one trailing carriage return, then every trailing comma."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), r",+\z", "")


def _numbers(parts: Column) -> Column:
    return F.concat(F.slice(parts, 1, 1), F.slice(parts, 5, 37)).try_cast("array<double>")


def _all_finite(numbers: Column) -> Column:
    return ~F.array_contains(numbers, float("inf")) & ~F.array_contains(numbers, float("-inf"))


def connection_line_is_valid(line: Column) -> Column:
    """True when a raw line is a valid record; cheap enough to run as a scan filter.

    One anchored pattern decides the layout; the array cast that rules out
    overflowing numbers runs only for the rare lines that could overflow.
    """
    parts = F.split(clean_connection_line(line), ",", -1)
    finite = F.when(line.rlike(MAY_OVERFLOW_PATTERN), _all_finite(_numbers(parts))).otherwise(F.lit(True))
    return F.coalesce(line.rlike(RAW_LINE_PATTERN) & finite, F.lit(False))


def _typed_fields(parts: Column) -> list[tuple[str, Column]]:
    fields = [(name, F.element_at(parts, pos + 1)) for name, pos in CATEGORY_FIELDS]
    fields.append(("label", F.element_at(parts, LABEL_FIELD + 1)))
    fields.append(("features", _numbers(parts)))
    return fields


def _reason(line: Column, clean: Column, parts: Column) -> Column:
    texts_present = F.lit(True)
    for pos in (1, 2, 3, LABEL_FIELD):
        texts_present = texts_present & (F.length(F.try_element_at(parts, F.lit(pos + 1))) > 0)
    return (
        F.when(line.isNull(), F.lit("null_line"))
        .when(clean == "", F.lit("empty_line"))
        .when(F.size(parts) != N_FIELDS, F.lit("field_count"))
        .when(~texts_present, F.lit("empty_text_field"))
        .otherwise(F.lit("bad_number"))
    )


def parse_connection_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``valid``, the typed fields (null unless valid) and ``reason`` (null when valid).

    Text fields are kept exactly as written. ``features`` holds the 38
    numbers in field order (field 0, then fields 4-40) as doubles.
    """
    line = F.col(line_col)
    staged = raw.withColumn("valid", connection_line_is_valid(line))
    staged = staged.withColumn("_clean", clean_connection_line(line))
    staged = staged.withColumn("_parts", F.split("_clean", ",", -1))
    parts = F.col("_parts")
    typed = [F.when(F.col("valid"), expr).alias(name) for name, expr in _typed_fields(parts)]
    reason = F.when(~F.col("valid"), _reason(line, F.col("_clean"), parts)).alias("reason")
    return staged.select(*raw.columns, "valid", *typed, reason)


def typed_valid(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid rows of ``raw`` with their typed fields; the validity test is a cheap pushed filter."""
    valid = raw.filter(connection_line_is_valid(F.col(line_col)))
    parts = F.split(clean_connection_line(F.col(line_col)), ",", -1)
    keep = [c for c in raw.columns if c != line_col]
    return valid.select(*keep, *[expr.alias(name) for name, expr in _typed_fields(parts)])


def drop_replays(raw: DataFrame, key: str = "rec_id") -> DataFrame:
    """Keep one row per delivery key; replayed deliveries are identical copies."""
    return raw.dropDuplicates([key])


def valid_connections(raw: DataFrame) -> DataFrame:
    """Valid records, each ``rec_id`` once, typed (lazy; nothing is written)."""
    return typed_valid(drop_replays(raw)).select(*VALID_COLUMNS)


@dataclass(frozen=True)
class IngestReport:
    rows_read: int
    replays_dropped: int
    valid: int
    quarantined: int
    valid_path: str
    quarantine_path: str


def ingest_connection_table(spark: SparkSession, raw: DataFrame, out_dir: str) -> IngestReport:
    """Validate raw connection rows and write typed and quarantine tables.

    Writes ``{out_dir}/valid`` (typed records) and ``{out_dir}/quarantine``
    (rec_id, line, reason), both overwritten, so a rerun on the same input
    leaves them unchanged. Replays are exact copies, so each table filters the
    raw lines first and drops the replays among what is left; nothing is cached.
    """
    valid_path = f"{out_dir}/valid"
    quarantine_path = f"{out_dir}/quarantine"
    is_valid = connection_line_is_valid(F.col("line"))
    valid_connections(raw.filter(is_valid)).write.mode("overwrite").parquet(valid_path)
    bad = parse_connection_lines(drop_replays(raw.filter(~is_valid)))
    bad.select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(quarantine_path)
    rows_read = raw.count()
    valid = spark.read.parquet(valid_path).count()
    quarantined = spark.read.parquet(quarantine_path).count()
    return IngestReport(rows_read, rows_read - valid - quarantined, valid, quarantined,
                        valid_path, quarantine_path)


def render_connection_line(valid: DataFrame) -> Column:
    """Render a typed record back into the 42-field comma-separated layout.

    Numbers are printed by Spark's double-to-string cast, which re-parses to
    the same double. A label that ends in a carriage return gets one more, since
    reading a line drops the last one.
    """
    numbers = [F.element_at("features", i + 1).cast("string") for i in range(N_NUMERIC)]
    fields = [numbers[0], F.col("protocol"), F.col("service"), F.col("tcp_state"),
              *numbers[1:], F.col("label")]
    line = F.concat_ws(",", *fields)
    return F.when(F.col("label").endswith("\r"), F.concat(line, F.lit("\r"))).otherwise(line)


def holds_line_feed(valid: DataFrame) -> Column:
    """Whether a text field of a typed record would break its line in two."""
    return F.concat_ws(" ", *CATEGORY_COLUMNS, "label").contains("\n")
