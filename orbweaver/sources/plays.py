"""Play-count lines and the artist alias map: parse, validate, ingest, alias.

A valid play line is ``user artist plays``: three integers separated by single
blanks, each within the 32-bit signed range. The alias map sends misspelt
artist ids to canonical ones; only unambiguous entries are applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INT_PATTERN = r"[+-]?[0-9]+"
# A clean line: three integers separated by single blanks.
LINE_PATTERN = r"\A" + INT_PATTERN + " " + INT_PATTERN + " " + INT_PATTERN + r"\z"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _up_to(limit: int) -> str:
    """A pattern of the whole numbers from 0 to ``limit``, with any number of leading zeros."""
    digits = str(limit)
    smaller = [f"{digits[:i]}[0-{int(d) - 1}][0-9]{{{len(digits) - i - 1}}}" for i, d in enumerate(digits) if d != "0"]
    return "0*(?:" + "|".join([f"[0-9]{{1,{len(digits) - 1}}}", *smaller, digits]) + ")"


_INT32 = rf"(?:\+?{_up_to(INT_MAX)}|-{_up_to(-INT_MIN)})"
# A valid line as delivered: three 32-bit integers, then what ``clean_play_line`` drops.
VALID_LINE_PATTERN = rf"\A{_INT32} {_INT32} {_INT32} *\r?\z"

PLAY_FIELDS = ("user", "artist", "plays")
CANONICAL_COLUMNS = ("line_id", "user", "artist", "plays")

# Largest alias map that is shipped whole to every task; beyond it the map is
# joined with a shuffle.
ALIAS_BROADCAST_ROWS = 2_000_000


def clean_play_line(line: Column) -> Column:
    """Drop one trailing carriage return, then every trailing blank."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), r" +\z", "")


def parse_play_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``user``, ``artist``, ``plays`` (int) and ``reason`` (null when valid)."""
    staged = raw.withColumn("_clean", clean_play_line(F.col(line_col)))
    staged = staged.withColumn("_parts", F.split("_clean", " ", -1))
    p = F.col("_parts")
    shape_ok = F.col("_clean").rlike(LINE_PATTERN)
    staged = staged.withColumn("_vals", F.when(shape_ok, p.try_cast("array<bigint>")))
    v = F.col("_vals")
    in_range = F.forall(v, lambda x: x.isNotNull() & x.between(INT_MIN, INT_MAX))
    reason = (
        F.when(F.col(line_col).isNull(), F.lit("null_line"))
        .when(F.col("_clean") == "", F.lit("empty_line"))
        .when(F.size(p) != 3, F.lit("field_count"))
        .when(~shape_ok, F.lit("not_integer"))
        .when(~F.coalesce(in_range, F.lit(False)), F.lit("out_of_range"))
    )
    out = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    typed = [F.when(ok, F.element_at(v, i + 1).cast("int")).alias(name) for i, name in enumerate(PLAY_FIELDS)]
    return out.select(*raw.columns, *typed, "reason")


def play_line_is_valid(line: Column) -> Column:
    """Whether ``parse_play_lines`` gives a line no reason; never null."""
    return F.coalesce(line.rlike(VALID_LINE_PATTERN), F.lit(False))


def valid_plays(raw: DataFrame) -> DataFrame:
    """Valid play lines, each ``line_id`` once (lazy). One pattern filters the raw lines; only valid ones are split."""
    valid = raw.filter(play_line_is_valid(F.col("line"))).dropDuplicates(["line_id"])
    parts = F.split(clean_play_line(F.col("line")), " ", -1)
    numbers = [parts[i].cast("int").alias(name) for i, name in enumerate(PLAY_FIELDS)]
    return valid.select("line_id", "file_name", "line_no", *numbers)


@dataclass(frozen=True)
class PlayIngestReport:
    rows_read: int
    replays_dropped: int
    valid: int
    quarantined: int
    valid_path: str
    quarantine_path: str


def ingest_play_table(spark: SparkSession, raw: DataFrame, out_dir: str) -> PlayIngestReport:
    """Validate raw play lines; write ``valid`` and ``quarantine`` tables (overwrite).

    Each table filters the raw lines first and drops the replays, which are exact
    copies, among what is left; nothing is cached.
    """
    valid_path = f"{out_dir}/valid"
    quarantine_path = f"{out_dir}/quarantine"
    valid_plays(raw).write.mode("overwrite").parquet(valid_path)
    bad = parse_play_lines(raw.filter(~play_line_is_valid(F.col("line"))).dropDuplicates(["line_id"]))
    bad.select("line_id", "line", "reason").write.mode("overwrite").parquet(quarantine_path)
    rows_read = raw.count()
    valid = spark.read.parquet(valid_path).count()
    quarantined = spark.read.parquet(quarantine_path).count()
    return PlayIngestReport(rows_read, rows_read - valid - quarantined, valid, quarantined,
                            valid_path, quarantine_path)


def alias_rejections(aliases: DataFrame) -> DataFrame:
    """Every alias row with its fate: ``reason`` is null, self_map, conflict or null for kept rows.

    A row is usable when both ids are present and differ; identical rows count
    once. A ``bad_id`` with two or more distinct ``good_id`` among usable rows
    is a conflict and none of its rows is applied.
    """
    usable = F.col("bad_id").isNotNull() & F.col("good_id").isNotNull() & (F.col("bad_id") != F.col("good_id"))
    rows = aliases.select("bad_id", "good_id").distinct()
    n_good = (rows.filter(usable).groupBy("bad_id")
              .agg(F.count_distinct("good_id").alias("_n_good")))
    tagged = rows.join(n_good, "bad_id", "left")
    reason = (
        F.when(F.col("bad_id").isNull() | F.col("good_id").isNull(), F.lit("null_id"))
        .when(F.col("bad_id") == F.col("good_id"), F.lit("self_map"))
        .when(F.col("_n_good") > 1, F.lit("conflict"))
    )
    return tagged.select("bad_id", "good_id", reason.alias("reason"))


def validate_aliases(aliases: DataFrame) -> DataFrame:
    """The applicable map ``(bad_id, good_id)``, unique on ``bad_id``.

    Chains (a ``good_id`` that is itself a ``bad_id``) are kept as given.
    """
    return (alias_rejections(aliases).filter(F.col("reason").isNull())
            .select("bad_id", "good_id"))


def checked_alias_map(aliases: DataFrame) -> DataFrame:
    """``validate_aliases`` with a guard on what it returns: a bad_id that repeats fails the job."""
    counted = validate_aliases(aliases).withColumn("_n", F.count(F.lit(1)).over(_by_bad_id()))
    return counted.select(
        "bad_id",
        F.when(F.col("_n") == 1, F.col("good_id"))
        .otherwise(F.raise_error(F.lit("alias map repeats a bad_id"))).cast("bigint").alias("good_id"),
    )


def _by_bad_id():
    from pyspark.sql import Window
    return Window.partitionBy("bad_id")


def canonicalize_artists(plays: DataFrame, alias_map: DataFrame, map_rows: int | None = None) -> DataFrame:
    """Replace a misspelt artist by its canonical id, one hop, keeping every line.

    ``alias_map`` is ``(bad_id, good_id)`` unique on ``bad_id``. It is
    broadcast when ``map_rows`` (its known size) is at most
    ``ALIAS_BROADCAST_ROWS``; otherwise the join shuffles and adaptive
    execution handles skew.
    """
    amap = alias_map.select(F.col("bad_id").alias("_bad"), F.col("good_id").alias("_good"))
    if map_rows is not None and map_rows <= ALIAS_BROADCAST_ROWS:
        amap = F.broadcast(amap)
    joined = plays.join(amap, plays["artist"].cast("bigint") == amap["_bad"], "left")
    artist = F.coalesce(F.col("_good"), F.col("artist").cast("bigint")).cast("int")
    return joined.select(*[artist.alias("artist") if c == "artist" else F.col(c) for c in plays.columns])


def canonical_lines(raw_plays: DataFrame, raw_aliases: DataFrame, extra_columns: tuple[str, ...] = (),
                    materialize: bool = False) -> DataFrame:
    """Valid, de-duplicated play lines with artists aliased: ``line_id, user, artist, plays``.

    ``materialize`` checkpoints the result to the session's checkpoint
    folder, for jobs that read the lines several times: one write instead of
    re-running the scan, the replay shuffle and the alias join per read.
    """
    amap = validate_aliases(raw_aliases)
    n_map = amap.count()
    lines = valid_plays(raw_plays).select(*CANONICAL_COLUMNS, *extra_columns)
    out = canonicalize_artists(lines, amap, n_map)
    if not materialize:
        return out
    from orbweaver.session import shared_root
    shared_root(out.sparkSession)
    return out.checkpoint(eager=True)
