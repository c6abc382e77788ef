"""Streaming running totals of plays per canonical artist.

Two queries read the same landing folder of ``play_log`` files: one keeps the
running totals (a stateful aggregate; the whole small table is rewritten after
every batch), the other appends invalid lines to a quarantine table through
the exactly-once Parquet file sink. Both drop replays by ``line_id`` with
streaming de-duplication and resume from their checkpoints after a stop.
The alias map is fixed when the queries start and joined as a static table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orbweaver.sources.plays import canonicalize_artists, parse_play_lines
from orbweaver.sources.tables import PLAY_LOG


def read_play_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of raw ``play_log`` rows from Parquet files dropped into ``landing_dir``."""
    return (spark.readStream.schema(PLAY_LOG)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def _trigger(writer, checkpoint_dir: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_artist_totals(stream: DataFrame, alias_map: DataFrame, map_rows: int, out_dir: str,
                        checkpoint_dir: str, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the totals query and the quarantine query; returns both handles."""
    parsed = parse_play_lines(stream.dropDuplicates(["line_id"]))
    valid = parsed.filter(F.col("reason").isNull()).select("line_id", "user", "artist", "plays")
    canonical = canonicalize_artists(valid, alias_map, map_rows)
    totals = canonical.groupBy("artist").agg(
        F.sum("plays").cast("double").alias("total"), F.count(F.lit(1)).cast("bigint").alias("n_lines"))

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/totals")

    totals_query = _trigger(totals.writeStream.outputMode("complete").foreachBatch(write_totals),
                            f"{checkpoint_dir}/totals", available_now).start()
    bad = parsed.filter(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    quarantine_query = _trigger(bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine"),
                                f"{checkpoint_dir}/quarantine", available_now).start()
    return totals_query, quarantine_query


def read_artist_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(artist, total, n_lines)`` as of the last completed batch."""
    return spark.read.parquet(f"{out_dir}/totals").select(F.col("artist").cast("int"), "total", "n_lines")
