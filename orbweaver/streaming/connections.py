"""Streaming jobs over connection records arriving as Parquet files in a landing folder.

All jobs apply the batch ingest rules (``sources.connections``) to each
micro-batch and drop replays with streaming de-duplication on ``rec_id``: the
state store remembers every key seen, so a replay arriving many batches after
its first copy is still dropped. Every query keeps its progress and state in a
checkpoint folder; restarting with the same folder resumes where it stopped,
without losing or repeating a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orbweaver.operators.clustering import Centers, assign
from orbweaver.sources.connections import QUARANTINE_COLUMNS, VALID_COLUMNS, parse_connection_lines, typed_valid
from orbweaver.sources.tables import CONN_LOG

LATE_LIMIT_SECONDS = 2 * 3600
COUNTED, LATE, UNTIMED = "counted", "late", "no event time"


def read_connection_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of raw ``conn_log`` rows from Parquet files dropped into ``landing_dir``."""
    return (spark.readStream.schema(CONN_LOG)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def _deduped_parsed(stream: DataFrame) -> DataFrame:
    return parse_connection_lines(stream.dropDuplicates(["rec_id"]))


def _start(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_ingest(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append valid records to ``{out_dir}/valid`` and bad ones to ``{out_dir}/quarantine``.

    Both tables are written per micro-batch into a folder named after the
    batch id, overwriting it, so a batch replayed after a failure rewrites
    the same files instead of adding copies.
    """
    parsed = _deduped_parsed(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            (batch.filter(F.col("valid")).select(*VALID_COLUMNS)
             .write.mode("overwrite").parquet(f"{out_dir}/valid/batch={batch_id}"))
            (batch.filter(~F.col("valid")).select(*QUARANTINE_COLUMNS)
             .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}"))
        finally:
            batch.unpersist()

    return _start(parsed.writeStream.foreachBatch(write_batch), checkpoint_dir, available_now)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed records written so far by ``start_ingest``."""
    return spark.read.parquet(f"{out_dir}/valid").select(*VALID_COLUMNS)


def start_alerts(stream: DataFrame, centers: Centers, threshold: float, out_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Score each new valid record against fixed centres; append alerts beyond ``threshold``.

    Scoring is row-local against literal centres, so the only state is the
    replay filter. The Parquet file sink commits each batch once.
    """
    parsed = typed_valid(stream.dropDuplicates(["rec_id"]))
    scored = assign(parsed.select("rec_id", "sensor", "event_time", "label", "features"), centers)
    alerts = (scored.filter(F.col("distance") > F.lit(float(threshold)))
              .select("rec_id", "sensor", "event_time", "label", "cluster", "distance"))
    return _start(alerts.writeStream.format("parquet").outputMode("append").option("path", out_dir),
                  checkpoint_dir, available_now)


def start_hourly_label_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                              late_limit_seconds: int = LATE_LIMIT_SECONDS,
                              available_now: bool = True) -> StreamingQuery:
    """Running counts per (hour of event_time, label) of valid records, dropping late ones.

    A record counts when it has an event_time and reached the table at most
    ``late_limit_seconds`` after it; the rule is applied per record, so a
    record's fate does not depend on how batches happen to be cut. Late
    records, and those without an event_time, are counted under a ``fate`` of
    their own, so the job can report them.
    The aggregate state holds one row per (hour, label); after each batch the
    full table is rewritten.
    """
    valid = typed_valid(stream.dropDuplicates(["rec_id"]))
    lag = F.col("ingest_time") - F.col("event_time")
    fate = (F.when(F.col("event_time").isNull(), UNTIMED)
            .when(lag > F.make_dt_interval(secs=F.lit(late_limit_seconds)), LATE).otherwise(COUNTED))
    flagged = valid.select("label", "event_time", fate.alias("fate"))
    # the wall clock's own hour; truncating would convert through the session's time zone
    past_hour = F.make_dt_interval(mins=F.minute("event_time"), secs=F.expr("extract(SECOND FROM event_time)"))
    window_start = F.when(F.col("fate") == COUNTED, F.col("event_time") - past_hour)
    counts = (flagged.groupBy(window_start.alias("window_start"), "label", "fate")
              .agg(F.count(F.lit(1)).alias("n")))

    def write_table(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/counts")

    return _start(counts.writeStream.outputMode("complete").foreachBatch(write_table),
                  checkpoint_dir, available_now)


def read_hourly_label_counts(spark: SparkSession, out_dir: str) -> tuple[DataFrame, int]:
    """``(window_start, label, n)`` counted so far, and the number of records dropped as late."""
    table = spark.read.parquet(f"{out_dir}/counts")
    counts = table.filter(F.col("fate") == COUNTED).select("window_start", "label", F.col("n").cast("bigint"))
    late = table.filter(F.col("fate") == LATE).agg(F.sum("n")).collect()[0][0]
    return counts, int(late or 0)
