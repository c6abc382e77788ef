"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbweaver.session import new_run_dir
from orbweaver.sources.tables import table_path

#: Tables with at most this many rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 200_000

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one corpus table (documents, pages, benchmark, labels) of a landing folder."""
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Cuts the lineage, so a lost executor costs only the tasks that read the table.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a stored table for broadcast if it holds at most ``rows`` rows (counted here)."""
    limit = BROADCAST_ROWS if rows is None else rows
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session asked for Arrow batches of ``BATCH_BYTES``.

    Texts may be long, and every running task holds a few batches outside the heap. A
    session whose user has changed the limit keeps it.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING) in ("67108864b", "64MB"):  # Spark's default
        conf.set(BATCH_SETTING, BATCH_BYTES)
    return df


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a variant of it that no column of ``df`` bears."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
