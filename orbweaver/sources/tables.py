"""Explicit schemas of the landing tables and a reader that applies them.

Reading with a declared schema keeps a job from depending on whatever a file
happens to hold, and lets Spark prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONN_LOG = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("ingest_time", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

PLAY_LOG = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ARTIST_ALIAS = T.StructType([
    T.StructField("bad_id", T.LongType()),
    T.StructField("good_id", T.LongType()),
])

ARTIST_NAMES = T.StructType([
    T.StructField("artist_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

FLOW_SAMPLES = T.StructType([
    T.StructField("flow_id", T.LongType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("bytes_per_sec", T.ArrayType(T.DoubleType())),
])

SESSION_PLAYS = T.StructType([
    T.StructField("sess_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("listened_on", T.DateType()),
    T.StructField("sessions", T.StringType()),
])

NET_TREE = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("bytes", T.LongType()),
])

SCHEMAS = {
    "conn_log": CONN_LOG,
    "play_log": PLAY_LOG,
    "artist_alias": ARTIST_ALIAS,
    "artist_names": ARTIST_NAMES,
    "flow_samples": FLOW_SAMPLES,
    "session_plays": SESSION_PLAYS,
    "net_tree": NET_TREE,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
