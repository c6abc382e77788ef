"""Rules at their limits: deep lists, odd line ends, equal scores, restarts and time zones."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from orbweaver.operators import recommend
from orbweaver.plans import anomaly
from orbweaver.plans.recommender import current_totals, merge_play_file
from orbweaver.sources import connections as SC
from orbweaver.sources.tables import CONN_LOG
from orbweaver.streaming import connections as stream

NUMBERS = ",".join(["0"] * 37)


def line(label, first="0", service="http"):
    return f"{first},tcp,{service},SF,{NUMBERS},{label}"


def conn_rows(spark, lines):
    time = dt.datetime(2026, 3, 8, 2, 30, 15, 250)
    return spark.createDataFrame([(i, "s", time, time, text) for i, text in enumerate(lines)], CONN_LOG)


def test_line_checks_at_their_limits(spark):
    lines = [line("\r"), line("a.\r"), line("a\r\r"), line("\r,,"), line("x", "1" * 251 + "e99"), line("y", "1" * 199 + "e99"), line("z", "9" * 310)]
    parsed = SC.parse_connection_lines(conn_rows(spark, lines)).orderBy("rec_id").collect()
    assert [r.label for r in parsed] == [None, "a.", "a\r", "\r", None, "y", None]
    assert [r.valid for r in parsed] == [r.label is not None for r in parsed]


def test_export_keeps_odd_labels_and_fields(spark, tmp_path):
    lines = [line("a\r\r"), line("\r,,"), line("b\nc"), line("d.", service="x\ny"), line("e."), line("e.")]
    conn_rows(spark, lines).write.parquet(str(tmp_path / "conn_log.parquet"))
    columns = ("protocol", "service", "tcp_state", "label", "features")
    valid = anomaly.valid_records(spark, str(tmp_path)).select(*columns).collect()
    assert len(valid) == 6
    assert sorted(map(str, anomaly.run_export_connection_lines(spark, str(tmp_path)).collect())) == sorted(map(str, valid))


def test_equal_scores_at_the_cut_off_keep_the_lowest_ids(spark):
    class Model:
        """Stands for a fitted model in which all but one artist score the same."""

        userFactors = spark.createDataFrame([(u, [1.0, 0.5]) for u in (0, 1, 5)], "id int, features array<float>")
        itemFactors = spark.createDataFrame([(a, [1.0, 0.0]) for a in range(239, 199, -1)] + [(301, [2.0, 0.0])], "id int, features array<float>")

    users = spark.createDataFrame([(5,)], "user int")
    assert [r.artist for r in recommend.recommend_for_users(Model(), users, 3).orderBy("rank").collect()] == [301, 200, 201]
    assert [r.artist for r in recommend.recommend_for_all(Model(), 2).orderBy("user", "rank").collect()] == [301, 200] * 3


def test_a_damaged_manifest_and_other_bucket_counts_are_refused(spark, tmp_path):
    lines = spark.createDataFrame([(1, 1, 10, 3)], "line_id long, user int, artist int, plays int")
    table = str(tmp_path / "totals")
    assert merge_play_file(spark, lines, "a.txt", table, n_buckets=4)
    before = current_totals(spark, table).collect()
    with pytest.raises(ValueError, match="buckets"):
        merge_play_file(spark, lines, "b.txt", table, n_buckets=8)
    part = next(p for p in (tmp_path / "totals" / "manifest").iterdir() if p.suffix == ".parquet")
    good = part.read_bytes()
    (part.parent / f".{part.name}.crc").unlink()
    part.write_bytes(b"damaged for the test")
    with pytest.raises(Exception):
        merge_play_file(spark, lines, "b.txt", table, n_buckets=4)
    part.write_bytes(good)
    assert current_totals(spark, table).collect() == before


def test_hour_windows_ignore_the_session_time_zone(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    rows = conn_rows(spark, [line("a."), line("a.")])
    rows.withColumn("event_time", F.when(F.col("rec_id") == 0, F.col("event_time"))).write.parquet(landing)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:30 does not exist there on this day
    try:
        source = stream.read_connection_stream(spark, landing)
        stream.start_hourly_label_counts(source, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
        counts, late = stream.read_hourly_label_counts(spark, f"{scratch_dir}/out")
        assert [tuple(r) for r in counts.collect()] == [(dt.datetime(2026, 3, 8, 2), "a.", 1)] and late == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
