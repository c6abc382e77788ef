"""Parsing, validation and ingest of connection lines."""

import pytest
from pyspark.sql import functions as F

from orbweaver.sources import connections as SC

NUMS_37 = ",".join(["0"] * 37)


def line(first="0", proto="tcp", service="http", state="SF", rest=NUMS_37, label="normal."):
    return ",".join([first, proto, service, state, rest, label])


def parse(spark, lines):
    # Made-up connection lines for the test.
    rows = [(i, line_) for i, line_ in enumerate(lines)]
    df = spark.createDataFrame(rows, "rec_id long, line string")
    return {r["rec_id"]: r for r in SC.parse_connection_lines(df).collect()}


def test_clean_line_is_valid_and_typed(spark):
    out = parse(spark, [line(first="2", rest=",".join(str(i) for i in range(37)))])[0]
    assert out["reason"] is None
    assert out["protocol"] == "tcp" and out["service"] == "http" and out["tcp_state"] == "SF"
    assert out["label"] == "normal."
    assert out["features"] == [2.0] + [float(i) for i in range(37)]


@pytest.mark.parametrize("text,reason", [
    ("", "empty_line"),
    (line() + ",extra", "field_count"),
    (line(first="n/a"), "bad_number"),
    (line(first="-"), "bad_number"),
    (line(first="0x1f"), "bad_number"),
    (line(first="1,5"), "field_count"),
    (line(first="1e999"), "bad_number"),
    (line(service=""), "empty_text_field"),
    (line(label=""), "field_count"),
    (",".join(line().split(",")[:30]), "field_count"),
])
def test_bad_lines_are_rejected(spark, text, reason):
    assert parse(spark, [text])[0]["reason"] == reason


@pytest.mark.parametrize("text,expected_first,expected_label,proto", [
    (line() + "\r", 0.0, "normal.", "tcp"),
    (line() + ",,,", 0.0, "normal.", "tcp"),
    (line() + ",,\r", 0.0, "normal.", "tcp"),
    (line(first=" 7 "), 7.0, "normal.", "tcp"),
    (line(first="-3"), -3.0, "normal.", "tcp"),
    (line(first="2e3"), 2000.0, "normal.", "tcp"),
    (line(first="+1.5E-1"), 0.15, "normal.", "tcp"),
    (line(label="normal"), 0.0, "normal", "tcp"),
    (line(proto=" TCP"), 0.0, "normal.", " TCP"),
])
def test_odd_but_valid_lines_keep_text_as_written(spark, text, expected_first, expected_label, proto):
    out = parse(spark, [text])[0]
    assert out["reason"] is None
    assert out["features"][0] == pytest.approx(expected_first)
    assert out["label"] == expected_label
    assert out["protocol"] == proto


def test_only_one_carriage_return_is_removed(spark):
    out = parse(spark, [line() + "\r\r"])[0]
    assert out["reason"] is None
    assert out["label"] == "normal.\r"


def test_replays_are_dropped_and_ingest_is_idempotent(spark, scratch_dir):
    # Made-up records: rec_id 1 is delivered twice, rec_id 3 is junk.
    rows = [(1, "a", None, None, line()), (1, "a", None, None, line()),
            (2, None, None, None, line(first="5")), (3, "b", None, None, "garbage")]
    raw = spark.createDataFrame(rows, SC_SCHEMA)
    report = SC.ingest_connection_table(spark, raw, scratch_dir)
    assert (report.rows_read, report.replays_dropped, report.valid, report.quarantined) == (4, 1, 2, 1)
    first = sorted(map(tuple, spark.read.parquet(report.valid_path).collect()))
    again = SC.ingest_connection_table(spark, raw, scratch_dir)
    assert sorted(map(tuple, spark.read.parquet(again.valid_path).collect())) == first
    bad = spark.read.parquet(report.quarantine_path).collect()
    assert [(r["rec_id"], r["reason"]) for r in bad] == [(3, "field_count")]


def test_rendered_lines_parse_back_to_the_same_record(spark):
    values = ",".join(str(v) for v in [1.5, 1e-7, 123456789.25, -0.5] + [0] * 33)
    raw = spark.createDataFrame([(1, line(first="3.25", rest=values))], "rec_id long, line string")
    valid = SC.parse_connection_lines(raw).filter(F.col("reason").isNull())
    rendered = valid.select("rec_id", SC.render_connection_line(valid).alias("line"))
    back = SC.parse_connection_lines(rendered).collect()[0]
    orig = valid.collect()[0]
    assert back["reason"] is None
    assert back["features"] == orig["features"]
    assert (back["protocol"], back["label"]) == (orig["protocol"], orig["label"])


SC_SCHEMA = "rec_id long, sensor string, event_time timestamp_ntz, ingest_time timestamp_ntz, line string"
