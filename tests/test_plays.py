"""Play-count lines and the alias map."""

import pytest
from pyspark.sql import functions as F

from orbweaver.sources import plays as SP


def parse(spark, lines):
    # Made-up play-count lines for the test.
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    return {r["line_id"]: r for r in SP.parse_play_lines(df).collect()}


def test_three_integers_are_a_rating(spark):
    out = parse(spark, ["1 2 3", "1 2", "1 x 3", "5 6 -7\r", "5 6 0  ", "+1 2 3"])
    assert (out[0]["user"], out[0]["artist"], out[0]["plays"], out[0]["reason"]) == (1, 2, 3, None)
    assert out[1]["reason"] == "field_count"
    assert out[2]["reason"] == "not_integer"
    assert (out[3]["plays"], out[3]["reason"]) == (-7, None)
    assert (out[4]["plays"], out[4]["reason"]) == (0, None)
    assert out[5]["reason"] is None and out[5]["user"] == 1


@pytest.mark.parametrize("text,reason", [
    ("1  2 3", "field_count"), (" 1 2 3", "field_count"), ("1\t2\t3", "field_count"),
    ("1 2 3 4", "field_count"), ("1 2 12.0", "not_integer"), ("1 2 x5", "not_integer"),
    ("1 2 2147483648", "out_of_range"), ("1 99999999999999999999999 1", "out_of_range"),
    ("", "empty_line"),
])
def test_bad_play_lines(spark, text, reason):
    assert parse(spark, [text])[0]["reason"] == reason


def test_int_range_edges_are_valid(spark):
    out = parse(spark, ["2147483647 -2147483648 1"])[0]
    assert (out["user"], out["artist"], out["reason"]) == (2147483647, -2147483648, None)


def test_alias_validation_rules(spark):
    rows = [(1, 2), (1, 2), (3, None), (None, 4), (5, 5), (6, 7), (6, 8), (9, 10), (10, 11)]
    aliases = spark.createDataFrame(rows, "bad_id long, good_id long")
    kept = sorted(tuple(r) for r in SP.validate_aliases(aliases).collect())
    assert kept == [(1, 2), (9, 10), (10, 11)]
    reasons = {(r["bad_id"], r["good_id"]): r["reason"] for r in SP.alias_rejections(aliases).collect()}
    assert reasons[(3, None)] == "null_id" and reasons[(None, 4)] == "null_id"
    assert reasons[(5, 5)] == "self_map"
    assert reasons[(6, 7)] == "conflict" and reasons[(6, 8)] == "conflict"


def test_aliasing_is_one_hop_and_keeps_every_line(spark):
    amap = spark.createDataFrame([(1, 2), (2, 3)], "bad_id long, good_id long")
    plays = spark.createDataFrame([(10, 7, 1, 1), (11, 7, 2, 1), (12, 7, 9, 1), (13, 7, 1, 1)],
                                  "line_id long, user int, artist int, plays int")
    out = {r["line_id"]: r["artist"] for r in SP.canonicalize_artists(plays, amap, 2).collect()}
    assert out == {10: 2, 11: 3, 12: 9, 13: 2}
    unbroadcast = {r["line_id"]: r["artist"] for r in SP.canonicalize_artists(plays, amap, None).collect()}
    assert unbroadcast == out


def test_the_line_filter_agrees_with_the_parser(spark):
    # lines made up for the test
    numbers = ["0", "-0", "+7", "0012", "999999999", "2147483647", "2147483648", "-2147483648", "-2147483649", "+02147483647", "3000000000",
               "2099999999", "2147480000", "12.0", "x5", "", "99999999999999999999"]
    lines = [f"1 {n} 3" for n in numbers] + [f"{n} 2 {n}" for n in numbers]
    lines += ["1 2 3" + end for end in (" ", "\r", "  \r", "\r ", "\r\r", "\n", "\t")] + [" 1 2 3", "1  2 3", "1 2", "1 2 3 4", "\r", None]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    rows = SP.parse_play_lines(df).withColumn("valid", SP.play_line_is_valid(F.col("line"))).collect()
    assert [r.line for r in rows if r.valid != (r.reason is None)] == []
    full = df.selectExpr("line_id", "'f' AS file_name", "line_id AS line_no", "line")
    assert {r.line_id: (r.user, r.artist, r.plays) for r in SP.valid_plays(full).collect()} == {
        r.line_id: (r.user, r.artist, r.plays) for r in rows if r.reason is None}
