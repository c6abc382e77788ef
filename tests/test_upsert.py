"""Per-file merges into maintained play totals: order, re-loads and resumes."""

from pyspark.sql import functions as F

from orbweaver.plans.recommender import _bucket_versions, current_totals, merge_play_file


def lines_of(spark, rows):
    return spark.createDataFrame(rows, "line_id long, file_name string, user int, artist int, plays int")


def test_files_merge_once_each_and_reloads_change_nothing(spark, scratch_dir):
    # Made-up canonical lines of three arriving files.
    rows = [(1, "a.txt", 1, 10, 3), (2, "a.txt", 1, 10, 2), (3, "a.txt", 2, 11, 1),
            (4, "b.txt", 1, 10, 5), (5, "b.txt", 3, 12, -1),
            (6, "c.txt", 2, 11, 4), (7, "c.txt", 1, 13, 0)]
    lines = lines_of(spark, rows)
    for name in ("a.txt", "b.txt"):
        assert merge_play_file(spark, lines.filter(F.col("file_name") == name), name, scratch_dir)
    before = sorted(tuple(r) for r in current_totals(spark, scratch_dir).collect())
    assert not merge_play_file(spark, lines.filter(F.col("file_name") == "b.txt"), "b.txt", scratch_dir)
    assert sorted(tuple(r) for r in current_totals(spark, scratch_dir).collect()) == before
    assert merge_play_file(spark, lines.filter(F.col("file_name") == "c.txt"), "c.txt", scratch_dir)
    got = {(r["user"], r["artist"]): (r["plays_total"], r["n_lines"], r["last_file"])
           for r in current_totals(spark, scratch_dir).collect()}
    assert got == {(1, 10): (10, 3, "b.txt"), (2, 11): (5, 2, "c.txt"), (3, 12): (-1, 1, "b.txt"),
                   (1, 13): (0, 1, "c.txt")}


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch_dir):
    # Made-up canonical lines: one large file, then a file for a single user.
    big = [(i, "a.txt", i % 50, 7, 1) for i in range(200)]
    small = [(1000, "b.txt", 3, 8, 2)]
    lines = lines_of(spark, big + small)
    merge_play_file(spark, lines.filter(F.col("file_name") == "a.txt"), "a.txt", scratch_dir, n_buckets=8)
    merge_play_file(spark, lines.filter(F.col("file_name") == "b.txt"), "b.txt", scratch_dir, n_buckets=8)
    latest, done, version = _bucket_versions(spark, scratch_dir)
    assert done == {"a.txt", "b.txt"} and version == 2
    assert sorted(latest.values()).count(2) == 1
    got = {(r["user"], r["artist"]): r["plays_total"] for r in current_totals(spark, scratch_dir).collect()}
    assert got[(3, 8)] == 2 and got[(3, 7)] == 4 and len(got) == 51


def test_a_row_is_not_rewritten_with_every_later_file(spark, scratch_dir):
    # Made-up canonical lines: eight files, each with users of its own.
    for i in range(8):
        rows = [(100 * i + j, f"{i}.txt", 100 * i + j, 7, i) for j in range(20)]
        merge_play_file(spark, lines_of(spark, rows), f"{i}.txt", scratch_dir, n_buckets=1)
    written = spark.read.parquet(f"{scratch_dir}/totals").count()
    assert written <= 20 * 8 * 3  # rewriting all rows each time takes 20 * 36
    got = {r["user"]: (r["plays_total"], r["n_lines"], r["last_file"]) for r in current_totals(spark, scratch_dir).collect()}
    assert got == {100 * i + j: (i, 1, f"{i}.txt") for i in range(8) for j in range(20)}
