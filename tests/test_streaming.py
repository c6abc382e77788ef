"""Streaming jobs resume from their checkpoints without losing or repeating records."""

import os

from orbweaver.sources.tables import CONN_LOG, PLAY_LOG
from orbweaver.streaming import connections as SC
from orbweaver.streaming import plays as SP

NUMS_37 = ",".join(["0"] * 37)


def conn_line(first, label="normal."):
    return ",".join([str(first), "tcp", "http", "SF", NUMS_37, label])


def write_batch(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))
    for f in os.listdir(os.path.join(folder, name)):
        if f.endswith(".parquet"):
            os.link(os.path.join(folder, name, f), os.path.join(folder, "landing", f"{name}-{f}"))


def test_ingest_stream_survives_a_restart(spark, scratch_dir):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, 0, 0)
    # Made-up records; rec_id 2 is replayed in the second delivery, rec_id 4 is junk.
    first = [(1, "s", t0, t0, conn_line(1)), (2, "s", t0, t0, conn_line(200000))]
    second = [(2, "s", t0, t0, conn_line(200000)), (3, "s", t0, t0 + dt.timedelta(hours=3), conn_line(3)),
              (4, "s", t0, t0, "junk")]
    os.makedirs(os.path.join(scratch_dir, "landing"))
    landing = os.path.join(scratch_dir, "landing")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    counts_out, counts_ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "counts_ckpt")
    alerts_out, alerts_ckpt = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "alerts_ckpt")
    centres = [[0.0] * 38]
    for rows, name in ((first, "a"), (second, "b")):
        write_batch(spark, rows, CONN_LOG, scratch_dir, name)
        SC.start_ingest(SC.read_connection_stream(spark, landing), out, ckpt).awaitTermination()
        SC.start_hourly_label_counts(SC.read_connection_stream(spark, landing), counts_out,
                                     counts_ckpt).awaitTermination()
        SC.start_alerts(SC.read_connection_stream(spark, landing), centres, 100000.0, alerts_out,
                        alerts_ckpt).awaitTermination()
    ids = sorted(r["rec_id"] for r in SC.read_ingested(spark, out).collect())
    assert ids == [1, 2, 3]
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [r["rec_id"] for r in bad] == [4]
    counts, late = SC.read_hourly_label_counts(spark, counts_out)
    assert [(r["label"], r["n"]) for r in counts.collect()] == [("normal.", 2)]
    assert late == 1
    alerts = spark.read.parquet(alerts_out).collect()
    assert [(r["rec_id"], r["distance"]) for r in alerts] == [(2, 200000.0)]


def test_artist_totals_stream_counts_each_line_once(spark, scratch_dir):
    amap = spark.createDataFrame([(7, 8)], "bad_id long, good_id long")
    os.makedirs(os.path.join(scratch_dir, "landing"))
    landing = os.path.join(scratch_dir, "landing")
    # Made-up play lines; line 2 is replayed in the second file, line 4 is junk.
    first = [(1, "f1", 1, "1 7 5"), (2, "f1", 2, "1 8 1")]
    second = [(2, "f1", 2, "1 8 1"), (3, "f2", 1, "2 9 4"), (4, "f2", 2, "2 x 1")]
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for rows, name in ((first, "a"), (second, "b")):
        write_batch(spark, rows, PLAY_LOG, scratch_dir, name)
        for q in SP.start_artist_totals(SP.read_play_stream(spark, landing), amap, 1, out, ckpt):
            q.awaitTermination()
    got = {r["artist"]: (r["total"], r["n_lines"]) for r in SP.read_artist_totals(spark, out).collect()}
    assert got == {8: (6.0, 2), 9: (4.0, 1)}
    bad = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [r["line_id"] for r in bad] == [4]
