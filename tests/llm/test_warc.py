import hashlib
import random
from datetime import datetime, timezone

import pytest

from orbweaver.llm import warc

#: Made up for the test: a page that shows archive records, whole and broken ones.
RECORD = "WARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.0\r\nContent-Length: 99999\r\n\r\n"


def pages_with_records(n):
    draw = random.Random(3)
    parts = [RECORD, "WARC/1.0\r\n", "\r\n", "é" * 300, "\r\n\r\n", "<p>x</p>" * 50]
    return [(i, None if i % 7 == 3 else f"http://x/{i}\n ü", None if i % 11 == 5 else "".join(draw.choice(parts) for _ in range(draw.randrange(9))))
            for i in range(n)]


@pytest.mark.parametrize("split", ["128m", "2k", "700b"])
def test_payloads_survive_wherever_files_are_split(spark, tmp_path, split):
    pages = pages_with_records(120)
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(2), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        records = warc.read_archives(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {r.warc["warc-record-id"]: r for r in records}
    assert len(records) == len(found) == len(pages)
    for page_id, _, html in pages:
        record = found[f"<urn:page:{page_id}>"]
        assert record.warc["warc-type"] == "revisit" or bytes(record.payload) == (html or "").encode()


def test_equal_payloads_are_stored_once(spark, write_tables):
    html = {1: "a" * 1000, 2: "a" * 1000, 3: "a" * 999, 4: "a" * 999, 5: None, 6: "é" * 500, 9: "a" * 1000, None: "b" * 2000}
    folder = write_tables(pages=spark.createDataFrame([(k, "u", v) for k, v in html.items()], "page_id bigint, url string, html string"))
    rows = {r.page_id: r for r in warc.run_warc_round_trip(spark, folder).collect()}
    assert set(rows) == set(html)
    for page_id, text in html.items():
        data = (text or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        refers_to = 9 if page_id in (1, 2) else None
        assert (rows[page_id].record_type, rows[page_id].refers_to) == ("revisit" if refers_to else "response", refers_to)


def test_repeated_rows_and_empty_tables(spark, tmp_path, write_tables):
    pages = spark.createDataFrame([(1, "u", "short"), (1, "u", "short"), (2, None, "a" * 1000)], "page_id bigint, url string, html string")
    assert sorted(r.page_id for r in warc.run_warc_round_trip(spark, write_tables(pages=pages)).collect()) == [1, 1, 2]
    (tmp_path / "none").mkdir()
    pages.limit(0).write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert warc.run_warc_round_trip(spark, str(tmp_path / "none")).count() == 0


def test_dates_are_in_utc(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        warc.write_archives(spark.createDataFrame([(1, "u", "x")], "page_id bigint, url string, html string"), str(tmp_path / "archives"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    written = warc.read_archives(spark, str(tmp_path / "archives")).first().warc["warc-date"]
    age = datetime.now(timezone.utc) - datetime.strptime(written, "%Y-%m-%dT%H:%M:%S%z")
    assert abs(age.total_seconds()) < 600


def test_broken_archives(spark, tmp_path):
    good = "WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    (tmp_path / "cut.warc").write_bytes((good + "WARC/1.0\r\nContent-Length: 50\r\n\r\ntoo short").encode())
    (tmp_path / "other.warc").write_bytes(b"not an archive\n" + good.encode())
    (tmp_path / "empty.warc").write_bytes(b"")
    assert [bytes(r.payload) for r in warc.read_archives(spark, str(tmp_path)).collect()] == [b"ok"]
