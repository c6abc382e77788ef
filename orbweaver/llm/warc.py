"""Write web pages to WARC archives, and read archives back in parallel.

Writing uses Spark's text writer, so archives can lie in any store Spark knows:
each row is one record, and the blank lines that end a record are the line
separator. Pages with the same payload are stored once; the others become
``revisit`` records without it.

Reading splits large archives anywhere. The text reader cuts at every ``WARC/1.0``
line, but such a line may also stand inside a payload. So each task emits, for
every candidate record, the offset where the next one must start; candidates
reachable from the start of the file are records, all others are payload. Chains
are first shortened inside each block of a file, then followed across blocks by
pointer jumping, so rounds grow with the logarithm of the blocks per file.

A null payload is stored as an empty one. A null ``page_id`` is stored as an empty
id. Rows with the same id are separate records. A file that does not start with
a record yields none; an archive that breaks off yields the records before that.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orbweaver.llm.frames import read_corpus, small_batches, small_side, stored
from orbweaver.session import new_run_dir

MAGIC = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"
#: Smaller payloads are stored in full each time; a revisit record would not save space.
LEAST_SHARED_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

RECORD_TYPE = "file string, offset bigint, warc map<string,string>, http map<string,string>, payload binary"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as uncompressed WARC files to the new folder ``path``.

    Of equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the one with the largest
    page_id is the response and the others refer to it.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    shared = stored(rows.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1"), "warc-shared")
    rows = rows.join(small_side(shared.select("digest", "original")), "digest", "left")
    revisit = F.coalesce(F.col("original") != F.coalesce("page_id", F.lit(-1)), F.lit(False))

    def urn(column: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(BLANK))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    now = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    fields = [
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), urn("page_id")),
        F.concat(F.lit("WARC-Date: "), now),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("original"))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    record = F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *fields), F.lit(BLANK), block)
    rows.select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """What stands between neighbouring magic lines, in file order within each block."""
    return small_batches(spark.read.option("lineSep", MAGIC).text(path)).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value"))


def _fields(head: bytes) -> dict[str, str]:
    found = {}
    for line in head.split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if colon:
            found[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    return found


def _record_size(head: bytes) -> int | None:
    """Bytes from after the magic line to after the next one, from the record's head."""
    length = _fields(head).get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None
    return len(head) + len(BLANK) + int(length) + len(BLANK) + len(MAGIC)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each candidate, where its chain leaves the block; offsets count from the block's first segment."""
    def resolved(key: tuple, starts: list[int], nexts: list[int | None], total: int) -> pa.RecordBatch:
        leave: dict[int, int | None] = {}
        for start, after in zip(reversed(starts), reversed(nexts)):
            leave[start] = leave.get(after, after if after is not None and after >= total else None)
        n = len(starts)
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]] * n), pa.array([key[1]] * n, pa.int64()), pa.array(starts, pa.int64()),
             pa.array([leave[s] for s in starts], pa.int64()), pa.array([total] * n, pa.int64())],
            ["file", "block", "start", "leave", "total"])

    key, starts, nexts, total = None, [], [], 0
    for batch in batches:
        for file, block, size, head in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, block) != key:
                if starts:
                    yield resolved(key, starts, nexts, total)
                key, starts, nexts, total = (file, block), [], [], 0
            length = None if head is None or (block == 0 and total == 0) else _record_size(head)
            starts.append(total)
            nexts.append(None if length is None else total + length)
            total += size + len(MAGIC)
    if starts:
        yield resolved(key, starts, nexts, total)


def record_entries(segments: DataFrame) -> DataFrame:
    """Per block of a file: its offset, its first true record, and where the record before that ends."""
    text = F.col("value")
    head = F.when(F.locate(BLANK, text) > 0, F.substring_index(text, BLANK, 1)).cast("binary")
    links = stored(segments.select("file", "block", F.octet_length(text).cast("bigint").alias("size"), head.alias("head")).mapInArrow(
        _links, "file string, block bigint, start bigint, leave bigint, total bigint"), "warc-links")

    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = links.select("file", "block", "total").distinct().withColumn("base", F.coalesce(F.sum("total").over(before), F.lit(0)))
    blocks = stored(blocks, "warc-blocks")
    nodes = links.join(small_side(blocks.select("file", "block", "base")), ["file", "block"]).select(
        "file", (F.col("base") + F.col("start")).alias("at"), (F.col("base") + F.col("leave")).alias("next"))

    root = F.col("at") == len(MAGIC)
    targets = nodes.where("next is not null").select("file", F.col("next").alias("at")).distinct()
    jumps = stored(nodes.join(targets, ["file", "at"], "left_semi").unionByName(nodes.where(root)).distinct(), "warc-jumps")
    reached = jumps.where(root).select("file", "at")
    count = 0
    while True:
        step = reached.join(jumps.where("next is not null"), ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = stored(reached.union(step).distinct(), "warc-reached")
        count, last = reached.count(), count
        if count == last:
            break
        further = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("far"))
        jumps = stored(jumps.join(further, ["file", "next"], "left").select(
            "file", "at", F.coalesce("far", "next").alias("next")), "warc-jumps")

    # a reached offset lies in the last block that starts at or before it, or behind the file's end
    marks = blocks.select("file", F.col("base").alias("at"), "block", F.lit(None).cast("bigint").alias("entry")).unionByName(
        reached.select("file", "at", F.lit(None).cast("bigint").alias("block"), F.col("at").alias("entry")))
    later = Window.partitionBy("file").orderBy("at", F.col("block").isNull()).rowsBetween(1, Window.unboundedFollowing)
    return marks.withColumn("entry", F.first("entry", ignorenulls=True).over(later)).where("block is not null").select(
        "file", "block", F.col("at").alias("base"), "entry")


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the records of each block; ``end`` is where the record that owns a part ends,
    and ``headed`` says that the part begins with the record's head."""
    key, at, end, begun, headed = None, 0, 0, 0, False
    held: list[bytes] = []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["file", "end", "at", "headed", "part"])

    for batch in batches:
        rows = []
        for file, block, base, entry, value in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, block) != key:
                if held:
                    rows.append((key[0], end, begun, headed, MAGIC.encode().join(held)))
                key, at, end, begun, headed, held = (file, block), base, entry, base, False, []
            if at == end:
                if held:
                    rows.append((file, end, begun, headed, MAGIC.encode().join(held)))
                size = _record_size(value.partition(BLANK.encode())[0])
                begun, headed, held = at, True, []
                end = None if size is None else at + size
            if end is not None and (block or at):  # nothing stands before a file's first magic line
                held.append(value)
            at += len(value) + len(MAGIC)
        if rows:
            yield batch_of(rows)
    if held:
        yield batch_of([(key[0], end, begun, headed, MAGIC.encode().join(held))])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blank = BLANK.encode()
    text_map = pa.map_(pa.string(), pa.string())
    for batch in batches:
        rows = []
        for file, at, record in zip(*(c.to_pylist() for c in batch.columns)):
            head, _, content = record.partition(blank)
            warc = _fields(head)
            length = int(warc["content-length"])
            if len(content) < length:  # the archive breaks off here
                continue
            content, http = content[:length], {}
            if warc.get("content-type", "").startswith("application/http"):
                http_head, _, content = content.partition(blank)
                http = _fields(http_head)
            rows.append((file, at - len(MAGIC), list(warc.items()), list(http.items()), content))
        if rows:
            kinds = [pa.string(), pa.int64(), text_map, text_map, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["file", "offset", "warc", "http", "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed archives under ``path``: file, offset, WARC and HTTP fields
    (names in lower case), and payload."""
    segments = _segments(spark, path)
    entries = stored(record_entries(segments), "warc-entries")
    known = small_side(entries)
    # a broadcast join keeps the order of the segments; otherwise they are sorted back
    rows = segments.withColumn("row", F.monotonically_increasing_id()).join(known, ["file", "block"])
    if known is entries:
        rows = rows.repartition("file", "block").sortWithinPartitions("file", "block", "row")
    parts = rows.select("file", "block", "base", "entry", F.col("value").cast("binary")).where("entry is not null").mapInArrow(
        _assemble, "file string, end bigint, at bigint, headed boolean, part binary")

    # a record that reaches into further blocks comes in several parts
    whole = F.expr(f"headed and end - at = octet_length(part) + {len(MAGIC)}")
    placed = parts.withColumn("whole", whole)
    joined = placed.where("not whole").groupBy("file", "end").agg(F.array_sort(F.collect_list(F.struct("at", "part"))).alias("parts"))
    glue = F.lit(MAGIC).cast("binary")
    joined = joined.select("file", F.col("parts")[0]["at"].alias("at"), F.aggregate(
        F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0))), F.col("parts")[0]["part"],
        lambda text, p: F.concat(text, glue, p["part"])).alias("part"))
    return placed.where("whole").select("file", "at", "part").unionByName(joined).mapInArrow(_parse, RECORD_TYPE)


def run_warc_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each page's record."""
    path = new_run_dir(spark, "warc-archives")
    write_archives(read_corpus(spark, base_dir, "pages"), path)
    records = read_archives(spark, path)
    page = lambda field: F.regexp_extract(F.col("warc")[field], r"^<urn:page:(-?\d*)>$", 1)
    number = lambda text: F.when(text != "", text).cast("bigint")
    revisit = F.col("warc")["warc-type"] == "revisit"
    return records.select(
        number(page("warc-record-id")).alias("page_id"),
        F.when(revisit, F.col("http")["content-length"].cast("bigint")).otherwise(F.octet_length("payload").cast("bigint")).alias("payload_bytes"),
        F.when(revisit, F.substring_index(F.col("warc")["warc-payload-digest"], ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("warc")["warc-type"].alias("record_type"),
        F.when(revisit, number(page("warc-refers-to"))).alias("refers_to"))
