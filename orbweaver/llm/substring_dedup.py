"""Remove byte strings that already stand earlier in the corpus, exactly.

A byte goes if it is covered by a ``LENGTH``-byte string that also starts earlier:
in a document with a smaller id, or further up in the same one. This is the
suffix-array criterion, but no suffix array is built: positions are ranked by hash
names of a short string, then of all that their strings cover, and leave once unique.

Ranking every byte would move many times the corpus. Instead positions are ranked
at anchors: every ``LENGTH``-byte string holds the ``GRAM``-byte string with the
smallest name, and equal strings hold it at the same place. So each string belongs to
one anchor, and about one position in thirty is enough to lose nothing.

1. Anchors are ranked by their ``GRAM`` bytes; unique ones leave.
2. The others are sorted by that rank and the rank of everything their strings
   cover. In a run of equal ranks, all but the earliest are repeated throughout.
3. The earliest of each run are left, where their gram has further runs: the
   edges of repeated passages. There every single string is ranked.

Null texts count as empty. Matches never cross documents. Rows that repeat both
id and text count as one document and are treated alike; a null id comes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbweaver.llm import textbatch as tb
from orbweaver.llm.frames import read_corpus, small_batches, small_side, stored

LENGTH = 100
GRAM = 37
#: Bits of a membership filter at most (64 MB); a fuller filter lets more positions through, never fewer.
FILTER_BITS = 29
#: Edges of one gram that are compared inside one task; larger groups are ranked by a distributed aggregate.
GROUP_EDGES = 20_000

LOWEST = -(1 << 63)
#: A position as it is sorted: two ranks, then its place.
KEYS = ["gram", "around", "doc", "text_hash", "first", "last"]
EDGES = ["gram", "doc", "text_hash", "first", "context"]
SPANS = "doc bigint, text_hash int, start int, end int"
_KINDS = {"gram": pa.int64(), "around": pa.int64(), "doc": pa.int64(), "text_hash": pa.int32(), "first": pa.int32(),
          "last": pa.int32(), "start": pa.int32(), "end": pa.int32(), "context": pa.binary(), "settled": pa.bool_()}


def _batch(**columns: np.ndarray | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, _KINDS[k]) for k, v in columns.items()], list(columns))


class Ranks:
    """Names of all strings in a slice of texts, from running sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = tb._powers(1 << max(16, int(len(data)).bit_length()))
        terms = tb._BYTE_CODES[data]
        terms *= up[:len(data)]
        self.total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return tb.mix((self.total[end] - self.total[start]) * self.down[start]).view(np.int64)


def find_anchors(ranks: Ranks, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all ``LENGTH``-byte strings, with the first and last start of the strings of each."""
    size = int(offsets[-1])
    none = np.zeros(0, np.int64)
    if size < LENGTH:
        return none, none, none
    start = np.arange(size - GRAM + 1)
    bits = np.uint64(size.bit_length())
    least = ranks.of(start, start + GRAM).view(np.uint64) >> bits << bits | start.astype(np.uint64)
    covered = 1
    while covered < LENGTH - GRAM + 1:  # smallest name in windows of 2, 4, ... 64 grams
        step = min(covered, LENGTH - GRAM + 1 - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(size + 1, np.int32)
    cuts = offsets[1:-1]
    np.add.at(inside, np.maximum(cuts - LENGTH + 1, 0), 1)
    np.add.at(inside, cuts, -1)
    at = np.flatnonzero(np.cumsum(inside)[:len(anchor)] == 0)
    if not len(at):
        return none, none, none
    anchor = anchor[at]
    opens = np.ones(len(at), dtype=bool)
    opens[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    i = np.flatnonzero(opens)
    return anchor[i], at[i], np.append(at[i[1:] - 1], at[-1])


def _position_name(doc: np.ndarray, text_hash: np.ndarray, first: np.ndarray) -> np.ndarray:
    mixed = tb.mix(doc.astype(np.int64).view(np.uint64)) + text_hash.astype(np.int64).view(np.uint64)
    return tb.mix(tb.mix(mixed) + first.astype(np.uint64)).view(np.int64)


def held_in_filter(filter_words: np.ndarray, names: np.ndarray) -> np.ndarray:
    slot = names.view(np.uint64) >> np.uint64(64 - (len(filter_words) * 64).bit_length() + 1)
    return (filter_words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def membership_filter(names: DataFrame) -> np.ndarray:
    """A bit per hash slot that the ``name`` column of a stored table fills, as 64-bit words; its size is bounded."""
    bits = min(FILTER_BITS, max(12, (16 * names.count()).bit_length()))
    slot = F.shiftrightunsigned("name", 64 - bits)
    rows = names.select(F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(name, {64 - bits}) & 63 as int))").alias("bit"))
    table = rows.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most 2 ** (FILTER_BITS - 6) rows
    words = np.zeros(1 << (bits - 6), np.uint64)
    words[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return words


def _over_anchors(docs: DataFrame, emit: Callable, schema: str) -> DataFrame:
    """Run ``emit(ranks, data, anchor, first, last, doc, text_hash, offset)`` on each slice of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = (batch.column(i).to_numpy() for i in (0, 1))
            for row, _, data, offsets in tb.slices(batch.column(2)):
                ranks = Ranks(data)
                anchor, first, last = find_anchors(ranks, offsets)
                text = np.searchsorted(offsets, anchor, side="right") - 1
                yield from emit(ranks, data, anchor, first, last, ids[row + text], hashes[row + text], offsets[text])

    return docs.mapInArrow(run, schema)


def _gram_counts(ranks, data, anchor, first, last, doc, text_hash, offset) -> Iterator[pa.RecordBatch]:
    grams, counts = np.unique(ranks.of(anchor, anchor + GRAM), return_counts=True)
    yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(np.minimum(counts, 2).astype(np.int8))], ["name", "n"])


def _settled(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order of the positions (KEYS) without repeated rows, and which of them repeat an earlier one of the slice."""
    order = np.lexsort(columns[::-1])
    gram, around, *place = (c[order] for c in columns)
    same = np.append(False, (gram[1:] == gram[:-1]) & (around[1:] == around[:-1]))
    row_again = same.copy()
    for c in place:
        row_again[1:] &= c[1:] == c[:-1]
    return order[~row_again], same[~row_again]


def _first_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From positions sorted by KEYS: spans of all that repeat an earlier one, and (``end`` 0) the
    earliest of each run whose gram has other runs."""
    previous: tuple = (None,) * 5
    waiting: tuple | None = None  # the earliest position of the gram's first run
    for batch in batches:
        settled = batch.column("settled").to_numpy(zero_copy_only=False)
        columns = [batch.column(c).to_numpy() for c in KEYS]
        doc, text_hash, first, last = (c[settled] for c in columns[2:])
        yield _batch(doc=doc, text_hash=text_hash, start=first, end=last + LENGTH)
        columns = [c[~settled] for c in columns]
        if not len(columns[0]):
            continue
        row_again = np.ones(len(columns[0]), dtype=bool)  # from rows that repeat both id and text
        for c, p in zip(columns[:5], previous):
            row_again &= np.append(c[0] == p, c[1:] == c[:-1])
        gram, around, doc, text_hash, first, last = (c[~row_again] for c in columns)
        if not len(gram):
            continue
        new_gram = np.append(gram[0] != previous[0], gram[1:] != gram[:-1])
        new_run = new_gram | np.append(around[0] != previous[1], around[1:] != around[:-1])
        previous = (gram[-1], around[-1], doc[-1], text_hash[-1], first[-1])
        again = ~new_run
        yield _batch(doc=doc[again], text_hash=text_hash[again], start=first[again], end=last[again] + LENGTH)
        opens = np.flatnonzero(new_run)
        if not len(opens):
            continue
        if waiting is not None and not new_gram[opens[0]]:
            yield _batch(**{k: [v] for k, v in zip(("doc", "text_hash", "start", "end"), waiting)})
        followed = np.append(~new_gram[opens[1:]], False)
        edge = opens[~new_gram[opens] | followed]
        yield _batch(doc=doc[edge], text_hash=text_hash[edge], start=first[edge], end=np.zeros(len(edge), np.int32))
        tail = opens[-1]
        waiting = (doc[tail], text_hash[tail], first[tail], 0) if new_gram[tail] else None


def _window_names(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string in the contexts: its row, its start there, and its name."""
    data, offsets = tb.text_buffer(batch.column("context"))
    count = np.diff(offsets) - LENGTH + 1
    row = np.repeat(np.arange(len(count)), count)
    shift = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = offsets[row] + shift
    return row, shift, Ranks(data).of(start, start + LENGTH)


def _repeated_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From edges sorted by gram and position: spans of all strings with an equal earlier one."""
    def settle(rows: pa.RecordBatch) -> pa.RecordBatch:
        place = [rows.column(c).to_numpy() for c in EDGES[:4]]
        row_again = np.logical_and.reduce([np.append(False, c[1:] == c[:-1]) for c in place])
        rows = rows.filter(pa.array(~row_again))
        row, shift, names = _window_names(rows)
        gram, doc, text_hash, first = (rows.column(c).to_numpy() for c in EDGES[:4])
        order = np.lexsort((row, names, gram[row]))
        same = (names[order][1:] == names[order][:-1]) & (gram[row[order[1:]]] == gram[row[order[:-1]]])
        later = np.sort(order[1:][same])
        start = first[row[later]] + shift[later]
        return _batch(doc=doc[row[later]], text_hash=text_hash[row[later]], start=start, end=start + LENGTH)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        gram = batch.column("gram").to_numpy()
        if not len(gram):
            continue
        begins = int(np.searchsorted(gram, gram[-1]))  # the last group may go on
        if begins:
            yield settle(pa.concat_batches([*held, batch.slice(0, begins)]))
            held = []
        elif held and held[-1].column("gram")[0].as_py() != gram[0]:
            yield settle(pa.concat_batches(held))
            held = []
        held.append(batch.slice(begins))
    if held:
        yield settle(pa.concat_batches(held))


def _named_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, shift, names = _window_names(batch)
        gram, doc, text_hash, first = (batch.column(c).to_numpy()[row] for c in EDGES[:4])
        yield _batch(gram=gram, around=names, doc=doc, text_hash=text_hash, first=first + shift.astype(np.int32))


def _document() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LOWEST)).alias("doc"), F.pmod(F.xxhash64("text"), F.lit(2**31 - 1)).cast("int").alias("text_hash")]


def repeated_spans(docs: DataFrame, group_edges: int = GROUP_EDGES) -> DataFrame:
    """Byte ranges (doc, text_hash, start, end) that repeat an earlier string; ranges may overlap."""
    texts = small_batches(docs).select(*_document(), F.col("text").cast("binary").alias("text")).where(F.octet_length("text") >= LENGTH)

    grams = _over_anchors(texts, _gram_counts, "name bigint, n tinyint")
    repeated = membership_filter(stored(grams.groupBy("name").agg(F.sum("n").alias("n")).where("n > 1").select("name"), "substring-names"))
    shared = texts.sparkSession.sparkContext.broadcast(repeated)

    def positions(ranks, data, anchor, first, last, doc, text_hash, offset):
        gram = ranks.of(anchor, anchor + GRAM)
        at = held_in_filter(shared.value, gram)
        around = ranks.of(first[at], last[at] + LENGTH) ^ (last - first)[at]
        columns = [gram[at], around, doc[at], text_hash[at], (first - offset)[at], (last - offset)[at]]
        order, settled = _settled(columns)
        yield _batch(**{k: c[order] for k, c in zip(KEYS, columns)}, settled=settled)

    kinds = {"text_hash": "int", "first": "int", "last": "int"}
    ranked = _over_anchors(texts, positions, ", ".join(f"{k} {kinds.get(k, 'bigint')}" for k in KEYS) + ", settled boolean")
    # settled positions only pass through, so they needn't meet the others of their gram
    group = F.when(F.col("settled"), F.xxhash64("doc", "first")).otherwise(F.col("gram"))
    found = stored(ranked.repartition(group).sortWithinPartitions(*KEYS).mapInArrow(_first_of_runs, SPANS), "substring-runs")

    @F.arrow_udf("bigint")
    def position_name(doc: pa.Array, text_hash: pa.Array, first: pa.Array) -> pa.Array:
        return pa.array(_position_name(doc.to_numpy(), text_hash.to_numpy(), first.to_numpy()))

    edge_names = found.where("end = 0").select(position_name("doc", "text_hash", "start").alias("name"))
    edge_filter = membership_filter(stored(edge_names, "substring-edge-names"))
    wanted = texts.sparkSession.sparkContext.broadcast(edge_filter)

    def contexts(ranks, data, anchor, first, last, doc, text_hash, offset):
        at = np.flatnonzero(held_in_filter(wanted.value, _position_name(doc, text_hash, first - offset)))
        yield _batch(gram=ranks.of(anchor[at], anchor[at] + GRAM), doc=doc[at], text_hash=text_hash[at], first=(first - offset)[at],
                     context=[data[a:b + LENGTH].tobytes() for a, b in zip(first[at], last[at])])

    edges = stored(_over_anchors(texts, contexts, "gram bigint, doc bigint, text_hash int, first int, context binary"), "substring-edges")
    large = stored(edges.groupBy("gram").count().where(F.col("count") > group_edges).select("gram"), "substring-large")
    usual = edges.join(small_side(large), "gram", "left_anti")
    spans = found.where("end > 0").union(
        usual.repartition("gram").sortWithinPartitions(*EDGES[:4]).mapInArrow(_repeated_in_groups, SPANS))
    if not large.isEmpty():
        named = stored(edges.join(small_side(large), "gram", "left_semi").select(*EDGES).mapInArrow(
            _named_windows, "gram bigint, around bigint, doc bigint, text_hash int, first int"), "substring-windows")
        place = F.struct("doc", "text_hash", "first")
        earliest = stored(named.groupBy("gram", "around").agg(F.min(place).alias("one"), F.max(place).alias("other")).where(
            "one != other").drop("other"), "substring-earliest")
        spans = spans.union(named.join(earliest, ["gram", "around"]).where(place > F.col("one")).select(
            "doc", "text_hash", F.col("first").alias("start"), (F.col("first") + LENGTH).alias("end")))
    return spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for text, starts, ends in zip(batch.column("text"), batch.column("starts"), batch.column("ends")):
            text = text.as_py() or b""
            start = end = np.zeros(0, np.int64)
            if starts.is_valid:
                start, end = starts.values.to_numpy(), ends.values.to_numpy()
                order = np.argsort(start, kind="stable")
                start, end = start[order], np.maximum.accumulate(end[order])
                opens = np.append(True, start[1:] > end[:-1])
                start, end = start[opens], end[np.append(np.flatnonzero(opens)[1:], len(end)) - 1]
            edges = [0, *np.stack((start, end), axis=1).ravel().tolist(), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "end": b} for a, b in zip(edges[1:-1:2], edges[2:-1:2])])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(t.as_py() or b"") for t in batch.column("text")], pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_strings(docs: DataFrame, group_edges: int = GROUP_EDGES) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_bytes, the removed byte ranges, and the bytes kept."""
    spans = repeated_spans(docs, group_edges).groupBy("doc", "text_hash").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = stored(spans.select("doc", "text_hash", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")), "substring-spans")
    rows = docs.select("doc_id", *_document(), F.col("text").cast("binary").alias("text"))
    return rows.join(small_side(spans), ["doc", "text_hash"], "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary")


def run_substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what stays."""
    cut = remove_repeated_strings(read_corpus(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
