"""Find passages that documents share with small changes, by collinear chaining.

1. Documents are sampled for seeds: of each run of neighbouring five-word strings the
   one with the smallest hash, so that equal passages yield equal seeds.
2. Occurrences of a seed are joined, each with the seed's first and with its
   previous document. That is linear in the number of occurrences, however
   often a passage is repeated.
   Every occurrence carries a bit for each of the words around it. They tell most chance
   matches of five words from passages before any text is compared, and lose none.
3. Within a pair of documents, matches in a row are merged, and the best chains of
   ordered matches are found under gap costs, with a Fenwick tree for the best
   predecessor.
4. The words of the chained regions and around them are aligned, also for a single
   match. A passage counts from ``LEAST_WORDS`` words, if 80% of them are the same in
   the same order.
5. Documents that quote overlapping parts of one text may share only fragments with
   those two. Where repeated seeds run on in a document but no passage was found,
   runs of seeds are joined in the same way: all seeds within 15 and within 30 words.
   An equal passage of 50 words always holds such a run, and only documents that share
   about as much of the text hold it too. This is linear as well.

Of passages of 55 words with every fifth one replaced, over 98% share a seed and are
found; with fewer changes it is nearly all.

A stretch of one word said over and over has a single seed, whose first holder may be
another document for every length; such stretches may be found in part only.

Words are compared in lower case (A-Z). Null and short texts share nothing, and rows
without a doc_id are left out. Rows that share a doc_id are one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbweaver.llm import textbatch as tb
from orbweaver.llm.frames import read_corpus, small_batches, small_side, stored
from orbweaver.llm.substring_dedup import held_in_filter, membership_filter

SEED_WORDS = 5
#: One seed is taken from every run of this many five-word strings.
SEED_WINDOW = 6
LEAST_WORDS = 50
LEAST_SHARE = 0.8
#: Occurrences of seeds more frequent than this are dealt out over ``FREQUENT_PARTS`` groups.
FREQUENT = 2000
FREQUENT_PARTS = 64
#: Chains don't reach over more words than this without a match.
MOST_GAP = 30
#: Where repeated seeds run on for this many words without a passage, runs of seeds are joined.
LEAST_OPEN = LEAST_WORDS // 2
#: Words over which the seeds of a run begin. Near its ends, an equal passage may have other seeds, so the
#: longest run leaves out a window and a seed on both sides.
RUN_WORDS = (15, LEAST_WORDS - 4 * SEED_WORDS)
#: Cost of a skipped word, against a gain of one per matched word.
GAP_COST = 0.1
#: Words around a chain that take part in the alignment: a passage may have its seeds at one end.
MARGIN = LEAST_WORDS

#: Words on either side of a seed of which one bit is kept.
AROUND = 32

PLACES = "seed bigint, doc bigint, at int, around bigint, frequent boolean"
MATCHES = ("doc", "other", "at", "other_at", "near")
CHAINS = "doc bigint, other bigint, first int, last int, other_first int, other_last int, steps array<int>"


def base_seeds(words: tb.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word (counted within the text) of every seed, in order."""
    codes, at = tb.shingles(words, SEED_WORDS)
    if len(codes) < SEED_WINDOW:
        none = np.zeros(0, np.int64)
        return none, none, none
    text = words.text[at]
    bits = np.uint64(len(codes).bit_length())
    least = codes >> bits << bits | np.arange(len(codes), dtype=np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(least, SEED_WINDOW).min(axis=1)
    whole = text[SEED_WINDOW - 1:] == text[:len(windows)]
    chosen = np.unique((windows[whole] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))
    return codes[chosen].view(np.int64), text[chosen], at[chosen] - words.first[text[chosen]]


def words_around(code: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A bit for each of the ``AROUND`` words before and after the seeds that begin at the words ``at``."""
    bits = np.pad((code & np.uint64(1)).astype(np.uint64), (AROUND, AROUND + SEED_WORDS))
    for step in (1, 2, 4, 8, 16):
        bits = bits[:-step] | bits[step:] << np.uint64(step)
    return (bits[at] | bits[at + AROUND + SEED_WORDS] << np.uint64(AROUND)).view(np.int64)


def may_be_passage(around: np.ndarray, other_around: np.ndarray) -> np.ndarray:
    """Whether enough words around two equal seeds may agree side by side.

    Only unlike bits prove unlike words. A passage takes some words before the seed and some after it; those
    beyond ``AROUND`` are taken to agree.
    """
    unlike = np.unpackbits((around ^ other_around).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    taken = np.append(np.arange(AROUND), MARGIN)  # words of one side; from AROUND on, more is always better
    before, after = (np.pad(np.cumsum(side, axis=1), ((0, 0), (1, 0))) / (1 - LEAST_SHARE) - taken for side in (unlike[:, AROUND - 1::-1], unlike[:, AROUND:]))
    after = np.minimum.accumulate(after[:, ::-1], axis=1)[:, ::-1]  # with so many words or more
    return (before + after[:, np.searchsorted(taken, LEAST_WORDS - SEED_WORDS - taken)]).min(axis=1) <= SEED_WORDS + 1e-6


def is_among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the ascending array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def with_places(code: np.ndarray, text: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    """Seeds and, for those that a text holds several times, a name for their second, third, ... place.

    ``more`` is the first word of each seed, and what else goes with it.
    So texts which repeat themselves are matched place by place.
    """
    own = code.view(np.uint64) ^ tb.mix(text.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(own)
    order = np.flatnonzero(is_among(own, np.unique(ordered[1:][ordered[1:] == ordered[:-1]])))  # few seeds stand twice in a text
    order = order[np.lexsort((more[0][order], code[order], text[order]))]
    new = np.append(True, (code[order][1:] != code[order][:-1]) | (text[order][1:] != text[order][:-1]))[:len(order)]
    turn = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    again, turn = order[turn > 0], turn[turn > 0].astype(np.uint64)
    named = tb.mix(code[again].view(np.uint64) + tb.mix(turn)).view(np.int64)
    return np.concatenate((code, named)), *(np.concatenate((c, c[again])) for c in (text, *more))


def runs_of_seeds(code: np.ndarray, text: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
    """For each seed (in order), a hash of all seeds of its text that begin within ``words`` from it; 0 if it is alone."""
    place = text.astype(np.int64) << 32 | at
    end = np.searchsorted(place, place + words, side="right")
    own = tb.mix(code.view(np.uint64))
    total = np.append(np.uint64(0), np.cumsum(own))  # wraps around, as do the differences
    names = tb.mix(total[end] - total[:-1] + tb.mix(own + np.uint64(words)))
    return np.where(end - np.arange(len(code)) > 1, names, 0).view(np.int64)


def _seed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in tb.slices(batch.column("text")):
            code, _, _ = with_places(*base_seeds(tb.split_words(tb.LOWER[data], offsets)))
            code, count = np.unique(code, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(code, pa.int64()), pa.array(count, pa.int64())], ["name", "n"])


def _match_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i < 2 else pa.int32()) for i, c in enumerate(columns)], list(MATCHES))


def _matches(batches: Iterator[pa.RecordBatch], frequent: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    """From seeds sorted by hash, part and position: each one with the first and the previous document.

    The parts of a seed in ``frequent`` (seed, document and word of its first place) are tied together by their first places.
    """
    last: tuple | None = None    # seed, document, word and words around it of the row before this batch
    first: tuple | None = None   # document, word and words around it of that seed's first occurrence
    for batch in batches:
        name, part, doc, at, around = (batch.column(c).to_numpy() for c in ("seed", "part", "doc", "at", "around"))
        seed = name ^ part << 56  # parts of one seed are groups of their own
        if not len(seed):
            continue
        if last is not None:  # two rows in front stand for what came before
            name, seed = (np.concatenate(([last[0]] * 2, c)) for c in (name, seed))
            doc, at, around = (np.concatenate(([f, b], c)) for f, b, c in zip(first, last[1:], (doc, at, around)))
        new = np.append(True, seed[1:] != seed[:-1])
        opens = np.maximum.accumulate(np.where(new, np.arange(len(seed)), 0))
        rows = np.arange(0 if last is None else 2, len(seed))
        head = rows[doc[rows] != doc[opens[rows]]]
        before = rows[(rows > 0) & ~new[rows]]
        before = before[(doc[before] != doc[before - 1]) & (doc[before - 1] != doc[opens[before]])]
        for row, other in ((head, opens[head]), (before, before - 1)):
            yield _match_batch(doc[row], doc[other], at[row], at[other], may_be_passage(around[row], around[other]))
        if len(frequent[0]):
            leader = rows[new[rows]]
            leader = leader[is_among(name[leader], frequent[0])]
            _, first_doc, first_at = (c[np.searchsorted(frequent[0], name[leader])] for c in frequent)
            tied = doc[leader] != first_doc
            yield _match_batch(doc[leader[tied]], first_doc[tied], at[leader[tied]], first_at[tied], np.ones(int(tied.sum()), np.int32))
        last, first = (seed[-1], doc[-1], at[-1], around[-1]), (doc[opens[-1]], at[opens[-1]], around[opens[-1]])


class PrefixMaximum:
    """Fenwick tree: the largest value stored at or below an index, with its owner."""

    def __init__(self, size: int):
        self.best = [(float("-inf"), -1)] * (size + 1)

    def put(self, index: int, value: float, owner: int) -> None:
        index += 1
        while index < len(self.best):
            self.best[index] = max(self.best[index], (value, owner))
            index += index & -index

    def get(self, index: int) -> tuple[float, int]:
        """The largest among indexes smaller than ``index``."""
        found = (float("-inf"), -1)
        while index:
            found = max(found, self.best[index])
            index -= index & -index
        return found


def chain(at: np.ndarray, other_at: np.ndarray, words: np.ndarray) -> list[list[int]]:
    """Chains of matches that ascend in both documents, best first; every match is in one at most.

    A chain scores its matched words less ``GAP_COST`` per word skipped on either side.
    """
    if len(at) == 1:
        return [[0]]
    order = np.argsort(at, kind="stable")
    rank = np.searchsorted(np.unique(other_at), other_at)
    ends = np.searchsorted(np.unique(other_at), other_at + words)  # where a successor may start
    tree = PrefixMaximum(int(max(rank.max(), ends.max())) + 1)
    score, before = np.zeros(len(at)), np.full(len(at), -1)
    waiting = sorted(order.tolist(), key=lambda i: at[i] + words[i])
    done = 0
    for i in order.tolist():
        while done < len(waiting) and at[waiting[done]] + words[waiting[done]] <= at[i]:
            j = waiting[done]
            tree.put(int(ends[j]), score[j] + GAP_COST * (at[j] + other_at[j] + 2 * words[j]), j)
            done += 1
        best, j = tree.get(int(rank[i]) + 1)
        gain = best - GAP_COST * (at[i] + other_at[i])
        near = j >= 0 and max(at[i] - at[j] - words[j], other_at[i] - other_at[j] - words[j]) <= MOST_GAP
        score[i] = words[i] + (gain if near and gain > 0 else 0)
        before[i] = j if near and gain > 0 else -1
    used, chains = set(), []
    for i in np.argsort(-score, kind="stable").tolist():
        steps = []
        while i >= 0 and i not in used:
            used.add(i)
            steps.append(i)
            i = int(before[i])
        if steps:
            chains.append(steps[::-1])
    return chains


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From matches sorted by pair and position: chains to align."""
    def of_pairs(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        doc, other, at, other_at, near = rows
        shift = other_at - at
        order = np.lexsort((at, shift, other, doc))
        doc, other, at, other_at, near, shift = (x[order] for x in (doc, other, at, other_at, near, shift))
        pair = np.append(True, (doc[1:] != doc[:-1]) | (other[1:] != other[:-1]))
        opens = pair | np.append(True, (shift[1:] != shift[:-1]) | (at[1:] - at[:-1] > MOST_GAP + SEED_WORDS))
        begin = np.flatnonzero(opens)
        end = np.append(begin[1:], len(at)) - 1
        words = at[end] - at[begin] + SEED_WORDS
        of_pair = np.cumsum(pair)[begin]
        edges = np.flatnonzero(np.append(True, of_pair[1:] != of_pair[:-1]))
        chance = (words == SEED_WORDS) & (np.maximum.reduceat(near, begin) == 0)  # nothing by itself, but may be part of a chain
        ends = np.append(edges[1:], len(begin))
        kinds = [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.list_(pa.int32())]
        names = [c.split()[0] for c in CHAINS.split(", ")]
        alone = edges[(ends - edges == 1) & ~chance[edges]]  # pairs with one run of matches: most of them, and a chain each
        if len(alone):
            i, w = begin[alone], words[alone]
            steps = pa.ListArray.from_arrays(pa.array(np.arange(0, 3 * len(i) + 1, 3), pa.int32()), pa.array(
                np.stack((0 * w, 0 * w, w), axis=1).ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, k) for c, k in zip(
                (doc[i], other[i], at[i], at[i] + w, other_at[i], other_at[i] + w), kinds)), steps], names)
        found = []
        for a, b in zip(edges[ends - edges > 1], ends[ends - edges > 1]):
            x, y, w = at[begin[a:b]], other_at[begin[a:b]], words[a:b]
            for steps in chain(x, y, w):
                if len(steps) == 1 and chance[a + steps[0]]:
                    continue
                i, j = steps[0], steps[-1]
                found.append((doc[begin[a]], other[begin[a]], x[i], x[j] + w[j], y[i], y[j] + w[j],
                              [int(v) for s in steps for v in (x[s] - x[i], y[s] - y[i], w[s])]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    held = np.zeros((len(MATCHES), 0), np.int64)
    for batch in batches:
        rows = np.concatenate((held, np.stack([batch.column(c).to_numpy().astype(np.int64) for c in MATCHES])), axis=1)
        if not rows.shape[1]:
            continue
        last = np.flatnonzero((rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1]))
        cut = int(last[-1]) + 1 if len(last) else 0
        if cut:
            yield from of_pairs(rows[:, :cut])
        held = rows[:, cut:]
    if held.shape[1]:
        yield from of_pairs(held)


def _region_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """16-bit word hashes of the asked regions."""
    for batch in batches:
        docs, regions = batch.column("doc"), batch.column("regions")
        for first, _, data, offsets in tb.slices(batch.column("text")):
            words = tb.split_words(tb.LOWER[data], offsets)
            short = words.code.astype(np.uint16)
            rows = [(docs[first + i].as_py(), r["from"], r["to"], short[max(a, a + r["from"]):min(b, a + r["to"])].tobytes())
                    for i, (a, b) in enumerate(zip(words.first, words.first[1:])) for r in regions[first + i].as_py()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.int32(), pa.int32(), pa.binary()])],
                                             ["doc", "from", "to", "words"])


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two short word runs."""
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == word)))
    return int(row[-1])


def align(a: np.ndarray, b: np.ndarray, at: int, other_at: int, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line up two word runs along a chain and beyond its ends: places in each run, and whether the words agree.

    ``steps`` holds (place in a, place in b, words) of each match, counted from the chain's begin.
    """
    front = min(at, other_at)
    x, y = at - front, other_at - front
    if len(steps) == 1:  # one match: everything stands side by side
        place = np.arange(min(len(a) - x, len(b) - y))
        return x + place, y + place, a[x:x + len(place)] == b[y:y + len(place)]
    parts = []

    def side_by_side(n: int) -> None:
        parts.append((np.arange(x, x + n), np.arange(y, y + n), a[x:x + n] == b[y:y + n]))

    side_by_side(front)
    x, y = at, other_at
    for dx, dy, n in steps.tolist():
        skip, other_skip = at + dx - x, other_at + dy - y
        if skip or other_skip:
            k = np.arange(max(skip, other_skip))
            parts.append((x + np.minimum(k, skip), y + np.minimum(k, other_skip), k < _common(a[x:x + skip], b[y:y + other_skip])))
        x, y = at + dx, other_at + dy
        side_by_side(n)
        x, y = x + n, y + n
    side_by_side(min(len(a) - x, len(b) - y))
    return tuple(np.concatenate(p) for p in zip(*parts))


def passages(same: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of an alignment that are long and alike enough; they begin and end with equal words.

    A range ends where twice the misses outweigh the hits beyond it. Only if that
    leaves too little, it is the longest one that is alike enough.
    """
    found, left = [], [(0, len(same))]
    while left:
        low, high = left.pop()
        if high - low < LEAST_WORDS:
            continue
        hits = np.flatnonzero(same[low:high])
        if len(hits) < LEAST_SHARE * LEAST_WORDS:
            continue
        score = np.append(0, np.cumsum(np.where(same[low:high], 1, -2)))
        end = int((score - np.minimum.accumulate(score)).argmax())
        begin = end - int(score[:end + 1][::-1].argmin())
        if end - begin < LEAST_WORDS or np.count_nonzero(same[low + begin:low + end]) / (end - begin) < LEAST_SHARE:
            # hits i to j are alike enough if the surplus after j is no less than before i
            surplus = np.arange(len(hits)) - LEAST_SHARE * hits
            after = np.maximum.accumulate((surplus + 1 - LEAST_SHARE)[::-1])[::-1]
            last = np.searchsorted(-after, -surplus + 1e-9, side="right") - 1
            i = int((hits[last] - hits).argmax())
            begin, end = int(hits[i]), int(hits[last[i]]) + 1
        if end - begin >= LEAST_WORDS:
            found.append((low + begin, low + end))
            left += [(low, low + begin), (low + end, high)]
    return found


def enough_in_common(batch: pa.RecordBatch) -> np.ndarray:
    """Which chains to align can hold a passage: for those of one match, enough words must agree side by side.

    All rows are compared at once. Most chains are a chance match of five words and end here.
    """
    (a, ends), (b, other_ends) = ((data.view(np.uint16), at // 2) for data, at in (tb.text_buffer(batch.column(c)) for c in ("words", "other_words")))
    x, y = (np.minimum(batch.column(c).to_numpy(), MARGIN) for c in ("first", "other_first"))
    begin, other_begin = ends[:-1] + x - np.minimum(x, y), other_ends[:-1] + y - np.minimum(x, y)
    single = batch.column("steps").value_lengths().to_numpy() == 3
    length = np.where(single, np.minimum(ends[1:] - begin, other_ends[1:] - other_begin), 0)
    row = np.repeat(np.arange(len(length)), length)
    place = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    common = np.bincount(row[a[begin[row] + place] == b[other_begin[row] + place]], minlength=len(length))
    return ~single | (common >= LEAST_SHARE * LEAST_WORDS)


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "first_word", "end_word", "other_doc_id", "other_first_word", "other_end_word", "similarity"]
    for batch in batches:
        rows = []
        for r in batch.filter(pa.array(enough_in_common(batch))).to_pylist():
            a, b = np.frombuffer(r["words"], np.uint16), np.frombuffer(r["other_words"], np.uint16)
            skip, other_skip = max(0, r["first"] - MARGIN), max(0, r["other_first"] - MARGIN)
            x, y, same = align(a, b, r["first"] - skip, r["other_first"] - other_skip, np.array(r["steps"]).reshape(-1, 3))
            for i, j in passages(same):
                if x[j - 1] + 1 - x[i] >= LEAST_WORDS:
                    rows.append((r["doc"], x[i] + skip, x[j - 1] + 1 + skip, r["other"], y[i] + other_skip, y[j - 1] + 1 + other_skip, np.count_nonzero(same[i:j]) / (j - i)))
        if rows:
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _passages_of(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Passages of ``texts`` (doc, text) around ``matches``."""
    chains = stored(matches.repartition("doc", "other").sortWithinPartitions("doc", "other").mapInArrow(_chains, CHAINS), "passage-chains")

    def region(first: str, last: str) -> F.Column:
        return F.struct(F.greatest(F.lit(0), F.col(first) - MARGIN).alias("from"), (F.col(last) + MARGIN).alias("to"))

    asked = chains.select("doc", region("first", "last").alias("region")).union(
        chains.select("other", region("other_first", "other_last"))).groupBy("doc").agg(F.collect_set("region").alias("regions"))
    words = stored(texts.join(small_side(stored(asked, "passage-regions")), "doc").select("doc", "text", "regions").mapInArrow(
        _region_words, "doc bigint, from int, to int, words binary"), "passage-words")
    own = words.select("doc", F.struct("from", "to").alias("region"), "words")
    other = own.toDF("other", "other_region", "other_words")
    rows = chains.withColumn("region", region("first", "last")).withColumn("other_region", region("other_first", "other_last"))
    return rows.join(own, ["doc", "region"]).join(other, ["other", "other_region"]).select(
        *[c.split()[0] for c in CHAINS.split(", ")], "words", "other_words").mapInArrow(
        _aligned, "doc_id bigint, first_word int, end_word int, other_doc_id bigint, other_first_word int, other_end_word int, similarity double")


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The seeds of stored documents: hash, row of the document and first word."""
    lists = batch.column("seeds")
    return (lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
            batch.column("at").flatten().to_numpy().astype(np.int64))


def _frequent_places(held: DataFrame, places: Callable, seeds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Seed (ascending), document and word of the first place of each frequent seed.

    ``places`` gives (seed, doc, at, around) for a batch of ``held``, if asked only for what begins with one of ``seeds``.
    Fewer than one place in ``FREQUENT`` is returned.
    """
    if not len(seeds):
        return (seeds,) * 3
    asked = held.sparkSession.sparkContext.broadcast(seeds)

    def first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed, doc, at, _ in places(batch, asked.value):
                order = np.lexsort((at, doc, seed))
                seed, first, count = np.unique(seed[order], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seed), pa.array(count, pa.int64()), pa.array(doc[order][first]), pa.array(at[order][first], pa.int32())],
                                                 ["seed", "n", "doc", "at"])

    found = held.mapInArrow(first_places, "seed bigint, n bigint, doc bigint, at int").groupBy("seed").agg(
        F.sum("n").alias("n"), F.min(F.struct("doc", "at")).alias("first"))
    table = found.where(F.col("n") > FREQUENT).select("seed", "first.doc", "first.at").toArrow().sort_by("seed")
    return tuple(table.column(c).to_numpy() for c in range(3))


def _open(row: np.ndarray, at: np.ndarray, covered: list[list[dict] | None]) -> np.ndarray:
    """Which seeds lie outside the ``covered`` word ranges of their documents, in stretches of ``LEAST_OPEN`` words or more."""
    place = row << 32 | at
    change = [(r << 32 | c[edge], step) for r, ranges in enumerate(covered) for c in ranges or () for edge, step in (("first_word", 1), ("end_word", -1))]
    edges, steps = np.array(sorted(change), np.int64).reshape(-1, 2).T
    outside = np.flatnonzero(np.append(0, np.cumsum(steps))[np.searchsorted(edges, place, side="right")] == 0)
    first = np.flatnonzero(np.diff(place[outside], prepend=-1 << 40) > MOST_GAP)
    last = np.append(first[1:], len(outside))[:len(first)] - 1
    long = place[outside[last]] - place[outside[first]] + SEED_WORDS >= LEAST_OPEN
    found = np.zeros(len(row), bool)
    found[outside[np.repeat(long, last - first + 1)]] = True
    return found


def _partners(held: DataFrame, places: Callable, seeds: np.ndarray) -> DataFrame:
    """Matches of the ``places`` in ``held`` with the first and the previous document that hold the seed.

    Frequent seeds are dealt out over groups, which are tied together by their first places. All of them begin with one of ``seeds``.
    """
    frequent = held.sparkSession.sparkContext.broadcast(_frequent_places(held, places, seeds))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in places(batch):
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                    (*columns, is_among(columns[0], frequent.value[0])), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.bool_()))],
                    [c.split()[0] for c in PLACES.split(", ")])

    # by document alone: all seeds of a passage then meet the same partners
    part = F.when(F.col("frequent"), F.pmod(F.xxhash64("doc"), F.lit(FREQUENT_PARTS))).otherwise(0).alias("part")
    return held.mapInArrow(marked, PLACES).select("seed", part, "doc", "at", "around").repartition("seed", "part").sortWithinPartitions(
        "seed", "part", "doc", "at").mapInArrow(lambda batches: _matches(batches, frequent.value), "doc bigint, other bigint, at int, other_at int, near int")


def _run_matches(held: DataFrame, rows: DataFrame, frequent: np.ndarray) -> DataFrame | None:
    """Matches of runs of seeds, for documents of ``held`` (doc, seeds, at) with long stretches outside the passages in ``rows``."""
    def open_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, row, at = _flat(batch)
            wanted = _open(row, at, batch.column("covered").to_pylist())
            doc = batch.column("doc").to_numpy()[row]
            for words in RUN_WORDS:
                names = runs_of_seeds(code, row, at, words)
                found = wanted & (names != 0)
                yield pa.RecordBatch.from_arrays([pa.array(names[found]), pa.array(doc[found])], ["seed", "doc"])

    covered = stored(rows.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_set(F.struct("first_word", "end_word")).alias("covered")), "passage-covered")
    wanted = stored(held.join(small_side(covered), "doc", "left").mapInArrow(open_runs, "seed bigint, doc bigint"), "passage-open")
    if wanted.isEmpty():
        return None
    asked = held.sparkSession.sparkContext.broadcast(membership_filter(wanted.select(F.col("seed").alias("name"))))

    def asked_runs(batch: pa.RecordBatch, seeds: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
        code, row, at = _flat(batch)
        doc = batch.column("doc").to_numpy()[row]
        begins = np.arange(len(code)) if seeds is None else np.flatnonzero(is_among(code, seeds))
        for words in RUN_WORDS if len(begins) else ():
            names = runs_of_seeds(code, row, at, words)[begins]
            found = held_in_filter(asked.value, names) & (names != 0)
            yield names[found], doc[begins[found]], at[begins[found]], np.zeros(int(found.sum()), np.int64)  # all their matches are compared

    # a run is no more frequent than the seed it begins with
    return _partners(held, asked_runs, frequent).join(small_side(stored(wanted.select("doc").distinct(), "passage-open-docs")), "doc", "left_semi")


def _widest(rows: DataFrame) -> DataFrame:
    """``rows`` without those whose passage lies within another one of the same document."""
    before = Window.partitionBy("doc_id").orderBy("first_word", F.desc("end_word"), "other_doc_id", "other_first_word").rowsBetween(
        Window.unboundedPreceding, -1)
    return rows.withColumn("reach", F.max("end_word").over(before)).where("reach is null or end_word > reach").drop("reach")


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that an earlier document (by doc_id) holds too.

    Returns doc_id, first_word and end_word, the same for the other document, and the
    share of words that agree. A passage held by many documents gives a few rows for
    each of them, not one for every pair.
    """
    texts = small_batches(docs).where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint").alias("doc"), "text")
    counts = texts.mapInArrow(_seed_counts, "name bigint, n bigint").groupBy("name").agg(F.sum("n").alias("n"))
    repeated = stored(counts.where("n > 1"), "passage-seeds")
    shared = texts.sparkSession.sparkContext.broadcast(membership_filter(repeated))
    frequent = np.sort(repeated.where(F.col("n") > FREQUENT).select("name").toArrow().column(0).to_numpy())

    def repeated_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in tb.slices(batch.column("text")):
                words = tb.split_words(tb.LOWER[data], offsets)
                code, text, at = base_seeds(words)
                found = held_in_filter(shared.value, code)
                around = words_around(words.code, at[found] + words.first[text[found]])
                edges = pa.array(np.searchsorted(text[found], np.arange(len(offsets))).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc").slice(first, len(offsets) - 1), pa.ListArray.from_arrays(edges, pa.array(code[found], pa.int64())),
                    pa.ListArray.from_arrays(edges, pa.array(at[found], pa.int32())), pa.ListArray.from_arrays(edges, pa.array(around))],
                    ["doc", "seeds", "at", "around"])

    def places(batch: pa.RecordBatch, seeds: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
        code, row, at, around = with_places(*_flat(batch), batch.column("around").flatten().to_numpy())
        found = held_in_filter(shared.value, code) if seeds is None else is_among(code, seeds)
        yield code[found], batch.column("doc").to_numpy()[row[found]], at[found], around[found]

    held = stored(texts.mapInArrow(repeated_seeds, "doc bigint, seeds array<bigint>, at array<int>, around array<bigint>").where("size(seeds) > 0"), "passage-seeds-held")
    rows = stored(_passages_of(_partners(held, places, frequent), texts), "passage-rows")
    more = _run_matches(held.drop("around"), rows, frequent)
    if more is not None:
        rows = rows.union(_widest(_passages_of(more, texts)))
    return rows.distinct()


def run_fuzzy_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All passages that documents of the corpus share with earlier ones."""
    return shared_passages(read_corpus(spark, base_dir, "documents"))
