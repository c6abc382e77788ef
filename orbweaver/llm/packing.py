"""Pack tokenized documents into as few fixed-length training sequences as possible.

Every document becomes its token ids and an end token. A longer one is cut into
pieces of the full sequence length, the first piece taking the remainder. All
planning works on the histogram of piece lengths, whose size depends on the
sequence length and never on the corpus:

* a *configuration* is a multiset of lengths that fits one sequence, and the plan
  uses few sequences if it covers the histogram with few configurations (a
  covering linear program);
* prices per length come from multiplicative weights, and the configuration worth
  most at these prices from a knapsack dynamic program;
* the amounts are rounded down, and what is left is placed by best fit.

The plan is then applied to the pieces in parallel: a piece's rank among those of
its length decides its sequence and offset.

Null and empty texts are packed as a lone end token. Repeated rows are packed once
each. Rows keep their ``doc_id``, which may be null.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from orbweaver.llm.frames import read_corpus, small_batches, small_side, stored

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
END_MARKER = "<|endoftext|>"
#: Pricing rounds of the linear program; what they leave is placed by best fit.
ROUNDS = 600
#: Share of the coverable amount that a configuration gets per round.
STEP = 0.5
#: How fast prices follow the coverage.
PRICE_STEP = 0.1
#: The linear program ends when this share of the pieces is uncovered.
LEAST_LEFT = 0.001

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Token ids of the byte-level vocabulary ``byte_bpe_50k``.

    Ids come from its rank file, which is several times faster than the general
    tokenizer and gives the same ids; texts that it can't take go to the general one.

    A text may spell the vocabulary's end marker. That is ordinary text, unless ``marker_ids``
    is set: then it becomes the marker's own id.
    """

    def __init__(self, folder: str, marker_ids: bool = False):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._general_file = os.path.join(folder, "byte_bpe_50k.json")
        self._general = None
        self._marker_ids = marker_ids

    def ids(self, text: str) -> np.ndarray:
        if self._marker_ids and END_MARKER in text:
            return self.general_ids(text)
        try:
            return np.asarray(self._fast.encode_to_numpy(text, disallowed_special=()), np.uint32)
        except KeyboardInterrupt:
            raise
        except BaseException:  # the split pattern gives up on very long runs of white space, with a bare panic
            return self.general_ids(text)

    def general_ids(self, text: str) -> np.ndarray:
        if self._general is None:
            from tokenizers import Tokenizer

            self._general = Tokenizer.from_file(self._general_file)
            self._general.encode_special_tokens = not self._marker_ids
        return np.array(self._general.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def load_tokenizer(folder: str, marker_ids: bool = False) -> ByteTokenizer:
    return ByteTokenizer(folder, marker_ids)


PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("part_rank", T.LongType()),
])


def cut_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS, marker_ids: bool = False) -> DataFrame:
    """Pieces of every document; ``part_rank`` counts equal lengths within each task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_dir, marker_ids)
        seen: Counter[int] = Counter()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text, part in zip(*(batch.column(i) for i in range(3))):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(END_TOKEN)).astype("<u4")
                start = 0
                for piece in range(-(-len(ids) // capacity)):
                    end = start + capacity if start or len(ids) % capacity == 0 else len(ids) % capacity
                    length = end - start
                    rows.append((doc_id.as_py(), piece, start, length, zlib.crc32(ids[start:end]), part.as_py(), seen[length]))
                    seen[length] += 1
                    start = end
            columns = zip(*rows) if rows else [[] for _ in PIECES]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if f.dataType == T.IntegerType() else pa.int64()) for c, f in zip(columns, PIECES)],
                PIECES.names)

    return small_batches(docs).select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(cut, PIECES)


def best_configuration(prices: np.ndarray, capacity: int) -> Counter[int]:
    """The lengths worth most together that fit ``capacity`` (lengths may repeat).

    ``prices[l]`` is the worth of length ``l``; lengths priced 0 or less are not used.
    """
    worth = np.zeros(capacity + 1)
    pick = np.zeros(capacity + 1, dtype=np.int64)
    lengths = np.flatnonzero(prices > 0)
    values = prices[lengths]
    for room in range(1, capacity + 1):
        fit = int(np.searchsorted(lengths, room, side="right"))
        worth[room] = worth[room - 1]
        if fit:
            total = worth[room - lengths[:fit]] + values[:fit]
            k = int(total.argmax())
            if total[k] > worth[room]:
                worth[room], pick[room] = total[k], lengths[k]
    chosen: Counter[int] = Counter()
    room = capacity
    while room > 0:
        if pick[room]:
            chosen[int(pick[room])] += 1
            room -= int(pick[room])
        else:
            room -= 1
    return chosen


def best_fit(histogram: dict[int, int], capacity: int) -> Counter[tuple[int, ...]]:
    """Place lengths, longest first, where the least room stays; equal bins move as one."""
    bins: dict[int, Counter[tuple[int, ...]]] = defaultdict(Counter)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = min((r for r, held in bins.items() if r >= length and held), default=None)
            if room is None:
                fit = capacity // length
                full, rest = divmod(left, fit)
                if full:
                    bins[capacity - fit * length][(length,) * fit] += full
                if rest:
                    bins[capacity - rest * length][(length,) * rest] += 1
                break
            held, count = next(iter(bins[room].items()))
            moved = min(left, count)
            bins[room][held] -= moved
            if not bins[room][held]:
                del bins[room][held]
            bins[room - length][held + (length,)] += moved
            left -= moved
    return sum(bins.values(), Counter())


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS,
                   rounds: int = ROUNDS) -> Counter[tuple[int, ...]]:
    """How often to use each configuration so that every piece of the histogram is placed."""
    need = np.zeros(capacity + 1)
    for length, count in histogram.items():
        need[length] = count
    amounts: Counter[tuple[int, ...]] = Counter({(capacity,): need[capacity]})
    left = need.copy()
    left[capacity] = 0
    total = max(left.sum(), 1)
    lengths = np.arange(capacity + 1)
    weights = np.ones(capacity + 1)
    for _ in range(rounds):
        if left.sum() < LEAST_LEFT * total:
            break
        chosen = best_configuration(np.where(left > 0, weights * lengths, 0), capacity)
        times = min(left[length] / count for length, count in chosen.items())
        times *= STEP if times > 1 else 1
        amounts[tuple(sorted(chosen.elements(), reverse=True))] += times
        for length, count in chosen.items():
            left[length] = max(0, left[length] - times * count)
        left[left < 1e-6] = 0
        # lengths covered less than the rest grow dearer, the others cheaper
        share = np.divide(left, need, out=np.zeros_like(left), where=need > 0)
        weights *= np.exp(np.where(left > 0, PRICE_STEP * (share - left.sum() / total), 0))

    plan = Counter({held: int(times + 1e-6) for held, times in amounts.items() if times + 1e-6 >= 1})
    rest = Counter(histogram)
    for held, times in plan.items():
        for length in held:
            rest[length] -= times
    return plan + best_fit({length: count for length, count in rest.items() if count}, capacity)


@dataclass
class Slots:
    """For each length, which ranks go to which run of equal sequences."""

    key: np.ndarray        # length << 44 | first rank of the run
    sequence: np.ndarray   # first sequence of the run
    copies: np.ndarray     # pieces of that length per sequence
    offset: np.ndarray     # place of the first of them

    @classmethod
    def of(cls, plan: Counter[tuple[int, ...]]) -> Slots:
        rank: Counter[int] = Counter()
        rows, sequence = [], 0
        for held, times in sorted(plan.items()):
            offset = 0
            for length, copies in sorted(Counter(held).items()):
                rows.append((length << 44 | rank[length], sequence, copies, offset))
                rank[length] += copies * times
                offset += copies * length
            sequence += times
        rows.sort()
        return cls(*(np.array(c, np.int64) for c in (zip(*rows) if rows else [[]] * 4)))

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``rank``-th pieces of these lengths."""
        key = length << 44 | rank
        run = np.searchsorted(self.key, key, side="right") - 1
        within = key - self.key[run]
        return self.sequence[run] + within // self.copies[run], self.offset[run] + within % self.copies[run] * length


def pack(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS, marker_ids: bool = False) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    ``tokenizer_dir`` defaults to the folder named by TOKENIZER_DIR. Returns one row per
    piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset. For ``marker_ids``
    see ``ByteTokenizer``.
    """
    pieces = stored(cut_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], capacity, marker_ids), "packing-pieces")
    counts = stored(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "packing-counts")
    # one row per possible length at most
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = Slots.of(plan_sequences(histogram, capacity))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")),
                    "packing-ranks")
    ranked = pieces.join(small_side(before), ["length", "part"])
    out = ("doc_id", "piece", "start", "length", "ids_crc32")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = slots.place(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in out), pa.array(sequence), pa.array(offset)],
                                             [*out, "sequence_id", "offset"])

    return ranked.select(*out, (F.col("before") + F.col("part_rank")).alias("rank")).mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def run_best_fit_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of ``SEQUENCE_TOKENS`` tokens, with the ids that the tokenizer gives by default."""
    return pack(read_corpus(spark, base_dir, "documents"), marker_ids=True)
