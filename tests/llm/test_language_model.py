import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbweaver.llm import language_model as lm
from llm_texts import sentences

WORD = re.compile("[^\x20\x09-\x0D]+")
SMALL_LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*WORD.findall((text or "").translate(SMALL_LETTERS)), "</s>"]


class PlainModel:
    """The same model with dictionaries and no hashes."""

    def __init__(self, texts):
        rows = [["<s>", *tokens(t)] for t in texts]
        self.count = Counter(w for row in rows for w in row[1:])
        self.pairs = Counter(p for row in rows for p in zip(row, row[1:]))
        self.preceded = Counter(w for _, w in self.pairs)
        self.after = defaultdict(Counter)
        for (a, b), n in self.pairs.items():
            self.after[a][b] = n
        self.taken, self.word_taken = (self.discounts(c) for c in (self.pairs, self.preceded))

    def discounts(self, counts):
        n = Counter(min(c, 5) for c in counts.values())
        return (0, *lm.discounts(n[1], n[2], n[3], n[4]))

    def alone(self, word):
        total = len(self.pairs)
        lost = sum(self.word_taken[min(n, 3)] for n in self.preceded.values()) / total
        n = self.preceded[word]
        return (n - self.word_taken[min(n, 3)]) / total + lost / (len(self.count) + 1)

    def probability(self, word, before):
        follow = self.after.get(before)
        if not follow:
            return self.alone(word)
        lost = sum(self.taken[min(n, 3)] for n in follow.values())
        return (follow[word] - self.taken[min(follow[word], 3)] + lost * self.alone(word)) / sum(follow.values())

    def score(self, text):
        row = ["<s>", *tokens(text)]
        return sum(math.log10(self.probability(b, a)) for a, b in zip(row, row[1:]))

    def base(self, text):
        size, kinds = sum(self.count.values()), len(self.count)
        return sum(math.log10((self.count[t] + 0.1) / (size + 0.1 * (kinds + 1))) for t in tokens(text))


@pytest.mark.parametrize("texts", [
    [sentences(i, 60, 90) for i in range(80)] + ["", None, "One ONE one\tone"],
    ["a b", "a b", "b a"],
    [None],
], ids=["many", "few", "empty"])
def test_scores_equal_those_of_a_plain_model(spark, texts):
    plain = PlainModel(texts)
    words = [*plain.count, "never seen"]
    for before in ["<s>", *list(plain.count)[:5], "never seen"]:
        assert sum(plain.probability(w, before) for w in words) == pytest.approx(1)

    model = lm.fit(spark.createDataFrame([(t,) for t in texts], "text string"), buckets=5)
    asked = [*texts, "new words only", "a new b", sentences(500, 40, 200), "É é"]
    rows = spark.createDataFrame([(t,) for t in asked], "text string").withColumn("s", model.score(F.col("text"))).collect()
    assert len(rows) == len(asked)
    for r in rows:
        own = tokens(r.text)
        assert (r.s.n_tokens, r.s.n_known) == (len(own), sum(plain.count[t] > 0 for t in own))
        assert r.s.base_score == pytest.approx(plain.base(r.text)) and r.s.score == pytest.approx(plain.score(r.text))


def test_merging_parts_of_a_task_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(lm, "HELD_TOKENS", 50)
    monkeypatch.setattr(lm, "SLICE_BYTES", 200)
    arrays = lm.SortedArrays("unused", 3)
    column = lm.pa.array([sentences(i, 70, 30) for i in range(20)])
    batch = lm.pa.RecordBatch.from_arrays([column], ["text"])
    parts = list(lm._packed(iter([batch]), arrays, lambda codes, before: (codes, np.ones((len(codes), 1), np.int64))))
    assert len(parts) > 2
    found = Counter()
    for part in parts:
        for keys, values in zip(part["keys"], part["values"]):
            found.update(dict(zip(np.frombuffer(keys.as_buffer(), np.uint64), np.frombuffer(values.as_buffer(), np.int64).tolist())))
    assert sorted(found.values()) == sorted(Counter(t for text in column.to_pylist() for t in tokens(text)).values())


def test_held_out_texts_are_likelier_than_by_single_words(spark, sf_small):
    rows = [r for r in lm.run_language_model(spark, sf_small).collect() if r.held_out and r.n_tokens > 50]
    assert rows and np.mean([r.score > r.base_score for r in rows]) > 0.9


def test_odd_rows(odd_documents, no_documents):
    model = lm.fit(odd_documents)
    scored = odd_documents.withColumn("set", model.score(F.col("text"))).select("set.*").collect()
    assert len(scored) == odd_documents.count() and all(r.score < 0 for r in scored)
    nothing = lm.fit(no_documents)
    assert nothing.n_tokens == 0
    assert {r.s.score for r in odd_documents.select(nothing.score(F.col("text")).alias("s")).collect()} == {0.0}


def test_a_folder_that_workers_cannot_map_is_refused():
    assert lm._mounted("file:///a%20b/c") == "/a b/c" and lm._mounted("/a b/c") == "/a b/c"
    with pytest.raises(ValueError, match="mounted"):
        lm._mounted("hdfs://host/path")
