import random

import numpy as np
import pytest

from orbweaver.llm import fuzzy_passages as fuzzy


def best_chain_by_hand(at, other_at, words):
    """The best score of an ascending chain, comparing all predecessors."""
    order = np.argsort(at, kind="stable")
    score = {}
    for i in order:
        score[i] = words[i] + max([0, *(score[j] - fuzzy.GAP_COST * ((at[i] - at[j] - words[j]) + (other_at[i] - other_at[j] - words[j]))
                                        for j in score if at[j] + words[j] <= at[i] and other_at[j] + words[j] <= other_at[i])])
    return max(score.values())


@pytest.mark.parametrize("seed", range(20))
def test_chain_finds_the_best_score(seed, monkeypatch):
    monkeypatch.setattr(fuzzy, "MOST_GAP", 10**9)
    draw = np.random.default_rng(seed)
    n = int(draw.integers(1, 12))
    at, other_at, words = draw.integers(0, 60, n), draw.integers(0, 60, n), draw.integers(1, 9, n)
    chains = fuzzy.chain(at, other_at, words)
    assert sorted(i for c in chains for i in c) == list(range(n))
    first = chains[0]
    score = words[first].sum() - fuzzy.GAP_COST * sum(
        (at[j] - at[i] - words[i]) + (other_at[j] - other_at[i] - words[i]) for i, j in zip(first, first[1:]))
    assert score == pytest.approx(best_chain_by_hand(at, other_at, words))


@pytest.mark.parametrize("frequent", [2000, 3])
def test_planted_passages_are_found_and_others_left_alone(spark, monkeypatch, frequent):
    monkeypatch.setattr(fuzzy, "FREQUENT", frequent)
    draw = random.Random(5)
    text = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    passages = [text(n) for n in (51, 60, 80, 200)]
    rows, seen, expected = [], set(), set()
    for i in range(240):
        words = text(draw.randrange(300))
        if i % 4 == 0:
            k = draw.randrange(len(passages))
            passage = list(passages[k])
            for _ in range(len(passage) // 30 if k else 0):  # changed words
                passage[draw.randrange(len(passage))] = "other"
            place = draw.randrange(len(words) + 1)
            words[place:place] = passage
            if k in seen:
                expected.add(i)
            seen.add(k)
        rows.append((i, " ".join(words)))
    found = fuzzy.shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()
    assert {r.doc_id for r in found} == expected
    assert all(r.other_doc_id < r.doc_id and r.other_doc_id % 4 == 0 and r.similarity >= 0.8 for r in found)


def test_a_passage_with_far_more_holders_than_groups(spark, monkeypatch):
    monkeypatch.setattr(fuzzy, "FREQUENT", 100)
    monkeypatch.setattr(fuzzy, "FREQUENT_PARTS", 8)
    draw = random.Random(6)
    text = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    passage = text(55)
    rows = [(i, " ".join(text(draw.randrange(60)) + passage + text(20))) for i in range(400)]
    found = fuzzy.shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()
    assert {r.doc_id for r in found} == set(range(1, 400))


@pytest.mark.parametrize("length", [55, 80])
def test_passages_with_a_tenth_to_a_fifth_of_their_words_changed(spark, length):
    draw = random.Random(length)
    text = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    rows = []
    for i in range(300):
        passage = text(length)
        rows.append((i, " ".join(text(60) + passage + text(60))))
        for k in draw.sample(range(length), length * (10 + i % 11) // 100):
            passage[k] = "other"
        rows.append((1000 + i, " ".join(text(40) + passage + text(70))))
    found = fuzzy.shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all(r.doc_id == r.other_doc_id + 1000 and r.similarity >= 0.8 for r in found)
    assert len({r.doc_id for r in found}) >= 294


def test_quotes_of_overlapping_parts_of_one_text(spark):
    draw = random.Random(9)
    text = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    source, rows, quotes, expected = text(400), [], [], set()
    for i in range(600):
        n = draw.randrange(55, 101)
        begin = draw.randrange(401 - n)
        if any(min(begin + n, end) - max(begin, first) >= 50 for first, end in quotes):
            expected.add(i)
        quotes.append((begin, begin + n))
        rows.append((i, " ".join(text(30) + source[begin:begin + n] + text(30))))
    found = fuzzy.shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()
    assert len(expected - {r.doc_id for r in found}) == 0


def test_passages_are_the_long_and_like_ranges():
    draw = np.random.default_rng(4)
    for share in (0.1, 0.6, 0.75, 0.8, 0.85) * 20:
        same = draw.random(150) < share
        hits = np.flatnonzero(same)
        expected = any(b + 1 - a >= 50 and j + 1 >= 0.8 * (b + 1 - a) for i, a in enumerate(hits) for j, b in enumerate(hits[i:]))
        found = fuzzy.passages(same)
        assert bool(found) == expected
        assert all(j - i >= 50 and same[i:j].mean() >= 0.8 for i, j in found)


def test_a_passage_that_repeats_itself_is_found_whole(spark):
    draw = random.Random(8)
    text = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    passage = text(33) * 4
    rows = [(1, " ".join(text(70) + passage)), (2, " ".join(passage + text(20)))]
    found = fuzzy.shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert (0, 132, 1, 70, 202) in {(r.first_word, r.end_word, r.other_doc_id, r.other_first_word, r.other_end_word) for r in found}


def test_bits_of_the_words_around_a_seed_rule_out_chance_matches_only():
    draw = np.random.default_rng(7)
    ruled_out = passages = 0
    for i in range(3000):
        a = draw.integers(0, 2**16, 105).astype(np.uint64)
        b = np.where(draw.random(105) < (0.0, 0.7, 0.8, 0.85)[i % 4], a, draw.integers(0, 2**16, 105).astype(np.uint64))
        if i % 8 > 3:  # alike on one side only
            b[55:] = draw.integers(0, 2**16, 50)
        b[50:55] = a[50:55]
        may_be = fuzzy.may_be_passage(*(fuzzy.words_around(words, np.array([50])) for words in (a, b)))[0]
        found = bool(fuzzy.passages(a == b))
        assert may_be or not found
        passages += found
        ruled_out += i % 4 == 0 and not may_be
    assert passages > 500 and ruled_out > 650


def test_odd_rows(odd_documents, no_documents):
    found = fuzzy.shared_passages(odd_documents).collect()
    assert {(r.doc_id, r.other_doc_id, r.first_word, r.end_word) for r in found} == {(7, 1, 0, 80)}
    assert fuzzy.shared_passages(no_documents).count() == 0


def test_frequent_seeds_are_tied_without_a_join(spark, monkeypatch):
    monkeypatch.setattr(fuzzy, "FREQUENT", 5)
    partners, plans = fuzzy._partners, []

    def recorded(*args):
        matches = partners(*args)
        plans.append(matches._jdf.queryExecution().optimizedPlan().toString())
        return matches

    monkeypatch.setattr(fuzzy, "_partners", recorded)
    passage = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([f"a{i}-{k}" for k in range(30)] + passage)) for i in range(40)]
    found = fuzzy.shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)).collect()
    assert {r.doc_id for r in found} == set(range(1, 40))
    assert plans and not any("Join" in plan for plan in plans)
