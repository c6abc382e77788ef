import random
import re

import pytest

from orbweaver.llm import near_duplicates as near
from orbweaver.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")


def groups_by_hand(texts, n_words=3, percent=85):
    """Smallest id reachable over links, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[k:k + n_words]) for k in range(len(words) - n_words + 1)} or ({tuple(words)} if words else set())
    least = {i: i for i in texts}
    def top(i):
        while least[i] != i:
            i = least[i]
        return i
    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                least[y] = x
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


def found_groups(docs, *like):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(docs, near.Likeness(*like)).collect()}


@pytest.mark.parametrize("block, like", [(3, (3, 85)), (400, (3, 85)), (400, (5, 80))])
def test_families_of_near_copies(spark, monkeypatch, block, like):
    """Chains of edits: members of a family are linked through others, not all to the first."""
    monkeypatch.setattr(near, "BLOCK", block)
    draw = random.Random(8)
    texts = {}
    for family in range(12):
        words = [f"w{draw.randrange(500)}" for _ in range(draw.choice([1, 2, 20, 60, 90]))]
        for _ in range(draw.randrange(1, 25)):
            texts[len(texts)] = " ".join(words).upper() if draw.random() < 0.3 else " ".join(words)
            if draw.random() < 0.7:
                words[draw.randrange(len(words))] = f"w{draw.randrange(500)}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)
    assert found_groups(docs, *like) == groups_by_hand(texts, *like)


def test_odd_rows(odd_documents, no_documents):
    rows = near.near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r.component_id for r in rows if r.doc_id in (1, 7)} == {1}
    assert all(r.kept and r.component_id == r.doc_id for r in rows if r.doc_id not in (1, 7))
    kept = near.keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "2", "3", "4", "5", "6", "None"]
    assert near.near_duplicates(no_documents).count() == 0


def test_components_of_long_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (5, 4)]
    draw = random.Random(1)
    draw.shuffle(edges)
    found = {r.vertex: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(200, 260))}, 4: 4, 5: 4}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
