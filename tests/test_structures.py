"""Character index, array chunks, nested list sums and tree roll-ups."""

import json
import random

import pytest

from orbweaver.functions.arrays import chunk_array
from orbweaver.functions.text import char_index, char_positions
from orbweaver.operators.tree import leaf_sums


def test_char_index_mississippi(spark):
    df = spark.createDataFrame([(1, "Mississippi"), (2, ""), (3, None)], "id long, t string")
    got = {r["ch"]: r["positions"] for r in char_index(df, "id", "t").collect()}
    assert got == {"M": [0], "i": [1, 4, 7, 10], "s": [2, 3, 5, 6], "p": [8, 9]}


def test_char_positions_are_code_points(spark):
    df = spark.createDataFrame([(1, "a\U0001F600é \t\n")], "id long, t string")
    got = [(r["pos"], r["ch"]) for r in char_positions(df, "id", "t").orderBy("pos").collect()]
    assert got == [(0, "a"), (1, "\U0001F600"), (2, "e"), (3, "́"), (4, " "), (5, "\t"), (6, "\n")]


def test_chunks(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0]), (2, [1.0, 2.0, 3.0, 4.0, 5.0]), (3, []), (4, None),
                                (5, [1.0, None, 3.0])], "id long, v array<double>")
    got = {}
    for r in chunk_array(df, "id", "v", 2).collect():
        got.setdefault(r["id"], {})[r["chunk_no"]] = r["chunk"]
    assert got[1] == {0: [1.0, 2.0], 1: [3.0, 4.0]}
    assert got[2] == {0: [1.0, 2.0], 1: [3.0, 4.0], 2: [5.0]}
    assert got[5] == {0: [1.0, None], 1: [3.0]}
    assert 3 not in got and 4 not in got
    with pytest.raises(ValueError):
        chunk_array(df, "id", "v", 0)


def random_tree(rnd, n):
    rows = [(0, None, "site", "s", None)]
    for v in range(1, n):
        rows.append((v, rnd.randrange(0, v), "node", f"n{v}", rnd.choice([None, rnd.randint(0, 100)])))
    return rows


def brute_tree(rows):
    ids = {r[0] for r in rows}
    parent = {r[0]: (r[1] if r[1] in ids else None) for r in rows}
    has_child = {p for p in parent.values() if p is not None}
    total = {r[0]: 0 for r in rows}
    for v, _, _, _, b in rows:
        if v in has_child:
            continue
        x = b or 0
        node = v
        while node is not None:
            total[node] += x
            node = parent[node]
    return total


def test_tree_example(spark):
    rows = [(1, None, "s", "root", None), (2, 1, "n", "l", 99), (3, 1, "n", "r", None),
            (4, 2, "h", "a", 2), (5, 2, "h", "b", 5), (6, 3, "h", "c", 3), (7, 3, "h", "d", 8)]
    df = spark.createDataFrame(rows, "node_id long, parent_id long, kind string, name string, bytes long")
    got = {r["node_id"]: r["total"] for r in leaf_sums(df).collect()}
    assert got == {1: 18, 2: 7, 3: 11, 4: 2, 5: 5, 6: 3, 7: 8}


def test_tree_matches_brute_force_with_deep_chain_and_orphans(spark):
    rnd = random.Random(2)
    rows = random_tree(rnd, 300)
    chain = [(1000 + i, (1000 + i - 1) if i else 5, "relay", f"r{i}", None) for i in range(200)]
    chain.append((2000, 1199, "host", "deep", 42))
    orphans = [(3000, 9999, "host", "lost", 7), (3001, 3000, "host", "kid", None)]
    rows = rows + chain + orphans
    df = spark.createDataFrame(rows, "node_id long, parent_id long, kind string, name string, bytes long")
    got = {r["node_id"]: r["total"] for r in leaf_sums(df).collect()}
    assert got == brute_tree(rows)


def test_tree_cycle_fails(spark):
    rows = [(1, 2, "n", "a", None), (2, 1, "n", "b", None), (3, 1, "h", "c", 5)]
    df = spark.createDataFrame(rows, "node_id long, parent_id long, kind string, name string, bytes long")
    with pytest.raises(ValueError, match="cycle"):
        leaf_sums(df).collect()
