"""Split, catalogue, negatives, AUC and recommendations."""

import random

import pytest
from pyspark.sql import functions as F

from orbweaver.operators import recommend as R


def lines_df(spark, rows):
    return spark.createDataFrame([(i, u, a, p) for i, (u, a, p) in enumerate(rows)],
                                 "line_id long, user int, artist int, plays int")


def test_popularity_scores_sum_train_plays_and_default_to_zero(spark):
    train = lines_df(spark, [(1, 7, 2), (2, 7, 3)])
    pairs = spark.createDataFrame([(5, 7), (5, 8)], "user int, artist int")
    got = {r["artist"]: r["score"] for r in R.popularity_scores(pairs, train).collect()}
    assert got == {7: 5.0, 8: 0.0}


def test_user_auc_counts_strict_wins_only(spark):
    pos = spark.createDataFrame([(1, 0.9), (1, 0.5), (2, 0.2)], "user int, score double")
    neg = spark.createDataFrame([(1, 0.5), (1, 0.1), (2, 0.2)], "user int, score double")
    per_user = {r["user"]: (r["correct"], r["total"], r["auc"]) for r in R.user_auc(pos, neg).collect()}
    assert per_user == {1: (3, 4, 0.75), 2: (0, 1, 0.0)}
    mean = R.mean_auc(R.user_auc(pos, neg)).collect()[0]
    assert (mean["n_users"], mean["auc"]) == (2, 0.375)


def test_users_lacking_a_side_drop_out(spark):
    pos = spark.createDataFrame([(1, 0.9), (3, 0.4)], "user int, score double")
    neg = spark.createDataFrame([(1, 0.5), (2, 0.1)], "user int, score double")
    assert [r["user"] for r in R.user_auc(pos, neg).collect()] == [1]


def brute_auc(pos, neg):
    out = {}
    for u in {p[0] for p in pos}:
        ps = [s for x, s in pos if x == u]
        ns = [s for x, s in neg if x == u]
        if ps and ns:
            out[u] = sum(p > n for p in ps for n in ns) / (len(ps) * len(ns))
    return out


def test_user_auc_matches_the_pair_product(spark):
    rnd = random.Random(3)
    pos = [(rnd.randint(1, 6), float(rnd.randint(0, 9))) for _ in range(120)]
    neg = [(rnd.randint(1, 6), float(rnd.randint(0, 9))) for _ in range(120)]
    got = {r["user"]: r["auc"] for r in R.user_auc(
        spark.createDataFrame(pos, "user int, score double"),
        spark.createDataFrame(neg, "user int, score double")).collect()}
    assert got == pytest.approx(brute_auc(pos, neg))


def test_all_negative_auc_matches_brute_force(spark):
    rnd = random.Random(5)
    catalogue = {a: float(rnd.randint(0, 5)) for a in range(20)}
    pos_lines = [(u, a, catalogue[a]) for u in range(1, 6) for a in rnd.sample(range(20), rnd.randint(1, 8))]
    pos_lines += pos_lines[:4]
    pos_lines.append((9, 3, catalogue[3]))
    full_user = [(8, a, catalogue[a]) for a in range(20)]
    cat_df = spark.createDataFrame(list(catalogue.items()), "artist int, score double")
    pos_df = spark.createDataFrame(pos_lines + full_user, "user int, artist int, score double")
    got = {r["user"]: (r["correct"], r["total"]) for r in R.user_auc_all_negatives(pos_df, cat_df).collect()}
    expected = {}
    for u in {p[0] for p in pos_lines}:
        ps = [s for x, a, s in pos_lines if x == u]
        own = {a for x, a, s in pos_lines if x == u}
        ns = [s for a, s in catalogue.items() if a not in own]
        expected[u] = (sum(p > n for p in ps for n in ns), len(ps) * len(ns))
    assert got == expected
    assert 8 not in got


@pytest.mark.parametrize("scale,extra", [(2, 16), (0, 1)])
def test_negatives_follow_the_draw_rule(spark, scale, extra):
    rnd = random.Random(9)
    n_items = 30
    items = spark.createDataFrame([(1000 + i, i) for i in range(n_items)], "artist int, idx int")
    cv_rows = [(u, 1000 + a, 1) for u in range(1, 8) for a in rnd.sample(range(n_items), rnd.randint(1, 12))]
    cv_rows += [(50, 1000 + a, 1) for a in range(n_items)]
    cv = lines_df(spark, cv_rows)
    got = R.sample_negatives(cv, items, n_items, seed=42, budget_scale=scale, budget_extra=extra).collect()
    positives = {}
    for u, a, _ in cv_rows:
        positives.setdefault(u, set()).add(a)
    by_user = {}
    for r in got:
        assert r["artist"] not in positives[r["user"]]
        by_user.setdefault(r["user"], []).append((r["attempt"], r["artist"]))
    assert 50 not in by_user
    draws = spark.createDataFrame([(u, a) for u in positives for a in range(n_items)], "user int, attempt int")
    drawn = draws.withColumn("idx", R.negative_draw_index(42, n_items)).collect()
    table = {(r["user"], r["attempt"]): 1000 + r["idx"] for r in drawn}
    for u, pos in positives.items():
        expected = [(a, table[(u, a)]) for a in range(n_items) if table[(u, a)] not in pos][:len(pos)]
        assert sorted(by_user.get(u, [])) == expected


def test_split_is_seeded_and_partition_independent(spark):
    lines = spark.range(20000).select(F.col("id").alias("line_id"))
    a = {r["line_id"]: r["side"] for r in R.holdout_split(lines, 7).collect()}
    b = {r["line_id"]: r["side"] for r in R.holdout_split(lines.repartition(13), 7).collect()}
    assert a == b
    share = sum(v == "cv" for v in a.values()) / len(a)
    assert 0.09 <= share <= 0.11
    c = {r["line_id"]: r["side"] for r in R.holdout_split(lines, 8).collect()}
    assert c != a


def test_first_n_by_key_keeps_the_prefix(spark):
    df = spark.createDataFrame([(i % 500, f"l{i % 500}") for i in range(1500)], "line_id long, line string")
    got = sorted(r["line_id"] for r in R.first_n_by_key(df, "line_id", 37).collect())
    assert got == list(range(37))
    assert R.first_n_by_key(df, "line_id", 10_000).count() == 500


def test_format_recommendations(spark):
    recs = spark.createDataFrame([(1, 2, 10), (1, 1, 30), (1, 3, 20)], "user int, rank int, artist int")
    assert R.format_recommendations(recs).collect()[0]["line"] == "1->30,10,20"


def test_top_items_exact_with_ties(spark):
    lines = lines_df(spark, [(1, 5, 10), (2, 3, 10), (3, 9, 4), (1, 9, 1), (4, 2, 1)])
    got = [(r["rank"], r["artist"], r["total"]) for r in R.top_items(lines, 3).collect()]
    assert got == [(1, 3, 10.0), (2, 5, 10.0), (3, 9, 5.0)]


def test_score_pairs_drops_unknown_sides(spark):
    pairs = spark.createDataFrame([(1, 10), (1, 11), (2, 10)], "user int, artist int")
    uf = spark.createDataFrame([(1, [1.0, 2.0])], "id int, features array<float>")
    itf = spark.createDataFrame([(10, [3.0, 4.0]), (11, [0.5, 0.5])], "id int, features array<float>")
    got = {(r["user"], r["artist"]): r["score"] for r in R.score_pairs(pairs, uf, itf).collect()}
    assert got == {(1, 10): 11.0, (1, 11): 1.5}


def taste_groups(spark, n_users=100, per_user=8):
    """Two groups of users, each playing only its own half of an evenly popular catalogue."""
    rnd = random.Random(4)
    rows = []
    for u in range(n_users):
        half = range(0, 40) if u % 2 == 0 else range(40, 80)
        for a in rnd.sample(list(half), per_user):
            rows.append((u, a, rnd.randint(1, 5)))
    return lines_df(spark, rows)


def test_als_beats_popularity_on_taste_groups(spark):
    lines = taste_groups(spark)
    split = R.holdout_split(lines, 1, cv_fraction=0.2).persist()
    train = split.filter(F.col("side") == "train")
    cv = split.filter(F.col("side") == "cv")
    items = R.distinct_items(lines)
    n = items.count()
    neg = R.sample_negatives(cv, items, n, 1)
    pop = R.evaluate_scorer(cv, neg, lambda p: R.popularity_scores(p, train, n)).collect()[0]["auc"]
    before = R.persistent_rdd_ids(spark)
    model = R.fit_als(train, rank=2, max_iter=10, reg=0.1, alpha=1.0, seed=1)
    als = R.evaluate_scorer(cv, neg, lambda p: R.als_scores(model, p)).collect()[0]["auc"]
    assert R.release_factors_since(spark, before) > 0
    split.unpersist()
    # Negatives may come from the user's own group, where no scorer can rank
    # held-out plays higher, so a perfect model scores about 0.75 and
    # popularity about 0.5.
    assert pop == pytest.approx(0.5, abs=0.05)
    assert als > pop + 0.2


def test_top_n_agrees_with_brute_force_ranking(spark):
    lines = taste_groups(spark)
    model = R.fit_als(lines, rank=4, max_iter=5, reg=0.1, alpha=1.0, seed=2)
    users = spark.createDataFrame([(0,), (1,)], "user int")
    recs = R.recommend_for_users(model, users, 5).collect()
    uf = {r["id"]: r["features"] for r in model.userFactors.collect()}
    itf = {r["id"]: r["features"] for r in model.itemFactors.collect()}
    for u in (0, 1):
        scores = sorted(((-sum(x * y for x, y in zip(uf[u], f)), a) for a, f in itf.items()))[:5]
        got = [(r["rank"], r["artist"]) for r in sorted(recs, key=lambda r: r["rank"]) if r["user"] == u]
        assert [a for _, a in got] == [a for _, a in scores]


def test_user_top_items_ties_to_the_lower_id(spark):
    lines = lines_df(spark, [(1, 5, 3), (1, 5, 2), (1, 4, 5), (1, 9, 1), (2, 7, 1)])
    got = [(r["user"], r["rank"], r["artist"], r["plays"]) for r in R.user_top_items(lines, 2).orderBy("user", "rank").collect()]
    assert got == [(1, 1, 4, 5), (1, 2, 5, 5), (2, 1, 7, 1)]
