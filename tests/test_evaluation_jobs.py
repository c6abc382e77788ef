"""Whole evaluation jobs with few starts and small grids: scores follow from what the jobs save."""

import math
from collections import Counter

import numpy as np
import pytest
from orbweaver.operators import features as FE
from orbweaver.plans import anomaly, recommender


def vectors_of(points):
    rows = sorted(points.collect(), key=lambda r: r.rec_id)
    return np.array([r.features for r in rows]), [r.label for r in rows]


def saved_centers(spark, folder, k):
    return np.array(anomaly.load_centers(spark, f"{folder}/centers_k{k}"))


def distances(points, centers):
    squared = ((points[:, None] - centers[None]) ** 2).sum(axis=2)
    return squared.argmin(axis=1), np.sqrt(squared.min(axis=1))


def entropy(cluster, labels):
    parts = {}
    for c, label in zip(cluster, labels):
        parts.setdefault(c, Counter())[label] += 1
    return -sum(n * math.log(n / sum(part.values())) for part in parts.values() for n in part.values()) / len(labels)


@pytest.mark.parametrize("job", ["run_k_sweep_raw", "run_k_sweep_restarts", "run_k_sweep_standardized"])
def test_sweep_scores_follow_from_saved_centres(spark, sf_small, scratch_dir, job):
    options = {} if job == "run_k_sweep_raw" else {"runs": 2}
    rows = getattr(anomaly, job)(spark, sf_small, ks=(3, 5), out_dir=f"{scratch_dir}/sweep", **options).collect()
    points = FE.numeric_features(anomaly.valid_records(spark, sf_small))
    vectors, _ = vectors_of(points)
    if job == "run_k_sweep_standardized":
        deviation = vectors.std(axis=0)
        vectors = (vectors - vectors.mean(axis=0)) / np.where(deviation > 0, deviation, 1)
    assert [r.k for r in rows] == [3, 5]
    for r in rows:
        assert r.score == pytest.approx(distances(vectors, saved_centers(spark, f"{scratch_dir}/sweep", r.k))[1].mean(), rel=1e-6)


def test_encoded_sweeps_agree_with_each_other(spark, sf_small, scratch_dir):
    report = anomaly.run_k_sweep_report(spark, sf_small, ks=(4,), runs=2, out_dir=f"{scratch_dir}/report").first()
    vectors, labels = vectors_of(spark.read.parquet(f"{scratch_dir}/report/vectors"))
    cluster, distance = distances(vectors, saved_centers(spark, f"{scratch_dir}/report", 4))
    assert report.mean_distance == pytest.approx(distance.mean(), rel=1e-6)
    assert report.entropy == pytest.approx(entropy(cluster, labels), rel=1e-2)
    for job, own in (("run_k_sweep_encoded", "mean"), ("run_k_sweep_entropy", "entropy")):
        score = getattr(anomaly, job)(spark, sf_small, ks=(4,), runs=2, out_dir=f"{scratch_dir}/{job}").first().score
        vectors, labels = vectors_of(spark.read.parquet(f"{scratch_dir}/{job}/vectors"))
        cluster, distance = distances(vectors, saved_centers(spark, f"{scratch_dir}/{job}", 4))
        assert score == pytest.approx(distance.mean() if own == "mean" else entropy(cluster, labels), rel=1e-2)


def test_repeatable_starts_keep_the_cheapest(spark, sf_small):
    rows = anomaly.run_kmeans_best_of_runs(spark, sf_small, k=3, runs=3, rounds=2).orderBy("cluster").collect()
    vectors, _ = vectors_of(FE.numeric_features(anomaly.valid_records(spark, sf_small)))
    deviation = vectors.std(axis=0)
    vectors = (vectors - vectors.mean(axis=0)) / np.where(deviation > 0, deviation, 1)
    costs = []
    for run in range(3):
        centers = vectors[run * 3:run * 3 + 3].copy()
        for _ in range(2):
            cluster, _ = distances(vectors, centers)
            for c in set(cluster):
                centers[c] = vectors[cluster == c].mean(axis=0)
        costs.append((distances(vectors, centers)[1] ** 2).sum())
    assert rows[0].run == int(np.argmin(costs)) and rows[0].cost == pytest.approx(min(costs), rel=1e-6)


def test_crosstab_of_a_saved_model_matches_its_sizes(spark, sf_small, scratch_dir):
    sizes = {r.cluster: r.n for r in anomaly.run_kmeans_k2_centers(spark, sf_small, out_dir=f"{scratch_dir}/k2").collect()}
    counts = Counter()
    for r in anomaly.run_kmeans_k2_label_crosstab(spark, sf_small, model_dir=f"{scratch_dir}/k2").collect():
        counts[r.cluster] += r.n
    assert dict(counts) == {c: n for c, n in sizes.items() if n}


def test_scores_and_report_match_the_saved_model(spark, sf_small, scratch_dir):
    report = anomaly.run_anomaly_report(spark, sf_small, k=4, n=7, out_dir=f"{scratch_dir}/model").collect()
    scores = {r.rec_id: r.distance for r in anomaly.run_score_connections(spark, sf_small, model_dir=f"{scratch_dir}/model").collect()}
    farthest = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:7]
    assert [r.distance for r in report] == pytest.approx([d for _, d in farthest])


def test_recommenders_share_split_and_negatives(spark, sf_small):
    both = {r.model: (r.n_users, r.auc) for r in recommender.run_recommender_auc_comparison(spark, sf_small).collect()}
    popularity = recommender.run_popularity_mean_auc(spark, sf_small).first()
    als = recommender.run_als_mean_auc(spark, sf_small).first()
    assert both["popularity"] == (popularity.n_users, pytest.approx(popularity.auc))
    assert both["als"] == (als.n_users, pytest.approx(als.auc, abs=0.02))
    grid = recommender.run_als_grid_search(spark, sf_small, ranks=(5, 10), lambdas=(0.01,), alphas=(1.0,), iterations=2).collect()
    assert {r["rank"] for r in grid} == {5, 10} and grid[0].auc >= grid[1].auc
    assert all(0 <= r.auc <= 1 for r in grid)


def test_recommendations_follow_from_saved_factors(spark, sf_small, scratch_dir):
    rows = recommender.run_recommend_top_n(spark, sf_small, n=3, n_users=5, out_dir=f"{scratch_dir}/top").collect()
    factors = {kind: {r.id: np.array(r.features, np.float32) for r in spark.read.parquet(f"{scratch_dir}/top/model/{kind}Factors").collect()}
               for kind in ("user", "item")}
    assert rows
    for user in {r.user for r in rows}:
        best = sorted((float(-factors["user"][user] @ f) for f in factors["item"].values()))[:3]
        assert [r.score for r in sorted((r for r in rows if r.user == user), key=lambda r: r.rank)] == pytest.approx([-b for b in best], abs=1e-5)
    lines = recommender.run_recommend_for_sample_users(spark, sf_small, n=3, n_users=5).collect()
    catalogue = {r.artist for r in recommender.run_distinct_items(spark, sf_small).collect()}
    assert len(lines) == 5 and all(r.line.startswith(f"{r.user}->") for r in lines)
    for artists in ([int(a) for a in r.line.split("->")[1].split(",")] for r in lines):
        assert len(set(artists)) == 3 and set(artists) <= catalogue
    assert recommender.run_als_fit(spark, sf_small).select("kind").distinct().count() == 2
