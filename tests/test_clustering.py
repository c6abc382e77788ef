"""Distances, k-means and cluster quality scores."""

import math
import random

import numpy as np
import pytest

from orbweaver.functions.vectors import euclidean_distance, nearest_batch, nearest_index
from orbweaver.operators import clustering as C


def pts(spark, vectors, labels=None):
    labels = labels or ["x"] * len(vectors)
    return spark.createDataFrame([(i, labels[i], [float(x) for x in v]) for i, v in enumerate(vectors)],
                                 "rec_id long, label string, features array<double>")


def test_euclidean_distance(spark):
    df = spark.createDataFrame([([0.0, 0.0], [3.0, 4.0])], "a array<double>, b array<double>")
    assert df.select(euclidean_distance("a", "b")).collect()[0][0] == 5.0
    bad = spark.createDataFrame([([0.0], [3.0, 4.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception, match="unequal"):
        bad.select(euclidean_distance("a", "b")).collect()


def test_lloyd_two_groups_and_mean_distance(spark):
    p = pts(spark, [[0], [1], [10], [11]])
    final = C.lloyd(p, [[[0.0], [1.0]]], rounds=3)[0]
    assert final == [[0.5], [10.5]]
    score = C.mean_distance(C.assign(p, final)).collect()[0]
    assert (score["n"], score["score"]) == (4, 0.5)


def test_empty_cluster_keeps_its_centre(spark):
    p = pts(spark, [[0], [1]])
    final = C.lloyd(p, [[[0.0], [100.0], [0.5]]], rounds=2)[0]
    assert final[1] == [100.0]
    assert C.cluster_sizes(p, final)[1] == 0


def test_ties_go_to_the_lowest_centre(spark):
    p = pts(spark, [[5]])
    row = C.assign(p, [[0.0], [10.0], [0.0]]).collect()[0]
    assert row["cluster"] == 0 and row["distance"] == 5.0


def test_threshold_and_top_anomalies(spark):
    centres = [[0.5], [10.5]]
    p = C.assign(pts(spark, [[1], [30]]), centres)
    flagged = C.over_threshold(p, 5.0).collect()
    assert [(r["rec_id"], r["distance"]) for r in flagged] == [(1, 19.5)]
    exact = C.over_threshold(C.assign(pts(spark, [[5.5]]), [[0.5]]), 5.0).collect()
    assert exact == []
    top = C.top_anomalies(C.assign(pts(spark, [[1], [30], [-20], [12]]), centres), 2).collect()
    assert [(r["rank"], r["rec_id"]) for r in top] == [(1, 2), (2, 1)]


def test_top_anomalies_ties_by_key(spark):
    p = C.assign(pts(spark, [[3], [-3], [3], [1]]), [[0.0]])
    top = C.top_anomalies(p, 3).collect()
    assert [r["rec_id"] for r in top] == [0, 1, 2]


def test_top_anomalies_per_cluster(spark):
    vectors = [[x] for x in range(10)] + [[100 + x] for x in range(5)]
    p = C.assign(pts(spark, vectors), [[0.0], [100.0]])
    rows = C.top_anomalies_per_cluster(p, 3).orderBy("cluster", "rank").collect()
    assert [(r["cluster"], r["rank"], r["rec_id"]) for r in rows] == [
        (0, 1, 9), (0, 2, 8), (0, 3, 7), (1, 1, 14), (1, 2, 13), (1, 3, 12)]


def crosstab(spark, counts):
    rows = [(c, lab, n) for c, labs in counts.items() for lab, n in labs.items()]
    return spark.createDataFrame(rows, "cluster int, label string, n long")


def test_cluster_entropy_examples(spark):
    ent = C.cluster_entropy(crosstab(spark, {0: {"a": 3, "b": 1, "c": 1}, 1: {"a": 3}})).orderBy("cluster").collect()
    assert ent[0]["entropy"] == pytest.approx(0.950271, abs=1e-6)
    assert ent[1]["entropy"] == 0.0
    w = C.weighted_entropy(C.cluster_entropy(crosstab(spark, {0: {"a": 3, "b": 1, "c": 1}, 1: {"a": 3}}))).collect()[0]
    assert w["score"] == pytest.approx(0.593919, abs=1e-6)


def test_weighted_entropy_of_a_recorded_two_cluster_table(spark):
    # Label counts per cluster of a k = 2 fit on the public 10% sample of the
    # KDD Cup 1999 connection data, in label order.
    c0 = {"back.": 2203, "buffer_overflow.": 30, "ftp_write.": 8, "guess_passwd.": 53, "imap.": 12,
          "ipsweep.": 1247, "land.": 21, "loadmodule.": 9, "multihop.": 7, "neptune.": 107201,
          "nmap.": 231, "normal.": 97278, "perl.": 3, "phf.": 4, "pod.": 264, "portsweep.": 1039,
          "rootkit.": 10, "satan.": 1589, "smurf.": 280790, "spy.": 2, "teardrop.": 979,
          "warezclient.": 1020, "warezmaster.": 20}
    c1 = {"portsweep.": 1}
    assert sum(c0.values()) + sum(c1.values()) == 494021
    score = C.weighted_entropy(C.cluster_entropy(crosstab(spark, {0: c0, 1: c1}))).collect()[0]["score"]
    assert score == pytest.approx(1.079650, abs=1e-6)


def blobs(spark, seed=7):
    rnd = random.Random(seed)
    vectors, labels = [], []
    for lab, centre in (("a", (0, 0)), ("b", (50, 0)), ("c", (0, 50))):
        for _ in range(40):
            vectors.append([centre[0] + rnd.gauss(0, 1), centre[1] + rnd.gauss(0, 1)])
            labels.append(lab)
    far = [[200.0, 200.0], [-150.0, 60.0]]
    return pts(spark, vectors, labels), pts(spark, far, ["far", "far"])


def test_own_assignment_agrees_with_mllib_transform(spark):
    train, _ = blobs(spark)
    vecs = C.as_vectors(train)
    from pyspark.ml.clustering import KMeans
    model = KMeans(k=3, seed=3, featuresCol="vec").fit(vecs)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    ours = {r["rec_id"]: r["cluster"] for r in C.assign(train, centres).collect()}
    theirs = {r["rec_id"]: r["prediction"] for r in model.transform(vecs).collect()}
    assert ours == theirs


def test_costs_of_runs_match_brute_force(spark):
    train, _ = blobs(spark)
    runs = [[[0.0, 0.0], [50.0, 0.0], [0.0, 50.0]], [[1.0, 1.0], [2.0, 2.0]]]
    costs = C.costs_of_runs(train, runs)
    vectors = [r["features"] for r in train.collect()]
    for run, cost in zip(runs, costs):
        brute = sum(min(sum((a - b) ** 2 for a, b in zip(v, c)) for c in run) for v in vectors)
        assert cost == pytest.approx(brute, rel=1e-12)
    assert not math.isnan(costs[0])


def test_anomaly_rates_and_cluster_profiles(spark):
    rows = [(0, "a", [0.0, 0.0], "s1"), (1, "a", [1.0, 0.0], "s1"), (2, "b", [0.0, 1.0], "s2"),
            (3, "b", [10.0, 10.0], "s2"), (4, "c", [11.0, 10.0], "s2"), (5, "b", [10.0, 11.0], "s1")]
    df = spark.createDataFrame(rows, "rec_id long, label string, features array<double>, sensor string")
    assigned = C.assign(df, [[0.0, 0.0], [10.0, 10.0]])
    rates = {r["sensor"]: (r["n"], r["n_anomalies"], r["rate"])
             for r in C.anomaly_rates(assigned, 0.9, ["sensor"]).collect()}
    assert rates == {"s1": (3, 2, 2 / 3), "s2": (3, 2, 2 / 3)}
    prof = {r["cluster"]: r for r in C.cluster_profiles(assigned, 2).collect()}
    assert (prof[0]["n"], prof[0]["top_label"], prof[0]["top_share"]) == (3, "a", 2 / 3)
    assert prof[0]["mean"] == pytest.approx([1 / 3, 1 / 3])
    assert (prof[1]["n"], prof[1]["top_label"]) == (3, "b")
    assert prof[1]["mean"] == pytest.approx([31 / 3, 31 / 3])


def test_one_pass_scores_match_the_table_operators(spark):
    train, _ = blobs(spark)
    for centres in ([[0.0, 0.0], [50.0, 0.0], [30.0, 30.0]], [[0.0, 0.0], [25.0, 25.0]]):
        scores = C.score_clustering(train, centres)
        assigned = C.assign(train, centres)
        mean = C.mean_distance(assigned).collect()[0]
        ent = C.weighted_entropy(C.cluster_entropy(C.cluster_label_counts(assigned))).collect()[0]
        assert scores["n"] == mean["n"]
        assert scores["mean_distance"] == pytest.approx(mean["score"], rel=1e-12)
        assert scores["entropy"] == pytest.approx(ent["score"], rel=1e-12, abs=1e-15)
    assert scores["entropy"] > 0.1


@pytest.mark.parametrize("scale", [1, 1e9])
def test_nearest_centres_equal_an_exact_search(scale):
    draw = np.random.default_rng(4)
    centers = np.round(draw.normal(size=(40, 6)) * 2)
    centers[7], centers[30], centers[31] = centers[3], centers[3], scale * 1e3
    rows = np.concatenate((np.round(draw.normal(size=(500, 6)) * 2), draw.normal(size=(50, 6)) * scale, centers))
    exact = np.zeros((len(rows), len(centers)))
    for i in range(6):
        exact += (rows[:, i:i + 1] - centers[:, i]) ** 2
    cluster, squared = nearest_batch(rows, centers)
    assert (cluster == exact.argmin(axis=1)).all() and (squared == exact.min(axis=1)).all()


def test_nearest_index_settles_what_single_precision_cannot():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(300, 5)) + 1000
    close = np.concatenate((rows[:20], rows[:20] + 1e-7, [[1e200] * 5]))  # centres that are equal, or too large, in single precision
    exact = ((rows[:, None] - close[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_index(rows, close)[:20] == np.arange(20)).all()
    assert (((rows - close[nearest_index(rows, close)]) ** 2).sum(axis=1) == pytest.approx(((rows - close[exact]) ** 2).sum(axis=1)))
