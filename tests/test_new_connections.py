"""Jobs that judge new connection records by earlier ones, against plain numpy on the same rows."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbweaver.plans import anomaly, new_connections as jobs

CUT = dt.datetime(2026, 3, 8)
CATEGORIES = ("protocol", "service", "tcp_state")


@pytest.fixture(scope="module")
def records(spark, sf_mid):
    return sorted(anomaly.valid_records(spark, sf_mid).collect(), key=lambda r: r.rec_id)


def standardized(rows, reference):
    mean, deviation = reference.mean(axis=0), reference.std(axis=0)
    return (rows - mean) / np.where(deviation > 0, deviation, 1)


def nearest(points, centers):
    distance = np.sqrt(((points[:, None] - centers[None]) ** 2).sum(axis=2))
    return distance.argmin(axis=1), distance.min(axis=1)


def encode(rows, vocabulary):
    blocks = [np.array([[float(r[c] == v) for v in vocabulary[c]] for r in rows]).reshape(len(rows), -1) for c in CATEGORIES]
    numbers = np.array([r.features for r in rows])
    return np.hstack([numbers[:, :1], *blocks, numbers[:, 1:]])


def test_new_records_are_scored_with_the_saved_model(spark, sf_mid, records, scratch_dir):
    found = {r.rec_id: r for r in jobs.run_score_new_records(spark, sf_mid, out_dir=f"{scratch_dir}/run").collect()}
    old, new = [r for r in records if r.ingest_time < CUT], [r for r in records if r.ingest_time >= CUT]
    vocabulary = {c: sorted({r[c] for r in old}, key=str.encode) for c in CATEGORIES}
    hour = lambda r: r.ingest_time.replace(minute=0, second=0, microsecond=0)
    unseen = {(hour(r), c, r[c]) for r in new for c in CATEGORIES if r[c] not in vocabulary[c]}
    failed = {run for run, _, _ in unseen}
    new = [r for r in new if hour(r) not in failed]
    reference = encode(old, vocabulary)
    centers = standardized(reference[:10], reference)
    cluster, distance = nearest(standardized(encode(new, vocabulary), reference), centers)
    assert unseen and set(found) == {r.rec_id for r in new}
    assert {(r.run, r.column, r.value) for r in spark.read.parquet(f"{scratch_dir}/run/failed_runs").collect()} == unseen
    assert np.allclose([found[r.rec_id].distance for r in new], distance)
    assert np.mean([found[r.rec_id].cluster for r in new] == cluster) > 0.999  # rounding may decide a tie


def test_triage_uses_reach_and_meaning_of_reference_clusters(spark, sf_mid, records):
    found = {r.rec_id: r for r in jobs.run_triage_new_connections(spark, sf_mid).collect()}
    old, new = [r for r in records if r.ingest_time < CUT], [r for r in records if r.ingest_time >= CUT]
    reference = np.array([r.features for r in old])
    centers = standardized(reference[:10], reference)
    cluster, distance = nearest(standardized(reference, reference), centers)
    reach = {c: distance[cluster == c].max() for c in set(cluster)}
    labels = {c: Counter(r.label for r, own in zip(old, cluster) if own == c) for c in set(cluster)}
    meaning = {c: min(count, key=lambda v: (-count[v], v.encode())) for c, count in labels.items()}
    assert set(found) == {r.rec_id for r in new}
    for r in found.values():
        assert r.unusual == (r.distance > reach[r.cluster] + 1e-9) or abs(r.distance - reach[r.cluster]) < 1e-9
        assert r.region_label == (None if r.unusual else meaning[r.cluster])


def test_attack_separation_counts_all_pairs(spark, sf_mid, records):
    found = {r.label: (r.n, r.auc) for r in jobs.run_attack_separation(spark, sf_mid).collect()}
    rows = np.array([r.features for r in records])
    points = standardized(rows, rows)
    score = np.round(nearest(points, points[:10])[1], 9)
    label = np.array([r.label for r in records])
    normal = score[label == "normal."]
    assert set(found) == set(label) - {"normal."}
    for name, (n, auc) in found.items():
        own = score[label == name]
        assert n == len(own) and auc == pytest.approx((own[:, None] > normal).mean(), abs=2e-3)


def test_no_reference_records(spark, sf_small):
    assert jobs.run_triage_new_connections(spark, sf_small, cutoff="2000-01-01 00:00:00").count() == 0
    assert jobs.run_score_new_records(spark, sf_small, cutoff="2000-01-01 00:00:00").count() == 0
