"""Monitoring jobs against SQL and plain numpy on the same rows."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbweaver.operators import clustering as C
from orbweaver.operators import features as FE
from orbweaver.plans import monitoring as M
from orbweaver.plans import monitoring_sql as MS
from orbweaver.plans.anomaly import load_conn_log, valid_records

from helpers import assert_matches_sql


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no such table copy")
    return folder


@pytest.mark.parametrize("job,sql", [(M.run_attack_episodes, MS.ATTACK_EPISODES), (M.run_connection_drift, MS.CONNECTION_DRIFT)])
def test_job_matches_sql(spark, tables, job, sql):
    assert_matches_sql(job(spark, tables), sql, tables)


def test_an_episode_lasts_until_a_longer_pause(spark):
    start = dt.datetime(2026, 3, 1, 23, 50)
    minutes = [0, 30, 60, 91, 91, 200]
    rows = [(None, "smurf.", start + dt.timedelta(minutes=m)) for m in minutes] + [(None, "normal.", start), ("a", "smurf.", None)]
    found = M.attack_episodes(spark.createDataFrame(rows, "sensor string, label string, event_time timestamp_ntz")).orderBy("started_at").collect()
    assert [(r.started_at, r.ended_at, r.n) for r in found] == [
        (start + dt.timedelta(minutes=a), start + dt.timedelta(minutes=b), n) for a, b, n in ((0, 60, 3), (91, 91, 2), (200, 200, 1))]


def test_drift_needs_both_sides_and_is_symmetric(spark, sf_small):
    valid = valid_records(spark, sf_small).limit(200).checkpoint()
    is_new = F.col("rec_id") % 3 == 0
    one, other = ({r.field: r.drift for r in M.field_drift(valid, side).collect()} for side in (is_new, ~is_new))
    assert len(one) == 41 and one == pytest.approx(other) and 0 < max(one.values()) <= 1
    assert M.field_drift(valid, F.lit(True)).isEmpty() and M.field_drift(valid.limit(0), is_new).isEmpty()


def test_explanations_name_the_largest_parts_of_the_distance(spark, sf_small):
    valid = valid_records(spark, sf_small)
    rows = sorted(valid.collect(), key=lambda r: r.rec_id)
    numbers = np.array([r.features for r in rows])
    stats = FE.compute_feature_stats(FE.numeric_features(valid), 38)
    points = (numbers - stats.means) / np.where(np.array(stats.stds) > 0, stats.stds, 1)
    squares = (points[:, None] - points[None, :10]) ** 2
    nearest = squares.sum(axis=2).argmin(axis=1)
    expected = {}
    for i, r in enumerate(rows):
        parts = squares[i, nearest[i]]
        if np.sqrt(parts.sum()) > 5:
            for rank, pos in enumerate(np.argsort(-parts, kind="stable")[:3], 1):
                if parts[pos] > 0:
                    expected[r.rec_id, rank] = (pos, numbers[i, pos], points[i, pos] > points[nearest[i], pos], pytest.approx(parts[pos] / parts.sum()))
    found = M.explain_anomalies(valid, stats, points[:10].tolist(), 5.0).collect()
    assert expected and {(r.rec_id, r.rank): (r.pos, r.value, r.above, r.share) for r in found} == expected
    assert M.explain_anomalies(valid, stats, [], 5.0).isEmpty()


def centers_by_hand(rows):
    """(day, cluster): (center, weight, n), from all records in memory."""
    days = sorted({r.ingest_time.date() for r in rows})
    of_day = {d: np.array([r.features for r in rows if r.ingest_time.date() == d]) for d in days}
    first = of_day[days[0]]
    deviation = first.std(axis=0)
    found = {}
    for d in days:
        points = (of_day[d] - first.mean(axis=0)) / np.where(deviation > 0, deviation, 1)
        if d == days[0]:
            centers, weights = points[:10].copy(), np.zeros(len(points[:10]))
        nearest = ((points[:, None] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
        for c in range(len(centers)):
            own = points[nearest == c]
            if len(own) and d != days[0]:
                centers[c] = (weights[c] * centers[c] + own.sum(axis=0)) / (weights[c] + len(own))
            weights[c] += len(own)
            found[d, c] = (centers[c].copy(), weights[c], len(own))
    return found


def test_centers_take_in_each_day_once(spark, sf_small, scratch_dir):
    raw = load_conn_log(spark, sf_small)
    expected = centers_by_hand(sorted(valid_records(spark, sf_small).collect(), key=lambda r: r.rec_id))
    middle = sorted({d for d, _ in expected})[len(expected) // 20]
    state = f"{scratch_dir}/state"
    early = M.update_centers(raw.where(F.to_date("ingest_time") <= F.lit(middle)), state).count()
    found = M.update_centers(raw, state).collect()  # goes on from the saved state
    assert early < len(found) == len(expected)
    for r in found:
        center, weight, n = expected[r.day, r.cluster]
        assert (r.weight, r.n) == (weight, n) and np.allclose(r.center, center)
    assert M.update_centers(raw, state).count() == len(expected)
    assert M.update_centers(raw.limit(0), f"{scratch_dir}/none").isEmpty()
