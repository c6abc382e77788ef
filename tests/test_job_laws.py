"""Jobs whose output is not fixed exactly, checked by the laws they must keep."""

import json
import os

import pytest
from pyspark.sql import functions as F

from orbweaver.operators import recommend as R
from orbweaver.plans import recommender as RP


def test_listener_estimates_stay_within_bounds(spark, sf_mid):
    lines = RP.canonical(spark, sf_mid)
    exact = {r["artist"]: r["n"] for r in lines.groupBy("artist").agg(F.count_distinct("user").alias("n")).collect()}
    approx = {r["artist"]: r["listeners"] for r in R.approx_listeners(lines).collect()}
    assert set(approx) == set(exact)
    errors = {a: abs(approx[a] - n) / n for a, n in exact.items()}
    assert sum(e <= 0.05 for e in errors.values()) >= 0.95 * len(errors)
    assert max(errors.values()) <= 0.20
    assert all(errors[a] <= 0.05 for a, n in exact.items() if n <= 100)


def test_split_share_is_near_ten_percent(spark, sf_mid):
    sides = RP.run_holdout_split(spark, sf_mid)
    total = sides.count()
    assert total >= 10_000
    share = sides.filter(F.col("side") == "cv").count() / total
    assert 0.09 <= share <= 0.11


def test_recommendations_for_everyone_keep_their_laws(spark, sf_small):
    lines = RP.canonical(spark, sf_small)
    model = R.fit_als(lines, 10, 5, 0.01, 1.0, 42)
    recs = R.recommend_for_all(model, 10).collect()
    users = {r["user"] for r in lines.select("user").distinct().collect()}
    n_items = lines.select("artist").distinct().count()
    uf = {r["id"]: r["features"] for r in model.userFactors.collect()}
    itf = {r["id"]: r["features"] for r in model.itemFactors.collect()}
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user"], []).append(r)
    assert set(by_user) == users
    for u, rows in by_user.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(10, n_items) + 1))
        assert len({r["artist"] for r in rows}) == len(rows)
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        for r in rows:
            dot = sum(x * y for x, y in zip(uf[u], itf[r["artist"]]))
            assert r["score"] == pytest.approx(dot, rel=1e-5, abs=1e-6)
        listed = {r["artist"] for r in rows}
        floor = rows[-1]["score"]
        best_other = max((sum(x * y for x, y in zip(uf[u], f)) for a, f in itf.items() if a not in listed),
                         default=float("-inf"))
        assert best_other <= floor + 1e-5 * max(1.0, abs(floor))


def recursive_total(text):
    if text is None:
        return None
    try:
        root = json.loads(text)
    except ValueError:
        return None
    if not isinstance(root, list):
        return None

    def value(node):
        total = 0
        for el in node:
            if isinstance(el, bool) or not isinstance(el, (int, list)):
                break
            total += el if isinstance(el, int) else value(el)
        return total

    return value(root)


def test_first_clustering_job_laws(spark, sf_small):
    from orbweaver.plans import anomaly as A
    valid_n = A.valid_records(spark, sf_small).count()
    centres = A.run_kmeans_k2_centers(spark, sf_small).collect()
    assert 1 <= len(centres) <= 2
    assert sum(r["n"] for r in centres) == valid_n
    assert len({tuple(r["center"]) for r in centres}) == len(centres)
    crosstab = A.run_kmeans_k2_label_crosstab(spark, sf_small).collect()
    labels = {r["label"]: r["n"] for r in A.run_connection_label_counts(spark, sf_small).collect()}
    per_label = {}
    for r in crosstab:
        per_label[r["label"]] = per_label.get(r["label"], 0) + r["n"]
    assert per_label == labels
    assert all(r["n"] > 0 for r in crosstab)


def test_head_sample_text_is_in_file_order(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "head")
    table = RP.run_head_sample_lines(spark, sf_small, n=150, out_dir=out)
    kept = [r["line"] for r in table.orderBy("line_id").collect()]
    raw = spark.read.parquet(os.path.join(sf_small, "play_log.parquet")).dropDuplicates(["line_id"])
    first = [r["line"] for r in raw.orderBy("line_id").limit(150).collect()]
    assert kept == first
    text = []
    folder = os.path.join(out, "lines")
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8", newline="") as fh:
                text.extend(fh.read().split("\n")[:-1])
    assert text == first
