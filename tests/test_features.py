"""Feature statistics, standardization and one-hot encoding."""

import pytest

from orbweaver.operators import features as FE


def points(spark, vectors):
    return spark.createDataFrame([(i, "x", v) for i, v in enumerate(vectors)],
                                 "rec_id long, label string, features array<double>")


def test_population_deviation_and_zero_std(spark):
    stats = FE.compute_feature_stats(points(spark, [[1.0, 5.0], [2.0, 5.0], [3.0, 5.0]]), 2)
    assert stats.n == 3
    assert stats.means == pytest.approx([2.0, 5.0])
    assert stats.stds == pytest.approx([0.816497, 0.0], abs=1e-6)
    std = FE.standardize_features(points(spark, [[1.0, 5.0], [2.0, 5.0], [3.0, 5.0], [2.0, 7.0]]), stats)
    got = [r["features"] for r in std.orderBy("rec_id").collect()]
    assert got[0] == pytest.approx([-1.224745, 0.0], abs=1e-6)
    assert got[1] == pytest.approx([0.0, 0.0])
    assert got[2] == pytest.approx([1.224745, 0.0], abs=1e-6)
    assert got[3] == pytest.approx([0.0, 2.0])


def test_unequal_lengths_fail(spark):
    stats = FE.FeatureStats(1, [0.0, 0.0], [1.0, 1.0])
    with pytest.raises(Exception):
        FE.standardize_features(points(spark, [[1.0, 2.0, 3.0]]), stats).collect()


def valid_records(spark, rows):
    return spark.createDataFrame(
        [(i, p, s, t, lab, f) for i, (p, s, t, lab, f) in enumerate(rows)],
        "rec_id long, protocol string, service string, tcp_state string, label string, features array<double>")


def test_one_hot_blocks_replace_categories_in_place(spark):
    valid = valid_records(spark, [("tcp", "http", "SF", "normal.", [0.0, 10.0]),
                                  ("udp", "dns", "REJ", "smurf.", [2.0, 20.0])])
    index = FE.category_index(valid)
    vocab = FE.collect_vocabulary(index)
    assert vocab.values == {"protocol": ["tcp", "udp"], "service": ["dns", "http"], "tcp_state": ["REJ", "SF"]}
    # The feature vector holds field 0 and one more number here, so the tail is one value.
    enc = valid.select("rec_id", "label", "protocol", "service", "tcp_state", "features")
    out = {r["rec_id"]: r["features"] for r in FE.one_hot_features(enc, vocab).collect()}
    assert out[0] == [0.0, 1.0, 0.0, 0.0, 1.0, 0.0, 1.0, 10.0]
    assert out[1] == [2.0, 0.0, 1.0, 1.0, 0.0, 1.0, 0.0, 20.0]


def test_category_index_orders_by_code_point_and_keeps_case(spark):
    valid = valid_records(spark, [("tcp", "a", "x", "l", [0.0]), ("TCP", "a", "x", "l", [0.0]),
                                  (" tcp", "a", "x", "l", [0.0])])
    rows = {(r["column"], r["value"]): r["idx"] for r in FE.category_index(valid).collect()}
    assert rows[("protocol", " tcp")] == 0
    assert rows[("protocol", "TCP")] == 1
    assert rows[("protocol", "tcp")] == 2


def test_unseen_category_value_is_an_error(spark):
    valid = valid_records(spark, [("icmp", "http", "SF", "n", [0.0, 1.0])])
    vocab = FE.Vocabulary({"protocol": ["tcp"], "service": ["http"], "tcp_state": ["SF"]})
    with pytest.raises(Exception, match="vocabulary"):
        FE.one_hot_features(valid, vocab).collect()


def test_large_vocabularies_are_refused_before_they_are_collected(spark):
    valid = valid_records(spark, [(f"p{i}", "http", "SF", "n", [0.0, 1.0]) for i in range(40)])
    counts = FE.category_counts(valid)
    assert FE.collect_vocabulary(counts, most=42).size() == 42
    with pytest.raises(ValueError, match="more than 41"):
        FE.collect_vocabulary(counts, most=41)


def test_values_are_numbered_over_many_ranges(spark):
    names = [f"{i * 7919 % 3000:04}" for i in range(3000)] + ["é", "Z", "漢", "", "🙂"]
    valid = valid_records(spark, [(n, "http", n[:1], "n", [0.0]) for n in names]).repartition(9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = FE.category_index(valid).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for column, values in (("protocol", set(names)), ("service", {"http"}), ("tcp_state", {n[:1] for n in names})):
        assert {r.value: r.idx for r in rows if r.column == column} == {v: i for i, v in enumerate(sorted(values))}


def test_statistics_of_encoded_vectors_follow_from_counts(spark):
    valid = valid_records(spark, [("tcp", "a", "SF", "n", [1.0, 2.0]), ("udp", "a", "SF", "n", [3.0, 2.0]), ("tcp", "b", "SF", "n", [8.0, 5.0])])
    counts = FE.category_counts(valid)
    vocab = FE.collect_vocabulary(counts)
    stats = FE.encoded_stats(FE.compute_feature_stats(valid, 2), {(r.column, r.value): r.n for r in counts.collect()}, vocab)
    plain = FE.compute_feature_stats(FE.one_hot_features(valid, vocab), 7)
    assert stats.n == plain.n and stats.means == pytest.approx(plain.means) and stats.stds == pytest.approx(plain.stds)
