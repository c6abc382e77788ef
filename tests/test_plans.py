"""Physical plans: no Python in the hot paths, filters and columns pushed to the scan."""

import re

from orbweaver.operators import clustering as C
from orbweaver.plans import anomaly as A
from orbweaver.plans import recommender as RP


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_connection_parsing_stays_in_the_jvm(spark, sf_small):
    text = plan(A.run_connection_label_counts(spark, sf_small))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf_small):
    def read(df):
        return {c for schema in re.findall(r"ReadSchema: struct<(.*?)>", plan(df)) for c in re.findall(r"(\w+):", schema)}

    assert read(A.valid_records(spark, sf_small).select("rec_id", "label")) == {"rec_id", "line"}
    assert read(RP.canonical(spark, sf_small).select("artist")) == {"line_id", "line", "bad_id", "good_id"}


def test_top_per_cluster_limits_before_the_shuffle(spark, sf_small):
    points = A.valid_records(spark, sf_small).select("rec_id", "label", "features")
    assigned = C.assign(points, [[0.0] * 38, [1.0] * 38])
    text = plan(C.top_anomalies_per_cluster(assigned, 3))
    assert "WindowGroupLimit" in text
