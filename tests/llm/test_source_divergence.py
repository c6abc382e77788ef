import duckdb
import numpy as np

from orbweaver.llm import source_divergence as divergence
from llm_texts import sentences


def rows_by_sql(documents):
    con = duckdb.connect()
    con.register("documents", documents) if not isinstance(documents, str) else con.execute(f"CREATE VIEW documents AS SELECT * FROM '{documents}'")
    return sorted(con.sql(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


def test_terms_are_sorted_into_runs():
    draw = np.random.default_rng(5)
    stems = ["a", "abcdefgh", "abcdefghi", "é" * 20, "long" * 16, "long" * 16 + "er", "x" * 5000, "x" * 5000 + "y", "漢字"]
    terms = list(draw.choice(stems, 500))
    data = np.frombuffer(" ".join(terms).encode(), np.uint8)
    start, end = divergence.tb.word_bounds(data, np.array([0, len(data)]))
    order, run = divergence.sort_terms(data, start, end)
    ordered = [terms[i] for i in order]
    assert ordered == sorted(terms, key=str.encode)
    assert (np.diff(run) == [a != b for a, b in zip(ordered, ordered[1:])]).all()


def test_job_matches_sql(spark, sf_small):
    got = sorted(map(tuple, divergence.run_source_divergence(spark, sf_small).collect()))
    assert got == rows_by_sql(sf_small + "/documents.parquet")


def test_small_languages_nulls_and_ties(spark):
    rows = [(f"Tie tie2 other {'only' if i % 3 else 'ONLY'} {sentences(i, 5, 12)}", "en", f"s{i % 3}") for i in range(120)]
    rows += [("rare words here", "de", "a"), (None, "de", "b"), ("", "en", "silent"), (None, None, None), ("x", None, "s1")] + [("same text", "fr", None)] * 40
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    got = sorted(map(tuple, divergence.source_divergence(docs).collect()))
    assert got == rows_by_sql(docs.toPandas())
    assert ("de", "a", "pair", "b", 0, 1) in got


def test_odd_rows(odd_documents, no_documents):
    languages = {r.lang for r in divergence.source_divergence(odd_documents).collect()}
    assert languages == {"en", ""}
    assert divergence.source_divergence(no_documents).count() == 0
