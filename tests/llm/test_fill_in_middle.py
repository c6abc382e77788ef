import hashlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from orbweaver.llm import fill_in_middle as fim
from llm_texts import sentences


def by_hand(doc_id, text):
    text = text or ""
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in fim.MARKERS) or h[2] % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_as_by_hand_and_restored(spark):
    scripts = ["plain words ", "é ñ ü ", "漢字 かな ", "🙂🙃 x", "<", "<S", ">", "\n\0 "]
    draw = np.random.default_rng(3)
    texts = ["".join(draw.choice(scripts, draw.integers(0, 60))) for _ in range(400)] + ["", None, "a <M> b", "<P>", "é", "x"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id bigint, text string")
    rows, m = fim.fill_in_middle(docs)
    rows = rows.withColumn("restored", fim.restore(F.col(f"{m}.output"), F.col(f"{m}.form"))).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r[m].form, r[m].prefix_chars, r[m].middle_chars, r[m].output) == by_hand(r.doc_id, r.text)
        assert r.restored == (r.text or "") and r[m].n == len(r.text or "")


@pytest.mark.parametrize("text", ["a" * 5000, "é" * 3000, "", "a" * 2000 + "漢" * 2000 + "b🙂" * 2000, sentences(1, 300_000)])
def test_index_finds_every_boundary(text):
    data = np.frombuffer(text.encode(), np.uint8)
    index = fim.BoundaryIndex.fit(data)
    expected = np.concatenate(([0], np.cumsum([len(c.encode()) for c in text]))).astype(np.int64)
    assert (index.find(np.arange(len(text) + 1)) == expected).all()
    assert len(index.start) <= 2 + len(data) // 1000


def test_job_matches_sql(spark, sf_small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf_small}/documents.parquet'")
    assert sorted(map(tuple, fim.run_fill_in_middle(spark, sf_small).collect())) == sorted(con.sql(fim.FILL_IN_MIDDLE_SQL).fetchall())


def test_odd_rows(odd_documents, no_documents):
    rows, m = fim.fill_in_middle(odd_documents)
    assert rows.columns == [*odd_documents.columns, m] and rows.where(f"{m}.output is not null").count() == odd_documents.count()
    assert fim.fill_in_middle(no_documents)[0].count() == 0
