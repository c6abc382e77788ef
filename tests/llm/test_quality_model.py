import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from orbweaver.llm import quality_model as model


def test_chunks_cover_every_byte():
    sizes = [0, 1, model.CHUNK, model.CHUNK + 1, 3000]
    data = np.arange(sum(sizes), dtype=np.int64).astype(np.uint8)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    chunks, text, length = model.chunk_bytes(data, offsets)
    step = model.CHUNK - model.OVERLAP
    for i, size in enumerate(sizes):
        own = np.flatnonzero(text == i)
        assert len(own) >= 1 and step * (len(own) - 1) + length[own[-1]] == size
        for nth, c in enumerate(own):
            begin = offsets[i] + nth * step
            assert (chunks[c, :length[c]] == data[begin:begin + length[c]]).all() and not chunks[c, length[c]:].any()


def test_held_out_documents_are_told_apart(spark, sf_mid):
    rows = model.run_quality_model(spark, sf_mid).join(spark.read.parquet(sf_mid + "/labels.parquet"), "doc_id").where("held_out").toPandas()
    good, bad = rows[rows.quality == 1].score, rows[rows.quality == 0].score
    wins = (good.to_numpy()[:, None] > bad.to_numpy()).mean()
    assert len(bad) > 3 and wins > 0.95 and (rows.predicted == rows.quality).mean() > 0.9


def test_weights_do_not_depend_on_the_order_of_rows(spark):
    """Chunks that begin alike, in two orders of arrival."""
    rows = [(i, "The same opening of every document, " * 2 + str(i * i)) for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, quality int")
    one, other = (model.fit(spark.createDataFrame(r, "doc_id bigint, text string").coalesce(1), labels) for r in (rows, rows[::-1]))
    assert (one.output == other.output).all() and (one.filters == other.filters).all()


def test_odd_rows_and_missing_labels(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, 0), (4, None, 0)], "doc_id bigint, quality int, toxic int")
    network = model.fit(odd_documents, labels)
    assert network.prior is not None
    scores = odd_documents.select(model.score(F.col("text"), network).alias("s")).collect()
    assert len(scores) == 9 and all(0 <= r.s <= 1 for r in scores)
    assert model.fit(no_documents, labels.limit(0)).prior == 0.5
    trained = model.fit_network(np.random.default_rng(1).integers(0, 255, (40, model.CHUNK), np.uint8), np.arange(40) % 2, np.ones(40), epochs=1)
    assert all(0 <= s <= 1 for s in trained.score_texts(pa.array([None, "", "x", "y" * 9000])))
