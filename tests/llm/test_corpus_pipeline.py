import corpus_pipeline
from orbweaver.llm.frames import stored


def test_each_stage_works_on_what_the_one_before_kept(spark, sf_small):
    docs = spark.read.parquet(sf_small + "/documents.parquet")
    columns, counts = docs.dtypes, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_small), "pipeline-test")
        assert docs.dtypes == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and 0 < counts[-1] < counts[0]
    assert docs.where("n_chars != char_length(text)").count() == 0
    packed = {r.doc_id for r in corpus_pipeline.run(spark, sf_small).collect()}
    assert packed == {r.doc_id for r in docs.select("doc_id").collect()}


def test_near_duplicates_are_judged_by_five_word_strings(spark, sf_small):
    words = [f"w{i}" for i in range(208)]
    one_passage = words[:90] + [f"x{i}" for i in range(17)] + words[107:]  # 81% of five-word strings, 83% of three-word ones
    scattered = [f"x{i}" if i % 40 == 20 else w for i, w in enumerate(words)]  # 78% and 86%
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(one_passage)), (3, " ".join(scattered))], "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_near_duplicate(spark, docs, sf_small).collect()} == {1, 3}


def test_odd_rows(odd_documents, spark, sf_small):
    for rows in (odd_documents, odd_documents.limit(0)):
        docs = rows
        for _, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, sf_small), "pipeline-test")
        assert (docs.count() > 0) == (rows.count() > 0)
