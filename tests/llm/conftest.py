import pytest
from pyspark.sql import functions as F

from llm_texts import sentences

#: Names that operators use inside; a table may bear them too.
CLASHING = ("measures", "kept", "limit_key", "shard", "row_hash", "document", "deleted_runs", "dropped_id", "row", "part", "first", "set")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls in every column, empty, blank and long texts, repeated rows, and clashing extra columns."""
    long = sentences(1, 30_000, 10**6)
    rows = [(1, sentences(2, 80), "en", "a", 1), (1, sentences(2, 80), "en", "a", 1), (2, None, None, "a", None),
            (3, "", "en", None, 0), (4, " \n\t ", "de", "b", 4), (None, sentences(3, 60), "en", "a", 9),
            (5, long, "en", "b", len(long)), (6, "One.", "en", "a", 4), (7, sentences(2, 80), None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for name in CLASHING:
        docs = docs.withColumn(name, F.lit(7))
    return docs


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture()
def write_tables(spark, tmp_path):
    """Write DataFrames as the tables of a landing folder."""
    def write(**tables):
        for name, table in tables.items():
            table.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
