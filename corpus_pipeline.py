"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, base_dir). ``docs`` is what the stage before
kept, read back from Parquet; the first one gets the ``documents`` table. All but
the last return the columns of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbweaver.llm import decontamination, line_dedup, near_duplicates, packing, quality_rules
from orbweaver.llm.frames import read_corpus, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or lie outside the usual range of their language and source."""
    return quality_rules.keep_good(docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut runs of lines that stand earlier in the corpus; a document of which nothing is left goes."""
    cut, removed = line_dedup.delete_repeated_runs(docs)
    emptied = F.col(removed).isNotNull() & (F.regexp_replace("text", r"[\x20\x09-\x0D]+", "") == "")
    kept = cut.where(~emptied)
    return kept.select(*[F.char_length("text").cast("bigint").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates (80% of their five-word strings), keep the document with the smallest id."""
    return near_duplicates.keep_one_of_each(docs, near_duplicates.Likeness(shingle_words=5, least_percent=80))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers or names."""
    return decontamination.drop_contaminated(docs, read_corpus(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize what is left and place it in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", delete_repeated_lines),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_documents),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` of ``base_dir``; returns the placed pieces."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
