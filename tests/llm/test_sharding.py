from pyspark.sql import functions as F

from orbweaver.llm import sharding
from llm_texts import sentences


def sizes(placed, shard):
    rows = placed.groupBy(f"{shard}.name").agg(F.sum(f"{shard}.row_bytes").alias("bytes"), F.max(f"{shard}.shard_bytes").alias("said"), F.count("*").alias("n"))
    return {r["name"]: r for r in rows.collect()}


def test_shards_fit_and_only_large_buckets_split(spark, sf_small):
    docs = spark.read.parquet(sf_small + "/documents.parquet")
    limit = 40_000
    found = sizes(*sharding.assign_shards(docs, limit))
    assert sum(r.n for r in found.values()) == docs.count()
    assert all(r.bytes == r.said and (r.bytes <= limit or r.n == 1) for r in found.values())
    names = sorted(found)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # prefixes tell all shards apart
    lengths = {len(n) for n in names}
    for name in (n for n in names if len(n) > min(lengths)):  # the bucket above a split one was too large
        above = [r.bytes for n, r in found.items() if n.startswith(name[:-1])]
        assert sum(above) > limit


def test_a_row_repeated_beyond_the_limit_is_dealt_out(spark):
    row = spark.createDataFrame([(9, "x" * 100)], "doc_id bigint, text string")
    docs = row.join(spark.range(1000).select(F.lit(1).alias("one"))).drop("one").union(
        spark.createDataFrame([(i, sentences(i, 5)) for i in range(50)], row.schema))
    found = sizes(*sharding.assign_shards(docs, 5000))
    assert sum(r.n for r in found.values()) == 1050
    assert max(r.bytes for r in found.values()) <= 5000


def test_written_shards_hold_all_rows(odd_documents, no_documents, tmp_path):
    back = sharding.write_shards(odd_documents, str(tmp_path / "shards"), 1000)
    assert sorted(map(str, back.select(odd_documents.columns).collect())) == sorted(map(str, odd_documents.collect()))
    assert sharding.assign_shards(no_documents)[0].count() == 0
    assert sharding.write_shards(no_documents, str(tmp_path / "none")).count() == 0
