"""Divide a corpus into shards under a byte limit by extendible hashing.

A directory maps prefixes of a 64-bit row hash to shards. It starts at the depth
where shards would fit on average; from there only buckets over the limit are
split on one more bit, so small buckets stay as they are. The first 32 bits hash
the document id, so a reader finds a document's shard from its id; the last 32
hash the whole row, which separates rows that share an id (or have none).

A bucket that holds one hash value can't be split by more bits. If it is a
single row longer than the limit, it becomes a shard of its own. If it is one row
repeated many times, its copies are dealt out evenly over numbered shards, so the
limit holds there too. Null texts weigh nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbweaver.llm.frames import free_name, read_corpus, small_side, stored

SHARD_BYTES = 64 << 20
HASH_BITS = 64


def row_hash(docs: DataFrame) -> Column:
    """32 bits from the id, then 32 bits from all columns."""
    low = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).bitwiseAND(0xFFFFFFFF)
    return F.shiftleft(F.xxhash64("doc_id"), 32).bitwiseOR(low)


def prefix(hashed: Column | str, depth: int) -> Column:
    return F.shiftrightunsigned(hashed, HASH_BITS - depth) if depth else F.lit(0).cast("bigint")


def split_directory(rows: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The directory for stored ``rows`` (hash, bytes): depth, prefix, bytes, rows and ``single``.

    ``single`` marks buckets that hold one hash value. Every round reads only the rows of
    buckets that are still over the limit.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1, total / limit))) - 1)
    leaves: DataFrame | None = None
    left = rows
    while True:
        buckets = stored(left.groupBy(prefix("hash", depth).alias("prefix")).agg(
            F.sum("bytes").alias("shard_bytes"), F.count(F.lit(1)).alias("shard_rows"),
            (F.min("hash") == F.max("hash")).alias("single")).withColumn("depth", F.lit(depth)), "shard-buckets")
        done = (F.col("shard_bytes") <= limit) | F.col("single")
        fit = buckets.where(done)
        leaves = fit if leaves is None else leaves.unionByName(fit)
        large = buckets.where(~done).select(F.col("prefix").alias("large"))
        if large.isEmpty():
            return stored(leaves, "shard-directory")
        left = rows.join(small_side(large), prefix("hash", depth) == F.col("large"), "left_semi")
        depth += 1


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> tuple[DataFrame, str]:
    """``docs`` (doc_id, text, ...) with a struct column, whose name is returned:

    ``name`` (the hash prefix in binary, with a number for dealt-out copies),
    ``row_bytes`` and ``shard_bytes``. Texts are not shuffled, only whole-row repeats are.
    """
    hashed, shard = free_name(docs, "row_hash"), free_name(docs, "shard")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    directory = split_directory(stored(docs.select(row_hash(docs).alias("hash"), size.alias("bytes")), "shard-sizes"), limit)
    depths = sorted(r["depth"] for r in directory.select("depth").distinct().collect())  # at most 65

    leaf, weight = free_name(docs, "leaf"), free_name(docs, "row_bytes")
    entries = small_side(directory).select(F.struct("depth", "prefix").alias(leaf + "_key"), F.struct("*").alias(leaf))
    candidates = F.array(*[F.struct(F.lit(d).alias("depth"), prefix(hashed, d).alias("prefix")) for d in depths]) if depths else F.array()
    key = free_name(docs, "bucket_key")
    found = docs.withColumn(hashed, row_hash(docs)).withColumn(weight, size).withColumn(key, F.explode(candidates)).join(
        entries, F.col(key) == F.col(leaf + "_key")) if depths else docs.withColumn(weight, size).withColumn(leaf, F.lit(None).cast(directory.schema)).where(F.lit(False))

    field = lambda name: F.col(f"{leaf}.{name}")
    bits = F.when(field("depth") == 0, "").otherwise(F.expr(f"lpad(bin(`{leaf}`.prefix), `{leaf}`.depth, '0')"))
    repeated = field("single") & (field("shard_rows") > 1) & (field("shard_bytes") > limit)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    whole = found.where(~repeated).select(*columns, F.struct(
        bits.alias("name"), F.col(weight).alias("row_bytes"), field("shard_bytes").alias("shard_bytes")).alias(shard))

    if directory.where(F.col("single") & (F.col("shard_rows") > 1) & (F.col("shard_bytes") > limit)).isEmpty():
        return whole, shard

    # equal rows: count them, then deal the count out over shards of `per` copies
    copies = found.where(repeated).groupBy(*columns, bits.alias(key)).agg(F.count(F.lit(1)).alias(leaf))
    per = F.greatest(F.lit(1), F.floor(F.lit(limit) / size)).cast("bigint")
    part = free_name(docs, "part")
    dealt = copies.withColumn(part, F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(leaf) - 1) / per))))
    held = F.least(per, F.col(leaf) - F.col(part) * per)
    dealt = dealt.select(*columns, F.struct(
        F.concat_ws("-", key, part).alias("name"), size.alias("row_bytes"), (held * size).alias("shard_bytes")).alias(shard),
        F.explode(F.sequence(F.lit(1).cast("bigint"), held)).alias(part)).drop(part)
    return whole.unionByName(dealt), shard


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write ``docs`` as Parquet under ``path``, one ``shard_name=`` folder per shard; return them read back."""
    placed, shard = assign_shards(docs, limit)
    name = free_name(docs, "shard_name")
    # the letter keeps a name of zeros and ones a string
    rows = placed.withColumn(name, F.concat(F.lit("s"), F.col(f"{shard}.name"))).drop(shard)
    rows.repartition(F.col(name)).write.partitionBy(name).parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def run_extendible_sharding(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document of the corpus."""
    placed, shard = assign_shards(read_corpus(spark, base_dir, "documents"))
    return placed.select("doc_id", F.col(f"{shard}.name").alias("shard"), F.col(f"{shard}.row_bytes").alias("n_bytes"),
                         F.col(f"{shard}.shard_bytes").alias("shard_bytes"))
