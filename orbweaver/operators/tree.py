"""Roll-ups over parent-child tables (trees stored one row per node).

``leaf_sums`` gives every node the sum of the leaf values in its subtree by
pointer jumping: each round doubles the distance covered, so a tree of height
h needs about log2(h) rounds of one join and one aggregate, whatever its shape,
instead of one round per level. Every round is checkpointed to cut lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbweaver.session import shared_root

# Largest node table shipped whole to every task during the pointer jumps.
BROADCAST_ROWS = 2_000_000


def leaf_sums(nodes: DataFrame, node: str = "node_id", parent: str = "parent_id",
              value: str = "bytes") -> DataFrame:
    """``(node, total)``: sum of ``value`` over the leaves below each node (itself if a leaf).

    A leaf is a row that is no other row's parent; a row whose parent is null
    or names no existing row is a root. Null values count as 0 and values on
    inner nodes are ignored. Depth is unlimited; a cycle fails the job.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    base = nodes.select(F.col(node).alias("v"), F.col(parent).alias("p"), F.col(value).alias("x"))
    ids = base.select(F.col("v").alias("_pid"))
    with_parent = (base.join(ids, base["p"] == ids["_pid"], "left")
                   .select("v", F.when(F.col("_pid").isNotNull(), F.col("p")).alias("p"), "x"))
    parents = with_parent.filter(F.col("p").isNotNull()).select(F.col("p").alias("v")).distinct()
    leaves = with_parent.join(parents, "v", "left_anti").select("v", F.lit(True).alias("_leaf"))
    state = (with_parent.join(leaves, "v", "left")
             .select(F.col("v"), F.col("p").alias("anc"),
                     F.when(F.col("_leaf"), F.coalesce(F.col("x"), F.lit(0))).otherwise(F.lit(0))
                     .cast("bigint").alias("t"))
             .checkpoint(eager=True))
    n = state.count()
    max_rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 2
    rounds = 0
    while state.filter(F.col("anc").isNotNull()).limit(1).count() > 0:
        if rounds >= max_rounds:
            raise ValueError("the parent-child table has a cycle")
        contrib = (state.filter(F.col("anc").isNotNull())
                   .groupBy(F.col("anc").alias("v")).agg(F.sum("t").alias("_add")))
        jump = state.select(F.col("v").alias("anc"), F.col("anc").alias("_anc2"))
        if n <= BROADCAST_ROWS:
            jump = F.broadcast(jump)
        summed = state.join(contrib, "v", "left").select(
            "v", "anc", (F.col("t") + F.coalesce(F.col("_add"), F.lit(0))).cast("bigint").alias("t"))
        # nodes that have reached their root need no further jump
        under_way = summed.filter(F.col("anc").isNotNull()).join(jump, "anc", "left").select("v", F.col("_anc2").alias("anc"), "t")
        state = under_way.union(summed.filter(F.col("anc").isNull())).checkpoint(eager=True)
        rounds += 1
    return state.select(F.col("v").alias(node), F.col("t").alias("total"))
