"""Feature preparation for connection records.

* ``numeric_features``: the 38 numbers of a record as one vector;
* ``category_index`` / ``one_hot_features``: categories as full-width 0/1 blocks
  placed where the category fields were;
* ``feature_stats`` / ``standardize_features``: z-scores with the population
  deviation, so byte counts stop dominating distances.

Statistics and vocabularies are model-sized; they are computed with one
aggregate each (a single scan, partial aggregation on the map side) and
brought to the driver, then applied to every row as literals.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbweaver.functions.vectors import standardize
from orbweaver.operators.ranking import number_sorted
from orbweaver.sources.connections import CATEGORY_COLUMNS

#: Most category values that are encoded as positions of a vector.
MOST_VALUES = 20_000


def numeric_features(valid: DataFrame) -> DataFrame:
    """``(rec_id, label, features)``: the category fields dropped, label set aside."""
    return valid.select("rec_id", "label", "features")


def category_counts(valid: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``(column, value, n)``: how many records hold each distinct value, from one scan."""
    return valid.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns
    ])).alias("cv")).groupBy("cv.column", "cv.value").agg(F.count(F.lit(1)).alias("n"))


def category_index(valid: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """``(column, value, idx)``: each column's distinct values numbered from 0.

    Values are exact strings and are numbered in ascending code-point order. They are sorted
    in ranges, so no task sorts all values of a column.
    """
    numbered = number_sorted(category_counts(valid, columns).drop("n"), "column", "value")
    first = F.broadcast(numbered.groupBy("column").agg(F.min("position").alias("first")))  # a row per column
    return numbered.join(first, "column").select("column", "value", (F.col("position") - F.col("first")).cast("int").alias("idx"))


@dataclass(frozen=True)
class Vocabulary:
    """Per category column, its values in index order."""

    values: dict[str, list[str]]

    def size(self) -> int:
        return sum(len(v) for v in self.values.values())

    def to_json(self) -> str:
        return json.dumps(self.values)

    @staticmethod
    def from_json(text: str) -> "Vocabulary":
        return Vocabulary({k: list(v) for k, v in json.loads(text).items()})


def collect_vocabulary(values: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS, most: int = MOST_VALUES) -> Vocabulary:
    """Bring the distinct ``(column, value)`` pairs to the driver, sorted as in ``category_index``.

    Every value takes one position of every encoded record, so more than ``most`` values are refused
    before any is collected.
    """
    held = values.select("column", "value").limit(most + 1).count()
    if held > most:
        raise ValueError(f"more than {most} different category values; each would take a position in every record")
    found: dict[str, list[str]] = {c: [] for c in columns}
    for row in values.select("column", "value").collect():
        found[row["column"]].append(row["value"])
    return Vocabulary({c: sorted(v) for c, v in found.items()})  # Python also compares code points


def one_hot_features(valid: DataFrame, vocab: Vocabulary, keep: Sequence[str] = ("rec_id", "label")) -> DataFrame:
    """``keep`` and ``features``: field 0, the three 0/1 blocks, then fields 4-40.

    Places are looked up in a small table per column. A category value missing from
    ``vocab`` fails the job.
    """
    rows, blocks = valid, []
    for c in CATEGORY_COLUMNS:
        values, at = vocab.values[c], f"_{c}_at"
        places = valid.sparkSession.createDataFrame([(v, i) for i, v in enumerate(values)], f"{c} string, {at} int")
        rows = rows.join(F.broadcast(places), c, "left")  # at most as many rows as a vocabulary may hold
        unknown = F.raise_error(F.concat(F.lit(f"value not in the {c} vocabulary: "), F.coalesce(c, F.lit("null")))).cast("int")
        place = F.coalesce(at, unknown)
        blocks += [F.array_repeat(F.lit(0.0), place), F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), F.lit(len(values) - 1) - place)]
    feats = F.col("features")
    return rows.select(*keep, F.concat(F.slice(feats, 1, 1), *blocks, F.slice(feats, 2, 37)).alias("features"))


@dataclass(frozen=True)
class FeatureStats:
    """Per-position count, mean and population standard deviation."""

    n: int
    means: list[float]
    stds: list[float]

    def to_rows(self) -> list[tuple[int, int, float, float]]:
        return [(i, self.n, m, s) for i, (m, s) in enumerate(zip(self.means, self.stds))]

    def to_json(self) -> str:
        return json.dumps({"n": self.n, "means": self.means, "stds": self.stds})

    @staticmethod
    def from_json(text: str) -> "FeatureStats":
        d = json.loads(text)
        return FeatureStats(d["n"], d["means"], d["stds"])


STATS_SCHEMA = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
])


def compute_feature_stats(points: DataFrame, width: int, features: str = "features") -> FeatureStats:
    """Count, mean and population deviation of every position, in one aggregate.

    The aggregate holds ``3 * width`` running buffers per task and merges them
    map-side, so the shuffle carries a handful of rows whatever the input size.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(width):
        x = F.element_at(features, i + 1)
        aggs.append(F.avg(x).alias(f"m{i}"))
        aggs.append(F.stddev_pop(x).alias(f"s{i}"))
    row = points.agg(*aggs).collect()[0]
    n = int(row["n"])
    means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(width)]
    stds = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(width)]
    return FeatureStats(n, means, stds)


def encoded_stats(numeric: FeatureStats, counts: dict[tuple[str, str], int], vocab: Vocabulary) -> FeatureStats:
    """Statistics of one-hot encoded vectors, from those of the numbers and the count of each category value.

    A position that is 1 in a share p of the records has mean p and variance p (1 - p).
    """
    shares = [counts[c, v] / numeric.n for c in CATEGORY_COLUMNS for v in vocab.values[c]]
    deviations = [math.sqrt(p * (1 - p)) for p in shares]
    return FeatureStats(numeric.n, numeric.means[:1] + shares + numeric.means[1:], numeric.stds[:1] + deviations + numeric.stds[1:])


def feature_stats_frame(spark: SparkSession, stats: FeatureStats) -> DataFrame:
    """``(pos, n, mean, std)``, one row per position."""
    return spark.createDataFrame(stats.to_rows(), STATS_SCHEMA)


def standardize_features(points: DataFrame, stats: FeatureStats, features: str = "features") -> DataFrame:
    """Replace ``features`` by z-scores against ``stats`` (other columns kept)."""
    return points.withColumn(features, standardize(features, stats.means, stats.stds))
