"""Recommendation jobs over raw play-count lines and the artist alias map.

Each ``run_*`` function is one job taking a session and the folder holding
``play_log.parquet`` and ``artist_alias.parquet``. The evaluation protocol
shared by the baseline, ALS and the grid search: canonical lines are split
90/10 per line by a seeded hash; the catalogue is every canonical artist;
per held-out user, as many negatives are drawn as the user has distinct
held-out artists; AUC per user is the share of (positive, negative) pairs
won strictly; the reported number is the unweighted mean over users.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbweaver.operators import recommend as R
from orbweaver.operators.als import fit_factors, rating_blocks
from orbweaver.operators.factors import best_items, new_user_factors
from orbweaver.operators.similar import name_conflicts, propose_aliases, similar_items
from orbweaver.operators.unplayed import by_factors, by_neighbours, by_popularity, list_quality
from orbweaver.session import new_run_dir
from orbweaver.sources import plays as SP
from orbweaver.sources.tables import read_table
from orbweaver.sources.text import scan_lines, write_lines

SEED = 42
ALS_SETTINGS = {"rank": 10, "max_iter": 5, "reg": 0.01, "alpha": 1.0}
# The hyperparameter grid: rank x lambda x alpha, 10 iterations each.
GRID_RANKS = (10, 50)
GRID_LAMBDAS = (1.0, 0.0001)
GRID_ALPHAS = (1.0, 40.0)
GRID_ITERATIONS = 10


# ---------------------------------------------------------------- inputs

def load_play_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "play_log")


def load_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "artist_alias")


def canonical(spark: SparkSession, base_dir: str, materialize: bool = False) -> DataFrame:
    """Canonical lines ``(line_id, user, artist, plays)``; lazy unless ``materialize``."""
    return SP.canonical_lines(load_play_log(spark, base_dir), load_aliases(spark, base_dir),
                              materialize=materialize)


# ---------------------------------------------------------------- ingest and cleaning

def run_ingest_play_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate play lines, drop replays, quarantine bad lines; return the written typed table."""
    out_dir = out_dir or new_run_dir(spark, "ingest_play_counts")
    report = SP.ingest_play_table(spark, load_play_log(spark, base_dir), out_dir)
    spark.createDataFrame([(str(report),)], "value string").coalesce(1).write.mode("overwrite").text(f"{out_dir}/report")
    return spark.read.parquet(report.valid_path)


def run_validate_artist_aliases(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep unambiguous alias entries; quarantine null, self-map and conflicting rows."""
    out_dir = out_dir or new_run_dir(spark, "validate_artist_aliases")
    tagged = SP.alias_rejections(load_aliases(spark, base_dir)).persist()
    try:
        tagged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        valid = SP.checked_alias_map(tagged.filter(F.col("reason").isNull()).select("bad_id", "good_id"))
        valid.write.mode("overwrite").parquet(f"{out_dir}/aliases")
    finally:
        tagged.unpersist()
    return spark.read.parquet(f"{out_dir}/aliases")


def run_canonicalize_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid play lines with misspelt artists replaced by canonical ids (one hop)."""
    return canonical(spark, base_dir)


def run_head_sample_lines(spark: SparkSession, base_dir: str, n: int = 1_000_000,
                          out_dir: str | None = None) -> DataFrame:
    """The first ``n`` distinct lines in file order (ascending line_id), written as text in that order."""
    out_dir = out_dir or new_run_dir(spark, "head_sample_lines")
    raw = load_play_log(spark, base_dir).select("line_id", "line")
    kept = R.first_n_by_key(raw, "line_id", n)
    ordered = kept.repartitionByRange(max(1, spark.sparkContext.defaultParallelism), "line_id") \
                  .sortWithinPartitions("line_id")
    ordered.write.parquet(f"{out_dir}/table")
    table = spark.read.parquet(f"{out_dir}/table")
    # Part files of a range-partitioned, sorted write are in key order, so
    # reading the text folder in file-name order gives file order back.
    write_lines(table.repartitionByRange(max(1, spark.sparkContext.defaultParallelism), "line_id")
                .sortWithinPartitions("line_id"), f"{out_dir}/lines", "line")
    return table


def run_export_play_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write canonical lines as ``user artist plays`` text; return the folder read back."""
    out_dir = out_dir or new_run_dir(spark, "export_play_lines")
    lines = canonical(spark, base_dir)
    write_lines(lines, out_dir, F.concat_ws(" ", "user", "artist", "plays"))
    return scan_lines(spark, out_dir)


# ---------------------------------------------------------------- catalogue and counts

def run_distinct_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The artist catalogue with a dense 0-based index in ascending id order."""
    return R.distinct_items(canonical(spark, base_dir))


def run_item_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total plays per artist, the most-played baseline's score."""
    return R.item_popularity(canonical(spark, base_dir))


def run_user_item_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's distinct artists, ascending, and how many there are."""
    return R.user_item_sets(canonical(spark, base_dir))


def run_holdout_split(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded per-line 90/10 train/held-out split of canonical lines."""
    return R.holdout_split(canonical(spark, base_dir), seed).select("line_id", "side")


def run_take_users(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The lowest user ids, the sample users that get recommendations shown."""
    return R.take_users(canonical(spark, base_dir), n)


def run_approx_listeners_per_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct listeners per artist (HyperLogLog sketches, exact for small counts)."""
    return R.approx_listeners(canonical(spark, base_dir))


def run_user_top_artists(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Each user's taste profile: the ``n`` artists with the most plays."""
    return R.user_top_items(canonical(spark, base_dir), n)


def run_approx_top_artists(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The most played artists with their totals, ranked."""
    return R.top_items(canonical(spark, base_dir), n)


# ---------------------------------------------------------------- evaluation

@dataclass
class Evaluation:
    """One split, catalogue and set of negatives, shared by every scorer."""

    split: DataFrame
    train: DataFrame
    cv: DataFrame
    items: DataFrame
    n_items: int
    negatives: DataFrame

    def release(self) -> None:
        self.split.unpersist()


def evaluation_setup(lines: DataFrame, seed: int = SEED) -> Evaluation:
    """Split (cached: it is read several times), catalogue, and checkpointed negatives."""
    split = R.holdout_split(lines, seed).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.filter(F.col("side") == "train")
    cv = split.filter(F.col("side") == "cv")
    items = R.distinct_items(split)
    n_items = items.count()
    negatives = R.sample_negatives(cv, items, n_items, seed).checkpoint(eager=True)
    return Evaluation(split, train, cv, items, n_items, negatives)


def popularity_auc(ev: Evaluation) -> DataFrame:
    return R.evaluate_scorer(ev.cv, ev.negatives, lambda pairs: R.popularity_scores(pairs, ev.train, ev.n_items))


@contextmanager
def fitted_als(train: DataFrame, **settings) -> Iterator:
    """An ALS model fitted on ``train``, whose cached factors are released at the end."""
    before = R.persistent_rdd_ids(train.sparkSession)
    try:
        yield R.fit_als(train, **settings)
    finally:
        R.release_factors_since(train.sparkSession, before)


def als_auc(ev: Evaluation, rank: int, max_iter: int, reg: float, alpha: float, seed: int = SEED) -> tuple[float, int]:
    """Fit ALS on the train side, evaluate, then free the model's cached factors."""
    with fitted_als(ev.train, rank=rank, max_iter=max_iter, reg=reg, alpha=alpha, seed=seed) as model:
        row = R.evaluate_scorer(ev.cv, ev.negatives, lambda pairs: R.als_scores(model, pairs)).collect()[0]
    return float(row["auc"] or 0.0), int(row["n_users"])


AUC_SCHEMA = T.StructType([T.StructField("n_users", T.LongType()), T.StructField("auc", T.DoubleType())])


def run_popularity_mean_auc(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Mean per-user AUC of the most-played baseline on a seeded 10% hold-out."""
    ev = evaluation_setup(canonical(spark, base_dir), seed)
    try:
        row = popularity_auc(ev).collect()[0]
    finally:
        ev.release()
    return spark.createDataFrame([(int(row["n_users"]), float(row["auc"] or 0.0))], AUC_SCHEMA)


def run_als_mean_auc(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Mean per-user AUC of implicit ALS (rank 10, 5 iterations) on the same protocol."""
    ev = evaluation_setup(canonical(spark, base_dir), seed)
    try:
        auc, n_users = als_auc(ev, **ALS_SETTINGS, seed=seed)
    finally:
        ev.release()
    return spark.createDataFrame([(n_users, auc)], AUC_SCHEMA)


def run_recommender_auc_comparison(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """ALS and the most-played baseline on the same split and negatives."""
    ev = evaluation_setup(canonical(spark, base_dir), seed)
    try:
        pop = popularity_auc(ev).collect()[0]
        auc, n_users = als_auc(ev, **ALS_SETTINGS, seed=seed)
    finally:
        ev.release()
    rows = [("als", n_users, auc), ("popularity", int(pop["n_users"]), float(pop["auc"] or 0.0))]
    return spark.createDataFrame(rows, "model string, n_users bigint, auc double")


def run_als_grid_search(spark: SparkSession, base_dir: str, seed: int = SEED,
                        ranks: Sequence[int] = GRID_RANKS, lambdas: Sequence[float] = GRID_LAMBDAS,
                        alphas: Sequence[float] = GRID_ALPHAS, iterations: int = GRID_ITERATIONS) -> DataFrame:
    """Every grid setting on one shared split and one set of negatives, best AUC first.

    The train lines are dealt out into blocks once, for all fits.
    """
    ev = evaluation_setup(canonical(spark, base_dir), seed)
    rows = []
    try:
        ratings = rating_blocks(ev.train)
        for rank in ranks:
            for lam in lambdas:
                for alpha in alphas:
                    model = fit_factors(ratings, rank, iterations, lam, alpha, seed)
                    try:
                        auc = R.evaluate_scorer(ev.cv, ev.negatives, model.scores).first()["auc"]
                    finally:
                        model.release()
                    rows.append((int(rank), float(lam), float(alpha), float(auc or 0.0)))
    finally:
        ev.release()
    rows.sort(key=lambda r: (-r[3], r[0], r[1], r[2]))
    return spark.createDataFrame(rows, "rank int, lambda double, alpha double, auc double")


# ---------------------------------------------------------------- ALS fits and recommendations

def save_factors(model, path: str) -> None:
    model.write().overwrite().save(path)


def factors_frame(model) -> DataFrame:
    """``(kind, id, features)`` for both sides of a fitted model."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    items = model.itemFactors.select(F.lit("artist").alias("kind"), "id", "features")
    return users.unionByName(items)


def run_als_fit(spark: SparkSession, base_dir: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Train implicit ALS on the train side of the split; save and return its factors."""
    out_dir = out_dir or new_run_dir(spark, "als_fit")
    split = R.holdout_split(canonical(spark, base_dir), seed)
    with fitted_als(split.filter(F.col("side") == "train"), **ALS_SETTINGS, seed=seed) as model:
        save_factors(model, f"{out_dir}/model")
        factors_frame(model).write.mode("overwrite").parquet(f"{out_dir}/factors")
    return spark.read.parquet(f"{out_dir}/factors")


def run_recommend_top_n(spark: SparkSession, base_dir: str, n: int = 5, n_users: int = 20, seed: int = SEED,
                        out_dir: str | None = None) -> DataFrame:
    """Top ``n`` artists for the ``n_users`` lowest user ids, from ALS on the train lines."""
    out_dir = out_dir or new_run_dir(spark, "recommend_top_n")
    lines = canonical(spark, base_dir)
    split = R.holdout_split(lines, seed)
    with fitted_als(split.filter(F.col("side") == "train"), **ALS_SETTINGS, seed=seed) as model:
        save_factors(model, f"{out_dir}/model")
        recs = R.recommend_for_users(model, R.take_users(lines, n_users), n)
        recs.write.mode("overwrite").parquet(f"{out_dir}/recommendations")
    return spark.read.parquet(f"{out_dir}/recommendations")


def run_recommend_for_sample_users(spark: SparkSession, base_dir: str, n: int = 5, n_users: int = 20,
                                   seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Whole job: ingest and alias plays, split, train ALS, export top-n lines for sample users."""
    out_dir = out_dir or new_run_dir(spark, "recommend_for_sample_users")
    report = SP.ingest_play_table(spark, load_play_log(spark, base_dir), f"{out_dir}/ingest")
    amap = SP.checked_alias_map(load_aliases(spark, base_dir))
    amap.write.mode("overwrite").parquet(f"{out_dir}/aliases")
    amap = spark.read.parquet(f"{out_dir}/aliases")
    valid = spark.read.parquet(report.valid_path).select(*SP.CANONICAL_COLUMNS)
    lines = SP.canonicalize_artists(valid, amap, amap.count())
    split = R.holdout_split(lines, seed)
    with fitted_als(split.filter(F.col("side") == "train"), **ALS_SETTINGS, seed=seed) as model:
        save_factors(model, f"{out_dir}/model")
        recs = R.recommend_for_users(model, R.take_users(lines, n_users), n)
        R.format_recommendations(recs).write.mode("overwrite").parquet(f"{out_dir}/table")
    out = spark.read.parquet(f"{out_dir}/table")
    write_lines(out.orderBy("user"), f"{out_dir}/lines", "line")
    return out


def run_recommend_all_users(spark: SparkSession, base_dir: str, n: int = 10, seed: int = SEED,
                            out_dir: str | None = None) -> DataFrame:
    """Top ``n`` artists for every user from ALS on all canonical lines, written for serving."""
    out_dir = out_dir or new_run_dir(spark, "recommend_all_users")
    with fitted_als(canonical(spark, base_dir), **ALS_SETTINGS, seed=seed) as model:
        save_factors(model, f"{out_dir}/model")
        R.recommend_for_all(model, n).write.mode("overwrite").parquet(f"{out_dir}/recommendations")
    return spark.read.parquet(f"{out_dir}/recommendations")


def recommend_new_users(lines: DataFrame, item_factors: DataFrame, n: int = 5, alpha: float = 1.0, reg: float = 0.01,
                        out_dir: str | None = None) -> DataFrame:
    """Top ``n`` artists for users who joined after training, from their plays and saved
    artist factors (id, features); written for serving."""
    spark = lines.sparkSession
    out_dir = out_dir or new_run_dir(spark, "recommend_new_users")
    new_user_factors(lines, item_factors, alpha, reg).write.parquet(f"{out_dir}/users")
    best_items(spark.read.parquet(f"{out_dir}/users"), item_factors, n).write.parquet(f"{out_dir}/recommendations")
    return spark.read.parquet(f"{out_dir}/recommendations")


def run_similar_artists(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """For every artist, the ``n`` artists whose listeners overlap most with its own."""
    return similar_items(canonical(spark, base_dir, materialize=True), n)


def run_recommend_with_reasons(spark: SparkSession, base_dir: str, n: int = 5, out_dir: str | None = None) -> DataFrame:
    """``n`` unplayed artists per user, each with the played artist that speaks most for it; written for serving."""
    out_dir = out_dir or new_run_dir(spark, "recommend_with_reasons")
    lines = canonical(spark, base_dir, materialize=True)
    played = lines.select("user", "artist").distinct().checkpoint(eager=True)
    by_neighbours(played, similar_items(played), n).write.parquet(f"{out_dir}/recommendations")
    return spark.read.parquet(f"{out_dir}/recommendations")


def recommendation_list_quality(train: DataFrame, later: DataFrame, n: int = 10, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """``(model, n_users, precision, recall)``: how many artists that users took up later stand in their top ``n``.

    Three models learn from ``train`` (user, artist, plays) and list unplayed artists for every user of it
    who plays a new one in ``later``. Lists and factors are written to ``out_dir``.
    """
    spark = train.sparkSession
    out_dir = out_dir or new_run_dir(spark, "recommendation_list_quality")
    train.select("user", "artist").distinct().write.parquet(f"{out_dir}/played")
    played = spark.read.parquet(f"{out_dir}/played")
    later.select("user", "artist").distinct().join(played, ["user", "artist"], "left_anti").join(played, "user", "left_semi").write.parquet(
        f"{out_dir}/taken_up")
    taken_up = spark.read.parquet(f"{out_dir}/taken_up")
    own = played.join(taken_up, "user", "left_semi").checkpoint(eager=True)
    with fitted_als(train, **ALS_SETTINGS, seed=seed) as model:
        factors_frame(model).write.parquet(f"{out_dir}/factors")
    factors = spark.read.parquet(f"{out_dir}/factors")
    lists = {
        "als": by_factors(own, factors.where("kind = 'user'"), factors.where("kind = 'artist'"), n),
        "neighbours": by_neighbours(own, similar_items(train), n),
        "popularity": by_popularity(own, R.item_popularity(train), n),
    }
    found = None
    for name, listed in lists.items():
        listed.select("user", "rank", "artist").write.parquet(f"{out_dir}/lists/{name}")
        row = list_quality(spark.read.parquet(f"{out_dir}/lists/{name}"), taken_up, n).select(F.lit(name).alias("model"), "*")
        found = row if found is None else found.union(row)
    return found


def run_propose_artist_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries for the alias map: artists named almost like one with more plays."""
    lines = SP.valid_plays(load_play_log(spark, base_dir))
    return propose_aliases(read_table(spark, base_dir, "artist_names"), lines)


def run_artist_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists that share a name while each has many plays: homonyms to review before aliases are applied."""
    lines = SP.valid_plays(load_play_log(spark, base_dir))
    return name_conflicts(read_table(spark, base_dir, "artist_names"), lines, SP.validate_aliases(load_aliases(spark, base_dir)))


# ---------------------------------------------------------------- maintained totals

TOTALS_SCHEMA = "user int, artist int, plays_total bigint, n_lines bigint, last_file string"
MANIFEST_SCHEMA = "file_name string, version int, buckets array<int>, n_buckets int, spans array<int>"
# The totals table is split into this many buckets by a hash of the user; a
# merge reads and rewrites only the buckets its file touches.
TOTAL_BUCKETS = 64


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty only if there is none; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _read_manifest(spark: SparkSession, table_dir: str, n_buckets: int | None = None) -> list:
    """The rows of the manifest by version; fails if the table was made with another number of buckets than ``n_buckets``."""
    manifest = _read_or_empty(spark, f"{table_dir}/manifest", MANIFEST_SCHEMA).collect()
    made_with = {r["n_buckets"] for r in manifest}
    if n_buckets is not None and made_with - {n_buckets}:
        raise ValueError(f"the table in {table_dir} has {made_with} buckets, not {n_buckets}")
    return sorted(manifest, key=lambda r: r["version"])


def _bucket_versions(spark: SparkSession, table_dir: str,
                     n_buckets: int | None = None) -> tuple[dict[int, int], set[str], int]:
    """Latest version of every bucket, the files already merged, and the last version number."""
    manifest = _read_manifest(spark, table_dir, n_buckets)
    latest = {b: row["version"] for row in manifest for b in row["buckets"]}
    return latest, {r["file_name"] for r in manifest}, max([r["version"] for r in manifest], default=0)


def _bucket_parts(manifest: list) -> dict[int, list[tuple[int, int]]]:
    """The parts that make up every bucket, oldest first: the version that wrote each, and how many merges it spans.

    A manifest row without spans comes from a table whose merges rewrote whole buckets.
    """
    parts: dict[int, list[tuple[int, int]]] = {}
    for row in manifest:
        for i, b in enumerate(row["buckets"]):
            held = parts.setdefault(b, [])
            span = row["spans"][i] if row["spans"] else 1 + sum(s for _, s in held)
            replaced = span - 1
            while replaced > 0:
                replaced -= held.pop()[1]
            held.append((row["version"], span))
    return parts


def _totals_at(spark: SparkSession, table_dir: str, parts: list[tuple[int, int]]) -> DataFrame:
    """The written totals of ``(version, bucket)`` parts."""
    paths = [f"{table_dir}/totals/v={version}/bucket={b}" for version, b in parts]
    return spark.read.schema(TOTALS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], TOTALS_SCHEMA)


def _summed(totals: DataFrame, *keys: str) -> DataFrame:
    """One row per user and artist from those of several parts."""
    return totals.groupBy(*keys, "user", "artist").agg(
        F.sum("plays_total").alias("plays_total"), F.sum("n_lines").alias("n_lines"), F.max("last_file").alias("last_file"))


def merge_play_file(spark: SparkSession, lines: DataFrame, file_name: str, table_dir: str,
                    n_buckets: int = TOTAL_BUCKETS) -> bool:
    """Merge ``lines``, the canonical lines of one arrived file, into the totals table.

    A bucket is held in parts. The file's per-(user, artist) totals become a new part of
    each bucket they touch, joined with the latest parts that span no more merges than it does.
    So parts double in span, a bucket has few of them, and a row is rewritten
    once per doubling instead of with every file.

    Parts are written as version v+1 and then ``(file_name, v+1, buckets, spans)`` is
    appended to the manifest. Readers take only the parts listed there, so a stop before
    the manifest row leaves the table as it was. A file already in the
    manifest is skipped: loading it again or resuming never double counts.
    Returns True if merged.
    """
    manifest = _read_manifest(spark, table_dir, n_buckets)
    if file_name in {r["file_name"] for r in manifest}:
        return False
    version = max([r["version"] for r in manifest], default=0) + 1
    bucket = F.pmod(F.xxhash64(F.col("user")), F.lit(n_buckets)).cast("int").alias("bucket")
    new = lines.groupBy("user", "artist").agg(
        F.sum("plays").cast("bigint").alias("plays_total"), F.count(F.lit(1)).alias("n_lines"),
        F.lit(file_name).alias("last_file")).select(bucket, "*").persist()
    try:
        touched = sorted(r["bucket"] for r in new.select("bucket").distinct().collect())
        parts, spans, joined = _bucket_parts(manifest), [], []
        for b in touched:
            held, span = parts.get(b, []), 1
            while held and held[-1][1] <= span:
                earlier, merges = held.pop()
                joined.append((earlier, b))
                span += merges
            spans.append(span)
        merged = new if not joined else _summed(new.unionByName(_totals_at(spark, table_dir, joined).select(bucket, "*")), "bucket")
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table_dir}/totals/v={version}")
    finally:
        new.unpersist()
    (spark.createDataFrame([(file_name, version, touched, n_buckets, spans)], MANIFEST_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{table_dir}/manifest"))
    return True


def current_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained totals: the parts of every bucket, added up."""
    parts = _bucket_parts(_read_manifest(spark, table_dir))
    return _summed(_totals_at(spark, table_dir, [(version, b) for b, held in parts.items() for version, _ in held])).select(
        "user", "artist", "plays_total", "n_lines", "last_file")


def run_upsert_play_totals(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every play file, one at a time in file-name order, into maintained totals.

    The canonical lines are first dealt out by file, in one pass, so that a merge reads only its own file.
    """
    table_dir = table_dir or new_run_dir(spark, "upsert_play_totals")
    raw = load_play_log(spark, base_dir)
    files = [r["file_name"] for r in raw.select("file_name").distinct().orderBy("file_name").collect()]
    arrived = new_run_dir(spark, "arrived_play_files")
    numbers = F.broadcast(spark.createDataFrame(list(zip(files, range(len(files)))), "file_name string, file int"))
    lines = SP.canonical_lines(raw, load_aliases(spark, base_dir), ("file_name",)).join(numbers, "file_name")
    # in ranges, so that a large file is spread over tasks and a task writes few small ones
    lines.select("file", *SP.CANONICAL_COLUMNS).repartitionByRange("file", "line_id").write.partitionBy("file").parquet(arrived)
    for i, name in enumerate(files):
        own = _read_or_empty(spark, f"{arrived}/file={i}", "line_id bigint, user int, artist int, plays int")
        merge_play_file(spark, own, name, table_dir)
    return current_totals(spark, table_dir)
