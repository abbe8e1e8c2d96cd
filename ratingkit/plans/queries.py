"""Named jobs over a folder of rating tables.

Each function takes a session and the folder holding the Parquet tables
(``rating_log``, ``rating_lines``, ``movies``, ``user_factors``, ``movie_factors``),
runs one job with its standard parameters, and returns its result as a DataFrame.
Jobs that maintain tables write them under the session's output folder
(:mod:`ratingkit.plans.workspace`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.functions.vectors import DEFAULT_RANK
from ratingkit.operators import events as ev
from ratingkit.operators import factors as fac
from ratingkit.operators import scoring as sc
from ratingkit.operators import solve as sol
from ratingkit.operators.activity import active_by_day, daily_summaries
from ratingkit.operators.also_liked import also_liked
from ratingkit.operators.dense_core import dense_core
from ratingkit.operators.explain import explain_lists
from ratingkit.operators.resample import compare_with_interval
from ratingkit.plans import backtest, combine, ingest, recommend, user_vectors
from ratingkit.plans.workspace import cut_lineage, lasting_dir, new_run_dir
from ratingkit.plans.writes import write_table
from ratingkit.sources.tables import Tables

V = fac.CURRENT_VERSION
K = recommend.DEFAULT_K
REG = sc.DEFAULT_REG

# Users who rated at or after this instant count as recent raters.
RECENT_CUTOFF = "2026-12-01 00:00:00+00:00"


def _t(spark: SparkSession, sf_dir: str) -> Tables:
    return Tables(spark, sf_dir)


def _current(t: Tables) -> DataFrame:
    return ev.current_ratings(t.rating_log, t.movies)


def _vectors(t: Tables, version: int = V):
    users = fac.user_vectors(t.user_factors, version, "vec")
    movies = fac.movie_vectors(t.movie_factors, version, "vec")
    return users, movies


def _score(t: Tables, version: int = V) -> DataFrame:
    users, movies = _vectors(t, version)
    return sc.score(
        _current(t), users.withColumnRenamed("vec", "user_vec"), movies.withColumnRenamed("vec", "movie_vec")
    )


# --- events and current ratings -------------------------------------------------


def validate_rating_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected events, once each, with the first failing check, written as the quarantine table.

    Only rejected rows are de-duplicated and written; the valid majority is filtered out
    right after classification.
    """
    t = _t(spark, sf_dir)
    return write_table(ev.rejected_events(t.rating_log, t.movies), new_run_dir(spark, "event_quarantine"))


def clean_rating_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The clean event table (written together with its quarantine)."""
    t = _t(spark, sf_dir)
    clean, _ = ingest.write_event_tables(t.rating_log, t.movies, new_run_dir(spark, "events"))
    return clean


def current_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each user's current stars per movie."""
    return _current(_t(spark, sf_dir))


def clean_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The display catalog, written as a table."""
    t = _t(spark, sf_dir)
    return write_table(ingest.clean_catalog(t.movies), new_run_dir(spark, "clean_movies"))


# --- export lines ---------------------------------------------------------------


def ingest_rating_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parsed export lines (written with the line quarantine)."""
    t = _t(spark, sf_dir)
    ratings, _ = ingest.write_line_tables(t.rating_lines, new_run_dir(spark, "lines"))
    return ratings


def prepare_ratings_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw exports cut to headerless three-field lines, one text output per file."""
    t = _t(spark, sf_dir)
    return ingest.write_export_files(t.rating_lines, new_run_dir(spark, "export_files"))


def export_training_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current ratings written as ``user,movie,stars`` text lines."""
    t = _t(spark, sf_dir)
    return ingest.write_training_csv(_current(t), new_run_dir(spark, "training_csv"))


# --- profiles, samples and splits of current ratings -----------------------------


def active_raters_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Users and movies active in the 30 days up to each day, from a table of daily summaries."""
    t = _t(spark, sf_dir)
    rated = ev.clean_events(t.rating_log, t.movies).where(F.col("rating").isNotNull())
    return active_by_day(write_table(daily_summaries(rated), new_run_dir(spark, "daily_activity")))


def dense_rating_core(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current ratings of users and movies with at least ten ratings among each other, written as a table."""
    return write_table(dense_core(_current(_t(spark, sf_dir)), 10), new_run_dir(spark, "dense_core"))


# --- stored models ---------------------------------------------------------------


def factor_tables_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return fac.factor_tables_long(t.user_factors, t.movie_factors, V)


def factor_drift_between_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return fac.drift_between_versions(t.user_factors, t.movie_factors, fac.PREVIOUS_VERSION, fac.CURRENT_VERSION)


def predict_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    users, movies = _vectors(t)
    pairs = _current(t).select("user_id", "movie_id")
    return sc.predict(pairs, users.withColumnRenamed("vec", "user_vec"), movies.withColumnRenamed("vec", "movie_vec"))


def score_current_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scored current ratings, written as a table."""
    return write_table(_score(_t(spark, sf_dir)), new_run_dir(spark, "scored"))


def model_mse(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return sc.model_mse_by_version(_current(t), t.user_factors, t.movie_factors)


def unscorable_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return sc.unscorable_ratings(_current(t), t.user_factors, t.movie_factors)


def als_objective(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    users, movies = _vectors(t)
    obj = sc.objective(
        _current(t), users.withColumnRenamed("vec", "user_vec"), movies.withColumnRenamed("vec", "movie_vec"), REG
    )
    return obj.select(F.lit(V).cast("bigint").alias("model_version"), "*")


def compare_model_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return sc.compare_versions(_current(t), t.user_factors, t.movie_factors, fac.PREVIOUS_VERSION, fac.CURRENT_VERSION)


def compare_models_with_interval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The difference of two stored models' errors with a 95% interval from resampled ratings."""
    t = _t(spark, sf_dir)
    return compare_with_interval(_current(t), t.user_factors, t.movie_factors, fac.PREVIOUS_VERSION, fac.CURRENT_VERSION)


def popularity_corrected_mse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Error of each stored model if every movie had the same say."""
    t = _t(spark, sf_dir)
    return sc.popularity_corrected_mse(cut_lineage(_current(t)), t.user_factors, t.movie_factors)


def error_by_user_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    return sc.error_by_user_activity(_current(t), _score(t))


def error_by_movie(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sc.error_by_movie(_score(_t(spark, sf_dir)))


def error_by_star_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sc.error_by_star_value(_score(_t(spark, sf_dir)))


# --- recommendations -------------------------------------------------------------


def recommend_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top-k unrated movies per user, written as the recommendations table, clustered by user."""
    t = _t(spark, sf_dir)
    users, movies = _vectors(t)
    lists = recommend.recommend_movies(users, movies, K, rated=_current(t))
    table = recommend.lists_table(spark, lasting_dir(spark, "recommendations", sf_dir))
    table.commit(recommend.clustered(lists))
    return table.read()


def recommend_top_k_with_rated(spark: SparkSession, sf_dir: str) -> DataFrame:
    users, movies = _vectors(_t(spark, sf_dir))
    return recommend.recommend_movies(users, movies, K)


def recommend_top_k_with_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top-k lists with catalog titles and genres, written as a display table."""
    t = _t(spark, sf_dir)
    users, movies = _vectors(t)
    lists = recommend.recommend_movies(users, movies, K, rated=_current(t))
    display = recommend.clustered(recommend.with_titles(lists, t.movies))
    return write_table(display, new_run_dir(spark, "recommendations_display"))


def recommend_for_recent_raters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refreshed lists of users with a clean event ingested at or after the cutoff.

    The refreshed lists replace those users' lists in the recommendations table, whose
    other lists are kept; the rows returned are the refreshed users' lists.
    """
    t = _t(spark, sf_dir)
    users, movies = _vectors(t)
    clean = ev.in_catalog(ev.row_valid_events(t.rating_log), t.movies)
    recent = clean.where(F.col("ingested_at") >= F.to_timestamp(F.lit(RECENT_CUTOFF))).select("user_id").distinct()
    refreshed = cut_lineage(users.join(recent, "user_id"))
    lists = cut_lineage(recommend.recommend_movies(refreshed, movies, K, rated=_current(t)))
    table = recommend.lists_table(spark, lasting_dir(spark, "recommendations", sf_dir))
    recommend.replace_lists(table, lists, refreshed)
    return lists


def recommend_diversity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coverage, concentration and popularity bias of every stored model's top-k lists."""
    t = _t(spark, sf_dir)
    current = cut_lineage(_current(t).select("user_id", "movie_id"))
    both = t.user_factors.select("model_version").intersect(t.movie_factors.select("model_version"))
    lists = spark.createDataFrame([], "model_version bigint, user_id int, movie_id int")
    for version in sorted(r["model_version"] for r in both.collect()):
        own = recommend.recommend_movies(*_vectors(t, version), K, rated=current)
        lists = lists.unionByName(own.select(F.lit(version).cast("bigint").alias("model_version"), "user_id", "movie_id"))
    return recommend.diversity_report(cut_lineage(lists), current, t.movies)


def explain_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every recommended movie, the user's own rating that speaks most for it."""
    t = _t(spark, sf_dir)
    users, movies = _vectors(t)
    current = cut_lineage(_current(t).select("user_id", "movie_id", "rating"))
    lists = cut_lineage(recommend.recommend_movies(users, movies, K, rated=current))
    return explain_lists(lists, current, movies, REG, DEFAULT_RANK)


def backtest_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stored model's top-k lists as of its training time, measured by what users rated later."""
    t = _t(spark, sf_dir)
    trained = t.user_factors.groupBy("model_version").agg(F.unix_micros(F.min("trained_at")).alias("at"))
    versions = trained.join(t.movie_factors.select("model_version").distinct(), "model_version", "left_semi").collect()
    columns = "method string, n_users bigint, n_hits bigint, precision double, recall double, mean_rating double"
    report = spark.createDataFrame([], f"model_version bigint, {columns}")
    versions = sorted(map(tuple, versions))
    ratings = backtest.known_and_later(t.rating_log, t.movies, [F.timestamp_micros(F.lit(at)) for _, at in versions])
    for (version, _), (known, later) in zip(versions, ratings):
        own = backtest.backtest_lists(known, later, *_vectors(t, version), K)
        report = report.unionByName(own.withColumn("model_version", F.lit(version).cast("bigint")))
    return report


def recommend_users_for_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    users, movies = _vectors(t)
    return recommend.recommend_users(users, movies, K, rated=_current(t))


def similar_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, movies = _vectors(_t(spark, sf_dir))
    return recommend.similar_movies(movies, K)


def also_liked_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each movie the ten that its fans also like, from ratings alone."""
    return also_liked(_current(_t(spark, sf_dir)), K)


def approx_recommend_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top-k unrated movies per user by an inverted-file search over movie clusters."""
    t = _t(spark, sf_dir)
    users, movies = _vectors(t)
    return recommend.recommend_movies_approx(users, movies, K, rated=_current(t))


# --- solving vectors without retraining ------------------------------------------


def refresh_user_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    _, movies = _vectors(t)
    return sol.solve_users(_current(t), movies, REG, DEFAULT_RANK)


def solve_movie_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    users, _ = _vectors(t)
    return sol.solve_movies(_current(t), users, REG, DEFAULT_RANK)


def update_user_factors_daily(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Every user's vector, kept current by days of arrival, and the day that last changed it.

    Applies the days up to the end of 2025, then the others. ``table`` is the folder that keeps
    the vectors; a run on one that exists goes on where the last one stopped.
    """
    t = _t(spark, sf_dir)
    _, movies = _vectors(t)
    table = table or new_run_dir(spark, "daily_user_vectors")
    clean = cut_lineage(ev.clean_events(t.rating_log, t.movies).drop("source"))
    user_vectors.apply_pending_days(clean, movies, table, MERGE_FIRST_RUN_UNTIL, REG, DEFAULT_RANK)
    return user_vectors.apply_pending_days(clean, movies, table, None, REG, DEFAULT_RANK)


def _fold_in(t: Tables) -> DataFrame:
    users, movies = _vectors(t)
    return sol.fold_in_users(_current(t), users, movies, REG, DEFAULT_RANK)


def fold_in_new_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vectors for users unknown to the stored model, written as a table of folded-in users."""

    t = _t(spark, sf_dir)
    folded = _fold_in(t).select("user_id", F.lit(V).cast("bigint").alias("model_version"), "features", "n_ratings")
    return write_table(folded, new_run_dir(spark, "folded_users"))


def recommend_for_new_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    _, movies = _vectors(t)
    folded = cut_lineage(_fold_in(t).select("user_id", F.col("features").alias("vec")))
    return recommend.recommend_movies(folded, movies, K, rated=_current(t))


def als_sweeps_from_stored_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _t(spark, sf_dir)
    _, movies = _vectors(t)
    users_out, movies_out = sol.als_sweeps(_current(t), movies, sweeps=5, reg=REG, rank=DEFAULT_RANK)
    return users_out.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), F.col("vec").alias("features")).unionByName(
        movies_out.select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"), F.col("vec").alias("features"))
    )


# --- both sources ----------------------------------------------------------------


def merge_exports_into_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest ratings of the event log and the text exports, written with a quarantine of what both may not add."""
    t = _t(spark, sf_dir)
    run = new_run_dir(spark, "combined_ratings")
    write_table(combine.rejected_rows(t.rating_log, t.movies, t.rating_lines), f"{run}/rejected")
    return write_table(combine.combine_ratings(t.rating_log, t.movies, t.rating_lines), f"{run}/ratings")


# --- maintained tables -----------------------------------------------------------

# Ingest day up to which the first catch-up run of the merge job applies batches.
MERGE_FIRST_RUN_UNTIL = "2025-12-31"


def merge_current_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current ratings maintained by merging daily ingest batches into a table.

    Runs the merge as a scheduler would: a catch-up run to the end of 2025, a repeated
    run that finds nothing new, then a run applying the remaining days.
    """
    from ratingkit.plans import merge

    t = _t(spark, sf_dir)
    run = new_run_dir(spark, "current_table")
    clean, _ = ingest.write_event_tables(t.rating_log, t.movies, f"{run}/events")
    table = f"{run}/current"
    merge.apply_pending_days(clean, table, until_day=MERGE_FIRST_RUN_UNTIL)
    merge.apply_pending_days(clean, table, until_day=MERGE_FIRST_RUN_UNTIL)
    return merge.apply_pending_days(clean, table)
