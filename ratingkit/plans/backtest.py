"""Tests of models against what users did after training: list backtests and the release gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.operators import events as ev
from ratingkit.operators import scoring as sc
from ratingkit.operators.als import AlsSettings, factor_tables, fit_als, score_with_model
from ratingkit.plans.recommend import DEFAULT_K, recommend_movies
from ratingkit.plans.workspace import cut_lineage

PAIR = ["user_id", "movie_id"]


def known_and_later(rating_log: DataFrame, movies: DataFrame, instants: list[Column]) -> list[tuple[DataFrame, DataFrame]]:
    """For each instant: ``user_id, movie_id, rating`` as of then, and the current ratings of other pairs since then.

    The log is reduced once, to the latest event of each pair overall and before each instant.
    """
    event = F.struct("rated_at", "rating_id", "rating")
    before = [F.max(F.when(F.col("rated_at") < at, event)).alias(f"before{i}") for i, at in enumerate(instants)]
    latest = ev.row_valid_events(rating_log).groupBy(*PAIR).agg(F.max(event).alias("last"), *before)
    stars = [F.col(f"before{i}.rating").alias(f"known{i}") for i in range(len(instants))]
    stored = cut_lineage(ev.in_catalog(latest, movies).select(*PAIR, "last.rating", "last.rated_at", *stars))
    found = []
    for i, at in enumerate(instants):
        known = F.col(f"known{i}")
        later = known.isNull() & F.col("rating").isNotNull() & (F.col("rated_at") >= at)
        found.append((stored.where(known.isNotNull()).select(*PAIR, known.alias("rating")), stored.where(later).select(*PAIR, "rating")))
    return found


def popularity_ranks(movie_ids: DataFrame, known: DataFrame) -> DataFrame:
    """``movie_id, rank`` from 0, by number of known ratings, then by smaller id.

    The rank is the place within a range-sorted partition plus the rows of the partitions
    before, so no task sorts the whole catalog.
    """
    counts = known.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    ordered = movie_ids.join(counts, "movie_id", "left").orderBy(F.coalesce("n", F.lit(0)).desc(), "movie_id")
    # The id of a row is its partition's number, shifted by 33 bits, plus its place there.
    placed = cut_lineage(ordered.select("movie_id", F.monotonically_increasing_id().alias("place")))
    parts = placed.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), F.shiftright("place", 33) == F.col("part")).select(
        "movie_id", (F.col("start") + within).alias("rank")
    )


def in_popular_list(later: DataFrame, known: DataFrame, ranks: DataFrame, k: int) -> DataFrame:
    """``user_id, movie_id`` of the later movies among the user's ``k`` most popular ones not known.

    A movie is in that list if fewer than ``k`` movies rank above it once the user's known
    ones are left out, which a running count per user tells without making the lists.
    """
    both = later.select(*PAIR, F.lit(0).alias("known")).unionByName(known.select(*PAIR, F.lit(1).alias("known")))
    above = F.sum("known").over(Window.partitionBy("user_id").orderBy("rank"))
    counted = both.join(ranks, "movie_id").withColumn("above", F.col("rank") - above)
    return counted.where((F.col("known") == 0) & (F.col("above") < k)).select(*PAIR)


def backtest_lists(
    known: DataFrame, later: DataFrame, user_vecs: DataFrame, movie_vecs: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Hits of a model's top-k lists as of an instant, and of lists of the most-rated movies.

    ``known`` and ``later`` are the ratings of :func:`known_and_later` for that instant. One row for each
    ``method``, none if no user of the model rated a new movie later. A hit is a listed later movie.
    """
    later = later.join(user_vecs.select("user_id"), "user_id", "left_semi")
    users = cut_lineage(user_vecs.join(later.select("user_id").distinct(), "user_id", "left_semi"))
    listed = recommend_movies(users, movie_vecs, k, rated=known).select(*PAIR, F.lit("model").alias("method"))
    ranks = popularity_ranks(movie_vecs.select("movie_id"), known)
    own = known.join(users.select("user_id"), "user_id", "left_semi")
    popular = in_popular_list(later, own, ranks, k).withColumn("method", F.lit("popular"))
    hits = later.join(listed.unionByName(popular), PAIR).groupBy("method", "user_id").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("rating").alias("stars")
    )
    methods = F.explode(F.array(F.lit("model"), F.lit("popular"))).alias("method")
    totals = later.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_later")).select("user_id", "n_later", methods)
    per_user = totals.join(hits, ["method", "user_id"], "left").withColumn("hits", F.coalesce("hits", F.lit(0)))
    return per_user.groupBy("method").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("hits").alias("n_hits"),
        F.avg(F.col("hits") / k).alias("precision"),
        F.avg(F.col("hits") / F.col("n_later")).alias("recall"),
        F.try_divide(F.sum("stars"), F.sum("hits")).alias("mean_rating"),
    )


def fit_for_release(
    rating_log: DataFrame,
    movies: DataFrame,
    serving_users: DataFrame,
    serving_movies: DataFrame,
    cutoff: Column,
    settings: AlsSettings,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit on the ratings before ``cutoff`` and compare with the serving model on later ones.

    Returns one row ``n_train, n_test, mse_train, mse_new, mse_serving, accepted`` and the new
    ``(user_id, vec)`` and ``(movie_id, vec)``. Only ratings that both models can score are
    tested; without any, the new model isn't accepted.
    """
    [(train, test)] = known_and_later(rating_log, movies, [cutoff])
    for side, serving in (("user_id", serving_users), ("movie_id", serving_movies)):
        test = test.join(train.select(side).distinct(), side, "left_semi").join(serving.select(side), side, "left_semi")
    test = cut_lineage(test)
    model = fit_als(train, settings)
    fitted = sc.mean_squared_error(score_with_model(train, model)).first()
    new = sc.mean_squared_error(score_with_model(test, model)).first()
    serving = sc.mean_squared_error(
        sc.score(test, serving_users.withColumnRenamed("vec", "user_vec"), serving_movies.withColumnRenamed("vec", "movie_vec"))
    ).first()
    accepted = new["n"] > 0 and new["mse"] <= serving["mse"]
    report = rating_log.sparkSession.createDataFrame(
        [(fitted["n"], new["n"], fitted["mse"], new["mse"], serving["mse"], accepted)],
        "n_train bigint, n_test bigint, mse_train double, mse_new double, mse_serving double, accepted boolean",
    )
    return report, *factor_tables(model)
