"""Scoring ratings with a factor model and measuring its error.

Scoring is two equi-joins (ratings to user vectors, then to movie vectors) and an
unrolled dot product. Pairs whose user or movie has no vector drop out of the inner
joins (cold start). Spark chooses the join strategy; with adaptive execution a factor
table is broadcast only when its measured size is under the broadcast threshold, and a
popular movie's skewed partition is split by the skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.vectors import DEFAULT_RANK, dot, squared_norm
from ratingkit.operators.factors import movie_vectors, user_vectors

# Tolerance within which two models' errors are taken to agree.
AGREEMENT_TOLERANCE = 0.05

# Regularization of the ALS objective.
DEFAULT_REG = 0.01


def with_vectors(ratings: DataFrame, users: DataFrame, movies: DataFrame, how: str = "inner") -> DataFrame:
    """Ratings joined to ``user_vec`` and ``movie_vec``."""
    return ratings.join(users, "user_id", how).join(movies, "movie_id", how)


def predict(pairs: DataFrame, users: DataFrame, movies: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """Pairs with ``prediction`` (DOUBLE, unclipped); pairs without both vectors are dropped."""
    joined = with_vectors(pairs, users, movies)
    keep = [c for c in pairs.columns]
    return joined.select(*keep, dot(F.col("user_vec"), F.col("movie_vec"), rank).alias("prediction"))


def squared_errors(scored: DataFrame) -> DataFrame:
    """Add ``err = rating - prediction`` and ``sq_err``."""
    err = F.col("rating") - F.col("prediction")
    return scored.withColumn("err", err).withColumn("sq_err", err * err)


def score(ratings: DataFrame, users: DataFrame, movies: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """``user_id, movie_id, rating, prediction, err, sq_err`` for every scorable rating."""
    scored = predict(ratings.select("user_id", "movie_id", "rating"), users, movies, rank)
    return squared_errors(scored).select("user_id", "movie_id", "rating", "prediction", "err", "sq_err")


def mean_squared_error(scored: DataFrame) -> DataFrame:
    """One row: ``mse`` (NULL when nothing is scored) and ``n``."""
    return scored.agg(F.avg("sq_err").alias("mse"), F.count(F.lit(1)).alias("n"))


def pairwise_mse(scored: DataFrame) -> DataFrame:
    """Error counted once per rating and with join weighting of repeated keys.

    A key with ``k`` ratings contributes each of its ``k`` squared errors ``k`` times when
    ratings are joined back to predictions by key. The per-key sums are combined map-side,
    so a hot key is never expanded to ``k^2`` rows.
    """
    per_key = scored.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("k"), F.sum("sq_err").alias("sse")
    )
    totals = per_key.agg(
        F.sum("k").alias("n_once"),
        F.sum("sse").alias("sse_once"),
        F.sum(F.col("k") * F.col("k")).alias("n_pairwise"),
        F.sum(F.col("k") * F.col("sse")).alias("sse_pairwise"),
    )
    return totals.select(
        F.coalesce(F.col("n_once"), F.lit(0)).cast("bigint").alias("n_once"),
        (F.col("sse_once") / F.col("n_once")).alias("mse_once"),
        F.coalesce(F.col("n_pairwise"), F.lit(0)).cast("bigint").alias("n_pairwise"),
        (F.col("sse_pairwise") / F.col("n_pairwise")).alias("mse_pairwise"),
    )


def model_mse_by_version(ratings: DataFrame, user_factors: DataFrame, movie_factors: DataFrame, rank: int = DEFAULT_RANK) -> DataFrame:
    """Per stored version present in both factor tables: ``model_version, n, mse``.

    All versions are scored in one plan: ratings join every version's user vector, then
    the movie vector of the same version; versions that score nothing keep a row with
    ``n = 0`` through a join with the (tiny) list of versions.
    """
    users = user_factors.select(F.col("user_id").cast("int").alias("user_id"), "model_version", F.col("features").alias("user_vec"))
    movies = movie_factors.select(F.col("movie_id").cast("int").alias("movie_id"), "model_version", F.col("features").alias("movie_vec"))
    scored = (
        ratings.select("user_id", "movie_id", "rating")
        .join(users, "user_id")
        .join(movies, ["movie_id", "model_version"])
        .withColumn("prediction", dot(F.col("user_vec"), F.col("movie_vec"), rank))
    )
    err2 = (F.col("rating") - F.col("prediction")) ** 2
    per_version = scored.groupBy("model_version").agg(F.count(F.lit(1)).alias("n"), F.avg(err2).alias("mse"))
    versions = user_factors.select("model_version").distinct().join(
        movie_factors.select("model_version").distinct(), "model_version"
    )
    return versions.join(per_version, "model_version", "left").select(
        "model_version", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "mse"
    )


def popularity_corrected_mse(
    ratings: DataFrame, user_factors: DataFrame, movie_factors: DataFrame, rank: int = DEFAULT_RANK
) -> DataFrame:
    """Per stored version: ``model_version, n, mse, corrected_mse, n_effective``.

    A rating weighs the inverse of its movie's chance of being rated, so that each movie has the
    same say. The chance is the movie's number of ratings over the number of users; the latter
    drops out of all results. ``n_effective`` equally weighted ratings would be as reliable.
    Errors are added up per movie before they meet the weights.
    """
    users = user_factors.select(F.col("user_id").cast("int").alias("user_id"), "model_version", F.col("features").alias("user_vec"))
    movies = movie_factors.select(F.col("movie_id").cast("int").alias("movie_id"), "model_version", F.col("features").alias("movie_vec"))
    err = F.col("rating") - dot(F.col("user_vec"), F.col("movie_vec"), rank)
    scored = ratings.select("user_id", "movie_id", "rating").join(users, "user_id").join(movies, ["movie_id", "model_version"])
    by_movie = scored.groupBy("model_version", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"))
    popularity = ratings.groupBy("movie_id").agg((1 / F.count(F.lit(1))).alias("w"))
    n, w, sse = F.col("n"), F.col("w"), F.col("sse")
    sums = by_movie.join(popularity, "movie_id").groupBy("model_version").agg(
        F.sum(n).alias("n"),
        (F.sum(sse) / F.sum(n)).alias("mse"),
        (F.sum(w * sse) / F.sum(w * n)).alias("corrected_mse"),
        (F.sum(w * n) * F.sum(w * n) / F.sum(w * w * n)).alias("n_effective"),
    )
    versions = user_factors.select("model_version").intersect(movie_factors.select("model_version"))
    return versions.join(sums, "model_version", "left").fillna(0, ["n"])


def model_versions(user_factors: DataFrame, movie_factors: DataFrame) -> list[int]:
    """Versions present in both factor tables (a handful of numbers, read on the driver)."""
    both = user_factors.select("model_version").distinct().join(
        movie_factors.select("model_version").distinct(), "model_version"
    )
    return sorted(int(r[0]) for r in both.collect())


def unscorable_ratings(ratings: DataFrame, user_factors: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """Per version and reason, ratings a model cannot score: ``no_user``, ``no_movie`` or ``neither``.

    Each id's versions are gathered into a short set (one entry per stored version), the
    ratings join those sets once, and every rating is then checked against every version
    with a narrow ``explode``; no rating is joined once per version.
    """
    versions = model_versions(user_factors, movie_factors)
    if not versions:
        spark = ratings.sparkSession
        return spark.createDataFrame([], "model_version bigint, reason string, n_ratings bigint, n_users bigint, n_movies bigint")
    user_sets = user_factors.groupBy(F.col("user_id").cast("int").alias("user_id")).agg(
        F.collect_set("model_version").alias("u_versions")
    )
    movie_sets = movie_factors.groupBy(F.col("movie_id").cast("int").alias("movie_id")).agg(
        F.collect_set("model_version").alias("m_versions")
    )
    joined = ratings.select("user_id", "movie_id").join(user_sets, "user_id", "left").join(movie_sets, "movie_id", "left")
    empty = F.array().cast("array<bigint>")
    per_version = joined.select(
        "user_id",
        "movie_id",
        F.coalesce("u_versions", empty).alias("u_versions"),
        F.coalesce("m_versions", empty).alias("m_versions"),
        F.explode(F.array(*[F.lit(v).cast("bigint") for v in versions])).alias("model_version"),
    )
    has_user = F.array_contains("u_versions", F.col("model_version"))
    has_movie = F.array_contains("m_versions", F.col("model_version"))
    reason = (
        F.when(~has_user & ~has_movie, F.lit("neither"))
        .when(~has_user, F.lit("no_user"))
        .when(~has_movie, F.lit("no_movie"))
    )
    classified = per_version.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return classified.groupBy("model_version", "reason").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
    )


def objective(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    reg: float = DEFAULT_REG,
    rank: int | None = DEFAULT_RANK,
) -> DataFrame:
    """The ALS objective over scorable ratings: ``n, sse, penalty, objective``.

    ``penalty = reg * sum over ratings of (|w_u|^2 + |h_i|^2)``: each vector's squared
    length counts once per rating it scores, the weighting that ALS-WR minimizes.
    """
    joined = with_vectors(ratings.select("user_id", "movie_id", "rating"), users, movies)
    u, m = F.col("user_vec"), F.col("movie_vec")
    err = F.col("rating") - dot(u, m, rank)
    sums = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.sum(squared_norm(u, rank) + squared_norm(m, rank)).alias("_norms"),
    )
    return sums.select(
        "n",
        F.coalesce(F.col("sse"), F.lit(0.0)).alias("sse"),
        (F.lit(reg) * F.coalesce(F.col("_norms"), F.lit(0.0))).alias("penalty"),
    ).withColumn("objective", F.col("sse") + F.col("penalty"))


def compare_versions(
    ratings: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
    version_a: int,
    version_b: int,
    tolerance: float = AGREEMENT_TOLERANCE,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Errors of two versions on the ratings both can score, and whether they agree.

    ``model_a, model_b, n, mse_a, mse_b, abs_diff, agree``. Each id's two vectors are
    paired first, so the ratings are joined once per side rather than once per version.
    """
    users = user_vectors(user_factors, version_a, "ua").join(user_vectors(user_factors, version_b, "ub"), "user_id")
    movies = movie_vectors(movie_factors, version_a, "ma").join(movie_vectors(movie_factors, version_b, "mb"), "movie_id")
    joined = ratings.select("user_id", "movie_id", "rating").join(users, "user_id").join(movies, "movie_id")
    r = F.col("rating")
    err_a = r - dot(F.col("ua"), F.col("ma"), rank)
    err_b = r - dot(F.col("ub"), F.col("mb"), rank)
    stats = joined.agg(
        F.count(F.lit(1)).alias("n"), F.avg(err_a * err_a).alias("mse_a"), F.avg(err_b * err_b).alias("mse_b")
    )
    diff = F.abs(F.col("mse_a") - F.col("mse_b"))
    return stats.select(
        F.lit(version_a).cast("bigint").alias("model_a"),
        F.lit(version_b).cast("bigint").alias("model_b"),
        "n",
        "mse_a",
        "mse_b",
        diff.alias("abs_diff"),
        (diff <= F.lit(tolerance)).alias("agree"),
    )


ACTIVITY_BUCKETS = (("1-9", 1, 9), ("10-49", 10, 49), ("50-199", 50, 199), ("200+", 200, None))


def activity_bucket(n):
    """Bucket label of a user's rating count."""
    expr = None
    for label, low, high in ACTIVITY_BUCKETS:
        cond = n >= low if high is None else (n >= low) & (n <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def error_by_user_activity(current: DataFrame, scored: DataFrame) -> DataFrame:
    """Error per activity bucket; activity counts all current ratings of the user."""
    activity = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n_user"))
    tagged = scored.join(activity, "user_id").withColumn("bucket", activity_bucket(F.col("_n_user")))
    return tagged.groupBy("bucket").agg(
        F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n"), F.avg("sq_err").alias("mse")
    )


def error_by_movie(scored: DataFrame) -> DataFrame:
    """Per movie: ``n, mse, mean_rating, mean_prediction``."""
    return scored.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("sq_err").alias("mse"),
        F.avg("rating").alias("mean_rating"),
        F.avg("prediction").alias("mean_prediction"),
    )


def error_by_star_value(scored: DataFrame) -> DataFrame:
    """Per true star value: ``n, mse, mean_prediction, mean_err``."""
    return scored.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("sq_err").alias("mse"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("err").alias("mean_err"),
    )
