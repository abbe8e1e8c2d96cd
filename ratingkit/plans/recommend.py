"""Recommendation jobs over factor vectors: top-k movies per user, users per movie, similar movies.

All lists come from the blocked exact top-k kernel in :mod:`ratingkit.operators.topk`;
excluded pairs (a user's rated movies) travel with the grid cell they fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.functions.text import strip_whitespace
from ratingkit.functions.vectors import DEFAULT_RANK, squared_norm
from ratingkit.operators.topk import top_k_inner_product
from ratingkit.plans.merge import SnapshotTable

DEFAULT_K = 10
LISTS_SCHEMA = "user_id int, position int, movie_id int, prediction double"
LIST_COLUMNS = ["user_id", "position", "movie_id", "prediction"]


def recommend_movies(
    user_vecs: DataFrame,
    movie_vecs: DataFrame,
    k: int = DEFAULT_K,
    rated: DataFrame | None = None,
) -> DataFrame:
    """Each user's ``k`` best movies by predicted stars: ``user_id, position, movie_id, prediction``.

    ``user_vecs``: ``user_id, vec``; ``movie_vecs``: ``movie_id, vec``; ``rated``:
    optional ``user_id, movie_id`` pairs left out of the candidates.
    """
    exclude = None
    if rated is not None:
        exclude = rated.select(F.col("user_id").alias("qid"), F.col("movie_id").alias("iid"))
    ranked = top_k_inner_product(
        user_vecs.select(F.col("user_id").alias("qid"), "vec"),
        movie_vecs.select(F.col("movie_id").alias("iid"), "vec"),
        k,
        exclude=exclude,
    )
    return ranked.select(
        F.col("qid").alias("user_id"), "position", F.col("iid").alias("movie_id"), F.col("score").alias("prediction")
    )


def recommend_movies_approx(
    user_vecs: DataFrame,
    movie_vecs: DataFrame,
    k: int = DEFAULT_K,
    rated: DataFrame | None = None,
    probes: int | None = None,
) -> DataFrame:
    """Approximate :func:`recommend_movies`: each user is scored against the movies of the
    clusters it probes only (see :mod:`ratingkit.operators.approx_topk`)."""
    from ratingkit.operators.approx_topk import approx_top_k_inner_product

    exclude = None
    if rated is not None:
        exclude = rated.select(F.col("user_id").alias("qid"), F.col("movie_id").alias("iid"))
    ranked = approx_top_k_inner_product(
        user_vecs.select(F.col("user_id").alias("qid"), "vec"),
        movie_vecs.select(F.col("movie_id").alias("iid"), "vec"),
        k,
        exclude=exclude,
        probes=probes,
    )
    return ranked.select(
        F.col("qid").alias("user_id"), "position", F.col("iid").alias("movie_id"), F.col("score").alias("prediction")
    )


def recommend_users(
    user_vecs: DataFrame,
    movie_vecs: DataFrame,
    k: int = DEFAULT_K,
    rated: DataFrame | None = None,
) -> DataFrame:
    """Each movie's ``k`` users with the highest predicted stars: ``movie_id, position, user_id, prediction``."""
    exclude = None
    if rated is not None:
        exclude = rated.select(F.col("movie_id").alias("qid"), F.col("user_id").alias("iid"))
    ranked = top_k_inner_product(
        movie_vecs.select(F.col("movie_id").alias("qid"), "vec"),
        user_vecs.select(F.col("user_id").alias("iid"), "vec"),
        k,
        exclude=exclude,
    )
    return ranked.select(
        F.col("qid").alias("movie_id"), "position", F.col("iid").alias("user_id"), F.col("score").alias("prediction")
    )


def similar_movies(movie_vecs: DataFrame, k: int = DEFAULT_K, rank: int = DEFAULT_RANK) -> DataFrame:
    """Each movie's ``k`` most similar movies by cosine: ``movie_id, position, similar_movie_id, similarity``.

    Movies whose vector has length zero have no direction and take no part.
    """
    usable = movie_vecs.where(squared_norm(F.col("vec"), rank) > 0)
    side = usable.select(F.col("movie_id").alias("id"), "vec")
    ranked = top_k_inner_product(
        side.withColumnRenamed("id", "qid"),
        side.withColumnRenamed("id", "iid"),
        k,
        exclude_self=True,
        normalize=True,
    )
    return ranked.select(
        F.col("qid").alias("movie_id"),
        "position",
        F.col("iid").alias("similar_movie_id"),
        F.col("score").alias("similarity"),
    )


def with_titles(lists: DataFrame, movies: DataFrame) -> DataFrame:
    """Recommendation rows with the catalog's trimmed title and stored genres (NULL if not in the catalog)."""
    catalog = movies.select(
        F.col("movie_id").cast("int").alias("movie_id"), strip_whitespace(F.col("title")).alias("title"), "genres"
    )
    return lists.join(catalog, "movie_id", "left").select(*LIST_COLUMNS, "title", "genres")


def clustered(lists: DataFrame, key: str = "user_id") -> DataFrame:
    """``lists`` laid out by ``key``, so that Parquet statistics let a lookup of one key skip all other files."""
    return lists.repartitionByRange(key).sortWithinPartitions(key, "position")


def lists_table(spark: SparkSession, path: str) -> SnapshotTable:
    """The recommendations table kept at ``path``."""
    return SnapshotTable(spark, path, LISTS_SCHEMA)


def replace_lists(table: SnapshotTable, new_lists: DataFrame, users: DataFrame) -> None:
    """Replace the lists of ``users`` by ``new_lists`` (dropped where they have none); all others stay as they are."""
    kept = table.read().join(users.select("user_id").distinct(), "user_id", "left_anti")
    table.commit(clustered(kept.select(*LIST_COLUMNS).unionByName(new_lists.select(*LIST_COLUMNS))))


def diversity_report(lists: DataFrame, current: DataFrame, movies: DataFrame) -> DataFrame:
    """How widely each model's lists spread over the catalog, and how popular the listed movies are.

    ``lists``: ``model_version, user_id, movie_id``. The Gini coefficient of the times each
    catalog movie is listed is summed over groups of movies listed equally often, of which
    there are few, so the catalog is never sorted as a whole.
    """
    catalog = movies.select(F.col("movie_id").cast("int").alias("movie_id"))
    popularity = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("popularity"))
    n, catalog_popularity = catalog.join(popularity, "movie_id", "left").agg(
        F.count(F.lit(1)), F.avg(F.coalesce("popularity", F.lit(0)))
    ).first()
    listed = lists.join(catalog, "movie_id", "left_semi")
    users = listed.groupBy("model_version").agg(F.count_distinct("user_id").alias("n_users"))
    times = listed.groupBy("model_version", "movie_id").agg(F.count(F.lit(1)).alias("times")).join(popularity, "movie_id", "left")
    alike = times.groupBy("model_version", "times").agg(
        F.count(F.lit(1)).alias("movies"), F.sum(F.col("times") * F.coalesce("popularity", F.lit(0))).alias("popularity")
    )
    # Movies listed more often than these; everything else in the catalog ranks below.
    above = Window.partitionBy("model_version").orderBy(F.desc("times")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = alike.withColumn("above", F.coalesce(F.sum("movies").over(above), F.lit(0)))
    spread = F.col("times").cast("double") * F.col("movies") * (n - 2 * F.col("above") - F.col("movies"))
    report = ranked.groupBy("model_version").agg(
        F.sum(F.col("times") * F.col("movies")).alias("n_listed"),
        F.sum("movies").alias("n_movies"),
        F.sum(spread).alias("spread"),
        F.sum("popularity").alias("popularity"),
    )
    return report.join(users, "model_version").select(
        F.col("model_version").cast("bigint").alias("model_version"),
        "n_users",
        "n_listed",
        "n_movies",
        (F.col("n_movies") / F.lit(n)).alias("coverage"),
        (F.col("spread") / (F.lit(n) * F.col("n_listed"))).alias("gini"),
        (F.col("popularity") / F.col("n_listed")).alias("mean_popularity"),
        F.lit(catalog_popularity).cast("double").alias("catalog_popularity"),
    )
