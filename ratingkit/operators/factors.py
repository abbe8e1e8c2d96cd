"""Stored factor models: vectors by version, long form and drift between versions.

A stored model version is a pair of tables, user vectors and movie vectors, keyed by id
and ``model_version``. A prediction is the dot product of a user's and a movie's vectors
of the same version. Filters on ``model_version`` are pushed into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.vectors import DEFAULT_RANK, cosine, norm, squared_distance

# Stored model versions of the rating site.
CURRENT_VERSION = 20261101
PREVIOUS_VERSION = 20260601


def version_vectors(factors: DataFrame, id_col: str, version: int, name: str = "features") -> DataFrame:
    """The vectors of one model version: ``id_col INT, <name>``.

    A factor table holds one row per id and version, so no de-duplication is needed.
    """
    return factors.where(F.col("model_version") == F.lit(version)).select(
        F.col(id_col).cast("int").alias(id_col), F.col("features").alias(name)
    )


def user_vectors(user_factors: DataFrame, version: int, name: str = "user_vec") -> DataFrame:
    """``user_id, <name>`` for model version ``version``."""
    return version_vectors(user_factors, "user_id", version, name)


def movie_vectors(movie_factors: DataFrame, version: int, name: str = "movie_vec") -> DataFrame:
    """``movie_id, <name>`` for model version ``version``."""
    return version_vectors(movie_factors, "movie_id", version, name)


def long_form(vectors: DataFrame, id_col: str, side: str, vec_col: str = "features") -> DataFrame:
    """One row per vector element: ``side, id, dim (0-based), value DOUBLE``."""
    return vectors.select(
        F.lit(side).alias("side"),
        F.col(id_col).cast("int").alias("id"),
        F.posexplode(vec_col).alias("dim", "value"),
    ).select("side", "id", F.col("dim").cast("int").alias("dim"), F.col("value").cast("double").alias("value"))


def factor_tables_long(user_factors: DataFrame, movie_factors: DataFrame, version: int) -> DataFrame:
    """Both factor matrices of ``version`` in long form."""
    users = user_factors.where(F.col("model_version") == F.lit(version))
    movies = movie_factors.where(F.col("model_version") == F.lit(version))
    return long_form(users, "user_id", "user").unionByName(long_form(movies, "movie_id", "movie"))


def drift(vectors_a: DataFrame, vectors_b: DataFrame, id_col: str, side: str, rank: int = DEFAULT_RANK) -> DataFrame:
    """How far each id's vector moved: ``side, id, distance, cosine, norm_a, norm_b``."""
    a = vectors_a.select(F.col(id_col).alias("id"), F.col(vectors_a.columns[1]).alias("va"))
    b = vectors_b.select(F.col(id_col).alias("id"), F.col(vectors_b.columns[1]).alias("vb"))
    both = a.join(b, "id")
    va, vb = F.col("va"), F.col("vb")
    return both.select(
        F.lit(side).alias("side"),
        F.col("id").cast("int").alias("id"),
        F.sqrt(squared_distance(va, vb, rank)).alias("distance"),
        cosine(va, vb, rank).alias("cosine"),
        norm(va, rank).alias("norm_a"),
        norm(vb, rank).alias("norm_b"),
    )


def drift_between_versions(
    user_factors: DataFrame,
    movie_factors: DataFrame,
    version_a: int = PREVIOUS_VERSION,
    version_b: int = CURRENT_VERSION,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Drift of every user and movie vector present in both versions."""
    users = drift(
        user_vectors(user_factors, version_a), user_vectors(user_factors, version_b), "user_id", "user", rank
    )
    movies = drift(
        movie_vectors(movie_factors, version_a), movie_vectors(movie_factors, version_b), "movie_id", "movie", rank
    )
    return users.unionByName(movies)
