"""ALS half-steps as table jobs: solve one side's vectors with the other side fixed.

For an id ``u`` with ratings ``r_ui`` of items whose vectors ``h_i`` are fixed, the new
vector ``w`` minimizes ``sum_i (r_ui - w . h_i)^2 + reg * n_u * |w|^2`` (the ALS-WR
weighting Spark's ALS uses), i.e. it solves the normal equations

    (sum_i h_i h_i^T + reg * n_u * I) w = sum_i r_ui h_i.

The sums are ordinary grouped ``SUM`` aggregates over the joined ratings (one column per
upper-triangle Gram entry and per right-hand-side entry), computed with map-side partial
aggregation, so a user with millions of ratings is reduced on every executor before the
shuffle. Only the final rank x rank solve is Python: a pandas UDF that solves a whole
Arrow batch of small systems with one batched ``numpy.linalg.solve`` call.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.vectors import DEFAULT_RANK, element
from ratingkit.operators.rating_blocks import Model, RatingBlocks
from ratingkit.operators.scoring import DEFAULT_REG
from ratingkit.plans.workspace import cut_lineage


def system_solver(rank: int, reg: float):
    """A column function ``(gram, rhs, n)`` that solves ``(gram + reg * n * I) w = rhs`` for each row."""
    iu = np.triu_indices(rank)

    @F.pandas_udf("array<double>")
    def solve(gram: pd.Series, rhs: pd.Series, n: pd.Series) -> pd.Series:
        if len(gram) == 0:
            return pd.Series([], dtype=object)
        g = np.stack(gram.to_numpy()).astype(np.float64)
        b = np.stack(rhs.to_numpy()).astype(np.float64)
        a = np.zeros((len(g), rank, rank))
        a[:, iu[0], iu[1]] = g
        a[:, iu[1], iu[0]] = g
        a += (reg * n.to_numpy(dtype=np.float64))[:, None, None] * np.eye(rank)
        w = np.linalg.solve(a, b[:, :, None])[:, :, 0]
        return pd.Series(list(w))

    return solve


def normal_equations(
    ratings: DataFrame,
    fixed: DataFrame,
    solve_col: str,
    fixed_col: str,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Per ``solve_col`` id: the Gram sums, right-hand side and rating count.

    ``ratings`` has ``solve_col, fixed_col, rating``; ``fixed`` has ``fixed_col, vec``.
    Ratings whose fixed side has no vector drop out of the inner join.
    """
    joined = ratings.select(solve_col, fixed_col, "rating").join(fixed.select(fixed_col, "vec"), fixed_col)
    v = [element(F.col("vec"), i) for i in range(rank)]
    gram = [F.sum(v[i] * v[j]).alias(f"g{i}_{j}") for i in range(rank) for j in range(i, rank)]
    rhs = [F.sum(F.col("rating") * v[i]).alias(f"b{i}") for i in range(rank)]
    sums = joined.groupBy(solve_col).agg(F.count(F.lit(1)).alias("n_ratings"), *gram, *rhs)
    return sums.select(
        solve_col,
        "n_ratings",
        F.array(*[F.col(f"g{i}_{j}") for i in range(rank) for j in range(i, rank)]).alias("gram"),
        F.array(*[F.col(f"b{i}") for i in range(rank)]).alias("rhs"),
    )


def solve_side(
    ratings: DataFrame,
    fixed: DataFrame,
    solve_col: str,
    fixed_col: str,
    reg: float = DEFAULT_REG,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """One half-step: ``solve_col, features ARRAY<DOUBLE>, n_ratings`` for every id with a usable rating."""
    if reg <= 0:
        raise ValueError("reg must be positive so that every system has a unique solution")
    eq = normal_equations(ratings, fixed, solve_col, fixed_col, rank)
    solve = system_solver(rank, reg)
    return eq.select(solve_col, solve("gram", "rhs", "n_ratings").alias("features"), "n_ratings")


def solve_users(ratings: DataFrame, movie_vecs: DataFrame, reg: float = DEFAULT_REG, rank: int = DEFAULT_RANK) -> DataFrame:
    """User vectors from ratings with movie vectors (``movie_id, vec``) held fixed."""
    return solve_side(ratings, movie_vecs, "user_id", "movie_id", reg, rank)


def solve_movies(ratings: DataFrame, user_vecs: DataFrame, reg: float = DEFAULT_REG, rank: int = DEFAULT_RANK) -> DataFrame:
    """Movie vectors from ratings with user vectors (``user_id, vec``) held fixed."""
    return solve_side(ratings, user_vecs, "movie_id", "user_id", reg, rank)


def fold_in_users(
    ratings: DataFrame,
    known_users: DataFrame,
    movie_vecs: DataFrame,
    reg: float = DEFAULT_REG,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Vectors for users the model does not know, from their own ratings; known users get no row."""
    new_ratings = ratings.join(known_users.select("user_id"), "user_id", "left_anti")
    return solve_users(new_ratings, movie_vecs, reg, rank)


def als_sweeps(
    ratings: DataFrame,
    start_movie_vecs: DataFrame,
    sweeps: int,
    reg: float = DEFAULT_REG,
    rank: int = DEFAULT_RANK,
) -> tuple[DataFrame, DataFrame]:
    """Alternate ``sweeps`` times: all users from the movie vectors, then all movies from those users.

    The ratings stay in stored blocks (:mod:`ratingkit.operators.rating_blocks`), and each
    half-step's vectors are written down, so the plan of a step starts from stored vectors and a
    lost executor costs at most one half-step. Returns ``(user_vecs, movie_vecs)`` with columns
    ``<id>, vec``.
    """
    if reg <= 0:
        raise ValueError("reg must be positive so that every system has a unique solution")
    if not sweeps:
        return ratings.sparkSession.createDataFrame([], "user_id int, vec array<double>"), start_movie_vecs.select("movie_id", "vec")
    models = [Model(rank, reg)]
    stored = cut_lineage(ratings.select("user_id", "movie_id", "rating"))
    with RatingBlocks(stored, precise=True) as blocks:
        movies = blocks.start("movie_id", start_movie_vecs)
        for _ in range(sweeps):
            users = blocks.stored(blocks.solve("user_id", movies, models))
            movies = blocks.stored(blocks.solve("movie_id", users, models))
    return users.select(F.col("id").alias("user_id"), "vec"), movies.select(F.col("id").alias("movie_id"), "vec")
