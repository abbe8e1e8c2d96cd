"""Why a movie was recommended: the user's own rating that speaks most for it.

A user's solved vector is a sum over their ratings, ``sum_i r_i A^-1 h_i``, with ``A`` the
regularized Gram matrix of the half-step in :mod:`ratingkit.operators.solve`. The predicted
stars of a movie ``c`` therefore split into one contribution per rating, ``r_i h_c^T A^-1 h_i``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.vectors import DEFAULT_RANK, dot, to_double_array
from ratingkit.operators.scoring import DEFAULT_REG
from ratingkit.operators.solve import normal_equations, system_solver


def explain_lists(
    lists: DataFrame, ratings: DataFrame, movie_vecs: DataFrame, reg: float = DEFAULT_REG, rank: int = DEFAULT_RANK
) -> DataFrame:
    """``user_id, position, movie_id`` of each listed movie with the rating that contributes most to it.

    ``lists``: ``user_id, position, movie_id``; ``ratings``: current ratings; ``movie_vecs``:
    ``movie_id, vec``. ``A^-1 h_c`` is solved once per listed movie, after which each rating
    costs a dot product for every entry of its user's list, and no ratings are gathered. Of equal
    contributions the smaller movie id is named. Users without usable ratings get nulls.
    """
    equations = normal_equations(ratings, movie_vecs, "user_id", "movie_id", rank)
    listed = lists.select("user_id", "position", "movie_id").join(movie_vecs.select("movie_id", "vec"), "movie_id")
    solve = system_solver(rank, reg)
    directions = listed.join(equations, "user_id").select(
        "user_id", "position", solve("gram", to_double_array(F.col("vec"), rank), "n_ratings").alias("direction")
    )
    rated = ratings.select("user_id", "movie_id", "rating").join(movie_vecs.select("movie_id", "vec"), "movie_id")
    contribution = F.col("rating") * dot(F.col("direction"), F.col("vec"), rank)
    best = rated.join(directions, "user_id").groupBy("user_id", "position").agg(
        F.max(F.struct(contribution.alias("contribution"), (-F.col("movie_id")).alias("minus_id"), "rating")).alias("best")
    )
    return lists.select("user_id", "position", "movie_id").join(best, ["user_id", "position"], "left").select(
        "user_id",
        "position",
        "movie_id",
        (-F.col("best.minus_id")).alias("because_movie_id"),
        F.col("best.rating").alias("because_rating"),
        F.col("best.contribution").alias("contribution"),
    )
