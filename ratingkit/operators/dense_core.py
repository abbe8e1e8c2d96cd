"""The dense core of the ratings, where every user and every movie has enough of them.

The core is what is left after users and movies with fewer than ``k`` ratings are dropped
again and again, since each drop may push others below ``k``. The ratings are stored once and
never rewritten. Each round counts what is left of one side, with sums combined on every
executor before the shuffle, and stores only the ids that it drops. Chains may be of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.plans.workspace import cut_lineage


def dense_core(ratings: DataFrame, k: int) -> DataFrame:
    """``user_id, movie_id, rating`` of the largest set in which each user and each movie has ``k`` ratings at least."""
    ratings = cut_lineage(ratings.select("user_id", "movie_id", "rating"))
    dropped = {side: ratings.select(side).limit(0) for side in ("user_id", "movie_id")}

    def left() -> DataFrame:
        return ratings.join(dropped["user_id"], "user_id", "left_anti").join(dropped["movie_id"], "movie_id", "left_anti")

    settled, side, other = 0, "user_id", "movie_id"
    # Both sides have to be found whole in a row.
    while settled < 2:
        few = left().groupBy(side).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < k).select(side)
        few = cut_lineage(few)
        settled = settled + 1 if few.isEmpty() else 0
        if settled == 0:
            dropped[side] = cut_lineage(dropped[side].union(few))
        side, other = other, side
    return left().select("user_id", "movie_id", "rating")
