"""Whether one model is better than another, with an interval from resampled ratings.

Drawing ratings with replacement gives each one a nearly Poisson distributed number of
copies. So one pass over the ratings is enough for all resamples: every rating gets a random
number of copies in each of them, drawn from a hash of its user and movie, and each task adds
up its share. Results don't depend on the order or partitioning of the ratings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.vectors import DEFAULT_RANK, dot
from ratingkit.operators.factors import movie_vectors, user_vectors

RESAMPLES = 400
# Ratings weighed in one vectorized step.
STEP = 1 << 16

# The chances of at most 0, 1, 2, ... copies, as parts of all 32-bit numbers.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]) * 2**32


def copies(keys: np.ndarray, resample: int) -> np.ndarray:
    """How often each rating, known by a 64-bit key, occurs in the resample of that number."""
    mixed = keys ^ np.uint64(resample * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_AT_MOST, (mixed >> np.uint64(32)).astype(np.float64), side="right")


def resampled_means(values: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """``resample, n, mean`` of ``value`` over ratings ``user_id, movie_id, value`` drawn with replacement.

    Resample 0 is the ratings as they are, each once; the others count from 1.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(resamples + 1, dtype=np.int64), np.zeros(resamples + 1)
        for batch in batches:
            keys, numbers = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            for start in range(0, len(keys), STEP):
                own, value = keys[start : start + STEP], numbers[start : start + STEP]
                n[0] += len(value)
                total[0] += value.sum()
                for i in range(1, resamples + 1):
                    weight = copies(own, i)
                    n[i] += weight.sum()
                    total[i] += weight @ value
        yield pa.RecordBatch.from_arrays([pa.array(range(resamples + 1), pa.int32()), pa.array(n), pa.array(total)], ["resample", "n", "total"])

    keyed = values.select(F.xxhash64("user_id", "movie_id"), F.col("value").cast("double"))
    sums = keyed.mapInArrow(add_up, "resample int, n bigint, total double").groupBy("resample")
    return sums.agg(F.sum("n").alias("n"), F.try_divide(F.sum("total"), F.sum("n")).alias("mean"))


def compare_with_interval(
    ratings: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
    version_a: int,
    version_b: int,
    resamples: int = RESAMPLES,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """``model_a, model_b, n, diff, low, high, differs`` over the ratings that both versions can score.

    ``diff`` is the mean squared error of ``a`` minus that of ``b``, so it is positive if ``b`` is
    better; ``low`` and ``high`` hold 95% of its values over the resamples.
    """
    users = user_vectors(user_factors, version_a, "ua").join(user_vectors(user_factors, version_b, "ub"), "user_id")
    movies = movie_vectors(movie_factors, version_a, "ma").join(movie_vectors(movie_factors, version_b, "mb"), "movie_id")
    errors = [F.col("rating") - dot(F.col(u), F.col(m), rank) for u, m in (("ua", "ma"), ("ub", "mb"))]
    joined = ratings.select("user_id", "movie_id", "rating").join(users, "user_id").join(movies, "movie_id")
    scored = joined.select("user_id", "movie_id", (errors[0] * errors[0] - errors[1] * errors[1]).alias("value"))
    means = resampled_means(scored, resamples)
    whole, drawn = F.col("resample") == 0, F.when(F.col("resample") > 0, F.col("mean"))
    result = means.agg(
        F.coalesce(F.max(F.when(whole, F.col("n"))), F.lit(0)).alias("n"),
        F.max(F.when(whole, F.col("mean"))).alias("diff"),
        F.percentile(drawn, F.array(F.lit(0.025), F.lit(0.975))).alias("ends"),
    )
    low, high = F.col("ends")[0], F.col("ends")[1]
    return result.select(
        F.lit(version_a).cast("bigint").alias("model_a"),
        F.lit(version_b).cast("bigint").alias("model_b"),
        "n",
        "diff",
        low.alias("low"),
        high.alias("high"),
        F.coalesce((low > 0) | (high < 0), F.lit(False)).alias("differs"),
    )
