"""Movies that the fans of a movie also like, more often than chance explains.

Two movies belong together if many users like both. How many is counted for every pair that
occurs at all: each user's liked movies are cut into slices, and each pair of slices is counted
apart, so that a user who likes much of the catalog is shared among many tasks. Tasks add up
equal pairs before anything is shuffled.

The pairs of a user grow with the square of the liked movies, so the few users who like most are
not counted pair by pair. A pair's score falls with the number of fans of either movie and rises
with that of users who like both. So among movies that the same of these users like, only those
with the fewest fans can enter a list through them alone (:func:`pairs_of_heavy_users`).

The score is the log-likelihood ratio of the two-by-two table of users who like both, one or
none of the movies. It needs no trained model, so movies without vectors get lists too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.plans.workspace import cut_lineage

MIN_STARS = 4.0
# Liked movies in a slice; two slices give at most its square of pairs.
SLICE = 512
# Pairs that a task gathers before it adds up equal ones.
GATHERED_PAIRS = 1 << 22
# Pairs for a task to count, on average; fewer if that leaves cores idle.
TASK_PAIRS = 1 << 25
# Users with more liked movies may be taken together instead of pair by pair, up to so many of them.
HEAVY_LIKES = 1024
MOST_HEAVY = 62
# Groups of movies, by which of these users like them, that are compared with each other.
MOST_GROUPS = 1000


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs between the two sorted lists of each row, within one list if the second is null, with their number."""
    gathered: list[np.ndarray] = []
    size = 0

    def counted() -> pa.RecordBatch:
        codes, n = np.unique(np.concatenate(gathered), return_counts=True)
        columns = [(codes >> 32).astype(np.int32), (codes & 0xFFFFFFFF).astype(np.int32), n.astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["movie_a", "movie_b", "n_both"])

    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            a = left.values.to_numpy().astype(np.int64) << 32
            if right.is_valid:
                codes = (a[:, None] | right.values.to_numpy()[None, :]).ravel()
            else:
                first, second = np.triu_indices(len(a), 1)
                codes = a[first] | (a[second] >> 32)
            gathered.append(codes)
            size += len(codes)
            if size >= GATHERED_PAIRS:
                yield counted()
                gathered, size = [], 0
    if size:
        yield counted()


def count_liked_together(likes: DataFrame) -> DataFrame:
    """``movie_a, movie_b, n_both``: users who like both, for each pair ``a < b`` that someone likes.

    ``likes`` has distinct rows ``user_id, movie_id`` with ids from 0 on.
    """
    lists = likes.groupBy("user_id").agg(F.sort_array(F.collect_list("movie_id")).alias("ids")).where(F.size("ids") > 1)
    last = F.floor((F.size("ids") - 1) / SLICE).cast("int")

    def part(i: str) -> Column:
        return F.slice("ids", F.col(i) * SLICE + 1, F.lit(SLICE))

    rows = lists.select("user_id", "ids", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    rows = rows.select("user_id", "ids", "i", F.explode(F.sequence("i", last)).alias("j"))
    rows = rows.select("user_id", "i", "j", part("i").alias("left"), F.when(F.col("i") < F.col("j"), part("j")).alias("right"))
    # A fixed number of tasks: lists are short for the work they make, so by size Spark would put them all into one.
    size = F.size("ids").cast("bigint")
    total = lists.agg(F.sum(size * size / 2)).first()[0] or 0
    tasks = max(likes.sparkSession.sparkContext.defaultParallelism, math.ceil(total / TASK_PAIRS))
    spread = rows.repartition(tasks, "user_id", "i", "j").select("left", "right")
    pairs = spread.mapInArrow(_count_pairs, "movie_a int, movie_b int, n_both bigint")
    return pairs.groupBy("movie_a", "movie_b").agg(F.sum("n_both").alias("n_both"))


def heavy_users(likes: DataFrame, k: int) -> list[int]:
    """The users to take together: as many of those with the most likes as save the most pairs, perhaps none."""
    sizes = likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > HEAVY_LIKES)
    heaviest = sizes.orderBy(F.desc("n"), "user_id").limit(MOST_HEAVY).collect()
    best, most_saved, tried = [], 0, len(heaviest)
    while tried:
        users = [r["user_id"] for r in heaviest[:tried]]
        groups = liked_by(likes, users).groupBy("heavy").agg(F.count(F.lit(1)).alias("n")).limit(MOST_GROUPS + 1).collect()
        if len(groups) <= MOST_GROUPS:
            made = sum(a["n"] * min(b["n"], k + 1) for a in groups for b in groups if a["heavy"] & b["heavy"])
            saved = sum(r["n"] ** 2 // 2 for r in heaviest[:tried]) - made
            if saved > most_saved:
                best, most_saved = users, saved
        tried //= 2
    return best


def liked_by(likes: DataFrame, users: list[int]) -> DataFrame:
    """``movie_id, heavy``: which of ``users`` like a movie, as bits, for movies that any of them likes."""
    bits = F.create_map(*[F.lit(x) for i, user in enumerate(users) for x in (user, 1 << i)])
    own = likes.where(F.col("user_id").isin(users))
    return own.groupBy("movie_id").agg(F.sum(bits[F.col("user_id")].cast("bigint")).alias("heavy"))


def pairs_of_heavy_users(heavy: DataFrame, fans: DataFrame, k: int) -> DataFrame:
    """``movie_a, movie_b, n_both`` with 0 users, for ``a < b``: the pairs that can enter a list through heavy users alone.

    Movies liked by the same heavy users form a group. For each movie these are the ``k`` others
    with the fewest fans of each group that shares a heavy user with it.
    """
    fewest = Window.partitionBy("heavy").orderBy("n", "movie_id")
    first = heavy.join(fans, "movie_id").withColumn("place", F.row_number().over(fewest)).where(F.col("place") <= k + 1)
    lists = first.groupBy(F.col("heavy").alias("group")).agg(F.collect_list("movie_id").alias("others"))
    sharing = heavy.select("heavy").distinct().join(lists, F.col("heavy").bitwiseAND(F.col("group")) != 0)
    rows = heavy.join(sharing.select("heavy", "others"), "heavy").select("movie_id", F.explode("others").alias("other"))
    pairs = rows.where("movie_id != other").select(F.least("movie_id", "other").alias("movie_a"), F.greatest("movie_id", "other").alias("movie_b"))
    return pairs.withColumn("n_both", F.lit(0).cast("bigint"))


def likelihood_ratio(both: Column, a: Column, b: Column, users: int) -> Column:
    """How far the numbers of users who like both movies, one or none are from those of unrelated movies."""

    def part(cell: Column, row: Column, column: Column) -> Column:
        # The logarithm of a quotient as a difference, since the products may outgrow a BIGINT.
        share = F.log(cell.cast("double") * users / row.cast("double") / column.cast("double"))
        return F.when(cell > 0, cell * share).otherwise(0.0)

    neither = users - a - b + both
    cells = part(both, a, b) + part(a - both, a, users - b) + part(b - both, users - a, b) + part(neither, users - a, users - b)
    return 2 * cells


def also_liked(ratings: DataFrame, k: int) -> DataFrame:
    """``movie_id, position, also_movie_id, n_both, score``: up to ``k`` movies for each liked movie.

    ``ratings`` holds each user's rating of a movie once. Only movies liked together more often
    than unrelated ones count. Equal scores go by the smaller id.
    """
    likes = cut_lineage(ratings.where(F.col("rating") >= MIN_STARS).select("user_id", "movie_id"))
    users = likes.select("user_id").distinct().count()
    fans = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    together = heavy_users(likes, k)
    pairs = count_liked_together(likes.where(~F.col("user_id").isin(together)) if together else likes)
    fans = fans.withColumn("heavy", F.lit(0).cast("bigint"))
    if together:
        heavy = cut_lineage(liked_by(likes, together))
        pairs = pairs.unionByName(pairs_of_heavy_users(heavy, fans.drop("heavy"), k))
        pairs = pairs.groupBy("movie_a", "movie_b").agg(F.sum("n_both").alias("n_both"))
        fans = fans.drop("heavy").join(heavy, "movie_id", "left").withColumn("heavy", F.coalesce("heavy", F.lit(0)))
    fans = cut_lineage(fans)
    for side in "ab":
        own = fans.select(F.col("movie_id").alias(f"movie_{side}"), F.col("n").alias(f"n_{side}"), F.col("heavy").alias(f"heavy_{side}"))
        pairs = pairs.join(own, f"movie_{side}")
    pairs = pairs.withColumn("n_both", F.col("n_both") + F.bit_count(F.col("heavy_a").bitwiseAND(F.col("heavy_b"))))
    n_a, n_b, both = F.col("n_a"), F.col("n_b"), F.col("n_both")
    more_than_chance = both.cast("decimal(19,0)") * F.lit(users) > n_a.cast("decimal(19,0)") * n_b
    scored = pairs.where(more_than_chance).withColumn("score", likelihood_ratio(both, n_a, n_b, users))
    # One score for both directions.
    ways = F.array(*(F.struct(F.col(x).alias("movie_id"), F.col(y).alias("also_movie_id")) for x, y in (("movie_a", "movie_b"), ("movie_b", "movie_a"))))
    both_ways = scored.select(F.explode(ways).alias("way"), "n_both", "score").select("way.*", "n_both", "score")
    # Rounded, so that scores which differ only by the rounding of their sums count as equal.
    best = Window.partitionBy("movie_id").orderBy(F.desc(F.round("score", 8)), "also_movie_id")
    ranked = both_ways.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select("movie_id", "position", "also_movie_id", "n_both", "score")
