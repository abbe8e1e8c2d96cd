"""How many users and movies were active in any period, from one small summary per day.

Distinct counts can't be added up: a user active on two days of a period counts once. So a
day's summary keeps mergeable sketches of its users and movies, and a period's count comes from
uniting those of its days. The log is read once, to make the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.time import utc_day

# 2^13 cells of a sketch give a standard error of about 1.1%.
SKETCH_BITS = 13


def daily_summaries(events: DataFrame) -> DataFrame:
    """``day, n_events, users, movies`` per UTC day of ``rated_at``; the last two are sketches.

    ``events`` are clean, each once, and have a rating.
    """
    return events.groupBy(utc_day(F.col("rated_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("movie_id", SKETCH_BITS).alias("movies"),
    )


def _united() -> list:
    """The counts of a group of summaries, 0 without any."""
    count = lambda sketch: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0)).alias(f"approx_{sketch}")
    return [F.coalesce(F.sum("n_events"), F.lit(0)).alias("n_events"), count("users"), count("movies")]


def active_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row ``n_events, approx_users, approx_movies`` for the days from first to last."""
    days = F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    return summaries.where(days).agg(*_united())


def active_by_day(summaries: DataFrame, period: int = 30) -> DataFrame:
    """``day, n_events, approx_users, approx_movies`` of the ``period`` days up to each day.

    Every calendar day from the first summary to the last has a row. A summary is handed to the
    days whose period it lies in and united there.
    """
    ends = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = ends.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    reached = F.explode(F.sequence("day", F.date_add("day", period - 1)))
    parts = summaries.select(reached.alias("day"), "n_events", "users", "movies")
    return calendar.join(parts, "day", "left").groupBy("day").agg(*_united())
