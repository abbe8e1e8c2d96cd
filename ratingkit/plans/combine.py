"""One table of ratings from the event log and the text exports.

For each user and movie the latest rating wins, wherever it comes from. An export line may tell
its time in a fourth field, as seconds since 1970; a line without one loses to everything that
has a time. At the same time an event beats a line, and the greater ``rating_id``, or file name
and line number, decides among equals. A clear in the log removes older ratings of the exports too.

The winner is a maximum, so repeated events and lines change nothing, and a user with very many
ratings is reduced on every executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.parse import fields, trim_ascii
from ratingkit.operators.events import bad_rating, bad_user, in_catalog, rejected_events, row_valid_events, with_known_movie
from ratingkit.sources.lines import classify_lines

LOG, EXPORT = "log", "export"


def line_time(value: Column) -> Column:
    """The time in a line's fourth field, null unless that is exactly ten digits."""
    text = trim_ascii(F.get(fields(value), 3))
    return F.when(text.rlike(r"^[0-9]{10}\z"), F.timestamp_seconds(text.try_cast("bigint")))


def combine_ratings(rating_log: DataFrame, movies: DataFrame, lines: DataFrame) -> DataFrame:
    """``user_id, movie_id, rating, rated_at, origin``: the latest rating of each pair in both sources."""
    events = row_valid_events(rating_log).select(
        "user_id", "movie_id", "rating", "rated_at", F.lit(True).alias("event"), "rating_id",
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
    )
    parsed = classify_lines(lines).where(F.col("reason").isNull() & ~bad_user(F.col("user_id")) & ~bad_rating(F.col("rating")))
    exported = parsed.select(
        "user_id", "movie_id", "rating", line_time(F.col("value")).alias("rated_at"), F.lit(False).alias("event"),
        F.lit(None).cast("bigint").alias("rating_id"), "file_name", "line_no",
    )
    # Null is the least value in the order of structs, so a line without a time comes last.
    order = F.struct("rated_at", "event", "rating_id", "file_name", "line_no", "rating")
    latest = events.unionByName(exported).groupBy("user_id", "movie_id").agg(F.max(order).alias("last"))
    return in_catalog(latest.where(F.col("last.rating").isNotNull()), movies).select(
        "user_id", "movie_id", "last.rating", "last.rated_at", F.when(F.col("last.event"), LOG).otherwise(EXPORT).alias("origin")
    )


def rejected_rows(rating_log: DataFrame, movies: DataFrame, lines: DataFrame) -> DataFrame:
    """What neither source may contribute, with the first reason.

    ``origin, rating_id, file_name, line_no, user_id, movie_id, rating, value, reason``: rejected events once
    each, and the lines that don't parse or whose ids or stars are not valid.
    """
    events = rejected_events(rating_log, movies).withColumn("origin", F.lit(LOG))
    checked = with_known_movie(classify_lines(lines), movies)
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(bad_user(F.col("user_id")), "bad_user")
        .when(~F.col("known_movie"), "unknown_movie")
        .when(bad_rating(F.col("rating")), "bad_rating")
    )
    failed = checked.withColumn("reason", reason).where(F.col("reason").isNotNull()).withColumn("origin", F.lit(EXPORT))
    columns = ["origin", "rating_id", "file_name", "line_no", "user_id", "movie_id", "rating", "value", "reason"]
    return events.unionByName(failed.drop("n_fields", "known_movie"), allowMissingColumns=True).select(*columns)
