"""Rating events: validation, cleaning and current ratings.

The event log has one row per rating event (``rating_id``), replays repeat whole rows,
and a null ``rating`` is a clear. The checks, in order, with the reason of the first
one that fails:

- ``bad_user``: ``user_id`` outside 0 .. 2147483647;
- ``unknown_movie``: ``movie_id`` not in the movie catalog;
- ``bad_rating``: ``rating`` not null and not one of 0.5, 1.0, ..., 5.0 (NaN fails);
- ``no_time``: ``rated_at`` is null.

A user's current rating of a movie is the latest valid event for the pair by
``(rated_at, rating_id)``; a clear removes it. Because "latest" is a maximum, the
result does not depend on arrival order, batch boundaries or replays, which lets the
batch, merge and streaming jobs share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.functions.text import strip_whitespace

INT_MAX = 2147483647

# Valid star values: 0.5 to 5.0 in steps of one half.
STAR_VALUES = [i / 2 for i in range(1, 11)]

# Reasons an event fails, in the order they are checked.
EVENT_REASONS = ("bad_user", "unknown_movie", "bad_rating", "no_time")

EVENT_COLUMNS = ["rating_id", "user_id", "movie_id", "rating", "rated_at", "ingested_at", "source"]
CURRENT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "rating_id"]


def narrow_id(col: Column) -> Column:
    """A validated id as INT.

    ``try_cast`` rather than ``cast``: the optimizer may evaluate a cast in inferred
    not-null filters before the validation filter runs, and an out-of-range id must not
    fail the job there.
    """
    return col.try_cast("int")


def bad_user(user_id: Column) -> Column:
    return (user_id < 0) | (user_id > INT_MAX)


def bad_rating(rating: Column) -> Column:
    return rating.isNotNull() & ~rating.isin(STAR_VALUES)


def row_checks_pass(df: DataFrame) -> Column:
    """The checks that depend on the event row alone (all but the catalog lookup)."""
    return (
        ~bad_user(F.col("user_id"))
        & ~bad_rating(F.col("rating"))
        & F.col("rated_at").isNotNull()
    )


def with_known_movie(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``known_movie`` (BOOLEAN): whether the event's movie is in the catalog.

    The catalog side is the distinct movie ids, so a repeated catalog row cannot
    multiply events. Spark picks the join strategy; adaptive execution broadcasts the
    catalog only when its measured size is under the broadcast threshold.
    """
    catalog = movies.select("movie_id").distinct().withColumn("known_movie", F.lit(True))
    return events.join(catalog, "movie_id", "left").withColumn(
        "known_movie", F.coalesce(F.col("known_movie"), F.lit(False))
    )


def event_reason() -> Column:
    """The first failing check, given ``known_movie``; NULL for a valid event."""
    return (
        F.when(bad_user(F.col("user_id")), F.lit("bad_user"))
        .when(~F.col("known_movie"), F.lit("unknown_movie"))
        .when(bad_rating(F.col("rating")), F.lit("bad_rating"))
        .when(F.col("rated_at").isNull(), F.lit("no_time"))
    )


def classify_events(rating_log: DataFrame, movies: DataFrame) -> DataFrame:
    """Every log row with ``reason`` (NULL when valid). Replays are not removed here."""
    return with_known_movie(rating_log.select(*EVENT_COLUMNS), movies).withColumn(
        "reason", event_reason()
    ).select(*EVENT_COLUMNS, "reason")


def rejected_events(rating_log: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per distinct rejected event: ``rating_id, user_id, movie_id, rating, reason``.

    Rejected rows are filtered before replays are collapsed, so the de-duplication
    shuffle only moves the (rare) rejects.
    """
    rejects = classify_events(rating_log, movies).where(F.col("reason").isNotNull())
    return rejects.select("rating_id", "user_id", "movie_id", "rating", "reason").dropDuplicates(["rating_id"])


def normalize_source(source: Column) -> Column:
    """Client name trimmed of white space and lower-cased; NULL stays NULL."""
    return F.lower(strip_whitespace(source))


def clean_events(rating_log: DataFrame, movies: DataFrame) -> DataFrame:
    """The clean event table: valid events only, each replay once, 32-bit ids, normalized client.

    Columns: ``rating_id BIGINT, user_id INT, movie_id INT, rating DOUBLE, rated_at,
    ingested_at, source``.
    """
    valid = classify_events(rating_log, movies).where(F.col("reason").isNull())
    return valid.dropDuplicates(["rating_id"]).select(
        "rating_id",
        narrow_id(F.col("user_id")).alias("user_id"),
        narrow_id(F.col("movie_id")).alias("movie_id"),
        "rating",
        "rated_at",
        "ingested_at",
        normalize_source(F.col("source")).alias("source"),
    )


def row_valid_events(rating_log: DataFrame) -> DataFrame:
    """Events passing the row checks, ids narrowed to INT; the catalog check is left to the caller.

    Replays are kept: every consumer of this frame takes a maximum or is keyed by
    ``rating_id``, so a replayed row changes nothing.
    """
    return rating_log.where(row_checks_pass(rating_log)).select(
        "rating_id",
        narrow_id(F.col("user_id")).alias("user_id"),
        narrow_id(F.col("movie_id")).alias("movie_id"),
        "rating",
        "rated_at",
        "ingested_at",
        "source",
    )


def latest_per_pair(events: DataFrame, keep_clears: bool = False) -> DataFrame:
    """Latest event per ``(user_id, movie_id)`` by ``(rated_at, rating_id)``.

    A grouped maximum over a struct rather than a window: the aggregate combines on the
    map side, so a pair (or user) holding a large share of the log is reduced before the
    shuffle instead of being sorted in one task. With ``keep_clears`` the winning clear
    rows are kept (as tombstones) instead of removing the pair.
    """
    latest = events.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating_id", "rating")).alias("_last")
    )
    out = latest.select(
        "user_id",
        "movie_id",
        F.col("_last.rating").alias("rating"),
        F.col("_last.rated_at").alias("rated_at"),
        F.col("_last.rating_id").alias("rating_id"),
    )
    if not keep_clears:
        out = out.where(F.col("rating").isNotNull())
    return out


def in_catalog(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``movie_id`` is in the catalog (a semi join)."""
    catalog = movies.select(F.col("movie_id").cast("long").alias("_mid")).distinct()
    return df.join(catalog, df["movie_id"].cast("long") == catalog["_mid"], "left_semi")


def current_ratings(rating_log: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's current stars per movie: ``user_id, movie_id, rating, rated_at, rating_id``.

    The catalog check is per movie, so it holds for all events of a pair or none: it is
    applied after the per-pair reduction, which shrinks the join input from every event
    to one row per pair.
    """
    latest = latest_per_pair(row_valid_events(rating_log))
    return in_catalog(latest, movies).select(*CURRENT_COLUMNS)
