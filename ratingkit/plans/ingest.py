"""Ingest jobs: clean event tables, parsed export lines, catalog and CSV exports.

Each job classifies its input once and writes valid and rejected rows in one write,
partitioned by ``status``; the clean table and its quarantine are the two partitions.
One scan and one commit per run: a rerun overwrites the whole output, so it can never
double rows. An empty input gives empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.functions.text import strip_whitespace
from ratingkit.operators.events import EVENT_COLUMNS, classify_events, narrow_id, normalize_source
from ratingkit.sources.lines import classify_lines, rating_text, trim_export_lines

CLEAN, REJECTED = "clean", "rejected"
# What the jobs write; declared, so that an output without rows can be read too.
EVENT_TABLES = (
    "rating_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp, "
    "ingested_at timestamp, source string, reason string, status string"
)
LINE_TABLES = (
    "file_name string, line_no bigint, user_id int, movie_id int, rating double, reason string, value string, status string"
)


def write_event_tables(rating_log: DataFrame, movies: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean event table and the event quarantine under ``path``.

    Every distinct ``rating_id`` lands in exactly one of the two: clean events with
    32-bit ids and a normalized client name, rejected events as logged with the first
    failing check. Returns ``(clean, rejected)`` read back from storage.
    """
    classified = classify_events(rating_log, movies).dropDuplicates(["rating_id"])
    valid = F.col("reason").isNull()
    out = classified.select(
        "rating_id",
        "user_id",
        "movie_id",
        "rating",
        "rated_at",
        "ingested_at",
        F.when(valid, normalize_source(F.col("source"))).otherwise(F.col("source")).alias("source"),
        "reason",
        F.when(valid, F.lit(CLEAN)).otherwise(F.lit(REJECTED)).alias("status"),
    )
    out.write.mode("overwrite").partitionBy("status").parquet(path)
    return read_event_tables(rating_log.sparkSession, path)


def read_event_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejected)`` event tables written by :func:`write_event_tables`."""
    stored = spark.read.schema(EVENT_TABLES).parquet(path)
    clean = stored.where(F.col("status") == CLEAN).select(
        "rating_id",
        narrow_id(F.col("user_id")).alias("user_id"),
        narrow_id(F.col("movie_id")).alias("movie_id"),
        *EVENT_COLUMNS[3:],
    )
    rejected = stored.where(F.col("status") == REJECTED).select(
        "rating_id", "user_id", "movie_id", "rating", "reason"
    )
    return clean, rejected


def write_line_tables(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse export lines and write the ratings table and the line quarantine under ``path``.

    Parsed plus quarantined rows equal the lines read. Returns ``(ratings, rejected)``.
    """
    _line_rows(lines).write.mode("overwrite").partitionBy("status").parquet(path)
    return read_line_tables(lines.sparkSession, path)


def _line_rows(lines: DataFrame) -> DataFrame:
    """Each line with its parsed fields or its reason, and the table it belongs to."""
    ok = F.col("reason").isNull()
    return classify_lines(lines).select(
        "file_name",
        "line_no",
        F.when(ok, F.col("user_id")).alias("user_id"),
        F.when(ok, F.col("movie_id")).alias("movie_id"),
        F.when(ok, F.col("rating")).alias("rating"),
        "reason",
        F.when(ok, F.lit(None).cast("string")).otherwise(F.col("value")).alias("value"),
        F.when(ok, F.lit(CLEAN)).otherwise(F.lit(REJECTED)).alias("status"),
    )


def append_line_tables(lines: DataFrame, path: str) -> None:
    """Parse export lines and add them to the tables at ``path``, which may then hold a line repeatedly."""
    _line_rows(lines).write.mode("append").partitionBy("status").parquet(path)


def read_line_tables(spark: SparkSession, path: str, appended: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(ratings, rejected)`` written by :func:`write_line_tables`.

    With ``appended``, for tables of :func:`append_line_tables`, each line of a file counts once.
    """
    stored = spark.read.schema(LINE_TABLES).parquet(path)
    if appended:
        stored = stored.dropDuplicates(["file_name", "line_no"])
    ratings = stored.where(F.col("status") == CLEAN).select("file_name", "line_no", "user_id", "movie_id", "rating")
    rejected = stored.where(F.col("status") == REJECTED).select("file_name", "line_no", "reason", "value")
    return ratings, rejected


def clean_catalog(movies: DataFrame) -> DataFrame:
    """Display catalog: trimmed titles, genres as a list (empty for ``(no genres listed)``).

    Only leading and trailing white space is removed; inner spaces, case and Unicode stay.
    Equal titles (remakes) keep their own rows.
    """
    genres = F.when(F.col("genres") == "(no genres listed)", F.array().cast("array<string>")).otherwise(
        F.split(F.col("genres"), r"\|", -1)
    )
    return movies.select(
        narrow_id(F.col("movie_id")).alias("movie_id"),
        strip_whitespace(F.col("title")).alias("title"),
        genres.alias("genres"),
        F.col("release_year").cast("int").alias("release_year"),
    )


def write_export_files(lines: DataFrame, path: str) -> DataFrame:
    """Write headerless three-field text, one output folder per input file, lines in order.

    Range partitioning on ``(file_name, line_no)`` keeps each task's lines contiguous and
    ordered, and splits a very large file across several tasks instead of one; each
    file's folder then holds its part files in line order.
    Returns the trimmed lines (``file_name, line_no, value``).
    """
    trimmed = trim_export_lines(lines)
    n = max(1, lines.sparkSession.sparkContext.defaultParallelism)
    ordered = trimmed.repartitionByRange(n, "file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    (
        ordered.select(F.col("file_name").alias("source_file"), "value")
        .write.mode("overwrite")
        .partitionBy("source_file")
        .text(path)
    )
    return trimmed


def write_training_csv(current: DataFrame, path: str) -> DataFrame:
    """Write current ratings as headerless ``user,movie,stars`` text lines.

    Returns the written lines read back from storage as ``user_id, movie_id, value``,
    the ids taken from the text itself.
    """
    current.select(rating_text(F.col("user_id"), F.col("movie_id"), F.col("rating")).alias("value")).write.mode(
        "overwrite"
    ).text(path)
    written = current.sparkSession.read.text(path)
    parts = F.split(F.col("value"), ",")
    return written.select(
        F.get(parts, 0).cast("int").alias("user_id"), F.get(parts, 1).cast("int").alias("movie_id"), "value"
    )
