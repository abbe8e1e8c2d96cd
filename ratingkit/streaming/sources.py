"""Streaming sources: folders where rating-log and export-line files land.

Files are Parquet with the table's schema. The schema is declared, never inferred,
and each micro-batch takes at most ``max_files`` new files, so a backlog is worked off
in bounded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_LOG_SCHEMA = (
    "rating_id bigint, user_id bigint, movie_id bigint, rating double, "
    "rated_at timestamp, ingested_at timestamp, source string"
)
RATING_LINES_SCHEMA = "file_name string, line_no bigint, value string"


def stream_files(spark: SparkSession, folder: str, schema: str, max_files: int = 8) -> DataFrame:
    """A stream of the rows of Parquet files landing in ``folder``, or of one file of that path.

    A stream's source must be a folder or a pattern; the pattern also fits a single file.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(f"{folder}*")


def log_stream(spark: SparkSession, folder: str, max_files: int = 8) -> DataFrame:
    """Rating events appended to the log, as files land."""
    return stream_files(spark, folder, RATING_LOG_SCHEMA, max_files)


def lines_stream(spark: SparkSession, folder: str, max_files: int = 8) -> DataFrame:
    """Lines of export files, as files with some of them land."""
    return stream_files(spark, folder, RATING_LINES_SCHEMA, max_files)
