"""Keeping tables up to date by merging batches of clean events.

The current-ratings table is a folder of generations. A merge appends only the latest event
of each (user, movie) pair of its batch, a clear included, so it writes in proportion to the
batch. Reading takes the greatest ``(rated_at, rating_id)`` of each pair, which is the same
whatever the order, grouping or repetition of batches. :func:`compact` writes the reduced
table as the next generation when appended rows have piled up.

:class:`SnapshotTable` is for small tables whose rows are replaced: each commit writes the
new content beside the old one and records it last, so a failed run changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.functions.time import utc_day
from ratingkit.operators.events import CURRENT_COLUMNS, latest_per_pair

STATE_SCHEMA = "user_id int, movie_id int, rating double, rated_at timestamp, rating_id bigint"


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; no rows if nothing was ever written there. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class SnapshotTable:
    """A table replaced whole on each commit."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def last_commit(self) -> int:
        """Number of the latest commit, 0 for a new table."""
        return last_number(self.spark, f"{self.path}/ledger")

    def read(self) -> DataFrame:
        """The committed content."""
        n = self.last_commit()
        if n == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/snapshots/v={n}")

    def commit(self, content: DataFrame) -> None:
        """Write ``content`` as the next snapshot, then record it."""
        n = self.last_commit() + 1
        content.write.mode("overwrite").parquet(f"{self.path}/snapshots/v={n}")
        record_number(self.spark, f"{self.path}/ledger", n)


def last_number(spark: SparkSession, ledger: str) -> int:
    """The greatest number recorded in a ledger, or 0."""
    return read_if_written(spark, ledger, "number int").agg(F.max("number")).first()[0] or 0


def record_number(spark: SparkSession, ledger: str, n: int) -> None:
    spark.createDataFrame([(n,)], "number int").coalesce(1).write.mode("append").parquet(ledger)


def _generation(spark: SparkSession, path: str) -> str:
    return f"{path}/generation={last_number(spark, f'{path}/ledger')}"


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The latest event of each pair, clears included."""
    return latest_per_pair(read_if_written(spark, _generation(spark, path), STATE_SCHEMA), keep_clears=True)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table's current ratings."""
    return read_state(spark, path).where(F.col("rating").isNotNull()).select(*CURRENT_COLUMNS)


def merge_events(events: DataFrame, path: str) -> None:
    """Merge ``events`` (``user_id, movie_id, rating, rated_at, rating_id``) into the table at ``path``."""
    batch = latest_per_pair(events.select(*CURRENT_COLUMNS), keep_clears=True)
    batch.write.mode("append").parquet(_generation(events.sparkSession, path))


def compact(spark: SparkSession, path: str) -> None:
    """Write the table reduced to one row per pair as its next generation. Merges must not run meanwhile."""
    n = last_number(spark, f"{path}/ledger") + 1
    read_state(spark, path).write.mode("overwrite").parquet(f"{path}/generation={n}")
    record_number(spark, f"{path}/ledger", n)


def apply_pending_days(clean_events: DataFrame, path: str, until_day: str | None = None) -> DataFrame:
    """Merge the clean events of every ingest day (UTC) that has new ones, up to ``until_day``.

    Each merged day is recorded with its number of events. A day is merged again when that
    number has changed, so events that reach a day after its first merge are not lost.
    Returns the table's current ratings after the run.
    """
    spark = clean_events.sparkSession
    events = clean_events.withColumn("day", utc_day(F.col("ingested_at")))
    if until_day is not None:
        events = events.where(F.col("day") <= F.lit(until_day).cast("date"))
    counts = events.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    merged = read_if_written(spark, f"{path}/days", "day date, n bigint")
    # One row per day; kept, because the ledger below changes what a second look would find.
    pending = spark.createDataFrame(counts.join(merged, ["day", "n"], "left_anti").collect(), "day date, n bigint")
    if not pending.isEmpty():
        merge_events(events.join(pending, "day", "left_semi"), f"{path}/ratings")
        pending.coalesce(1).write.mode("append").parquet(f"{path}/days")
    return read_current(spark, f"{path}/ratings")
