"""Reading the rating tables.

Tables are Parquet, one folder or file per table name under a root path. Reads are lazy,
so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_LOG = "rating_log"
RATING_LINES = "rating_lines"
MOVIES = "movies"
USER_FACTORS = "user_factors"
MOVIE_FACTORS = "movie_factors"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the Parquet tables under ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """The rating tables under one root folder, read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
