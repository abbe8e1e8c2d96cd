"""Erasure requests: removing every trace of some users from logs, exports and stored models.

The given tables stay as they are. Tables without the users are written to a new folder, under
the same names, so that every job can run on that folder instead. What was written is read
again, and the job fails if a requested user is left or another row is missing.

Ids are compared as decimal text without leading zeros: an export line may hold any number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.plans.workspace import cut_lineage
from ratingkit.sources.tables import RATING_LINES, RATING_LOG, USER_FACTORS, table_path

# White space, quotes, minus signs and byte-order marks may stand before the id of a line.
LINE_OWNER = r'^[ \t\n\x0B\f\r"\-\x{FEFF}]*0*([0-9]+)'


class ErasureError(RuntimeError):
    """Raised when the written tables are not the given ones without the requested users."""


def line_owner(value: Column) -> Column:
    """The user whom an export line belongs to, also if it doesn't parse; null if nobody."""
    owner = F.regexp_extract(value, LINE_OWNER, 1)
    return F.when(owner != "", owner)


def owners(table: str) -> Column:
    """The user of each row of a table, as decimal text."""
    return line_owner(F.col("value")) if table == RATING_LINES else F.col("user_id").cast("string")


def erase_users(tables: dict[str, DataFrame], requests: DataFrame, folder: str) -> DataFrame:
    """Write ``tables`` without the users in ``requests`` (``owner STRING``) to ``folder``.

    ``tables`` maps table names to frames; those of :data:`ratingkit.sources.tables` are known. Returns for each
    ``table_name, n_rows, n_removed, n_users``: rows before, rows removed, and users among these.
    Nulls in ``requests`` and repeated requests change nothing.
    """
    spark = requests.sparkSession
    # Stored, so that its size is known when Spark chooses how to join.
    requests = cut_lineage(requests.select(F.col("owner").alias("_owner")).distinct())
    report = []
    for name, table in tables.items():
        owned = table.withColumn("_owner", owners(name))
        path = table_path(folder, name)
        owned.join(requests, "_owner", "left_anti").select(*table.columns).write.parquet(path)
        removed = owned.select("_owner").join(requests, "_owner", "left_semi").groupBy("_owner").count()
        n_removed, n_users = removed.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
        n_rows = table.count()
        written = spark.read.schema(table.schema).parquet(path).select(owners(name).alias("_owner"))
        if written.count() != n_rows - n_removed or not written.join(requests, "_owner", "left_semi").isEmpty():
            raise ErasureError(f"{name} was not written as given without the requested users: {path}")
        report.append((name, n_rows, n_removed, n_users))
    return spark.createDataFrame(report, "table_name string, n_rows bigint, n_removed bigint, n_users bigint")


ERASABLE = (RATING_LOG, RATING_LINES, USER_FACTORS)
