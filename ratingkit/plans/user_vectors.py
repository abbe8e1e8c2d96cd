"""Keeping every user's vector current from stored sums, batch by batch.

A user's vector solves normal equations whose sums (:mod:`ratingkit.operators.solve`) are
additive over ratings. The table keeps these sums. A batch works out how each of its
ratings differs from what was stored, adds the differences to the sums of the users concerned,
and solves only these users. Nothing else of the log or of other users is read.

Under ``path`` lie the latest event of each user and movie (``ratings``) and the sums and
vector of each user (``users``). A batch appends its rows to both as a numbered folder, cut
into buckets of users, and reads only the buckets of its own users. It counts from when it is
written to the ledger, so what a stopped run leaves behind is overwritten by the next one.
The ledger also tells which days were applied. :func:`compact` reduces both tables to one row
per key when batches have piled up.

Events of movies without a vector are left out, as are users without a usable rating. Applying
a day again changes nothing, because all of its differences are then zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.functions.time import utc_day
from ratingkit.functions.vectors import DEFAULT_RANK, element
from ratingkit.operators.scoring import DEFAULT_REG
from ratingkit.operators.solve import system_solver
from ratingkit.plans.merge import last_number, read_if_written, record_number

# Folders of users in each batch.
BUCKETS = 64

_LEDGER = "batch int, day date, n bigint"
_LAST = "user_id int, movie_id int, last struct<rated_at: timestamp, rating_id: bigint, rating: double>"
_RATINGS = f"{_LAST}, batch int, bucket int"
# A batch also notes how its ratings changed, from which the differences of its users' sums are worked out.
_CHANGES = f"{_LAST}, before double, changed_on date"
_USERS = (
    "user_id int, n_ratings bigint, gram array<double>, rhs array<double>, features array<double>, changed_on date, "
    "batch int, bucket int"
)


def _bucket(user_id: Column) -> Column:
    return F.pmod(F.xxhash64(user_id), F.lit(BUCKETS)).cast("int")


class _Store:
    """The current generation of a table of user vectors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = f"{path}/generation={last_number(spark, f'{path}/generations')}"
        self.ledger = read_if_written(spark, f"{self.root}/ledger", _LEDGER)
        self.last = self.ledger.agg(F.max("batch")).first()[0] or 0

    def ratings(self) -> DataFrame:
        """The stored events, of which the latest of each user and movie counts."""
        return read_if_written(self.spark, f"{self.root}/ratings", _RATINGS).where(F.col("batch") <= self.last)

    def users(self) -> DataFrame:
        """The latest sums and vector of each user, also of those who have no usable rating left."""
        rows = read_if_written(self.spark, f"{self.root}/users", _USERS).where(F.col("batch") <= self.last)
        columns = ["n_ratings", "gram", "rhs", "features", "changed_on"]
        latest = rows.groupBy("bucket", "user_id").agg(F.max_by(F.struct(*columns), "batch").alias("last"))
        return latest.select("bucket", "user_id", "last.*")

    def append(self, table: str, rows: DataFrame, batch: int) -> None:
        rows = rows.withColumn("bucket", _bucket(F.col("user_id"))).repartition("bucket")
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/{table}/batch={batch}")


def _changes(events: DataFrame, stored: DataFrame) -> DataFrame:
    """``user_id, movie_id, before, last, changed_on`` for each pair of the batch whose latest event is a new one.

    ``before`` is the rating before all days of the batch, ``last`` the latest event after them;
    ``changed_on`` is the last day that changed the stars or brought or cleared them, else null.
    """
    rows = events.select("user_id", "movie_id", "day", F.struct("rated_at", "rating_id", "rating").alias("last"))
    rows = rows.unionByName(stored.select("user_id", "movie_id", F.lit(None).cast("date").alias("day"), "last"))
    # Everything below is per pair, so the events are shuffled only here.
    daily = rows.repartition("user_id", "movie_id").groupBy("user_id", "movie_id", "day").agg(F.max("last").alias("last"))
    # What was stored has no day and comes first.
    days = Window.partitionBy("user_id", "movie_id").orderBy(F.col("day").asc_nulls_first())
    until = F.max("last").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = F.max("last").over(days.rowsBetween(Window.unboundedPreceding, -1))
    steps = daily.select("user_id", "movie_id", "day", "last", until.alias("until"), earlier.alias("earlier"))
    changed = F.col("day").isNotNull() & ~F.col("until")["rating"].eqNullSafe(F.col("earlier")["rating"])
    pairs = steps.groupBy("user_id", "movie_id").agg(
        F.max(F.when(F.col("day").isNull(), F.col("last"))).alias("before"),
        F.max("until").alias("last"),
        F.max(F.when(changed, F.col("day"))).alias("changed_on"),
    )
    newer = pairs.where(F.col("before").isNull() | (F.col("last") > F.col("before")))
    return newer.select("user_id", "movie_id", F.col("before")["rating"].alias("before"), "last", "changed_on")


def _differences(changes: DataFrame, movie_vecs: DataFrame, rank: int) -> DataFrame:
    """How much each changed user's sums grow or shrink."""
    before, after = F.col("before"), F.col("last")["rating"]
    ratings = changes.where(F.col("changed_on").isNotNull()).select(
        "user_id",
        "movie_id",
        "changed_on",
        (after.isNotNull().cast("int") - before.isNotNull().cast("int")).alias("dn"),
        (F.coalesce(after, F.lit(0.0)) - F.coalesce(before, F.lit(0.0))).alias("dr"),
    )
    v = [element(F.col("vec"), i) for i in range(rank)]
    gram = [F.sum(F.col("dn") * v[i] * v[j]) for i in range(rank) for j in range(i, rank)]
    rhs = [F.sum(F.col("dr") * v[i]) for i in range(rank)]
    # A rating with its vector is much smaller than the sums, and few of a user's ratings meet before a shuffle.
    rated = ratings.join(movie_vecs.select("movie_id", "vec"), "movie_id").drop("movie_id").repartition("user_id")
    return rated.groupBy("user_id").agg(
        F.sum("dn").alias("dn"), F.array(*gram).alias("dgram"), F.array(*rhs).alias("drhs"), F.max("changed_on").alias("day")
    )


def _added(old: str, new: str) -> Column:
    return F.when(F.col(old).isNull(), F.col(new)).otherwise(F.zip_with(old, new, lambda a, b: a + b))


def apply_events(
    events: DataFrame,
    days: DataFrame,
    movie_vecs: DataFrame,
    path: str,
    reg: float = DEFAULT_REG,
    rank: int = DEFAULT_RANK,
) -> None:
    """Apply clean ``events`` with their ``day`` of arrival as one batch, and note ``days`` (``day, n``) as applied."""
    store = _Store(events.sparkSession, path)
    batch = store.last + 1
    # At most BUCKETS numbers; they keep the scans of both tables to the folders of these users.
    touched = [r[0] for r in events.select(_bucket(F.col("user_id"))).distinct().collect()]
    usable = events.join(movie_vecs.select("movie_id"), "movie_id", "left_semi")
    store.append("ratings", _changes(usable, store.ratings().where(F.col("bucket").isin(touched))), batch)

    changes = store.spark.read.schema(_CHANGES).parquet(f"{store.root}/ratings/batch={batch}")
    changed = _differences(changes, movie_vecs, rank)
    old = store.users().where(F.col("bucket").isin(touched)).drop("bucket", "features")
    sums = changed.join(old, "user_id", "left").select(
        "user_id",
        (F.coalesce("n_ratings", F.lit(0)) + F.col("dn")).alias("n_ratings"),
        _added("gram", "dgram").alias("gram"),
        _added("rhs", "drhs").alias("rhs"),
        F.greatest("changed_on", "day").alias("changed_on"),
    )
    # Sums of nothing are exactly zero, whatever rounding left of them.
    none = F.col("n_ratings") == 0
    zero = lambda n: F.array_repeat(F.lit(0.0), n)
    sums = sums.withColumn("gram", F.when(none, zero(rank * (rank + 1) // 2)).otherwise(F.col("gram")))
    sums = sums.withColumn("rhs", F.when(none, zero(rank)).otherwise(F.col("rhs")))
    solve = system_solver(rank, reg)
    store.append("users", sums.withColumn("features", solve("gram", "rhs", F.greatest("n_ratings", F.lit(1)))), batch)
    noted = days.select(F.lit(batch).alias("batch"), "day", "n")
    noted.coalesce(1).write.mode("append").parquet(f"{store.root}/ledger")


def apply_pending_days(
    clean_events: DataFrame,
    movie_vecs: DataFrame,
    path: str,
    until_day: str | None = None,
    reg: float = DEFAULT_REG,
    rank: int = DEFAULT_RANK,
) -> DataFrame:
    """Apply the days of arrival (UTC) that are new or have got further events, up to ``until_day``.

    Several days make one batch, with the same result as one after the other, ``changed_on``
    included. Returns the vectors after the run.
    """
    spark = clean_events.sparkSession
    events = clean_events.withColumn("day", utc_day(F.col("ingested_at")))
    if until_day is not None:
        events = events.where(F.col("day") <= F.lit(until_day).cast("date"))
    applied = _Store(spark, path).ledger.select("day", "n")
    counts = events.groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    # One row per day; kept, because the ledger changes what a second look would find.
    pending = spark.createDataFrame(counts.join(applied, ["day", "n"], "left_anti").collect(), "day date, n bigint")
    if not pending.isEmpty():
        apply_events(events.join(pending, "day", "left_semi"), pending, movie_vecs, path, reg, rank)
    return read_vectors(spark, path)


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, features, n_ratings, changed_on`` of every user with a usable rating."""
    users = _Store(spark, path).users().where(F.col("n_ratings") > 0)
    return users.select("user_id", "features", "n_ratings", "changed_on")


def compact(spark: SparkSession, path: str) -> None:
    """Write both tables reduced to one row per key as the next generation. No batch may run meanwhile."""
    old = _Store(spark, path)
    generation = last_number(spark, f"{path}/generations") + 1
    new = _Store(spark, path)
    new.root = f"{path}/generation={generation}"
    new.append("ratings", old.ratings().groupBy("user_id", "movie_id").agg(F.max("last").alias("last")), 1)
    new.append("users", old.users().drop("bucket"), 1)
    old.ledger.withColumn("batch", F.lit(1)).coalesce(1).write.mode("overwrite").parquet(f"{new.root}/ledger")
    record_number(spark, f"{path}/generations", generation)
