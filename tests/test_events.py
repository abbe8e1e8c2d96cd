import datetime as dt
import random

from ratingkit.operators import events as ev
from ratingkit.plans import ingest, merge

UTC = dt.timezone.utc
LOG_SCHEMA = (
    "rating_id bigint, user_id bigint, movie_id bigint, rating double, "
    "rated_at timestamp, ingested_at timestamp, source string"
)


def ts(day, sec=0):
    return dt.datetime(2024, 1, day, 0, 0, sec, tzinfo=UTC)


def make_log(spark):
    # Made-up events: replays, clears, late arrivals, equal times, bad values.
    rows = [
        (1, 1, 10, 4.0, ts(1), ts(1), "web"),
        (1, 1, 10, 4.0, ts(1), ts(1), "web"),  # replay
        (2, 1, 10, 2.0, ts(3), ts(9), " Web"),  # later rating arriving late
        (3, 1, 10, 5.0, ts(2), ts(4), "ios "),  # older rating arriving after it
        (4, 2, 10, 3.0, ts(1), ts(1), None),
        (5, 2, 10, None, ts(2), ts(2), "WEB"),  # clear
        (6, 2, 10, 4.5, ts(1, 30), ts(5), "web"),  # older than the clear, arrives later
        (7, 3, 20, 1.0, ts(5), ts(5), "android"),
        (8, 3, 20, 2.0, ts(5), ts(5), "android"),  # equal time: greater rating_id wins
        (9, -1, 10, 1.0, ts(1), ts(1), "web"),
        (10, 3_000_000_000, 10, 1.0, ts(1), ts(1), "web"),
        (11, 4, 99, 1.0, ts(1), ts(1), "web"),
        (12, 4, 10, float("nan"), ts(1), ts(1), "web"),
        (13, 4, 10, 5.5, ts(1), ts(1), "web"),
        (14, 4, 10, 3.0, None, ts(1), "import"),
        (15, 0, 20, 3.0, ts(1), ts(1), "web"),
        (16, 0, 20, 1.0, ts(2), ts(2), "web"),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def movies_df(spark):
    return spark.createDataFrame([(10, "A", "Drama", 2000), (20, "B", "Comedy", None)], "movie_id bigint, title string, genres string, release_year int")


def test_reasons(spark):
    rejected = {r["rating_id"]: r["reason"] for r in ev.rejected_events(make_log(spark), movies_df(spark)).collect()}
    assert rejected == {9: "bad_user", 10: "bad_user", 11: "unknown_movie", 12: "bad_rating", 13: "bad_rating", 14: "no_time"}


def test_clean_events_law_and_source(spark):
    log, movies = make_log(spark), movies_df(spark)
    clean = ev.clean_events(log, movies)
    n_rejected = ev.rejected_events(log, movies).count()
    assert clean.count() + n_rejected == log.select("rating_id").distinct().count()
    sources = {r["rating_id"]: r["source"] for r in clean.collect()}
    assert sources[2] == "web" and sources[3] == "ios" and sources[4] is None and sources[5] == "web"


def test_current_ratings(spark):
    current = {(r["user_id"], r["movie_id"]): (r["rating"], r["rating_id"]) for r in ev.current_ratings(make_log(spark), movies_df(spark)).collect()}
    assert current == {(1, 10): (2.0, 2), (3, 20): (2.0, 8), (0, 20): (1.0, 16)}


def test_merge_any_order_and_idempotent(spark, scratch):
    log, movies = make_log(spark), movies_df(spark)
    clean = ev.clean_events(log, movies)
    expected = sorted(tuple(r) for r in ev.current_ratings(log, movies).collect())
    table = f"{scratch}/current"
    merge.apply_pending_days(clean, table, until_day="2024-01-02")
    merge.apply_pending_days(clean, table, until_day="2024-01-02")
    out = merge.apply_pending_days(clean, table)
    assert sorted(tuple(r) for r in out.collect()) == expected
    again = merge.apply_pending_days(clean, table)
    assert sorted(tuple(r) for r in again.collect()) == expected
    # A different grouping and order of batches gives the same table.
    rows = clean.collect()
    random.Random(3).shuffle(rows)
    table2 = f"{scratch}/current2"
    for chunk in (rows[:4], rows[4:]):
        merge.merge_events(spark.createDataFrame(chunk, clean.schema), table2)
    assert sorted(tuple(r) for r in merge.read_current(spark, f"{scratch}/current2").collect()) == expected


def test_empty_inputs_give_empty_tables(spark, scratch):
    clean, rejected = ingest.write_event_tables(make_log(spark).limit(0), movies_df(spark), f"{scratch}/events")
    ratings, bad = ingest.write_line_tables(
        spark.createDataFrame([], "file_name string, line_no bigint, value string"), f"{scratch}/lines"
    )
    assert [t.count() for t in (clean, rejected, ratings, bad)] == [0, 0, 0, 0]
