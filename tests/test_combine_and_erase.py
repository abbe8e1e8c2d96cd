"""Ratings of the log and the exports in one table, and the removal of users from all tables."""

import datetime as dt

import pytest

from ratingkit.plans import combine, erasure

LOG = "rating_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp, ingested_at timestamp, source string"
LINES = "file_name string, line_no bigint, value string"
AT = dt.datetime(2026, 1, 1)
SECONDS = 1767225600  # the same instant


@pytest.fixture()
def sources(spark):
    events = [(1, 1, 10, 3.0), (2, 2, 10, 2.0), (3, 3, 10, None), (4, 4, 10, None), (5, 5, 99, 4.0), (6, -1, 10, 4.0), (6, -1, 10, 4.0)]
    log = spark.createDataFrame([(*e, AT, AT, "web") for e in events], LOG)
    lines = [
        f"1,10,5.0,{SECONDS}",  # as late as the event, which wins
        f"2,10,5.0, {SECONDS + 1} ",  # later than the event
        f"3,10,5.0,{SECONDS - 1}",  # cleared afterwards
        f"4,10,5.0,{SECONDS + 1}",  # rated after the clear
        "6,10,1.0,12345",  # no time
        "6,10,2.0",  # no time, further down
        f"7,10,1.5,{SECONDS}",
        "7,10,2.5",  # no time loses
        "8,10,7.0",
        "8,99,4.0",
        "-8,10,4.0",
        "x",
    ]
    return log, spark.createDataFrame([(10,)], "movie_id bigint"), spark.createDataFrame([("f", i, v) for i, v in enumerate(lines, 1)], LINES)


def test_the_latest_rating_of_both_sources_wins(sources):
    log, movies, lines = sources
    expected = {1: (3.0, "log"), 2: (5.0, "export"), 4: (5.0, "export"), 6: (2.0, "export"), 7: (1.5, "export")}
    once = combine.combine_ratings(log, movies, lines)
    assert {r["user_id"]: (r["rating"], r["origin"]) for r in once.collect()} == expected
    assert {r["user_id"] for r in once.where("rated_at IS NULL").collect()} == {6}
    twice = combine.combine_ratings(log.union(log), movies, lines.union(lines))
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))


def test_rejected_rows_have_their_first_reason(sources):
    found = sorted((r["origin"], r["rating_id"] or r["line_no"], r["reason"]) for r in combine.rejected_rows(*sources).collect())
    assert found == [
        ("export", 9, "bad_rating"),
        ("export", 10, "unknown_movie"),
        ("export", 11, "bad_user"),
        ("export", 12, "too_few_fields"),
        ("log", 5, "unknown_movie"),
        ("log", 6, "bad_user"),
    ]


def test_erased_users_leave_no_row(spark, scratch):
    values = ['"7",1,3.0', "-007,x", "﻿7", "70,1,3.0", "#7,1,3.0", "", "8,7,7", "\t7;1", "99999999999999999999,1,3.0"]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], LINES)
    log = spark.createDataFrame([(1, 7, 1, 3.0, AT, AT, "web")] * 2 + [(2, 8, 1, 3.0, None, AT, None)], LOG)
    requests = spark.createDataFrame([("7",), ("7",), (None,), ("5",), ("99999999999999999999",)], "owner string")
    tables = {"rating_log": log, "rating_lines": lines}
    report = {tuple(r) for r in erasure.erase_users(tables, requests, f"{scratch}/first").collect()}
    assert report == {("rating_log", 3, 2, 1), ("rating_lines", 9, 5, 2)}
    left = {name: spark.read.parquet(f"{scratch}/first/{name}.parquet") for name in tables}
    assert [r["value"] for r in left["rating_lines"].orderBy("line_no").collect()] == ["70,1,3.0", "#7,1,3.0", "", "8,7,7"]
    assert left["rating_log"].collect() == log.where("user_id = 8").collect()
    again = erasure.erase_users(left, requests, f"{scratch}/second").collect()
    assert {tuple(r) for r in again} == {("rating_log", 1, 0, 0), ("rating_lines", 4, 0, 0)}
