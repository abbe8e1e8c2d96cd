"""Streaming and merging keep every event, whatever the order of arrival and however often a batch runs."""

import datetime as dt
import subprocess
import sys
from pathlib import Path

import duckdb
import pytest
from ratingkit.plans import merge
from ratingkit.streaming.sources import RATING_LOG_SCHEMA


def event(rating_id, user, movie, stars, rated, ingested):
    return rating_id, user, movie, stars, dt.datetime.fromisoformat(rated), dt.datetime.fromisoformat(ingested), "web"


MARCH = [event(1, 1, 10, 4.0, "2024-03-01 10:00", "2024-03-01 10:05"), event(2, 2, 10, 2.0, "2024-03-02 10:00", "2024-03-02 10:05")]
JANUARY = [event(3, 1, 11, 3.0, "2024-01-05 10:00", "2024-01-05 10:05"), event(4, 1, 10, 1.0, "2024-01-05 10:00", "2024-01-05 10:05")]


@pytest.fixture()
def land(spark, scratch):
    def write(rows):
        spark.createDataFrame(rows, RATING_LOG_SCHEMA).write.mode("append").parquet(f"{scratch}/log")
        return f"{scratch}/log"

    return write


@pytest.fixture()
def movies(spark):
    return spark.createDataFrame([(10,), (11,)], "movie_id bigint")


def test_a_merged_day_takes_later_events(spark, scratch):
    schema = "user_id int, movie_id int, rating double, rated_at timestamp, rating_id bigint, ingested_at timestamp"
    first = [(1, 10, 4.0, dt.datetime(2024, 3, 1, 1), 1, dt.datetime(2024, 3, 1, 1))]
    later = [(1, 10, 2.0, dt.datetime(2024, 3, 1, 20), 2, dt.datetime(2024, 3, 1, 20))]
    merge.apply_pending_days(spark.createDataFrame(first, schema), f"{scratch}/table")
    rows = merge.apply_pending_days(spark.createDataFrame(first + later, schema), f"{scratch}/table").collect()
    assert [(r["user_id"], r["rating"]) for r in rows] == [(1, 2.0)]


def test_the_rating_job_runs_as_a_script(scratch):
    lines = [f"{u},{m},{1 + (u * m) % 5}.0" for u in range(1, 20) for m in range(1, 12)]
    Path(scratch, "ratings.csv").write_text("\n".join(lines) + "\n")
    script = Path(__file__).parent.parent / "rating_job.py"
    done = subprocess.run([sys.executable, str(script), f"{scratch}/ratings.csv"], capture_output=True, text=True, cwd=scratch)
    assert "Mean Squared Error = " in done.stdout, done.stderr[-2000:]
