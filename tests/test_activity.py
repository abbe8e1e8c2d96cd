"""Active users and movies of any period, against exact counts."""

import datetime as dt
from collections import defaultdict

from ratingkit.operators import activity
from ratingkit.operators import events as ev
from ratingkit.plans.queries import active_raters_by_day

SCHEMA = "user_id int, movie_id int, rated_at timestamp"


def test_periods_of_a_few_days(spark):
    at = lambda day, hour=1: dt.datetime(2026, 3, day, hour)
    rows = [(1, 10, at(1)), (1, 11, at(1, 23)), (1, 10, at(2)), (2, 10, at(2)), (3, 12, at(7))]
    daily = activity.daily_summaries(spark.createDataFrame(rows, SCHEMA))
    found = {r["day"].day: tuple(r)[1:] for r in activity.active_by_day(daily, 3).collect()}
    assert found == {1: (2, 1, 2), 2: (4, 2, 2), 3: (4, 2, 2), 4: (2, 2, 1), 5: (0, 0, 0), 6: (0, 0, 0), 7: (1, 1, 1)}
    assert tuple(activity.active_between(daily, "2026-03-02", "2026-03-31").first()) == (3, 3, 2)
    assert tuple(activity.active_between(daily, "2025-01-01", "2025-12-31").first()) == (0, 0, 0)
    assert activity.active_by_day(daily.limit(0)).count() == 0


def test_counts_of_the_log_are_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    clean = ev.clean_events(spark.read.parquet(f"{folder}/rating_log.parquet"), spark.read.parquet(f"{folder}/movies.parquet"))
    by_day = defaultdict(list)
    for r in clean.where("rating IS NOT NULL").select("user_id", "movie_id", "rated_at").collect():
        by_day[r["rated_at"].date()].append((r["user_id"], r["movie_id"]))
    rows = active_raters_by_day(spark, folder).collect()
    assert len(rows) == (max(by_day) - min(by_day)).days + 1
    for r in rows:
        events = [e for back in range(30) for e in by_day.get(r["day"] - dt.timedelta(days=back), [])]
        assert r["n_events"] == len(events)
        for i, name in enumerate(("approx_users", "approx_movies")):
            exact = len({e[i] for e in events})
            assert abs(r[name] - exact) <= 0.05 * exact
