"""Vectors kept from stored sums, against solving everything anew after each day."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingkit.operators import events as ev
from ratingkit.operators import factors as fac
from ratingkit.operators.solve import solve_users
from ratingkit.plans import user_vectors
from ratingkit.plans.queries import update_user_factors_daily

SCHEMA = "rating_id bigint, user_id int, movie_id int, rating double, rated_at timestamp, ingested_at timestamp"
DAY = dt.datetime(2026, 1, 1, 12)


def made_up_log(n, seed):
    """Random events of few users and movies, many of them late, cleared, or with the stars from before."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        arrived = DAY + dt.timedelta(days=draw.randrange(12))
        rated = arrived - dt.timedelta(hours=draw.choice([0, 0, 1, 30, 200]))
        rows.append((i, draw.randrange(6), draw.randrange(7), draw.choice([None, 1.0, 4.0, 4.5]), rated, arrived))
    return rows


def vectors_by_definition(rows, vecs, reg):
    """Apply one day after the other; solve each user from all current ratings."""
    best, changed = {}, {}
    usable = lambda: {k: e[2] for k, e in best.items() if e[2] is not None and k[1] in vecs}
    for day in sorted({r[5].date() for r in rows}):
        before = usable()
        for i, u, m, stars, rated, arrived in rows:
            if arrived.date() == day and ((u, m) not in best or (rated, i) > best[u, m][:2]):
                best[u, m] = (rated, i, stars)
        after = usable()
        changed.update({u: day for u, m in before.keys() | after.keys() if before.get((u, m)) != after.get((u, m))})
    out = {}
    for user in {u for u, _ in usable()}:
        own = [(np.array(vecs[m]), stars) for (u, m), stars in usable().items() if u == user]
        a = sum(np.outer(h, h) for h, _ in own) + reg * len(own) * np.eye(len(own[0][0]))
        out[user] = (np.linalg.solve(a, sum(s * h for h, s in own)), len(own), changed[user])
    return out


def assert_vectors(found, expected):
    rows = {r["user_id"]: r for r in found.collect()}
    assert rows.keys() == expected.keys()
    for user, (features, n, changed_on) in expected.items():
        assert np.allclose(rows[user]["features"], features, rtol=0, atol=1e-9)
        assert (rows[user]["n_ratings"], rows[user]["changed_on"]) == (n, changed_on)


@pytest.mark.parametrize("stops", [[11], [3, 3, 4, 11]])
def test_batches_equal_day_by_day_solving(spark, scratch, stops):
    vecs = {m: np.random.default_rng(m).normal(size=3).tolist() for m in range(6)}
    rows = made_up_log(220, 1)
    log = spark.createDataFrame(rows + rows[:20], SCHEMA).dropDuplicates(["rating_id"])
    movies = spark.createDataFrame(list(vecs.items()), "movie_id int, vec array<double>")
    for stop in stops:
        until = (DAY + dt.timedelta(days=stop)).date()
        found = user_vectors.apply_pending_days(log, movies, scratch, str(until), 0.1, 3)
        if stop in (3, 11):
            assert_vectors(found, vectors_by_definition([r for r in rows if r[5].date() <= until], vecs, 0.1))
    user_vectors.compact(spark, scratch)
    assert_vectors(user_vectors.read_vectors(spark, scratch), vectors_by_definition(rows, vecs, 0.1))


def test_stopped_and_repeated_batches_change_nothing(spark, scratch, monkeypatch):
    vecs = {m: [1.0 + m, 2.0] for m in range(7)}
    rows = made_up_log(80, 2)
    log = spark.createDataFrame(rows, SCHEMA)
    movies = spark.createDataFrame(list(vecs.items()), "movie_id int, vec array<double>")
    run = lambda: user_vectors.apply_pending_days(log, movies, scratch, reg=0.1, rank=2)
    user_vectors.apply_pending_days(log, movies, scratch, "2026-01-05", 0.1, 2)
    append = user_vectors._Store.append

    def stop_at_users(store, table, *rest):
        if table == "users":
            raise RuntimeError("stopped")
        append(store, table, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(user_vectors._Store, "append", stop_at_users)
        with pytest.raises(RuntimeError):
            run()
    expected = vectors_by_definition(rows, vecs, 0.1)
    assert_vectors(run(), expected)
    events = log.withColumn("day", F.to_date("ingested_at"))
    user_vectors.apply_events(events, spark.createDataFrame([], "day date, n bigint"), movies, scratch, 0.1, 2)
    assert_vectors(user_vectors.read_vectors(spark, scratch), expected)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_daily_vectors_equal_a_full_solve(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    movies = fac.movie_vectors(read("movie_factors"), fac.CURRENT_VERSION, "vec")
    full = solve_users(ev.current_ratings(read("rating_log"), read("movies")), movies)
    full = {r["user_id"]: r for r in full.collect()}
    daily = {r["user_id"]: r for r in update_user_factors_daily(spark, folder).collect()}
    assert daily.keys() == full.keys()
    for user, row in full.items():
        assert row["n_ratings"] == daily[user]["n_ratings"]
        assert np.allclose(row["features"], daily[user]["features"], rtol=0, atol=1e-6)


def test_a_batch_shuffles_its_events_once(spark, capsys):
    events = spark.createDataFrame(made_up_log(40, 3), SCHEMA).withColumn("day", F.to_date("ingested_at"))
    stored = events.select("user_id", "movie_id", F.struct("rated_at", "rating_id", "rating").alias("last"))
    user_vectors._changes(events, stored).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
