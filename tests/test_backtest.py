"""Backtests, the release gate and explanations, against plain computations over all pairs."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingkit.operators import events as ev
from ratingkit.operators.explain import explain_lists
from ratingkit.plans import queries, training
from ratingkit.plans.workspace import lasting_dir
from ratingkit.sources.tables import Tables


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def vectors(df, id_col, version):
    rows = df.where(F.col("model_version") == version).select(id_col, "features").collect()
    return {r[0]: np.array(r[1], dtype=np.float64) for r in rows}


def ratings_of(df):
    out = defaultdict(dict)
    for user, movie, stars in df.select("user_id", "movie_id", "rating").collect():
        out[user][movie] = stars
    return out


def test_backtest_equals_lists_made_in_full(spark, small):
    t = Tables(spark, small)
    got = {(r["model_version"], r["method"]): r for r in queries.backtest_recommendations(spark, small).collect()}
    versions = [r[0] for r in t.user_factors.select("model_version").distinct().collect()]
    assert set(got) == {(v, m) for v in versions for m in ("model", "popular")}
    for version in versions:
        at = t.user_factors.where(F.col("model_version") == version).select("trained_at").distinct()
        before = t.rating_log.join(at, F.col("rated_at") < F.col("trained_at"), "left_semi")
        known = ratings_of(ev.current_ratings(before, t.movies))
        since = ev.current_ratings(t.rating_log, t.movies).join(at, F.col("rated_at") >= F.col("trained_at"), "left_semi")
        later = {u: {m: s for m, s in own.items() if m not in known[u]} for u, own in ratings_of(since).items()}
        users, movies = vectors(t.user_factors, "user_id", version), vectors(t.movie_factors, "movie_id", version)
        popularity = defaultdict(int)
        for own in known.values():
            for m in own:
                popularity[m] += 1
        for method in ("model", "popular"):
            stars, precision, recall = [], [], []
            for u, own in later.items():
                if u not in users or not own:
                    continue
                score = (lambda m: users[u] @ movies[m]) if method == "model" else popularity.__getitem__
                best = sorted((m for m in movies if m not in known[u]), key=lambda m: (-score(m), m))[:10]
                hits = [own[m] for m in best if m in own]
                stars += hits
                precision.append(len(hits) / 10)
                recall.append(len(hits) / len(own))
            row = got[version, method]
            assert (row["n_users"], row["n_hits"]) == (len(precision), len(stars))
            assert np.allclose([row["precision"], row["recall"]], [np.mean(precision), np.mean(recall)])
            assert np.isclose(row["mean_rating"], np.mean(stars)) if stars else row["mean_rating"] is None


def test_explanations_name_the_greatest_contribution(spark):
    rng = np.random.default_rng(5)
    h = {m: rng.normal(size=8).astype(np.float32).astype(float) for m in range(1, 9)}
    h[3] = h[2]  # Equal vectors and stars: the smaller id is named.
    stars = {1: {1: 4.0, 2: 5.0, 3: 5.0, 4: 0.5}, 2: {5: 3.0, 99: 5.0}}
    movies = spark.createDataFrame([(m, v.tolist()) for m, v in h.items()], "movie_id int, vec array<float>")
    ratings = spark.createDataFrame([(u, m, s) for u, own in stars.items() for m, s in own.items()], "user_id int, movie_id int, rating double")
    lists = spark.createDataFrame([(u, p, m) for u in (1, 2, 3) for p, m in ((1, 6), (2, 7), (3, 8))], "user_id int, position int, movie_id int")
    got = explain_lists(lists, ratings, movies).collect()
    assert len(got) == 9
    for user, _, movie, because, rating, contribution in got:
        rated = {m: s for m, s in stars.get(user, {}).items() if m in h}
        if not rated:
            assert (because, rating, contribution) == (None, None, None)
            continue
        a = sum(np.outer(h[m], h[m]) for m in rated) + 0.01 * len(rated) * np.eye(8)
        parts = {m: s * h[movie] @ np.linalg.solve(a, h[m]) for m, s in rated.items()}
        best = max(parts.values())
        assert np.isclose(contribution, best) and np.isclose(parts[because], best) and rating == rated[because]
        assert because != 3 or parts[3] > parts[2] + 1e-9


def test_release_run_stores_only_an_accepted_model(spark, small):
    t = Tables(spark, small)
    for _ in range(2):
        row = training.retrain_with_release_gate(spark, small).first()
    cutoff = F.to_timestamp(F.lit(training.RELEASE_CUTOFF))
    train = ev.current_ratings(t.rating_log.where(F.col("rated_at") < cutoff), t.movies)
    assert row["n_train"] == train.count() and row["n_test"] > 0
    assert row["mse_train"] < train.agg(F.var_pop("rating")).first()[0]
    assert row["accepted"] == (row["mse_new"] <= row["mse_serving"])
    path = f"{lasting_dir(spark, 'factor_store', small)}/user_factors"
    if row["accepted"]:
        stored = spark.read.parquet(path).where(F.col("model_version") == training.RELEASE_VERSION)
        assert stored.count() == train.select("user_id").distinct().count()


def test_all_versions_share_one_pass_over_the_log(spark, small, monkeypatch):
    passes, valid = [], ev.row_valid_events
    monkeypatch.setattr(ev, "row_valid_events", lambda log: passes.append(log) or valid(log))
    assert queries.backtest_recommendations(spark, small).select("model_version").distinct().count() == 2
    assert len(passes) == 1
