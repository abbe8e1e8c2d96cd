"""Jobs whose result has no exact SQL statement, checked by their laws."""

import pytest
from pyspark.sql import functions as F

from ratingkit.operators import events as ev
from ratingkit.plans import queries, training
from ratingkit.sources.tables import Tables


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_fit_and_evaluate_in_sample(spark, small):
    row = training.fit_and_evaluate_in_sample(spark, small).first()
    ratings = queries.ingest_rating_lines(spark, small)
    var = ratings.agg(F.var_pop("rating")).first()[0]
    assert row["n"] == ratings.count()
    assert 0 <= row["mse"] < var


def test_pairwise_counts_keys_squared(spark, small):
    row = training.fit_and_evaluate_pairwise(spark, small).first()
    ratings = queries.ingest_rating_lines(spark, small)
    n = ratings.groupBy("user_id", "movie_id").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0]
    assert row["n"] == n and row["mse"] >= 0


def test_fold_in_users_are_unknown_to_the_model(spark, small):
    folded = queries.fold_in_new_users(spark, small)
    t = Tables(spark, small)
    known = t.user_factors.where(F.col("model_version") == 20261101).select(F.col("user_id").cast("int").alias("user_id"))
    assert folded.join(known, "user_id").count() == 0
    assert folded.where(F.size("features") != 8).count() == 0


def test_sweeps_never_raise_the_objective(spark, small):
    from ratingkit.operators import solve
    from ratingkit.operators.factors import movie_vectors
    from ratingkit.operators.scoring import objective

    t = Tables(spark, small)
    current = ev.current_ratings(t.rating_log, t.movies)
    start = movie_vectors(t.movie_factors, 20261101, "vec")
    values = []
    for sweeps in (1, 2, 3):
        users, movies = solve.als_sweeps(current, start, sweeps)
        row = objective(current, users.withColumnRenamed("vec", "user_vec"), movies.withColumnRenamed("vec", "movie_vec")).first()
        values.append(row["objective"])
    assert values[0] >= values[1] * (1 - 1e-9) and values[1] >= values[2] * (1 - 1e-9)


def test_refreshed_lists_replace_only_their_users_lists(spark, scratch):
    from ratingkit.plans import recommend

    lists = lambda rows: spark.createDataFrame(rows, recommend.LISTS_SCHEMA)
    users = spark.createDataFrame([(2,), (3,)], "user_id int")
    table = recommend.lists_table(spark, f"{scratch}/lists")
    table.commit(lists([(1, 1, 10, 4.0), (2, 1, 10, 3.0), (2, 2, 11, 2.0), (3, 1, 12, 5.0)]))
    for _ in range(2):
        recommend.replace_lists(table, lists([(2, 1, 13, 4.5)]), users)
        assert sorted(map(tuple, table.read().collect())) == [(1, 1, 10, 4.0), (2, 1, 13, 4.5)]


def test_recent_raters_are_refreshed_in_the_full_table(spark, small):
    from ratingkit.plans import recommend
    from ratingkit.plans.workspace import lasting_dir

    full = {tuple(r)[:3] for r in queries.recommend_top_k(spark, small).collect()}
    refreshed = {tuple(r)[:3] for r in queries.recommend_for_recent_raters(spark, small).collect()}
    stored = recommend.lists_table(spark, lasting_dir(spark, "recommendations", small)).read().collect()
    assert refreshed and refreshed < full
    assert len(stored) == len(full) and {tuple(r)[:3] for r in stored} == full


def test_training_twice_keeps_one_copy_of_each_version(spark, small):
    from ratingkit.plans.workspace import lasting_dir

    t = Tables(spark, small)
    for _ in range(2):
        vectors = training.train_model_from_log(spark, small)
    store = lasting_dir(spark, "factor_store", small)
    for side, name in (("user", "user_factors"), ("movie", "movie_factors")):
        count = lambda df: {r["model_version"]: r["count"] for r in df.groupBy("model_version").count().collect()}
        expected = count(getattr(t, name)) | {training.NEW_VERSION: vectors.where(F.col("side") == side).count()}
        assert count(spark.read.parquet(f"{store}/{name}")) == expected


def test_convergence_curve_follows_the_fit(spark, small):
    t = Tables(spark, small)
    current = ev.current_ratings(t.rating_log, t.movies).select("user_id", "movie_id", "rating").persist()
    curve = training.convergence_curve(current, max_iterations=4).collect()
    assert [r["iterations"] for r in curve] == [1, 2, 3, 4] and {r["n"] for r in curve} == {current.count()}
    assert all(b["objective"] <= a["objective"] * (1 + 1e-6) for a, b in zip(curve, curve[1:]))
    fitted = training.fit_and_evaluate(current, training.AlsSettings(iterations=4)).first()["mse"]
    assert curve[-1]["mse"] == pytest.approx(fitted, rel=1e-3)


def test_two_seeds_and_growing_samples(spark, small):
    seeds = training.compare_fit_seeds(spark, small).first()
    assert seeds["abs_diff"] == pytest.approx(abs(seeds["mse_a"] - seeds["mse_b"])) and seeds["agree"] == (seeds["abs_diff"] <= 0.05)
    sizes = training.evaluate_by_size_job(spark, small).orderBy("fraction").collect()
    assert all(a["n_ratings"] <= b["n_ratings"] and a["n_users"] <= b["n_users"] for a, b in zip(sizes, sizes[1:]))
    t = Tables(spark, small)
    assert sizes[-1]["fraction"] < 1 or sizes[-1]["n_ratings"] == ev.current_ratings(t.rating_log, t.movies).count()
