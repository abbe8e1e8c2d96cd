import pytest

from ratingkit.operators import scoring as sc
from ratingkit.operators.solve import solve_users

# A rank-2 model small enough to check by hand.
USERS = [(1, [1.0, 0.0]), (2, [0.5, 1.0]), (3, [0.0, 2.0])]
MOVIES = [(10, [4.0, 1.0]), (20, [1.0, 2.0]), (30, [2.0, 1.0])]
RATINGS = [(1, 10, 4.0), (1, 20, 2.0), (2, 10, 3.0), (2, 30, 1.5), (3, 20, 5.0), (9, 10, 1.0)]


@pytest.fixture()
def model(spark):
    users = spark.createDataFrame(USERS, "user_id int, user_vec array<float>")
    movies = spark.createDataFrame(MOVIES, "movie_id int, movie_vec array<float>")
    return users, movies


def test_predict_score_and_mse(spark, model):
    users, movies = model
    ratings = spark.createDataFrame(RATINGS, "user_id int, movie_id int, rating double")
    scored = {(r["user_id"], r["movie_id"]): (r["prediction"], r["sq_err"]) for r in sc.score(ratings, users, movies, rank=2).collect()}
    assert (9, 10) not in scored
    assert scored[(1, 20)] == (1.0, 1.0) and scored[(2, 30)] == (2.0, 0.25)
    row = sc.mean_squared_error(sc.score(ratings, users, movies, rank=2)).first()
    assert row["n"] == 5 and row["mse"] == pytest.approx(0.45)


def test_objective(spark, model):
    users, movies = model
    ratings = spark.createDataFrame(RATINGS[:5], "user_id int, movie_id int, rating double")
    row = sc.objective(ratings, users, movies, reg=0.01, rank=2).first()
    assert row["sse"] == pytest.approx(2.25)
    assert row["penalty"] == pytest.approx(0.575)
    assert row["objective"] == pytest.approx(2.825)


def test_pairwise_weighting(spark, model):
    users, movies = model
    ratings = spark.createDataFrame(RATINGS[:5] + [(1, 20, 4.0)], "user_id int, movie_id int, rating double")
    row = sc.pairwise_mse(sc.score(ratings, users, movies, rank=2)).first()
    assert row["n_once"] == 6 and row["mse_once"] == pytest.approx(1.875)
    assert row["n_pairwise"] == 8 and row["mse_pairwise"] == pytest.approx(2.65625)


def test_fold_in_solve(spark, model):
    _, movies = model
    ratings = spark.createDataFrame([(7, 10, 4.0), (7, 20, 1.0)], "user_id int, movie_id int, rating double")
    row = solve_users(ratings, movies.withColumnRenamed("movie_vec", "vec"), reg=0.01, rank=2).first()
    assert row["n_ratings"] == 2
    assert row["features"] == pytest.approx([0.997969, 0.002427], abs=1e-6)


def test_compare_versions_and_activity(spark):
    uf = spark.createDataFrame(
        [(1, 1, [1.0, 0.0]), (1, 2, [1.0, 0.1]), (2, 1, [0.0, 1.0]), (2, 2, [0.0, 1.0])],
        "user_id bigint, model_version bigint, features array<float>",
    )
    mf = spark.createDataFrame(
        [(10, 1, [2.0, 0.0]), (10, 2, [2.0, 0.0]), (20, 1, [0.0, 3.0])],
        "movie_id bigint, model_version bigint, features array<float>",
    )
    ratings = spark.createDataFrame([(1, 10, 2.0), (2, 20, 3.0), (2, 10, 1.0)], "user_id int, movie_id int, rating double")
    row = sc.compare_versions(ratings, uf, mf, 1, 2, rank=2).first()
    assert row["n"] == 2 and row["mse_a"] == pytest.approx(0.5) and row["mse_b"] == pytest.approx(0.5)
    assert row["agree"]
    unscorable = {(r["model_version"], r["reason"]): r["n_ratings"] for r in sc.unscorable_ratings(ratings, uf, mf).collect()}
    assert unscorable == {(2, "no_movie"): 1}
