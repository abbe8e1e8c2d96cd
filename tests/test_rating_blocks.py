"""Half-steps over stored blocks of ratings, against the plain half-step and the objective."""

import numpy as np
import pytest

from ratingkit.operators import solve
from ratingkit.plans import training


@pytest.fixture(scope="module")
def ratings(spark):
    draw = np.random.default_rng(3)
    pairs = np.argwhere(draw.random((50, 30)) < 0.4)
    return spark.createDataFrame([(int(u), int(m), float(draw.integers(1, 11)) / 2) for u, m in pairs], "user_id int, movie_id int, rating double").cache()


@pytest.fixture(scope="module")
def movie_vecs(spark):
    """Vectors of all rated movies but one, and of one without ratings."""
    draw = np.random.default_rng(4)
    return spark.createDataFrame([(m, draw.normal(size=3).tolist()) for m in [*range(29), 99]], "movie_id int, vec array<double>").cache()


@pytest.fixture()
def no_plain_half_steps(monkeypatch):
    def shuffled(*_):
        raise AssertionError("a half-step shuffles all ratings")

    monkeypatch.setattr(solve, "normal_equations", shuffled)


def test_sweeps_leave_the_ratings_in_their_blocks(ratings, movie_vecs, no_plain_half_steps):
    users, movies = solve.als_sweeps(ratings, movie_vecs, 2, 0.1, 3)
    assert (users.count(), movies.count()) == (ratings.select("user_id").distinct().count(), 30)


def test_the_convergence_curve_leaves_the_ratings_in_their_blocks(ratings, no_plain_half_steps):
    curve = training.convergence_curve(ratings, 4, 0.1).collect()
    assert [r["iterations"] for r in curve] == [1, 2, 3, 4] and {r["n"] for r in curve} == {ratings.count()}
    assert all(b["objective"] <= a["objective"] * (1 + 1e-6) for a, b in zip(curve, curve[1:]))
