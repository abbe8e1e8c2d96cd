"""Aligning, comparing and weighing stored models, and the dense core, against plain numpy."""

import numpy as np
import pytest

from ratingkit.operators import resample
from ratingkit.operators.dense_core import dense_core
from ratingkit.operators.scoring import popularity_corrected_mse

FACTORS = "{}_id bigint, model_version bigint, features array<double>"


def factor_tables(spark, users, movies):
    """Tables from ``{version: vectors by id}`` for each side."""
    tables = []
    for side, versions in (("user", users), ("movie", movies)):
        rows = [(i, v, list(map(float, vec))) for v, vecs in versions.items() for i, vec in vecs.items()]
        tables.append(spark.createDataFrame(rows, FACTORS.format(side)))
    return tables


def random_vectors(seed, ids, rank):
    draw = np.random.default_rng(seed)
    return {i: draw.normal(size=rank) for i in ids}


def test_interval_agrees_with_the_normal_approximation(spark):
    draw = np.random.default_rng(4)
    values = draw.normal(0.3, 2.0, 6000)
    rows = [(i // 60, i % 60, float(v)) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "user_id int, movie_id int, value double")
    means = {r["resample"]: (r["n"], r["mean"]) for r in resample.resampled_means(frame).collect()}
    assert means.pop(0) == (6000, pytest.approx(values.mean()))
    error = values.std() / np.sqrt(6000)
    low, high = np.percentile([m for _, m in means.values()], [2.5, 97.5])
    assert abs(low - (values.mean() - 1.96 * error)) < 0.4 * error
    assert abs(high - (values.mean() + 1.96 * error)) < 0.4 * error
    again = {r["resample"]: r["mean"] for r in resample.resampled_means(frame.orderBy("value").repartition(3)).collect()}
    assert all(again[i] == pytest.approx(m, rel=1e-9) for i, (_, m) in means.items())


def test_copies_are_poisson_distributed():
    keys = np.random.default_rng(5).integers(0, 2**63, 200_000, dtype=np.uint64)
    shares = np.bincount(resample.copies(keys, 7), minlength=4)[:4] / len(keys)
    assert shares == pytest.approx([0.3679, 0.3679, 0.1839, 0.0613], abs=0.004)
    assert abs(np.corrcoef(resample.copies(keys, 1), resample.copies(keys, 2))[0, 1]) < 0.01


def test_interval_of_equal_and_of_unrated_models(spark):
    users, movies = {i: [1.0, i / 10] for i in range(12)}, {j: [2.0, 1.0] for j in range(12)}
    better = {i: [1.5, i / 10] for i in users}
    tables = factor_tables(spark, {1: users, 2: users, 3: better}, {v: movies for v in (1, 2, 3)})
    rows = [(i, j, 3.0 + i / 10 + (i + j) % 2 / 10) for i in users for j in movies]
    ratings = spark.createDataFrame(rows, "user_id int, movie_id int, rating double")
    compare = lambda r, b: resample.compare_with_interval(r, *tables, 1, b, rank=2).first()
    assert tuple(compare(ratings, 2)) == (1, 2, 144, 0.0, 0.0, 0.0, False)
    row = compare(ratings, 3)
    assert row["differs"] and 0 < row["low"] < row["diff"] < row["high"]
    assert tuple(compare(ratings.limit(0), 2)) == (1, 2, 0, None, None, None, False)


def test_popularity_correction(spark):
    # Movie 1 has three ratings, one of them by a user without a vector; movie 2 has one.
    tables = factor_tables(spark, {1: {1: [1], 2: [1]}, 2: {9: [1]}, 3: {1: [1]}}, {1: {1: [3], 2: [4]}, 2: {9: [1]}})
    ratings = spark.createDataFrame([(1, 1, 4.0), (2, 1, 5.0), (3, 1, 1.0), (2, 2, 4.5)], "user_id int, movie_id int, rating double")
    rows = {r["model_version"]: r for r in popularity_corrected_mse(ratings, *tables, rank=1).collect()}
    assert rows.keys() == {1, 2}
    assert tuple(rows[2])[1:] == (0, None, None, None)
    # Squared errors 1, 4 and 0.25 with the weights 1/3, 1/3 and 1.
    assert rows[1]["n"] == 3 and rows[1]["mse"] == pytest.approx(5.25 / 3)
    assert rows[1]["corrected_mse"] == pytest.approx((5 / 3 + 0.25) / (5 / 3))
    assert rows[1]["n_effective"] == pytest.approx((5 / 3) ** 2 / (2 / 9 + 1))


def test_popularity_correction_comes_closer_to_the_error_over_all_movies(spark):
    draw = np.random.default_rng(6)
    # Popular movies are predicted well, rare ones badly.
    chance = np.linspace(0.05, 0.9, 40)
    off = 2 * (1 - chance)
    rated = draw.random((300, 40)) < chance
    rows = [(int(i), int(j), float(3 + off[j])) for i, j in np.argwhere(rated)]
    tables = factor_tables(spark, {1: {i: [1] for i in range(300)}}, {1: {j: [3] for j in range(40)}})
    row = popularity_corrected_mse(spark.createDataFrame(rows, "user_id int, movie_id int, rating double"), *tables, rank=1).first()
    true = (off**2).mean()
    assert abs(row["corrected_mse"] - true) < 0.05 * abs(row["mse"] - true)


def core_by_definition(rows, k):
    while True:
        kept = [r for r in rows if all(sum(o[i] == r[i] for o in rows) >= k for i in (0, 1))]
        if len(kept) == len(rows):
            return sorted(rows)
        rows = kept


def test_dense_core(spark):
    schema = "user_id int, movie_id int, rating double"
    draw = np.random.default_rng(7)
    rows = [(int(u), int(m), 3.0) for u, m in {(a * a // 40, b) for a, b in draw.integers(0, 25, (130, 2))}]
    for k in (1, 2, 4, 6, 20):
        found = dense_core(spark.createDataFrame(rows, schema), k)
        assert sorted(map(tuple, found.collect())) == core_by_definition(rows, k)
    # A chain falls apart from its ends, one rating after the other; a ring stays.
    chain = [(i // 2, (i + 1) // 2, 1.0) for i in range(24)]
    ring = [(100 + i, 100 + (i + d) % 3, 1.0) for i in range(3) for d in (0, 1)]
    assert sorted(map(tuple, dense_core(spark.createDataFrame(chain + ring, schema), 2).collect())) == sorted(ring)
    assert dense_core(spark.createDataFrame([], schema), 2).count() == 0
