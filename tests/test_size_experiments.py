"""Fits of growing samples and of an expanded matrix."""

import threading

from pyspark.sql import functions as F

from ratingkit.plans import training


def test_samples_are_fitted_at_the_same_time(spark, monkeypatch):
    ratings = spark.range(400).selectExpr("cast(id % 40 as int) user_id", "cast(id div 40 as int) movie_id", "cast(id % 5 + 1 as double) rating")
    together = threading.Barrier(2)

    def fitted(sample, settings):
        together.wait(60)
        return sample.agg(F.count(F.lit(1)).cast("double").alias("mse"))

    monkeypatch.setattr(training, "evaluate_fit", fitted)
    half, whole = training.evaluate_by_size(ratings, (0.5, 1.0)).collect()
    assert 0 < half["n_ratings"] == half["mse"] < 400
    assert tuple(whole) == (1.0, 400, 40, 10, 400.0)
