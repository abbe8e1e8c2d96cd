"""Fitting jobs: the fit-and-evaluate job and its experiments, model training and storage.

Inputs are materialized once in the reliable checkpoint directory before fitting, so
ALS and the scoring pass that follows read stored rows instead of re-parsing the input,
and a lost executor recomputes from there. Every fit uses :class:`AlsSettings` (rank 8,
15 iterations, reg 0.01, seed 42, 10 blocks) unless a job varies one setting.
Jobs that report one row per fit collect only those few metric rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ratingkit.operators import events as ev
from ratingkit.operators import profile as prof
from ratingkit.operators import sampling as smp
from ratingkit.operators import scoring as sc
from ratingkit.operators.als import AlsSettings, factor_tables, fit_als, score_with_model, start_vectors
from ratingkit.operators.expand import DEFAULT_PATTERN, expand_fractal
from ratingkit.operators.factors import PREVIOUS_VERSION, movie_vectors, user_vectors
from ratingkit.operators.learned_pattern import expand_realistic
from ratingkit.operators.rating_blocks import SIDE_BY_SIDE, Model, RatingBlocks, held_out_error, side_by_side, total_figures
from ratingkit.plans import halving, ingest
from ratingkit.plans.backtest import fit_for_release
from ratingkit.plans.merge import read_if_written
from ratingkit.plans.workspace import cut_lineage, lasting_dir, new_run_dir
from ratingkit.sources.tables import Tables

SETTINGS = AlsSettings()

# Settings grid for tuning: rank, iterations and regularization.
GRID_RANKS = (4, 8, 10)
GRID_ITERATIONS = (10, 15)
GRID_REGS = (0.01, 0.1)

N_FOLDS = 5
# How many times the current ratings the expansion by a learned pattern gives.
REALISTIC_TIMES = 10


# --- jobs over DataFrames --------------------------------------------------------


def fit_and_evaluate(ratings: DataFrame, settings: AlsSettings = SETTINGS, duplicates: str = "once") -> DataFrame:
    """Fit ALS on ``ratings`` and report its in-sample error: one row ``mse, n``.

    ``duplicates="once"`` counts each rating once; ``"pairwise"`` weights a key that
    occurs ``k`` times by ``k`` per rating, as joining ratings back to predictions by key
    does (``n`` is then the sum of ``k^2``).
    """
    return evaluate_fit(cut_lineage(ratings.select("user_id", "movie_id", "rating")), settings, duplicates)


def evaluate_fit(stored: DataFrame, settings: AlsSettings = SETTINGS, duplicates: str = "once") -> DataFrame:
    """:func:`fit_and_evaluate` for ratings that are stored already, which are read as they are."""
    scored = score_with_model(stored, fit_als(stored, settings))
    if duplicates == "once":
        return sc.mean_squared_error(scored).select("mse", "n")
    if duplicates == "pairwise":
        pw = sc.pairwise_mse(scored)
        return pw.select(F.col("mse_pairwise").alias("mse"), F.col("n_pairwise").alias("n"))
    raise ValueError("duplicates must be 'once' or 'pairwise'")


def holdout(train: DataFrame, test: DataFrame, settings: AlsSettings = SETTINGS) -> dict:
    """Fit on ``train`` and score ``test`` ratings whose user and movie are known to the model."""
    model = fit_als(train, settings)
    test_row = sc.mean_squared_error(score_with_model(test, model)).first()
    return {"model": model, "n_scored": int(test_row["n"]), "mse_test": test_row["mse"]}


def holdout_mse(current: DataFrame, settings: AlsSettings = SETTINGS) -> DataFrame:
    """Split, fit on train, and report ``n_train, n_test, n_scored, mse_train, mse_test``."""
    spark = current.sparkSession
    split = cut_lineage(smp.split_ratings(current.select("user_id", "movie_id", "rating")))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    counts = split.groupBy().agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
    ).first()
    result = holdout(train, test, settings)
    train_row = sc.mean_squared_error(score_with_model(train, result["model"])).first()
    return spark.createDataFrame(
        [(counts["n_train"], counts["n_test"], result["n_scored"], train_row["mse"], result["mse_test"])],
        "n_train bigint, n_test bigint, n_scored bigint, mse_train double, mse_test double",
    )


def tune_grid(current: DataFrame, ranks=GRID_RANKS, iterations=GRID_ITERATIONS, regs=GRID_REGS) -> DataFrame:
    """Held-out error of every setting in the grid: ``rank, iterations, reg, n, mse``.

    All ranks and regularizations train side by side over the same stored ratings, each from the
    random vectors of its own fit. A fit of more iterations goes on from one of fewer.
    """
    spark = current.sparkSession
    split = cut_lineage(smp.split_ratings(current.select("user_id", "movie_id", "rating")))
    train = split.where(F.col("split") == "train")
    models = [Model(rank, reg, held=1) for rank in ranks for reg in regs]
    of_rank = {rank: start_vectors(train, replace(SETTINGS, rank=rank)) for rank in ranks}
    starts = side_by_side([of_rank[m.rank] for m in models], models)
    found, done = {}, 0
    with RatingBlocks(split.withColumn("part", (F.col("split") == "test").cast("int")), SIDE_BY_SIDE) as blocks:
        users = blocks.start("user_id", starts)
        for it in sorted(iterations):
            users = blocks.train(users, models, it - done)
            done = it
            for model, figures in zip(models, total_figures(users, models)):
                found[model.rank, it, model.reg] = held_out_error(figures)
    rows = [(rank, it, float(reg), *found[rank, it, reg]) for rank in ranks for it in iterations for reg in regs]
    return spark.createDataFrame(rows, "rank int, iterations int, reg double, n bigint, mse double")


def cross_validate(current: DataFrame, n_folds: int = N_FOLDS, settings: AlsSettings = SETTINGS) -> DataFrame:
    """k-fold held-out error: ``fold, n_train, n_scored, mse``; folds from the id hash.

    The models of all folds train side by side over the same stored ratings, each from the random
    vectors of its own fit.
    """
    spark = current.sparkSession
    folded = cut_lineage(smp.with_fold(current.select("user_id", "movie_id", "rating"), n_folds))
    models = [Model(settings.rank, settings.reg, held=f) for f in range(n_folds)]
    starts = side_by_side([start_vectors(folded.where(F.col("fold") != m.held), settings) for m in models], models)
    with RatingBlocks(folded.withColumnRenamed("fold", "part"), SIDE_BY_SIDE) as blocks:
        users = blocks.train(blocks.start("user_id", starts), models, settings.iterations)
        rows = [(m.held, int(sums["n"]), *held_out_error(sums)) for m, sums in zip(models, total_figures(users, models))]
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_scored bigint, mse double")


def convergence_curve(current: DataFrame, max_iterations: int = 15, reg: float = sc.DEFAULT_REG) -> DataFrame:
    """Objective and in-sample error after each iteration count: ``iterations, n, objective, mse``.

    Each point is the fit stopped after ``t`` iterations. Only the first iteration is a fit;
    the others continue from its vectors, movies before users, as the fit itself does. Since
    users are solved last, theirs follow from the movies, and the errors are summed on the way.
    """
    spark = current.sparkSession
    ratings = cut_lineage(current.select("user_id", "movie_id", "rating"))
    _, movies = factor_tables(fit_als(ratings, replace(SETTINGS, iterations=1, reg=reg)))
    models = [Model(SETTINGS.rank, reg)]
    rows = []
    with RatingBlocks(ratings) as blocks:
        users = blocks.stored(blocks.solve("user_id", blocks.start("movie_id", movies), models))
        for t in range(1, max_iterations + 1):
            if t > 1:
                users = blocks.train(users, models, 1)
            sums = total_figures(users, models)[0]
            n, sse = int(sums["n"]), sums["sse"]
            rows.append((t, n, sse + reg * sums["norms"], sse / n if n else None))
    return spark.createDataFrame(rows, "iterations int, n bigint, objective double, mse double")


def matrix_shape(ratings: DataFrame) -> Row:
    """``n_ratings, n_users, n_movies``; nothing else of the profile is computed, so no pairs are shuffled."""
    return prof.profile_ratings(ratings).select("n_ratings", "n_users", "n_movies").first()


def evaluate_by_size(current: DataFrame, fractions=smp.SIZE_FRACTIONS, settings: AlsSettings = SETTINGS) -> DataFrame:
    """Fit and evaluate nested user samples: ``fraction, n_ratings, n_users, n_movies, mse``.

    The samples are fitted at the same time, because one fit leaves cores idle while its largest block is solved.
    """
    spark = current.sparkSession
    ratings = cut_lineage(current.select("user_id", "movie_id", "rating"))

    def evaluate(fraction: float) -> tuple:
        sample = smp.sample_users(ratings, fraction)
        shape = matrix_shape(sample)
        mse = evaluate_fit(sample, settings).first()["mse"] if shape["n_ratings"] else None
        return float(fraction), *shape, mse

    with ThreadPoolExecutor(len(fractions)) as pool:
        rows = list(pool.map(inheritable_thread_target(spark)(evaluate), fractions))
    return spark.createDataFrame(rows, "fraction double, n_ratings bigint, n_users bigint, n_movies bigint, mse double")


def compare_seeds(current: DataFrame, seeds=(42, 7), tolerance: float = sc.AGREEMENT_TOLERANCE) -> DataFrame:
    """Fit twice with different seeds; ``model_a, model_b, mse_a, mse_b, abs_diff, agree``."""
    spark = current.sparkSession
    ratings = cut_lineage(current.select("user_id", "movie_id", "rating"))
    seed_a, seed_b = seeds
    mse_a = evaluate_fit(ratings, replace(SETTINGS, seed=seed_a)).first()["mse"]
    mse_b = evaluate_fit(ratings, replace(SETTINGS, seed=seed_b)).first()["mse"]
    diff = abs(mse_a - mse_b)
    return spark.createDataFrame(
        [(f"seed_{seed_a}", f"seed_{seed_b}", mse_a, mse_b, diff, diff <= tolerance)],
        "model_a string, model_b string, mse_a double, mse_b double, abs_diff double, agree boolean",
    )


def store_model_version(
    users: DataFrame, movies: DataFrame, store: str, version: int, trained_at=None
) -> tuple[DataFrame, DataFrame]:
    """Write a model version into a factor store (``<store>/user_factors``, ``<store>/movie_factors``).

    Both tables are partitioned by ``model_version`` and written with dynamic partition
    overwrite: a rerun replaces that version instead of doubling it, and other versions
    are untouched.
    """
    ts = F.current_timestamp() if trained_at is None else F.lit(trained_at).cast("timestamp")
    for name, frame, id_col in (("user_factors", users, "user_id"), ("movie_factors", movies, "movie_id")):
        out = frame.select(
            F.col(id_col).cast("bigint").alias(id_col),
            F.col("vec").cast("array<float>").alias("features"),
            ts.alias("trained_at"),
            F.lit(version).cast("bigint").alias("model_version"),
        )
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("model_version")
            .parquet(f"{store}/{name}")
        )
    spark = users.sparkSession

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(f"{store}/{name}").where(F.col("model_version") == version)

    return stored("user_factors"), stored("movie_factors")


def add_missing_versions(user_factors: DataFrame, movie_factors: DataFrame, store: str) -> None:
    """Copy the model versions that a factor store doesn't have yet into it; versions it has stay untouched."""
    spark = user_factors.sparkSession
    for name, given, id_col in (("user_factors", user_factors, "user_id"), ("movie_factors", movie_factors, "movie_id")):
        path = f"{store}/{name}"
        present = read_if_written(spark, path, "model_version bigint").distinct()
        missing = given.select(id_col, "features", "trained_at", "model_version").join(present, "model_version", "left_anti")
        missing.write.mode("append").partitionBy("model_version").parquet(path)


def train_model(
    rating_log: DataFrame, movies: DataFrame, run_dir: str, store: str, version: int, settings: AlsSettings = SETTINGS
) -> DataFrame:
    """Validate the log, build current ratings, fit, and store the model as ``version``.

    Returns ``side, id, features ARRAY<FLOAT>`` of the stored vectors.
    """
    clean, _ = ingest.write_event_tables(rating_log, movies, f"{run_dir}/events")
    current = cut_lineage(ev.latest_per_pair(clean).select("user_id", "movie_id", "rating"))
    model = fit_als(current, settings)
    users, movies_f = factor_tables(model)
    stored_users, stored_movies = store_model_version(users, movies_f, store, version)
    return stored_users.select(
        F.lit("user").alias("side"), F.col("user_id").cast("int").alias("id"), "features"
    ).unionByName(stored_movies.select(F.lit("movie").alias("side"), F.col("movie_id").cast("int").alias("id"), "features"))


# --- named jobs over a folder of tables ------------------------------------------

NEW_VERSION = 20261201
# The release run: the version it may store, and the end of its training ratings.
RELEASE_VERSION = 20261202
RELEASE_CUTOFF = "2026-11-01 00:00:00+00:00"


def _parsed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    ratings, _ = ingest.write_line_tables(Tables(spark, sf_dir).rating_lines, new_run_dir(spark, "lines"))
    return ratings


def _current(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return ev.current_ratings(t.rating_log, t.movies)


def fit_and_evaluate_in_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rating job on the export lines (bad lines quarantined): ``mse, n``."""
    return fit_and_evaluate(_parsed_lines(spark, sf_dir))


def fit_and_evaluate_pairwise(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rating job with repeated keys weighted as a join back by key: ``mse, n``."""
    return fit_and_evaluate(_parsed_lines(spark, sf_dir), duplicates="pairwise")


def evaluate_by_size_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluate_by_size(_current(spark, sf_dir))


def compare_fit_seeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    return compare_seeds(_current(spark, sf_dir))


def holdout_mse_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return holdout_mse(_current(spark, sf_dir))


def tune_als_by_halving(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out error of 16 settings, of which the better half trains on after each round."""
    return halving.tune_by_halving(_current(spark, sf_dir))


def tune_als_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tune_grid(_current(spark, sf_dir))


def cross_validate_als(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cross_validate(_current(spark, sf_dir))


def als_convergence_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    return convergence_curve(_current(spark, sf_dir))


def expand_ratings_fractal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fractally expanded current ratings, id range checked, written as a table."""
    from ratingkit.plans.writes import write_table

    expanded = expand_fractal(cut_lineage(_current(spark, sf_dir).select("user_id", "movie_id", "rating")), DEFAULT_PATTERN)
    return write_table(expanded, new_run_dir(spark, "expanded"))


def expand_ratings_realistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten times the current ratings by a pattern learned from them, written as a table."""
    from ratingkit.plans.writes import write_table

    ratings = cut_lineage(_current(spark, sf_dir).select("user_id", "movie_id", "rating"))
    return write_table(expand_realistic(ratings, REALISTIC_TIMES), new_run_dir(spark, "expanded_realistic"))


def fractal_expand_and_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scaling run: expand current ratings, then fit and evaluate: ``n_ratings, n_users, n_movies, mse``."""
    expanded = cut_lineage(expand_fractal(cut_lineage(_current(spark, sf_dir).select("user_id", "movie_id", "rating"))))
    shape = matrix_shape(expanded)
    mse = evaluate_fit(expanded).first()["mse"]
    return spark.createDataFrame(
        [(shape["n_ratings"], shape["n_users"], shape["n_movies"], mse)],
        "n_ratings bigint, n_users bigint, n_movies bigint, mse double",
    )


def train_model_from_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Production training run stored as model version 20261201 beside the versions given in the factor tables."""
    t = Tables(spark, sf_dir)
    store = lasting_dir(spark, "factor_store", sf_dir)
    add_missing_versions(t.user_factors, t.movie_factors, store)
    return train_model(t.rating_log, t.movies, new_run_dir(spark, "training"), store, NEW_VERSION)


def retrain_with_release_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on ratings before the cutoff and store the model only if it is no worse than the serving one later on.

    Other stored versions stay untouched, and a rerun replaces the new one.
    """
    t = Tables(spark, sf_dir)
    serving = user_vectors(t.user_factors, PREVIOUS_VERSION, "vec"), movie_vectors(t.movie_factors, PREVIOUS_VERSION, "vec")
    cutoff = F.to_timestamp(F.lit(RELEASE_CUTOFF))
    report, users, movies = fit_for_release(t.rating_log, t.movies, *serving, cutoff, SETTINGS)
    if report.first()["accepted"]:
        store = lasting_dir(spark, "factor_store", sf_dir)
        add_missing_versions(t.user_factors, t.movie_factors, store)
        store_model_version(users, movies, store, RELEASE_VERSION)
    return report
