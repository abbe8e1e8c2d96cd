"""Command-line rating job: parse rating lines, fit ALS, print the in-sample error.

    spark-submit rating_job.py <text files or folder>
    python -m ratingkit.cli --tables <folder with rating_lines.parquet>

Lines that do not parse are quarantined (written next to the parsed ratings under the
session's output folder) instead of failing the job.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ratingkit.plans.ingest import write_line_tables
from ratingkit.plans.training import fit_and_evaluate
from ratingkit.plans.workspace import new_run_dir
from ratingkit.sources.lines import read_lines
from ratingkit.sources.tables import RATING_LINES, read_table


def main(argv: list[str] | None = None) -> float | None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("path", nargs="?", help="headerless user,movie,stars text files")
    parser.add_argument("--tables", help="folder holding a rating_lines table instead of text files")
    args = parser.parse_args(argv)
    if not args.path and not args.tables:
        parser.error("give a path to rating lines or --tables")
    spark = SparkSession.builder.appName("ratingkit-rating-job").getOrCreate()
    lines = read_table(spark, args.tables, RATING_LINES) if args.tables else read_lines(spark, args.path)
    ratings, _ = write_line_tables(lines, new_run_dir(spark, "rating_job") + "/lines")
    mse = fit_and_evaluate(ratings).first()["mse"]
    print(f"Mean Squared Error = {mse}")
    return mse


if __name__ == "__main__":
    main()
