"""The streaming jobs over a folder of rating tables, by name.

``rating_log`` and ``rating_lines`` are read as streams, straight from their files. Each job
reads everything that has arrived, stops, and returns the state of its table.

``run`` is the folder that keeps a job's tables and its progress. A scheduled job passes the
same one each time and goes on where it stopped; without one, a job starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingkit.operators import factors as fac
from ratingkit.plans.workspace import new_run_dir
from ratingkit.sources.tables import RATING_LINES, RATING_LOG, Tables, table_path

VERSION = fac.CURRENT_VERSION


def _vectors(t: Tables) -> tuple[DataFrame, DataFrame]:
    return fac.user_vectors(t.user_factors, VERSION, "vec"), fac.movie_vectors(t.movie_factors, VERSION, "vec")
