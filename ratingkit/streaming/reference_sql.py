"""DuckDB reference SQL for the streaming jobs: each stream's final result equals a batch definition."""

from __future__ import annotations

from ratingkit.plans import reference_sql as ref

# Per UTC day of rated_at: scored clean events with a rating, replays once.
STREAM_DAILY_MODEL_ERROR = f"""WITH {ref._EVENTS},
uv AS (SELECT CAST(user_id AS INTEGER) AS user_id, CAST(features AS DOUBLE[]) AS v FROM user_factors WHERE model_version = 20261101),
mv AS (SELECT CAST(movie_id AS INTEGER) AS movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors WHERE model_version = 20261101),
s AS (
  SELECT CAST(timezone('UTC', c.rated_at) AS DATE) AS day, c.rating - list_dot_product(u.v, m.v) AS err
  FROM clean c JOIN uv u ON u.user_id = c.user_id JOIN mv m ON m.movie_id = c.movie_id
  WHERE c.rating IS NOT NULL
)
SELECT day, count(*) AS n, avg(err * err) AS mse FROM s GROUP BY day"""


def stream_sql() -> dict[str, str]:
    return {
        "stream_ingest_rating_lines": ref.INGEST_RATING_LINES,
        "stream_current_ratings": ref.CURRENT_RATINGS,
        "stream_daily_model_error": STREAM_DAILY_MODEL_ERROR,
        "merge_current_ratings": ref.CURRENT_RATINGS,
    }
