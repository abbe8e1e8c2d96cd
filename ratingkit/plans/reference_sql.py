"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

Each constant is a standalone query over views named like the tables (``rating_log``,
``rating_lines``, ``movies``, ``user_factors``, ``movie_factors``). They restate the
definitions plainly, with window functions and full pair enumeration where that is the
clearest statement, and serve as test oracles on small tables; the Spark jobs compute
the same results with plans that scale.
"""

from __future__ import annotations

# Valid events: distinct rating_id rows passing every check.
_EVENTS = """
events AS (SELECT DISTINCT * FROM rating_log),
checked AS (
  SELECT e.*,
    CASE WHEN e.user_id < 0 OR e.user_id > 2147483647 THEN 'bad_user'
         WHEN e.movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
         WHEN e.rating IS NOT NULL AND (isnan(e.rating) OR e.rating NOT IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)) THEN 'bad_rating'
         WHEN e.rated_at IS NULL THEN 'no_time'
    END AS reason
  FROM events e
),
clean AS (
  SELECT rating_id, CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id, rating,
         rated_at, ingested_at, lower(trim(source, ' ' || chr(9) || chr(10) || chr(13))) AS source
  FROM checked WHERE reason IS NULL
)"""

_CURRENT = (
    _EVENTS
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating_id DESC) AS rn
  FROM clean
),
current AS (
  SELECT user_id, movie_id, rating, rated_at, rating_id FROM ranked WHERE rn = 1 AND rating IS NOT NULL
)"""
)

_WS = "' ' || chr(9) || chr(13) || chr(10)"

# Export lines with their parse results and first failing reason.
_LINES = f"""
l0 AS (
  SELECT file_name, line_no, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS parts
  FROM rating_lines
),
l1 AS (
  SELECT *, len(parts) AS n_fields,
         trim(parts[1], {_WS}) AS f1, trim(parts[2], {_WS}) AS f2, trim(parts[3], {_WS}) AS f3
  FROM l0
),
l2 AS (
  SELECT *,
    CASE WHEN regexp_full_match(f1, '-?[0-9]+') THEN TRY_CAST(f1 AS INTEGER) END AS user_id,
    CASE WHEN regexp_full_match(f2, '-?[0-9]+') THEN TRY_CAST(f2 AS INTEGER) END AS movie_id,
    CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(f3 AS DOUBLE)) THEN TRY_CAST(f3 AS DOUBLE) END AS rating
  FROM l1
),
lines AS (
  SELECT *,
    CASE WHEN trim(value, {_WS}) = '' THEN 'blank'
         WHEN (CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END)
              = 'userId,movieId,rating,timestamp' THEN 'header'
         WHEN n_fields < 3 THEN 'too_few_fields'
         WHEN user_id IS NULL THEN 'bad_user'
         WHEN movie_id IS NULL THEN 'bad_movie'
         WHEN rating IS NULL THEN 'bad_rating'
    END AS reason
  FROM l2
),
parsed AS (SELECT file_name, line_no, user_id, movie_id, rating FROM lines WHERE reason IS NULL)"""

VALIDATE_RATING_LOG = f"""WITH {_EVENTS}
SELECT rating_id, user_id, movie_id, rating, reason FROM checked WHERE reason IS NOT NULL"""

CLEAN_RATING_EVENTS = f"""WITH {_EVENTS}
SELECT * FROM clean"""

CURRENT_RATINGS = f"""WITH {_CURRENT}
SELECT * FROM current"""

DUPLICATE_RATING_KEYS = f"""WITH {_EVENTS}
SELECT user_id, movie_id, count(*) AS n_events, count(*) FILTER (WHERE rating IS NULL) AS n_clears,
       count(DISTINCT rating) AS n_distinct_ratings, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM clean GROUP BY user_id, movie_id HAVING count(*) > 1"""

CLEAN_MOVIES = """SELECT CAST(movie_id AS INTEGER) AS movie_id,
       regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS title,
       CASE WHEN genres = '(no genres listed)' THEN CAST([] AS VARCHAR[]) ELSE string_split(genres, '|') END AS genres,
       CAST(release_year AS INTEGER) AS release_year
FROM movies"""

INGEST_RATING_LINES = f"""WITH {_LINES}
SELECT * FROM parsed"""

RATING_LINE_REJECTS = f"""WITH {_LINES}
SELECT file_name, line_no, reason, value FROM lines WHERE reason IS NOT NULL"""

PREPARE_RATINGS_EXPORT = """SELECT file_name, line_no, array_to_string(string_split(value, ',')[1:3], ',') AS value
FROM rating_lines
WHERE value <> ''
  AND (CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END) <> 'userId,movieId,rating,timestamp'"""

EXPORT_TRAINING_CSV = f"""WITH {_CURRENT}
SELECT user_id, movie_id, CAST(user_id AS VARCHAR) || ',' || CAST(movie_id AS VARCHAR) || ',' || printf('%.1f', rating) AS value
FROM current"""

PROFILE_RATINGS = f"""WITH {_LINES}
SELECT count(*) AS n_ratings,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM parsed)) AS n_pairs,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       CAST((SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM parsed)) AS DOUBLE)
         / NULLIF(CAST(count(DISTINCT user_id) AS DOUBLE) * count(DISTINCT movie_id), 0) AS density,
       avg(rating) AS mean_rating, var_pop(rating) AS var_rating
FROM parsed"""

USER_RATING_COUNTS = f"""WITH {_CURRENT}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM current GROUP BY user_id"""

MOVIE_RATING_STATS = f"""WITH {_CURRENT}
SELECT c.movie_id, regexp_replace(any_value(m.title), '^\\s+|\\s+$', '', 'g') AS title,
       count(*) AS n_ratings, count(DISTINCT c.user_id) AS n_users, avg(c.rating) AS mean_rating
FROM current c LEFT JOIN movies m ON m.movie_id = c.movie_id
GROUP BY c.movie_id"""

RATING_VALUE_HISTOGRAM = f"""WITH {_CURRENT}
SELECT rating, count(*) AS n, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM current) AS share
FROM current GROUP BY rating"""

SAMPLE_USERS = f"""WITH {_CURRENT}
SELECT user_id, movie_id, rating FROM current
WHERE substr(md5('42:' || CAST(user_id AS VARCHAR)), 1, 4) < '1999'"""

SPLIT_RATINGS = f"""WITH {_CURRENT}
SELECT user_id, movie_id, rating,
       CASE WHEN substr(md5('42:' || CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)), 1, 4) < 'cccd'
            THEN 'train' ELSE 'test' END AS split
FROM current"""

NESTED_SAMPLES_PROFILE = f"""WITH {_CURRENT},
fractions(fraction, threshold) AS (VALUES (0.01, '028f'), (0.1, '1999'), (0.5, '8000'), (1.0, NULL)),
tagged AS (
  SELECT f.fraction, c.user_id, c.movie_id FROM fractions f JOIN current c
    ON f.threshold IS NULL OR substr(md5('42:' || CAST(c.user_id AS VARCHAR)), 1, 4) < f.threshold
)
SELECT CAST(f.fraction AS DOUBLE) AS fraction, count(t.user_id) AS n_ratings,
       count(DISTINCT t.user_id) AS n_users, count(DISTINCT t.movie_id) AS n_movies,
       count(t.user_id) / NULLIF(CAST(count(DISTINCT t.user_id) AS DOUBLE) * count(DISTINCT t.movie_id), 0) AS density
FROM fractions f LEFT JOIN tagged t ON t.fraction = f.fraction
GROUP BY f.fraction"""

MEAN_PREDICTOR_MSE = f"""WITH {_CURRENT},
s AS (
  SELECT rating, substr(md5('42:' || CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)), 1, 4) < 'cccd' AS is_train
  FROM current
),
m AS (SELECT avg(rating) AS train_mean, var_pop(rating) AS train_var, count(*) AS n_train FROM s WHERE is_train)
SELECT m.n_train, (SELECT count(*) FROM s WHERE NOT is_train) AS n_test, m.train_mean, m.train_var,
       (SELECT avg((rating - m.train_mean) * (rating - m.train_mean)) FROM s WHERE NOT is_train) AS test_mse
FROM m"""

# Vectors of the current stored version, and current ratings scored with them.
_SCORED = (
    _CURRENT
    + """,
uv AS (SELECT CAST(user_id AS INTEGER) AS user_id, CAST(features AS DOUBLE[]) AS v FROM user_factors WHERE model_version = 20261101),
mv AS (SELECT CAST(movie_id AS INTEGER) AS movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors WHERE model_version = 20261101),
scored AS (
  SELECT c.user_id, c.movie_id, c.rating, list_dot_product(u.v, m.v) AS prediction
  FROM current c JOIN uv u ON u.user_id = c.user_id JOIN mv m ON m.movie_id = c.movie_id
)"""
)

FACTOR_TABLES_LONG = """SELECT 'user' AS side, CAST(user_id AS INTEGER) AS id, CAST(i - 1 AS INTEGER) AS dim, CAST(features[i] AS DOUBLE) AS value
FROM user_factors, range(1, 9) r(i) WHERE model_version = 20261101
UNION ALL
SELECT 'movie', CAST(movie_id AS INTEGER), CAST(i - 1 AS INTEGER), CAST(features[i] AS DOUBLE)
FROM movie_factors, range(1, 9) r(i) WHERE model_version = 20261101"""

FACTOR_DRIFT_BETWEEN_VERSIONS = """WITH pairs AS (
  SELECT 'user' AS side, a.user_id AS id, CAST(a.features AS DOUBLE[]) AS va, CAST(b.features AS DOUBLE[]) AS vb
  FROM user_factors a JOIN user_factors b ON a.user_id = b.user_id
  WHERE a.model_version = 20260601 AND b.model_version = 20261101
  UNION ALL
  SELECT 'movie', a.movie_id, CAST(a.features AS DOUBLE[]), CAST(b.features AS DOUBLE[])
  FROM movie_factors a JOIN movie_factors b ON a.movie_id = b.movie_id
  WHERE a.model_version = 20260601 AND b.model_version = 20261101
)
SELECT side, CAST(id AS INTEGER) AS id, list_distance(va, vb) AS distance,
       CASE WHEN list_dot_product(va, va) > 0 AND list_dot_product(vb, vb) > 0
            THEN list_dot_product(va, vb) / (sqrt(list_dot_product(va, va)) * sqrt(list_dot_product(vb, vb))) END AS cosine,
       sqrt(list_dot_product(va, va)) AS norm_a, sqrt(list_dot_product(vb, vb)) AS norm_b
FROM pairs"""

PREDICT_PAIRS = f"""WITH {_SCORED}
SELECT user_id, movie_id, prediction FROM scored"""

SCORE_CURRENT_RATINGS = f"""WITH {_SCORED}
SELECT user_id, movie_id, rating, prediction, rating - prediction AS err, (rating - prediction) * (rating - prediction) AS sq_err
FROM scored"""

MODEL_MSE = f"""WITH {_CURRENT},
versions AS (SELECT DISTINCT model_version FROM user_factors INTERSECT SELECT DISTINCT model_version FROM movie_factors),
s AS (
  SELECT u.model_version, c.rating - list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS err
  FROM current c JOIN user_factors u ON u.user_id = c.user_id
  JOIN movie_factors m ON m.movie_id = c.movie_id AND m.model_version = u.model_version
)
SELECT v.model_version, count(s.err) AS n, avg(s.err * s.err) AS mse
FROM versions v LEFT JOIN s ON s.model_version = v.model_version GROUP BY v.model_version"""

MODEL_MSE_PAIRWISE = f"""WITH {_LINES},
uv AS (SELECT CAST(user_id AS INTEGER) AS user_id, CAST(features AS DOUBLE[]) AS v FROM user_factors WHERE model_version = 20261101),
mv AS (SELECT CAST(movie_id AS INTEGER) AS movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors WHERE model_version = 20261101),
s AS (
  SELECT p.user_id, p.movie_id, (p.rating - list_dot_product(u.v, m.v)) * (p.rating - list_dot_product(u.v, m.v)) AS sq
  FROM parsed p JOIN uv u ON u.user_id = p.user_id JOIN mv m ON m.movie_id = p.movie_id
),
pw AS (SELECT a.sq FROM s a JOIN s b ON a.user_id = b.user_id AND a.movie_id = b.movie_id)
SELECT (SELECT count(*) FROM s) AS n_once, (SELECT avg(sq) FROM s) AS mse_once,
       (SELECT count(*) FROM pw) AS n_pairwise, (SELECT avg(sq) FROM pw) AS mse_pairwise"""

UNSCORABLE_RATINGS = f"""WITH {_CURRENT},
versions AS (SELECT DISTINCT model_version FROM user_factors INTERSECT SELECT DISTINCT model_version FROM movie_factors),
c AS (
  SELECT v.model_version, c.user_id, c.movie_id,
         EXISTS (SELECT 1 FROM user_factors u WHERE u.user_id = c.user_id AND u.model_version = v.model_version) AS hu,
         EXISTS (SELECT 1 FROM movie_factors m WHERE m.movie_id = c.movie_id AND m.model_version = v.model_version) AS hm
  FROM versions v, current c
),
r AS (
  SELECT model_version, user_id, movie_id,
         CASE WHEN NOT hu AND NOT hm THEN 'neither' WHEN NOT hu THEN 'no_user' WHEN NOT hm THEN 'no_movie' END AS reason
  FROM c
)
SELECT model_version, reason, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM r WHERE reason IS NOT NULL GROUP BY model_version, reason"""

ALS_OBJECTIVE = f"""WITH {_SCORED},
j AS (
  SELECT (c.rating - list_dot_product(u.v, m.v)) * (c.rating - list_dot_product(u.v, m.v)) AS sq,
         list_dot_product(u.v, u.v) + list_dot_product(m.v, m.v) AS norms
  FROM current c JOIN uv u ON u.user_id = c.user_id JOIN mv m ON m.movie_id = c.movie_id
)
SELECT CAST(20261101 AS BIGINT) AS model_version, count(*) AS n, coalesce(sum(sq), 0) AS sse,
       0.01 * coalesce(sum(norms), 0) AS penalty, coalesce(sum(sq), 0) + 0.01 * coalesce(sum(norms), 0) AS objective
FROM j"""

COMPARE_MODEL_VERSIONS = f"""WITH {_CURRENT},
ua AS (SELECT user_id, CAST(features AS DOUBLE[]) AS v FROM user_factors WHERE model_version = 20260601),
ub AS (SELECT user_id, CAST(features AS DOUBLE[]) AS v FROM user_factors WHERE model_version = 20261101),
ma AS (SELECT movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors WHERE model_version = 20260601),
mb AS (SELECT movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors WHERE model_version = 20261101),
e AS (
  SELECT c.rating - list_dot_product(ua.v, ma.v) AS ea, c.rating - list_dot_product(ub.v, mb.v) AS eb
  FROM current c JOIN ua ON ua.user_id = c.user_id JOIN ub ON ub.user_id = c.user_id
  JOIN ma ON ma.movie_id = c.movie_id JOIN mb ON mb.movie_id = c.movie_id
)
SELECT CAST(20260601 AS BIGINT) AS model_a, CAST(20261101 AS BIGINT) AS model_b, count(*) AS n,
       avg(ea * ea) AS mse_a, avg(eb * eb) AS mse_b, abs(avg(ea * ea) - avg(eb * eb)) AS abs_diff,
       abs(avg(ea * ea) - avg(eb * eb)) <= 0.05 AS agree
FROM e"""

ERROR_BY_USER_ACTIVITY = f"""WITH {_SCORED},
act AS (SELECT user_id, count(*) AS n FROM current GROUP BY user_id),
t AS (
  SELECT s.user_id, (s.rating - s.prediction) * (s.rating - s.prediction) AS sq,
         CASE WHEN a.n <= 9 THEN '1-9' WHEN a.n <= 49 THEN '10-49' WHEN a.n <= 199 THEN '50-199' ELSE '200+' END AS bucket
  FROM scored s JOIN act a ON a.user_id = s.user_id
)
SELECT bucket, count(DISTINCT user_id) AS n_users, count(*) AS n, avg(sq) AS mse FROM t GROUP BY bucket"""

ERROR_BY_MOVIE = f"""WITH {_SCORED}
SELECT movie_id, count(*) AS n, avg((rating - prediction) * (rating - prediction)) AS mse,
       avg(rating) AS mean_rating, avg(prediction) AS mean_prediction
FROM scored GROUP BY movie_id"""

ERROR_BY_STAR_VALUE = f"""WITH {_SCORED}
SELECT rating, count(*) AS n, avg((rating - prediction) * (rating - prediction)) AS mse,
       avg(prediction) AS mean_prediction, avg(rating - prediction) AS mean_err
FROM scored GROUP BY rating"""

_TOP_K_CANDIDATES = (
    _CURRENT
    + """,
uv AS (SELECT CAST(user_id AS INTEGER) AS user_id, CAST(features AS DOUBLE[]) AS v FROM user_factors WHERE model_version = 20261101),
mv AS (SELECT CAST(movie_id AS INTEGER) AS movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors WHERE model_version = 20261101)"""
)

RECOMMEND_TOP_K = f"""WITH {_TOP_K_CANDIDATES},
cand AS (
  SELECT u.user_id, m.movie_id, list_dot_product(u.v, m.v) AS prediction
  FROM uv u CROSS JOIN mv m
  WHERE NOT EXISTS (SELECT 1 FROM current c WHERE c.user_id = u.user_id AND c.movie_id = m.movie_id)
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS position FROM cand)
SELECT user_id, CAST(position AS INTEGER) AS position, movie_id, prediction FROM r WHERE position <= 10"""

RECOMMEND_TOP_K_WITH_RATED = f"""WITH {_TOP_K_CANDIDATES},
cand AS (SELECT u.user_id, m.movie_id, list_dot_product(u.v, m.v) AS prediction FROM uv u CROSS JOIN mv m),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS position FROM cand)
SELECT user_id, CAST(position AS INTEGER) AS position, movie_id, prediction FROM r WHERE position <= 10"""

RECOMMEND_TOP_K_WITH_TITLES = f"""WITH top AS ({RECOMMEND_TOP_K})
SELECT t.user_id, t.position, t.movie_id, t.prediction, regexp_replace(m.title, '^\\s+|\\s+$', '', 'g') AS title, m.genres
FROM top t LEFT JOIN movies m ON m.movie_id = t.movie_id"""

RECOMMEND_FOR_RECENT_RATERS = f"""WITH top AS ({RECOMMEND_TOP_K}),
{_EVENTS}
SELECT t.* FROM top t
WHERE t.user_id IN (SELECT user_id FROM clean WHERE ingested_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00')"""

RECOMMEND_USERS_FOR_MOVIES = f"""WITH {_TOP_K_CANDIDATES},
cand AS (
  SELECT m.movie_id, u.user_id, list_dot_product(u.v, m.v) AS prediction
  FROM uv u CROSS JOIN mv m
  WHERE NOT EXISTS (SELECT 1 FROM current c WHERE c.user_id = u.user_id AND c.movie_id = m.movie_id)
),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY prediction DESC, user_id) AS position FROM cand)
SELECT movie_id, CAST(position AS INTEGER) AS position, user_id, prediction FROM r WHERE position <= 10"""

SIMILAR_MOVIES = """WITH mv AS (
  SELECT CAST(movie_id AS INTEGER) AS movie_id, CAST(features AS DOUBLE[]) AS v FROM movie_factors
  WHERE model_version = 20261101 AND list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[])) > 0
),
cand AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id,
         list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))) AS similarity
  FROM mv a JOIN mv b ON a.movie_id <> b.movie_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS position FROM cand)
SELECT movie_id, CAST(position AS INTEGER) AS position, similar_movie_id, similarity FROM r WHERE position <= 10"""

EXPAND_RATINGS_FRACTAL = f"""WITH {_CURRENT},
b AS (SELECT max(user_id) + 1 AS nu, max(movie_id) + 1 AS nm FROM current),
cells(a, c) AS (VALUES (0, 0), (0, 1), (1, 1))
SELECT CAST(cells.a * b.nu + cur.user_id AS INTEGER) AS user_id, CAST(cells.c * b.nm + cur.movie_id AS INTEGER) AS movie_id, cur.rating
FROM current cur, b, cells"""


RATING_DRIFT_BY_MONTH = f"""WITH {_EVENTS}
SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS month,
       lower(trim(source, ' ' || chr(9) || chr(10) || chr(13))) AS source,
       count(*) FILTER (reason IS NULL AND rating IS NOT NULL) AS n_ratings,
       count(*) FILTER (reason IS NULL AND rating IS NULL) AS n_clears,
       count(*) FILTER (reason IS NOT NULL) AS n_rejected,
       avg(rating) FILTER (reason IS NULL) AS mean_rating
FROM checked GROUP BY 1, 2"""

RECOMMEND_DIVERSITY_REPORT = f"""WITH {_CURRENT},
cand AS (
  SELECT u.model_version, CAST(u.user_id AS INTEGER) AS user_id, CAST(m.movie_id AS INTEGER) AS movie_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(m.features AS DOUBLE[])) AS score
  FROM user_factors u JOIN movie_factors m ON u.model_version = m.model_version
  WHERE (u.user_id, m.movie_id) NOT IN (SELECT (user_id, movie_id) FROM current)
),
lists AS (
  SELECT * FROM cand WHERE movie_id IN (SELECT movie_id FROM movies)
  QUALIFY row_number() OVER (PARTITION BY model_version, user_id ORDER BY score DESC, movie_id) <= 10
),
popular AS (SELECT m.movie_id, count(c.user_id) AS popularity FROM movies m LEFT JOIN current c ON c.movie_id = m.movie_id GROUP BY 1),
times AS (
  SELECT v.model_version, p.movie_id, p.popularity, count(l.user_id) AS x
  FROM (SELECT DISTINCT model_version FROM lists) v CROSS JOIN popular p
  LEFT JOIN lists l ON l.model_version = v.model_version AND l.movie_id = p.movie_id GROUP BY 1, 2, 3
),
by_times AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY x) AS i, count(*) OVER (PARTITION BY model_version) AS n FROM times)
SELECT r.model_version, (SELECT count(DISTINCT user_id) FROM lists l WHERE l.model_version = r.model_version) AS n_users,
       CAST(sum(x) AS BIGINT) AS n_listed, count(*) FILTER (x > 0) AS n_movies, count(*) FILTER (x > 0) / count(*) AS coverage,
       sum((2 * i - n - 1) * x) / (count(*) * sum(x)) AS gini, sum(x * popularity) / sum(x) AS mean_popularity,
       avg(popularity) AS catalog_popularity
FROM by_times r GROUP BY r.model_version"""


MERGE_EXPORTS_INTO_RATINGS = f"""WITH {_EVENTS}, {_LINES},
both_sources AS (
  SELECT user_id, movie_id, rating, rated_at, 'log' AS origin, rating_id, '' AS file_name, 0 AS line_no FROM clean
  UNION ALL
  SELECT user_id, movie_id, rating,
         CASE WHEN regexp_full_match(trim(parts[4], {_WS}), '[0-9]{{10}}') THEN to_timestamp(CAST(trim(parts[4], {_WS}) AS BIGINT)) END,
         'export', 0, file_name, line_no
  FROM lines
  WHERE reason IS NULL AND user_id >= 0 AND movie_id IN (SELECT movie_id FROM movies)
    AND rating IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)
),
last AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, origin DESC, rating_id DESC, file_name DESC, line_no DESC) AS rn
  FROM both_sources
)
SELECT user_id, movie_id, rating, rated_at, origin FROM last WHERE rn = 1 AND rating IS NOT NULL"""

ALSO_LIKED_MOVIES = f"""WITH {_CURRENT},
likes AS (SELECT user_id, movie_id FROM current WHERE rating >= 4),
total AS (SELECT count(DISTINCT user_id) AS n FROM likes),
fans AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS also_movie_id, count(*) AS n_both
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
),
cells AS (
  SELECT p.*, t.n AS users, unnest([
    [n_both, fa.n, fb.n], [fa.n - n_both, fa.n, t.n - fb.n],
    [fb.n - n_both, t.n - fa.n, fb.n], [t.n - fa.n - fb.n + n_both, t.n - fa.n, t.n - fb.n]]) AS cell
  FROM pairs p JOIN fans fa ON fa.movie_id = p.movie_id JOIN fans fb ON fb.movie_id = p.also_movie_id, total t
  WHERE n_both * t.n > fa.n * fb.n
),
scored AS (
  SELECT movie_id, also_movie_id, n_both,
         2 * sum(CASE WHEN cell[1] > 0 THEN cell[1] * ln(cell[1] * users / (cell[2] * cell[3])) ELSE 0 END) AS score
  FROM cells GROUP BY ALL
),
placed AS (
  -- Rounded, so that scores which are equal but for the order of their sums go by the smaller id.
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 8) DESC, also_movie_id) AS position FROM scored
)
SELECT movie_id, CAST(position AS INTEGER) AS position, also_movie_id, n_both, score FROM placed WHERE position <= 10"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "validate_rating_log": VALIDATE_RATING_LOG,
        "clean_rating_events": CLEAN_RATING_EVENTS,
        "current_ratings": CURRENT_RATINGS,
        "duplicate_rating_keys": DUPLICATE_RATING_KEYS,
        "clean_movies": CLEAN_MOVIES,
        "ingest_rating_lines": INGEST_RATING_LINES,
        "rating_line_rejects": RATING_LINE_REJECTS,
        "prepare_ratings_export": PREPARE_RATINGS_EXPORT,
        "export_training_csv": EXPORT_TRAINING_CSV,
        "profile_ratings": PROFILE_RATINGS,
        "rating_drift_by_month": RATING_DRIFT_BY_MONTH,
        "recommend_diversity_report": RECOMMEND_DIVERSITY_REPORT,
        "user_rating_counts": USER_RATING_COUNTS,
        "movie_rating_stats": MOVIE_RATING_STATS,
        "rating_value_histogram": RATING_VALUE_HISTOGRAM,
        "sample_users": SAMPLE_USERS,
        "split_ratings": SPLIT_RATINGS,
        "nested_samples_profile": NESTED_SAMPLES_PROFILE,
        "mean_predictor_mse": MEAN_PREDICTOR_MSE,
        "factor_tables_long": FACTOR_TABLES_LONG,
        "factor_drift_between_versions": FACTOR_DRIFT_BETWEEN_VERSIONS,
        "predict_pairs": PREDICT_PAIRS,
        "score_current_ratings": SCORE_CURRENT_RATINGS,
        "model_mse": MODEL_MSE,
        "model_mse_pairwise": MODEL_MSE_PAIRWISE,
        "unscorable_ratings": UNSCORABLE_RATINGS,
        "als_objective": ALS_OBJECTIVE,
        "compare_model_versions": COMPARE_MODEL_VERSIONS,
        "error_by_user_activity": ERROR_BY_USER_ACTIVITY,
        "error_by_movie": ERROR_BY_MOVIE,
        "error_by_star_value": ERROR_BY_STAR_VALUE,
        "recommend_top_k": RECOMMEND_TOP_K,
        "recommend_top_k_with_rated": RECOMMEND_TOP_K_WITH_RATED,
        "recommend_top_k_with_titles": RECOMMEND_TOP_K_WITH_TITLES,
        "recommend_for_recent_raters": RECOMMEND_FOR_RECENT_RATERS,
        "recommend_users_for_movies": RECOMMEND_USERS_FOR_MOVIES,
        "similar_movies": SIMILAR_MOVIES,
        "expand_ratings_fractal": EXPAND_RATINGS_FRACTAL,
        "merge_exports_into_ratings": MERGE_EXPORTS_INTO_RATINGS,
        "also_liked_movies": ALSO_LIKED_MOVIES,
    }
