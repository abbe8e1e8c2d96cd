"""ratingkit: collaborative filtering over large rating tables, on Spark DataFrames.

The library loads and validates rating data (event logs and CSV export lines), keeps
each user's current ratings, profiles, samples and splits them, fits explicit-feedback
ALS models, scores and compares stored factor models, solves factor vectors for new
users or movies without retraining, and lists top-k recommendations. Every job is a
Spark plan over DataFrames; Python only builds plans, except for one batched linear
solve and the blocked top-k scoring kernel, which run as Arrow-batched pandas UDFs.

Subpackages:

- ``sources``: reading tables and export lines, the line parse rule, CSV exports.
- ``functions``: column expressions (parse checks, vector algebra, hash predicates).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: whole jobs that fit, evaluate, write and merge tables.
- ``streaming``: Structured Streaming versions of the ingest and maintenance jobs.
"""

__version__ = "0.1.0"
