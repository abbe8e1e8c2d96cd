"""Approximate top-k by inner product: an inverted-file search over k-means clusters.

Exact top-k scores every (query, item) pair. Here items are first grouped into ``C``
clusters with ``pyspark.ml`` k-means. For a cluster whose members lie in the box
``lo <= h <= hi`` (per dimension), every member satisfies
``q . h <= q+ . hi - q- . lo`` with ``q+ = max(q, 0)`` and ``q- = max(-q, 0)``: a dot
product of the augmented vectors ``[q+, q-]`` and ``[hi, -lo]``. That bound ranks
clusters for a query. Each query probes its ``probes`` highest-bound clusters (found
with the exact kernel over the ``C`` cluster boxes, a small item side) and is scored
exactly against their members only. Work per query falls from all items to about ``probes / C`` of them; the price is
that a true top-k item in an unprobed cluster is missed. Returned scores are exact.

Probed members are scored in grid cells of (query block, cluster) with the same
per-cell function as the exact kernel, so no candidate pair is materialized as a row.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.operators.topk import QUERY_BLOCK, _block_of, score_cells, top_k_inner_product
from ratingkit.plans.workspace import cut_lineage


def approx_top_k_inner_product(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude: DataFrame | None = None,
    rank: int = 8,
    n_clusters: int | None = None,
    probes: int | None = None,
    seed: int = 42,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """Approximate best ``k`` items per query; same inputs and output as the exact kernel.

    Defaults: ``C = ceil(sqrt(n_items))`` clusters, of which a quarter are probed. A query
    whose probed clusters hold fewer than ``k`` usable items is answered by the exact
    kernel instead, so every query with ``k`` candidates gets ``k`` rows.
    """
    spark = queries.sparkSession
    n_items = items.count()
    n_queries = queries.count()
    if n_items == 0 or n_queries == 0:
        return spark.createDataFrame([], "qid int, position int, iid int, score double")
    c = n_clusters or max(1, math.ceil(math.sqrt(n_items)))
    if probes is None:
        probes = math.ceil(c / 4)
    p = max(1, min(c, probes))

    points = items.select("iid", F.col("vec").cast("array<double>").alias("vec")).withColumn(
        "features", array_to_vector("vec")
    )
    model = KMeans(k=c, seed=seed, featuresCol="features", predictionCol="cluster").fit(points)
    assigned = model.transform(points).select("iid", "vec", F.col("cluster").cast("int").alias("cluster"))
    dims = range(rank)
    boxes = assigned.groupBy("cluster").agg(
        *[F.max(F.col("vec")[d]).alias(f"hi{d}") for d in dims],
        *[F.min(F.col("vec")[d]).alias(f"lo{d}") for d in dims],
    )
    # Bound vectors: [hi, -lo] for clusters and [max(q, 0), max(-q, 0)] for queries.
    summaries = boxes.select(
        F.col("cluster").alias("iid"),
        F.array(*[F.col(f"hi{d}") for d in dims], *[-F.col(f"lo{d}") for d in dims]).alias("vec"),
    )
    q = F.col("vec").cast("array<double>")
    bounded = queries.select(
        "qid",
        F.array(*[F.greatest(q[d], F.lit(0.0)) for d in dims], *[F.greatest(-q[d], F.lit(0.0)) for d in dims]).alias("vec"),
    )
    probed = top_k_inner_product(bounded, summaries, p).select("qid", F.col("iid").alias("cluster"))

    n_qb = max(1, math.ceil(n_queries * p / c / query_block))
    query_cells = probed.join(queries.select("qid", "vec"), "qid").select(
        _block_of(F.col("qid"), n_qb).alias("qb"), F.col("cluster").alias("ib"), "qid", "vec"
    )
    item_cells = assigned.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_qb - 1))).alias("qb"), F.col("cluster").alias("ib"), "iid", "vec"
    )
    exclude_cells = None
    if exclude is not None:
        exclude_cells = exclude.join(assigned.select("iid", "cluster"), "iid").select(
            _block_of(F.col("qid"), n_qb).alias("qb"), F.col("cluster").alias("ib"), "qid", "iid"
        )
    found = cut_lineage(score_cells(query_cells, item_cells, k, exclude_cells))
    complete = found.groupBy("qid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select("qid")
    short = queries.join(complete, "qid", "left_anti")
    short_excluded = None if exclude is None else exclude.join(short.select("qid"), "qid", "left_semi")
    exact = top_k_inner_product(short, items, k, exclude=short_excluded, query_block=query_block)
    return found.join(complete, "qid", "left_semi").unionByName(exact)
