"""Exact top-k by inner product, as a blocked matrix product on Spark.

Listing each user's best movies scores every (user, movie) pair, so the work is the
product of the two factor matrices. It is laid out the way distributed matrix
multiplication is: both sides are hashed into blocks, and every (query block, item block)
cell of the grid becomes one group. An Arrow function scores the cell in small tiles of
``Q @ I.T`` and keeps a running best ``k`` per query, so the cells can be large while the
scores held at a time stay few. Items are visited by length, and a query stops where no
further item can reach its list. A final ``row_number`` window keeps the best ``k`` of each
query's ``k * n_item_blocks`` candidates.

Properties that matter at scale:

- no pair is ever materialized as a row: a cell emits at most ``k`` rows per query, and
  with tens of thousands of items per block a query has few cells;
- every group holds about ``query_block`` queries, ``item_block`` items and the
  exclusions of that cell, whatever the skew of the data (a heavy user's exclusions
  are spread over all item blocks);
- each query vector is replicated once per item block and each item once per query
  block, as in a block-matrix multiply; nothing is broadcast and nothing passes
  through the driver except the two counts.

Ties are broken by the smaller item id, both inside a cell and across cells. Scores that
are not finite are never listed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Most queries and items of a cell, on average.
QUERY_BLOCK = 16_384
ITEM_BLOCK = 65_536
# Small inputs are cut into smaller query blocks, down to this, until every core has some cells.
LEAST_QUERY_BLOCK = 256
CELLS_PER_CORE = 3
# Queries and items scored in one matrix product.
TILE_QUERIES = 1024
TILE_ITEMS = 4096
# The longest items are scored first in smaller tiles, because many searches end there.
FIRST_TILE_ITEMS = 256

_OUT_SCHEMA = "qid int, iid int, score double"

_QUERY, _ITEM, _EXCLUDE = 0, 1, 2


def _block_of(col, n_blocks: int):
    return F.pmod(F.xxhash64(col), F.lit(n_blocks)).cast("int")


def _merge_best(best: np.ndarray, best_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best scores per row, and their ids, of those kept so far and a further tile; ties go to the smaller id."""
    k = best.shape[1]
    joined = np.concatenate([best, scores], axis=1)
    least = np.partition(joined, -k, axis=1)[:, -k]
    row, col = np.nonzero(joined >= least[:, None])
    values = joined[row, col]
    own = np.where(col < k, best_ids[row, np.minimum(col, k - 1)], ids[np.maximum(col - k, 0)])
    order = np.lexsort((own, -values, row))
    # Each row has k candidates at least, more if some tie with the last.
    take = order[np.searchsorted(row, np.arange(len(joined)))[:, None] + np.arange(k)]
    return values[take], own[take]


def search(
    queries: np.ndarray, items: np.ndarray, item_ids: np.ndarray, k: int, excluded: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, int]:
    """The best ``k`` scores of each query, their item ids, and how many pairs were scored to find them.

    ``excluded`` holds row numbers of queries and items that must not meet. Scores that are
    missing are minus infinity. No inner product exceeds the product of both lengths. So items
    are visited from the longest to the shortest, and a query stops as soon as its worst kept
    score is above what the next item can reach.
    """
    lengths = np.linalg.norm(items, axis=1)
    # Lengths that are not finite come first; they never end a search.
    order = np.argsort(-np.where(np.isfinite(lengths), lengths, np.inf), kind="stable")
    items, item_ids, lengths = items[order], item_ids[order], lengths[order]
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    by_query = np.argsort(excluded[0], kind="stable")
    rows, cols = excluded[0][by_query], place[excluded[1][by_query]]

    best = np.full((len(queries), k), -np.inf)
    best_ids = np.zeros((len(queries), k), dtype=np.int64)
    scored = 0
    for top in range(0, len(queries), TILE_QUERIES):
        going = np.arange(top, min(len(queries), top + TILE_QUERIES))
        reach = np.linalg.norm(queries[going], axis=1) * (1 + 1e-9)
        own = slice(*np.searchsorted(rows, [top, top + len(going)]))
        left, width = 0, FIRST_TILE_ITEMS
        while left < len(items):
            stop = best[going, -1] > reach * lengths[left]
            going, reach = going[~stop], reach[~stop]
            if not len(going):
                break
            tile = slice(left, left + width)
            scores = queries[going] @ items[tile].T
            scored += scores.size
            scores[~np.isfinite(scores)] = -np.inf
            inside = (cols[own] >= left) & (cols[own] < left + width)
            at = np.full(TILE_QUERIES, -1)
            at[going - top] = np.arange(len(going))
            row = at[rows[own][inside] - top]
            scores[row[row >= 0], cols[own][inside][row >= 0] - left] = -np.inf
            best[going], best_ids[going] = _merge_best(best[going], best_ids[going], scores, item_ids[tile])
            left, width = left + width, min(2 * width, TILE_ITEMS)
    return best, best_ids, scored


def _vectors(rows: pa.Table, normalize: bool) -> np.ndarray:
    vecs = pc.list_flatten(rows["vec"]).to_numpy().reshape(len(rows), -1)
    return vecs / np.linalg.norm(vecs, axis=1, keepdims=True) if normalize else vecs


def _cell_top_k(k: int, exclude_self: bool, normalize: bool):
    """The per-cell scoring function for ``applyInArrow``."""

    def score_cell(cell: pa.Table) -> pa.Table:
        queries, items, excluded = (cell.filter(pc.equal(cell["kind"], kind)).combine_chunks() for kind in (_QUERY, _ITEM, _EXCLUDE))
        found = [np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)]
        if len(queries) and len(items):
            qids, iids = queries["id"].to_numpy(), items["id"].to_numpy()
            # One row for each query with the list of its excluded items.
            rows = pd.Index(qids).get_indexer(excluded["id"].take(pc.list_parent_indices(excluded["others"])).to_numpy())
            cols = pd.Index(iids).get_indexer(pc.list_flatten(excluded["others"]).to_numpy())
            if exclude_self:
                rows = np.append(rows, np.arange(len(qids)))
                cols = np.append(cols, pd.Index(iids).get_indexer(qids))
            hit = (rows >= 0) & (cols >= 0)
            best, ids, _ = search(_vectors(queries, normalize), _vectors(items, normalize), iids, k, (rows[hit], cols[hit]))
            keep = np.isfinite(best)
            found = [np.repeat(qids, keep.sum(axis=1)), ids[keep], best[keep]]
        types = pa.int32(), pa.int32(), pa.float64()
        return pa.table([pa.array(x).cast(type_) for x, type_ in zip(found, types)], ["qid", "iid", "score"])

    return score_cell


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("iid").asc())
    ranked = candidates.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select("qid", F.col("position").cast("int").alias("position"), "iid", "score")


def score_cells(
    query_cells: DataFrame,
    item_cells: DataFrame,
    k: int,
    exclude_cells: DataFrame | None = None,
    exclude_self: bool = False,
    normalize: bool = False,
) -> DataFrame:
    """Score pre-assigned grid cells and keep each query's best ``k``.

    ``query_cells``: ``qb, ib, qid, vec``; ``item_cells``: ``qb, ib, iid, vec``;
    ``exclude_cells``: ``qb, ib, qid, iid``. A query is scored against the items that
    share its ``(qb, ib)`` cells; the caller decides which cells a query visits.
    """
    vec, no_vec = F.col("vec").cast("array<double>").alias("vec"), F.lit(None).cast("array<double>").alias("vec")
    no_others = F.lit(None).cast("array<int>").alias("others")
    q = query_cells.select("qb", "ib", F.lit(_QUERY).alias("kind"), F.col("qid").cast("int").alias("id"), no_others, vec)
    i = item_cells.select("qb", "ib", F.lit(_ITEM).alias("kind"), F.col("iid").cast("int").alias("id"), no_others, vec)
    cells = q.unionByName(i)
    if exclude_cells is not None:
        # A list holds at most the items of one block; single rows would cost much more to hand over.
        lists = exclude_cells.groupBy("qb", "ib", "qid").agg(F.collect_set(F.col("iid").cast("int")).alias("others"))
        cells = cells.unionByName(
            lists.select("qb", "ib", F.lit(_EXCLUDE).alias("kind"), F.col("qid").cast("int").alias("id"), "others", no_vec)
        )
    candidates = cells.groupBy("qb", "ib").applyInArrow(_cell_top_k(k, exclude_self, normalize), schema=_OUT_SCHEMA)
    return _rank_candidates(candidates, k)


def top_k_inner_product(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude: DataFrame | None = None,
    exclude_self: bool = False,
    normalize: bool = False,
    query_block: int = QUERY_BLOCK,
    item_block: int = ITEM_BLOCK,
) -> DataFrame:
    """Best ``k`` items per query by inner product (cosine with ``normalize``).

    ``queries``: ``(qid INT, vec ARRAY)``; ``items``: ``(iid INT, vec ARRAY)``;
    ``exclude``: optional ``(qid, iid)`` pairs that must not be returned. Returns
    ``qid, position (1..k), iid, score``, ranked by score descending then ``iid``.
    Both sides are read twice, to count and to score, so computed vectors should be stored.
    """
    n_queries = queries.count()
    n_items = items.count()
    spark = queries.sparkSession
    if n_queries == 0 or n_items == 0:
        return spark.createDataFrame([], "qid int, position int, iid int, score double")
    n_ib = math.ceil(n_items / item_block)
    for_all_cores = math.ceil(CELLS_PER_CORE * spark.sparkContext.defaultParallelism / n_ib)
    n_qb = max(math.ceil(n_queries / query_block), min(for_all_cores, math.ceil(n_queries / LEAST_QUERY_BLOCK)))
    query_cells = queries.select(
        _block_of(F.col("qid"), n_qb).alias("qb"),
        F.explode(F.sequence(F.lit(0), F.lit(n_ib - 1))).alias("ib"),
        "qid",
        "vec",
    )
    item_cells = items.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_qb - 1))).alias("qb"),
        _block_of(F.col("iid"), n_ib).alias("ib"),
        "iid",
        "vec",
    )
    exclude_cells = None
    if exclude is not None:
        exclude_cells = exclude.select(
            _block_of(F.col("qid"), n_qb).alias("qb"), _block_of(F.col("iid"), n_ib).alias("ib"), "qid", "iid"
        )
    return score_cells(query_cells, item_cells, k, exclude_cells, exclude_self, normalize)
