import numpy as np
import pytest

from ratingkit.operators.topk import top_k_inner_product


def brute_force(q, items, k, exclude=(), exclude_self=False, normalize=False):
    out = {}
    for qid, qv in q.items():
        cands = []
        for iid, iv in items.items():
            if (qid, iid) in exclude or (exclude_self and qid == iid):
                continue
            a, b = np.asarray(qv, float), np.asarray(iv, float)
            s = a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) if normalize else a @ b
            cands.append((-s, iid, s))
        cands.sort()
        out[qid] = [(iid, s) for _, iid, s in cands[:k]]
    return out


@pytest.mark.parametrize("blocks", [{"query_block": 3, "item_block": 5}, {}])
def test_matches_brute_force_with_ties_and_exclusions(spark, blocks):
    rng = np.random.default_rng(5)
    # Values on a coarse grid produce exact ties that must be broken by the smaller id.
    q = {i: [float(x) for x in rng.integers(-2, 3, 3)] for i in range(17)}
    items = {100 + j: [float(x) for x in rng.integers(-2, 3, 3)] for j in range(23)}
    exclude = {(i, 100 + j) for i in range(17) for j in range(23) if (i * 7 + j) % 5 == 0}
    qdf = spark.createDataFrame([(k, v) for k, v in q.items()], "qid int, vec array<double>")
    idf = spark.createDataFrame([(k, v) for k, v in items.items()], "iid int, vec array<double>")
    edf = spark.createDataFrame(sorted(exclude), "qid int, iid int")
    got = top_k_inner_product(qdf, idf, 4, exclude=edf, **blocks).collect()
    expected = brute_force(q, items, 4, exclude)
    by_q = {}
    for r in sorted(got, key=lambda r: (r["qid"], r["position"])):
        by_q.setdefault(r["qid"], []).append((r["iid"], r["score"]))
    assert set(by_q) == set(expected)
    for qid, rows in by_q.items():
        assert [i for i, _ in rows] == [i for i, _ in expected[qid]]
        assert [s for _, s in rows] == pytest.approx([s for _, s in expected[qid]])


def test_cosine_excludes_self_and_handles_few_candidates(spark):
    vecs = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [1.0, 1.0]}
    df = spark.createDataFrame(list(vecs.items()), "id int, vec array<double>")
    got = top_k_inner_product(
        df.withColumnRenamed("id", "qid"), df.withColumnRenamed("id", "iid"), 10, exclude_self=True, normalize=True, query_block=2, item_block=2
    ).collect()
    assert len(got) == 6
    expected = brute_force(vecs, vecs, 10, exclude_self=True, normalize=True)
    for r in got:
        assert expected[r["qid"]][r["position"] - 1][0] == r["iid"]


def test_cell_larger_than_its_tiles(monkeypatch):
    import pandas as pd
    import pyarrow as pa

    from ratingkit.operators import topk

    monkeypatch.setattr(topk, "TILE_QUERIES", 4)
    monkeypatch.setattr(topk, "TILE_ITEMS", 6)
    monkeypatch.setattr(topk, "FIRST_TILE_ITEMS", 3)
    rng = np.random.default_rng(3)
    q = {i: rng.integers(-1, 2, 2).astype(float) for i in range(11)}
    items = {j: rng.integers(-1, 2, 2).astype(float) for j in range(40)}
    # Query 0 may see three items only, query 1 none.
    exclude = {(0, j) for j in range(3, 40)} | {(1, j) for j in range(40)} | {(i, i * 3) for i in range(2, 11)}
    rows = [(topk._QUERY, i, None, v) for i, v in q.items()] + [(topk._ITEM, j, None, v) for j, v in items.items()]
    rows += [(topk._EXCLUDE, i, [j for o, j in exclude if o == i], None) for i in q]
    cell = pd.DataFrame(rows, columns=["kind", "id", "others", "vec"]).sample(frac=1, random_state=1)
    schema = pa.schema({"kind": pa.int32(), "id": pa.int32(), "others": pa.list_(pa.int32()), "vec": pa.list_(pa.float64())})
    got = topk._cell_top_k(5, True, False)(pa.Table.from_pandas(cell, schema)).to_pandas()
    expected = brute_force(q, items, 5, exclude, exclude_self=True)
    for i in q:
        assert got[got["qid"] == i]["iid"].tolist() == [j for j, _ in expected[i]]


def test_search_ends_early_with_the_same_lists():
    from ratingkit.operators.topk import search

    rng = np.random.default_rng(8)
    q = rng.normal(size=(1500, 6)) + 1
    # Few long items and many short ones, some of them alike.
    items = (rng.normal(size=(3000, 6)) + 1) * rng.pareto(2, size=(3000, 1))
    items[1000:1100] = items[:100]
    ids = rng.permutation(10_000)[:3000]
    excluded = rng.integers(0, 1500, 9000), rng.integers(0, 3000, 9000)
    best, best_ids, scored = search(q, items, ids, 10, excluded)
    assert scored < 0.5 * 1500 * 3000
    scores = q @ items.T
    scores[excluded] = -np.inf
    for i in range(1500):
        first = np.lexsort((ids, -scores[i].round(9)))[:10]
        assert best[i] == pytest.approx(scores[i][first]) and best_ids[i].tolist() == ids[first].tolist()


def test_approximate_search_recall_and_exact_scores(spark):
    from ratingkit.operators.approx_topk import approx_top_k_inner_product

    rng = np.random.default_rng(11)
    q = {i: [float(x) for x in rng.normal(size=4)] for i in range(60)}
    items = {1000 + j: [float(x) for x in rng.normal(size=4) * (1 + j % 3)] for j in range(400)}
    exclude = {(i, 1000 + j) for i in range(60) for j in range(400) if (i + j) % 11 == 0}
    qdf = spark.createDataFrame(list(q.items()), "qid int, vec array<double>")
    idf = spark.createDataFrame(list(items.items()), "iid int, vec array<double>")
    edf = spark.createDataFrame(sorted(exclude), "qid int, iid int")
    got = approx_top_k_inner_product(qdf, idf, 10, exclude=edf, rank=4).collect()
    expected = brute_force(q, items, 10, exclude)
    by_q = {}
    for r in got:
        by_q.setdefault(r["qid"], []).append(r)
    assert all(len(rows) == 10 for rows in by_q.values()) and len(by_q) == 60
    recalls = []
    for qid, rows in by_q.items():
        truth = {i for i, _ in expected[qid]}
        assert not {(qid, r["iid"]) for r in rows} & exclude
        for r in rows:
            assert r["score"] == pytest.approx(np.dot(q[qid], items[r["iid"]]), rel=1e-9)
        recalls.append(len(truth & {r["iid"] for r in rows}) / 10)
    assert np.mean(recalls) >= 0.9
