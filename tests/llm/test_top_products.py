"""Inner-product search against scores of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from msgflow.llm import top_products
from msgflow.llm.top_products import best_in_lists, sort_lists

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute_force(rows, k):
    real = [(i, np.floor(1024 * np.asarray(v, np.float64)).astype(int)) for i, v in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for own, query in real:
        if own % 100 == 0:
            scores = sorted((-int(query @ v), i) for i, v in real if i != own and len(v) == len(query))
            found |= {(own, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return found


def search(spark, rows, k=10):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    found = top_products.top_products(table.where(F.col("vec_id") % 100 == 0), table, k)
    return [tuple(r) for r in found.collect()]


def test_equals_all_pairs_with_copies_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK_VALUES", 700)
    dealer = np.random.default_rng(3)
    rows = [(i, [float(x) for x in dealer.normal(size=11)]) for i in range(330)]
    rows += [(i, rows[100][1]) for i in range(330, 380)]  # a query's copies, all with one score
    rows += [(400, None), (401, [1.0, None] + [0.0] * 9), (500, [float("nan")] * 11), (501, [float("inf")] * 11),
             (600, [0.0] * 11), (700, [1.0, 2.0]), (701, [3.0, -1.0]), (None, rows[0][1]), (800, [])]
    found = search(spark, rows)
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows, 10)


def test_lists_of_one_direction_stop_early_and_stay_exact():
    dealer = np.random.default_rng(4)
    vectors = dealer.integers(-50, 50, (3000, 9))
    vectors[::500] += 400
    lists = sort_lists(np.arange(3000), vectors)
    for own in (0, 1, 2999):
        ids, scores = best_in_lists(lists, own, vectors[own], 5)
        exact = vectors @ vectors[own]
        exact[own] = exact.min() - 1
        want = np.lexsort((np.arange(3000), -exact))[:5]
        assert ids.tolist() == want.tolist() and scores.tolist() == exact[want].tolist()


def test_no_vectors(spark):
    assert search(spark, []) == []
    assert search(spark, [(100, [1.0])]) == []
