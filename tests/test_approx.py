"""Approximate jobs against exact counts on the receipt tables, and item vectors
against held-out co-occurrence."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketmine.operators import approx
from basketmine.operators.embedding import item_embeddings
from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.support import item_support
from basketmine.plans import approx_jobs
from basketmine.plans.receipt_baskets import baskets, lines


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_sketched_items_within_bounds(spark, folder):
    exact = {r["item"]: r["support"] for r in item_support(baskets(spark, folder)).collect()}
    est = {r["item_id"]: r["support_est"]
           for r in approx_jobs.approx_frequent_items(spark, folder).collect()}
    assert {i for i, s in exact.items() if s >= 0.01} <= set(est)
    assert all(exact[i] >= 0.009 for i in est)
    assert all(abs(est[i] - exact[i]) <= 0.001 for i in est)


def test_sampled_itemsets_within_bounds(spark, folder):
    exact = {tuple(r["itemset"]): r["support"] for r in frequent_itemsets(
        baskets(spark, folder), 0.008, 3, key="receipt_id").collect()}
    est = {tuple(r["itemset"]): r["support_est"]
           for r in approx_jobs.approx_frequent_itemsets_sample(spark, folder).collect()}
    assert {s for s, v in exact.items() if v >= 0.012} <= set(est)
    assert all(exact[s] >= 0.008 and abs(est[s] - exact[s]) <= 0.002 for s in est)


def test_sample_size_follows_the_bound():
    assert approx.sample_size(0.01, 0.002, 0.01, 100_000) > approx.sample_size(
        0.01, 0.004, 0.01, 100_000)


def test_top_pairs_are_the_most_frequent(spark, folder):
    pairs = frequent_itemsets(baskets(spark, folder), 0.0, 2, key="receipt_id")
    freqs = sorted((r["freq"] for r in pairs.where("k = 2").collect()), reverse=True)
    cut = freqs[99]
    got = approx_jobs.approx_top_pairs(spark, folder).collect()
    assert len(got) == 100
    assert all(r["freq_est"] >= 0.98 * cut for r in got)
    assert sum(f >= 1.02 * cut for f in freqs) <= len(got)


def test_distinct_items_per_store_within_five_percent(spark, folder):
    exact = {r["store_id"]: r["n"] for r in lines(spark, folder).groupBy("store_id")
             .agg(F.countDistinct("item_id").alias("n")).collect()}
    est = {r["store_id"]: r["n_items_est"]
           for r in approx_jobs.approx_distinct_items_per_store(spark, folder).collect()}
    assert set(est) == set(exact)
    close = [abs(est[s] - exact[s]) <= 0.05 * exact[s] for s in exact]
    assert sum(close) >= 0.95 * len(close)


def test_width_quantiles_within_rank_error(spark, folder):
    widths = sorted(len(r["items"]) for r in baskets(spark, folder).collect())
    n = len(widths)
    for r in approx_jobs.approx_basket_width_quantiles(spark, folder).collect():
        below = sum(w < r["width_est"] for w in widths) / n
        at_most = sum(w <= r["width_est"] for w in widths) / n
        assert below <= r["q"] + 0.005 and at_most >= r["q"] - 0.005


def test_vectors_place_held_out_pairs_closer_than_random(spark, baskets_of):
    # Made-up baskets: items 1-4 are bought together, 5-8 are bought together.
    data = [[1, 2, 3], [2, 3, 4], [1, 3, 4], [1, 2, 4], [5, 6, 7], [6, 7, 8], [5, 7, 8],
            [5, 6, 8]] * 5 + [[1, 5], [4, 8]]
    vectors = {r["item_id"]: np.array(r["vector"]) for r in item_embeddings(
        baskets_of(data), rank=4, key="receipt_id", max_iter=15).collect()}

    def sim(a, b):
        u, v = vectors[a], vectors[b]
        return float(u @ v / (np.linalg.norm(u) * np.linalg.norm(v)))

    items = sorted(vectors)
    pairs = [(a, b) for a in items for b in items if a < b]
    within = [sim(a, b) for a, b in pairs if (a <= 4) == (b <= 4)]
    across = [sim(a, b) for a, b in pairs if (a <= 4) != (b <= 4)]
    assert sum(within) / len(within) > sum(across) / len(across)


def test_unreachable_sketch_error_is_refused(baskets_of):
    with pytest.raises(ValueError, match="eps"):
        approx.approx_frequent_items(baskets_of([[1, 2], [1]]), 0.5, 1e-9)


def test_top_pairs_widen_until_enough_pairs_occur(baskets_of):
    # The most frequent items never meet, so the pairs are among the rarer ones.
    baskets = baskets_of([[1], [1], [1], [2], [2], [2], [3, 4], [3, 4], [5, 6]])
    got = [tuple(r) for r in approx.top_pairs(baskets, 1, key="receipt_id").collect()]
    assert got == [(3, 4, 2)]
    assert {tuple(r) for r in approx.top_pairs(baskets, 9, key="receipt_id").collect()} == {
        (3, 4, 2), (5, 6, 1)}
