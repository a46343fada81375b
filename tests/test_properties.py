"""Mining against brute-force subset counting on random baskets."""

from __future__ import annotations

from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketmine.operators.candidates import frequent_itemsets_by_candidates
from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.rules import association_rules

basket_lists = st.lists(st.lists(st.integers(0, 7), max_size=6), min_size=1, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_force(baskets, min_support, max_level):
    sets = [sorted(set(b)) for b in baskets]
    n = len(sets)
    counts = {}
    for items in sets:
        for k in range(1, min(max_level, len(items)) + 1):
            for combo in combinations(items, k):
                counts[combo] = counts.get(combo, 0) + 1
    return {s: c for s, c in counts.items() if c / n >= min_support}


@SETTINGS
@given(basket_lists, st.sampled_from([0.0, 0.1, 0.25, 0.5]), st.integers(1, 4))
def test_mining_equals_brute_force(baskets_of, data, min_support, max_level):
    mined = frequent_itemsets(baskets_of([sorted(set(b)) for b in data]), min_support,
                              max_level, key="receipt_id")
    got = {tuple(r["itemset"]): r["freq"] for r in mined.collect()}
    assert got == brute_force(data, min_support, max_level)


@SETTINGS
@given(basket_lists, st.sampled_from([0.1, 0.3]))
def test_candidate_route_equals_direct_mining(baskets_of, data, min_support):
    baskets = baskets_of([sorted(set(b)) for b in data])
    direct = {tuple(r["itemset"]): r["freq"] for r in frequent_itemsets(
        baskets, min_support, 3).collect()}
    route = {tuple(r["itemset"]): r["freq"] for r in frequent_itemsets_by_candidates(
        baskets, min_support, 3).collect()}
    assert direct == route


@SETTINGS
@given(basket_lists, st.sampled_from([0.0, 0.5, 0.8]))
def test_rules_equal_brute_force(baskets_of, data, min_confidence):
    n = len(data)
    frequent = brute_force(data, 0.1, 3)
    expected = {}
    for x, fx in frequent.items():
        for size in range(1, len(x)):
            for a in combinations(x, size):
                confidence = (fx / n) / (frequent[a] / n)
                if confidence > min_confidence:
                    expected[(a, tuple(i for i in x if i not in a))] = confidence
    mined = frequent_itemsets(baskets_of([sorted(set(b)) for b in data]), 0.1, 3)
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"]
           for r in association_rules(mined, min_confidence).collect()}
    assert got == expected


def test_raising_thresholds_only_removes_rows(baskets_of):
    data = [[1, 2, 3], [1, 2], [2, 3], [1, 3], [1, 2, 3, 4], [4], [2, 4]]
    baskets = baskets_of(data)
    low = {tuple(r["itemset"]) for r in frequent_itemsets(baskets, 0.2, 4).collect()}
    high = {tuple(r["itemset"]) for r in frequent_itemsets(baskets, 0.4, 4).collect()}
    assert high <= low
    for itemset in low:
        for k in range(1, len(itemset)):
            assert all(sub in low for sub in combinations(itemset, k))


def test_itemset_counts_agree_with_fpgrowth(spark, data_root):
    import math
    import os

    from pyspark.ml.fpm import FPGrowth
    from pyspark.sql import functions as F

    from basketmine.plans.receipt_baskets import baskets

    b = baskets(spark, os.path.join(data_root, "sf0.01")).where(F.size("items") > 0)
    n = b.count()
    mined = {tuple(r["itemset"]): r["freq"]
             for r in frequent_itemsets(b, 0.01, 4, key="receipt_id").collect()}
    model = FPGrowth(itemsCol="items", minSupport=0.01, minConfidence=0.5).fit(b)
    other = {tuple(sorted(r["items"])): r["freq"] for r in model.freqItemsets.collect()
             if len(r["items"]) <= 4}
    # Away from the boundary the two engines must agree itemset by itemset.
    floor = math.ceil(0.01 * n) + 1
    assert {k: v for k, v in mined.items() if v >= floor} == {
        k: v for k, v in other.items() if v >= floor}
