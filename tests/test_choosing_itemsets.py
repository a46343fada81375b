"""The most frequent closed itemsets, strongly tied itemsets and significant rules against
plain loops over small random baskets."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from math import comb, log10

import pytest

from basketmine.operators.absence import rules_with_absent_items
from basketmine.operators.closed_search import top_closed_itemsets
from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.rules import association_rules
from basketmine.operators.significance import log10_tail, possible_rules, significant_rules
from basketmine.operators.ties import tied_itemsets


def random_baskets(seed, n=150):
    """Baskets with a hot item, pairs that go together and rare items."""
    draw, baskets = random.Random(seed), []
    for _ in range(n):
        items = {0} if draw.random() < 0.5 else set()
        for group in ([1, 2, 3], [4, 5], [6, 7, 8, 9], [10, 11]):
            if draw.random() < 0.2:
                items |= {x for x in group if draw.random() < 0.85}
        items |= {draw.randrange(12, 60) for _ in range(draw.randrange(3))}
        baskets.append(sorted(items))
    return baskets + [[50, 61, 62], [61, 62], [61, 62, 63], [], None]


def counts_of(baskets, max_level=4):
    return Counter(c for items in baskets for k in range(1, max_level + 1)
                   for c in combinations(items or (), k))


@pytest.mark.parametrize("n", [12, 100_000])
def test_top_closed_itemsets_equal_a_full_count(baskets_of, n):
    baskets = random_baskets(1)
    counts = counts_of(baskets)
    repeated = {c for x, freq in counts.items() for c in combinations(x, len(x) - 1)
                if counts.get(c) == freq}
    closed = sorted((-freq, len(x), x) for x, freq in counts.items() if len(x) > 1 and x not in repeated)
    found = top_closed_itemsets(baskets_of(baskets), n, 4, key="receipt_id").collect()
    assert sorted((r["rank"], -r["freq"], r["k"], tuple(r["itemset"])) for r in found) == [
        (i, *row) for i, row in enumerate(closed[:n], 1)]
    assert all(r["support"] == r["freq"] / len(baskets) for r in found)


def test_the_search_goes_on_when_few_pairs_are_closed(baskets_of):
    # The six pairs of the first four items are all in the same baskets as the four.
    baskets = [[1, 2, 3, 4]] * 9 + [[5, 6]] * 3 + [[6, 7]] * 2
    found = top_closed_itemsets(baskets_of(baskets), 3, 4).orderBy("rank").collect()
    assert [r["itemset"] for r in found] == [[1, 2, 3, 4], [5, 6], [6, 7]]
    assert top_closed_itemsets(baskets_of([None, [], [3]]), 3).count() == 0
    assert top_closed_itemsets(baskets_of([]), 3).count() == 0


def test_tied_itemsets_equal_a_full_count(baskets_of):
    baskets = random_baskets(2)
    counts = counts_of(baskets)
    expected = {x: (freq, freq / max(counts[(i,)] for i in x)) for x, freq in counts.items()
                if len(x) > 1 and freq >= 2 and freq / max(counts[(i,)] for i in x) >= 0.3}
    found = tied_itemsets(baskets_of(baskets), 0.3, 4, key="receipt_id").collect()
    assert {tuple(r["itemset"]): (r["freq"], r["tie"]) for r in found} == expected
    assert (61, 62) in expected and any(len(x) == 4 for x in expected)
    assert tied_itemsets(baskets_of([])).count() == tied_itemsets(baskets_of([[1], None])).count() == 0


def exact_tail(n, special, drawn, least):
    return Fraction(sum(comb(special, x) * comb(n - special, drawn - x)
                        for x in range(least, min(special, drawn) + 1)), comb(n, drawn))


def test_tails_keep_their_digits():
    draw = random.Random(4)
    for _ in range(300):
        n = draw.choice([1, 5, 40, 2000])
        special, drawn = draw.randint(0, n), draw.randint(0, n)
        least = draw.randint(0, min(special, drawn))
        exact = exact_tail(n, special, drawn, least)
        logs = log10(exact.numerator) - log10(exact.denominator)
        assert log10_tail(n, special, drawn, least) == pytest.approx(logs, abs=1e-9, rel=1e-9)


def test_significant_rules_equal_exact_chances(baskets_of):
    baskets = random_baskets(3, 300)
    df, n = baskets_of(baskets), len(baskets)
    itemsets = frequent_itemsets(df, 0.02, 3, key="receipt_id")
    rules = association_rules(itemsets, 0.3)
    counts = counts_of(baskets, 3)
    m = possible_rules(sum(len(x) == 1 and c / n >= 0.02 for x, c in counts.items()), 3)
    expected = {}
    for rule in rules.collect():
        a, c = tuple(rule["antecedent"]), tuple(rule["consequent"])
        rests = [tuple(x for x in a if x != item) for item in a]
        p = max(exact_tail(counts[rest] if rest else n, counts[tuple(sorted(rest + c))], counts[a],
                           counts[tuple(sorted(a + c))]) for rest in rests)
        if p * m <= 0.05:
            expected[a, c] = log10(p)
    found = significant_rules(rules, itemsets, n, 3).collect()
    assert {(tuple(r["antecedent"]), tuple(r["consequent"])): r["log10_p"] for r in found} == pytest.approx(expected)
    assert 0 < len(expected) < rules.count()


@pytest.mark.parametrize("max_level", [3, 4])
def test_rules_with_absent_items_equal_a_direct_count(baskets_of, max_level):
    draw, baskets = random.Random(7), []
    for _ in range(250):
        items = {x for x in range(8) if draw.random() < 0.35}
        # Who buys 0 buys 1 as well, but for those who have 2 or 3.
        if 0 in items and not items & {2, 3}:
            items |= {1} if draw.random() < 0.9 else set()
        baskets.append(sorted(items))
    sets = [set(x) for x in baskets]

    def confidence(a, b, c):
        left = [x for x in sets if a <= x and not b & x]
        hits = sum(c <= x for x in left)
        return hits, hits / len(left) if left else 0.0

    expected = {}
    for k in range(3, max_level + 1):
        for x in combinations(range(8), k):
            for roles in product("abc", repeat=k):
                a, b, c = ({i for i, role in zip(x, roles) if role == r} for r in "abc")
                if not (a and b and c):
                    continue
                hits, own = confidence(a, b, c)
                if hits / 250 >= 0.05 and own > 0.3 and all(
                        own - confidence(a, b - {i}, c)[1] >= 0.07 for i in b):
                    expected[tuple(sorted(a)), tuple(sorted(b)), tuple(sorted(c))] = (hits / 250, own)
    found = rules_with_absent_items(baskets_of(baskets), 0.05, 0.3, 0.07, max_level, key="receipt_id")
    assert {(tuple(r["antecedent"]), tuple(r["absent"]), tuple(r["consequent"])):
            (r["support"], r["confidence"]) for r in found.collect()} == expected
    assert ((0,), (2,), (1,)) in expected
