"""Cleaning of till lines and choice of bundles against plain loops on small made-up tables."""

from __future__ import annotations

import random

from basketmine.operators.coverage import choose_itemsets
from basketmine.sources.cleaning import write_clean_lines

LINE = ("receipt_id long, line_no int, store_id int, card_id long, item_id long, sku string, qty int, "
        "sold_at timestamp, recv_at timestamp")


def test_lines_are_repaired_or_set_aside(spark, tmp_path):
    products = spark.createDataFrame([(1, "AB-1"), (2, "ab1"), (3, "C-3")], "item_id long, sku string")
    cases = [(3, None, 1), (9, " a-B1 ", 2), (None, "c3", 1), (None, None, 1), (9, "zz", 1), (1, "c3", 0)]
    rows = [(7, i, 1, None, item, sku, qty, None, None) for i, (item, sku, qty) in enumerate(cases)]
    for n, delivered in enumerate((rows, rows * 2, [])):
        clean, aside = write_clean_lines(spark.createDataFrame(delivered, LINE), products,
                                         str(tmp_path / str(n)))
        found = sorted((r["line_no"], r["item_id"], r["repaired"]) for r in clean.collect())
        assert found == ([(0, 3, False), (1, 1, True), (2, 3, True)] if delivered else [])
        assert sorted((r["line_no"], r["sku"]) for r in aside.collect()) == (
            [(3, None), (4, "zz")] if delivered else [])


def test_choice_equals_a_greedy_loop(spark):
    draw = random.Random(4)
    baskets = {i: sorted(x for x in range(9) if draw.random() < 0.35) for i in range(150)}
    sets = {tuple(sorted(draw.sample(range(10), draw.choice([2, 3])))): 50 - i for i in range(25)}
    reach = {(name, x): {i for i, items in baskets.items() if set(x) <= set(items)}
             for x, name in sets.items()}
    expected, reached = [], set()
    while len(expected) < 30:
        (name, x), own = min(reach.items(), key=lambda r: (-len(r[1] - reached), r[0][0]))
        if own <= reached:
            break
        new = len(own - reached)
        reached |= own
        expected.append((len(expected) + 1, name, list(x), len(own), new, len(reached)))
    table = spark.createDataFrame(list(baskets.items()), "receipt_id long, items array<bigint>")
    bundles = spark.createDataFrame([(name, list(x)) for x, name in sets.items()],
                                    "set_id long, itemset array<bigint>")
    assert 5 < len(expected) < 25
    assert [tuple(r) for r in choose_itemsets(table, bundles, 30).orderBy("rank").collect()] == expected
    assert choose_itemsets(table, bundles, 3).count() == 3
    assert choose_itemsets(table.where("false"), bundles, 3).count() == 0
