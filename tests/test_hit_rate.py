"""Hit rates of recommendations against a plain loop over hidden items."""

from __future__ import annotations

import random
from itertools import combinations

from basketmine.operators.hit_rate import hit_rates


def test_hit_rates_equal_a_loop_over_hidden_items(spark):
    draw = random.Random(6)

    def baskets(n):
        return [sorted({x for x in range(9) if draw.random() < 0.3} | set(draw.choice([[], [1, 2], [3, 4, 5]])))
                for _ in range(n)]

    earlier, later = baskets(90), [*baskets(40), [], [7]]
    count = {x: sum(set(x) <= set(b) for b in earlier) for k in range(1, 5) for x in combinations(range(9), k)}
    expected = {}
    for s in (0.1, 0.2):
        for c in (0.3, 0.6):
            rules = [(set(a), set(x) - set(a), (count[x] / 90) / (count[a] / 90))
                     for x in count if count[x] / 90 >= s for k in range(1, len(x)) for a in combinations(x, k)]
            rules = [rule for rule in rules if rule[2] > c]
            cases = recommended = hits = 0
            for basket in (set(b) for b in later if len(b) > 1):
                for hidden in basket:
                    rest, score = basket - {hidden}, {}
                    for a, b, confidence in rules:
                        if a <= rest:
                            score.update({y: max(confidence, score.get(y, 0)) for y in b - rest})
                    best = sorted(score, key=lambda y: (-score[y], y))[:2]
                    cases, recommended, hits = cases + 1, recommended + len(best), hits + (hidden in best)
            expected[s, c] = (len(rules), cases, recommended, hits, hits / cases)
    schema = "receipt_id long, items array<bigint>"
    tables = [spark.createDataFrame(list(enumerate(rows)), schema) for rows in (earlier, later)]
    found = hit_rates(*tables, (0.1, 0.2), (0.3, 0.6), places=2).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected
    assert min(hits for *_, hits, _ in expected.values()) > 0
