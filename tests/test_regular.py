"""Regular purchases against a scan of each customer's visits."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations

from basketmine.operators.regular import regular_purchases

SCHEMA = "who string, at timestamp, items array<bigint>"


def test_regular_purchases_equal_a_scan_of_visits(spark):
    draw, visits = random.Random(9), []
    start = datetime(2026, 1, 5, 8)
    for who in ["a", "b", "c", "d", None]:
        for _ in range(draw.choice([5, 30])):
            items = sorted(i for i in range(7) if draw.random() < (0.9 if i < 4 else 0.3))
            visits.append((who, start + timedelta(hours=draw.randrange(60 * 24), microseconds=draw.randrange(9)),
                           items))
    visits += [("a", None, [1]), ("b", start, None), ("c", start, []), visits[0],
               ("new", start + timedelta(days=60), [1, 2])]
    known = [v for v in visits if v[0] and v[1]]
    end, expected = max(at for _, at, _ in known), {}
    for who in {who for who, _, _ in known}:
        own = sorted((at, set(items or ())) for w, at, items in known if w == who)
        for x in (x for k in range(1, 5) for x in combinations(range(7), k)):
            bought = [at for at, items in own if items >= set(x)]
            if len(bought) >= 4:
                gap = max(b - a for a, b in zip([own[0][0], *bought], [*bought, end]))
                if gap <= timedelta(days=12):
                    expected[who, x] = (len(x), len(bought), gap / timedelta(days=1), bought[-1])
    found = regular_purchases(spark.createDataFrame(visits, SCHEMA), "who", "at", 4, 12).collect()
    assert {(r["who"], tuple(r["itemset"])): tuple(r)[2:] for r in found} == expected
    assert len(found) == len(expected) and max(len(x) for _, x in expected) == 4
    nobody = spark.createDataFrame([(None, start, [1])], SCHEMA)
    assert regular_purchases(nobody, "who", "at").count() == 0
