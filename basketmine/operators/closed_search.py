"""The most frequent closed itemsets, without a support threshold to choose.

An itemset is closed when no larger one is in just as many baskets. The search starts from a
count that the ``n`` most frequent pairs reach. While levels are mined, the closed itemsets
that are certain so far raise that bound, so later levels count less. Should too few itemsets
be closed, the search starts again from half the bound.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmine.operators.approx import nth_pair_count
from basketmine.operators.itemsets import closed_itemsets, frequent_itemsets
from basketmine.session import materialize


def top_closed_itemsets(baskets: DataFrame, n: int = 1000, max_level: int = 4,
                        key: str | None = None) -> DataFrame:
    """``(rank, itemset, k, freq, support)`` of the ``n`` most frequent closed itemsets of 2 to
    ``max_level`` items, or of all if there are fewer. Larger itemsets than ``max_level`` are not
    looked at. Ties go to fewer items, then to smaller ones. Runs jobs."""
    if n < 1 or max_level < 2:
        raise ValueError("n must be at least 1 and max_level at least 2")
    base = materialize(baskets.select(*([key] if key else []), "items"))
    n_baskets = base.count()
    bound = nth_pair_count(base, n) if n_baskets else 1
    best = [F.desc("freq"), "k", "itemset"]
    while True:
        levels: list[DataFrame] = []
        reached = bound

        def narrow(k: int, level: DataFrame) -> DataFrame:
            """Keep what can still be among the best, given the levels up to this one."""
            nonlocal reached
            if k == 1:
                return level
            levels.append(level)
            if k > 2:
                # Itemsets below this size are closed for good once this size is known.
                known = closed_itemsets(reduce(DataFrame.unionByName, levels)).where(F.col("k") < k)
                counts = [row["freq"] for row in known.select("freq").orderBy(F.desc("freq"))
                          .limit(n).collect()]
                if len(counts) == n:
                    reached = max(reached, counts[-1])
            return level.where(F.col("freq") >= reached)

        mined = frequent_itemsets(base, bound / max(n_baskets, 1), max_level, key=key, on_level=narrow)
        top = materialize(closed_itemsets(mined.where("k > 1")).where(F.col("freq") >= reached)
                          .orderBy(*best).limit(n))
        if bound == 1 or top.count() == n:
            rank = F.row_number().over(Window.orderBy(*best))
            return top.select(rank.alias("rank"), "itemset", "k", "freq", "support")
        bound = max(1, bound // 2)
