"""Candidate generation and the candidate route of the level loop.

The candidate route is the classic level-wise pass: candidates of level ``k + 1`` are
the frequent ``k``-itemsets extended by one frequent item; each candidate is counted
by containment in the baskets and kept at the threshold. It gives the same rows as
:func:`basketmine.operators.itemsets.frequent_itemsets` (which counts only the
combinations that occur) and serves as its independent check.

Candidate products are quadratic by definition; both inputs are frequent-item
tables, whose size is bounded by mean basket width / min_support and checked before
they are broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.operators.itemsets import BasketTotals, check_thresholds
from basketmine.operators.support import item_support, match_itemsets
from basketmine.session import materialize, maybe_broadcast


def candidate_pairs(items: DataFrame, item: str = "item") -> DataFrame:
    """Every unordered pair ``[a, b]``, ``a < b``, of the given (frequent) items."""
    left = items.select(F.col(item).alias("a")).distinct()
    right = maybe_broadcast(materialize(items.select(F.col(item).alias("b")).distinct()))
    return (left.join(right, F.col("a") < F.col("b"))
            .select(F.array("a", "b").alias("itemset")))


def extend_candidates(itemsets: DataFrame, items: DataFrame, item: str = "item") -> DataFrame:
    """Distinct ``itemset + [i]`` for every frequent item ``i`` not in the itemset,
    sorted; sets need not occur in any basket."""
    extra = maybe_broadcast(materialize(items.select(F.col(item).alias("_i")).distinct()))
    grown = (itemsets.select("itemset")
             .join(extra, ~F.array_contains(F.col("itemset"), F.col("_i")))
             .select(F.array_sort(F.concat("itemset", F.array("_i"))).alias("itemset")))
    return grown.distinct()


def frequent_itemsets_by_candidates(baskets: DataFrame, min_support: float = 0.15,
                                    max_level: int = 4) -> DataFrame:
    """Frequent itemsets up to ``max_level`` by generating and counting candidates.
    Runs jobs, one per level."""
    check_thresholds(min_support=min_support, max_level=max_level)
    base = materialize(baskets.select(F.coalesce("items", F.array().cast(
        baskets.schema["items"].dataType)).alias("items")))
    totals = BasketTotals(base, [])
    items = materialize(item_support(base, min_support=min_support))
    item_freq = maybe_broadcast(items.select("item", "freq"))
    level = materialize(items.select(F.array("item").alias("itemset"),
                                     F.lit(1).cast("int").alias("k"),
                                     F.col("freq").cast("long").alias("freq"), "support"))
    levels = [level]
    n_level = level.count()
    k = 1
    while n_level and k < max_level:
        k += 1
        candidates = materialize(extend_candidates(level, items))
        # Candidates hold frequent items only, whose counts are already known.
        counts = (match_itemsets(base, candidates, counts=item_freq)
                  .groupBy("itemset").agg(F.count(F.lit(1)).alias("freq")))
        level = materialize(totals.with_support(counts, min_support).select(
            "itemset", F.lit(k).cast("int").alias("k"),
            F.col("freq").cast("long").alias("freq"), "support"))
        n_level = level.count()
        if n_level:
            levels.append(level)
    return reduce(DataFrame.unionByName, levels)
