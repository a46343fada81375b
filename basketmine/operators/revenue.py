"""Itemsets that bring in a large share of all revenue.

Revenue does not fall steadily as items are added: a set can earn enough although its
subsets don't. The search is therefore cut by a bound that does fall: what an itemset earns
on its baskets together with everything that could still be added to it there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmine.operators.itemsets import check_thresholds
from basketmine.session import materialize, maybe_broadcast, persist

# Sums of the same numbers in another order differ by less than this share.
_ROUNDING = 1e-9


def _earned(entries: str) -> Column:
    return F.aggregate(entries, F.lit(0.0), lambda total, e: total + e["revenue"])


def _after(entries: str, position: str) -> Column:
    return F.slice(entries, F.col(position) + 2, F.size(entries))


def high_revenue_itemsets(sales: DataFrame, min_share: float = 0.01, max_level: int = 4, *,
                          key: str = "receipt_id") -> DataFrame:
    """``(itemset, k, n_receipts, revenue, share)`` of every itemset of up to ``max_level``
    items whose revenue is at least ``min_share`` of all. ``sales`` has one row with a positive
    ``revenue`` for each basket ``key`` and ``item``. Runs jobs, one for each level."""
    check_thresholds(min_support=min_share, max_level=max_level)
    sales = persist(sales.select(F.col(key).alias("_key"), "item", "revenue"))
    total = sales.agg(F.sum("revenue")).first()[0] or 0.0
    floor = F.lit(min_share * total * (1 - _ROUNDING))
    # An itemset earns no more than the baskets that hold any one of its items.
    worth = sales.groupBy("_key").agg(F.sum("revenue").alias("_all"))
    promising = maybe_broadcast(materialize(
        sales.join(worth, "_key").groupBy("item").agg(F.sum("_all").alias("_all"))
        .where(F.col("_all") >= floor).select("item")))
    baskets = (sales.join(promising, "item", "left_semi").groupBy("_key")
               .agg(F.array_sort(F.collect_list(F.struct("item", "revenue"))).alias("entries")))
    frontier = persist(
        baskets.select("entries", F.posexplode("entries").alias("_pos", "_e"))
        .select(F.array("_e.item").alias("itemset"), F.col("_e.revenue").alias("revenue"),
                _after("entries", "_pos").alias("rest")))
    levels, held = [], [sales, frontier]
    for k in range(1, max_level + 1):
        level = materialize(frontier.groupBy("itemset").agg(
            F.count(F.lit(1)).alias("n_receipts"), F.sum("revenue").alias("revenue"),
            F.sum(F.when(F.size("rest") > 0, F.col("revenue") + _earned("rest"))).alias("_bound")))
        levels.append(level.select("itemset", F.lit(k).alias("k"), "n_receipts", "revenue"))
        if k == max_level:
            break
        growing = maybe_broadcast(level.where(F.col("_bound") >= floor).select("itemset"))
        frontier = persist(
            frontier.join(growing, "itemset", "left_semi")
            .select("itemset", "revenue", "rest", F.posexplode("rest").alias("_pos", "_e"))
            .select(F.concat("itemset", F.array("_e.item")).alias("itemset"),
                    (F.col("revenue") + F.col("_e.revenue")).alias("revenue"),
                    _after("rest", "_pos").alias("rest")))
        held.append(frontier)
    for table in held:
        table.unpersist()
    share = F.col("revenue") / F.lit(total if total else float("nan"))
    return (reduce(DataFrame.unionByName, levels).withColumn("share", share)
            .where((F.col("share") >= F.lit(float(min_share))) & ~F.isnan("share")))
