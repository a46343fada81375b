"""Frequent sequences of items over the visits of each customer.

A customer holds a sequence if its items were bought on as many visits, one after another
in time; other visits may lie between. It is enough to know when the customer can have
finished a sequence at the earliest: it grows by an item bought after that. So each level
keeps one row for a customer and sequence, however many visits there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.operators.itemsets import check_thresholds
from basketmine.session import materialize, maybe_broadcast, persist


def frequent_sequences(visits: DataFrame, min_support: float = 0.15, max_level: int = 4, *,
                       customer: str = "card_id", time: str = "sold_at") -> DataFrame:
    """``(sequence, k, freq, support)`` of every sequence of up to ``max_level`` items that at
    least ``min_support`` of the customers hold. ``visits`` has the items bought at a time;
    visits without items count their customer. Runs jobs, one for each level."""
    check_thresholds(min_support=min_support, max_level=max_level)
    visits = persist(visits.select(F.col(customer).alias("_who"), F.col(time).alias("_time"),
                                   "items"))
    n = visits.select("_who").distinct().count()
    support = F.col("freq") / F.lit(float(n) if n else float("nan"))

    def frequent(held: DataFrame, k: int) -> DataFrame:
        return materialize(
            held.groupBy("sequence").agg(F.count(F.lit(1)).alias("freq"))
            .select("sequence", F.lit(k).alias("k"), "freq", support.alias("support"))
            .where(F.col("support") >= F.lit(float(min_support))))

    bought = (visits.select("_who", "_time", F.explode("items").alias("item"))
              .groupBy("_who", "item").agg(F.array_sort(F.collect_set("_time")).alias("times")))
    levels = [frequent(bought.select(F.array("item").alias("sequence")), 1)]
    items = maybe_broadcast(levels[0].select(F.col("sequence")[0].alias("item")))
    bought = persist(bought.join(items, "item", "left_semi"))
    held = bought.select("_who", F.array("item").alias("sequence"), F.col("times")[0].alias("_end"))
    kept = [visits, bought]
    for k in range(2, max_level + 1):
        if k == 2:
            reach = held.join(bought, "_who")
        else:
            # Only items that also follow the sequence's last k - 2 items often enough.
            follows = maybe_broadcast(levels[-1].select(
                F.slice("sequence", 1, k - 2).alias("_tail"),
                F.element_at("sequence", -1).alias("item")))
            reach = (held.withColumn("_tail", F.slice("sequence", 2, k - 2))
                     .join(follows, "_tail").join(bought, ["_who", "item"]))
        later = F.get(F.filter("times", lambda t: t > F.col("_end")), F.lit(0))
        grown = persist(reach.select(
            "_who", F.concat("sequence", F.array("item")).alias("sequence"), later.alias("_end"))
            .where(F.col("_end").isNotNull()))
        kept.append(grown)
        levels.append(frequent(grown, k))
        held = grown.join(maybe_broadcast(levels[-1].select("sequence")), "sequence", "left_semi")
    for table in kept:
        table.unpersist()
    return reduce(DataFrame.unionByName, levels)
