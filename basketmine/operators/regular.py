"""What a customer buys again and again without long breaks.

For a customer and an itemset, the breaks run from the customer's first visit to the first
purchase of the whole itemset, from each purchase to the next, and from the last one to the end
of the records. An itemset whose longest break is short enough is regular. Each part of it was
bought at least as often, so its breaks are no longer, and the search can grow regular itemsets
item by item from what each visit holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmine.session import materialize, persist

DAY = 86_400_000_000


def _regular(bought: DataFrame, end: int, min_visits: int, max_gap: int) -> DataFrame:
    """Regular itemsets of ``bought`` rows (``customer``, ``since``, ``itemset``, ``at``), with their
    visits, longest break and last purchase."""
    before = F.lag("at").over(Window.partitionBy("customer", "itemset").orderBy("at"))
    longest = F.greatest(F.max("gap"), F.lit(end) - F.max("at"))
    return materialize(
        bought.withColumn("gap", F.col("at") - F.coalesce(before, "since"))
        .groupBy("customer", "itemset")
        .agg(F.count(F.lit(1)).alias("n_visits"), longest.alias("longest"), F.max("at").alias("last"))
        .where((F.col("n_visits") >= min_visits) & (F.col("longest") <= max_gap)))


def regular_purchases(visits: DataFrame, customer: str, time: str, min_visits: int = 4,
                      max_gap_days: float = 21, max_level: int = 4) -> DataFrame:
    """``(customer, itemset, k, n_visits, longest_gap_days, last_bought_at)`` of every itemset of at
    most ``max_level`` items that a customer bought on at least ``min_visits`` visits with no break of
    more than ``max_gap_days``.

    ``visits`` has one row per visit with sorted, duplicate-free ``items``; rows without a customer or
    time are left out. The records end with the latest visit of anyone. Runs jobs."""
    spark, customer_type = visits.sparkSession, visits.schema[customer].dataType.simpleString()
    items_type = visits.schema["items"].dataType.simpleString()
    kept = materialize(visits.where(F.col(customer).isNotNull() & F.col(time).isNotNull()).select(
        F.col(customer).alias("customer"), F.unix_micros(time).alias("at"), "items"))
    end = kept.agg(F.max("at")).first()[0]
    kept = kept.join(kept.groupBy("customer").agg(F.min("at").alias("since")), "customer")

    def grow(rows: DataFrame) -> DataFrame:
        """Add each item of ``rest`` to the itemset; ``rest`` keeps what follows it."""
        return (rows.select("customer", "since", "at", "itemset", "rest", F.posexplode("rest"))
                .select("customer", "since", "at", F.concat("itemset", F.array("col")).alias("itemset"),
                        F.expr("slice(rest, pos + 2, size(rest))").alias("rest")))

    nothing = F.array().cast(items_type).alias("itemset")
    grown = grow(kept.select("customer", "since", "at", nothing, F.col("items").alias("rest")))
    levels: list[DataFrame] = []
    held: list[DataFrame] = []
    while end is not None:
        level = _regular(grown, end, min_visits, int(max_gap_days * DAY))
        levels.append(level)
        if len(levels) == max_level or level.isEmpty():
            break
        if len(levels) == 1:
            # Later levels only need the items that the customer buys regularly.
            items = level.groupBy("customer").agg(F.flatten(F.collect_list("itemset")).alias("regular"))
            frontier = grow(kept.join(items, "customer").select(
                "customer", "since", "at", nothing, F.array_intersect("items", "regular").alias("rest")))
        else:
            frontier = grown.join(level.select("customer", "itemset"), ["customer", "itemset"], "left_semi")
        held.append(persist(grow(frontier.where(F.size("rest") > 0))))
        grown = held[-1]
    for table in held:
        table.unpersist()
    found = reduce(DataFrame.union, levels) if levels else spark.createDataFrame(
        [], f"customer {customer_type}, itemset {items_type}, n_visits long, longest long, last long")
    return found.select(
        F.col("customer").alias(customer), "itemset", F.size("itemset").alias("k"), "n_visits",
        (F.col("longest") / F.lit(float(DAY))).alias("longest_gap_days"),
        F.timestamp_micros("last").alias("last_bought_at"))
