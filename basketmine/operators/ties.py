"""Items that are seldom sold without each other, however rare they are.

``tie(X)`` is the share of baskets with all of ``X`` among those with its most frequent item, so
each item of a strongly tied itemset rarely goes without the others. A subset is tied at least
as strongly as the whole, which lets the level-wise miner drop weakly tied itemsets on the way,
without a support threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.operators.itemsets import frequent_itemsets
from basketmine.session import materialize, maybe_broadcast


def tied_itemsets(baskets: DataFrame, min_tie: float = 0.3, max_level: int = 4,
                  min_baskets: int = 2, key: str | None = None) -> DataFrame:
    """``(itemset, k, freq, tie)`` of all itemsets of 2 to ``max_level`` items in at least
    ``min_baskets`` baskets whose tie is at least ``min_tie``. Runs jobs."""
    if not 0 < min_tie <= 1:
        raise ValueError(f"min_tie must be above 0 and at most 1, got {min_tie!r}")
    base = materialize(baskets.select(*([key] if key else []), "items"))
    singles: list[DataFrame] = []

    def ties(level: DataFrame) -> DataFrame:
        most = (level.select("itemset", F.explode("itemset").alias("item")).join(singles[0], "item")
                .groupBy("itemset").agg(F.max("single").alias("most")))
        return level.join(most, "itemset").withColumn(
            "tie", F.col("freq").cast("double") / F.col("most")).drop("most")

    def narrow(k: int, level: DataFrame) -> DataFrame:
        if k == 1:
            singles.append(maybe_broadcast(materialize(level.select(
                F.col("itemset")[0].alias("item"), F.col("freq").alias("single")))))
            return level
        return materialize(ties(level).where(F.col("tie") >= F.lit(float(min_tie))).drop("tie"))

    n = max(base.count(), 1)
    mined = frequent_itemsets(base, min(1.0, min_baskets / n), max_level, key=key, on_level=narrow)
    tied = mined.where("k > 1")
    if not singles:
        return tied.select("itemset", "k", "freq", F.col("support").alias("tie"))
    return ties(tied).select("itemset", "k", "freq", "tie")
