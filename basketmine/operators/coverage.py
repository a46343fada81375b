"""Choosing itemsets that together reach the most baskets.

Baskets only matter by the itemsets they hold, so they are first counted by that list. Every
choice then reads this short table, and only the chosen itemset comes to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.operators.support import match_itemsets
from basketmine.session import materialize, maybe_broadcast

CHOSEN = ("rank int, set_id bigint, itemset array<bigint>, n_receipts bigint, n_new bigint, "
          "n_total bigint")


def choose_itemsets(baskets: DataFrame, itemsets: DataFrame, places: int,
                    key: str = "receipt_id") -> DataFrame:
    """Fill the places one at a time with the itemset that reaches the most baskets not reached
    so far, ties by smaller ``set_id``, until none reaches another. ``itemsets`` has distinct
    canonical ``itemset`` arrays with their ``set_id``. Each row has the baskets that the
    itemset reaches, the new ones among them and the total so far."""
    itemsets = materialize(itemsets.select("set_id", "itemset"))
    held = (match_itemsets(baskets, itemsets.select("itemset"), basket_cols=[key])
            .join(maybe_broadcast(itemsets), "itemset"))
    groups = materialize(held.groupBy(key).agg(F.sort_array(F.collect_set("set_id")).alias("sets"))
                         .groupBy("sets").agg(F.count(F.lit(1)).alias("n")))
    chosen: list[tuple] = []
    ids: list[int] = []
    total = 0
    while len(chosen) < places:
        taken = F.array(*map(F.lit, ids)).cast("array<bigint>")
        new = F.when(~F.arrays_overlap("sets", taken), F.col("n")).otherwise(0)
        best = (groups.select(F.explode("sets").alias("set_id"), "n", new.alias("new"))
                .groupBy("set_id").agg(F.sum("n").alias("n"), F.sum("new").alias("new"))
                .where("new > 0").orderBy(F.desc("new"), "set_id").first())
        if best is None:
            break
        total += best["new"]
        ids.append(best["set_id"])
        itemset = itemsets.where(F.col("set_id") == best["set_id"]).first()["itemset"]
        chosen.append((len(ids), best["set_id"], itemset, best["n"], best["new"], total))
    return baskets.sparkSession.createDataFrame(chosen, CHOSEN)
