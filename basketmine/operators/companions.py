"""The items most closely tied to each item, by the share of baskets they have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmine.operators.support import item_counts
from basketmine.session import materialize, maybe_broadcast, persist


def companions(baskets: DataFrame, n: int = 5) -> DataFrame:
    """``(item, rank, companion, n_together, similarity)``: for every item the ``n`` others
    with the highest similarity, the baskets with both among those with either. Ties go to
    the smaller item; items that are always alone have no row.

    Each pair is counted once, from the baskets' sorted ``items``, and only then given to
    both of its items, so an item on half the baskets has one row for each partner."""
    shared = persist(baskets.select("items"))
    counts = maybe_broadcast(materialize(item_counts(shared)))
    pairs = (shared.select("items", F.posexplode("items").alias("_pos", "a"))
             .select("a", F.explode(F.slice("items", F.col("_pos") + 2, F.size("items")))
                     .alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_together")))
    either = F.col("freq_a") + F.col("freq_b") - F.col("n_together")
    measured = materialize(
        pairs.join(counts.select(F.col("item").alias("a"), F.col("freq").alias("freq_a")), "a")
        .join(counts.select(F.col("item").alias("b"), F.col("freq").alias("freq_b")), "b")
        .select("a", "b", "n_together", (F.col("n_together") / either).alias("similarity")))
    shared.unpersist()
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "companion")
    return (measured.select(F.explode(F.array(
                F.struct(F.col("a").alias("item"), F.col("b").alias("companion")),
                F.struct(F.col("b").alias("item"), F.col("a").alias("companion")))).alias("_p"),
                "n_together", "similarity")
            .select("_p.*", "n_together", "similarity")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("item", "rank", "companion", "n_together", "similarity"))
