"""How often rules recommend an item that a basket really holds.

Each item of a later basket is hidden in turn, and rules recommend items from the rest. Baskets
are matched once with the left sides of all rules. As items are ranked by confidence, a stricter
confidence only cuts the end of a list, so one ranking serves all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.rules import candidate_rules
from basketmine.operators.support import match_itemsets
from basketmine.session import materialize, maybe_broadcast


def hit_rates(earlier: DataFrame, later: DataFrame, supports: Sequence[float],
              confidences: Sequence[float], places: int = 5, max_level: int = 4,
              key: str = "receipt_id") -> DataFrame:
    """One row for each pair of thresholds: rules learned from the earlier baskets, hidden items
    of later baskets with two or more, recommended items, hits and their share of the hidden
    items (null without any). Ties go to the smaller item."""
    grid = earlier.sparkSession.createDataFrame(
        [(float(s), float(c)) for s in supports for c in confidences],
        "min_support double, min_confidence double")
    mined = materialize(frequent_itemsets(earlier, min(supports), max_level, key=key))
    rules = materialize(candidate_rules(mined).where(F.col("confidence") > min(confidences))
                        .select(F.col("antecedent").alias("itemset"), "consequent", "support",
                                "confidence"))
    each_support = F.explode(F.array(*map(F.lit, map(float, supports)))).alias("min_support")
    each_confidence = F.explode(F.array(*map(F.lit, map(float, confidences)))).alias("min_confidence")

    def per_pair(rows: DataFrame, score: str) -> DataFrame:
        return (rows.select("*", each_confidence).where(F.col(score) > F.col("min_confidence"))
                .groupBy("min_support", "min_confidence"))

    learned = per_pair(rules.select("support", "confidence", each_support)
                       .where("support >= min_support"), "confidence").agg(
                           F.count(F.lit(1)).alias("n_rules"))
    cases = materialize(later.where(F.size("items") >= 2).select(key, "items"))
    n_cases = cases.agg(F.sum(F.size("items"))).first()[0] or 0
    applied = (match_itemsets(cases, rules.select("itemset").distinct(), basket_cols=[key, "items"])
               .join(maybe_broadcast(rules), "itemset")
               .select(key, "items", "support", "confidence", F.explode("consequent").alias("item"),
                       F.array_except("items", "itemset").alias("others"))
               .select("*", F.explode("others").alias("hidden"))
               .where(~F.array_contains("items", F.col("item")) | (F.col("item") == F.col("hidden"))))
    scored = (applied.select(key, "hidden", "item", "support", "confidence", each_support)
              .where("support >= min_support").groupBy("min_support", key, "hidden", "item")
              .agg(F.max("confidence").alias("score")))
    order = Window.partitionBy("min_support", key, "hidden").orderBy(F.desc("score"), "item")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
    counted = per_pair(best, "score").agg(
        F.count(F.lit(1)).alias("n_recommended"), F.count_if(F.col("item") == F.col("hidden")).alias("n_hits"))
    pair = ["min_support", "min_confidence"]
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_recommended", "n_hits")]
    return (grid.join(learned, pair, "left").join(counted, pair, "left")
            .select(*pair, F.coalesce("n_rules", F.lit(0)).cast("long").alias("n_rules"),
                    F.lit(n_cases).cast("long").alias("n_cases"), *filled)
            .withColumn("hit_rate", F.when(F.col("n_cases") > 0, F.col("n_hits") / F.col("n_cases"))))
