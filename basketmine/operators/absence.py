"""Rules that hold better when certain items are missing: baskets with ``A`` and nothing of ``B``
also have ``C``.

Baskets with all of a set ``Y`` and nothing of ``B`` are counted by inclusion and exclusion over the
subsets ``T`` of ``B``: the sum of ``(-1)**|T|`` times the baskets that hold ``Y`` and ``T``. So only
plain itemset counts are needed, also for rare items of ``B``.

Which items can matter is bounded. Leaving out baskets with ``b`` can lift a confidence by ``min_gain``
only if at least that share of the remaining baskets with ``A`` has ``b``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmine.operators.itemsets import check_thresholds, frequent_itemsets
from basketmine.operators.vertical import itemset_counts
from basketmine.session import materialize, maybe_broadcast


def _masked(items: str, wanted: int) -> Column:
    """The items whose bit in the column ``mask`` is as wanted."""
    return F.expr(f"filter({items}, (x, i) -> (mask div cast(pow(2, i) as int)) % 2 = {wanted})")


def _splits(itemsets: DataFrame) -> DataFrame:
    """Every itemset as ``antecedent`` and ``consequent``, neither of them empty."""
    masks = F.expr("explode(sequence(1, cast(pow(2, size(itemset)) as int) - 2))")
    return (itemsets.where(F.size("itemset") > 1).select("itemset", masks.alias("mask"))
            .select(_masked("itemset", 1).alias("antecedent"), _masked("itemset", 0).alias("consequent")))


def _absent_sets(near: DataFrame, size: int, min_gain: float) -> DataFrame:
    """Sets of ``size`` items that can lift a rule when absent: ``antecedent``, ``absent``. ``near``
    holds the items ``b`` bought with each antecedent, and how often (``n_b`` of ``n_a``)."""
    sets = near.select("antecedent", "n_a", F.array("b").alias("absent"), F.array("n_b").alias("counts"))
    for _ in range(size - 1):
        sets = (sets.join(near.select("antecedent", "b", "n_b"), "antecedent")
                .where(F.element_at("absent", -1) < F.col("b"))
                .select("antecedent", "n_a", F.concat("absent", F.array("b")).alias("absent"),
                        F.concat("counts", F.array("n_b")).alias("counts")))
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    least = F.lit(min_gain * (1 - 1e-9)) * (F.col("n_a") - total + F.array_min("counts"))
    return sets.where(F.array_min("counts") >= least).select("antecedent", "absent")


def rules_with_absent_items(baskets: DataFrame, min_support: float = 0.01,
                            min_confidence: float = 0.3, min_gain: float = 0.05,
                            max_level: int = 4, key: str | None = None) -> DataFrame:
    """``(antecedent, absent, consequent, support, confidence)`` of all rules with at most
    ``max_level`` items whose confidence is above ``min_confidence``, and at least ``min_gain`` above
    that of the rule without any one of the absent items. Support counts baskets with all of
    antecedent and consequent and nothing absent. Runs jobs."""
    check_thresholds(min_support=min_support, min_confidence=min_confidence)
    if min_gain <= 0 or min_support <= 0:
        raise ValueError("min_gain and min_support must be above 0")
    base = materialize(baskets.select(*([key] if key else []), "items"))
    n = max(base.count(), 1)
    mined = materialize(frequent_itemsets(base, min_support * min(min_gain, 1) * (1 - 1e-9),
                                          max(max_level - 1, 1), key=key))
    rules = _splits(mined.where((F.col("support") >= F.lit(float(min_support)))
                                & (F.col("k") < max_level)))
    # An antecedent, each item bought with it, and how often.
    pairs = mined.where("k > 1").select(F.col("freq").alias("n_b"), "itemset", F.explode("itemset").alias("b"))
    near = materialize(
        pairs.withColumn("antecedent", F.array_remove("itemset", F.col("b")))
        .join(maybe_broadcast(mined.select(F.col("itemset").alias("antecedent"),
                                           F.col("freq").alias("n_a"), "support")), "antecedent")
        .where(F.col("support") >= F.lit(float(min_support))).select("antecedent", "n_a", "b", "n_b"))
    found = []
    for size in range(1, max_level - 1):
        some = rules.where(F.size("antecedent") + F.size("consequent") + size <= max_level)
        found.append(some.join(_absent_sets(near, size, min_gain), "antecedent")
                     .where(~F.arrays_overlap("absent", "consequent"))
                     .select("antecedent", "absent", "consequent"))
    if not found:
        sides = [F.col("itemset").alias(c) for c in ("antecedent", "absent", "consequent")]
        return mined.limit(0).select(*sides, "support", F.col("support").alias("confidence"))
    asked = materialize(reduce(DataFrame.union, found))

    # For the rule (left out: null) and for the rule without each absent item, the signed
    # itemsets that make up its two counts.
    absent = F.when(F.col("spared").isNull(), F.col("absent")).otherwise(
        F.array_remove("absent", F.col("spared")))
    terms = (asked.select("*", F.explode(F.concat("absent", F.array(F.lit(None)))).alias("spared"))
             .withColumn("gone", absent)
             .withColumn("mask", F.expr("explode(sequence(0, cast(pow(2, size(gone)) as int) - 1))"))
             .withColumn("held", _masked("gone", 1))
             .withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True))))
             .select("antecedent", "absent", "consequent", "spared", "whole",
                     F.when(F.size("held") % 2 == 0, 1).otherwise(-1).alias("sign"),
                     F.array_sort(F.concat("antecedent", "held", F.when(
                         F.col("whole"), F.col("consequent")).otherwise(F.slice("consequent", 1, 0)))
                                  ).alias("itemset")))
    terms = materialize(terms)
    wide = materialize(terms.where(F.size("itemset") > 1).select("itemset").distinct())
    counts = itemset_counts(base, wide).union(mined.where("k = 1").select("itemset", "freq"))
    signed = F.col("sign") * F.col("freq")
    measured = (terms.join(maybe_broadcast(materialize(counts)), "itemset")
                .groupBy("antecedent", "absent", "consequent", "spared")
                .agg(F.sum(F.when(F.col("whole"), signed).otherwise(0)).alias("hits"),
                     F.sum(F.when(~F.col("whole"), signed).otherwise(0)).alias("baskets"))
                .withColumn("confidence", F.try_divide(F.col("hits").cast("double"), F.col("baskets"))))
    own = F.col("spared").isNull()
    return (measured.groupBy("antecedent", "absent", "consequent")
            .agg((F.max(F.when(own, F.col("hits"))).cast("double") / F.lit(float(n))).alias("support"),
                 F.max(F.when(own, F.col("confidence"))).alias("confidence"),
                 F.max(F.when(~own, F.col("confidence"))).alias("_plain"))
            .where((F.col("support") >= F.lit(float(min_support)))
                   & (F.col("confidence") > F.lit(float(min_confidence)))
                   & (F.col("confidence") - F.col("_plain") >= F.lit(float(min_gain)))).drop("_plain"))
