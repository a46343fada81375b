"""Association rules from a frequent-itemset table.

For every frequent ``X`` of two or more items and every non-empty proper subset
``A`` the rule is ``A -> X minus A`` with ``confidence = support(X) / support(A)``,
kept when strictly above ``min_confidence``. Subsets come from bit masks
``1 .. 2^k - 2`` exploded per itemset; the antecedent's support is an equi-join on
the itemset array against the same table (which holds every level, ``k = 1``
included, and is bounded by the number of frequent itemsets, so it is broadcast
when its checked size allows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketmine.operators.itemsets import check_thresholds
from basketmine.session import materialize, maybe_broadcast


def _masked(itemset: str, mask: str) -> Column:
    """Items of ``itemset`` whose position bit is set in ``mask``."""
    return F.expr(f"filter({itemset}, (x, i) -> (({mask} >> i) & 1) = 1)")


def candidate_rules(itemsets: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Every rule of every frequent itemset before the confidence test:
    ``(*by, antecedent, consequent, support, support_a, confidence, freq_x, freq_a)``
    where ``support`` is that of the whole itemset."""
    by = list(by)
    table = materialize(itemsets.select(*by, "itemset", "k", "freq", "support"))
    lookup = maybe_broadcast(table.select(*by, F.col("itemset").alias("antecedent"),
                                          F.col("freq").alias("freq_a"),
                                          F.col("support").alias("support_a")))
    # k >= 2 before building masks: sequence(1, 0) would count down.
    sides = (table.where(F.col("k") >= 2)
             .select(*by, "itemset", "freq", "support",
                     F.explode(F.sequence(F.lit(1), F.expr("shiftleft(1, k) - 2")))
                     .alias("_mask"))
             .select(*by, F.col("freq").alias("freq_x"), F.col("support"),
                     _masked("itemset", "_mask").alias("antecedent"),
                     F.col("itemset")))
    return (sides.join(lookup, by + ["antecedent"])
            .select(*by, "antecedent",
                    F.array_except("itemset", "antecedent").alias("consequent"),
                    "support", "support_a",
                    (F.col("support") / F.col("support_a")).alias("confidence"),
                    "freq_x", "freq_a"))


def association_rules(itemsets: DataFrame, min_confidence: float = 0.7, *,
                      by: Sequence[str] = ()) -> DataFrame:
    """``(*by, antecedent, consequent, confidence)`` with confidence > min_confidence."""
    check_thresholds(min_confidence=min_confidence)
    by = list(by)
    return (candidate_rules(itemsets, by=by)
            .where(F.col("confidence") > F.lit(float(min_confidence)))
            .select(*by, "antecedent", "consequent", "confidence"))


def single_antecedent_rules(itemsets: DataFrame, min_confidence: float = 0.7, *,
                            by: Sequence[str] = ()) -> DataFrame:
    """Rules whose left side is one item; the right side may hold several."""
    rules = association_rules(itemsets, min_confidence, by=by)
    return rules.where(F.size("antecedent") == 1)


def multi_antecedent_rules(itemsets: DataFrame, min_confidence: float = 0.7, *,
                           by: Sequence[str] = ()) -> DataFrame:
    """Rules whose left side holds two or more items."""
    rules = association_rules(itemsets, min_confidence, by=by)
    return rules.where(F.size("antecedent") >= 2)


def rules_with_measures(itemsets: DataFrame, min_confidence: float = 0.7, *,
                        by: Sequence[str] = ()) -> DataFrame:
    """Rules with support of the whole itemset, lift and leverage.

    lift = confidence / support(consequent);
    leverage = support(X) - support(A) * support(consequent).
    """
    check_thresholds(min_confidence=min_confidence)
    by = list(by)
    rules = (candidate_rules(itemsets, by=by)
             .where(F.col("confidence") > F.lit(float(min_confidence))))
    lookup = maybe_broadcast(materialize(itemsets.select(
        *by, F.col("itemset").alias("consequent"), F.col("support").alias("support_c"))))
    return (rules.join(lookup, by + ["consequent"])
            .select(*by, "antecedent", "consequent", "confidence", "support",
                    (F.col("confidence") / F.col("support_c")).alias("lift"),
                    (F.col("support") - F.col("support_a") * F.col("support_c"))
                    .alias("leverage")))


def rule_coverage(itemsets: DataFrame, min_confidence: float = 0.7, *,
                  by: Sequence[str] = ()) -> DataFrame:
    """Rules with the baskets they apply to (holding A) and those that confirm them
    (holding X). Both counts are frequencies already in the itemset table."""
    check_thresholds(min_confidence=min_confidence)
    return (candidate_rules(itemsets, by=by)
            .where(F.col("confidence") > F.lit(float(min_confidence)))
            .select(*by, "antecedent", "consequent", "confidence",
                    F.col("freq_a").cast("long").alias("n_applies"),
                    F.col("freq_x").cast("long").alias("n_holds")))


def rule_count_by_confidence(itemsets: DataFrame, grid: Sequence[float]) -> DataFrame:
    """How many candidate rules have confidence strictly above each grid value.

    One pass over the candidate rules: each rule adds one to every grid value below
    its confidence, so the grid is exploded per rule and counted."""
    for g in grid:
        check_thresholds(min_confidence=g)
    spark = itemsets.sparkSession
    grid_df = F.array(*[F.lit(float(g)) for g in grid])
    counts = (candidate_rules(itemsets)
              .select(F.explode(F.filter(grid_df, lambda g: F.col("confidence") > g))
                      .alias("min_confidence"))
              .groupBy("min_confidence").agg(F.count(F.lit(1)).alias("n_rules")))
    values = spark.createDataFrame([(float(g),) for g in grid], "min_confidence double")
    return (values.join(F.broadcast(counts), "min_confidence", "left")
            .select("min_confidence", F.coalesce("n_rules", F.lit(0)).cast("long")
                    .alias("n_rules")))


def top_rules(itemsets: DataFrame, min_confidence: float, n: int) -> DataFrame:
    """The ``n`` strongest rules: confidence, then support of X descending, then
    antecedent and consequent ascending. ``rank`` runs from 1."""
    check_thresholds(min_confidence=min_confidence)
    rules = (candidate_rules(itemsets)
             .where(F.col("confidence") > F.lit(float(min_confidence))))
    order = [F.col("confidence").desc(), F.col("support").desc(),
             F.col("antecedent").asc(), F.col("consequent").asc()]
    top = rules.orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("antecedent", "consequent", "confidence", "rank"))
