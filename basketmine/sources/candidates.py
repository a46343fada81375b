"""Submitted itemsets (for example promotion bundles) brought to canonical form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.functions.keys import canonical_itemset


def normalize_candidate_sets(candidates: DataFrame, items: str = "items") -> DataFrame:
    """``(itemset, set_id, n_submissions)`` per distinct canonical itemset.

    Nulls and repeats are removed and items sorted; null, empty and all-null
    submissions are dropped. ``set_id`` is the smallest submission giving the set."""
    canonical = candidates.select("set_id", canonical_itemset(F.col(items)).alias("itemset"))
    return (canonical.where(F.col("itemset").isNotNull() & (F.size("itemset") > 0))
            .groupBy("itemset")
            .agg(F.min("set_id").alias("set_id"),
                 F.count(F.lit(1)).cast("long").alias("n_submissions")))


def candidate_itemsets(candidates: DataFrame, items: str = "items",
                       item_type: str | None = None) -> DataFrame:
    """Distinct canonical itemsets, optionally cast to the basket item type.

    For 32-bit text baskets a value outside the type can never match, so a set
    holding one is dropped rather than cast (a failed cast would raise)."""
    sets = normalize_candidate_sets(candidates, items).select("itemset")
    if item_type is None:
        return sets
    fits = F.forall("itemset", lambda x: x.try_cast(item_type).isNotNull())
    return sets.where(fits).select(
        F.transform("itemset", lambda x: x.cast(item_type)).alias("itemset"))
