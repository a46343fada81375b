"""Support counting: the transaction count, item supports and the support of given
itemsets by containment.

Containment join: each candidate is anchored on its rarest item (by item frequency
in the baskets). Basket occurrences of that item are joined to the candidates on it,
and the remaining items are checked inside the row. Anchoring on the rarest item
keeps the hot item (the carrier bag, on half of the baskets) out of the join key for
any candidate that holds a rarer item, so the pairs tested stay close to the
matches. The candidate side is broadcast when its size allows; otherwise the join
shuffles on the anchor and adaptive execution splits a hot anchor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketmine.operators.itemsets import BasketTotals, check_thresholds
from basketmine.session import fits_broadcast, materialize, maybe_broadcast


def transaction_count(baskets: DataFrame) -> DataFrame:
    """One row ``n``: every basket counts, empty ones included."""
    return baskets.agg(F.count(F.lit(1)).cast("long").alias("n"))


def item_counts(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, item, freq)``: baskets holding each item."""
    return (baskets.select(*by, F.explode("items").alias("item"))
            .groupBy(*by, "item").agg(F.count(F.lit(1)).alias("freq")))


def item_support(baskets: DataFrame, *, by: Sequence[str] = (),
                 min_support: float | None = None) -> DataFrame:
    """``(*by, item, freq, support)`` of every item, kept at ``min_support`` when given.
    Runs a job for ``N``."""
    check_thresholds(min_support=min_support)
    by = list(by)
    totals = BasketTotals(baskets, by)
    if totals.n_groups == 0:
        return item_counts(baskets, by).withColumn("support", F.lit(0.0)).limit(0)
    return totals.with_support(item_counts(baskets, by), min_support)


def frequent_items(baskets: DataFrame, min_support: float = 0.15, *,
                   by: Sequence[str] = ()) -> DataFrame:
    """Items in at least ``min_support`` of the baskets (ratio compared, inclusive)."""
    return item_support(baskets, by=by, min_support=min_support)


def _anchored(candidates: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """Candidates with ``anchor``: the item of the candidate held by the fewest baskets.
    Candidates naming an item that no basket holds cannot match and are dropped."""
    members = candidates.select(*keys, "itemset", F.explode("itemset").alias("item"))
    known = members.join(counts, "item")
    group = Window.partitionBy(*keys, "itemset")
    ranked = (known.withColumn("_rank", F.row_number().over(group.orderBy("freq", "item")))
              .withColumn("_n_known", F.count(F.lit(1)).over(group)))
    return (ranked.where((F.col("_rank") == 1) & (F.col("_n_known") == F.size("itemset")))
            .select(*keys, "itemset", F.col("item").alias("anchor")))


def match_itemsets(baskets: DataFrame, candidates: DataFrame, *,
                   basket_cols: Sequence[str] = (),
                   counts: DataFrame | None = None) -> DataFrame:
    """Pair each basket with every candidate it contains.

    ``candidates`` has canonical ``itemset`` arrays (sorted, distinct, non-empty).
    Columns the candidates share with the baskets (other than ``items``) must match
    too, which restricts a candidate to a group of baskets. Returns
    ``basket_cols``, the shared columns and ``itemset``. ``counts`` (``item``,
    ``freq``) may be passed when the item counts of these baskets are known; it must
    cover every item of the candidates.
    """
    shared = [c for c in candidates.columns if c in baskets.columns and c != "items"]
    if counts is None:
        counts = item_counts(baskets)
    cand = materialize(_anchored(candidates.select(*shared, "itemset").distinct(),
                                 counts, shared))
    keep = [c for c in basket_cols if c not in shared]
    occurrences = baskets.select(*keep, *shared, "items", F.explode("items").alias("anchor"))
    small = fits_broadcast(cand)
    if not small:
        # The join will shuffle on the anchor: first keep only occurrences of items
        # that anchor some candidate (at most one row per distinct item, broadcast),
        # so a hot item that anchors nothing never reaches the shuffle.
        anchors = materialize(cand.select("anchor").distinct())
        occurrences = occurrences.join(maybe_broadcast(anchors), "anchor", "left_semi")
    return (occurrences.join(F.broadcast(cand) if small else cand, shared + ["anchor"])
            .where(F.size(F.array_except("itemset", "items")) == 0)
            .select(*keep, *shared, "itemset"))


def itemset_support(baskets: DataFrame, candidates: DataFrame, *,
                    by: Sequence[str] = (), min_support: float | None = None) -> DataFrame:
    """``(*by, itemset, k, freq, support)`` of each candidate held by at least one
    basket of a group, against that group's basket count; candidates no basket
    holds have no row. Runs jobs."""
    by = list(by)
    check_thresholds(min_support=min_support)
    baskets = materialize(baskets.select(*by, "items"))
    totals = BasketTotals(baskets, by)
    matches = match_itemsets(baskets, candidates, basket_cols=by)
    counts = matches.groupBy(*by, "itemset").agg(F.count(F.lit(1)).alias("freq"))
    if totals.n_groups == 0:
        counts = counts.limit(0)
        return counts.select(*by, "itemset", F.size("itemset").alias("k"), "freq",
                             F.lit(0.0).alias("support"))
    out = totals.with_support(counts, min_support)
    return out.select(*by, "itemset", F.size("itemset").cast("int").alias("k"),
                      F.col("freq").cast("long").alias("freq"), "support")
