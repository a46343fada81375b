"""Level-wise frequent-itemset mining on DataFrames.

A basket table has an ``items`` column of sorted, duplicate-free arrays, optional
grouping columns (mine every group against its own basket count) and optionally a
unique basket key. ``support(X) = baskets holding X / N`` as a double, and an itemset
is frequent when that ratio is at least ``min_support``; only observed itemsets are
reported.

Plan per run:

1. Keep the baskets (persisted, or checkpointed when basket ids are generated);
   take ``N`` per group.
2. Level 1: explode and count items (partial aggregation combines map-side, so a
   hot item such as the carrier bag costs one row per partition in the shuffle).
3. Prune every basket to its frequent items: explode, broadcast semi-join with the
   level-1 table (at most mean width / min_support rows per group) and regroup by
   the basket key. Baskets left with fewer than two items drop out.
4. Prefix extension: a frontier of ``(itemset, rest)`` rows, where ``rest`` holds the
   basket's frequent items after the itemset's last one. Each level explodes
   ``rest`` by one item, counts the new itemsets, keeps the frequent ones and
   semi-joins the frontier to them. Every prefix of a frequent sorted itemset is
   frequent, so this finds them all while counting only combinations that occur.

Only ``N``, one row count per level and the join-side sizes reach the driver.
Calling :func:`frequent_itemsets` runs Spark jobs (one per level) and returns a
table backed by checkpointed levels.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketmine.session import materialize, maybe_broadcast, persist

KEY = "_basket"



def check_thresholds(min_support: float | None = None, min_confidence: float | None = None,
                     max_level: int | None = None) -> None:
    """Raise ValueError unless thresholds lie in [0, 1] and max_level >= 1."""
    for name, value in (("min_support", min_support), ("min_confidence", min_confidence)):
        if value is None:
            continue
        if value != value or not 0.0 <= float(value) <= 1.0:
            raise ValueError(f"{name} must lie in [0, 1], got {value!r}")
    if max_level is not None and (int(max_level) != max_level or max_level < 1):
        raise ValueError(f"max_level must be an integer >= 1, got {max_level!r}")


def itemsets_schema(by_fields: Sequence[T.StructField], item_type: T.DataType) -> T.StructType:
    return T.StructType(list(by_fields) + [
        T.StructField("itemset", T.ArrayType(item_type, False), False),
        T.StructField("k", T.IntegerType(), False),
        T.StructField("freq", T.LongType(), False),
        T.StructField("support", T.DoubleType(), False),
    ])


def _support(freq: Column, n: Column) -> Column:
    return freq.cast("double") / n.cast("double")


class BasketTotals:
    """``N`` per group: a scalar when ungrouped, else a small table joined on the
    grouping columns (broadcast when its size allows)."""

    def __init__(self, baskets: DataFrame, by: list[str]):
        self.by = by
        if by:
            table = materialize(baskets.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")))
            self.n_groups = table.count()
            self.table = maybe_broadcast(table)
            self.n = None
        else:
            self.n = baskets.count()
            self.n_groups = 1 if self.n else 0
            self.table = None

    def with_support(self, counts: DataFrame, min_support: float | None) -> DataFrame:
        """Add ``support`` to a table with ``by`` columns and ``freq``; keep rows at or
        above ``min_support`` when given (the ratio, not a rounded count)."""
        if self.by:
            out = (counts.join(self.table, self.by)
                   .withColumn("support", _support(F.col("freq"), F.col("_n"))).drop("_n"))
        else:
            out = counts.withColumn("support", _support(F.col("freq"), F.lit(self.n)))
        if min_support is not None:
            out = out.where(F.col("support") >= F.lit(float(min_support)))
        return out


def _empty_levels(baskets: DataFrame, by: list[str]) -> DataFrame:
    spark = baskets.sparkSession
    fields = [baskets.schema[c] for c in by]
    item_type = baskets.schema["items"].dataType.elementType
    return spark.createDataFrame([], itemsets_schema(fields, item_type))


def _shape(df: DataFrame, by: list[str]) -> DataFrame:
    return df.select(*by, "itemset", F.col("k").cast("int").alias("k"),
                     F.col("freq").cast("long").alias("freq"), "support")


def _extend(frontier: DataFrame, by: list[str]) -> DataFrame:
    """Append each item of ``rest`` to the itemset; ``rest`` keeps what follows it."""
    return (frontier
            .select(*by, "itemset", "rest", F.posexplode("rest").alias("_pos", "_item"))
            .select(*by,
                    F.concat("itemset", F.array("_item")).alias("itemset"),
                    F.slice("rest", F.col("_pos") + 2,
                            F.size("rest") - F.col("_pos") - 1).alias("rest")))


def _count(occurrences: DataFrame, by: list[str], k: int, totals: BasketTotals,
           min_support: float) -> DataFrame:
    counts = occurrences.groupBy(*by, "itemset").agg(F.count(F.lit(1)).alias("freq"))
    return _shape(totals.with_support(counts, min_support).withColumn("k", F.lit(k)), by)


def _prepare(baskets: DataFrame, by: list[str], key: str | None) -> DataFrame:
    """The baskets as read by every level, kept in memory and on local disk. With a
    ``key`` the table comes out of the caller's group-by, whose shuffle output
    already bounds recomputation after a lost executor; without one, the generated
    basket ids must not change on recomputation, so the table is checkpointed."""
    cols = [F.col(c) for c in by]
    key_col = F.col(key).alias(KEY) if key else F.monotonically_increasing_id().alias(KEY)
    items = F.coalesce(F.col("items"), F.array().cast(baskets.schema["items"].dataType))
    table = baskets.select(*cols, key_col, items.alias("items"))
    return persist(table) if key else materialize(table)


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.15, max_level: int = 4, *,
                      by: Sequence[str] = (), key: str | None = None, items: str = "items",
                      saved_levels: dict[int, DataFrame] | None = None,
                      on_level: Callable[[int, DataFrame], DataFrame | None] | None = None
                      ) -> DataFrame:
    """All frequent itemsets of 1 to ``max_level`` items.

    Returns ``(*by, itemset, k, freq, support)``. ``key`` names a unique basket
    column; when the baskets come partitioned by it (as from a group-by on it) the
    pruning step needs no shuffle. Levels stop at the first empty one. Runs jobs.

    ``saved_levels`` maps sizes to levels computed before (by a stopped run); they
    are used instead of counting. ``on_level(k, level)`` is called with every level
    that was counted and returns the table to continue from (for example the level
    as saved), or None to stop after the levels so far.
    """
    check_thresholds(min_support=min_support, max_level=max_level)
    by = list(by)
    if items != "items":
        baskets = baskets.withColumnRenamed(items, "items")
    base = _prepare(baskets, by, key)
    try:
        return _mine(base, by, min_support, max_level, saved_levels or {}, on_level)
    finally:
        base.unpersist()


def _mine(base: DataFrame, by: list[str], min_support: float, max_level: int,
          saved: dict[int, DataFrame],
          on_level: Callable[[int, DataFrame], DataFrame | None] | None) -> DataFrame:
    totals = BasketTotals(base, by)
    if totals.n_groups == 0:
        return _empty_levels(base, by)

    def finish(k: int, counted: DataFrame) -> DataFrame | None:
        if k in saved:
            return saved[k]
        level = materialize(counted)
        return on_level(k, level) if on_level else level

    item_counts = (base.select(*by, F.explode("items").alias("item"))
                   .groupBy(*by, "item").agg(F.count(F.lit(1)).alias("freq")))
    level1 = finish(1, _shape(totals.with_support(item_counts, min_support)
                              .select(*by, F.array("item").alias("itemset"),
                                      F.lit(1).alias("k"), "freq", "support"), by))
    if level1 is None:
        return _empty_levels(base, by)
    n1 = level1.count()
    levels = [level1]
    if n1 == 0 or max_level == 1:
        return level1

    if float(min_support) == 0.0:
        # Every observed item is frequent: nothing to prune.
        pruned = base.where(F.size("items") >= 2)
    else:
        frequent_items = maybe_broadcast(
            level1.select(*by, F.col("itemset")[0].alias("item")))
        pruned = (base.select(*by, KEY, F.explode("items").alias("item"))
                  .join(frequent_items, by + ["item"], "left_semi")
                  .groupBy(*by, KEY).agg(F.array_sort(F.collect_list("item")).alias("items"))
                  .where(F.size("items") >= 2))
    frontier = persist(
        pruned.select(*by, "items", F.posexplode("items").alias("_pos", "_item"))
        .select(*by, F.array("_item").alias("itemset"),
                F.slice("items", F.col("_pos") + 2,
                        F.size("items") - F.col("_pos") - 1).alias("rest"))
        .where(F.size("rest") > 0))

    previous = None
    for k in range(2, max_level + 1):
        occurrences = _extend(frontier, by)
        level = finish(k, _count(occurrences, by, k, totals, min_support))
        if level is None:
            break
        n_level = level.count()
        if previous is not None:
            previous.unpersist()
        if n_level == 0:
            break
        levels.append(level)
        if k == max_level:
            break
        kept = maybe_broadcast(level.select(*by, "itemset"))
        previous, frontier = frontier, persist(
            occurrences.where(F.size("rest") > 0).join(kept, by + ["itemset"], "left_semi"))
    frontier.unpersist()
    if previous is not None:
        previous.unpersist()
    return reduce(DataFrame.unionByName, levels)


def frequent_k_itemsets(baskets: DataFrame, k: int, min_support: float = 0.15, *,
                        by: Sequence[str] = (), key: str | None = None) -> DataFrame:
    """Frequent itemsets of exactly ``k`` items (one level of the miner)."""
    check_thresholds(min_support=min_support, max_level=k)
    mined = frequent_itemsets(baskets, min_support, k, by=by, key=key)
    return mined.where(F.col("k") == F.lit(k))


def level_counts(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of frequent itemsets per size ``k``."""
    return (itemsets.groupBy(*by, "k").agg(F.count(F.lit(1)).alias("n_itemsets"))
            .select(*by, F.col("k").cast("int"), F.col("n_itemsets").cast("long")))


def _proper_subsets_one_smaller(itemsets: DataFrame, by: list[str]) -> DataFrame:
    """For each itemset of size k >= 2, its subsets of size k - 1 (drop one item)."""
    return (itemsets.where(F.col("k") >= 2)
            .select(*by, "itemset", "freq", F.posexplode("itemset").alias("_pos", "_x"))
            .select(*by, F.col("itemset").alias("superset"), F.col("freq").alias("super_freq"),
                    F.filter("itemset", lambda x, i: i != F.col("_pos")).alias("itemset")))


def closed_itemsets(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Frequent itemsets with no frequent superset of the same frequency.

    A superset with equal frequency exists exactly when one exists among the
    supersets with one more item (frequency can only fall as items are added), so
    one equi-join of each itemset with its immediate supersets decides it.
    """
    by = list(by)
    subsets = _proper_subsets_one_smaller(itemsets, by)
    same = (subsets.join(itemsets.select(*by, "itemset", "freq"), by + ["itemset"])
            .where(F.col("super_freq") == F.col("freq")).select(*by, "itemset"))
    return itemsets.join(same, by + ["itemset"], "left_anti")


def maximal_itemsets(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Frequent itemsets with no frequent proper superset within the table."""
    by = list(by)
    covered = _proper_subsets_one_smaller(itemsets, by).select(*by, "itemset")
    return itemsets.join(covered, by + ["itemset"], "left_anti")
