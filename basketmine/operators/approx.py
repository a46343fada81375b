"""Approximate and sampled support estimates with stated error bounds.

- :func:`approx_frequent_items`: one pass of Spark's frequent-items sketch
  (``approx_top_k``) over the basket items. With ``M`` items tracked the sketch's
  count error is at most ``3.5 / M`` of the stream length (the items exploded from
  the baskets), so the support error is at most ``3.5 * mean_width / M``; ``M`` is
  derived from ``eps`` and the measured mean width, and the sketch's memory is
  bounded by ``M`` whatever the number of baskets.
- :func:`sampled_frequent_itemsets`: Toivonen-style sampling. Mine a hashed
  Bernoulli sample of the baskets at a lowered threshold, then count the resulting
  candidates exactly over all baskets in one containment pass. The sample size is
  chosen by a Bernstein bound so that an itemset at ``min_support + eps`` is missed
  from the sample with probability below ``delta / max_itemsets``.
- :func:`top_pairs`: the ``n`` most frequent pairs, found exactly: candidate pairs of
  the most frequent items give a lower bound of the ``n``-th pair count, and pairs
  are mined at that support, so only pairs that can rank are counted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.operators import itemsets as itemset_ops
from basketmine.operators import support as support_ops
from basketmine.operators.candidates import candidate_pairs
from basketmine.session import materialize

SKETCH_MAX_TRACKED = 1_000_000
SKETCH_ERROR_FACTOR = 3.5


def approx_frequent_items(baskets: DataFrame, min_support: float, eps: float) -> DataFrame:
    """``(item, support_est)`` for items whose sketched support is at least
    ``min_support - eps / 2``: every item at ``min_support`` is returned, none below
    ``min_support - eps``, and estimates are within ``eps / 2`` of the truth."""
    itemset_ops.check_thresholds(min_support=min_support)
    stats = baskets.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.size("items")).alias("occurrences")).first()
    n, occurrences = int(stats["n"]), int(stats["occurrences"] or 0)
    if n == 0 or occurrences == 0:
        return baskets.sparkSession.createDataFrame([], "item bigint, support_est double")
    mean_width = occurrences / n
    # Count error <= 3.5 / M * occurrences, i.e. support error <= 3.5 * width / M.
    tracked = math.ceil(SKETCH_ERROR_FACTOR * mean_width / (eps / 2))
    tracked = max(1024, 1 << (tracked - 1).bit_length())
    if tracked > SKETCH_MAX_TRACKED:
        raise ValueError(f"eps {eps} needs a sketch of {tracked} items for baskets of "
                         f"{mean_width:.1f} items; the largest has {SKETCH_MAX_TRACKED}")
    cutoff = min_support - eps / 2
    k = min(tracked, math.ceil(mean_width / max(cutoff, 1e-12)) + 1)
    sketch = baskets.select(F.explode("items").alias("item")).agg(
        F.expr(f"approx_top_k(item, {k}, {tracked})").alias("top"))
    return (sketch.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("item"),
                    (F.col("t.count").cast("double") / F.lit(float(n))).alias("support_est"))
            .where(F.col("support_est") >= F.lit(cutoff)))


def sample_size(min_support: float, eps: float, delta: float, max_itemsets: int) -> int:
    """Baskets needed so that an itemset of support ``min_support + eps`` shows a
    sample support below ``min_support - eps`` with probability under
    ``delta / max_itemsets`` (Bernstein's inequality, deviation ``2 * eps``)."""
    p = min(1.0, min_support + eps)
    dev = 2 * eps
    return math.ceil(math.log(2 * max_itemsets / delta) * (2 * p * (1 - p) + 2 * dev / 3)
                     / dev ** 2)


def sampled_frequent_itemsets(baskets: DataFrame, min_support: float, max_level: int,
                              eps: float, delta: float = 0.01, max_itemsets: int = 100_000,
                              key: str | None = None, seed: int = 17) -> DataFrame:
    """``(itemset, k, support_est)`` from a sample of the baskets.

    Candidates are the itemsets at ``min_support - eps`` in the sample; their
    supports are then counted exactly over all baskets and kept at ``min_support``.
    Every itemset at ``min_support + eps`` is returned with probability at least
    ``1 - delta``, none below ``min_support`` is, and returned supports are exact."""
    itemset_ops.check_thresholds(min_support=min_support, max_level=max_level)
    base = materialize(baskets)
    n = base.count()
    if n == 0:
        return base.sparkSession.createDataFrame(
            [], "itemset array<bigint>, k int, support_est double")
    fraction = min(1.0, sample_size(min_support, eps, delta, max_itemsets) / n)
    bucket = F.pmod(F.xxhash64(F.col(key) if key else F.col("items"), F.lit(seed)),
                    F.lit(1_000_000))
    sample = base.where(bucket < F.lit(int(math.ceil(fraction * 1_000_000))))
    lowered = max(0.0, min_support - eps)
    candidates = materialize(
        itemset_ops.frequent_itemsets(sample, lowered, max_level, key=key).select("itemset"))
    exact = support_ops.itemset_support(base.select("items"), candidates,
                                        min_support=min_support)
    return exact.select("itemset", "k", F.col("support").alias("support_est"))


def nth_pair_count(baskets: DataFrame, n: int) -> int:
    """A lower bound, at least 1, of how many baskets hold the ``n``-th most frequent pair.

    The ``r`` most frequent items, with ``r`` the smallest count giving ``n`` pairs,
    form ``r (r - 1) / 2`` candidate pairs; the ``n``-th largest of their counts is the
    bound. When fewer than ``n`` of them occur, twice as many items are taken, until ``n`` do
    or all items are in. Baskets are read more than once, so pass a saved table."""
    r = 2
    while r * (r - 1) // 2 < n:
        r += 1
    counts = materialize(support_ops.item_counts(baskets))
    n_items = counts.count()
    while True:
        top_items = counts.orderBy(F.col("freq").desc(), F.col("item")).limit(r)
        counted = support_ops.itemset_support(baskets.select("items"),
                                              materialize(candidate_pairs(top_items)))
        best = [row["freq"] for row in
                counted.select("freq").orderBy(F.col("freq").desc()).limit(n).collect()]
        if len(best) == n or r >= n_items:
            break
        r *= 2
    # With all items in, fewer than n pairs occur at all.
    return best[-1] if len(best) == n else 1


def top_pairs(baskets: DataFrame, n: int, key: str | None = None) -> DataFrame:
    """``(a, b, freq)`` of the ``n`` most frequent pairs, exactly.

    Mining at the support that :func:`nth_pair_count` finds holds every pair of the top ``n``,
    and nothing rarer is counted. Memory is bounded by the miner's, never by all pairs."""
    base = materialize(baskets.select(*([key] if key else []), "items"))
    threshold = nth_pair_count(base, n) / max(base.count(), 1)
    mined = itemset_ops.frequent_itemsets(base, min(1.0, threshold), 2, key=key)
    pairs = materialize(mined.where(F.col("k") == 2))
    top = pairs.orderBy(F.col("freq").desc(), F.col("itemset")).limit(n)
    return top.select(F.col("itemset")[0].alias("a"), F.col("itemset")[1].alias("b"), "freq")


def approx_distinct_count(rows: DataFrame, by: str, col: str, rsd: float = 0.01) -> DataFrame:
    """``(by, n_est)``: HyperLogLog++ estimate of distinct non-null ``col`` per group;
    copies do not change it."""
    return rows.groupBy(by).agg(F.approx_count_distinct(col, rsd).cast("long").alias("n_est"))


def approx_width_quantiles(baskets: DataFrame, quantiles: list[float],
                           accuracy: int = 10_000) -> DataFrame:
    """``(q, width_est)``: basket-width quantiles with rank error ``1 / accuracy``."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = baskets.select(F.size("items").alias("w")).agg(
        F.percentile_approx("w", qs, accuracy).alias("est"))
    return (est.select(F.posexplode("est").alias("i", "width_est"))
            .select(F.element_at(qs, F.col("i") + 1).alias("q"),
                    F.col("width_est").cast("int").alias("width_est")))
