"""Association rules that chance does not explain.

For a rule ``A -> C`` and an item ``a`` of ``A``, take the baskets with the rest of ``A``. If ``a`` had
nothing to do with ``C`` among them, the baskets that hold both would be a random draw, and
Fisher's exact test gives the chance of at least as many as there are. A rule is as good as its
least needed item, so the largest of these chances counts. It is multiplied by the number of
rules that could have been formed (Bonferroni), so that independent items give any rule at all
with a probability of at most ``alpha``.

All counts are supports of frequent itemsets, so baskets are not read again.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from basketmine.session import materialize


def _stirling_error(n: np.ndarray) -> np.ndarray:
    """``log(n!)`` less Stirling's formula."""
    small = np.array([0.0, *(float(np.sum(np.log(np.arange(1, i + 1)))) - (i + 0.5) * np.log(i) + i
                             - 0.5 * np.log(2 * np.pi) for i in range(1, 16))])
    x = np.maximum(n, 16).astype(float)
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / x**2) / x**2) / x**2) / x
    return np.where(n < 16, small[np.minimum(n, 15).astype(int)], series)


def _deviance(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """``x log(x / mean) + mean - x``, without loss of digits where both are close."""
    x, mean = x.astype(float), np.maximum(mean, 1e-300)
    gap = (x - mean) / (x + mean)
    near = np.abs(gap) < 0.1
    power, total = 2 * x * gap, (x - mean) * gap
    for i in range(1, 12):
        power = power * gap**2
        total = total + power / (2 * i + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        far = np.where(x > 0, x * np.log(np.maximum(x, 1e-300) / mean), 0.0) + mean - x
    return np.where(near, total, far)


def _log_binomial(x: np.ndarray, n: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Log probability of ``x`` hits in ``n`` trials, to full precision for large ``n``."""
    inner = (x > 0) & (x < n)
    a, b, m = np.where(inner, x, 1), np.where(inner, n - x, 1), np.where(inner, n, 2)
    middle = (_stirling_error(m) - _stirling_error(a) - _stirling_error(b) - _deviance(a, m * p)
              - _deviance(b, m * (1 - p)) + 0.5 * np.log(m / (2 * np.pi * a * b.astype(float))))
    with np.errstate(divide="ignore", invalid="ignore"):
        none, every = np.where(n == 0, 0.0, n * np.log1p(-p)), np.where(n == 0, 0.0, n * np.log(p))
    return np.where(inner, middle, np.where(x == 0, none, every))


def log10_tail(n: int, special: int, drawn: int, least: int) -> float:
    """Base-10 log of the probability that ``drawn`` of ``n`` baskets, taken at random, include at
    least ``least`` of the ``special`` ones."""
    low, high = max(0, drawn + special - n), min(drawn, special)
    if least <= low:
        return 0.0
    if least > high:
        return -np.inf
    if special == n or drawn == n:
        return 0.0
    total, p = -np.inf, np.float64(drawn / n)
    whole = _log_binomial(np.array([drawn]), np.array([n]), p)[0]
    for first in range(least, high + 1, 4096):
        x = np.arange(first, min(first + 4096, high + 1))
        logs = (_log_binomial(x, np.full_like(x, special), p)
                + _log_binomial(drawn - x, np.full_like(x, n - special), p) - whole)
        top = max(total, logs.max())
        total = top + np.log(np.exp(total - top) + np.exp(logs - top).sum())
        # Behind its peak the probability only falls: stop where the rest cannot be seen.
        if len(x) > 1 and logs[-1] < logs[-2] and logs[-1] + np.log(high - first + 1) < total - 40:
            break
    return min(0.0, float(total) / np.log(10))


@F.pandas_udf(DoubleType())
def _log10_p(n: pd.Series, special: pd.Series, drawn: pd.Series, least: pd.Series) -> pd.Series:
    return pd.Series([log10_tail(*row) for row in zip(n, special, drawn, least)], dtype=float)


def possible_rules(n_items: int, max_level: int) -> int:
    """How many rules with up to ``max_level`` items can be formed from ``n_items`` items."""
    return sum(comb(n_items, k) * (2**k - 2) for k in range(2, max_level + 1))


def significant_rules(rules: DataFrame, itemsets: DataFrame, n_baskets: int, max_level: int,
                      alpha: float = 0.05) -> DataFrame:
    """The rules whose corrected chance is at most ``alpha``, with ``log10_p``, the uncorrected one.
    ``itemsets`` are the frequent itemsets that the rules come from. Runs jobs."""
    counts = materialize(itemsets.select("itemset", "freq"))
    limit = float(np.log10(alpha)) - float(np.log10(max(possible_rules(
        counts.where(F.size("itemset") == 1).count(), max_level), 1)))
    tests = (rules.select("antecedent", "consequent", "confidence", F.explode("antecedent").alias("item"))
             .withColumn("rest", F.array_remove("antecedent", F.col("item")))
             .withColumn("special", F.array_sort(F.concat("rest", "consequent")))
             .withColumn("both", F.array_sort(F.concat("antecedent", "consequent"))))
    for column, name in (("rest", "n"), ("special", "n_special"), ("antecedent", "n_drawn"),
                         ("both", "n_both")):
        tests = tests.join(counts.select(F.col("itemset").alias(column), F.col("freq").alias(name)),
                           column, "left")
    n = F.coalesce("n", F.lit(n_baskets)).cast("long")
    return (tests.withColumn("p", _log10_p(n, "n_special", "n_drawn", "n_both"))
            .groupBy("antecedent", "consequent", "confidence").agg(F.max("p").alias("log10_p"))
            .where(F.col("log10_p") <= limit))
