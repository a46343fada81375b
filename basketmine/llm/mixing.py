"""Mixing of sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mixture's characters over
its share of the corpus. Every document is repeated a Poisson number of times with that
mean, found by inverting the distribution at a number hashed from the seed and the
document's id. So the draw needs no state and comes out the same when a lost task runs
again. The copies are then dealt out at random over the whole output.

A null source is a source of its own. Documents with a null or empty text count 0
characters and are repeated like the others of their source; a source of only such texts
keeps rate 1. Repeated rows share one id and so are repeated equally often. Other columns
pass through; one with the name of the copy number is replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.session import materialize, maybe_broadcast


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None,
                     temperature: float = 2.0, source_col: str = "source",
                     text_col: str = "text") -> DataFrame:
    """``(source, rate)``. ``weights`` gives target weights by source, 0 for those not
    named; without it a source weighs its size to the power ``1 / temperature``, which
    lifts small sources. The mixture is as large as the corpus."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0))).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(name), value).otherwise(weight)
    sizes = materialize(sizes.select("source", "size", weight.alias("weight")))
    total = sizes.agg(F.sum("size").alias("all"), F.sum(
        F.when(F.col("size") > 0, F.col("weight"))).alias("weights"))
    return sizes.join(F.broadcast(total)).select("source", F.when(
        F.col("size") > 0, F.col("weight") / F.col("weights") * F.col("all") / F.col("size"))
        .otherwise(1.0).alias("rate"))


def cumulative_chances(rate: float) -> tuple[int, np.ndarray]:
    """The fewest repetitions with a chance that matters, and the chances of at most that many,
    one more, and so on, as far as a double can tell from 1. Starting near the mean keeps the
    list short for the high rates of very small sources."""
    if not rate > 0:
        return 0, np.ones(1)
    reach = 12 * math.sqrt(rate) + 20
    first, mean = max(0, int(rate - reach)), int(rate)
    counts = np.arange(first, int(rate + reach) + 1)
    steps = np.log(rate / np.maximum(counts, 1))
    steps[0] = 0
    logs = np.cumsum(steps)
    peak = mean * math.log(rate) - rate - math.lgamma(mean + 1)
    return first, np.cumsum(np.exp(logs - logs[mean - first] + peak))


def _chances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [cumulative_chances(rate) for rate in batch["rate"]]
        yield pd.DataFrame({"source": batch["source"], "first": [first for first, _ in found],
                            "chances": [chances for _, chances in found]})


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0, id_col: str = "doc_id",
                source_col: str = "source", copy_col: str = "copy") -> DataFrame:
    """The documents, each as many times as its source's rate asks for, in random order,
    with the copy's number from 1."""
    source_type = rates.schema["source"].dataType.simpleString()
    table = maybe_broadcast(materialize(rates.select("source", "rate").mapInPandas(
        _chances, f"source {source_type}, first int, chances array<double>")))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / F.lit(2.0 ** 53)
    times = F.col("first") + F.size(F.filter("chances", lambda chance: chance <= draw))
    # The documents travel as one column, so theirs may have any names.
    columns = [c for c in docs.columns if c != copy_col]
    whole = docs.select(F.struct(*columns).alias("doc"), F.col(id_col).alias("id"),
                        F.col(source_col).alias("own_source"))
    drawn = (whole.join(table, F.col("own_source").eqNullSafe(F.col("source")))
             .select("doc", "id", times.alias("times")).where("times > 0")
             .select("doc", "id", F.explode(F.sequence(F.lit(1), "times")).alias("copy")))
    place = F.xxhash64(F.lit(seed + 1), "id", "copy")
    return drawn.repartition(place).sortWithinPartitions(place).select(
        *(F.col("doc").getField(c).alias(c) for c in columns), F.col("copy").alias(copy_col))
