"""Item vectors from receipt co-occurrence.

Pair counts give the positive pointwise mutual information of every pair bought
together, ``PPMI(a, b) = max(0, log(freq(a, b) * N / (freq(a) * freq(b))))``. The
symmetric PPMI matrix is factorized with Spark's alternating least squares, a
distributed low-rank factorization, and each item's factor is its vector: items that
are bought together more often than chance get similar vectors.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.operators import itemsets as itemset_ops
from basketmine.session import materialize


def ppmi_pairs(baskets: DataFrame, min_support: float = 0.0, key: str | None = None) -> DataFrame:
    """``(a, b, ppmi)`` in both directions for pairs with positive PMI."""
    mined = materialize(itemset_ops.frequent_itemsets(baskets, min_support, 2, key=key))
    n = baskets.count()
    singles = mined.where(F.col("k") == 1).select(F.col("itemset")[0].alias("item"),
                                                  F.col("freq").alias("f"))
    pairs = mined.where(F.col("k") == 2).select(F.col("itemset")[0].alias("a"),
                                                F.col("itemset")[1].alias("b"),
                                                F.col("freq").alias("fab"))
    scored = (pairs.join(singles.withColumnRenamed("item", "a").withColumnRenamed("f", "fa"), "a")
              .join(singles.withColumnRenamed("item", "b").withColumnRenamed("f", "fb"), "b")
              .select("a", "b", F.log(F.col("fab") * F.lit(float(n))
                                      / (F.col("fa") * F.col("fb"))).alias("pmi"))
              .where(F.col("pmi") > 0))
    both = scored.unionByName(scored.select(F.col("b").alias("a"), F.col("a").alias("b"), "pmi"))
    return both.withColumnRenamed("pmi", "ppmi")


def item_embeddings(baskets: DataFrame, rank: int = 16, min_support: float = 0.0,
                    key: str | None = None, seed: int = 7, max_iter: int = 10) -> DataFrame:
    """``(item_id, vector)``: a ``rank``-dimensional vector per item that co-occurs
    with another item above chance."""
    matrix = materialize(ppmi_pairs(baskets, min_support, key)
                         .select(F.col("a").cast("int").alias("a"),
                                 F.col("b").cast("int").alias("b"), "ppmi"))
    als = ALS(rank=rank, maxIter=max_iter, regParam=0.05, userCol="a", itemCol="b",
              ratingCol="ppmi", seed=seed, coldStartStrategy="drop", nonnegative=False)
    model = als.fit(matrix)
    return model.itemFactors.select(F.col("id").cast("long").alias("item_id"),
                                    F.col("features").alias("vector"))

