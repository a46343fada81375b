"""Approximate receipt jobs with stated error bounds, and item embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.operators import approx as approx_ops
from basketmine.operators import embedding as embedding_ops
from basketmine.plans.receipt_baskets import baskets, lines

WIDTH_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_frequent_items(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                          eps: float = 0.001) -> DataFrame:
    """Frequent items in one bounded-memory sketch pass, supports within ``eps``."""
    out = approx_ops.approx_frequent_items(baskets(spark, data_dir), min_support, eps)
    return out.select(F.col("item").cast("long").alias("item_id"), "support_est")


def approx_frequent_itemsets_sample(spark: SparkSession, data_dir: str,
                                    min_support: float = 0.01, max_level: int = 3,
                                    eps: float = 0.002) -> DataFrame:
    """Frequent itemsets found on a sample of receipts and confirmed on all."""
    return approx_ops.sampled_frequent_itemsets(baskets(spark, data_dir), min_support,
                                                max_level, eps, key="receipt_id")


def approx_distinct_items_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of different products each store sold."""
    out = approx_ops.approx_distinct_count(lines(spark, data_dir), "store_id", "item_id")
    return out.select("store_id", F.col("n_est").alias("n_items_est"))


def approx_top_pairs(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` pairs most often bought together."""
    out = approx_ops.top_pairs(baskets(spark, data_dir), n, key="receipt_id")
    return out.select("a", "b", F.col("freq").alias("freq_est"))


def approx_basket_width_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of receipt basket width with a small rank error."""
    return approx_ops.approx_width_quantiles(baskets(spark, data_dir), WIDTH_QUANTILES)


def item_cooccurrence_embedding(spark: SparkSession, data_dir: str, rank: int = 16) -> DataFrame:
    """A vector per item such that items bought together lie close."""
    return embedding_ops.item_embeddings(baskets(spark, data_dir), rank, key="receipt_id")
