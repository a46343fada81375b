"""Baskets from point-of-sale rows and the catalogue.

A receipt basket is the set of non-null item ids on a receipt's rows: copied rows,
items repeated on several lines and quantities (voided lines included) do not
matter. Every basket builder is one group-by on the basket key with partial
aggregation; the catalogue join is broadcast when the catalogue's checked size
allows, so a hot item never concentrates in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.functions.keys import brand_key, segment_key, strip_space
from basketmine.session import maybe_broadcast

RECEIPT_LINES = "receipt_lines"
PRODUCTS = "products"
STORES = "stores"
LOYALTY_CARDS = "loyalty_cards"
CANDIDATE_SETS = "candidate_sets"
BASKET_LINES = "basket_lines"
MINING_RUNS = "mining_runs"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _set(col: str):
    return F.array_sort(F.collect_set(col))


def baskets_from_rows(rows: DataFrame, tid_cols: str | list[str], item_col: str) -> DataFrame:
    """One basket per transaction key: ``(*tid_cols, items)`` with the sorted,
    distinct non-null values of ``item_col``; ``[]`` when none is known."""
    keys = [tid_cols] if isinstance(tid_cols, str) else list(tid_cols)
    return rows.groupBy(*keys).agg(_set(item_col).alias("items"))


def receipt_baskets(lines: DataFrame, *, with_store: bool = False, with_card: bool = False,
                    with_time: bool = False) -> DataFrame:
    """``(receipt_id, items)`` per distinct receipt, ``[]`` when no item is known.

    Optional attributes: ``store_id`` (smallest on its rows), ``card_id`` (smallest
    non-null), ``sold_at`` (smallest non-null sale time)."""
    aggs = [_set("item_id").alias("items")]
    if with_store:
        aggs.append(F.min("store_id").alias("store_id"))
    if with_card:
        aggs.append(F.min("card_id").alias("card_id"))
    if with_time:
        aggs.append(F.min("sold_at").alias("sold_at"))
    return lines.groupBy("receipt_id").agg(*aggs)


def product_attributes(products: DataFrame) -> DataFrame:
    """Catalogue columns used by the basket builders, with folded brand keys."""
    return products.select("item_id", "category", brand_key(F.col("brand")).alias("brand_key"),
                           strip_space(F.col("item_name")).alias("item_name"))


def _with_products(lines: DataFrame, products: DataFrame, cols: list[str]) -> DataFrame:
    catalogue = maybe_broadcast(product_attributes(products).select("item_id", *cols))
    return lines.join(catalogue, "item_id", "left")


def category_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``(receipt_id, categories)``: categories of the receipt's known products."""
    joined = _with_products(lines.select("receipt_id", "item_id"), products, ["category"])
    return joined.groupBy("receipt_id").agg(_set("category").alias("categories"))


def brand_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``(receipt_id, brands)``: folded brand keys of the receipt's products."""
    joined = _with_products(lines.select("receipt_id", "item_id"), products, ["brand_key"])
    return joined.groupBy("receipt_id").agg(_set("brand_key").alias("brands"))


def card_brand_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``(card_id, brands, n_receipts)``: every brand a loyalty card ever bought.

    A card's rows are first reduced to distinct (card, receipt) and (card, brand)
    pairs, so a card that shops very often costs one row per receipt and brand,
    never a list of all its lines."""
    carded = lines.where(F.col("card_id").isNotNull()).select("card_id", "receipt_id", "item_id")
    joined = _with_products(carded, products, ["brand_key"])
    brands = (joined.where(F.col("brand_key").isNotNull())
              .groupBy("card_id").agg(_set("brand_key").alias("brands")))
    receipts = carded.groupBy("card_id").agg(
        F.countDistinct("receipt_id").cast("long").alias("n_receipts"))
    return (receipts.join(brands, "card_id", "left")
            .select("card_id",
                    F.coalesce("brands", F.array().cast("array<string>")).alias("brands"),
                    "n_receipts"))


def mixed_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``(receipt_id, items)``: the receipt's items, as ``item:<id>``, and the categories of
    those in the catalogue, as ``category:<name>``."""
    joined = _with_products(lines.select("receipt_id", "item_id"), products, ["category"])
    entries = F.array(F.concat(F.lit("item:"), F.col("item_id").cast("string")),
                      F.concat(F.lit("category:"), "category"))
    return baskets_from_rows(joined.select("receipt_id", F.explode(entries).alias("entry")),
                             "receipt_id", "entry")


def item_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``(receipt_id, item, revenue)`` at list prices. Copied lines count once; lines without
    a quantity or a known price above zero are left out."""
    price = F.col("list_price")
    priced = maybe_broadcast(products.where((price > 0) & (price < float("inf")))
                             .select("item_id", "list_price"))
    sold = (lines.where(F.col("qty") >= 1).select("receipt_id", "line_no", "item_id", "qty")
            .dropDuplicates(["receipt_id", "line_no"]))
    return (sold.join(priced, "item_id").groupBy("receipt_id", F.col("item_id").alias("item"))
            .agg(F.sum(F.col("qty") * price).alias("revenue")))


def receipts_with_format(baskets: DataFrame, stores: DataFrame) -> DataFrame:
    """Receipt baskets (with ``store_id``) and their store's format; receipts of
    unknown stores are left out."""
    return baskets.join(maybe_broadcast(stores.select("store_id", "format")), "store_id")


def receipts_with_segment(baskets: DataFrame, cards: DataFrame) -> DataFrame:
    """Receipt baskets (with ``card_id``) and their card holder's folded segment;
    anonymous receipts and unknown cards are left out."""
    segments = cards.select("card_id", segment_key(F.col("segment")).alias("segment"))
    return baskets.where(F.col("card_id").isNotNull()).join(segments, "card_id")
