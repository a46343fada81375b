"""Receipt-level jobs: basket tables, item and itemset supports, pair counts.

Every job takes the session and the folder holding the tables and returns a
DataFrame. Receipt baskets are the distinct non-null item ids of a receipt's rows;
``N`` is the number of distinct receipts, item-less ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.functions.keys import sku_key, strip_space
from basketmine.operators import candidates as cand_ops
from basketmine.operators import coverage
from basketmine.operators import itemsets as itemset_ops
from basketmine.operators import support as support_ops
from basketmine.plans import sql
from basketmine.session import materialize, maybe_broadcast, scratch_path, use_utc
from basketmine.sources import candidates as candidate_src
from basketmine.sources import cleaning
from basketmine.sources import receipts as src

JANUARY_2026 = ("2026-01-01", "2026-02-01")
MARCH_2026 = ("2026-03-01", "2026-04-01")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_table(spark, data_dir, src.RECEIPT_LINES)


def baskets(spark: SparkSession, data_dir: str, **attributes: bool) -> DataFrame:
    return src.receipt_baskets(lines(spark, data_dir), **attributes)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_table(spark, data_dir, src.PRODUCTS)


def submitted_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidate_src.candidate_itemsets(src.read_table(spark, data_dir, src.CANDIDATE_SETS))


def receipt_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted, duplicate-free basket of item ids per receipt."""
    return baskets(spark, data_dir)


def category_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories per receipt, for category-level mining."""
    return src.category_baskets(lines(spark, data_dir), products(spark, data_dir))


def brand_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded brand keys per receipt, for brand-level mining."""
    return src.brand_baskets(lines(spark, data_dir), products(spark, data_dir))


def card_brand_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brand a loyalty card ever bought, with its receipt count."""
    return src.card_brand_baskets(lines(spark, data_dir), products(spark, data_dir))


def normalize_candidate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted itemsets in canonical form, unusable and repeated ones folded."""
    return candidate_src.normalize_candidate_sets(
        src.read_table(spark, data_dir, src.CANDIDATE_SETS))


def basket_width_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts per basket width, and their share of all receipts."""
    widths = baskets(spark, data_dir).select(F.size("items").cast("int").alias("width"))
    # One row per distinct width, bounded by the widest basket.
    counts = materialize(widths.groupBy("width")
                         .agg(F.count(F.lit(1)).cast("long").alias("n_baskets")))
    n = counts.agg(F.sum("n_baskets")).first()[0] or 0
    share = F.col("n_baskets").cast("double") / F.lit(float(n) if n else float("nan"))
    return counts.select("width", "n_baskets", share.alias("share"))


def clean_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till lines without copies and voided lines, each with its product. They are written as a
    table, beside the lines whose product can't be identified."""
    clean, _ = cleaning.write_clean_lines(lines(spark, data_dir), products(spark, data_dir),
                                          scratch_path(spark, "clean-lines"))
    return clean


def unknown_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose product is missing or unknown, with the catalogue item their
    hand-keyed code resolves to (codes compared without case, hyphens, spaces)."""
    rows = lines(spark, data_dir)
    catalogue = products(spark, data_dir)
    known = maybe_broadcast(catalogue.select("item_id").distinct())
    unknown = (rows.join(known, "item_id", "left_anti")
               .select("receipt_id", "line_no", "sku"))
    by_sku = maybe_broadcast(materialize(
        catalogue.where(F.col("sku").isNotNull())
        .groupBy(sku_key(F.col("sku")).alias("_sku"))
        .agg(F.min("item_id").alias("resolved_item_id"))))
    return (unknown.withColumn("_sku", sku_key(F.col("sku")))
            .join(by_sku, "_sku", "left")
            .select("receipt_id", "line_no", "sku", "resolved_item_id"))


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support of every item over receipt baskets, no threshold."""
    out = support_ops.item_support(baskets(spark, data_dir))
    return out.select(F.col("item").alias("item_id"), F.col("freq").cast("long"), "support")


def frequent_items(spark: SparkSession, data_dir: str, min_support: float = 0.02) -> DataFrame:
    """Items on at least ``min_support`` of the receipts."""
    out = support_ops.frequent_items(baskets(spark, data_dir), min_support)
    return out.select(F.col("item").alias("item_id"), F.col("freq").cast("long"), "support")


def frequent_items_named(spark: SparkSession, data_dir: str,
                         min_support: float = 0.02) -> DataFrame:
    """Frequent items with their catalogue name, category and brand."""
    items = frequent_items(spark, data_dir, min_support)
    names = products(spark, data_dir).select(
        "item_id", strip_space(F.col("item_name")).alias("item_name"), "category", "brand")
    return (items.join(names, "item_id", "left")
            .select("item_id", "item_name", "category", "brand", "freq", "support"))


def itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support of each submitted itemset over receipt baskets."""
    return support_ops.itemset_support(baskets(spark, data_dir),
                                       submitted_itemsets(spark, data_dir))


def itemset_support_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support of each submitted itemset in every store, against the store's
    receipts (a receipt belongs to the smallest store id on its rows)."""
    per_store = baskets(spark, data_dir, with_store=True).select("store_id", "items")
    out = support_ops.itemset_support(per_store, submitted_itemsets(spark, data_dir),
                                      by=["store_id"])
    return out.select("store_id", "itemset", "freq", "support")


def match_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (receipt, submitted itemset) where the receipt holds the whole set."""
    return support_ops.match_itemsets(baskets(spark, data_dir),
                                      submitted_itemsets(spark, data_dir),
                                      basket_cols=["receipt_id"])


def choose_promotion_bundles(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """The submitted bundles of two or more items that together reach the most receipts."""
    bundles = candidate_src.normalize_candidate_sets(
        src.read_table(spark, data_dir, src.CANDIDATE_SETS)).where(F.size("itemset") >= 2)
    return coverage.choose_itemsets(baskets(spark, data_dir), bundles, places)


def pair_cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts holding each pair of items, for every pair bought together."""
    pairs = itemset_ops.frequent_itemsets(baskets(spark, data_dir), 0.0, 2, key="receipt_id")
    return (pairs.where(F.col("k") == 2)
            .select(F.col("itemset")[0].alias("a"), F.col("itemset")[1].alias("b"), "freq"))


def _frequent_item_table(spark: SparkSession, data_dir: str, min_support: float) -> DataFrame:
    return materialize(support_ops.frequent_items(baskets(spark, data_dir), min_support))


def candidate_pairs(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """All unordered pairs of frequent items, the level-2 candidates."""
    return cand_ops.candidate_pairs(_frequent_item_table(spark, data_dir, min_support))


def extend_candidates(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Frequent pairs grown by one frequent item: the distinct level-3 candidates."""
    mined = materialize(itemset_ops.frequent_itemsets(
        baskets(spark, data_dir), min_support, 2, key="receipt_id"))
    items = mined.where(F.col("k") == 1).select(F.col("itemset")[0].alias("item"))
    pairs = mined.where(F.col("k") == 2)
    return cand_ops.extend_candidates(pairs, items)


def _dated_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt baskets with the receipt's earliest sale time; receipts without one
    are left out."""
    return baskets(spark, data_dir, with_time=True).where(F.col("sold_at").isNotNull())


def monthly_frequent_items(spark: SparkSession, data_dir: str,
                           min_support: float = 0.02) -> DataFrame:
    """Frequent items per calendar month of sale, each month against its receipts."""
    use_utc(spark)
    monthly = _dated_baskets(spark, data_dir).select(
        F.trunc(F.to_date("sold_at"), "month").alias("month"), "items")
    out = support_ops.frequent_items(monthly, min_support, by=["month"])
    return out.select("month", F.col("item").alias("item_id"), F.col("freq").cast("long"),
                      "support")


def support_change_between_months(spark: SparkSession, data_dir: str,
                                  min_support: float = 0.01) -> DataFrame:
    """Item and pair supports in January and March 2026 and their change, for
    itemsets frequent in at least one of the two months."""
    use_utc(spark)
    period = (F.when((F.col("sold_at") >= F.lit(JANUARY_2026[0]).cast("timestamp"))
                     & (F.col("sold_at") < F.lit(JANUARY_2026[1]).cast("timestamp")), F.lit(1))
              .when((F.col("sold_at") >= F.lit(MARCH_2026[0]).cast("timestamp"))
                    & (F.col("sold_at") < F.lit(MARCH_2026[1]).cast("timestamp")), F.lit(2)))
    periods = materialize(_dated_baskets(spark, data_dir)
                          .select("receipt_id", period.alias("period"), "items")
                          .where(F.col("period").isNotNull()))
    mined = itemset_ops.frequent_itemsets(periods, min_support, 2, by=["period"],
                                          key="receipt_id")
    either = materialize(mined.select("itemset").distinct())
    supports = support_ops.itemset_support(periods.select("period", "items"), either,
                                           by=["period"])
    wide = supports.groupBy("itemset").agg(
        F.max(F.when(F.col("period") == 1, F.col("support"))).alias("support_1"),
        F.max(F.when(F.col("period") == 2, F.col("support"))).alias("support_2"))
    s1 = F.coalesce("support_1", F.lit(0.0))
    s2 = F.coalesce("support_2", F.lit(0.0))
    return wide.select("itemset", s1.alias("support_1"), s2.alias("support_2"),
                       (s2 - s1).alias("change"))


# What the jobs return, as DuckDB SQL over the tables (see basketmine.plans.sql).

RECEIPT_BASKETS_SQL = ("SELECT receipt_id, list_sort(list_distinct(list(item_id))) AS items "
                       "FROM receipt_lines GROUP BY receipt_id")
_TRIM = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"
_BRAND_KEY = f"nullif(lower({_TRIM.format('p.brand')}), '')"
CATEGORY_BASKETS_SQL = """
SELECT l.receipt_id, list_sort(list_distinct(list(p.category))) AS categories
FROM receipt_lines l LEFT JOIN products p ON p.item_id = l.item_id GROUP BY l.receipt_id"""
BRAND_BASKETS_SQL = f"""
SELECT l.receipt_id, list_sort(list_distinct(list({_BRAND_KEY}))) AS brands
FROM receipt_lines l LEFT JOIN products p ON p.item_id = l.item_id GROUP BY l.receipt_id"""
CARD_BRAND_BASKETS_SQL = f"""
SELECT l.card_id, list_sort(list_distinct(list({_BRAND_KEY}))) AS brands,
       count(DISTINCT l.receipt_id)::BIGINT AS n_receipts
FROM receipt_lines l LEFT JOIN products p ON p.item_id = l.item_id
WHERE l.card_id IS NOT NULL GROUP BY l.card_id"""
NORMALIZE_CANDIDATE_SETS_SQL = """
WITH c AS (SELECT set_id, list_sort(list_distinct(items)) AS itemset FROM candidate_sets)
SELECT itemset, min(set_id) AS set_id, count(*)::BIGINT AS n_submissions
FROM c WHERE itemset IS NOT NULL AND len(itemset) > 0 GROUP BY itemset"""
BASKET_WIDTH_HISTOGRAM_SQL = f"""
WITH b AS ({RECEIPT_BASKETS_SQL})
SELECT len(items)::INTEGER AS width, count(*)::BIGINT AS n_baskets,
       count(*)::DOUBLE / (SELECT count(*) FROM b)::DOUBLE AS share FROM b GROUP BY 1"""
_SKU_KEY = "upper(replace({}, '-', ''))".format(_TRIM.format("{}"))
UNKNOWN_ITEM_LINES_SQL = f"""
WITH k AS (SELECT {_SKU_KEY.format('sku')} AS key, min(item_id) AS item_id FROM products
           WHERE sku IS NOT NULL GROUP BY 1)
SELECT l.receipt_id, l.line_no, l.sku, k.item_id AS resolved_item_id
FROM receipt_lines l LEFT JOIN k ON k.key = {_SKU_KEY.format('l.sku')}
WHERE l.item_id IS NULL OR l.item_id NOT IN (SELECT item_id FROM products)"""
CLEAN_RECEIPT_LINES_SQL = f"""
WITH k AS (SELECT {_SKU_KEY.format('sku')} AS key, min(item_id) AS item_id FROM products
           WHERE sku IS NOT NULL GROUP BY 1),
l AS (SELECT DISTINCT ON (receipt_id, line_no) * FROM receipt_lines WHERE qty >= 1)
SELECT l.receipt_id, l.line_no, l.store_id, l.card_id, coalesce(p.item_id, k.item_id) AS item_id,
       l.qty, l.sold_at, l.recv_at, p.item_id IS NULL AS repaired
FROM l LEFT JOIN products p ON p.item_id = l.item_id
LEFT JOIN k ON k.key = {_SKU_KEY.format('l.sku')}
WHERE coalesce(p.item_id, k.item_id) IS NOT NULL"""
ITEM_SUPPORT_SQL = f"""
WITH p AS ({sql.RECEIPT_PAIRS})
SELECT i AS item_id, count(*)::BIGINT AS freq, count(*)::DOUBLE / ({sql.RECEIPT_TOTALS}) AS support
FROM p GROUP BY i"""
FREQUENT_ITEMS_SQL = f"SELECT * FROM ({ITEM_SUPPORT_SQL}) WHERE support >= 0.02::DOUBLE"
FREQUENT_ITEMS_NAMED_SQL = f"""
SELECT f.item_id, {_TRIM.format('p.item_name')} AS item_name, p.category, p.brand, f.freq, f.support
FROM ({FREQUENT_ITEMS_SQL}) f LEFT JOIN products p USING (item_id)"""
_CANDIDATES = """
SELECT DISTINCT list_sort(list_distinct(items)) AS itemset FROM candidate_sets
WHERE items IS NOT NULL AND len(list_distinct(items)) > 0"""
_BASKETS_WITH_STORE = ("SELECT receipt_id, min(store_id) AS store_id, "
                       "list_sort(list_distinct(list(item_id))) AS items "
                       "FROM receipt_lines GROUP BY receipt_id")
MATCH_ITEMSETS_SQL = f"""
WITH b AS ({RECEIPT_BASKETS_SQL}), c AS ({_CANDIDATES})
SELECT b.receipt_id, c.itemset FROM b JOIN c ON list_has_all(b.items, c.itemset)"""
ITEMSET_SUPPORT_SQL = f"""
WITH m AS ({MATCH_ITEMSETS_SQL})
SELECT itemset, len(itemset)::INTEGER AS k, count(*)::BIGINT AS freq,
       count(*)::DOUBLE / ({sql.RECEIPT_TOTALS}) AS support FROM m GROUP BY itemset"""
ITEMSET_SUPPORT_BY_STORE_SQL = f"""
WITH b AS ({_BASKETS_WITH_STORE}), c AS ({_CANDIDATES}),
n AS (SELECT store_id, count(*)::DOUBLE AS n FROM b GROUP BY store_id)
SELECT b.store_id, c.itemset, count(*)::BIGINT AS freq, count(*)::DOUBLE / any_value(n.n) AS support
FROM b JOIN c ON list_has_all(b.items, c.itemset) JOIN n USING (store_id)
GROUP BY b.store_id, c.itemset"""
PAIR_COOCCURRENCE_COUNTS_SQL = f"""
WITH p AS ({sql.RECEIPT_PAIRS})
SELECT x.i AS a, y.i AS b, count(*)::BIGINT AS freq FROM p x JOIN p y ON x.t = y.t AND x.i < y.i
GROUP BY 1, 2"""
_FREQUENT_ITEM_IDS = f"SELECT item_id FROM ({ITEM_SUPPORT_SQL}) WHERE support >= 0.01::DOUBLE"
CANDIDATE_PAIRS_SQL = f"""
WITH f AS ({_FREQUENT_ITEM_IDS})
SELECT [x.item_id, y.item_id] AS itemset FROM f x JOIN f y ON x.item_id < y.item_id"""
EXTEND_CANDIDATES_SQL = f"""
WITH f AS ({_FREQUENT_ITEM_IDS}),
pf AS (SELECT itemset FROM ({sql.itemsets_sql(sql.RECEIPT_PAIRS, sql.RECEIPT_TOTALS, 0.01, 2)})
       WHERE k = 2)
SELECT DISTINCT list_sort(list_append(pf.itemset, f.item_id)) AS itemset
FROM pf JOIN f ON NOT list_contains(pf.itemset, f.item_id)"""
_DATED = ("SELECT receipt_id, min(sold_at) AS sold_at, list_sort(list_distinct(list(item_id))) "
          "AS items FROM receipt_lines GROUP BY receipt_id HAVING min(sold_at) IS NOT NULL")
MONTHLY_FREQUENT_ITEMS_SQL = f"""
WITH b AS (SELECT date_trunc('month', sold_at AT TIME ZONE 'UTC')::DATE AS month, items
           FROM ({_DATED})),
n AS (SELECT month, count(*)::DOUBLE AS n FROM b GROUP BY month),
c AS (SELECT month, unnest(items) AS item_id FROM b)
SELECT month, item_id, count(*)::BIGINT AS freq, count(*)::DOUBLE / any_value(n.n) AS support
FROM c JOIN n USING (month) GROUP BY month, item_id
HAVING count(*)::DOUBLE / any_value(n.n) >= 0.02::DOUBLE"""

_PERIODS = f"""
SELECT receipt_id AS t, CASE
         WHEN sold_at >= TIMESTAMPTZ '{JANUARY_2026[0]} 00:00:00+00'
          AND sold_at < TIMESTAMPTZ '{JANUARY_2026[1]} 00:00:00+00' THEN 1
         WHEN sold_at >= TIMESTAMPTZ '{MARCH_2026[0]} 00:00:00+00'
          AND sold_at < TIMESTAMPTZ '{MARCH_2026[1]} 00:00:00+00' THEN 2 END AS g, items
FROM ({_DATED})"""
SUPPORT_CHANGE_BETWEEN_MONTHS_SQL = sql._with(
    [("pb0", _PERIODS), ("pb", "SELECT * FROM pb0 WHERE g IS NOT NULL")]
    + sql.itemset_ctes("SELECT DISTINCT t, g, unnest(items) AS i FROM pb",
                       "SELECT g, count(*)::DOUBLE AS n FROM pb GROUP BY g", 0.01, 2, group="g")
    + [("cand", "SELECT DISTINCT s FROM f"),
       ("cnt", "SELECT pb.g, cand.s, count(*)::DOUBLE / any_value(nb.n) AS support "
               "FROM pb JOIN cand ON list_has_all(pb.items, cand.s) JOIN nb USING (g) "
               "GROUP BY pb.g, cand.s")]) + """
SELECT s AS itemset, coalesce(max(support) FILTER (WHERE g = 1), 0.0) AS support_1,
       coalesce(max(support) FILTER (WHERE g = 2), 0.0) AS support_2,
       coalesce(max(support) FILTER (WHERE g = 2), 0.0)
       - coalesce(max(support) FILTER (WHERE g = 1), 0.0) AS change
FROM cnt GROUP BY s"""
