"""Receipt-level association-rule jobs: rule families, interest measures, rankings,
per-group rules, coverage, recommendations and hold-out precision."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.functions.keys import strip_space
from basketmine.operators import absence
from basketmine.operators import companions as companion_ops
from basketmine.operators import hit_rate
from basketmine.operators import itemsets as itemset_ops
from basketmine.operators import rules as rule_ops
from basketmine.operators import significance
from basketmine.operators import support as support_ops
from basketmine.plans import sql
from basketmine.plans.receipt_baskets import baskets, lines, products
from basketmine.session import materialize, maybe_broadcast, scratch_path, use_utc
from basketmine.sources import receipts as src
from basketmine.sources import reports

# Confidence thresholds at which rules are counted.
CONFIDENCE_GRID = (0.0, 0.1, 0.3, 0.5, 0.7, 0.9, 1.0)
HOLDOUT_SPLIT = "2026-03-01 00:00:00"


def mined(spark: SparkSession, data_dir: str, min_support: float = 0.01,
          max_level: int = 4) -> DataFrame:
    return itemset_ops.frequent_itemsets(baskets(spark, data_dir), min_support, max_level,
                                         key="receipt_id")


def association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                      min_confidence: float = 0.3, max_level: int = 4) -> DataFrame:
    """All rules of the frequent itemsets with confidence above the threshold."""
    return rule_ops.association_rules(mined(spark, data_dir, min_support, max_level),
                                      min_confidence)


def significant_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                      min_confidence: float = 0.3, max_level: int = 4,
                      alpha: float = 0.05) -> DataFrame:
    """The association rules that chance does not explain, given how many were possible."""
    receipts = materialize(baskets(spark, data_dir))
    found = materialize(itemset_ops.frequent_itemsets(receipts, min_support, max_level,
                                                      key="receipt_id"))
    return significance.significant_rules(rule_ops.association_rules(found, min_confidence), found,
                                          receipts.count(), max_level, alpha)


def rules_with_absent_items(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                            min_confidence: float = 0.3, min_gain: float = 0.05,
                            max_level: int = 4) -> DataFrame:
    """Rules that hold better when certain items are missing from the receipt."""
    return absence.rules_with_absent_items(baskets(spark, data_dir), min_support, min_confidence,
                                           min_gain, max_level, key="receipt_id")


def single_antecedent_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                            min_confidence: float = 0.3, max_level: int = 4) -> DataFrame:
    """Rules with one item on the left."""
    return rule_ops.single_antecedent_rules(mined(spark, data_dir, min_support, max_level),
                                            min_confidence)


def multi_antecedent_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                           min_confidence: float = 0.3, max_level: int = 4) -> DataFrame:
    """Rules with two or more items on the left."""
    return rule_ops.multi_antecedent_rules(mined(spark, data_dir, min_support, max_level),
                                           min_confidence)


def rules_with_lift(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                    min_confidence: float = 0.3, max_level: int = 4) -> DataFrame:
    """Rules with support, confidence, lift and leverage."""
    return rule_ops.rules_with_measures(mined(spark, data_dir, min_support, max_level),
                                        min_confidence)


def top_rules_by_confidence(spark: SparkSession, data_dir: str, n: int = 20,
                            min_support: float = 0.01, min_confidence: float = 0.3,
                            max_level: int = 4) -> DataFrame:
    """The ``n`` strongest rules, ranked."""
    return rule_ops.top_rules(mined(spark, data_dir, min_support, max_level), min_confidence, n)


def rules_for_item(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                   min_confidence: float = 0.3, max_level: int = 4) -> DataFrame:
    """Rules whose left side holds the catalogue's first item (the carrier bag)."""
    first_item = products(spark, data_dir).agg(F.min("item_id")).first()[0]
    rules = association_rules(spark, data_dir, min_support, min_confidence, max_level)
    if first_item is None:
        return rules.limit(0)
    return rules.where(F.array_contains("antecedent", F.lit(first_item)))


def rule_coverage(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                  min_confidence: float = 0.3, max_level: int = 4) -> DataFrame:
    """Rules with the receipts they apply to and the receipts that confirm them."""
    return rule_ops.rule_coverage(mined(spark, data_dir, min_support, max_level),
                                  min_confidence)


def rule_count_by_confidence(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                             max_level: int = 4,
                             grid: Sequence[float] = CONFIDENCE_GRID) -> DataFrame:
    """How many rules survive each confidence threshold of the grid."""
    return rule_ops.rule_count_by_confidence(mined(spark, data_dir, min_support, max_level),
                                             grid)


def write_rule_report(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                      min_confidence: float = 0.3, max_level: int = 4,
                      path: str | None = None) -> DataFrame:
    """Write the rules in the miner's rule-line format to a new folder and read the
    report back."""
    target = path or scratch_path(spark, "rule-report")
    reports.write_rules(association_rules(spark, data_dir, min_support, min_confidence,
                                          max_level), target)
    return reports.read_rule_report(spark, target)


def _names_of(rules: DataFrame, side: str, names: DataFrame) -> DataFrame:
    """``(antecedent, consequent, <side>_names)``: names in the order of the ids."""
    exploded = rules.select("antecedent", "consequent",
                            F.posexplode(side).alias("_pos", "item_id"))
    named = exploded.join(names, "item_id", "left")
    return (named.groupBy("antecedent", "consequent")
            .agg(F.array_sort(F.collect_list(F.struct("_pos", "item_name"))).alias("_named"))
            .select("antecedent", "consequent",
                    F.transform("_named", lambda x: x["item_name"]).alias(f"{side}_names")))


def rules_with_names(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                     min_confidence: float = 0.3, max_level: int = 4) -> DataFrame:
    """Rules with the product names of both sides, for merchandisers."""
    rules = materialize(association_rules(spark, data_dir, min_support, min_confidence,
                                          max_level))
    names = maybe_broadcast(materialize(products(spark, data_dir).select(
        "item_id", strip_space(F.col("item_name")).alias("item_name"))))
    keys = ["antecedent", "consequent"]
    return (rules.join(_names_of(rules, "antecedent", names), keys)
            .join(_names_of(rules, "consequent", names), keys)
            .select("antecedent", "consequent", "confidence", "antecedent_names",
                    "consequent_names"))


def recommend_from_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                         min_confidence: float = 0.3, max_level: int = 4) -> DataFrame:
    """For each receipt, items suggested by rules whose left side it holds and whose
    right side it lacks; score is the best such rule's confidence."""
    shared = materialize(baskets(spark, data_dir))
    itemsets = materialize(itemset_ops.frequent_itemsets(shared, min_support, max_level,
                                                         key="receipt_id"))
    rules = materialize(rule_ops.association_rules(itemsets, min_confidence))
    antecedents = rules.select(F.col("antecedent").alias("itemset")).distinct()
    applies = support_ops.match_itemsets(shared, antecedents,
                                         basket_cols=["receipt_id", "items"])
    by_antecedent = maybe_broadcast(rules.select(F.col("antecedent").alias("itemset"),
                                                 "consequent", "confidence"))
    suggested = (applies.join(by_antecedent, "itemset")
                 .select("receipt_id", "items", "confidence",
                         F.explode("consequent").alias("item_id"))
                 .where(~F.array_contains(F.col("items"), F.col("item_id"))))
    return (suggested.groupBy("receipt_id", "item_id")
            .agg(F.max("confidence").alias("score")))


def holdout_rule_precision(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                           min_confidence: float = 0.3, max_level: int = 3) -> DataFrame:
    """Rules learnt on receipts before March 2026, with how often they held on the
    later receipts (receipts timed by their earliest sale)."""
    use_utc(spark)
    dated = materialize(baskets(spark, data_dir, with_time=True)
                        .where(F.col("sold_at").isNotNull()))
    split = F.lit(HOLDOUT_SPLIT).cast("timestamp")
    train = dated.where(F.col("sold_at") < split)
    test = dated.where(F.col("sold_at") >= split).select("items")
    itemsets = materialize(itemset_ops.frequent_itemsets(train, min_support, max_level,
                                                         key="receipt_id"))
    rules = materialize(rule_ops.association_rules(itemsets, min_confidence)
                        .withColumn("whole", F.array_sort(F.concat("antecedent", "consequent"))))
    wanted = (rules.select(F.col("antecedent").alias("itemset"))
              .unionByName(rules.select(F.col("whole").alias("itemset"))).distinct())
    counted = materialize(support_ops.itemset_support(test, wanted).select("itemset", "freq"))
    applies = counted.select(F.col("itemset").alias("antecedent"),
                             F.col("freq").alias("n_test_applies"))
    hits = counted.select(F.col("itemset").alias("whole"), F.col("freq").alias("n_test_hits"))
    n_applies = F.coalesce("n_test_applies", F.lit(0)).cast("long")
    n_hits = F.coalesce("n_test_hits", F.lit(0)).cast("long")
    return (rules.join(applies, "antecedent", "left").join(hits, "whole", "left")
            .select("antecedent", "consequent", "confidence",
                    n_applies.alias("n_test_applies"), n_hits.alias("n_test_hits"),
                    F.when(n_applies > 0, n_hits.cast("double") / n_applies.cast("double"))
                    .alias("precision")))


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often rules learnt on receipts before March 2026 recommend an item hidden from a
    later receipt, at several thresholds."""
    use_utc(spark)
    dated = materialize(baskets(spark, data_dir, with_time=True)
                        .where(F.col("sold_at").isNotNull()))
    split = F.lit(HOLDOUT_SPLIT).cast("timestamp")
    return hit_rate.hit_rates(dated.where(F.col("sold_at") < split),
                              dated.where(F.col("sold_at") >= split),
                              supports=(0.005, 0.01, 0.02), confidences=(0.1, 0.3, 0.5))


def category_rules(spark: SparkSession, data_dir: str, min_support: float = 0.02,
                   min_confidence: float = 0.4, max_level: int = 3) -> DataFrame:
    """Rules between product categories bought on the same receipt."""
    cats = src.category_baskets(lines(spark, data_dir), products(spark, data_dir))
    itemsets = materialize(itemset_ops.frequent_itemsets(
        cats.select("receipt_id", F.col("categories").alias("items")), min_support,
        max_level, key="receipt_id"))
    return rule_ops.association_rules(itemsets, min_confidence)


def brand_rules_by_card(spark: SparkSession, data_dir: str, min_support: float = 0.3,
                        min_confidence: float = 0.8, max_level: int = 3) -> DataFrame:
    """Rules between brands over each loyalty card's whole history (dense baskets)."""
    cards = src.card_brand_baskets(lines(spark, data_dir), products(spark, data_dir))
    itemsets = materialize(itemset_ops.frequent_itemsets(
        cards.select("card_id", F.col("brands").alias("items")), min_support, max_level,
        key="card_id"))
    return rule_ops.association_rules(itemsets, min_confidence)


def card_item_rules(spark: SparkSession, data_dir: str, min_support: float = 0.15,
                    min_confidence: float = 0.7, max_level: int = 4) -> DataFrame:
    """Rules between items over each loyalty card's whole history."""
    carded = lines(spark, data_dir).where(F.col("card_id").isNotNull())
    itemsets = itemset_ops.frequent_itemsets(
        src.baskets_from_rows(carded, "card_id", "item_id"), min_support, max_level, key="card_id")
    return rule_ops.association_rules(itemsets, min_confidence)


def cross_level_rules(spark: SparkSession, data_dir: str, min_support: float = 0.02,
                      min_confidence: float = 0.5, max_level: int = 3) -> DataFrame:
    """Rules that link items with whole categories. Itemsets that hold an item together with
    its own category say nothing and give no rule."""
    catalogue = products(spark, data_dir)
    itemsets = materialize(itemset_ops.frequent_itemsets(
        src.mixed_baskets(lines(spark, data_dir), catalogue), min_support, max_level,
        key="receipt_id"))
    own = catalogue.select(F.concat(F.lit("item:"), F.col("item_id").cast("string")).alias("_entry"),
                           F.concat(F.lit("category:"), "category").alias("_own"))
    empty = (itemsets.where(F.col("k") >= 2).select("itemset", F.explode("itemset").alias("_entry"))
             .join(own, "_entry").where(F.array_contains("itemset", F.col("_own")))
             .select(F.col("itemset").alias("_whole")).distinct())
    whole = F.array_sort(F.concat("antecedent", "consequent"))
    n_items = F.size(F.filter("_whole", lambda e: e.startswith("item:")))
    return (rule_ops.association_rules(itemsets, min_confidence).withColumn("_whole", whole)
            .where((n_items > 0) & (n_items < F.size("_whole"))).join(empty, "_whole", "left_anti").drop("_whole"))


def item_companions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For every item the ``n`` others that most often share its receipts."""
    found = companion_ops.companions(baskets(spark, data_dir), n)
    return found.select(F.col("item").alias("item_id"), "rank",
                        F.col("companion").alias("companion_id"), "n_together", "similarity")


def format_rules(spark: SparkSession, data_dir: str, min_support: float = 0.02,
                 min_confidence: float = 0.5, max_level: int = 3) -> DataFrame:
    """Rules mined separately for every store format."""
    stores = src.read_table(spark, data_dir, src.STORES)
    per_format = src.receipts_with_format(baskets(spark, data_dir, with_store=True), stores)
    itemsets = materialize(itemset_ops.frequent_itemsets(
        per_format.select("receipt_id", "format", "items"), min_support, max_level,
        by=["format"], key="receipt_id"))
    return rule_ops.association_rules(itemsets, min_confidence, by=["format"])


# What the jobs return, as DuckDB SQL over the tables (see basketmine.plans.sql).

def _receipt_rules(min_support: float = 0.01, max_level: int = 4, min_confidence: float = 0.3,
                   **kwargs) -> str:
    return sql.rules_sql(sql.RECEIPT_PAIRS, sql.RECEIPT_TOTALS, min_support, max_level,
                         min_confidence, **kwargs)


ASSOCIATION_RULES_SQL = _receipt_rules()
SINGLE_ANTECEDENT_RULES_SQL = _receipt_rules(where="WHERE len(antecedent) = 1")
MULTI_ANTECEDENT_RULES_SQL = _receipt_rules(where="WHERE len(antecedent) >= 2")
RULES_WITH_LIFT_SQL = _receipt_rules(select=(
    "antecedent, consequent, confidence, support, confidence / support_c AS lift, "
    "support - support_a * support_c AS leverage"))
RULE_COVERAGE_SQL = _receipt_rules(select=(
    "antecedent, consequent, confidence, freq_a::BIGINT AS n_applies, "
    "freq_x::BIGINT AS n_holds"))
TOP_RULES_SQL = _receipt_rules(select=(
    "antecedent, consequent, confidence, row_number() OVER (ORDER BY confidence DESC, "
    "support DESC, antecedent, consequent)::INTEGER AS rank"), where="QUALIFY rank <= 20")
RULES_FOR_ITEM_SQL = _receipt_rules(
    where="WHERE list_contains(antecedent, (SELECT min(item_id) FROM products))")
RULE_COUNT_BY_CONFIDENCE_SQL = sql.rules_sql(
    sql.RECEIPT_PAIRS, sql.RECEIPT_TOTALS, 0.01, 4, None,
    select="g.c AS min_confidence, count(r.confidence)::BIGINT AS n_rules",
    where="RIGHT JOIN (SELECT unnest([0.0, 0.1, 0.3, 0.5, 0.7, 0.9, 1.0]::DOUBLE[]) AS c) g "
          "ON r.confidence > g.c GROUP BY g.c")
WRITE_RULE_REPORT_SQL = _receipt_rules(select=(
    "'[' || array_to_string(antecedent, ', ') || ']' AS antecedent, "
    "'[' || array_to_string(consequent, ', ') || ']' AS consequent, confidence"))
_CATEGORY_PAIRS = ("SELECT DISTINCT l.receipt_id AS t, p.category AS i FROM receipt_lines l "
                   "JOIN products p ON p.item_id = l.item_id")
CATEGORY_RULES_SQL = sql.rules_sql(_CATEGORY_PAIRS, sql.RECEIPT_TOTALS, 0.02, 3, 0.4,
                                   item_sql_type="VARCHAR")
_BRAND = "nullif(lower(regexp_replace(p.brand, '^\\s+|\\s+$', '', 'g')), '')"
_CARD_BRAND_PAIRS = (f"SELECT DISTINCT l.card_id AS t, {_BRAND} AS i FROM receipt_lines l "
                     f"JOIN products p ON p.item_id = l.item_id "
                     f"WHERE l.card_id IS NOT NULL AND {_BRAND} IS NOT NULL")
BRAND_RULES_BY_CARD_SQL = sql.rules_sql(
    _CARD_BRAND_PAIRS, "SELECT count(DISTINCT card_id)::DOUBLE AS n FROM receipt_lines", 0.3, 3,
    0.8, item_sql_type="VARCHAR")
CARD_ITEM_RULES_SQL = sql.rules_sql(
    "SELECT DISTINCT card_id AS t, item_id AS i FROM receipt_lines "
    "WHERE card_id IS NOT NULL AND item_id IS NOT NULL",
    "SELECT count(DISTINCT card_id)::DOUBLE AS n FROM receipt_lines", 0.15, 4, 0.7)
CROSS_LEVEL_RULES_SQL = sql.rules_sql(
    "SELECT DISTINCT receipt_id AS t, 'item:' || item_id AS i FROM receipt_lines "
    "WHERE item_id IS NOT NULL UNION ALL SELECT DISTINCT receipt_id, 'category:' || category "
    "FROM receipt_lines JOIN products USING (item_id)", sql.RECEIPT_TOTALS, 0.02, 3, 0.5,
    item_sql_type="VARCHAR", where="""
WHERE list_sum([starts_with(e, 'item:')::INTEGER FOR e IN antecedent || consequent])
      BETWEEN 1 AND len(antecedent || consequent) - 1
  AND NOT EXISTS (SELECT 1 FROM products
                  WHERE list_has_all(r.antecedent || r.consequent,
                                     ['item:' || item_id, 'category:' || category]))""")
ITEM_COMPANIONS_SQL = f"""
WITH p AS ({sql.RECEIPT_PAIRS}), n AS (SELECT i, count(*) AS freq FROM p GROUP BY i),
both_of AS (SELECT x.i AS a, y.i AS b, count(*) AS freq
            FROM p x JOIN p y ON x.t = y.t AND x.i <> y.i GROUP BY ALL),
measured AS (SELECT a, b, o.freq, o.freq::DOUBLE / (x.freq + y.freq - o.freq)::DOUBLE AS similarity
             FROM both_of o JOIN n x ON x.i = a JOIN n y ON y.i = b)
SELECT a AS item_id, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b)::INTEGER AS rank,
       b AS companion_id, freq::BIGINT AS n_together, similarity
FROM measured QUALIFY rank <= 5"""
_RECEIPT_FORMAT = ("SELECT r.receipt_id, s.format AS g FROM (SELECT receipt_id, "
                   "min(store_id) AS store_id FROM receipt_lines GROUP BY receipt_id) r "
                   "JOIN stores s USING (store_id)")
FORMAT_RULES_SQL = sql.rules_sql(
    "SELECT DISTINCT l.receipt_id AS t, f.g, l.item_id AS i FROM receipt_lines l "
    "JOIN receipt_format f USING (receipt_id) WHERE l.item_id IS NOT NULL",
    "SELECT g, count(*)::DOUBLE AS n FROM receipt_format GROUP BY g", 0.02, 3, 0.5,
    prefix=[("receipt_format", _RECEIPT_FORMAT)], group="format")
_BASKETS = ("SELECT receipt_id, list_sort(list_distinct(list(item_id))) AS items "
            "FROM receipt_lines GROUP BY receipt_id")
RECOMMEND_FROM_RULES_SQL = f"""
WITH b AS ({_BASKETS}), r AS ({ASSOCIATION_RULES_SQL})
SELECT b.receipt_id, c.item_id, max(r.confidence) AS score
FROM b JOIN r ON list_has_all(b.items, r.antecedent),
     LATERAL (SELECT unnest(r.consequent) AS item_id) c
WHERE NOT list_contains(b.items, c.item_id)
GROUP BY b.receipt_id, c.item_id"""

_DATED = ("SELECT receipt_id AS t, min(sold_at) AS sold_at, "
          "list_sort(list_distinct(list(item_id))) AS items FROM receipt_lines "
          "GROUP BY receipt_id HAVING min(sold_at) IS NOT NULL")
_SPLIT = f"TIMESTAMPTZ '{HOLDOUT_SPLIT}+00'"
HOLDOUT_RULE_PRECISION_SQL = sql.rules_sql(
    "SELECT DISTINCT t, unnest(items) AS i FROM train",
    "SELECT count(*)::DOUBLE AS n FROM train", 0.01, 3, 0.3,
    prefix=[("dated", _DATED), ("train", f"SELECT * FROM dated WHERE sold_at < {_SPLIT}"),
            ("test", f"SELECT * FROM dated WHERE sold_at >= {_SPLIT}")],
    select="""r.antecedent, r.consequent, r.confidence,
       count(*) FILTER (WHERE list_has_all(test.items, r.antecedent))::BIGINT AS n_test_applies,
       count(*) FILTER (WHERE list_has_all(test.items, r.antecedent)
                          AND list_has_all(test.items, r.consequent))::BIGINT AS n_test_hits,
       CASE WHEN n_test_applies > 0 THEN n_test_hits::DOUBLE / n_test_applies::DOUBLE END
         AS precision""",
    where="CROSS JOIN test GROUP BY r.antecedent, r.consequent, r.confidence")
_NAMES = ("SELECT item_id, regexp_replace(item_name, '^\\s+|\\s+$', '', 'g') AS item_name "
          "FROM products")
RULES_WITH_NAMES_SQL = f"""
WITH r AS ({ASSOCIATION_RULES_SQL}), names AS ({_NAMES}),
a AS (SELECT antecedent, consequent, unnest(antecedent) AS x,
             generate_subscripts(antecedent, 1) AS pos FROM r),
c AS (SELECT antecedent, consequent, unnest(consequent) AS x,
             generate_subscripts(consequent, 1) AS pos FROM r),
an AS (SELECT antecedent, consequent, list(n.item_name ORDER BY pos) AS antecedent_names
       FROM a LEFT JOIN names n ON n.item_id = a.x GROUP BY antecedent, consequent),
cn AS (SELECT antecedent, consequent, list(n.item_name ORDER BY pos) AS consequent_names
       FROM c LEFT JOIN names n ON n.item_id = c.x GROUP BY antecedent, consequent)
SELECT r.antecedent, r.consequent, r.confidence, an.antecedent_names, cn.consequent_names
FROM r JOIN an USING (antecedent, consequent) JOIN cn USING (antecedent, consequent)"""
