"""Receipt-level frequent-itemset jobs: all levels, one level, per-group mining,
condensed forms (closed, maximal), the candidate route and the threshold search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.operators import candidates as cand_ops
from basketmine.operators import closed_search
from basketmine.operators import itemsets as itemset_ops
from basketmine.operators import regular
from basketmine.operators import revenue as revenue_ops
from basketmine.operators import sequences as sequence_ops
from basketmine.operators import ties as tie_ops
from basketmine.plans import sql
from basketmine.plans.receipt_baskets import baskets, lines, products
from basketmine.session import materialize, scratch_path
from basketmine.sources import receipts as src
from basketmine.sources import reports

# Support thresholds tried by the threshold search, largest first.
THRESHOLD_GRID = (0.2, 0.1, 0.05, 0.02, 0.01, 0.005, 0.002, 0.001)


def mine(spark: SparkSession, data_dir: str, min_support: float, max_level: int) -> DataFrame:
    """Frequent itemsets of the receipt baskets."""
    return itemset_ops.frequent_itemsets(baskets(spark, data_dir), min_support, max_level,
                                         key="receipt_id")


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.005,
                      max_level: int = 4) -> DataFrame:
    """All frequent itemsets of 1 to ``max_level`` items, found level by level."""
    return mine(spark, data_dir, min_support, max_level)


def frequent_k_itemsets(spark: SparkSession, data_dir: str, k: int = 3,
                        min_support: float = 0.005) -> DataFrame:
    """Frequent itemsets of exactly ``k`` items."""
    return itemset_ops.frequent_k_itemsets(baskets(spark, data_dir), k, min_support,
                                           key="receipt_id")


def level_counts(spark: SparkSession, data_dir: str, min_support: float = 0.005,
                 max_level: int = 4) -> DataFrame:
    """Number of frequent itemsets of each size."""
    return itemset_ops.level_counts(mine(spark, data_dir, min_support, max_level))


def closed_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.005,
                    max_level: int = 4) -> DataFrame:
    """Frequent itemsets that no frequent superset matches in frequency."""
    mined = materialize(mine(spark, data_dir, min_support, max_level))
    return itemset_ops.closed_itemsets(mined)


def top_closed_itemsets(spark: SparkSession, data_dir: str, n: int = 1000,
                        max_level: int = 4) -> DataFrame:
    """The ``n`` most frequent item combinations that no larger one repeats."""
    return closed_search.top_closed_itemsets(baskets(spark, data_dir), n, max_level,
                                             key="receipt_id")


def strongly_tied_itemsets(spark: SparkSession, data_dir: str, min_tie: float = 0.3,
                           max_level: int = 4) -> DataFrame:
    """Items that are seldom sold without each other, however rare they are."""
    return tie_ops.tied_itemsets(baskets(spark, data_dir), min_tie, max_level, key="receipt_id")


def maximal_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.005,
                     max_level: int = 4) -> DataFrame:
    """Frequent itemsets with no frequent proper superset."""
    mined = materialize(mine(spark, data_dir, min_support, max_level))
    return itemset_ops.maximal_itemsets(mined)


def candidate_route_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.005,
                             max_level: int = 4) -> DataFrame:
    """Frequent itemsets by generating candidates from the previous level and
    counting their containment; equal to :func:`frequent_itemsets`."""
    return cand_ops.frequent_itemsets_by_candidates(baskets(spark, data_dir), min_support,
                                                    max_level)


def store_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.02,
                            max_level: int = 3) -> DataFrame:
    """Frequent itemsets of every store against its own receipt count."""
    per_store = baskets(spark, data_dir, with_store=True)
    return itemset_ops.frequent_itemsets(per_store, min_support, max_level,
                                         by=["store_id"], key="receipt_id")


def level_reports_by_store(spark: SparkSession, data_dir: str, min_support: float = 0.02,
                           max_level: int = 3, path: str | None = None) -> DataFrame:
    """Write every store's frequent itemsets of two or more items as text, one folder per
    store and size, to a new folder and read them back."""
    target = path or scratch_path(spark, "store-reports")
    mined = store_frequent_itemsets(spark, data_dir, min_support, max_level)
    reports.write_levels(mined, target, by=["store_id"])
    return reports.read_level_reports(spark, target, by="store_id int")


def high_revenue_itemsets(spark: SparkSession, data_dir: str, min_share: float = 0.01,
                          max_level: int = 4) -> DataFrame:
    """Itemsets that bring in at least ``min_share`` of the revenue at list prices."""
    sales = src.item_revenue(lines(spark, data_dir), products(spark, data_dir))
    return revenue_ops.high_revenue_itemsets(sales, min_share, max_level)


def frequent_purchase_sequences(spark: SparkSession, data_dir: str, min_support: float = 0.15,
                                max_level: int = 4) -> DataFrame:
    """Items that card holders buy one visit after another, in order of purchase."""
    visits = baskets(spark, data_dir, with_card=True, with_time=True).where(
        F.col("card_id").isNotNull() & F.col("sold_at").isNotNull())
    return sequence_ops.frequent_sequences(visits, min_support, max_level)


def regular_card_purchases(spark: SparkSession, data_dir: str, min_visits: int = 4,
                           max_gap_days: float = 21, max_level: int = 4) -> DataFrame:
    """What each card holder buys again and again without long breaks."""
    found = regular.regular_purchases(baskets(spark, data_dir, with_card=True, with_time=True),
                                      "card_id", "sold_at", min_visits, max_gap_days, max_level)
    return found.withColumnRenamed("n_visits", "n_receipts")


def segment_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.02,
                              max_level: int = 2) -> DataFrame:
    """Frequent items and pairs per household segment of card holders."""
    cards = src.read_table(spark, data_dir, src.LOYALTY_CARDS)
    carded = src.receipts_with_segment(baskets(spark, data_dir, with_card=True), cards)
    return itemset_ops.frequent_itemsets(carded.select("receipt_id", "segment", "items"),
                                         min_support, max_level, by=["segment"],
                                         key="receipt_id")


def support_threshold_search(spark: SparkSession, data_dir: str,
                             grid: Sequence[float] = THRESHOLD_GRID, budget: int = 2000,
                             max_level: int = 4) -> DataFrame:
    """Mine at successive thresholds of the grid and stop after the first whose
    frequent itemsets exceed the budget; mark the smallest threshold within it."""
    shared = materialize(baskets(spark, data_dir))
    tried: list[tuple[float, int]] = []
    for s in grid:
        mined = itemset_ops.frequent_itemsets(shared, s, max_level, key="receipt_id")
        n = mined.count()
        tried.append((float(s), int(n)))
        if n > budget:
            break
    within = [s for s, n in tried if n <= budget]
    chosen = min(within) if within else None
    rows = [(s, n, s == chosen) for s, n in tried]
    return spark.createDataFrame(rows, "min_support double, n_itemsets bigint, chosen boolean")


# What the jobs return, as DuckDB SQL over the tables (see basketmine.plans.sql).

_RECEIPT_STORE = "SELECT receipt_id, min(store_id) AS g FROM receipt_lines GROUP BY receipt_id"
_STORE_PAIRS = ("SELECT DISTINCT l.receipt_id AS t, s.g, l.item_id AS i FROM receipt_lines l "
                "JOIN receipt_store s USING (receipt_id) WHERE l.item_id IS NOT NULL")
_RECEIPT_SEGMENT = """
  SELECT r.receipt_id, coalesce(nullif(lower(regexp_replace(c.segment, '^\\s+|\\s+$', '', 'g')), ''),
                                'unknown') AS g
  FROM (SELECT receipt_id, min(card_id) AS card_id FROM receipt_lines GROUP BY receipt_id) r
  JOIN loyalty_cards c ON c.card_id = r.card_id"""
_SEGMENT_PAIRS = ("SELECT DISTINCT l.receipt_id AS t, s.g, l.item_id AS i FROM receipt_lines l "
                  "JOIN receipt_segment s USING (receipt_id) WHERE l.item_id IS NOT NULL")

FREQUENT_ITEMSETS_SQL = sql.itemsets_sql(sql.RECEIPT_PAIRS, sql.RECEIPT_TOTALS, 0.005, 4)
FREQUENT_TRIPLES_SQL = sql.itemsets_sql(sql.RECEIPT_PAIRS, sql.RECEIPT_TOTALS, 0.005, 3,
                                        where="WHERE len(s) = 3")
LEVEL_COUNTS_SQL = (f"SELECT k, count(*)::BIGINT AS n_itemsets FROM ({FREQUENT_ITEMSETS_SQL}) "
                    f"GROUP BY k")
_COVERED = """
WITH fi AS MATERIALIZED ({mined}),
sub AS (SELECT y.itemset AS superset, y.freq AS super_freq,
               list_filter(y.itemset, lambda x, i: i <> j) AS itemset
        FROM fi y, LATERAL (SELECT unnest(range(1, y.k + 1)) AS j) js WHERE y.k >= 2)
SELECT x.* FROM fi x
WHERE x.itemset NOT IN (SELECT sub.itemset FROM sub JOIN fi USING (itemset) {same})"""
CLOSED_ITEMSETS_SQL = _COVERED.format(mined=FREQUENT_ITEMSETS_SQL,
                                      same="WHERE sub.super_freq = fi.freq")
MAXIMAL_ITEMSETS_SQL = _COVERED.format(mined=FREQUENT_ITEMSETS_SQL, same="")
STORE_FREQUENT_ITEMSETS_SQL = sql.itemsets_sql(
    _STORE_PAIRS, "SELECT g, count(*)::DOUBLE AS n FROM receipt_store GROUP BY g", 0.02, 3,
    prefix=[("receipt_store", _RECEIPT_STORE)], group="store_id")
SEGMENT_FREQUENT_ITEMSETS_SQL = sql.itemsets_sql(
    _SEGMENT_PAIRS, "SELECT g, count(*)::DOUBLE AS n FROM receipt_segment GROUP BY g", 0.02, 2,
    prefix=[("receipt_segment", _RECEIPT_SEGMENT)], group="segment")
LEVEL_REPORTS_BY_STORE_SQL = (
    f"SELECT store_id, k, array_to_string(itemset, ',') AS itemset, support "
    f"FROM ({STORE_FREQUENT_ITEMSETS_SQL}) WHERE k >= 2")
HIGH_REVENUE_ITEMSETS_SQL = """
WITH sold AS (SELECT DISTINCT receipt_id AS t, line_no, item_id AS i, qty FROM receipt_lines),
p AS (SELECT t, i, sum(qty * list_price) AS u FROM sold JOIN products ON item_id = i
      WHERE qty >= 1 AND list_price > 0 AND isfinite(list_price) GROUP BY t, i),
total AS (SELECT sum(u) AS u FROM p),
worth AS (SELECT t, sum(u) AS u FROM p GROUP BY t),
q AS (SELECT * FROM p WHERE i IN (
      SELECT i FROM p JOIN worth w USING (t) GROUP BY i
      HAVING sum(w.u) >= 0.0099 * (SELECT u FROM total))),
o2 AS (SELECT x.t, [x.i, y.i] AS s, y.i AS last, x.u + y.u AS u
       FROM q x JOIN q y ON x.t = y.t AND y.i > x.i),
o3 AS (SELECT x.t, list_append(s, y.i) AS s, y.i AS last, x.u + y.u AS u
       FROM o2 x JOIN q y ON x.t = y.t AND y.i > x.last),
o4 AS (SELECT x.t, list_append(s, y.i) AS s, y.i AS last, x.u + y.u AS u
       FROM o3 x JOIN q y ON x.t = y.t AND y.i > x.last),
o AS (SELECT [i] AS s, u FROM q UNION ALL SELECT s, u FROM o2 UNION ALL SELECT s, u FROM o3
      UNION ALL SELECT s, u FROM o4)
SELECT s AS itemset, len(s)::INTEGER AS k, count(*)::BIGINT AS n_receipts, sum(u) AS revenue,
       sum(u) / (SELECT u FROM total) AS share
FROM o GROUP BY s HAVING share >= 0.01::DOUBLE"""


def _sequences_sql(min_support: float, max_level: int) -> str:
    frequent = f"HAVING count(*)::DOUBLE / (SELECT n FROM nb) >= {min_support!r}::DOUBLE"
    parts = ["""r AS (SELECT min(card_id) AS c, min(sold_at) AS t,
                      list_distinct(list(item_id)) AS items FROM receipt_lines
               GROUP BY receipt_id HAVING c IS NOT NULL AND t IS NOT NULL)""",
             "nb AS (SELECT count(DISTINCT c)::DOUBLE AS n FROM r)",
             "p AS (SELECT DISTINCT c, t, unnest(items) AS i FROM r)",
             "o1 AS (SELECT c, [i] AS s, min(t) AS t FROM p GROUP BY c, i)",
             f"f1 AS (SELECT s, count(*) AS freq FROM o1 GROUP BY s {frequent})"]
    for k in range(2, max_level + 1):
        parts += [f"""o{k} AS (SELECT o.c, list_append(o.s, p.i) AS s, min(p.t) AS t
                  FROM o{k - 1} o JOIN f{k - 1} USING (s) JOIN p ON p.c = o.c AND p.t > o.t
                  WHERE [p.i] IN (SELECT s FROM f1) GROUP BY o.c, o.s, p.i)""",
                  f"f{k} AS (SELECT s, count(*) AS freq FROM o{k} GROUP BY s {frequent})"]
    union = " UNION ALL ".join(f"SELECT * FROM f{k}" for k in range(1, max_level + 1))
    return (f"WITH {', '.join(parts)} SELECT s AS sequence, len(s)::INTEGER AS k, "
            f"freq::BIGINT AS freq, freq::DOUBLE / (SELECT n FROM nb) AS support FROM ({union})")


FREQUENT_PURCHASE_SEQUENCES_SQL = _sequences_sql(0.15, 4)
