"""Jobs on basket text: the miner's own input, one transaction per exported line.

Every row of the line table is a transaction (copies count again); lines holding a
token that is not a 32-bit integer are quarantined and left out everywhere; blank
lines are empty baskets and count in ``N``.

:func:`mine_text` is the whole run of the miner: frequent itemsets up to the size
cap, association rules and the four text reports under one new output folder:

- ``quarantine/``: bad lines with their first bad token (Parquet);
- ``items/``: ``item<TAB>support`` per frequent item;
- ``levels/k=<k>/``: ``a,b<TAB>support`` per frequent itemset, one folder per
  non-empty level ``k >= 2``;
- ``itemsets/``: all frequent itemsets of two or more items, same line format;
- ``rules/``: ``[a] -> [b, c]: confidence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.operators import itemsets as itemset_ops
from basketmine.operators import rules as rule_ops
from basketmine.operators import support as support_ops
from basketmine.plans import sql
from basketmine.session import materialize, scratch_path
from basketmine.sources import candidates as candidate_src
from basketmine.sources import receipts as tables
from basketmine.sources import reports
from basketmine.sources import text

# The command's defaults.
DEFAULT_MIN_SUPPORT = 0.15
DEFAULT_MIN_CONFIDENCE = 0.7
DEFAULT_MAX_LEVEL = 4


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def line_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.read_line_table(spark, tables.table_path(data_dir, tables.BASKET_LINES))


def text_baskets(lines: DataFrame, item_type: str = "int") -> DataFrame:
    """Good lines as baskets with a unique ``line_id``, materialized once."""
    return materialize(text.parse_basket_lines(lines, item_type, keep=(), with_line_id=True))


def write_quarantine(lines: DataFrame, path: str, item_type: str = "int") -> None:
    """Bad lines with their first bad token and the reason, as a Parquet table."""
    bad = text.quarantine_bad_lines(lines, item_type)
    reason = F.concat(F.lit(f"token is not a {item_type} item: "), F.col("bad_token"))
    bad.withColumn("reason", reason).write.mode("errorifexists").parquet(path)


def mine_baskets(baskets: DataFrame, min_support: float, max_level: int) -> DataFrame:
    return materialize(itemset_ops.frequent_itemsets(baskets, min_support, max_level,
                                                     key=text.LINE_ID))


def mine_text(lines: DataFrame, output_path: str, min_support: float = DEFAULT_MIN_SUPPORT,
              min_confidence: float = DEFAULT_MIN_CONFIDENCE,
              max_level: int = DEFAULT_MAX_LEVEL, item_type: str = "int") -> DataFrame:
    """Run the miner on basket text and write its reports under ``output_path``,
    which must not exist. Returns the rules, read back from the rule report's
    source table."""
    itemset_ops.check_thresholds(min_support, min_confidence, max_level)
    spark = lines.sparkSession
    if path_exists(spark, output_path):
        raise FileExistsError(f"output folder already exists: {output_path}")
    root = output_path.rstrip("/")
    write_quarantine(lines, f"{root}/quarantine", item_type)
    itemsets = mine_baskets(text_baskets(lines, item_type), min_support, max_level)
    rules = materialize(rule_ops.association_rules(itemsets, min_confidence))
    reports.write_items(itemsets, f"{root}/items")
    reports.write_levels(itemsets, f"{root}/levels")
    reports.write_itemsets(itemsets, f"{root}/itemsets")
    reports.write_rules(rules, f"{root}/rules")
    return rules


def mine(spark: SparkSession, input_path: str, output_path: str,
         min_support: float = DEFAULT_MIN_SUPPORT,
         min_confidence: float = DEFAULT_MIN_CONFIDENCE, max_level: int = DEFAULT_MAX_LEVEL,
         item_type: str = "int") -> DataFrame:
    """The command-line miner as a function: basket text files at ``input_path`` in,
    reports under ``output_path`` out (see :func:`mine_text`). Returns the rules."""
    lines = text.read_lines(spark, input_path)
    return mine_text(lines, output_path, min_support, min_confidence, max_level, item_type)


def rules_from_reports(spark: SparkSession, item_path: str, itemset_path: str,
                       rule_path: str, min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                       item_type: str = "int") -> DataFrame:
    """The miner's third pass: rebuild the itemset table from saved item and combined
    itemset reports, derive the rules and write the rule report to a new folder."""
    itemsets = materialize(reports.itemsets_from_reports(spark, item_path, itemset_path,
                                                         item_type))
    rules = materialize(rule_ops.association_rules(itemsets, min_confidence))
    reports.write_rules(rules, rule_path)
    return rules


# Jobs over the line table of a data folder.

def parse_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good line as a typed, sorted, duplicate-free basket of 32-bit items."""
    return text.parse_basket_lines(line_table(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not baskets of 32-bit integers, with the first bad token."""
    return text.quarantine_bad_lines(line_table(spark, data_dir))


def dedupe_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file position, with the number of copies loaded."""
    return text.dedupe_redelivered_lines(line_table(spark, data_dir))


def item_occurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item occurrences with repeats within a line, against the good-line count."""
    return text.item_occurrences(line_table(spark, data_dir))


def frequent_items_by_occurrence(spark: SparkSession, data_dir: str,
                                 min_support: float = 0.01) -> DataFrame:
    """The original first pass's figures: occurrence ratios at the threshold."""
    occ = text.item_occurrences(line_table(spark, data_dir))
    return occ.where(F.col("ratio") >= F.lit(float(min_support)))


def transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, transactions (good lines), blank lines and bad lines."""
    return text.line_counts(line_table(spark, data_dir))


def _item_table(baskets: DataFrame, min_support: float) -> DataFrame:
    return (support_ops.frequent_items(baskets, min_support)
            .select("item", F.col("freq").cast("long"), "support"))


def initial_filter_report(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                          output_path: str | None = None) -> DataFrame:
    """First pass: count the lines, keep the items at the threshold, write the item
    report and the quarantine of bad lines to a new folder."""
    lines = line_table(spark, data_dir)
    root = (output_path or scratch_path(spark, "initial-filter")).rstrip("/")
    if path_exists(spark, root):
        raise FileExistsError(f"output folder already exists: {root}")
    write_quarantine(lines, f"{root}/quarantine")
    items = materialize(_item_table(text_baskets(lines), min_support))
    reports.write_items(items, f"{root}/items")
    return items


def level_grouping_report(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                          output_path: str | None = None) -> DataFrame:
    """One level pass: frequent pairs among frequent items, written as the level-2
    report (no folder when there are none)."""
    itemsets = mine_baskets(text_baskets(line_table(spark, data_dir)), min_support, 2)
    pairs = materialize(itemsets.where(F.col("k") == 2))
    if pairs.count():
        reports.write_itemsets(pairs, output_path or scratch_path(spark, "level-report"))
    return pairs


def frequent_itemsets_text(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                           max_level: int = 4) -> DataFrame:
    """All frequent itemsets up to the size cap in the basket text."""
    return mine_baskets(text_baskets(line_table(spark, data_dir)), min_support, max_level)


def association_rules_text(spark: SparkSession, data_dir: str,
                           min_support: float = DEFAULT_MIN_SUPPORT,
                           min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                           max_level: int = DEFAULT_MAX_LEVEL) -> DataFrame:
    """Rules of the basket text at the command's default thresholds."""
    itemsets = mine_baskets(text_baskets(line_table(spark, data_dir)), min_support, max_level)
    return rule_ops.association_rules(itemsets, min_confidence)


def frequent_items_after_dedupe(spark: SparkSession, data_dir: str,
                                min_support: float = 0.01) -> DataFrame:
    """Frequent items after dropping rows loaded twice (one per file position)."""
    once = text.dedupe_redelivered_lines(line_table(spark, data_dir)).select("value")
    return _item_table(text_baskets(once), min_support)


def itemset_support_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support of each submitted itemset over the good lines of the basket text."""
    submitted = candidate_src.candidate_itemsets(
        tables.read_table(spark, data_dir, tables.CANDIDATE_SETS), item_type="int")
    counted = support_ops.itemset_support(text_baskets(line_table(spark, data_dir)), submitted)
    return counted.select(F.transform("itemset", lambda x: x.cast("bigint")).alias("itemset"),
                          "k", "freq", "support")


def write_item_report(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                      max_level: int = 4, path: str | None = None) -> DataFrame:
    """Write the frequent items as the item report and read it back."""
    target = path or scratch_path(spark, "item-report")
    itemsets = mine_baskets(text_baskets(line_table(spark, data_dir)), min_support, 1)
    reports.write_items(itemsets, target)
    return reports.read_item_report(spark, target)


def write_level_reports(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                        max_level: int = 4, path: str | None = None) -> DataFrame:
    """Write one report per non-empty level k >= 2 and read them back."""
    target = path or scratch_path(spark, "level-reports")
    itemsets = mine_baskets(text_baskets(line_table(spark, data_dir)), min_support, max_level)
    reports.write_levels(itemsets, target)
    if not path_exists(spark, target):
        return spark.createDataFrame([], "k int, itemset string, support double")
    return reports.read_level_reports(spark, target)


def write_itemset_report(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                         max_level: int = 4, path: str | None = None) -> DataFrame:
    """Write the combined report of itemsets with two or more items; read it back."""
    target = path or scratch_path(spark, "itemset-report")
    itemsets = mine_baskets(text_baskets(line_table(spark, data_dir)), min_support, max_level)
    reports.write_itemsets(itemsets, target)
    return reports.read_itemset_report(spark, target)


def mine_text_to_reports(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                         min_confidence: float = 0.5, max_level: int = 4,
                         output_path: str | None = None) -> DataFrame:
    """The miner's whole run on the basket text, writing the four reports."""
    target = output_path or scratch_path(spark, "mine-text")
    return mine_text(line_table(spark, data_dir), target, min_support, min_confidence,
                     max_level)


# What the jobs return, as DuckDB SQL over the tables (see basketmine.plans.sql).

_GOOD = sql.text_prefix()
_TEXT_WITH = "WITH text_lines AS ({}), text_good AS ({})".format(sql.TEXT_LINES, sql.TEXT_GOOD)
_BAD = "list_filter(tokens, lambda x: NOT (regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))"
PARSE_BASKET_LINES_SQL = f"""{_TEXT_WITH}
SELECT feed, "offset",
       list_sort(list_distinct(list_transform(tokens, lambda x: CAST(x AS INTEGER)))) AS items
FROM text_good"""
QUARANTINE_BAD_LINES_SQL = f"""{_TEXT_WITH}
SELECT feed, "offset", value, {_BAD}[1] AS bad_token FROM text_lines WHERE len({_BAD}) > 0"""
DEDUPE_REDELIVERED_LINES_SQL = """
SELECT feed, "offset", min(value) AS value, count(*)::BIGINT AS n_copies
FROM basket_lines GROUP BY feed, "offset\""""
ITEM_OCCURRENCE_COUNTS_SQL = f"""{_TEXT_WITH},
o AS (SELECT CAST(unnest(tokens) AS INTEGER) AS item FROM text_good)
SELECT item, count(*)::BIGINT AS occurrences,
       count(*)::DOUBLE / (SELECT count(*) FROM text_good)::DOUBLE AS ratio FROM o GROUP BY item"""
FREQUENT_ITEMS_BY_OCCURRENCE_SQL = (f"SELECT * FROM ({ITEM_OCCURRENCE_COUNTS_SQL}) "
                                    f"WHERE ratio >= 0.01::DOUBLE")
TRANSACTION_COUNT_SQL = f"""{_TEXT_WITH}
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE len({_BAD}) = 0)::BIGINT AS n_transactions,
       count(*) FILTER (WHERE len({_BAD}) = 0 AND len(tokens) = 0)::BIGINT AS n_blank,
       count(*) FILTER (WHERE len({_BAD}) > 0)::BIGINT AS n_bad
FROM text_lines"""


def _text_items(min_support: float, lines: str = "basket_lines") -> str:
    prefix = f"WITH text_lines AS ({sql.TEXT_LINES.replace('FROM basket_lines', 'FROM ' + lines)}), " \
             f"text_good AS ({sql.TEXT_GOOD})"
    return f"""{prefix},
p AS ({sql.TEXT_PAIRS})
SELECT i AS item, count(*)::BIGINT AS freq,
       count(*)::DOUBLE / (SELECT count(*) FROM text_good)::DOUBLE AS support
FROM p GROUP BY i HAVING count(*)::DOUBLE / (SELECT count(*) FROM text_good)::DOUBLE
                          >= {float(min_support)!r}::DOUBLE"""


INITIAL_FILTER_REPORT_SQL = _text_items(0.01)
FREQUENT_ITEMS_AFTER_DEDUPE_SQL = _text_items(0.01, "(SELECT DISTINCT feed, \"offset\", value "
                                                    "FROM basket_lines)")
LEVEL_GROUPING_REPORT_SQL = sql.itemsets_sql(sql.TEXT_PAIRS, sql.TEXT_TOTALS, 0.01, 2,
                                             prefix=_GOOD, item_sql_type="INTEGER",
                                             where="WHERE len(s) = 2")
FREQUENT_ITEMSETS_TEXT_SQL = sql.itemsets_sql(sql.TEXT_PAIRS, sql.TEXT_TOTALS, 0.01, 4,
                                              prefix=_GOOD, item_sql_type="INTEGER")
ASSOCIATION_RULES_TEXT_SQL = sql.rules_sql(sql.TEXT_PAIRS, sql.TEXT_TOTALS, 0.15, 4, 0.7,
                                           prefix=_GOOD, item_sql_type="INTEGER")
MINE_TEXT_TO_REPORTS_SQL = sql.rules_sql(sql.TEXT_PAIRS, sql.TEXT_TOTALS, 0.01, 4, 0.5,
                                         prefix=_GOOD, item_sql_type="INTEGER")
WRITE_LEVEL_REPORTS_SQL = (f"SELECT k, array_to_string(itemset, ',') AS itemset, support "
                           f"FROM ({FREQUENT_ITEMSETS_TEXT_SQL}) WHERE k >= 2")
WRITE_ITEMSET_REPORT_SQL = (f"SELECT array_to_string(itemset, ',') AS itemset, support "
                            f"FROM ({FREQUENT_ITEMSETS_TEXT_SQL}) WHERE k >= 2")
ITEMSET_SUPPORT_TEXT_SQL = f"""{_TEXT_WITH},
b AS (SELECT t, list_distinct(list_transform(tokens, lambda x: CAST(x AS INTEGER))) AS items
      FROM text_good),
c AS (SELECT DISTINCT list_sort(list_distinct(items)) AS itemset FROM candidate_sets
      WHERE items IS NOT NULL AND len(list_distinct(items)) > 0
        AND len(list_filter(list_distinct(items), lambda x: x < -2147483648 OR x > 2147483647)) = 0)
SELECT c.itemset, len(c.itemset)::INTEGER AS k, count(*)::BIGINT AS freq,
       count(*)::DOUBLE / (SELECT count(*) FROM text_good)::DOUBLE AS support
FROM b JOIN c ON list_has_all(b.items, list_transform(c.itemset, lambda x: CAST(x AS INTEGER)))
GROUP BY c.itemset"""
