"""Basket text: one transaction per line, items separated by spaces or tabs.

Lines come from text files (:func:`read_lines`) or from a table of exported lines
with ``feed`` (file path), ``offset`` (byte offset) and ``value`` (the line).
Every row is a transaction, copies included. A line holding a token that is not a
32-bit integer (or the chosen item type) is bad: it is quarantined with its first
bad token and left out of every count. Blank lines are empty baskets and count.
All of this is per-row column work, so it runs as one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketmine.functions.tokens import (first_bad_token, tokens, typed_basket,
                                         typed_occurrences)

LINE_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])

LINE_ID = "line_id"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files at ``path`` as ``(feed, value)`` rows, one per line."""
    raw = spark.read.schema("value string").text(path)
    return raw.select(F.input_file_name().alias("feed"), "value")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of exported lines, read with its explicit schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def classify_lines(lines: DataFrame, item_type: str = "int", value: str = "value") -> DataFrame:
    """Add ``tokens`` and ``bad_token`` (null for a good line) to every row."""
    toks = tokens(F.col(value))
    return (lines.withColumn("tokens", toks)
            .withColumn("bad_token", first_bad_token(F.col("tokens"), item_type)))


def parse_basket_lines(lines: DataFrame, item_type: str = "int", *, value: str = "value",
                       keep: tuple[str, ...] = ("feed", "offset"),
                       with_line_id: bool = False) -> DataFrame:
    """Good lines as ``(*keep, items)`` with items sorted and distinct.

    ``with_line_id`` adds a unique ``line_id`` per row so that copies of a line stay
    separate transactions; take it right after a scan, where row order is fixed.
    """
    classified = classify_lines(lines, item_type, value)
    cols = [c for c in keep if c in lines.columns]
    out = (classified.where(F.col("bad_token").isNull())
           .select(*cols, typed_basket(F.col("tokens"), item_type).alias("items")))
    if with_line_id:
        out = out.withColumn(LINE_ID, F.monotonically_increasing_id())
    return out


def quarantine_bad_lines(lines: DataFrame, item_type: str = "int", *,
                         value: str = "value") -> DataFrame:
    """Rows holding a bad token, unchanged, with the first bad token."""
    classified = classify_lines(lines, item_type, value)
    return (classified.where(F.col("bad_token").isNotNull())
            .select(*lines.columns, "bad_token"))


def line_counts(lines: DataFrame, item_type: str = "int", *, value: str = "value") -> DataFrame:
    """One row: all rows, transactions (good lines), blank good lines, bad lines."""
    classified = classify_lines(lines, item_type, value)
    good = F.col("bad_token").isNull()
    return classified.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count(F.when(good, 1)).cast("long").alias("n_transactions"),
        F.count(F.when(good & (F.size("tokens") == 0), 1)).cast("long").alias("n_blank"),
        F.count(F.when(~good, 1)).cast("long").alias("n_bad"))


def dedupe_redelivered_lines(lines: DataFrame) -> DataFrame:
    """One row per file position ``(feed, offset)`` with its text and copy count.
    Rows loaded twice are exact copies, so any copy's text is the line's."""
    return (lines.groupBy("feed", "offset")
            .agg(F.min("value").alias("value"), F.count(F.lit(1)).cast("long").alias("n_copies")))


def item_occurrences(lines: DataFrame, item_type: str = "int", *, value: str = "value") -> DataFrame:
    """``(item, occurrences, ratio)``: tokens per item over good lines, repeats
    counted, against the number of good lines. The ratio can exceed 1, so this is
    not input for itemset mining."""
    classified = classify_lines(lines, item_type, value).where(F.col("bad_token").isNull())
    n = classified.count()
    counts = (classified.select(F.explode(typed_occurrences(F.col("tokens"), item_type))
                                .alias("item"))
              .groupBy("item").agg(F.count(F.lit(1)).cast("long").alias("occurrences")))
    denominator = float(n) if n else float("nan")
    return counts.withColumn("ratio", F.col("occurrences").cast("double") / F.lit(denominator))


def parse_baskets(lines: DataFrame, col: str = "value", item_type: str = "int",
                  distinct: bool = True) -> DataFrame:
    """Good lines as ``items`` arrays, other columns kept. ``distinct=False`` keeps
    repeated items in line order, for occurrence counts only (such arrays are not
    valid input for itemset mining)."""
    classified = classify_lines(lines, item_type, col)
    toks = F.col("tokens")
    items = typed_basket(toks, item_type) if distinct else typed_occurrences(toks, item_type)
    keep = [c for c in lines.columns if c != col]
    return (classified.where(F.col("bad_token").isNull())
            .select(*keep, items.alias("items")))


def read_baskets(spark: SparkSession, path: str, item_type: str = "int") -> DataFrame:
    """Basket text files at ``path`` as ``(line_id, items)``: one basket per good
    line, with a unique id per line read."""
    lines = spark.read.schema("value string").text(path)
    return parse_basket_lines(lines, item_type, keep=(), with_line_id=True)
