"""Normalized keys used to fold spellings together and to canonicalize itemsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """``text`` without leading and trailing white space; other characters kept."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def folded_key(text: Column) -> Column:
    """Trimmed, lower-cased text; null when null or empty after trimming."""
    key = F.lower(strip_space(text))
    return F.when(key != F.lit(""), key)


def brand_key(brand: Column) -> Column:
    return folded_key(brand)


def segment_key(segment: Column) -> Column:
    """Household segment folded like a brand; 'unknown' when missing."""
    return F.coalesce(folded_key(segment), F.lit("unknown"))


def sku_key(sku: Column) -> Column:
    """Hand-keyed product code compared without case, hyphens or edge spaces."""
    return F.upper(F.regexp_replace(strip_space(sku), "-", ""))


def canonical_itemset(items: Column) -> Column:
    """Submitted items without nulls and repeats, sorted; null stays null."""
    return F.array_sort(F.array_distinct(F.filter(items, lambda x: x.isNotNull())))
