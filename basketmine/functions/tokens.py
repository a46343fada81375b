"""Column expressions that split basket text into tokens and type them.

A line is a basket of items separated by spaces or tabs. A token is good when it is
an optional minus sign and ASCII digits whose value fits the item type; leading
zeros are allowed, so ``007`` and ``7`` are the same item.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators between items on a line: one or more spaces or tabs.
SEPARATOR_PATTERN = "[ \\t]+"
# Shape of a good integer token: optional minus, then ASCII digits.
INTEGER_TOKEN_PATTERN = r"\A-?[0-9]+\z"

ITEM_TYPES = ("int", "bigint", "string")


def tokens(value: Column) -> Column:
    """The non-empty pieces of ``value`` between spaces and tabs, in order."""
    return F.filter(F.split(value, SEPARATOR_PATTERN), lambda t: t != F.lit(""))


def token_is_good(token: Column, item_type: str = "int") -> Column:
    """True when ``token`` reads as an item of ``item_type`` without loss."""
    if item_type == "string":
        return F.lit(True)
    if item_type not in ITEM_TYPES:
        raise ValueError(f"item_type must be one of {ITEM_TYPES}, got {item_type!r}")
    return token.rlike(INTEGER_TOKEN_PATTERN) & token.try_cast(item_type).isNotNull()


def first_bad_token(toks: Column, item_type: str = "int") -> Column:
    """The first token of the array that is not a good item, or null."""
    return F.get(F.filter(toks, lambda t: ~token_is_good(t, item_type)), 0)


def typed_basket(toks: Column, item_type: str = "int") -> Column:
    """Sorted, duplicate-free items of a line whose tokens are all good."""
    typed = F.transform(toks, lambda t: t.cast(item_type))
    return F.array_sort(F.array_distinct(typed))


def typed_occurrences(toks: Column, item_type: str = "int") -> Column:
    """Typed tokens with repeats kept, for occurrence counting."""
    return F.transform(toks, lambda t: t.cast(item_type))
