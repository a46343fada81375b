"""SQL statements of what the jobs return, for checking them on a second engine.

The statements are DuckDB SQL over the tables registered as views under their
names. They share no algorithm with the jobs: baskets are (basket, item) pairs and
itemsets of size k come from k-way self-joins of those pairs (restricted to
extensions of frequent (k-1)-itemsets); rules come from a subset join of the
frequent itemsets. Thresholds are compared on the ratio, as doubles.
"""

from __future__ import annotations

RECEIPT_PAIRS = ("SELECT DISTINCT receipt_id AS t, item_id AS i FROM receipt_lines "
                 "WHERE item_id IS NOT NULL")
RECEIPT_TOTALS = "SELECT count(DISTINCT receipt_id)::DOUBLE AS n FROM receipt_lines"

# Good basket-text lines: every token is an optional minus and digits within 32 bits.
TEXT_LINES = """
  SELECT row_number() OVER () AS t, feed, "offset", value,
         list_filter(regexp_split_to_array(value, '[ \\t]+'), lambda x: x <> '') AS tokens
  FROM basket_lines"""
TEXT_GOOD = """
  SELECT * FROM text_lines
  WHERE len(list_filter(tokens, lambda x: NOT (regexp_full_match(x, '-?[0-9]+')
                                     AND TRY_CAST(x AS INTEGER) IS NOT NULL))) = 0"""
TEXT_PAIRS = "SELECT DISTINCT t, CAST(unnest(tokens) AS INTEGER) AS i FROM text_good"
TEXT_TOTALS = "SELECT count(*)::DOUBLE AS n FROM text_good"


def _with(ctes: list[tuple[str, str]]) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({body})" for name, body in ctes)


def itemset_ctes(pairs: str, totals: str, min_support: float, max_level: int,
                 group: str | None = None) -> list[tuple[str, str]]:
    """CTEs ``p`` (basket, item), ``nb`` (basket count) and ``f`` (frequent itemsets
    with ``s``, ``freq``, ``support`` and the group column ``g`` when grouped)."""
    g = "g, " if group else ""
    on_g = "x.g = y.g AND " if group else ""
    n_of = ("(SELECT n FROM nb WHERE nb.g = {a}.g)" if group else "(SELECT n FROM nb)")
    thr = f"{float(min_support)!r}::DOUBLE"
    ctes = [("p", pairs), ("nb", totals)]
    ctes.append(("f1", f"SELECT {g}[i] AS s, count(*) AS freq FROM p GROUP BY {g}i "
                       f"HAVING count(*)::DOUBLE / {n_of.format(a='p')} >= {thr}"))
    ctes.append(("q", f"SELECT p.* FROM p JOIN f1 ON {'p.g = f1.g AND ' if group else ''}"
                      f"p.i = f1.s[1]"))
    for k in range(2, max_level + 1):
        if k == 2:
            occ = (f"SELECT {'x.g, ' if group else ''}x.t, [x.i, y.i] AS s, y.i AS last "
                   f"FROM q x JOIN q y ON {on_g}x.t = y.t AND y.i > x.i")
        else:
            occ = (f"SELECT {'o.g, ' if group else ''}o.t, list_append(o.s, y.i) AS s, "
                   f"y.i AS last FROM o{k - 1} o "
                   f"JOIN f{k - 1} USING ({'g, ' if group else ''}s) "
                   f"JOIN q y ON {'o.g = y.g AND ' if group else ''}y.t = o.t AND y.i > o.last")
        ctes.append((f"o{k}", occ))
        ctes.append((f"f{k}", f"SELECT {g}s, count(*) AS freq FROM o{k} o GROUP BY {g}s "
                              f"HAVING count(*)::DOUBLE / {n_of.format(a='o')} >= {thr}"))
    union = " UNION ALL ".join(f"SELECT * FROM f{k}" for k in range(1, max_level + 1))
    ctes.append(("fu", union))
    ctes.append(("f", f"SELECT {g}s, freq, freq::DOUBLE / {n_of.format(a='fu')} AS support "
                      f"FROM fu"))
    return ctes


def itemsets_sql(pairs: str, totals: str, min_support: float, max_level: int,
                 prefix: list[tuple[str, str]] | None = None, group: str | None = None,
                 item_sql_type: str = "BIGINT", where: str = "") -> str:
    """Frequent itemsets as ``([group,] itemset, k, freq, support)``."""
    ctes = (prefix or []) + itemset_ctes(pairs, totals, min_support, max_level, group)
    g = f"g AS {group}, " if group else ""
    return (_with(ctes) + f"\nSELECT {g}CAST(s AS {item_sql_type}[]) AS itemset, "
            f"len(s)::INTEGER AS k, freq::BIGINT AS freq, support FROM f {where}")


def rules_sql(pairs: str, totals: str, min_support: float, max_level: int,
              min_confidence: float | None, prefix: list[tuple[str, str]] | None = None,
              group: str | None = None, item_sql_type: str = "BIGINT",
              select: str | None = None, where: str = "") -> str:
    """Association rules as ``([group,] antecedent, consequent, confidence)``; the
    CTE ``r`` also carries the supports of X, A and the consequent. With
    ``min_confidence`` None, ``r`` holds every candidate rule."""
    ctes = (prefix or []) + itemset_ctes(pairs, totals, min_support, max_level, group)
    on_g = "a.g = x.g AND " if group else ""
    gsel = "x.g, " if group else ""
    ctes.append(("r0", f"SELECT {gsel}a.s AS antecedent, "
                       f"list_filter(x.s, lambda e: NOT list_contains(a.s, e)) AS consequent, "
                       f"x.support / a.support AS confidence, x.support AS support, "
                       f"a.support AS support_a, x.freq AS freq_x, a.freq AS freq_a "
                       f"FROM f x JOIN f a ON {on_g}len(a.s) < len(x.s) "
                       f"AND list_has_all(x.s, a.s)"))
    c_on = "c.g = r0.g AND " if group else ""
    ctes.append(("r", f"SELECT r0.*, c.support AS support_c FROM r0 JOIN f c "
                      f"ON {c_on}c.s = r0.consequent "
                      + ("" if min_confidence is None else
                         f"WHERE r0.confidence > {float(min_confidence)!r}::DOUBLE")))
    g = f"g AS {group}, " if group else ""
    body = select or (f"{g}CAST(antecedent AS {item_sql_type}[]) AS antecedent, "
                      f"CAST(consequent AS {item_sql_type}[]) AS consequent, confidence")
    return _with(ctes) + f"\nSELECT {body} FROM r {where}"


def text_prefix() -> list[tuple[str, str]]:
    return [("text_lines", TEXT_LINES), ("text_good", TEXT_GOOD)]
