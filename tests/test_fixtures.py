"""Golden results on small hand-made baskets: thresholds, size cap, repeated items,
text input, empty results and errors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketmine.operators.candidates import candidate_pairs, extend_candidates
from basketmine.operators.itemsets import frequent_itemsets, level_counts
from basketmine.operators.rules import (association_rules, multi_antecedent_rules,
                                        single_antecedent_rules)
from basketmine.operators.support import itemset_support
from basketmine.sources.text import (item_occurrences, line_counts, parse_basket_lines,
                                     quarantine_bad_lines)

# The nine-basket worked example of the itemset-mining literature.
NINE = ["1 2 5", "2 4", "2 3", "1 2 4", "1 3", "2 3", "1 3", "1 2 3 5", "1 2 3"]


def _sets(df, col="itemset"):
    return {tuple(r[col]): r for r in df.collect()}


def _rules(df):
    return {(tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"]
            for r in df.collect()}


@pytest.fixture
def nine(lines_of):
    return parse_basket_lines(lines_of(NINE), keep=())


def test_levels_of_nine_baskets(nine):
    mined = frequent_itemsets(nine, 0.15, 4)
    freq = {k: r["freq"] for k, r in _sets(mined).items()}
    assert freq == {(1,): 6, (2,): 7, (3,): 6, (4,): 2, (5,): 2,
                    (1, 2): 4, (1, 3): 4, (1, 5): 2, (2, 3): 4, (2, 4): 2, (2, 5): 2,
                    (1, 2, 3): 2, (1, 2, 5): 2}
    counts = {r["k"]: r["n_itemsets"] for r in level_counts(mined).collect()}
    assert counts == {1: 5, 2: 6, 3: 2}


def test_rules_of_nine_baskets(nine):
    mined = frequent_itemsets(nine, 0.15, 4)
    single = _rules(single_antecedent_rules(mined, 0.7))
    assert single == {((4,), (2,)): 1.0, ((5,), (1,)): 1.0, ((5,), (2,)): 1.0,
                      ((5,), (1, 2)): 1.0}
    multi = _rules(multi_antecedent_rules(mined, 0.7))
    assert multi == {((1, 5), (2,)): 1.0, ((2, 5), (1,)): 1.0}
    counts = [association_rules(mined, c).count() for c in (0.0, 0.49, 0.5, 0.7, 1.0)]
    assert counts == [24, 16, 12, 6, 0]


def test_candidates_of_nine_baskets(spark, nine):
    mined = frequent_itemsets(nine, 0.15, 4)
    items = mined.where("k = 1").select(F.col("itemset")[0].alias("item"))
    pairs = candidate_pairs(items)
    assert pairs.count() == 10
    matched = itemset_support(nine, pairs)
    assert matched.count() == 8
    triples = extend_candidates(mined.where("k = 2"), items)
    assert triples.count() == 9


@pytest.mark.parametrize("max_level,sizes,n_rules", [(1, [5], 0), (4, [5, 10, 10, 5], 150),
                                                      (5, [5, 10, 10, 5, 1], 180)])
def test_size_cap(lines_of, max_level, sizes, n_rules):
    baskets = parse_basket_lines(lines_of(["1 2 3 4 5", "1 2 3 4 5"]), keep=())
    mined = frequent_itemsets(baskets, 0.15, max_level)
    counts = sorted((r["k"], r["n_itemsets"]) for r in level_counts(mined).collect())
    assert [n for _, n in counts] == sizes
    assert association_rules(mined, 0.7).count() == n_rules


def test_support_is_compared_as_a_ratio(lines_of):
    baskets = parse_basket_lines(lines_of(["1"] * 7 + ["2"] * 18), keep=())
    mined = frequent_itemsets(baskets, 0.28, 1)
    assert set(_sets(mined)) == {(1,), (2,)}


def test_confidence_is_strict_and_divides_supports(lines_of):
    base = parse_basket_lines(lines_of(["1 2"] * 7 + ["1"] * 3), keep=())
    assert _rules(association_rules(frequent_itemsets(base, 0.15, 4), 0.7)) == {
        ((2,), (1,)): 1.0}
    more = parse_basket_lines(lines_of(["1 2"] * 7 + ["1"] * 3 + ["3"]), keep=())
    assert _rules(association_rules(frequent_itemsets(more, 0.15, 4), 0.7)) == {
        ((2,), (1,)): 1.0, ((1,), (2,)): 0.7000000000000001}


def test_repeated_items_count_once(lines_of):
    baskets = parse_basket_lines(lines_of(["1 1", "2"]), keep=())
    supports = {k: r["support"] for k, r in _sets(frequent_itemsets(baskets, 0.5, 4)).items()}
    assert supports == {(1,): 0.5, (2,): 0.5}
    one = parse_basket_lines(lines_of(["1 1 2"]), keep=())
    supports = {k: r["support"] for k, r in _sets(frequent_itemsets(one, 0.5, 4)).items()}
    assert supports == {(1,): 1.0, (2,): 1.0, (1, 2): 1.0}


def test_occurrence_counts_keep_repeats(lines_of):
    occ = {r["item"]: (r["occurrences"], r["ratio"])
           for r in item_occurrences(lines_of(["1 1", "2"])).collect()}
    assert occ == {1: (2, 1.0), 2: (1, 0.5)}


def test_text_parsing(lines_of):
    # Made-up lines covering separators, blanks, leading zeros and bad tokens.
    texts = ["2\t1", "1 2 ", " ", "", " 1", "1  2", "01 -3", "a b", "2147483648", "3.5",
             "1e3", "+4", "-2147483648"]
    parsed = [r["items"] for r in parse_basket_lines(lines_of(texts), keep=("value",))
              .orderBy("value").collect()]
    good = parse_basket_lines(lines_of(texts), keep=("value",))
    got = {r["value"]: list(r["items"]) for r in good.collect()}
    assert got == {"2\t1": [1, 2], "1 2 ": [1, 2], " ": [], "": [], " 1": [1],
                   "1  2": [1, 2], "01 -3": [-3, 1], "-2147483648": [-2147483648]}
    assert len(parsed) == 8
    bad = {r["value"]: r["bad_token"] for r in quarantine_bad_lines(lines_of(texts)).collect()}
    assert bad == {"a b": "a", "2147483648": "2147483648", "3.5": "3.5", "1e3": "1e3",
                   "+4": "+4"}
    counts = line_counts(lines_of(texts)).first().asDict()
    assert counts == {"n_rows": 13, "n_transactions": 8, "n_blank": 2, "n_bad": 5}


def test_other_item_types(lines_of):
    strings = parse_basket_lines(lines_of(["a b", "b"]), item_type="string", keep=())
    assert {tuple(r["items"]) for r in strings.collect()} == {("a", "b"), ("b",)}
    wide = parse_basket_lines(lines_of(["2147483648"]), item_type="bigint", keep=())
    assert wide.first()["items"] == [2147483648]


def test_empty_inputs_give_empty_tables(spark, lines_of):
    empty = parse_basket_lines(spark.createDataFrame([], "value string"), keep=())
    mined = frequent_itemsets(empty, 0.15, 4)
    assert mined.count() == 0
    assert association_rules(mined, 0.7).count() == 0
    none_frequent = parse_basket_lines(lines_of(["1", "2", "3", "4"]), keep=())
    assert frequent_itemsets(none_frequent, 0.5, 4).count() == 0


@pytest.mark.parametrize("kwargs", [dict(min_support=-0.1), dict(min_support=1.5),
                                    dict(max_level=0), dict(min_support=float("nan"))])
def test_bad_parameters_raise(nine, kwargs):
    args = dict(min_support=0.15, max_level=4) | kwargs
    with pytest.raises(ValueError):
        frequent_itemsets(nine, **args)


def test_bad_confidence_raises(nine):
    with pytest.raises(ValueError):
        association_rules(frequent_itemsets(nine, 0.15, 2), 1.2)


def test_a_token_with_a_carriage_return_is_bad(lines_of):
    from basketmine.sources.text import quarantine_bad_lines

    lines = lines_of(["1 2\r", "1 2"]).selectExpr("'f' as feed", "value", "0L as offset")
    assert [r["value"] for r in quarantine_bad_lines(lines).collect()] == ["1 2\r"]
