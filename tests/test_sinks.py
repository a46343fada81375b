"""Report writers: line formats, Java-style doubles, round trips and refusal of an
existing target."""

from __future__ import annotations

import os

import pytest

from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.rules import association_rules
from basketmine.sources.text import parse_basket_lines

NINE = ["1 2 5", "2 4", "2 3", "1 2 4", "1 3", "2 3", "1 3", "1 2 3 5", "1 2 3"]


@pytest.fixture
def mined(lines_of):
    return frequent_itemsets(parse_basket_lines(lines_of(NINE), keep=()), 0.15, 4)


def _lines(spark, path):
    return sorted(r["value"] for r in spark.read.text(path).collect())


def test_mine_from_text_files(spark, tmp_path):
    from basketmine.plans.text_jobs import mine
    from basketmine.sources.text import read_baskets
    source = tmp_path / "in"
    source.mkdir()
    (source / "part-0.txt").write_text("\n".join(NINE) + "\n")
    rules = mine(spark, str(source), str(tmp_path / "out"))
    assert rules.count() == 6
    for folder in ("items", "levels", "itemsets", "rules", "quarantine"):
        assert (tmp_path / "out" / folder).exists()
    assert read_baskets(spark, str(source)).count() == 9
    with pytest.raises(FileExistsError):
        mine(spark, str(source), str(tmp_path / "out"))


def test_parse_baskets_keeps_repeats_on_request(spark, lines_of):
    from basketmine.sources.text import parse_baskets
    rows = parse_baskets(lines_of(["1 1 2", "x"]), distinct=False).collect()
    assert [list(r["items"]) for r in rows] == [[1, 1, 2]]
