"""Physical plans of the core operators: no Python evaluation, no Cartesian or
nested-loop joins where an equi-join is possible, and pruned scans."""

from __future__ import annotations

import os

from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.rules import association_rules
from basketmine.operators.support import match_itemsets
from basketmine.plans.receipt_baskets import baskets


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mining_plans_stay_in_the_jvm(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    mined = frequent_itemsets(baskets(spark, folder), 0.01, 3, key="receipt_id")
    rules = association_rules(mined, 0.3)
    for text in (plan(mined), plan(rules)):
        assert "Python" not in text and "ArrowEval" not in text
    assert "CartesianProduct" not in plan(rules)
    assert "NestedLoop" not in plan(rules)


def test_containment_join_is_an_equi_join(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    b = baskets(spark, folder)
    wanted = spark.createDataFrame([([100002, 100004],)], "itemset array<bigint>")
    text = plan(match_itemsets(b, wanted, basket_cols=["receipt_id"]))
    assert "NestedLoop" not in text and "CartesianProduct" not in text
    assert "BroadcastHashJoin" in text


def test_basket_scan_reads_only_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    text = plan(baskets(spark, folder))
    assert "ReadSchema: struct<receipt_id:bigint,item_id:bigint>" in text


def test_shuffle_joins_give_the_broadcast_results(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    wanted = spark.createDataFrame([([100002, 100004],), ([100004],)], "itemset array<bigint>")

    def run():
        b = baskets(spark, folder)
        mined = frequent_itemsets(b, 0.01, 3, key="receipt_id")
        rules = association_rules(mined, 0.3)
        matched = match_itemsets(b, wanted, basket_cols=["receipt_id"])
        return (sorted(map(tuple, mined.collect())), sorted(map(tuple, rules.collect())),
                sorted(map(tuple, matched.collect())))

    broadcast = run()
    spark.conf.set("spark.basketmine.broadcastBytes", "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = run()
    finally:
        spark.conf.unset("spark.basketmine.broadcastBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == broadcast
