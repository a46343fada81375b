"""Jobs without a SQL statement, checked against direct computations: the support
threshold search, requested mining runs and the streaming rule refresh."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.rules import association_rules
from basketmine.plans import receipt_itemsets
from basketmine.plans.receipt_baskets import baskets
from basketmine.streaming import receipts as streams


def test_threshold_search_matches_direct_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    grid = (0.2, 0.05, 0.01, 0.005, 0.002)
    got = [tuple(r) for r in receipt_itemsets.support_threshold_search(
        spark, folder, grid=grid, budget=300).collect()]
    expected, tried = [], []
    for s in grid:
        n = frequent_itemsets(baskets(spark, folder), s, 4).count()
        tried.append((s, n))
        if n > 300:
            break
    chosen = min(s for s, n in tried if n <= 300)
    expected = [(s, n, s == chosen) for s, n in tried]
    assert got == expected


T0 = dt.datetime(2026, 1, 5, 9, 0, 0)


def _line(receipt, item, day, late_days=0.0):
    sold = T0 + dt.timedelta(days=day)
    return (receipt, item, 100, None, item, None, 1, sold,
            sold + dt.timedelta(days=late_days, minutes=5))


def test_rule_refresh_equals_batch_mining_per_window(spark, tmp_path):
    # Made-up receipts over ten days; receipt 30 arrives nine days late.
    rows = []
    for day in range(10):
        for r in range(4):
            receipt = day * 10 + r
            items = [1, 2] if r % 2 == 0 else [1, 3]
            rows += [_line(receipt, i, day) for i in items + ([4] if day % 3 == 0 else [])]
    rows += [_line(300, 1, 2, late_days=9), _line(300, 4, 2, late_days=9)]
    marker = [_line(-1, -1, 3000), _line(-2, -1, 3001)]
    folder = tmp_path / "in"
    os.makedirs(folder)
    by_day = {}
    for row in rows:
        by_day.setdefault(row[8].date(), []).append(row)
    batches = [by_day[d] for d in sorted(by_day)] + [[marker[0]], [marker[1]]]
    for i, batch in enumerate(batches):
        target = str(folder / f"arrival-{i:03d}")
        spark.createDataFrame(batch, streams.RECEIPT_LINE_SCHEMA).coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            os.utime(os.path.join(target, name), (1_700_000_000 + i, 1_700_000_000 + i))
    stream = (spark.readStream.schema(streams.RECEIPT_LINE_SCHEMA)
              .option("maxFilesPerTrigger", 2).option("recursiveFileLookup", "true")
              .parquet(str(folder)))
    got = streams.rules_refresh(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                0.2, 0.3, 3)
    got = {(r["window_start"], tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"]
           for r in got.where(F.year("window_start") < 2100).collect()}

    table = spark.createDataFrame(rows, streams.RECEIPT_LINE_SCHEMA)
    day = F.date_trunc("day", "sold_at")
    windows = (table.withColumn("window_start", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(6)), lambda i: day - F.make_interval(days=i))))
        .where(F.col("recv_at") < F.col("window_start") + F.expr("INTERVAL 8 DAYS")))
    wb = windows.groupBy("window_start", "receipt_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"))
    mined = frequent_itemsets(wb, 0.2, 3, by=["window_start"])
    expected = {(r["window_start"], tuple(r["antecedent"]), tuple(r["consequent"])):
                r["confidence"]
                for r in association_rules(mined, 0.3, by=["window_start"]).collect()}
    assert got == expected
    assert got
