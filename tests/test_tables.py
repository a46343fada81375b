"""Table-writing runs: refusal of existing targets, stop and resume, daily merges and
the audit of a stored itemset table."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketmine.operators.itemsets import frequent_itemsets
from basketmine.plans.receipt_tables import (FrequentItemsetStore, ItemCountStore,
                                             ResumableMining, audit_itemsets, mine_to_tables)

DATA = [[1, 2, 3], [1, 2], [2, 3], [1, 3], [1, 2, 3, 4], [4], [2, 4], [1, 2, 4], [], [3]]


def _table(df):
    return {tuple(r["itemset"]): (r["freq"], r["support"]) for r in df.collect()}


def test_mine_to_tables_refuses_existing_folder(baskets_of, tmp_path):
    baskets = baskets_of(DATA)
    out = tmp_path / "run"
    mined = mine_to_tables(baskets, str(out), 0.2, 0.5, 4, key="receipt_id")
    assert _table(mined) == _table(frequent_itemsets(baskets, 0.2, 4))
    with pytest.raises(FileExistsError):
        mine_to_tables(baskets, str(out), 0.2, 0.5, 4)


@pytest.mark.parametrize("stop_after", [1, 2, 3])
def test_resume_after_stop_equals_one_run(spark, baskets_of, tmp_path, stop_after):
    baskets = baskets_of(DATA)
    target = str(tmp_path / f"resume{stop_after}")
    first = ResumableMining(spark, target, 0.2, 4)
    partial = first.run(baskets, key="receipt_id", max_new_levels=stop_after)
    assert partial.select(F.max("k")).first()[0] <= stop_after
    final = ResumableMining(spark, target, 0.2, 4).run(baskets, key="receipt_id")
    assert final.count() == final.select("itemset").distinct().count()
    assert _table(final) == _table(frequent_itemsets(baskets, 0.2, 4))


def test_partial_level_is_redone(spark, baskets_of, tmp_path):
    baskets = baskets_of(DATA)
    target = tmp_path / "partial"
    ResumableMining(spark, str(target), 0.2, 4).run(baskets, max_new_levels=1)
    leftover = target / "levels" / "k=2" / "attempt-0-cut-off"
    leftover.mkdir(parents=True)
    # A made-up fragment of a write that was cut off: no commit marker.
    (leftover / "part-00000.parquet").write_bytes(b"not parquet")
    final = ResumableMining(spark, str(target), 0.2, 4).run(baskets)
    assert _table(final) == _table(frequent_itemsets(baskets, 0.2, 4))


def test_resume_refuses_other_parameters_or_input(spark, baskets_of, tmp_path):
    target = str(tmp_path / "guarded")
    ResumableMining(spark, target, 0.2, 4).run(baskets_of(DATA), max_new_levels=1)
    with pytest.raises(ValueError):
        ResumableMining(spark, target, 0.3, 4).run(baskets_of(DATA))
    with pytest.raises(ValueError):
        ResumableMining(spark, target, 0.2, 4).run(baskets_of(DATA[:-1]))


def test_daily_merges_equal_a_full_count(spark, tmp_path):
    rows = [(1, 10, "2026-01-05"), (1, 11, "2026-01-05"), (2, 10, "2026-01-05"),
            (1, 12, "2026-01-06"), (3, None, "2026-01-06"), (2, 10, "2026-01-07"),
            (4, 11, "2026-01-07"), (4, 11, "2026-01-07")]
    df = spark.createDataFrame(rows, "receipt_id long, item_id long, batch string")
    path = str(tmp_path / "state")
    for day in ("2026-01-05", "2026-01-06", "2026-01-07", "2026-01-06"):
        store = ItemCountStore(spark, path)  # as a new process would
        store.merge(day, df.where(F.col("batch") == day))
    got = {r["item_id"]: (r["freq"], r["support"]) for r in store.supports().collect()}
    assert got == {10: (2, 0.5), 11: (2, 0.5), 12: (1, 0.25)}


def test_waiting_days_merge_in_one_pass_as_one_by_one(spark, tmp_path):
    days = [f"2026-01-{d:02d}" for d in range(5, 12)]
    draw = random.Random(4)
    rows = [(draw.randrange(30), draw.choice([None, 1, 2, 3, 4]), draw.choice(days[:-1]))
            for _ in range(200)]
    rows += [(*row[:2], days[-1]) for row in rows[:20]]  # the last day brings copies only
    df = spark.createDataFrame(rows, "receipt_id long, item_id long, batch string")
    single, together = (ItemCountStore(spark, str(tmp_path / name)) for name in "ab")
    for day in days:
        single.merge(day, df.where(F.col("batch") == day))
    together.merge_all(days[:2], df)
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for group, some in (("two", days[2:4]), ("three", days[4:])):
        spark.sparkContext.setJobGroup(group, group)
        together.merge_all(some, df)
        jobs.append(len(tracker.getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    together.merge_all(days, df)
    for day in days:
        counts = [sorted(map(str, store.counts(True, day).collect())) for store in (single, together)]
        assert counts[0] == counts[1]
    # More days do not take more jobs.
    assert jobs[1] <= jobs[0]


def test_merge_cut_off_between_its_writes_is_completed(spark, tmp_path, monkeypatch):
    days = {"2026-01-05": [(1, 10), (2, 10)], "2026-01-06": [(2, 11), (3, 10)]}
    path, attempt = str(tmp_path / "state"), ItemCountStore._attempt

    def stop(self, table, batch):
        if table == "counts" and batch == "2026-01-06":
            raise InterruptedError
        return attempt(self, table, batch)

    def merge(day):
        ItemCountStore(spark, path).merge(
            day, spark.createDataFrame(days[day], "receipt_id long, item_id long"))

    merge("2026-01-05")
    with monkeypatch.context() as patch:
        patch.setattr(ItemCountStore, "_attempt", stop)
        with pytest.raises(InterruptedError):
            merge("2026-01-06")
    merge("2026-01-06")
    got = {r["item_id"]: r["freq"] for r in ItemCountStore(spark, path).supports().collect()}
    assert got == {10: 3, 11: 1}


def test_audit_of_a_correct_and_a_damaged_table(spark, baskets_of):
    baskets = baskets_of(DATA)
    stored = frequent_itemsets(baskets, 0.2, 4)
    assert audit_itemsets(baskets, stored, 0.2, 4).count() == 0
    damaged = stored.where(F.size("itemset") != 3).withColumn(
        "freq", F.when(F.col("itemset") == F.array(F.lit(1).cast("bigint")), F.lit(99))
        .otherwise(F.col("freq")))
    report = {tuple(r["itemset"]): (r["stored_freq"], r["true_freq"])
              for r in audit_itemsets(baskets, damaged, 0.2, 4).collect()}
    assert report[(1,)] == (99, 5)
    assert all(v[0] is None for k, v in report.items() if len(k) == 3)


@pytest.mark.parametrize("stopped", [None, "lines", "itemsets"])
def test_monthly_refresh_goes_on_in_a_new_process(spark, tmp_path, monkeypatch, stopped):
    months = {"2026-01-01": [(1, 1), (1, 2), (2, 1), (3, None)],
              "2026-02-01": [(3, 3), (3, 1), (4, 3), (5, 3), (6, 3), (2, 1)],
              "2026-03-01": [(7, 2), (1, 3)]}
    rows = {m: spark.createDataFrame(r, "receipt_id long, item_id long") for m, r in months.items()}
    where, current = str(tmp_path), set()

    def store():
        return FrequentItemsetStore(spark, where, 0.3, 3)

    for month, batch in rows.items():
        if stopped:
            # A merge that ends after it wrote one of its tables.
            cut = store()
            cut.receipts.merge(month, batch)
            if stopped == "itemsets":
                monkeypatch.setattr(cut, "itemsets", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    cut.merge(month, batch)
        store().merge(month, batch)
        store().merge(month, batch)
        changed = store().changes().where(F.col("month") == month).collect()
        for r in changed:
            (current.add if r["change"] == "entered" else current.remove)(tuple(r["itemset"]))
        so_far = [pair for m, pairs in months.items() if m <= month for pair in pairs]
        baskets = (spark.createDataFrame(so_far, "receipt_id long, item_id long")
                   .groupBy("receipt_id").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
        expected = _table(frequent_itemsets(baskets, 0.3, 3))
        assert current == set(expected)
        assert _table(store().itemsets()) == expected
    assert store().changes().where("change = 'left'").count() > 0


def test_refresh_reads_old_receipts_only_behind_the_border(spark, tmp_path, monkeypatch):
    draw, recounted = random.Random(2), []
    baskets = ItemCountStore.baskets

    def read_all(self, last_batch):
        recounted.append(last_batch)
        return baskets(self, last_batch)

    monkeypatch.setattr(ItemCountStore, "baskets", read_all)
    store, so_far = FrequentItemsetStore(spark, str(tmp_path), 0.2, 3), set()
    # The same habits in the first two batches, then a new fashion, also on old receipts.
    for i, items in enumerate([[1, 2, 3, 4], [1, 2, 3, 4], [6, 7, 1]]):
        rows = {(100 * i + r, item) for r in range(60) for item in items if draw.random() < 0.8}
        rows |= {(draw.randrange(100 * i + 60), items[0]) for _ in range(5)}
        so_far |= rows
        batch = f"2026-0{i + 1}-01"
        store.merge(batch, spark.createDataFrame([*rows, *rows], "receipt_id long, item_id long"))
        all_baskets = (spark.createDataFrame([*so_far], "receipt_id long, item_id long")
                       .groupBy("receipt_id").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
        assert _table(store.itemsets()) == _table(frequent_itemsets(all_baskets, 0.2, 3))
    assert set(recounted) == {"2026-01-01", "2026-03-01"}
