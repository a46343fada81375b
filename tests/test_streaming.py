"""Streaming jobs on made-up receipt lines landing file by file: late lines, replayed
copies, lateness allowances and restarts from a checkpoint."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketmine.streaming import receipts as streams

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def line(receipt, line_no, item, sold_h, recv_h, card=None):
    return (receipt, line_no, 100, card, item, None, 1, T0 + dt.timedelta(hours=sold_h),
            T0 + dt.timedelta(hours=recv_h))


# Arrival files in order. Receipt 1 gets a late line in file 3 and a replayed copy;
# receipt 3's second line arrives beyond the two-hour allowance of its hour.
FILES = [
    [line(1, 1, 10, 0.0, 0.1), line(1, 2, 11, 0.0, 0.1), line(2, 1, 10, 0.5, 0.6),
     line(3, 1, 12, 1.2, 1.3)],
    [line(2, 2, 13, 0.5, 2.0), line(1, 1, 10, 0.0, 0.1), line(4, 1, None, 3.0, 3.1)],
    [line(1, 3, 12, 0.0, 30.0), line(3, 2, 13, 1.3, 6.0), line(2, 1, 10, 0.5, 0.6)],
]


def land(spark, folder, files):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(files):
        target = os.path.join(folder, f"arrival-{i:03d}")
        if os.path.exists(target):
            continue
        spark.createDataFrame(rows, streams.RECEIPT_LINE_SCHEMA).coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            os.utime(os.path.join(target, name), (1_700_000_000 + i, 1_700_000_000 + i))


def stream(spark, folder):
    return (spark.readStream.schema(streams.RECEIPT_LINE_SCHEMA)
            .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
            .parquet(folder))


def all_rows(spark):
    return spark.createDataFrame([r for f in FILES for r in f], streams.RECEIPT_LINE_SCHEMA)


def test_dedupe_survives_restart(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    land(spark, src, FILES[:2])
    streams.dedupe_receipt_lines(stream(spark, src), out, ckpt)
    land(spark, src, FILES)
    result = streams.dedupe_receipt_lines(stream(spark, src), out, ckpt)
    keys = sorted((r["receipt_id"], r["line_no"]) for r in result.collect())
    assert keys == sorted({(r[0], r[1]) for f in FILES for r in f})


def test_baskets_merge_late_lines(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    land(spark, src, FILES[:1])
    streams.receipts_to_baskets(stream(spark, src), out, ckpt)
    land(spark, src, FILES)
    result = {r["receipt_id"]: (list(r["items"]), r["n_lines"])
              for r in streams.receipts_to_baskets(stream(spark, src), out, ckpt).collect()}
    assert result == {1: ([10, 11, 12], 3), 2: ([10, 13], 2), 3: ([12, 13], 2), 4: ([], 1)}


def test_item_support_restart_counts_once(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    land(spark, src, FILES[:2])
    streams.item_support(stream(spark, src), out, ckpt)
    land(spark, src, FILES)
    got = {r["item_id"]: (r["freq"], r["support"])
           for r in streams.item_support(stream(spark, src), out, ckpt).collect()}
    assert got == {10: (2, 0.5), 11: (1, 0.25), 12: (2, 0.5), 13: (2, 0.5)}


def test_hourly_counts_drop_lines_beyond_allowance(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    marker = [line(-1, 1, -1, 1000.0, 1000.0), line(-2, 1, -1, 1001.0, 1001.0)]
    land(spark, src, FILES + [[marker[0]], [marker[1]]])
    result = streams.hourly_item_counts(stream(spark, src), out, ckpt)
    got = {(r["window_start"].hour, r["item_id"]): r["n_receipts"]
           for r in result.where(F.col("item_id") >= 0).collect()}
    # Line (3, 2) was sold at 11:18 and arrived at 16:00, after 12:00 + 2 hours.
    # Line (1, 3) was sold at 10:00 and arrived a day later.
    assert got == {(10, 10): 2, (10, 11): 1, (10, 13): 1, (11, 12): 1}


def test_candidate_support_completes_late_matches(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    wanted = spark.createDataFrame([([10, 12],), ([10],), ([12, 13],)], "itemset array<bigint>")
    land(spark, src, FILES[:2])
    streams.candidate_support(stream(spark, src), wanted, out, ckpt)
    land(spark, src, FILES)
    got = {tuple(r["itemset"]): r["freq"]
           for r in streams.candidate_support(stream(spark, src), wanted, out, ckpt).collect()}
    assert got == {(10, 12): 1, (10,): 2, (12, 13): 1}


def test_hourly_counts_survive_restart(spark, tmp_path):
    marker = [line(-1, 1, -1, 1000.0, 1000.0), line(-2, 1, -1, 1001.0, 1001.0)]
    everything = FILES + [[marker[0]], [marker[1]]]
    once_src, once_out, once_ckpt = (str(tmp_path / n) for n in ("a", "a-out", "a-ckpt"))
    land(spark, once_src, everything)
    once = streams.hourly_item_counts(stream(spark, once_src), once_out, once_ckpt)
    src, out, ckpt = (str(tmp_path / n) for n in ("b", "b-out", "b-ckpt"))
    land(spark, src, everything[:2])
    streams.hourly_item_counts(stream(spark, src), out, ckpt)
    land(spark, src, everything)
    again = streams.hourly_item_counts(stream(spark, src), out, ckpt)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_a_line_from_the_future_closes_no_window(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    files = [[line(1, 1, 10, 0.0, 0.1), line(9, 1, 10, 720.0, 0.1)],
             [line(2, 1, 10, 0.2, 0.3)], [line(3, 1, 10, 0.4, 0.5)],
             [line(8, 1, 99, 2000.0, 2000.0)], [line(8, 2, 99, 2001.0, 2001.0)]]
    land(spark, src, files)
    result = streams.hourly_item_counts(stream(spark, src), out, ckpt)
    counts = {r["window_start"]: r["n_receipts"]
              for r in result.where("item_id = 10").collect()}
    assert counts == {T0: 3, T0 + dt.timedelta(hours=720): 1}


def test_streams_keep_few_state_partitions(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    wanted = spark.createDataFrame([([10, 12],), ([10],)], "itemset array<bigint>")
    land(spark, src, FILES)
    before = spark.conf.get(streams.PARTITIONS_CONF)
    spark.conf.set(streams.PARTITIONS_CONF, 1000)
    try:
        result = streams.candidate_support(stream(spark, src), wanted, out, ckpt)
        assert spark.conf.get(streams.PARTITIONS_CONF) == "1000"
    finally:
        spark.conf.set(streams.PARTITIONS_CONF, before)
    assert {tuple(r["itemset"]): r["freq"] for r in result.collect()} == {(10, 12): 1, (10,): 2}
    partitions = [name for name in os.listdir(f"{ckpt}/state/0") if name.isdigit()]
    assert len(partitions) == max(streams.LEAST_PARTITIONS,
                                  2 * spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("older", [False, True])
def test_state_is_kept_off_the_heap(spark, tmp_path, older):
    src, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    provider = f"{streams.STATE_STORE}.providerClass"
    land(spark, src, FILES[:1])
    if older:
        # A checkpoint of Spark's default store is continued with that store.
        spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state."
                                 "HDFSBackedStateStoreProvider")
    try:
        streams.dedupe_receipt_lines(stream(spark, src), out, ckpt)
    finally:
        spark.conf.unset(provider)
    land(spark, src, FILES)
    result = streams.dedupe_receipt_lines(stream(spark, src), out, ckpt)
    assert spark.conf.get(provider, None) is None
    keys = sorted((r["receipt_id"], r["line_no"]) for r in result.collect())
    assert keys == sorted({(r[0], r[1]) for f in FILES for r in f})
    kinds = {name.rsplit(".", 1)[-1] for name in os.listdir(f"{ckpt}/state/0/0")
             if not name.startswith((".", "_"))}
    assert ("delta" in kinds) == older and ("changelog" in kinds) != older


@pytest.mark.parametrize("job", ["candidates", "items"])
def test_a_line_is_read_once(spark, tmp_path, job):
    src, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    land(spark, src, FILES[:1])
    rows = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    read = stream(spark, src).mapInArrow(seen, streams.RECEIPT_LINE_SCHEMA)
    if job == "items":
        streams.item_support(read, out, ckpt)
    else:
        wanted = spark.createDataFrame([([10],)], "itemset array<bigint>")
        streams.candidate_support(read, wanted, out, ckpt)
    assert rows.value == len(FILES[0])


def test_closed_windows_need_no_state_store(spark, tmp_path):
    """Item 11 comes four days late: it counts for the weeks that are still open then."""
    src = str(tmp_path / "in")
    land(spark, src, [[line(1, 1, 10, 0.0, 0.1), line(1, 2, 12, 0.0, 0.1)],
                      [line(1, 3, 11, 0.0, 100.0)], [line(-1, 1, -1, 2000.0, 2000.0)]])

    def run(job):
        out, ckpt = (str(tmp_path / f"{job.__name__}-{n}") for n in ("out", "ckpt"))
        rows = job(stream(spark, src), out, ckpt).collect()
        assert not os.path.exists(f"{ckpt}/state")
        return rows

    midnight = dt.datetime(2026, 1, 5)
    weeks = [midnight - dt.timedelta(days=i) for i in range(7)]
    assert sorted(map(tuple, run(streams.weekly_frequent_items))) == sorted(
        [(w, i, 1, 1.0) for w in weeks for i in (10, 12)] + [(w, 11, 1, 1.0) for w in weeks[:4]])
    assert list(map(tuple, run(streams.daily_frequent_pairs))) == [
        (midnight.date(), 10, 12, 1, 1.0)]
    rules = run(streams.rules_refresh)
    assert {r["window_start"] for r in rules} == set(weeks)
    assert {r["window_start"] for r in rules if 11 in r["antecedent"]} == set(weeks[:4])
