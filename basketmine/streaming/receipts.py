"""Structured Streaming jobs over point-of-sale lines arriving in order of receipt.

Every job reads a stream of receipt lines (``receipt_line_stream``), keeps its own
checkpoint and writes a table; restarted with the same checkpoint it continues
without losing or repeating lines. Each job runs until the available input is
processed (``availableNow``) and returns its table read back; pass another trigger
to keep it running.

Two sink patterns:

- append-only results go to Spark's file sink, which commits each micro-batch
  exactly once through its metadata log;
- upserts and per-batch mining go through ``foreachBatch``: batch ``b`` writes one
  committed attempt folder ``batch_id=<b>/attempt-<id>`` and is skipped when such a
  folder exists, so a batch replayed after a failure adds nothing twice. Readers
  take the first committed attempt of each batch.

Windowed jobs decide lateness exactly, by a line's arrival time, and keep the lines of open
windows in a table until the windows close (``_on_closed_windows``). A bounded replay closes its
last windows with an end marker: a line sold after all others, whose own window never closes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketmine.operators import itemsets as itemset_ops
from basketmine.operators import rules as rule_ops
from basketmine.operators import support as support_ops
from basketmine.session import persist, use_utc

RECEIPT_LINE_SCHEMA = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("sold_at", T.TimestampType()),
    T.StructField("recv_at", T.TimestampType()),
])

# Every micro-batch opens, updates and commits the state of every shuffle partition, and
# adaptive execution does not merge small ones in a stream. So streams use two partitions a
# core, though not fewer than this, as more cores may join, and never more than the session.
PARTITIONS_CONF = "spark.sql.shuffle.partitions"
LEAST_PARTITIONS = 32

# Spark's default state store keeps all state as objects on the executors' heaps, about 300
# bytes for each line seen. RocksDB keeps it on their local disks, within a fixed amount of
# memory, and a micro-batch saves only its changes. A session that names a store keeps it, and
# so does a stream that goes on from a checkpoint.
STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB = {
    f"{STATE_STORE}.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    # Counting rows would look up every key once more.
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def receipt_line_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Receipt lines landing as Parquet files under ``path``, oldest file first."""
    use_utc(spark)
    return (spark.readStream.schema(RECEIPT_LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(path))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _committed_attempt(spark: SparkSession, batch: str) -> str | None:
    """The first committed attempt folder of one batch; only the batch's own folder is listed."""
    fs, hpath = _hadoop_fs(spark, batch)
    if not fs.exists(hpath):
        return None
    for attempt in sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory()):
        afs, apath = _hadoop_fs(spark, f"{attempt}/_SUCCESS")
        if afs.exists(apath):
            return attempt
    return None


def _committed_attempts(spark: SparkSession, root: str) -> list[str]:
    """The first committed attempt folder of every batch under ``root``."""
    fs, hpath = _hadoop_fs(spark, root)
    if not fs.exists(hpath):
        return []
    batches = sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory())
    return [a for a in (_committed_attempt(spark, batch) for batch in batches) if a]


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:09d}"


def commit_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows once; a replayed batch is skipped."""
    spark = df.sparkSession
    if _committed_attempt(spark, _batch_dir(root, batch_id)):
        return
    target = f"{_batch_dir(root, batch_id)}/attempt-{uuid.uuid4().hex}"
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(
        target)


def read_committed(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed batches under ``root`` (with their ``batch_id``)."""
    paths = _committed_attempts(spark, root)
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch_id long")
    return spark.read.parquet(*paths)


def _run(writer, checkpoint_path: str, trigger: dict | None) -> None:
    spark = SparkSession.active()
    before = spark.conf.get(PARTITIONS_CONF)
    cores = spark.sparkContext.defaultParallelism
    writer = writer.option("checkpointLocation", checkpoint_path)
    unset = [key for key in ROCKSDB if spark.conf.get(key, None) is None]
    # The query takes a copy of the session's settings when it starts.
    spark.conf.set(PARTITIONS_CONF, min(int(before), max(LEAST_PARTITIONS, 2 * cores)))
    for key in unset:
        spark.conf.set(key, ROCKSDB[key])
    try:
        query = writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(PARTITIONS_CONF, before)
        for key in unset:
            spark.conf.unset(key)
    if trigger is None:
        query.awaitTermination()


def _foreach(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_path: str,
             mode: str = "append", trigger: dict | None = None) -> None:
    _run(stream.writeStream.outputMode(mode).foreachBatch(handle), checkpoint_path, trigger)


def _kept(handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """For handlers that read their micro-batch more than once: without keeping it, every
    read would take the batch's lines through the state store again."""
    def run(batch: DataFrame, batch_id: int) -> None:
        kept = persist(batch)
        try:
            handle(kept, batch_id)
        finally:
            kept.unpersist()

    return run


def dedupe_receipt_lines(stream: DataFrame, output_path: str, checkpoint_path: str,
                         trigger: dict | None = None) -> DataFrame:
    """Drop replayed copies (same receipt and line number), however late they come,
    keeping the first arrival; writes the deduplicated rows to a Parquet table.
    The key state holds every line seen, as exact removal of late copies needs."""
    deduped = stream.dropDuplicates(["receipt_id", "line_no"])
    _run(deduped.writeStream.outputMode("append").format("parquet")
         .option("path", output_path), checkpoint_path, trigger)
    return stream.sparkSession.read.schema(RECEIPT_LINE_SCHEMA).parquet(output_path)


BASKET_SCHEMA = ("receipt_id bigint, items array<bigint>, n_lines bigint, "
                 "first_sold_at timestamp, last_recv_at timestamp")


def receipts_to_baskets(stream: DataFrame, output_path: str, checkpoint_path: str,
                        trigger: dict | None = None) -> DataFrame:
    """A basket row per receipt, upserted as lines arrive: every micro-batch writes
    the receipts it changed with their whole current state, and the table is the
    latest version of each receipt."""
    state = stream.groupBy("receipt_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"),
        F.size(F.collect_set("line_no")).cast("long").alias("n_lines"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("recv_at").alias("last_recv_at"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, output_path, batch_id)

    _foreach(state, upsert, checkpoint_path, mode="update", trigger=trigger)
    return current_baskets(stream.sparkSession, output_path)


def current_baskets(spark: SparkSession, output_path: str) -> DataFrame:
    versions = read_committed(spark, output_path, BASKET_SCHEMA)
    latest = versions.groupBy("receipt_id").agg(
        F.max_by(F.struct("items", "n_lines", "first_sold_at", "last_recv_at"),
                 "batch_id").alias("v"))
    return latest.select("receipt_id", "v.items", "v.n_lines", "v.first_sold_at",
                         "v.last_recv_at")


def item_support(stream: DataFrame, output_path: str, checkpoint_path: str,
                 trigger: dict | None = None) -> DataFrame:
    """Item supports over receipt baskets kept current as lines stream in.

    Each receipt also gets a row without an item, so one query removes repeated
    (receipt, item) pairs and repeated receipts and appends, for each micro-batch, the count
    of new pairs per item and of new receipts. Supports are the summed counts over the
    summed receipts. Late lines still count; copies and repeats count once."""
    root = output_path.rstrip("/")
    pairs = (stream.select("receipt_id", F.explode(F.array(
        F.col("item_id"), F.lit(None).cast("long"))).alias("item_id"))
        .dropDuplicates(["receipt_id", "item_id"]))

    def count(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.groupBy("item_id").agg(F.count(F.lit(1)).alias("inc")),
                     f"{root}/increments", batch_id)

    _foreach(pairs, count, checkpoint_path, trigger=trigger)
    return current_item_support(stream.sparkSession, root)


def current_item_support(spark: SparkSession, root: str) -> DataFrame:
    counts = (read_committed(spark, f"{root}/increments", "item_id bigint, inc bigint")
              .groupBy("item_id").agg(F.sum("inc").cast("long").alias("freq")))
    receipts = counts.where(F.col("item_id").isNull()).first()
    n = float(receipts["freq"]) if receipts else float("nan")
    return counts.where(F.col("item_id").isNotNull()).select(
        "item_id", "freq", (F.col("freq").cast("double") / F.lit(n)).alias("support"))


WINDOW_LINE_SCHEMA = ("receipt_id bigint, item_id bigint, first_window timestamp, "
                      "last_window timestamp")
# Every so many micro-batches the lines of open windows are written again in one place, so that
# closing a window never looks further back than this.
CARRY_EVERY = 8
HOUR = 3_600_000_000


def _on_closed_windows(stream: DataFrame, first: Column, last: Column, delay: dt.timedelta,
                       handle: Callable[[DataFrame, Column, int], None], checkpoint_path: str,
                       trigger: dict | None = None) -> None:
    """Call ``handle(lines, closing, batch_id)`` whenever windows close. ``batch_id`` is the hour up to
    which they do, so windows closed again after a failure are published once.

    A line counts for the windows that start from ``first`` to ``last``, or for none if ``first``
    is null. Windows close with the micro-batch after the one that brought a line of a window
    ``delay`` later, as files that arrive together may be split between two, or when the available
    input ends. Only lines sold before they arrived tell that: one with a clock in the future would
    close windows that still receive lines. ``lines`` holds all counting lines of the closing windows; ``closing`` is true for the
    ``window_start`` of these.

    Lines wait for their windows in a table beside the checkpoint. They are written once and read
    when a window closes, which costs far less than to look up and save every group they belong to
    in a state store with every micro-batch."""
    root = f"{checkpoint_path.rstrip('/')}/windows"
    on_time = F.col("sold_at") <= F.col("recv_at")
    timed = stream.where(F.col("sold_at").isNotNull()).select(
        "receipt_id", "item_id", first.alias("first_window"), last.alias("last_window"),
        F.when(on_time, F.unix_micros(last)).alias("reached"))

    def waiting(spark: SparkSession, batches: range) -> DataFrame:
        paths = [_committed_attempt(spark, _batch_dir(f"{root}/lines", b)) for b in batches]
        return spark.read.schema(WINDOW_LINE_SCHEMA).parquet(*paths)

    def after(micros: int | None, column: str) -> Column:
        return F.lit(True) if micros is None else F.col(column) > F.timestamp_micros(F.lit(micros))

    def progress(spark: SparkSession, step: int) -> tuple[int | None, int | None] | None:
        """Up to where windows were closed after a step, and up to where they may be."""
        path = _committed_attempt(spark, _batch_dir(f"{root}/progress", step))
        return path and tuple(spark.read.parquet(path).select("closed", "reached").first())

    def close(spark: SparkSession, closed: int | None, due: int | None, reached: int | None,
              batch_id: int, step: int) -> None:
        if due != closed:
            until = F.timestamp_micros(F.lit(due))
            lines = waiting(spark, range(batch_id - batch_id % CARRY_EVERY, batch_id + 1))
            handle(lines.where(after(closed, "last_window") & (F.col("first_window") <= until)),
                   after(closed, "window_start") & (F.col("window_start") <= until), due // HOUR)
        commit_batch(spark.range(1).select(F.lit(due).cast("long").alias("closed"),
                                           F.lit(reached).cast("long").alias("reached")),
                     f"{root}/progress", step)

    # A micro-batch has an even step; the odd one after it closes windows when the input ends.
    def take(batch: DataFrame, batch_id: int) -> None:
        spark, closed, due = batch.sparkSession, None, None
        if batch_id:
            before = progress(spark, 2 * batch_id - 1) or progress(spark, 2 * batch_id - 2)
            if before is None:
                raise RuntimeError(f"{checkpoint_path} lacks the lines of its open windows; "
                                   "start the stream with a new checkpoint")
            closed, due = before
        lines = batch.where(F.col("item_id").isNotNull() & after(closed, "last_window")
                            & (F.col("first_window") <= F.col("last_window"))).drop("reached")
        if batch_id and batch_id % CARRY_EVERY == 0:
            lines = lines.union(waiting(spark, range(batch_id - CARRY_EVERY, batch_id))
                                .where(after(closed, "last_window")))
        commit_batch(lines, f"{root}/lines", batch_id)
        newest = batch.agg(F.max("reached")).first()[0]
        ends = [due, None if newest is None else newest - delay // dt.timedelta(microseconds=1)]
        close(spark, closed, due, max((e for e in ends if e is not None), default=None), batch_id,
              2 * batch_id)

    _foreach(timed, _kept(take), checkpoint_path, trigger=trigger)
    if trigger is None:
        spark = stream.sparkSession
        fs, lines_path = _hadoop_fs(spark, f"{root}/lines")
        if fs.exists(lines_path):
            last = max(int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(lines_path))
            if progress(spark, 2 * last + 1) is None:
                closed, due = progress(spark, 2 * last)
                close(spark, closed, due, due, last, 2 * last + 1)


def _in_time(start: Column, allowance: str) -> Column:
    """The window start of lines that arrive within the SQL interval after it, else null."""
    return F.when(F.col("recv_at") < start + F.expr(allowance), start)


def hourly_item_counts(stream: DataFrame, output_path: str, checkpoint_path: str,
                       allowance_hours: int = 2, trigger: dict | None = None) -> DataFrame:
    """Receipts per (hour of sale, item), counting lines that arrive before the
    hour's end plus the allowance; each hour is written once it closes."""
    use_utc(stream.sparkSession)
    hour = F.date_trunc("hour", F.col("sold_at"))

    def count(lines: DataFrame, closing: Column, batch_id: int) -> None:
        counts = (lines.withColumnRenamed("last_window", "window_start").where(closing)
                  .select("window_start", "item_id", "receipt_id").distinct()
                  .groupBy("window_start", "item_id")
                  .agg(F.count(F.lit(1)).cast("long").alias("n_receipts")))
        commit_batch(counts, output_path, batch_id)

    _on_closed_windows(stream, _in_time(hour, f"INTERVAL {allowance_hours + 1} HOURS"), hour,
                       dt.timedelta(hours=allowance_hours + 2), count, checkpoint_path, trigger)
    return read_committed(stream.sparkSession, output_path,
                          "window_start timestamp, item_id bigint, n_receipts bigint"
                          ).drop("batch_id")


def daily_frequent_pairs(stream: DataFrame, output_path: str, checkpoint_path: str,
                         min_support: float = 0.01, allowance_hours: int = 6,
                         trigger: dict | None = None) -> DataFrame:
    """Frequent item pairs per day of sale, each day against its receipts, emitted once
    the day's allowance has passed."""
    use_utc(stream.sparkSession)
    day = F.date_trunc("day", F.col("sold_at"))

    def mine(lines: DataFrame, closing: Column, batch_id: int) -> None:
        baskets = (lines.withColumnRenamed("last_window", "window_start").where(closing)
                   .groupBy("window_start", "receipt_id")
                   .agg(F.sort_array(F.collect_set("item_id")).alias("items")))
        mined = itemset_ops.frequent_itemsets(baskets, min_support, 2, by=["window_start"],
                                              key="receipt_id")
        pairs = mined.where(F.col("k") == 2).select(
            F.to_date("window_start").alias("day"), F.col("itemset")[0].alias("a"),
            F.col("itemset")[1].alias("b"), "freq", "support")
        commit_batch(pairs, output_path, batch_id)

    _on_closed_windows(stream, _in_time(day, f"INTERVAL {24 + allowance_hours} HOURS"), day,
                       dt.timedelta(hours=24 + allowance_hours + 1), mine, checkpoint_path, trigger)
    return read_committed(stream.sparkSession, output_path,
                          "day date, a bigint, b bigint, freq bigint, support double"
                          ).drop("batch_id")


def _weekly_baskets(lines: DataFrame, closing: Column) -> DataFrame:
    """``(window_start, receipt_id, items)`` of closing weeks. Nearly all receipts have one set of
    items that counts for the same weeks; it is built once and then repeated for each."""
    parts = (lines.repartition("receipt_id").groupBy("receipt_id", "first_window", "last_window")
             .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
             .groupBy("receipt_id")
             .agg(F.collect_list(F.struct("first_window", "last_window", "items")).alias("parts")))
    weeks = F.array_distinct(F.flatten(F.transform("parts", lambda p: F.sequence(
        p["first_window"], p["last_window"], F.expr("INTERVAL 1 DAY")))))
    counting = F.filter("parts", lambda p: F.col("window_start").between(
        p["first_window"], p["last_window"]))
    merged = F.sort_array(F.array_distinct(F.flatten(F.transform(counting, lambda p: p["items"]))))
    return (parts.select("receipt_id", "parts", F.explode(weeks).alias("window_start"))
            .where(closing)
            .select("window_start", "receipt_id", F.when(
                F.size("parts") == 1, F.col("parts")[0]["items"]).otherwise(merged).alias("items")))


def _on_closed_weeks(stream: DataFrame, handle: Callable[[DataFrame, int], None],
                     checkpoint_path: str, trigger: dict | None, allowance_days: int = 1) -> None:
    """Call ``handle(baskets, batch_id)`` with the baskets of closing seven-day windows, which
    start every UTC midnight and count lines that arrive before their end plus the allowance."""
    day = F.date_trunc("day", F.col("sold_at"))
    arrived = F.date_trunc("day", F.col("recv_at"))
    first = F.when(arrived.isNotNull(), F.greatest(
        day - F.expr("INTERVAL 6 DAYS"), arrived - F.expr(f"INTERVAL {6 + allowance_days} DAYS")))
    _on_closed_windows(stream, first, day, dt.timedelta(days=7 + allowance_days + 1),
                       lambda lines, closing, batch_id: handle(_weekly_baskets(lines, closing),
                                                               batch_id),
                       checkpoint_path, trigger)


def weekly_frequent_items(stream: DataFrame, output_path: str, checkpoint_path: str,
                          min_support: float = 0.02, trigger: dict | None = None) -> DataFrame:
    """Frequent items over seven-day windows sliding by one day; a row counts for a
    window if it arrives before the window's end plus one day."""
    use_utc(stream.sparkSession)

    def count(baskets: DataFrame, batch_id: int) -> None:
        items = support_ops.frequent_items(baskets, min_support, by=["window_start"])
        commit_batch(items.select("window_start", F.col("item").alias("item_id"),
                                  F.col("freq").cast("long"), "support"),
                     output_path, batch_id)

    _on_closed_weeks(stream, _kept(count), checkpoint_path, trigger)
    return read_committed(stream.sparkSession, output_path,
                          "window_start timestamp, item_id bigint, freq bigint, support double"
                          ).drop("batch_id")


def rules_refresh(stream: DataFrame, output_path: str, checkpoint_path: str,
                  min_support: float = 0.01, min_confidence: float = 0.3, max_level: int = 3,
                  trigger: dict | None = None) -> DataFrame:
    """Association rules re-mined for every closed seven-day window sliding by one
    day, each rule set published with its window."""
    use_utc(stream.sparkSession)

    def mine(baskets: DataFrame, batch_id: int) -> None:
        itemsets = itemset_ops.frequent_itemsets(baskets, min_support, max_level,
                                                 by=["window_start"], key="receipt_id")
        rules = rule_ops.association_rules(itemsets, min_confidence, by=["window_start"])
        commit_batch(rules, output_path, batch_id)

    _on_closed_weeks(stream, mine, checkpoint_path, trigger)
    return read_committed(
        stream.sparkSession, output_path,
        "window_start timestamp, antecedent array<bigint>, consequent array<bigint>, "
        "confidence double").drop("batch_id")


def candidate_support(stream: DataFrame, candidates: DataFrame, output_path: str,
                      checkpoint_path: str, trigger: dict | None = None) -> DataFrame:
    """Receipts holding each candidate itemset, kept current as lines arrive.

    The state is each receipt's basket so far. Each micro-batch appends the candidates
    that the baskets it changed now contain. A basket only grows, so a match stays true:
    a late line can complete one, and a match found again counts once."""
    root = output_path.rstrip("/")
    wanted = candidates.select("itemset").distinct()
    baskets = (stream.where(F.col("item_id").isNotNull()).groupBy("receipt_id")
               .agg(F.collect_set("item_id").alias("items")))

    def match(batch: DataFrame, batch_id: int) -> None:
        commit_batch(support_ops.match_itemsets(batch, wanted, basket_cols=["receipt_id"]),
                     f"{root}/matches", batch_id)

    _foreach(baskets, _kept(match), checkpoint_path, mode="update", trigger=trigger)
    matches = read_committed(stream.sparkSession, f"{root}/matches",
                             "receipt_id bigint, itemset array<bigint>")
    return (matches.select("receipt_id", "itemset").distinct()
            .groupBy("itemset").agg(F.count(F.lit(1)).cast("long").alias("freq")))


# What the jobs return once the whole input has streamed in, as DuckDB SQL over the
# receipt_lines table (see basketmine.plans.sql).

DEDUPE_RECEIPT_LINES_SQL = """
SELECT DISTINCT ON (receipt_id, line_no) receipt_id, line_no, store_id, card_id, item_id, sku,
       qty, sold_at, recv_at
FROM receipt_lines ORDER BY receipt_id, line_no, recv_at"""
RECEIPTS_TO_BASKETS_SQL = """
SELECT receipt_id, list_sort(list_distinct(list(item_id))) AS items,
       count(DISTINCT line_no)::BIGINT AS n_lines, min(sold_at) AS first_sold_at,
       max(recv_at) AS last_recv_at
FROM receipt_lines GROUP BY receipt_id"""
HOURLY_ITEM_COUNTS_SQL = """
SELECT date_trunc('hour', sold_at) AS window_start, item_id,
       count(DISTINCT receipt_id)::BIGINT AS n_receipts
FROM receipt_lines
WHERE sold_at IS NOT NULL AND item_id IS NOT NULL
  AND recv_at < date_trunc('hour', sold_at) + INTERVAL 3 HOUR
GROUP BY 1, 2"""
_DAY_ROWS = """
SELECT date_trunc('day', sold_at) AS g, receipt_id AS t, item_id AS i FROM receipt_lines
WHERE sold_at IS NOT NULL AND item_id IS NOT NULL
  AND recv_at < date_trunc('day', sold_at) + INTERVAL 30 HOUR"""
DAILY_FREQUENT_PAIRS_SQL = (
    "WITH rows AS (" + _DAY_ROWS + "),\n"
    "p AS (SELECT DISTINCT t, g, i FROM rows),\n"
    "nb AS (SELECT g, count(DISTINCT t)::DOUBLE AS n FROM rows GROUP BY g)\n"
    "SELECT x.g::DATE AS day, x.i AS a, y.i AS b, count(*)::BIGINT AS freq,\n"
    "       count(*)::DOUBLE / any_value(nb.n) AS support\n"
    "FROM p x JOIN p y ON x.g = y.g AND x.t = y.t AND x.i < y.i JOIN nb ON nb.g = x.g\n"
    "GROUP BY x.g, x.i, y.i HAVING count(*)::DOUBLE / any_value(nb.n) >= 0.01::DOUBLE")
WEEKLY_FREQUENT_ITEMS_SQL = """
WITH rows AS (
  SELECT date_trunc('day', sold_at) - to_days(d) AS window_start, receipt_id, item_id, recv_at
  FROM receipt_lines, LATERAL (SELECT unnest(range(0, 7)) AS d) w
  WHERE sold_at IS NOT NULL AND item_id IS NOT NULL),
counting AS (SELECT * FROM rows WHERE recv_at < window_start + INTERVAL 8 DAY),
n AS (SELECT window_start, count(DISTINCT receipt_id)::DOUBLE AS n FROM counting GROUP BY 1)
SELECT c.window_start, c.item_id, count(DISTINCT c.receipt_id)::BIGINT AS freq,
       count(DISTINCT c.receipt_id)::DOUBLE / any_value(n.n) AS support
FROM counting c JOIN n USING (window_start) GROUP BY c.window_start, c.item_id
HAVING count(DISTINCT c.receipt_id)::DOUBLE / any_value(n.n) >= 0.02::DOUBLE"""
CANDIDATE_SUPPORT_SQL = """
WITH b AS (SELECT receipt_id, list_distinct(list(item_id)) AS items FROM receipt_lines
           GROUP BY receipt_id),
c AS (SELECT DISTINCT list_sort(list_distinct(items)) AS itemset FROM candidate_sets
      WHERE items IS NOT NULL AND len(list_distinct(items)) > 0)
SELECT c.itemset, count(*)::BIGINT AS freq FROM b JOIN c ON list_has_all(b.items, c.itemset)
GROUP BY c.itemset"""
