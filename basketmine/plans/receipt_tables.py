"""Mining runs that write tables: itemsets and rules for later queries, a level-wise
run that resumes after a stop, a daily merge of item counts, a monthly refresh of stored
itemsets, and an audit of a stored itemset table.

Table layout of a mining run under its output folder:

- ``itemsets/k=<k>/``: frequent itemsets (Parquet, partitioned by size);
- ``rules/``: association rules above the confidence threshold;
- ``run/``: one row with ``N`` and the run's parameters.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketmine.operators import itemsets as itemset_ops
from basketmine.operators import rules as rule_ops
from basketmine.operators import support as support_ops
from basketmine.operators import vertical
from basketmine.plans import sql
from basketmine.plans.receipt_baskets import baskets, lines
from basketmine.plans.text_jobs import path_exists
from basketmine.session import materialize, maybe_broadcast, use_utc

RUN_SCHEMA = ("n long, min_support double, min_confidence double, max_level int, "
              "fingerprint long")


def input_fingerprint(baskets_df: DataFrame) -> tuple[int, int]:
    """``(N, fingerprint)`` of a basket table: an order-independent sum of basket
    hashes, so a changed input is recognized without storing it."""
    row = baskets_df.agg(F.count(F.lit(1)).alias("n"),
                         F.sum(F.xxhash64("items").cast("decimal(38,0)")).alias("h")).first()
    fingerprint = int(row["h"] or 0) % (1 << 63)
    return int(row["n"]), fingerprint


def mine_to_tables(baskets_df: DataFrame, output_path: str, min_support: float = 0.01,
                   min_confidence: float = 0.5, max_level: int = 4,
                   key: str | None = None) -> DataFrame:
    """Mine the baskets and write the itemset, rule and run tables under a new
    ``output_path``; fails if it exists. Returns the itemsets read back."""
    itemset_ops.check_thresholds(min_support, min_confidence, max_level)
    spark = baskets_df.sparkSession
    if path_exists(spark, output_path):
        raise FileExistsError(f"output folder already exists: {output_path}")
    root = output_path.rstrip("/")
    base = materialize(baskets_df)
    n, fingerprint = input_fingerprint(base)
    itemsets = materialize(itemset_ops.frequent_itemsets(base, min_support, max_level, key=key))
    itemsets.write.mode("errorifexists").partitionBy("k").parquet(f"{root}/itemsets")
    rules = rule_ops.association_rules(itemsets, min_confidence)
    rules.write.mode("errorifexists").parquet(f"{root}/rules")
    run = spark.createDataFrame([(n, float(min_support), float(min_confidence), int(max_level),
                                  fingerprint)], RUN_SCHEMA)
    run.write.mode("errorifexists").parquet(f"{root}/run")
    return read_itemset_table(spark, f"{root}/itemsets")


def read_itemset_table(spark: SparkSession, path: str) -> DataFrame:
    table = spark.read.parquet(path)
    return table.select("itemset", F.col("k").cast("int").alias("k"),
                        F.col("freq").cast("long").alias("freq"), "support")


def mine_receipts_to_tables(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                            min_confidence: float = 0.5, max_level: int = 4,
                            output_path: str | None = None) -> DataFrame:
    """Mine receipt baskets into itemset, rule and run tables."""
    from basketmine.session import scratch_path
    target = output_path or scratch_path(spark, "receipt-tables")
    return mine_to_tables(baskets(spark, data_dir), target, min_support, min_confidence,
                          max_level, key="receipt_id")


# Resumable mining.

def _committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _committed_attempt(spark: SparkSession, level_dir: str) -> str | None:
    """The first committed attempt folder of a level, if any. Attempts without a
    commit marker are the leftovers of a stopped run and are never read."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(level_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    names = sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory())
    for name in names:
        if _committed(spark, name):
            return name
    return None


class ResumableMining:
    """Level-wise mining that saves every finished level under ``output_path``.

    ``run/attempt-<id>/`` records ``N``, the thresholds and the input fingerprint; a
    restart with
    other parameters or another input is refused. Each level is written to a fresh
    attempt folder ``levels/k=<k>/attempt-<id>/``; only attempts with Spark's commit
    marker count, so a level cut off mid-write is redone. Saved levels are reused
    as they are, and the loop continues after the last complete one.
    """

    def __init__(self, spark: SparkSession, output_path: str, min_support: float,
                 max_level: int):
        itemset_ops.check_thresholds(min_support=min_support, max_level=max_level)
        self.spark = spark
        self.root = output_path.rstrip("/")
        self.min_support = float(min_support)
        self.max_level = int(max_level)

    def _check_run(self, n: int, fingerprint: int) -> None:
        attempt = _committed_attempt(self.spark, f"{self.root}/run")
        if attempt is not None:
            saved = self.spark.read.parquet(attempt).first()
            same = (saved["n"] == n and saved["fingerprint"] == fingerprint
                    and saved["min_support"] == self.min_support
                    and saved["max_level"] == self.max_level)
            if not same:
                raise ValueError(f"saved run at {self.root} has other parameters or input")
            return
        row = [(n, self.min_support, None, self.max_level, fingerprint)]
        self.spark.createDataFrame(row, RUN_SCHEMA).write.mode("errorifexists").parquet(
            f"{self.root}/run/attempt-{uuid.uuid4().hex}")

    def saved_levels(self) -> dict[int, DataFrame]:
        out = {}
        for k in range(1, self.max_level + 1):
            attempt = _committed_attempt(self.spark, f"{self.root}/levels/k={k}")
            if attempt is None:
                break
            out[k] = read_itemset_table(self.spark, attempt).withColumn("k", F.lit(k))
        return out

    def _save(self, k: int, level: DataFrame) -> DataFrame:
        path = f"{self.root}/levels/k={k}/attempt-{uuid.uuid4().hex}"
        level.write.mode("errorifexists").parquet(path)
        return read_itemset_table(self.spark, path).withColumn("k", F.lit(k))

    def run(self, baskets_df: DataFrame, key: str | None = None,
            max_new_levels: int | None = None) -> DataFrame:
        """Mine, reusing saved levels; compute at most ``max_new_levels`` new levels
        in this call (a bounded run; ``None`` runs to the end). Returns the levels
        saved so far."""
        base = materialize(baskets_df)
        n, fingerprint = input_fingerprint(base)
        self._check_run(n, fingerprint)
        saved = self.saved_levels()
        budget = [max_new_levels]

        def save(k: int, level: DataFrame) -> DataFrame | None:
            if budget[0] is not None:
                if budget[0] <= 0:
                    return None
                budget[0] -= 1
            return self._save(k, level)

        itemset_ops.frequent_itemsets(base, self.min_support, self.max_level, key=key,
                                      saved_levels=saved, on_level=save)
        return self.result()

    def result(self) -> DataFrame:
        levels = list(self.saved_levels().values())
        if not levels:
            return self.spark.createDataFrame(
                [], "itemset array<bigint>, k int, freq bigint, support double")
        return reduce(DataFrame.unionByName, levels)


def resume_mining_after_stop(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                             max_level: int = 4, output_path: str | None = None) -> DataFrame:
    """Level-wise receipt mining that saves each level and, started again, continues
    after the last complete one."""
    from basketmine.session import scratch_path
    target = output_path or scratch_path(spark, "resumable")
    job = ResumableMining(spark, target, min_support, max_level)
    return job.run(baskets(spark, data_dir), key="receipt_id")


# Daily merge of item counts.

SEEN_SCHEMA = "receipt_id bigint, item_id bigint, bucket bigint"
COUNT_SCHEMA = "item_id bigint, freq bigint"
# Receipts that are looked up together. Seen items are stored in order of receipt, and receipt
# ids rise with time, so a day's lines touch few buckets and the rest of the files is skipped.
BUCKET_RECEIPTS = 100_000


def committed_batches(spark: SparkSession, table_path: str) -> dict[str, str]:
    """The committed folder of each batch of a table that is written batch by batch."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    found = {s.getPath().getName(): _committed_attempt(spark, s.getPath().toString())
             for s in fs.listStatus(root) if s.isDirectory()}
    return {name.removeprefix("batch="): path for name, path in found.items() if path}


def batch_attempt(table_path: str, batch: str) -> str:
    """A new folder for one attempt at writing a batch."""
    return f"{table_path}/batch={batch}/attempt={uuid.uuid4().hex}"


class ItemCountStore:
    """Item counts over receipt baskets kept up to date batch by batch.

    State under ``path``: ``seen/batch=<b>/`` holds the (receipt, item) pairs first seen in
    batch ``b``, in order of receipt, plus one row with a null item for each receipt
    first seen in it; ``counts/batch=<b>/`` holds what the batch adds to the item counts,
    with the new receipts under a null item. Both are written as fresh attempts and count
    once they are committed, so any process can go on from the folder, a merge cut off
    between the two is completed, and merging a batch again changes nothing.

    Batches that wait together are merged in one pass, which leaves the same state as merging
    them one by one: ``merges/`` takes the rows of all of them, and each batch's part is then
    moved to its own folder and committed, in order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = path.rstrip("/")

    def _committed(self, table: str) -> dict[str, str]:
        return committed_batches(self.spark, f"{self.root}/{table}")

    def _attempt(self, table: str, batch: str) -> str:
        return batch_attempt(f"{self.root}/{table}", batch)

    def _read(self, table: str, schema: str, paths: list[str]) -> DataFrame:
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}")
                .parquet(*paths).drop("batch", "attempt"))

    def _commit(self, table: str, rows: DataFrame, batches: list[str]) -> None:
        """Write rows with a ``batch`` and commit each batch's part as an attempt of its own."""
        written = f"{self.root}/merges/{table}-{uuid.uuid4().hex}"
        rows.write.partitionBy("batch").parquet(written)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(written).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for batch in batches:
            part, target = path(f"{written}/batch={batch}"), path(self._attempt(table, batch))
            fs.mkdirs(target.getParent())
            # A batch that brings nothing new has no part, but is merged all the same.
            if not (fs.rename(part, target) if fs.exists(part) else fs.mkdirs(target)):
                raise OSError(f"cannot write {target}")
            fs.create(path(target, "_SUCCESS")).close()

    def merge(self, batch: str, rows: DataFrame) -> None:
        """Merge one batch of receipt rows (``receipt_id``, ``item_id``)."""
        self.merge_all([batch], rows.withColumn("batch", F.lit(batch)))

    def merge_all(self, batches: list[str], rows: DataFrame) -> None:
        """Merge several batches of receipt rows (``receipt_id``, ``item_id``, ``batch``), named
        in order. What more than one of them brings counts for the first."""
        counted, seen = self._committed("counts"), self._committed("seen")
        waiting = [batch for batch in batches if batch not in counted]
        if not waiting:
            return
        if new := [batch for batch in waiting if batch not in seen]:
            # Receipt markers carry a null item, so one anti-join on (receipt, item)
            # finds both the new pairs and the new receipts.
            arrived = (rows.where(F.col("batch").isin(new)).select("batch", "receipt_id", F.explode(
                F.array(F.col("item_id"), F.lit(None).cast("long"))).alias("item_id"))
                .groupBy("receipt_id", "item_id").agg(F.min("batch").alias("batch"))
                .withColumn("bucket", F.floor(F.col("receipt_id") / BUCKET_RECEIPTS)))
            if seen:
                touched = [r["bucket"] for r in arrived.select("bucket").distinct().collect()]
                earlier = (self._read("seen", SEEN_SCHEMA, list(seen.values()))
                           .where(F.col("bucket").isin(touched)))
                arrived = arrived.join(earlier, (arrived["receipt_id"] == earlier["receipt_id"])
                                       & arrived["item_id"].eqNullSafe(earlier["item_id"]),
                                       "left_anti")
            self._commit("seen", arrived.repartitionByRange("batch", "receipt_id"), new)
            seen = self._committed("seen")
        pairs = (self.spark.read.schema(f"{SEEN_SCHEMA}, batch string")
                 .option("basePath", f"{self.root}/seen").parquet(*[seen[b] for b in waiting]))
        self._commit("counts", pairs.groupBy("batch", "item_id")
                     .agg(F.count(F.lit(1)).alias("freq")).repartition("batch"), waiting)

    def baskets(self, last_batch: str) -> DataFrame:
        """``(receipt_id, items)`` of all receipts as of the end of a merged batch."""
        paths = [path for batch, path in self._committed("seen").items() if batch <= last_batch]
        return (self._read("seen", SEEN_SCHEMA, paths).groupBy("receipt_id")
                .agg(F.array_sort(F.collect_list("item_id")).alias("items")))

    def touched(self, batch: str) -> tuple[DataFrame, DataFrame]:
        """The baskets that a merged batch made or changed: as they are after it, and those of
        them that were there before as they were. Other receipts are not read but for those
        stored next to them."""
        seen = self._committed("seen")
        new = self._read("seen", SEEN_SCHEMA, [seen[batch]])
        buckets = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        old = new.limit(0)
        if earlier := [path for b, path in seen.items() if b < batch]:
            old = (self._read("seen", SEEN_SCHEMA, earlier).where(F.col("bucket").isin(buckets))
                   .join(new.select("receipt_id").distinct(), "receipt_id", "left_semi")
                   .select(new.columns))
        before, after = (rows.groupBy("receipt_id").agg(F.array_sort(F.collect_list("item_id"))
                         .alias("items")) for rows in (old, new.union(old)))
        return materialize(after), materialize(before)

    def counts(self, include_total: bool = False, last_batch: str | None = None) -> DataFrame | None:
        paths = [path for batch, path in self._committed("counts").items()
                 if last_batch is None or batch <= last_batch]
        if not paths:
            return None
        table = (self._read("counts", COUNT_SCHEMA, paths)
                 .groupBy("item_id").agg(F.sum("freq").alias("freq")))
        return table if include_total else table.where(F.col("item_id").isNotNull())

    def n_receipts(self) -> int:
        table = self.counts(include_total=True)
        if table is None:
            return 0
        row = table.where(F.col("item_id").isNull()).first()
        return int(row["freq"]) if row else 0

    def supports(self) -> DataFrame:
        counts = self.counts()
        if counts is None:
            return self.spark.createDataFrame([], "item_id bigint, freq bigint, support double")
        n = self.n_receipts()
        return counts.select("item_id", "freq",
                             (F.col("freq").cast("double") / F.lit(float(n))).alias("support"))


def incremental_item_support(rows: DataFrame, state_path: str) -> DataFrame:
    """Merge receipt rows into the item-count store, each UTC arrival date as a batch, in date
    order, and return the final supports."""
    spark = rows.sparkSession
    use_utc(spark)
    dated = rows.select("receipt_id", "item_id", F.to_date("recv_at").cast("string").alias("batch"))
    # One value per arrival date: the batches to merge, in order.
    dates = [r["batch"] for r in dated.where("batch IS NOT NULL").select("batch").distinct()
             .orderBy("batch").collect()]
    store = ItemCountStore(spark, state_path)
    store.merge_all(dates, dated)
    return store.supports()


def incremental_item_support_merge(spark: SparkSession, data_dir: str,
                                   state_path: str | None = None) -> DataFrame:
    """Item supports after merging each arrival day's receipt lines."""
    from basketmine.session import scratch_path
    target = state_path or scratch_path(spark, "item-counts")
    return incremental_item_support(lines(spark, data_dir), target)


# Monthly refresh of frequent itemsets.

CHANGE_SCHEMA = "month date, itemset array<bigint>, change string, freq bigint, support double"


class FrequentItemsetStore:
    """Frequent itemsets of all receipts so far, brought up to date batch by batch.

    Besides the frequent itemsets, the store keeps the counts of their negative border: the
    itemsets that are not frequent although all their subsets are. Nothing beyond the border
    can become frequent before a part of it does. So a batch is merged by adding what changes
    in the receipts that it touches, and only when an itemset of the border has become frequent
    are the new candidates behind it counted over all receipts.

    State under ``path``: ``lines/`` holds the receipts' items (see :class:`ItemCountStore`),
    ``itemsets/batch=<b>/`` the counts of all tracked itemsets after batch ``b``, and
    ``changes/batch=<b>/`` what became frequent or stopped being so with it. Batches are named
    by date and merged in order. A batch is done once its changes are committed; until then any
    process can take up the merge, and after that merging it again changes nothing.

    ``min_support`` must be above zero, as the border of a zero threshold has no end.
    """

    def __init__(self, spark: SparkSession, path: str, min_support: float, max_level: int):
        itemset_ops.check_thresholds(min_support=min_support, max_level=max_level)
        if min_support == 0:
            raise ValueError("min_support must be above 0")
        self.spark = spark
        self.root = path.rstrip("/")
        self.receipts = ItemCountStore(spark, f"{self.root}/lines")
        self.min_support, self.max_level = min_support, max_level

    def _frequent(self, tracked: DataFrame) -> DataFrame:
        return tracked.where(F.col("support") >= F.lit(float(self.min_support)))

    def _tracked(self, before: str | None = None) -> DataFrame | None:
        stored = committed_batches(self.spark, f"{self.root}/itemsets")
        batches = [b for b in stored if before is None or b < before]
        return self.spark.read.parquet(stored[max(batches)]) if batches else None

    def itemsets(self, before: str | None = None) -> DataFrame | None:
        """The itemsets that are frequent now, or were before a batch; None without any batch."""
        tracked = self._tracked(before)
        return None if tracked is None else self._frequent(tracked)

    def _within_border(self, itemsets: DataFrame, smaller: DataFrame) -> DataFrame:
        """The itemsets whose subsets with one item less are all among the smaller ones."""
        subsets = itemsets.select("itemset", F.explode(F.transform(
            "itemset", lambda item: F.array_remove("itemset", item))).alias("subset"))
        return (subsets.join(maybe_broadcast(smaller.select(F.col("itemset").alias("subset"))),
                             "subset", "left_semi")
                .groupBy("itemset").count().where(F.col("count") == F.size("itemset"))
                .select("itemset"))

    def _count(self, batch: str) -> DataFrame:
        """Counts of the frequent itemsets and their border after a batch."""
        counts = self.receipts.counts(include_total=True, last_batch=batch)
        receipts = counts.where(F.col("item_id").isNull()).first()
        n = receipts["freq"] if receipts else 1

        def with_support(table: DataFrame) -> DataFrame:
            return table.select(
                "itemset", F.size("itemset").alias("k"), F.col("freq").cast("long").alias("freq"),
                (F.col("freq").cast("double") / F.lit(float(n))).alias("support"))

        levels = [materialize(with_support(counts.where(F.col("item_id").isNotNull()).select(
            F.array("item_id").alias("itemset"), "freq")))]
        old, known = self._tracked(batch), levels[0].limit(0)
        if old is not None:
            old = old.where("k > 1")
            after, before = (vertical.itemset_counts(part, old).withColumnRenamed("freq", name)
                             for part, name in zip(self.receipts.touched(batch), ("gained", "lost")))
            known = materialize(with_support(old.join(after, "itemset").join(before, "itemset").select(
                "itemset", (F.col("freq") + F.col("gained") - F.col("lost")).alias("freq"))))
        for k in range(2, self.max_level + 1):
            smaller = self._frequent(levels[-1])
            candidates = materialize(self._within_border(
                vertical.extended_itemsets(smaller), smaller))
            tracked = candidates
            if old is not None:
                # Itemsets that were frequent stay for this batch, to tell how they left.
                tracked = candidates.union(self._frequent(old).select("itemset"))
            level = known.where(F.col("k") == k).join(tracked, "itemset", "left_semi")
            new = materialize(candidates.join(known, "itemset", "left_anti"))
            if not new.isEmpty():
                level = level.unionByName(with_support(vertical.itemset_counts(
                    self.receipts.baskets(batch), new)))
            levels.append(materialize(level))
        return reduce(DataFrame.unionByName, levels)

    def merge(self, batch: str, rows: DataFrame) -> None:
        """Merge one batch of receipt rows (``receipt_id``, ``item_id``)."""
        if batch in committed_batches(self.spark, f"{self.root}/changes"):
            return
        self.receipts.merge(batch, rows)
        if batch not in committed_batches(self.spark, f"{self.root}/itemsets"):
            self._count(batch).write.parquet(batch_attempt(f"{self.root}/itemsets", batch))
        stored = committed_batches(self.spark, f"{self.root}/itemsets")
        tracked, before = self.spark.read.parquet(stored[batch]), self.itemsets(batch)
        now = self._frequent(tracked)
        changed = now.withColumn("change", F.lit("entered"))
        if before is not None:
            left = tracked.join(before.join(now, "itemset", "left_anti"), "itemset", "left_semi")
            changed = changed.join(before, "itemset", "left_anti").unionByName(
                left.withColumn("change", F.lit("left")))
        (changed.select(F.lit(batch).cast("date").alias("month"), "itemset", "change", "freq",
                        "support")
         .write.parquet(batch_attempt(f"{self.root}/changes", batch)))

    def changes(self) -> DataFrame:
        """What every batch changed."""
        paths = committed_batches(self.spark, f"{self.root}/changes").values()
        if not paths:
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        return (self.spark.read.schema(CHANGE_SCHEMA).option("basePath", f"{self.root}/changes")
                .parquet(*paths).drop("batch", "attempt"))


def refresh_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                              max_level: int = 4, state_path: str | None = None) -> DataFrame:
    """Merge the receipt lines of each month of arrival into the stored frequent itemsets and
    return which itemsets became frequent or stopped being so, month by month."""
    from basketmine.session import scratch_path
    use_utc(spark)
    store = FrequentItemsetStore(spark, state_path or scratch_path(spark, "frequent-itemsets"),
                                 min_support, max_level)
    rows = lines(spark, data_dir).withColumn(
        "_month", F.trunc(F.to_date("recv_at"), "month").cast("string"))
    # One value per month of arrival.
    months = [r["_month"] for r in rows.select("_month").distinct().orderBy("_month").collect()]
    for month in months:
        store.merge(month, rows.where(F.col("_month") == month))
    return store.changes()


# Audit of a stored itemset table.

def audit_itemsets(baskets_df: DataFrame, stored: DataFrame, min_support: float,
                   max_level: int) -> DataFrame:
    """Every disagreement between a stored itemset table and the baskets.

    Stored itemsets are recounted by direct containment; a row is reported when the
    stored frequency differs, or the stored support is off by more than 1e-12
    relative. Frequent itemsets missing from the table are found by mining the baskets
    again and reported with a null stored frequency."""
    base = materialize(baskets_df.select("items"))
    n = base.count()
    table = materialize(stored.select("itemset", "freq", "support"))
    recount = materialize(support_ops.itemset_support(base, table.select("itemset"))
                          .select("itemset", F.col("freq").alias("true_freq")))
    true_support = F.col("true_freq").cast("double") / F.lit(float(n) if n else float("nan"))
    checked = (table.join(recount, "itemset", "left")
               .withColumn("true_freq", F.coalesce("true_freq", F.lit(0)).cast("long")))
    wrong = checked.where(
        (F.col("freq") != F.col("true_freq"))
        | (F.abs(F.col("support") - true_support) > F.lit(1e-12) * F.abs(true_support))
        | F.col("support").isNull())
    expected = itemset_ops.frequent_itemsets(base, min_support, max_level)
    missing = (expected.join(table, "itemset", "left_anti")
               .select("itemset", F.lit(None).cast("long").alias("freq"),
                       F.col("freq").cast("long").alias("true_freq")))
    return (wrong.select("itemset", F.col("freq").cast("long").alias("stored_freq"),
                         "true_freq")
            .unionByName(missing.withColumnRenamed("freq", "stored_freq")))


# What the jobs return, as DuckDB SQL over the tables (see basketmine.plans.sql).

MINE_RECEIPTS_TO_TABLES_SQL = sql.itemsets_sql(sql.RECEIPT_PAIRS, sql.RECEIPT_TOTALS, 0.01, 4)

_MONTH = "date_trunc('month', recv_at AT TIME ZONE 'UTC')::DATE"
_MONTHLY_ITEMSETS = sql.itemsets_sql(
    "SELECT DISTINCT g, receipt_id AS t, item_id AS i FROM so_far WHERE item_id IS NOT NULL",
    "SELECT g, count(DISTINCT receipt_id)::DOUBLE AS n FROM so_far GROUP BY g", 0.01, 4,
    prefix=[("months", f"SELECT DISTINCT {_MONTH} AS g FROM receipt_lines"),
            ("so_far", f"SELECT g, receipt_id, item_id FROM receipt_lines JOIN months "
                       f"ON {_MONTH} <= g")], group="month")
REFRESH_FREQUENT_ITEMSETS_SQL = f"""
WITH f AS MATERIALIZED ({_MONTHLY_ITEMSETS}),
months AS (SELECT {_MONTH} AS g, lag({_MONTH}) OVER (ORDER BY {_MONTH}) AS before
           FROM receipt_lines GROUP BY {_MONTH}),
b AS (SELECT g, receipt_id, list_distinct(list(item_id)) AS items
      FROM receipt_lines JOIN months ON {_MONTH} <= g GROUP BY g, receipt_id),
gone AS (SELECT m.g, f.itemset FROM f JOIN months m ON m.before = f.month
         WHERE NOT EXISTS (SELECT 1 FROM f now WHERE now.month = m.g AND now.itemset = f.itemset))
SELECT f.month, itemset, 'entered' AS change, freq, support FROM f JOIN months m ON m.g = f.month
WHERE NOT EXISTS (SELECT 1 FROM f old WHERE old.month = m.before AND old.itemset = f.itemset)
UNION ALL
SELECT g, itemset, 'left', count(*) FILTER (WHERE list_has_all(items, itemset))::BIGINT AS n,
       n::DOUBLE / count(*)::DOUBLE
FROM gone JOIN b USING (g) GROUP BY g, itemset"""
