"""Session helpers: building a session, the shared checkpoint folder, materializing
intermediate tables and choosing between broadcast and shuffle joins."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size of a table that joins may broadcast. Frequent-itemset tables are bounded by
# mean basket width / min_support rather than by the number of baskets, but a dense basket
# set at a low threshold can still exceed it; then the join shuffles and adaptive execution
# splits skewed keys.
BROADCAST_BYTES_CONF = "spark.basketmine.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20


def get_spark(app_name: str = "basketmine", master: str | None = None,
              shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session or build one with settings the miner relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: calendar days, hours and months of sale and
    arrival are UTC ones, whatever zone the session was started with."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by the session; set a fresh local one only when
    the session names none (single-machine runs and tests)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketmine-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared checkpoint folder, for
    jobs that write reports and read them back."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/scratch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Run the plan once and cut its lineage with a reliable checkpoint, so that a
    lost executor re-reads the saved table instead of recomputing every level."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def persist(df: DataFrame) -> DataFrame:
    """Keep a table that is read more than once; lost blocks are recomputed."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def table_bytes(df: DataFrame) -> int:
    """Size of the table's values as text, a fair measure of its size in memory."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's measured size is within the broadcast limit."""
    value = df.sparkSession.conf.get(BROADCAST_BYTES_CONF, None)
    return table_bytes(df) <= (int(value) if value else DEFAULT_BROADCAST_BYTES)


def maybe_broadcast(df: DataFrame) -> DataFrame:
    """Hint a broadcast when the table fits; beyond the limit the join shuffles. The size is
    measured, so call this on materialized or persisted tables."""
    return F.broadcast(df) if fits_broadcast(df) else df
