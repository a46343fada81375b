"""Helpers for work on groups that may be very large: connected components of a link
table, division of large groups into pairs of blocks, and reading groups from sorted
batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.session import materialize, maybe_broadcast

# Tasks over which the links of one id are dealt out.
SALTS = 32


def _lookup(pairs: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Add ``least`` from a table with one row per key, or null. The pairs of one key are
    dealt out over ``SALTS`` tasks, as very many may share it."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    return (pairs.withColumn("_salt", F.pmod(F.xxhash64("id", "to"), F.lit(SALTS)).cast("int"))
            .join(table.select(key, "least", salts), [key, "_salt"], "left").drop("_salt"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id that is not the smallest of its component, from a
    table of links ``(a, b)``.

    Each round points the larger neighbours of every id at its smallest one, then does the
    same for the smaller neighbours, until every id points at the smallest id it can reach.
    The number of rounds grows with the logarithm of the longest chain. Only ids in the
    middle of a chain, and ids with several smaller neighbours, are looked up, and their
    links are spread over tasks."""
    high, low = F.greatest("a", "b"), F.least("a", "b")
    pairs = materialize(links.select(high.alias("id"), low.alias("to"))
                        .where("id != to").distinct())
    state = None
    while True:
        middle = (pairs.union(pairs.select("to", "id")).groupBy(F.col("id").alias("to"))
                  .agg(F.min("to").alias("least"), F.max("to").alias("_most"))
                  .where("least < to and to < _most"))
        large = _lookup(pairs, middle, "to").select("id", F.coalesce("least", "to").alias("to"))
        forked = (large.groupBy("id").agg(F.min("to").alias("least"), F.max("to").alias("_most"))
                  .where("least < _most"))
        pairs = materialize(
            _lookup(large, forked, "id").withColumn("least", F.coalesce("least", "to"))
            .select(F.explode(F.array(
                F.struct(F.col("id"), F.col("least").alias("to")),
                F.struct(F.col("to").alias("id"), F.col("least").alias("to")))).alias("p"))
            .select("p.*").where("id != to").distinct())
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "to")),
                        F.sum(F.xxhash64("to", "id") % 1_000_003)).first()
        if now == state:
            return pairs.withColumnRenamed("to", "component")
        state = now


def block_pairs(members: DataFrame, key: str, id_col: str, block_rows: int) -> DataFrame:
    """Divide groups of more than ``block_rows`` rows into blocks and give every pair of
    blocks, as ``left`` and ``right``, the rows of both. Smaller groups are one block, 0.
    Rows get their own ``block``."""
    large = maybe_broadcast(materialize(
        members.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > block_rows)
        .select("_key", F.ceil(F.col("_n") / block_rows).cast("int").alias("_blocks"))))
    blocks = F.coalesce("_blocks", F.lit(1))
    return (members.join(large, F.col(key) == F.col("_key"), "left")
            .withColumn("block", F.pmod(F.xxhash64(id_col), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("left", F.least("block", "_other"))
            .withColumn("right", F.greatest("block", "_other"))
            .drop("_key", "_blocks", "_other"))


def whole_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.RecordBatch]:
    """Groups of rows that agree in the first ``n_keys`` integer columns, from batches sorted
    by them; a group may span batches."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(n_keys)])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        if rest and any(rest[-1].column(i)[-1].as_py() != keys[i, 0] for i in range(n_keys)):
            yield pa.Table.from_batches(rest).combine_chunks().to_batches()[0]
            rest = []
        bounds = [0, *cuts.tolist(), len(batch)]
        for first, last in zip(bounds[:-2], bounds[1:-1]):
            if rest:
                yield pa.Table.from_batches(
                    [*rest, batch.slice(first, last - first)]).combine_chunks().to_batches()[0]
                rest = []
            else:
                yield batch.slice(first, last - first)
        rest.append(batch.slice(bounds[-2]))
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks().to_batches()[0]


def merge_labels(label: np.ndarray, linked: np.ndarray) -> None:
    """Give all rows that share a label with a linked row the smallest of those labels."""
    own = np.unique(label[linked])
    if len(own) > 1:
        label[np.isin(label, own)] = own[0]
