"""Packing of tokenized documents into sequences of one length with little padding.

Documents longer than a sequence are cut at multiples of its length, so only their last
pieces need company. Minimum bin slack fills the rest: for each window a subset-sum search
over a bitset finds the multiset of remaining piece lengths that comes closest to the
capacity, and the choice is repeated as often as the lengths last. The search needs only
how many pieces there are of each length, a table no longer than the sequence, so it is
the same small work for any corpus. Every piece then finds its place from its rank among
the pieces of its length.

A null or empty text is one piece with the end token alone. Repeated rows are packed one
by one. Only the id and the text are read, so other columns do not matter.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketmine.session import materialize

SEQUENCE_TOKENS = 2048
# The split that byte-level BPE vocabularies of this kind are made for.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _encoding(vocabulary: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level BPE vocabulary. Such files write each
    byte as a printable character: itself, or the next free one from U+0100."""
    spec = json.loads(vocabulary)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


def token_pieces(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                 text_col: str = "text", capacity: int = SEQUENCE_TOKENS,
                 end_id: int = 1) -> DataFrame:
    """Tokens of every document and the end token, cut into pieces of at most ``capacity``:
    id, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian 32-bit numbers)."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                row, start, length, total, ids = [], [], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    tokens = np.append(encoding.encode_to_numpy(text, allowed_special="all"),
                                       end_id).astype("<u4")
                    for at in range(0, len(tokens), capacity):
                        piece = tokens[at:at + capacity]
                        row.append(i)
                        start.append(at)
                        length.append(len(piece))
                        total.append(len(tokens))
                        ids.append(piece.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row, pa.int64())), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(total, pa.int64()),
                     pa.array(ids, pa.binary())],
                    ["id", "start", "length", "doc_tokens", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {id_type}, start long, length long, doc_tokens long, ids binary"
    ).withColumnRenamed("id", id_col)


def _closest(left: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of the remaining lengths whose sum is closest to ``room`` from below."""
    reached, steps = 1, []
    for length in sorted((x for x in left if x <= room and left[x]), reverse=True):
        copies, part = min(left[length], room // length), 1
        while copies:
            part = min(part, copies)
            new = (reached << (length * part)) & ((2 << room) - 1) & ~reached
            if new:
                steps.append((length, part, new))
                reached |= new
            copies -= part
            part *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, part, new in reversed(steps):
        if new >> total & 1:
            chosen[length] = chosen.get(length, 0) + part
            total -= length * part
    return chosen


def fill_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Lay out all pieces, given how many there are of each length. Each row says that
    pieces of a length from a rank on go, ``copies`` to a sequence, to consecutive sequences
    from one on, at an offset: (length, rank, copies, sequence, offset)."""
    left, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    for longest in sorted(counts, reverse=True):
        while left[longest]:
            left[longest] -= 1
            chosen = _closest(left, capacity - longest)
            left[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            times = min(left[x] // n for x, n in chosen.items())
            offset = 0
            for length, copies in sorted(chosen.items(), reverse=True):
                rows.append((length, used[length], copies, sequence, offset))
                used[length] += copies * times
                left[length] -= copies * times
                offset += copies * length
            sequence += times
    return rows


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most
    ``capacity``."""
    kept = materialize(pieces.withColumn("_task", F.spark_partition_id()))
    by_task = kept.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    base = by_task.select("length", "_task",
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    counts = {r["length"]: r["n"]
              for r in by_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    layout = np.array(sorted(fill_windows(counts, capacity)), np.int64).reshape(-1, 5)
    within = Window.partitionBy("length", "_task").orderBy(
        *[c for c in pieces.columns if c != "length"])
    ranked = (kept.withColumn("_rank", F.row_number().over(within) - 1)
              .join(base, ["length", "_task"])
              .select(*pieces.columns, (F.col("_rank") + F.col("_base")).alias("_rank")))
    length_at, keys = pieces.columns.index("length"), layout[:, 0] << 48 | layout[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (length_at, len(batch.columns) - 1))
            _, first, copies, sequence, offset = layout[
                np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            turn, seat = np.divmod(rank - first, copies)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + turn), pa.array(offset + seat * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
