"""Compression of vectors to one byte per part, in integers throughout.

Components become integers, and every vector is cut into equal parts. Each part position has a
codebook; a vector is stored as the number of the nearest entry for each of its parts. The
first vectors by id start the codebooks, and a few rounds of assigning parts and averaging
improve them.

Distances are compared after a Walsh-Hadamard transform, which multiplies every squared
distance by the padded part length. The transform gathers most of a part's energy in the
coefficients of low sequency, so the differences are summed in that order and entries drop
out as soon as their sum exceeds the distance of a likely match. The winner is exact.

Tasks get only the codebooks, which do not grow with the data, and report one sum per entry.

Rows with a null vector, or null or non-finite components, are left out. Missing components of
shorter vectors, and those that fill up the last part, count as zero. Components are held to
2**24 on either side, so that sums stay exact. Repeated rows are coded one by one; among equal
ids, smaller vectors start the codebooks first, and null ids come last. Only the id, the
vector and the label are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.session import materialize, maybe_broadcast

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
LARGEST = 1 << 24
_BLOCK = 2048


def transform(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, padded with zeros to a power of two, with the
    coefficients in order of sequency (how often the sign of their pattern changes)."""
    width = 1 << max(parts.shape[-1] - 1, 0).bit_length()
    done = np.zeros((*parts.shape[:-1], width), np.int64)
    done[..., :parts.shape[-1]] = parts
    half = 1
    while half < width:
        pairs = done.reshape(*done.shape[:-1], -1, 2, half)
        left, right = pairs[..., 0, :], pairs[..., 1, :]
        done = np.stack([left + right, left - right], axis=-2).reshape(done.shape)
        half *= 2
    place = np.arange(width)
    signs = np.array([[(i & j).bit_count() & 1 for j in range(width)] for i in place])
    return done[..., np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of several, and the squared distance. Both are
    transformed."""
    sums = (parts[:, :1] - entries[:, 0]) ** 2
    likely = entries[sums.argmin(axis=1)]
    limit = ((parts - likely) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[row, entry]
    for i in range(1, parts.shape[1]):
        sums += (parts[row, i] - entries[entry, i]) ** 2
        left = sums <= limit[row]
        row, entry, sums = row[left], entry[left], sums[left]
    best = np.full(len(parts), np.iinfo(np.int64).max)
    np.minimum.at(best, row, sums)
    hit = np.flatnonzero(sums == best[row])
    hit = hit[np.append(True, np.diff(row[hit]) > 0)[:len(hit)]]
    return entry[hit], best // parts.shape[1]


def code_parts(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances of every part of ``vectors`` (rows, parts, width)."""
    codes = np.zeros(vectors.shape[:2], np.int64)
    errors = np.zeros_like(codes)
    books = transform(codebooks)
    for first in range(0, len(vectors), _BLOCK):
        some = slice(first, first + _BLOCK)
        block = transform(vectors[some])
        for part, entries in enumerate(books):
            codes[some, part], errors[some, part] = nearest(block[:, part], entries)
    return codes, errors


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Whole components as (rows, parts, width of a part), filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), PARTS * width), np.int64)
    matrix[np.arange(PARTS * width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix.reshape(-1, PARTS, width)


def _improve(whole: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean, rounded down, of the parts that it is nearest to."""
    width = codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((codebooks.shape[0] * codebooks.shape[1], width + 1), np.int64)
        for batch in batches:
            parts = _matrix(batch.column(0), width)
            codes, _ = code_parts(parts, codebooks)
            place = (codes + np.arange(PARTS) * codebooks.shape[1]).ravel()
            order = np.argsort(place, kind="stable")
            rows = np.insert(parts.reshape(-1, width), 0, 1, axis=1)[order]
            used, first = np.unique(place[order], return_index=True)
            if len(used):
                sums[used] += np.add.reduceat(rows, first)
        entry, component = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(entry), pa.array(component), pa.array(sums[entry, component])],
            ["entry", "component", "total"])

    totals = np.zeros((codebooks.shape[0] * codebooks.shape[1], width + 1), np.int64)
    for row in (whole.select("x").mapInArrow(run, "entry long, component long, total long")
                .groupBy("entry", "component").agg(F.sum("total").alias("total")).collect()):
        totals[row["entry"], row["component"]] = row["total"]
    used = totals[:, 0] > 0
    better = codebooks.reshape(-1, width).copy()
    better[used] = totals[used, 1:] // totals[used, :1]
    return better.reshape(codebooks.shape)


def codebooks_text(codebooks: np.ndarray, n_components: int) -> str:
    """All components by part, entry and position, with commas between. Components that only
    fill up the last part are left out."""
    width = codebooks.shape[2]
    return ",".join(str(x) for part, entries in enumerate(codebooks)
                    for x in entries[:, :max(0, n_components - part * width)].ravel())


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> tuple[DataFrame, np.ndarray, int]:
    """The code of every vector, the codebooks (parts, entries, width) and how many components
    the longest vector has. Rows have the id, ``label``, ``code`` (two hex digits for each
    part) and ``error``, the squared distance to what the code stands for."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.where(finite).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"),
        F.transform(x, lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(
            v * F.lit(float(SCALE))))).cast("long")).alias("x"))
    n_components = whole.agg(F.max(F.size("x"))).first()[0] or 0
    width = max(1, -(-n_components // PARTS))
    first = whole.orderBy(F.asc_nulls_last("id"), "x").select("x").limit(ENTRIES).collect()
    codebooks = _matrix(pa.array([row["x"] for row in first], pa.list_(pa.int64())), width)
    codebooks = codebooks.transpose(1, 0, 2)
    for _ in range(ROUNDS if first else 0):
        codebooks = _improve(whole, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = code_parts(_matrix(batch.column(2), width), codebooks)
            text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(text, pa.string()),
                 pa.array(errors.sum(axis=1))], ["id", "label", "code", "error"])

    types = {name: vectors.schema[name].dataType.simpleString() for name in (id_col, label_col)}
    coded = whole.mapInArrow(
        run, f"id {types[id_col]}, label {types[label_col]}, code string, error long")
    return coded.withColumnRenamed("id", id_col), codebooks, n_components


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``, the errors of all rows with the same label; nulls are one label."""
    coded = materialize(coded)
    sums = materialize(coded.groupBy(F.col("label").alias("_label"))
                       .agg(F.try_sum("error").alias("label_error")))
    return coded.join(maybe_broadcast(sums), F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def codebooks_digest(codebooks: np.ndarray, n_components: int) -> str:
    return hashlib.sha256(codebooks_text(codebooks, n_components).encode()).hexdigest()
