"""Near-duplicate embeddings by p-stable hashing for Euclidean distance.

Normalized vectors are projected on random Gaussian directions; each projection is shifted
and quantized, and a few of them together name the vector's bucket in one table. Vectors at a
small angle share a bucket in at least one of several tables almost surely. Inside a bucket
the cosine of every pair is computed in double precision, so no link below the threshold is
reported.

Equal vectors are one class with a weight, so copies cost one row each. Buckets are compared
in pairs of blocks when they are large, and a pair that meets in several tables counts in the
first one, so tasks report one row per vector instead of pairs.

Only vectors with the same group value are compared. Vectors that are null, zero or hold
null or non-finite components, and rows with a null group or id, link with nothing. Missing
components of a shorter vector count as zero. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.llm.groups import block_pairs, connected_components, merge_labels, whole_groups
from basketmine.llm.words import mix
from basketmine.session import materialize

TABLES, PROJECTIONS, WIDTH, SEED = 24, 9, 2.0, 20_26
BLOCK_VECTORS = 2000


def finite_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows without null or non-finite components, and their vectors as one matrix,
    filled up with zeros."""
    offsets = column.offsets.to_numpy()
    values = column.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    lengths = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), -1)
    width = max(int(lengths.max(initial=0)), 1)
    at = np.minimum(offsets[:-1, None] + np.arange(width), max(len(values) - 1, 0))
    inside = np.arange(width) < lengths[:, None]
    matrix = np.where(inside, values[at] if len(values) else 0.0, 0.0)
    rows = np.flatnonzero((lengths >= 0) & np.isfinite(matrix).all(axis=1))
    return rows, matrix[rows]


def bucket_hashes(unit: np.ndarray) -> np.ndarray:
    """Bucket of every normalized vector in every table. The projections come from a fixed
    seed, direction by direction, so every task uses the same ones."""
    draw = np.random.default_rng(SEED)
    shift = draw.uniform(0, WIDTH, TABLES * PROJECTIONS)
    directions = draw.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    cells = np.floor((unit @ directions + shift) / WIDTH).astype(np.int64).view(np.uint64)
    state = np.zeros((len(unit), TABLES), np.uint64)
    for i in range(PROJECTIONS):
        state = mix(state * np.uint64(0xD1342543DE82EF95) + cells[:, i::PROJECTIONS])
    return state.view(np.int64)


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns id, group, vector to the class's vector, in bytes, and its buckets."""
    for batch in batches:
        rows, matrix = finite_vectors(batch.column(2))
        length = np.linalg.norm(matrix, axis=1)
        rows, matrix, length = rows[length > 0], matrix[length > 0], length[length > 0]
        if not len(rows):
            continue
        unit = matrix / length[:, None]
        take = pa.array(rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(take), batch.column(1).take(take),
             pa.array([np.trim_zeros(v, "b").tobytes() for v in unit + 0.0], pa.binary()),
             pa.array(list(bucket_hashes(unit)), pa.list_(pa.int64()))],
            ["id", "group", "unit", "buckets"])


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Count the links of each vector of a pair of blocks. Columns: bucket, left, right,
    block, table, id, weight, unit, buckets, sorted by the first three and the id."""
    for group in whole_groups(batches, 3):
        if len(group) < 2:
            continue
        left, right, table = (group.column(i)[0].as_py() for i in (1, 2, 4))
        block, weight = (group.column(i).to_numpy() for i in (3, 6))
        vectors = [np.frombuffer(v, np.float64) for v in group.column(7).to_pylist()]
        matrix = np.zeros((len(vectors), max(map(len, vectors))))
        for row, vector in zip(matrix, vectors):
            row[:len(vector)] = vector
        buckets = group.column(8).flatten().to_numpy().reshape(len(vectors), -1)
        links, label = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
        ours, theirs = np.flatnonzero(block == left), np.flatnonzero(block == right)
        for first in range(0, len(ours), 256):
            some = ours[first:first + 256]
            near_row, near_column = np.nonzero(matrix[some] @ matrix[theirs].T >= cosine)
            a, b = some[near_row], theirs[near_column]
            keep = a != b if left != right else a < b
            a, b = a[keep], b[keep]
            if table:
                new = np.ones(len(a), bool)
                for at in range(0, len(a), 1 << 16):
                    part = slice(at, at + (1 << 16))
                    new[part] = ~(buckets[a[part], :table] == buckets[b[part], :table]).any(axis=1)
                a, b = a[new], b[new]
            links += (np.bincount(a, weight[b], len(links))
                      + np.bincount(b, weight[a], len(links))).astype(np.int64)
            for i in np.unique(a):
                merge_labels(label, np.append(b[a == i], i))
        found = np.flatnonzero(links)
        if len(found):
            ids = group.column(5)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(found)), ids.take(pa.array(label[found])),
                 pa.array(links[found])], ["a", "b", "links"])


def near_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors at this cosine or above) and
    ``component``, the smallest id that can be reached over links."""
    id_type = vectors.schema[id_col].dataType.simpleString()
    group_type = vectors.schema[group_col].dataType.simpleString()
    hashed = materialize(
        vectors.where(F.col(id_col).isNotNull() & F.col(group_col).isNotNull())
        .select(id_col, group_col, F.col(vector_col).cast("array<double>"))
        .mapInArrow(_hash, f"id {id_type}, group {group_type}, unit binary, buckets array<long>"))
    classes = materialize(hashed.groupBy("group", "unit").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"),
        F.any_value("buckets").alias("buckets")))
    keyed = (classes.select("id", "group", "weight", "unit", "buckets",
                            F.posexplode("buckets").alias("table", "_hash"))
             .withColumn("bucket", F.xxhash64("group", "table", "_hash")))
    order = ["bucket", "left", "right"]
    found = materialize(
        block_pairs(keyed, "bucket", "id", BLOCK_VECTORS)
        .select(*order, "block", "table", "id", "weight", "unit", "buckets")
        .repartition(*order).sortWithinPartitions(*order, "id")
        .mapInArrow(lambda batches: _compare(batches, cosine),
                    f"a {id_type}, b {id_type}, links long"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    components = connected_components(found)
    known = (classes.join(links, "id", "left").join(components, "id", "left")
             .select("group", "unit",
                     (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    linked = hashed.select("id", "group", "unit").join(known, ["group", "unit"]).where(
        "n_links > 0").select(F.col("id").alias("_id"), "n_links", "component")
    return (vectors.select(id_col).join(linked, F.col(id_col) == F.col("_id"), "left")
            .select(id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", id_col).alias("component")))
