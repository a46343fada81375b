"""Near-duplicate documents by min-max hashing of word shingles.

Min-max hashing keeps both the smallest and the largest value of a document's shingles under
each permutation, so half as many permutations give a signature of the same length. Bands of
the signature bring documents together whose shingle sets overlap; their links are then
confirmed on the full sets.

Documents with the same set are one class, represented by the smallest id, so copies cost
one row each. Classes that share a band are chained into candidate clusters, and each
cluster is compared on whole texts, in pairs of blocks when it is large. No pair of
documents is ever written out: a task reports one link for each document at most.

A document with fewer words than a shingle has its whole word sequence as one shingle. Null,
empty and blank texts have none and link with nothing. Rows without an id link with nothing
and are kept; rows with one id count as one document. Only the id and the text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.llm.groups import block_pairs, connected_components, merge_labels, whole_groups
from basketmine.llm.words import Words, grams, mix, word_blocks
from basketmine.session import materialize, maybe_broadcast

BLOCK_DOCUMENTS = 1000


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The distinct shingles of every document of the block, as sorted hashes."""
    hashes, sets = grams(words.hashes, size), []
    for first, last in zip(words.doc_start[:-1], words.doc_start[1:]):
        if last - first >= size:
            sets.append(np.unique(hashes[first:last - size + 1]))
        else:
            own = words.hashes[first:last]
            sets.append(grams(own, len(own)) + np.uint64(len(own)) if len(own) else own)
    return sets


def _band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """``bands`` hashes for every set, each of ``rows`` values of its min-max signature."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    shingles, half = np.concatenate(sets), (bands * rows + 1) // 2
    seeds = mix(np.arange(1, 2 * half + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    signature = np.empty((2 * half, len(sets)), np.uint64)
    for i in range(half):
        values = (shingles ^ seeds[i]) * (seeds[half + i] | np.uint64(1))
        signature[i] = np.minimum.reduceat(values, starts)
        signature[half + i] = np.maximum.reduceat(values, starts)
    hashes = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        state = np.full(len(sets), band, np.uint64)
        for value in signature[band * rows:(band + 1) * rows]:
            state = mix(state * np.uint64(0xD1342543DE82EF95) + value)
        hashes[:, band] = state
    return hashes


def signatures(docs: DataFrame, shingle_words: int, bands: int, rows: int,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles``, two hashes of the set (``set_a``, ``set_b``) and ``bands``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column(1), lower=True):
                sets = shingle_sets(words, shingle_words)
                full = [s for s in sets if len(s)]
                hashes = iter(_band_hashes(full, bands, rows).view(np.int64) if full else ())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.first_doc, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s).sum() for s in sets], np.uint64).view(np.int64)),
                    pa.array([next(hashes) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ], ["id", "n_shingles", "set_a", "set_b", "bands"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>")


def _confirm(batches: Iterator[pa.RecordBatch], shingle_words: int,
             percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the documents of each pair of blocks and link each to the first of its
    group. Columns: cluster, left, right, block, id, text, sorted by all but the text."""
    for group in whole_groups(batches, 3):
        if len(group) < 2:
            continue
        left, right = group.column(1)[0].as_py(), group.column(2)[0].as_py()
        block = group.column(3).to_numpy()
        sets = [s for words in word_blocks(group.column(5), lower=True)
                for s in shingle_sets(words, shingle_words)]
        sizes = np.array(list(map(len, sets)))
        starts = np.cumsum(sizes) - sizes
        known, codes = np.unique(np.concatenate(sets), return_inverse=True)
        own, label = np.zeros(len(known), np.int32), np.arange(len(sets))
        for i in np.flatnonzero(block == left):
            mine = codes[starts[i]:starts[i] + sizes[i]]
            own[mine] = 1
            shared = np.add.reduceat(own[codes], starts)
            own[mine] = 0
            linked = (100 * shared >= percent * (sizes + sizes[i] - shared)) & (block == right)
            linked[i] = True
            merge_labels(label, linked)
        moved = np.flatnonzero(label != np.arange(len(sets)))
        if len(moved):
            ids = group.column(4)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(moved)),
                                              ids.take(pa.array(label[moved]))], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    bands: int = 24, rows: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, and ``component``, the smallest id that
    can be reached over links of at least ``percent`` per cent similarity."""
    id_type = docs.schema[id_col].dataType.simpleString()
    signed = materialize(signatures(docs, shingle_words, bands, rows, id_col, text_col))
    same = ["set_a", "set_b", "n_shingles"]
    classes = (signed.where("n_shingles > 0 and id is not null").groupBy(*same)
               .agg(F.min("id").alias("least"), F.any_value("bands").alias("bands")))
    banded = classes.select("least", F.posexplode("bands").alias("_band", "_hash"))
    shared = (banded.groupBy("_band", "_hash").agg(F.min("least").alias("b"), F.max("least").alias("_m"))
              .where("b != _m").drop("_m"))
    candidates = (banded.join(shared, ["_band", "_hash"])
                  .select(F.col("least").alias("a"), "b").where("a != b"))
    clusters = connected_components(candidates)
    members = clusters.select("id", F.col("component").alias("cluster")).union(
        clusters.select("component", "component").distinct())
    blocks = maybe_broadcast(materialize(
        block_pairs(members, "cluster", "id", BLOCK_DOCUMENTS)
        .groupBy("id").agg(F.collect_list(F.struct("cluster", "left", "right", "block")).alias("_in"))))
    order = ["cluster", "left", "right"]
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(blocks, "id").select(F.explode("_in").alias("g"), "id", "text")
             .select("g.*", "id", "text"))
    links = (texts.repartition(*order).sortWithinPartitions(*order, "id")
             .mapInArrow(lambda batches: _confirm(batches, shingle_words, percent),
                         f"a {id_type}, b {id_type}"))
    components = connected_components(links)
    # Saved first: a join with a saved table can split the rows of a set with very many copies.
    whole = materialize(classes.select(*same, "least").join(
        components.withColumnRenamed("id", "least"), "least", "left").select(
        *same, F.coalesce("component", "least").alias("component")))
    return (signed.select("id", *same).join(whole, same, "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
                    .alias("component")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **settings) -> DataFrame:
    """The documents without those that have a near-duplicate chain to a smaller id."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **settings)
    dropped = maybe_broadcast(materialize(
        found.where(F.col(id_col) != F.col("component")).select(id_col)))
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
