"""Exact top-k search by inner product with MaxScore.

Each component is a term of the query, and a shard of candidates bounds what a term can add
to a score. Terms are taken by falling bound. The first ones are essential: the rest alone
cannot lift a candidate to the k-th best score found so far. All candidates of the shard are
scored on the essential terms; the others are then probed only for candidates that can still
compete. The best of every shard are merged into the final list.

Queries and candidates are both dealt out in blocks, and each task gets one block of either,
so neither side is ever held whole. Vectors that are null or hold null or non-finite
components take no part; missing components of a shorter vector count as zero. Ties go to the
smaller id. Rows without an id take no part. Other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketmine.session import materialize

QUERY_BLOCK, SHARD = 4096, 8192
# Terms that are probed before the field of competitors is narrowed again.
_STEP = 8


def max_score(query: np.ndarray, postings: np.ndarray, low: np.ndarray, high: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of ``postings`` with the ``k`` best scores, best first, and the scores. Columns
    must be in order of their ids. ``low`` and ``high`` bound every row."""
    bound = np.maximum(query * low, query * high)
    order = np.argsort(-np.abs(query) * (high - low), kind="stable")
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)
    partial = query[order[:_STEP]] @ postings[order[:_STEP]]
    likely = np.argpartition(-partial, min(k, len(partial)) - 1)[:k]
    threshold = (query @ postings[:, likely]).min() if len(partial) >= k else -np.inf
    done = max(_STEP, int(np.argmax(rest < threshold)) if (rest < threshold).any() else len(order))
    partial += query[order[_STEP:done]] @ postings[order[_STEP:done]]
    field = np.flatnonzero(partial + rest[min(done, len(order))] >= threshold)
    partial = partial[field]
    while done < len(order):
        terms = order[done:done + _STEP]
        partial += query[terms] @ postings[np.ix_(terms, field)]
        done += len(terms)
        fit = partial + rest[done] >= threshold
        field, partial = field[fit], partial[fit]
    best = np.lexsort((field, -partial))[:k]
    return field[best], partial[best]


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    matrix = np.zeros((len(rows), width))
    for target, row in zip(matrix, rows):
        target[:len(row)] = row
    return matrix


def top_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every row that ``is_query`` selects, the ``k`` other rows with the highest inner
    product of components ``floor(scale * x)``: ``query_id``, ``rank``, the row's id and
    ``score``. Scores are exact up to 2**53."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = materialize(
        vectors.where(F.col(id_col).isNotNull() & finite)
        .select(F.col(id_col).alias("id"), is_query.alias("asks"),
                F.transform(x, lambda v: F.floor(v * F.lit(float(scale)))).alias("x")))
    n, n_queries = whole.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = max(1, -(-n // SHARD)), max(1, -(-n_queries // QUERY_BLOCK))
    queries = (whole.where("asks").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
               .select("id", "x", "block",
                       F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")))
    candidates = (whole.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
                  .select("id", "x", "shard",
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        shard = shard.sort_values("id")
        ids = shard["id"].to_numpy()
        width = max(map(len, [*asked["x"], *shard["x"]])) or 1
        postings = np.ascontiguousarray(_matrix(shard["x"], width).T)
        low, high = postings.min(axis=1), postings.max(axis=1)
        found = []
        for query_id, query in zip(asked["id"], _matrix(asked["x"], width)):
            columns, scores = max_score(query, postings, low, high, k + 1)
            other = ids[columns] != query_id
            found.append(pd.DataFrame({"query_id": query_id, "id": ids[columns][other][:k],
                                       "score": scores[other][:k].astype(np.int64)}))
        return pd.concat(found)

    id_type = vectors.schema[id_col].dataType.simpleString()
    best = (queries.groupBy("block", "shard").cogroup(candidates.groupBy("block", "shard"))
            .applyInPandas(search, f"query_id {id_type}, id {id_type}, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
