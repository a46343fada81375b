"""Quality rules on words and lines, and removal of lines that a host repeats on its pages.

Each text is first judged by itself: how long it is and how much of it repeats. Then lines
are compared across documents. A line is normalized to its lower-case words and hashed, and
for each host the documents that have it are counted; copies of one text count once, so a
text is not punished for being stored often. A line in more documents than the limits allow
belongs to the site, not to the document. Such lines are removed, and a document that loses
most of its words is rejected.

A null host is a host of its own. Null and empty texts have no words and fail. Repeated rows
get equal results, one for each row. Only the id, the host and the text are read, so other
columns do not matter. Lines and words are compared by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketmine.llm.words import NOT_SPACE, grams, mix, runs, word_blocks
from basketmine.session import materialize, maybe_broadcast

# A line goes when more documents of its host have it than both of these allow.
MAX_DOCUMENTS, MAX_SHARE = 10, 0.02
# A document stays when it keeps at least this share of its words.
MIN_KEPT = 0.5
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
WINDOW = 8

_BYTES = np.arange(256)
_LINE = _BYTES != ord("\n")
_SYMBOL = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>", np.uint8))
_WORD = re.compile(r"[^\x20\x09-\x0D]")
_FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _again(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are not the first of their kind of an owner, and which have company."""
    own = mix(hashes ^ mix(owner.astype(np.uint64)))
    _, first, kind, count = np.unique(own, return_index=True, return_inverse=True,
                                      return_counts=True)
    later = np.ones(len(own), bool)
    later[first] = False
    return later, count[kind] > 1


def _measure(column: pa.Array) -> Iterator[pa.RecordBatch]:
    """The figures of every text, and the normalized hash and words of each line with words."""
    for raw, lower, lines in zip(word_blocks(column), word_blocks(column, lower=True),
                                 word_blocks(column, _LINE)):
        n = len(raw.doc_bytes) - 1
        docs = np.arange(n)

        def per_doc(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[bounds])

        word_doc = np.repeat(docs, np.diff(raw.doc_start))
        windows = np.flatnonzero(word_doc[WINDOW - 1:] == word_doc[:len(word_doc) - WINDOW + 1]
                                 ) if len(word_doc) >= WINDOW else np.zeros(0, np.int64)
        _, repeated = _again(word_doc[windows], grams(raw.hashes, WINDOW)[windows])
        depth = np.zeros(len(word_doc) + 1, np.int64)
        np.add.at(depth, windows[repeated], 1)
        np.add.at(depth, windows[repeated] + WINDOW, -1)

        first, last = (np.searchsorted(raw.starts, at) for at in (lines.starts, lines.ends))
        line_doc = np.repeat(docs, np.diff(lines.doc_start))
        some = last > first
        first, last, line_doc = first[some], last[some], line_doc[some]
        line_bounds = np.searchsorted(line_doc, np.arange(n + 1))
        later, _ = _again(line_doc, lines.hashes[some])
        starts_character = raw.data & 0xC0 != 0x80
        figures = [np.diff(raw.doc_start),
                   per_doc(NOT_SPACE[raw.data] & starts_character, raw.doc_bytes),
                   per_doc(_SYMBOL[raw.data], raw.doc_bytes),
                   per_doc(later, line_bounds),
                   per_doc(np.cumsum(depth)[:-1] > 0, raw.doc_start)]
        offsets = pa.array(line_bounds, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(figure, pa.int64()) for figure in figures),
             pa.ListArray.from_arrays(offsets, pa.array(
                 runs(lower.hashes, first, last).view(np.int64))),
             pa.ListArray.from_arrays(offsets, pa.array(last - first, pa.int64()))],
            [*_FIGURES, "lines", "line_words"])


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      host_col: str = "source") -> DataFrame:
    """For every document, its id, hashes of its ``host`` and ``content``, ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words`` (words in runs of eight that the text has again), and the
    hash (``lines``) and length (``line_words``) of each line with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in _measure(batch.column(3)):
                keys = [batch.column(i).slice(done, len(part)) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [*keys, *part.columns], ["id", "host", "content", *part.schema.names])
                done += len(part)

    id_type = docs.schema[id_col].dataType.simpleString()
    figures = ", ".join(f"{name} long" for name in _FIGURES)
    return docs.select(
        F.col(id_col).alias("id"), F.xxhash64(host_col).alias("host"),
        F.xxhash64(text_col).alias("content"), F.col(text_col).alias("text")
    ).mapInArrow(run, f"id {id_type}, host long, content long, {figures}, "
                      "lines array<long>, line_words array<long>").withColumnRenamed("id", id_col)


def frequent_lines(measured: DataFrame, max_documents: int = MAX_DOCUMENTS,
                   max_share: float = MAX_SHARE) -> DataFrame:
    """Lines that more than ``max_documents`` different texts of their host have, and more than
    ``max_share`` of them: ``host``, ``line``, ``n_docs``."""
    texts = measured.groupBy("host", "content").agg(F.any_value("lines").alias("lines"))
    often = (texts.select("host", F.explode(F.array_distinct("lines")).alias("line"))
             .groupBy("host", "line").agg(F.count(F.lit(1)).alias("n_docs"))
             .where(F.col("n_docs") > max_documents))
    sizes = materialize(measured.select("host", "content").distinct().groupBy("host").agg(
        F.count(F.lit(1)).alias("n_texts")))
    return (often.join(maybe_broadcast(sizes), "host")
            .where(F.col("n_docs") > F.col("n_texts") * max_share).drop("n_texts"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source") -> DataFrame:
    """The hashes and figures of :func:`measure_documents` for every document, ``base_failed`` (too
    short or too repetitive), ``removed_lines`` (places of the lines to remove, counted from 0
    over lines with words), ``n_removed_words`` and ``kept``."""
    rows = materialize(measure_documents(docs, id_col, text_col, host_col)
                       .withColumn("_row", F.monotonically_increasing_id()))
    frequent = maybe_broadcast(materialize(frequent_lines(rows).select("host", "line")))
    removed = (rows.select("_row", "host", F.posexplode(F.arrays_zip("lines", "line_words")))
               .select("_row", "host", "pos", F.col("col.lines").alias("line"),
                       F.col("col.line_words").alias("n"))
               .join(frequent, ["host", "line"]).groupBy("_row")
               .agg(F.sort_array(F.collect_list("pos")).alias("removed_lines"),
                    F.sum("n").alias("n_removed_words")))
    n_removed = F.coalesce("n_removed_words", F.lit(0)).cast("long")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return rows.join(removed, "_row", "left").select(
        id_col, "host", "content", *_FIGURES, failed.alias("base_failed"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        n_removed.alias("n_removed_words"),
        (~failed & (F.col("n_words") - n_removed >= MIN_KEPT * F.col("n_words"))).alias("kept"))


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    """Texts without their ``removed_lines``."""
    def cut(text: str, places) -> str:
        gone, place, kept = set(places), -1, []
        for line in text.split("\n"):
            has_words = _WORD.search(line) is not None
            place += has_words
            if not has_words or place not in gone:
                kept.append(line)
        return "\n".join(kept)

    return pd.Series([cut(text, places) if len(places) else text
                      for text, places in zip(texts, removed)], dtype=object)


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source") -> DataFrame:
    """The documents that pass, without the lines that their hosts repeat."""
    judged = (judge_documents(docs, id_col, text_col, host_col).where("kept")
              .select(F.col(id_col).alias("_id"), F.col("host").alias("_host"),
                      F.col("content").alias("_content"), F.col("removed_lines").alias("_removed"))
              .dropDuplicates(["_id", "_host", "_content"]))
    same = (F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(host_col) == F.col("_host"))
            & (F.xxhash64(text_col) == F.col("_content")))
    return (docs.join(judged, same).withColumn(text_col, without_lines(text_col, "_removed"))
            .select(docs.columns))
