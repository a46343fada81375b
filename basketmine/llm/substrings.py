"""Removal of passages that repeat text of earlier documents.

A window is a number of consecutive words. Every word goes that is covered by a window which
also starts in a document with a smaller id.

Windows are first gathered by anchor, the smallest hash of the shorter word runs inside them:
equal windows have equal anchors, and neighbouring windows mostly share one, so a document
gives one row for about twenty words. Anchors that occur once are dropped. What is left are
short passages; those with the same words are settled by their smallest document id. Where
passages of one anchor differ, they form a reference shard: a suffix automaton takes them in
order of document id, and each is streamed through it first for its matching statistics,
which say where the last window's worth of words occurs in an earlier document, and in which.

An anchor with very many different passages, such as a common line in many contexts, would
make a large shard. Its windows are compared one by one through their hashes instead, which
only needs a minimum for each.

Null and short texts have no window and stay as they are. Windows that repeat only inside
one document stay. Rows without an id are left alone, rows with one id count as one
document. All columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.llm.groups import whole_groups
from basketmine.llm.words import Words, grams, runs, word_blocks
from basketmine.session import materialize, maybe_broadcast

WINDOW = 50
ANCHOR_WORDS = 16
# Most different passages that one suffix automaton takes.
SHARD_PASSAGES = 1000


class SuffixAutomaton:
    """All word runs of the documents added so far, each with the first document it is in."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [None]

    def _state(self, moves: dict[int, int], link: int, length: int, first) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for runs that are one word longer than those of ``state``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1,
                           self.first[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int], document) -> None:
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new, state = self._state({}, 0, self.length[last] + 1, document), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def earlier(self, words: list[int], document, window: int) -> Iterator[int]:
        """Starts of the windows of ``words`` that occur in a document before this one."""
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= window:
                while self.length[self.link[state]] >= window:
                    state = self.link[state]
                matched = min(matched, self.length[state])
                if self.first[state] < document:
                    yield end - window


def _anchored(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Passages of the block: document, first word in the document, windows, anchor, hash."""
    reach = window - ANCHOR_WORDS + 1
    lowest, span = grams(words.hashes, ANCHOR_WORDS), 1
    while span < reach:
        step = min(span, reach - span)
        lowest, span = np.minimum(lowest[:-step], lowest[step:]), span + step
    doc = np.repeat(np.arange(len(words.doc_start) - 1), np.diff(words.doc_start))
    starts = np.arange(len(lowest))
    starts = starts[starts + window <= words.doc_start[1:][doc[:len(lowest)]]]
    anchor, doc = lowest[starts], doc[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    windows = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    return (doc[first], begin - words.doc_start[:-1][doc[first]], windows, anchor[first],
            runs(words.hashes, begin, begin + windows + window - 1))


def _passages(docs: DataFrame, window: int) -> DataFrame:
    """``(anchor, passage, id, first, windows)`` of documents with ``id`` and ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column(1)):
                if len(words.hashes) < window:
                    continue
                doc, first, windows, anchor, passage = _anchored(words, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(passage.view(np.int64)),
                     batch.column(0).take(pa.array(doc + words.first_doc)),
                     pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32))],
                    ["anchor", "passage", "id", "first", "windows"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.where("id is not null").mapInArrow(
        run, f"anchor long, passage long, id {id_type}, first int, windows int")


def _with_text(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """Documents with the passages asked of them, as one list for each document."""
    wanted = asked.groupBy("id").agg(F.collect_list(
        F.struct("anchor", "passage", "first", "windows")).alias("asked"))
    return docs.join(wanted, "id").select("id", "text", "asked")


def _read_passages(batches: Iterator[pa.RecordBatch], window: int,
                   single: bool) -> Iterator[pa.RecordBatch]:
    """Word codes of each passage asked for, or the hash of each of its windows."""
    for batch in batches:
        asked = batch.column(2).to_pylist()
        for words in word_blocks(batch.column(1)):
            rows = []
            codes = (grams(words.hashes, window).view(np.int64) if single
                     else (words.hashes >> np.uint64(32)).astype("<u4"))
            for i, begin in enumerate(words.doc_start[:-1]):
                row = words.first_doc + i
                for p in asked[row]:
                    start = begin + p["first"]
                    if single:
                        rows += [(p["anchor"], row, p["passage"], at, code) for at, code in
                                 enumerate(codes[start:start + p["windows"]].tolist())]
                    else:
                        own = codes[start:start + p["windows"] + window - 1]
                        rows.append((p["anchor"], row, p["passage"], 0, own.tobytes()))
            if rows:
                anchor, row, passage, at, code = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), batch.column(0).take(pa.array(row)),
                     pa.array(passage, pa.int64()), pa.array(at, pa.int32()), pa.array(code)],
                    ["anchor", "id", "passage", "at", "code"])


def _match(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Stream the passages of each anchor through the automaton of those before them."""
    for group in whole_groups(batches, 1):
        automaton, passages, starts = SuffixAutomaton(), [], []
        for document, passage, code in zip(*(group.column(i).to_pylist() for i in (1, 2, 4))):
            words = np.frombuffer(code, "<u4").tolist()
            found = list(automaton.earlier(words, document, window))
            passages += [passage] * len(found)
            starts += found
            automaton.add(words, document)
        yield pa.RecordBatch.from_arrays(
            [pa.array([group.column(0)[0].as_py()] * len(starts), pa.int64()),
             pa.array(passages, pa.int64()), pa.array(starts, pa.int32())],
            ["anchor", "passage", "at"])


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(id, spans)``: the word ranges to remove, from ``first`` up to ``last``, of documents
    with ``id`` and ``text`` that have any."""
    id_type = docs.schema["id"].dataType.simpleString()
    every = _passages(docs, window)
    # Tables are saved before a join on a key that very many rows may share, such as the anchor
    # of a common line: only then can the join split the rows of that key.
    shared = materialize(
        every.groupBy("anchor").agg(F.min("id").alias("_a"), F.max("id").alias("_b"))
        .where("_a != _b").select("anchor"))
    places = materialize(every.join(shared, "anchor"))
    known = materialize(
        places.groupBy("anchor", "passage")
        .agg(F.min(F.struct("id", "first")).alias("_o"), F.max("windows").alias("windows"),
             F.max("id").alias("_last"))
        .select("anchor", "passage", "_o.*", "windows", "_last"))
    crowds = known.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    differing = known.join(crowds, "anchor")
    shards = (_with_text(docs, differing.where(F.col("_n") <= SHARD_PASSAGES))
              .mapInArrow(lambda b: _read_passages(b, window, single=False),
                          f"anchor long, id {id_type}, passage long, at int, code binary"))
    matched = (shards.repartition("anchor").sortWithinPartitions("anchor", "id", "passage")
               .mapInArrow(lambda b: _match(b, window), "anchor long, passage long, at int"))
    # Few documents hold such lines in most corpora, so their ids mostly fit a broadcast and
    # the other texts need not move.
    crowded = differing.where(F.col("_n") > SHARD_PASSAGES)
    holders = maybe_broadcast(materialize(crowded.select("id").distinct()))
    single = materialize(
        _with_text(docs.join(holders, "id", "left_semi"), crowded)
        .mapInArrow(lambda b: _read_passages(b, window, single=True),
                    f"anchor long, id {id_type}, passage long, at int, code long"))
    repeated = materialize(
        single.groupBy("code").agg(F.min("id").alias("_least"), F.max("id").alias("_most"))
        .where("_least < _most").select("code", "_least"))
    compared = (single.join(repeated, "code")
                .where(F.col("id") > F.col("_least")).select("anchor", "passage", "at"))
    partly = (matched.union(compared).groupBy("anchor", "passage")
              .agg(F.collect_list("at").alias("at")))
    owners = materialize(
        known.select("anchor", "passage", F.col("id").alias("_owner"), "_last")
        .join(partly, ["anchor", "passage"], "left")
        .where("_owner < _last or at is not null").drop("_last"))
    covered = F.when(F.col("id") > F.col("_owner"), F.array(F.struct(
        F.col("first"), (F.col("first") + F.col("windows") + window - 1).alias("last"))))
    covered = covered.otherwise(F.transform("at", lambda at: F.struct(
        (F.col("first") + at).alias("first"), (F.col("first") + at + window).alias("last"))))
    return (places.join(owners, ["anchor", "passage"])
            .select("id", F.explode(covered).alias("span")).groupBy("id")
            .agg(F.collect_list("span").alias("spans")))


def _cut(column: pa.Array, spans: pa.Array) -> tuple[list, np.ndarray, np.ndarray]:
    """Texts without the words of their spans, words before, and words removed."""
    texts, n_words, n_removed = column.to_pylist(), np.zeros(len(column), int), np.zeros(
        len(column), int)
    for words in word_blocks(column):
        counts = np.diff(words.doc_start)
        n_words[words.first_doc:words.first_doc + len(counts)] = counts
        for i in range(len(counts)):
            row = words.first_doc + i
            own = spans[row].as_py()
            if not own:
                continue
            steps = np.zeros(counts[i] + 1, int)
            for span in own:
                steps[span["first"]] += 1
                steps[span["last"]] -= 1
            gone = np.cumsum(steps)[:-1] > 0
            n_removed[row] = gone.sum()
            edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(int)))
            begin = words.doc_start[i]
            texts[row] = " ".join(
                words.data[words.starts[begin + a]:words.ends[begin + b - 1]].tobytes().decode()
                for a, b in edges.reshape(-1, 2))
    return texts, n_words, n_removed


def remove_repeated(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The documents with repeated passages cut from their text, and the columns ``n_words``
    (before the cut) and ``n_removed``, which replace columns of these names."""
    spans = materialize(repeated_spans(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), window)
        .select(F.col("id").alias("_id"), F.col("spans").alias("_spans")))
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    rows = docs.select(kept).join(spans, F.col(id_col) == F.col("_id"), "left").drop("_id")
    at = kept.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = _cut(batch.column(at), batch.column(len(kept)))
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_words), pa.array(n_removed)], [*kept, "n_words", "n_removed"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(run, f"{schema}, n_words long, n_removed long")
