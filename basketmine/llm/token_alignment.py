"""Alignment of the tokens of two tokenizers, and how often they stand for each other.

A byte-level BPE vocabulary (A) and a SentencePiece model (B) cut the same text, with a
space before it, into different tokens. Where a token of either ends at the same byte, the
text falls into groups; the A and B tokens of a group are linked. Over a corpus, the links
that most documents share tell which B tokens stand for an A token.

The span that each tokenizer reports for a token gives the cuts between characters. Tokens
inside one character, such as the bytes of an unknown one, have no span of their own and are
placed by the bytes that they decode to.

Neither vocabulary has a token with a space after another character, so a text can be cut
there, and every different piece is tokenized once and remembered.

Null and empty texts, and texts that a tokenizer changes (their decoded tokens differ), have
no tokens. Repeated rows count as separate documents, and rows without an id as well. Only
the id and the text are read, so other columns do not matter.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketmine.llm.words import BLOCK_BYTES, text_bytes
from basketmine.session import materialize, scratch_path

# Different pieces of text that a process remembers.
REMEMBERED = 200_000
# Characters of such pieces that are tokenized as one text.
CHUNK = 1 << 15
# Most pairs whose counts are sent to every task; the others are joined by a shuffle.
BROADCAST_PAIRS = 1 << 18
_PIECES = re.compile(r"(?<=\S) ")
_COLUMNS = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
            "pairs array<long>, times array<long>")


def byte_level_characters() -> dict[str, int]:
    """The byte behind every character of a byte-level vocabulary: printable bytes stand for
    themselves, the others for the next free characters from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` up to ``first[i] + size[i]``, for one ``i`` after another."""
    return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())


class Strings:
    """Byte strings in one array, to be looked up by number."""

    def __init__(self, strings: list[bytes]):
        self.data = np.frombuffer(b"".join(strings), np.uint8)
        self.size = np.array([len(s) for s in strings], np.int64)
        self.first = np.cumsum(self.size) - self.size

    def join(self, numbers: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.first[numbers], self.size[numbers])]


class Tokens(NamedTuple):
    """Tokens of texts that stand one behind another: their ids, and the byte behind each,
    counted over all texts."""

    ids: np.ndarray
    ends: np.ndarray


def place_tokens(ids, text, start, stop, strings: Strings, bounds, data) -> tuple[Tokens, np.ndarray]:
    """Tokens with their last bytes, and which texts they spell. Texts lie between ``bounds``.

    The end of a token's span (``start`` to ``stop``, in bytes over all texts) counts where the
    next span starts behind it. Tokens that share a character, or have an empty span, are
    placed by the bytes that they decode to."""
    size, n = strings.size[ids], len(bounds) - 1
    ends = np.cumsum(size)
    ends += (bounds[:-1] - np.append(0, ends)[np.searchsorted(text, np.arange(n))])[text]
    shared = start == stop
    shared[:-1] |= (start[1:] < stop[:-1]) & (text[1:] == text[:-1])
    wrong = np.bincount(text, size, n) != np.diff(bounds)
    at = ranges(ends - size, size)
    differs = data[np.minimum(at, len(data) - 1)] != strings.join(ids)
    wrong[np.repeat(text, size)[differs]] = True
    return Tokens(ids, np.where(shared, ends, stop)), ~wrong


class Alignments(NamedTuple):
    """Alignments of different texts: A tokens, B tokens, groups and links of each, whether both
    tokenizers leave it as it is, its groups as text with a ``;`` behind each, and the links of
    one after another. A link is ``A id << 32 | B id``."""

    figures: np.ndarray
    valid: np.ndarray
    groups: list[bytes]
    links: np.ndarray


def align_tokens(a: Tokens, b: Tokens, bounds: np.ndarray, numbers: Strings) -> Alignments:
    """Alignments of the texts between ``bounds``. ``numbers`` holds every id with a comma
    behind it."""
    common, n = np.intersect1d(a.ends, b.ends, assume_unique=True), len(bounds) - 1
    a_group, b_group = np.searchsorted(common, a.ends), np.searchsorted(common, b.ends)
    n_a, n_b = (np.bincount(g, minlength=len(common)) for g in (a_group, b_group))
    size = n_a * n_b
    group = np.repeat(np.arange(len(common)), size)
    turn = ranges(np.zeros_like(size), size)
    links = (a.ids[(np.cumsum(n_a) - n_a)[group] + turn // n_b[group]] << 32
             | b.ids[(np.cumsum(n_b) - n_b)[group] + turn % n_b[group]])
    text = np.searchsorted(bounds, common) - 1
    figures = np.stack([np.bincount(text, weights, n) for weights in (n_a, n_b, None, size)],
                       axis=1).astype(np.int64)

    side = np.concatenate([2 * a_group, 2 * b_group + 1])
    order = np.argsort(side, kind="stable")
    ids, side = np.concatenate([a.ids, b.ids])[order], side[order]
    written, stops = numbers.join(ids), np.cumsum(numbers.size[ids])
    last = np.append(side[1:] != side[:-1], True)[:len(side)]
    written[stops[last] - 1] = np.where(side[last] % 2, ord(";"), ord("|"))
    cuts = np.append(0, stops)[np.append(0, np.cumsum(figures[:, 0] + figures[:, 1]))]
    written = written.tobytes()
    return Alignments(figures, np.ones(n, bool), [written[i:j] for i, j in zip(cuts, cuts[1:])],
                      links)


class Aligner:
    """Both tokenizers, and the alignments of the texts seen lately."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a = Tokenizer.from_str(vocabulary)
        self.a.encode_special_tokens = True
        byte_of = byte_level_characters()
        tokens = {i: bytes(byte_of.get(c, 0) for c in token)
                  for token, i in self.a.get_vocab().items()}
        self.a_strings = Strings([tokens.get(i, b"") for i in range(max(tokens) + 1)])
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_strings = Strings([
            bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i in range(self.b.vocab_size()) for piece in [self.b.id_to_piece(i)]])
        self.numbers = Strings([b"%d," % i for i in range(max(max(tokens) + 1, self.b.vocab_size()))])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.seen = Alignments(np.zeros((0, 4), np.int64), np.zeros(0, bool), [],
                               np.zeros(0, np.int64))

    def align(self, pieces: list[str]) -> tuple[np.ndarray, Alignments]:
        """Where to find each piece, with a space before it, in the alignments returned."""
        if len(self.known) > REMEMBERED:
            self.forget()
        runs, length = [], CHUNK
        for piece in pieces:
            if piece in self.known:
                continue
            self.known[piece] = len(self.known)
            if length >= CHUNK:
                runs.append([])
                length = 0
            runs[-1].append(piece)
            # White space at an end would join the space before the next piece.
            length = length + len(piece) + 1 if piece and not piece[-1].isspace() else CHUNK
        if runs:
            parts = [self.seen, *self._align(runs)]
            self.seen = Alignments(
                np.concatenate([part.figures for part in parts]),
                np.concatenate([part.valid for part in parts]),
                [*chain.from_iterable(part.groups for part in parts)],
                np.concatenate([part.links for part in parts]))
        return np.array([self.known[piece] for piece in pieces], np.int64), self.seen

    def _align(self, runs: list[list[str]]) -> list[Alignments]:
        """Alignments of runs of pieces, each run tokenized as one text."""
        texts = [" ".join(run) for run in runs]
        data = np.frombuffer("".join(" " + text for text in texts).encode(), np.uint8)
        # The byte where each character starts; A counts its spans in characters.
        byte_at = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        characters = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = byte_at[characters]

        encoded = self.a.encode_batch([" " + text for text in texts], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(e) for e in encoded])
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(e.offsets for e in encoded)),
                            np.int64).reshape(-1, 2) + characters[text][:, None]
        a, a_valid = place_tokens(ids, text, *byte_at[spans].T, self.a_strings, bounds, data)

        encoded = [e.pieces for e in self.b.encode(texts, return_type="proto", num_threads=1)]
        rows = np.fromiter(chain.from_iterable((p.id, p.begin, p.end) for e in encoded for p in e),
                           np.int64).reshape(-1, 3)
        text = np.repeat(np.arange(len(texts)), [len(e) for e in encoded])
        # B counts bytes, and not the space before a text, which is in its first token.
        start, stop = (rows[:, 1:] + bounds[text][:, None] + 1).T
        first = np.append(True, text[1:] != text[:-1])[:len(text)]
        b, b_valid = place_tokens(rows[:, 0], text, start - first, stop, self.b_strings, bounds, data)

        results = []
        for run, valid, low, high in zip(runs, a_valid & b_valid, bounds, bounds[1:]):
            if valid:
                cuts = byte_at[np.searchsorted(byte_at, low) + np.cumsum(
                    [0, *(len(piece) + 1 for piece in run)])]
                parts = [Tokens(*(column[slice(*np.searchsorted(t.ends, [low, high], "right"))]
                                  for column in t)) for t in (a, b)]
                results.append(align_tokens(*parts, cuts, self.numbers))
            elif len(run) > 1:
                results += self._align([[piece] for piece in run])
            else:
                results.append(Alignments(np.zeros((1, 4), np.int64), np.zeros(1, bool), [b""],
                                          np.zeros(0, np.int64)))
        return results


_ALIGNERS: dict[str, Aligner] = {}


def _aligner(vocabulary: str, model: bytes) -> Aligner:
    """The process's aligner of these tokenizers."""
    key = hashlib.sha256(vocabulary.encode() + model).hexdigest()
    if key not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(vocabulary, model)
    return _ALIGNERS[key]


def _align_block(aligner: Aligner, texts: list[str]) -> pa.RecordBatch:
    """One row of ``_COLUMNS`` per text."""
    pieces = [_PIECES.split(text) if text else [] for text in texts]
    doc = np.repeat(np.arange(len(texts)), [len(p) for p in pieces])
    place, known = aligner.align([*chain.from_iterable(pieces)])
    whole = np.bincount(doc, ~known.valid[place], len(texts)) == 0
    place, doc = place[whole[doc]], doc[whole[doc]]
    bounds = np.searchsorted(doc, np.arange(len(texts) + 1))

    figures = np.append([[0] * 4], np.cumsum(known.figures[place], axis=0), axis=0)[bounds]
    groups = [b"".join([known.groups[p] for p in place[i:j]])[:-1] for i, j in zip(bounds, bounds[1:])]
    n_links = known.figures[:, 3]
    entry = ranges((np.cumsum(n_links) - n_links)[place], n_links[place])
    codes, pairs = pd.factorize(known.links[entry])
    keys, times = np.unique(np.repeat(doc, n_links[place]) << 32 | codes, return_counts=True)
    offsets = pa.array(np.searchsorted(keys >> 32, np.arange(len(texts) + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, np.diff(figures, axis=0).T), pa.array(groups, pa.binary()).cast(pa.string()),
         pa.ListArray.from_arrays(offsets, pa.array(pairs[keys & 0xFFFFFFFF])),
         pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))],
        ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def align_documents(docs: DataFrame, vocabulary_path: str, model_path: str,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens and groups of every document: its id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``
    (pairs of tokens in one group), ``groups`` (``a1,a2|b1;a3|b2``: the ids of each group in
    order), and ``pairs`` with the ``times`` that each is linked."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = _aligner(vocabulary, model)
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            first = 0
            while first < len(batch):
                last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
                last = min(len(batch), max(last, first + 1))
                part = batch.slice(first, last - first)
                aligned = _align_block(aligner, part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *aligned.columns], ["id", *aligned.schema.names])
                first = last

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, {_COLUMNS}").withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair is linked, and whether no other pair of its A token
    is linked in more: ``pair``, ``n_docs``, ``best``."""
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("n_docs")))
    a_id = F.shiftright("pair", 32).alias("a_id")
    highest = counts.groupBy(a_id).agg(F.max("n_docs").alias("highest"))
    return materialize(counts.select("pair", "n_docs", a_id).join(highest, "a_id")
                       .select("pair", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best")))


def score_alignments(aligned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add to aligned documents ``n_best`` (links whose pair is the best of its A token) and
    ``count_sum`` (over links, the documents that hold the pair linked).

    Pairs that many documents hold are looked up in a table of bounded size that every task
    gets; only the others, each in few documents, are joined by a shuffle."""
    spark = aligned.sparkSession
    path = scratch_path(spark, "aligned")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    counts = pair_counts(rows)
    digits = F.length(F.bin("n_docs"))
    common, least = 0, 65
    for size, n in sorted(counts.groupBy(digits).count().collect(), reverse=True):
        common += n
        if common > BROADCAST_PAIRS:
            break
        least = size
    links = rows.select("_row", F.inline(F.arrays_zip("pairs", "times"))).toDF("_row", "pair", "n")
    table = F.broadcast(counts.where(digits >= least))

    def sums(joined: DataFrame) -> DataFrame:
        return joined.groupBy("_row").agg(
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("n_docs")).alias("count_sum"))

    found = sums(links.join(table, "pair"))
    if common > BROADCAST_PAIRS:
        rare = links.join(table, "pair", "left_anti").join(counts.where(digits < least), "pair")
        found = (found.union(sums(rare)).groupBy("_row")
                 .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return rows.join(found, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
