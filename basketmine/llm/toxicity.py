"""Toxicity of documents, learned from document labels alone.

Multiple-instance learning: a document is toxic when at least one of its sentences is.
Each sentence gets the logistic score of its words and word beginnings, and the
document's score joins them by noisy-or, ``1 - prod(1 - sentence score)``. Training
moves the weights so that this joined score fits the document labels, which also teaches
which sentence is to blame: ``score_documents`` returns the offending ones.

Documents with a null or empty text have no sentence and score 0. Long texts are read
whole. Repeated rows are scored one by one. Without labelled rows of both kinds the
model has no weights and scores every document 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmine.llm.words import LETTERS, Words, word_blocks

FEATURE_BITS = 20
# Word beginnings, in bytes, that share a weight: inflected and compound words of one stem.
PREFIXES = (4, 5, 6)
# Most documents the model is fitted on. Scoring always covers every document.
TRAINING_DOCUMENTS = 8_000
# Logit that the weights of a sentence's telling words are added to. Sentences without such
# words do not count, so a clean document stays clean however long it is.
PLAIN_SENTENCE = -12.0
_SENTENCE_END = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


class ToxicityModel(NamedTuple):
    """A weight for every hashed word and word beginning, and the logit that the weights
    of a sentence are added to."""

    weights: np.ndarray
    bias: float


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each word, first word of every sentence, document of every sentence."""
    hashes = np.stack([words.hashes, *map(words.prefixes, PREFIXES)], axis=1)
    features = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    ended = np.concatenate([[0], np.cumsum(_SENTENCE_END[words.data])])[words.starts]
    doc = np.repeat(np.arange(len(words.doc_start) - 1), np.diff(words.doc_start))
    begins = np.ones(len(features), bool)
    begins[1:] = (ended[1:] != ended[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(begins)
    return features, first, doc[first]


def _noisy_or(logits: np.ndarray, telling: np.ndarray, doc: np.ndarray,
              n_docs: int) -> np.ndarray:
    """Minus the log of the chance that no sentence of the document is toxic. Only sentences
    with telling words can be."""
    return np.bincount(doc, weights=np.where(telling, np.logaddexp(0, logits), 0),
                       minlength=n_docs)


def labelled_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", label_col: str = "toxic",
                       max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Up to ``max_documents`` labelled documents, chosen by a hash of their id, as
    ``(label, features, sentence_start)``."""
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col), F.col(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_documents))
    rows = (docs.select(id_col, F.col(text_col).alias("_text"))
            .join(F.broadcast(chosen), id_col).select("_label", "_text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels_of = batch.column(0).to_numpy(zero_copy_only=False)
            for words in word_blocks(batch.column(1), LETTERS, lower=True):
                features, first, doc = _sentences(words)
                rows = [(labels_of[words.first_doc + i], features[a:b].ravel(), first[doc == i] - a)
                        for i, (a, b) in enumerate(zip(words.doc_start, words.doc_start[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()),
                     pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                     pa.array([r[2] for r in rows], pa.list_(pa.int32()))],
                    ["label", "features", "sentence_start"])

    return rows.mapInArrow(extract,
                           "label int, features array<int>, sentence_start array<int>")


def _telling(features: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """Features that toxic documents hold clearly more often than clean ones; the others
    keep the weight 0, so rare words of single documents are not learned by heart."""
    seen = np.zeros((2, 1 << FEATURE_BITS))
    for kind, own in zip(label, features):
        seen[kind, np.unique(own)] += 1
    n_clean, n_toxic = np.bincount(label, minlength=2)
    expected = (seen[0] + seen[1]) * n_toxic / (n_clean + n_toxic)
    return (seen[1] >= 3) & (seen[1] - expected > 4 * np.sqrt(expected))


def train(sample: DataFrame, epochs: int = 150, rate: float = 0.3,
          decay: float = 1e-4) -> ToxicityModel:
    """Fit the weights to the labels of a bounded sample with Adam steps on the noisy-or
    likelihood."""
    table = sample.toArrow().combine_chunks()
    weights, bias = np.zeros(1 << FEATURE_BITS, np.float32), PLAIN_SENTENCE
    label = table["label"].to_numpy().astype(int)
    n_docs, kinds = len(label), 1 + len(PREFIXES)
    if not 0 < label.sum() < n_docs:
        return ToxicityModel(weights, bias)
    features = [row.values.to_numpy() for row in table["features"]]
    known = np.flatnonzero(_telling(features, label))
    place = np.full(1 << FEATURE_BITS, -1)
    place[known] = np.arange(len(known))
    used, sentence, doc = [], [], []
    n_sentences = 0
    for row, (own, starts) in enumerate(zip(features, table["sentence_start"])):
        starts = starts.values.to_numpy()
        at = np.flatnonzero(place[own] >= 0)
        used.append(place[own[at]])
        sentence.append(n_sentences + np.searchsorted(starts, at // kinds, "right") - 1)
        doc.append(np.full(len(starts), row))
        n_sentences += len(starts)
    used, sentence, doc = map(np.concatenate, (used, sentence, doc))
    telling = np.bincount(sentence, minlength=n_sentences) > 0
    fitted = np.zeros(len(known))
    moment, spread = np.zeros_like(fitted), np.zeros_like(fitted)
    for step in range(1, epochs + 1):
        logits = bias + np.bincount(sentence, fitted[used], n_sentences)
        clean = _noisy_or(logits, telling, doc, n_docs)
        # Slope of the loss by minus the log of the chance of being clean.
        slope = np.where(label == 1, -1 / np.maximum(np.expm1(np.minimum(clean, 30)), 1e-6), 1.0)
        push = slope[doc] / (1 + np.exp(-np.clip(logits, -30, 30)))
        gradient = np.bincount(used, push[sentence], len(known)) / n_docs + decay * fitted
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        fitted -= (rate * (moment / (1 - 0.9 ** step))
                   / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-5))
    weights[known] = fitted
    return ToxicityModel(weights, bias)


def _scores(column: pa.Array, model: ToxicityModel, with_sentences: bool):
    """Score of every text, and its sentences that score 0.5 or more if asked for."""
    scores, offending = np.zeros(len(column)), [[] for _ in range(len(column))]
    for words in word_blocks(column, LETTERS, lower=True):
        features, first, doc = _sentences(words)
        n_docs = len(words.doc_start) - 1
        if not len(first):
            continue
        weights = model.weights[features]
        logits = np.add.reduceat(weights.sum(axis=1, dtype=float), first) + model.bias
        telling = np.logical_or.reduceat(weights.any(axis=1), first)
        scores[words.first_doc:words.first_doc + n_docs] = -np.expm1(
            -_noisy_or(logits, telling, doc, n_docs))
        if with_sentences:
            last = np.append(first[1:], len(features)) - 1
            for s in np.flatnonzero(logits >= 0):
                row, offset = words.first_doc + doc[s], words.doc_bytes[doc[s]]
                text = column[int(row)].as_py().encode()
                offending[row].append(text[words.starts[first[s]] - offset:
                                           words.ends[last[s]] - offset].decode())
    return scores, offending


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` from 0 to 1, and the sentences to blame.
    Other columns of the documents are not read."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = _scores(batch.column(1), model, with_sentences=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(offending, pa.list_(pa.string()))],
                ["id", "score", "offending"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {id_type}, score double, offending array<string>")
            .withColumnRenamed("id", id_col))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
               threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, _ = _scores(batch.column(at), model, with_sentences=False)
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)
