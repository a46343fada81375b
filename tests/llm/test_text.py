"""Text operators against direct computations on small made-up documents: null, empty and
repeated rows, ties, long texts and columns with clashing names included."""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketmine.llm import licenses, mixing, near_text, packing, substrings, toxicity

SCHEMA = "doc_id long, text string, source string, n_words string, copy string, id int"


def documents(spark, texts):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "own", "own", 1)
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edited_texts(n=60, length=120, seed=3):
    draw = random.Random(seed)
    texts = [None, "", " \t\n", "one", "one", "one two", "Ünï one two three"]
    for _ in range(n):
        if draw.random() < 0.6 and len(texts) > 8:
            words = words_of(draw.choice(texts[7:]))
            for _ in range(draw.choice([0, 1, 2, 6, 20])):
                words[draw.randrange(len(words))] = f"w{draw.randrange(400)}"
        else:
            words = [f"w{draw.randrange(400)}" for _ in range(length)]
        texts.append(" ".join(words))
    return texts


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK_DOCUMENTS", 5)
    texts = edited_texts()
    sets = []
    for text in texts:
        words = words_of(text and text.lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    component = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    component[a] = min(component[a], component[b])
    found = near_text.near_duplicates(documents(spark, texts), 3, 85, bands=24, rows=6)
    assert sorted(map(tuple, found.collect())) == [
        (i, len(sets[i]), component[i]) for i in range(len(texts))]
    kept = near_text.drop_near_duplicates(documents(spark, texts), shingle_words=3, percent=85,
                                          bands=24, rows=6)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(component))


@pytest.mark.parametrize("shard", [1000, 2])
def test_repeated_passages_equal_a_window_scan(spark, monkeypatch, shard):
    monkeypatch.setattr(substrings, "SHARD_PASSAGES", shard)
    texts, window, first = edited_texts(seed=5), 20, {}
    expected = []
    for i, text in enumerate(texts):
        words = words_of(text)
        gone = set()
        for j in range(len(words) - window + 1):
            if first.setdefault(tuple(words[j:j + window]), i) < i:
                gone.update(range(j, j + window))
        expected.append((i, len(words), len(gone),
                         [w for j, w in enumerate(words) if j not in gone]))
    cut = substrings.remove_repeated(documents(spark, texts), window)
    rows = sorted(cut.collect(), key=lambda r: r["doc_id"])
    assert [(r["doc_id"], r["n_words"], r["n_removed"], words_of(r["text"]))
            for r in rows] == expected
    assert sum(r["n_removed"] for r in rows) > 500
    assert all(r["text"] == texts[r["doc_id"]] for r in rows if not r["n_removed"])


def test_pieces_are_tokenized_and_packed_without_gaps(spark):
    path = packing.tokenizer_file()
    texts = [*edited_texts(40), "long text " * 3000, "<|endoftext|> it's 12 ümläut"]
    pieces = packing.token_pieces(documents(spark, texts), path).withColumn("crc", F.crc32("ids"))
    rows = packing.place_pieces(pieces.drop("ids")).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 2048))
        assert all(r["crc"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
                   and r["doc_tokens"] == len(ids) for r in own)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
    assert len(ends) == -(-sum(ends.values()) // 2048)


def test_windows_are_filled_as_far_as_lengths_allow():
    layout = packing.fill_windows({7: 2, 5: 3, 3: 4, 10: 1}, 10)
    assert len({row[3] for row in layout}) <= 7
    assert (10, 0, 1, 0, 0) in layout
    assert packing._closest({6: 1, 4: 5, 3: 1}, 9) == {6: 1, 3: 1}


def test_mixing_meets_the_weights_and_repeats_itself(spark):
    docs = documents(spark, ["x" * 10] * 6000)
    rates = mixing.repetition_rates(docs, {"s0": 3.0, "s1": 1.0, None: 1.0})
    mixed = mixing.mix_sources(docs, rates)
    assert mixed.columns == ["doc_id", "text", "source", "n_words", "id", "copy"]
    share = {r["source"]: r["count"] / 6000 for r in mixed.groupBy("source").count().collect()}
    assert set(share) == {"s0", "s1", None}
    assert share["s0"] == pytest.approx(0.6, abs=0.05)
    assert share[None] == pytest.approx(0.2, abs=0.05)
    again = mixing.mix_sources(docs, rates)
    assert mixed.select("doc_id", "copy").exceptAll(again.select("doc_id", "copy")).count() == 0
    assert sorted(r["copy"] for r in mixed.where("doc_id = 3").collect()) == list(
        range(1, mixed.where("doc_id = 3").count() + 1))


def test_repetitions_invert_the_poisson_distribution(spark):
    for rate in (0.0, 1e-9, 0.3, 1.0, 7.5, 150.0, 2500.0):
        first, chances = mixing.cumulative_chances(rate)
        exact = [math.fsum(math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else k == 0
                           for k in range(n + 1)) for n in range(first, first + len(chances), 37)]
        assert chances[::37] == pytest.approx(exact, abs=1e-11)
    started = time.monotonic()
    first, chances = mixing.cumulative_chances(1e6)
    assert time.monotonic() - started < 1 and len(chances) < 25_000
    assert first + np.searchsorted(chances, 0.5) == 1_000_000 and chances[-1] == pytest.approx(1)
    names = "doc_id long, text string, source string, _source string, _id int, first int, doc string"
    docs = spark.createDataFrame([(i, "x", "big" if i else "tiny", "own", 1, 2, "d") for i in range(50)], names)
    rates = spark.createDataFrame([("big", 0.5), ("tiny", 20000.0)], "source string, rate double")
    counts = {r["doc_id"]: r["count"] for r in mixing.mix_sources(docs, rates).groupBy(
        *docs.columns).count().collect()}
    assert abs(counts.pop(0) - 20000) < 6 * 20000 ** 0.5 and 5 < sum(counts.values()) < 50


def test_licenses_keep_the_outermost_detection(spark):
    texts = [None, "", "Licensed under the Apache License, Version 2.0!",
             "x CC-BY-NC y cc by nc", "This is under the MIT license.", "permit the license",
             "GPL v3 and all rights reserved", "under the mit licenses"]
    rows = {r["doc_id"]: r for r in licenses.detect_licenses(documents(spark, texts)).collect()}
    labels = [[d["label"] for d in rows[i]["detections"]] for i in range(len(texts))]
    assert labels[:2] == [[], []] and labels[2] == ["apache-2"]
    assert [(b["first"], b["label"]) for b in rows[3]["base"]] == [(1, "cc-by-nc"), (5, "cc-by-nc")]
    assert [(b["first"], b["last"]) for b in rows[4]["base"]] == [(2, 5)]
    assert labels[5] == [] and labels[6] == ["gpl-3", "proprietary"]
    assert rows[7]["base"] == [] and rows[2]["n_words"] == 8 and rows[1]["n_words"] == 0


def test_licenses_that_texts_cite_without_a_version(spark):
    cited = {"Released under the BSD license": "bsd", "Licensed under the GPL": "gpl", "GNU LGPL": "lgpl",
             "Licensed under the Apache License": "apache", "Mozilla Public License": "mpl",
             "GNU General Public License, version 3": "gpl-3", "the FreeBSD licence": "bsd-2-clause",
             "Apache License 2.0": "apache-2", "under the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
             "Licensed under the GNU General Public License, version 2": "gpl-2", "GPLv3": "gpl-3",
             "the BSD 3-Clause License": "bsd-3-clause", "Mozilla Public License 2.0": "mpl-2",
             "your account, an Apache server and some gnus": None}
    found = licenses.detect_licenses(documents(spark, [f"Note: {text}. It" for text in cited])).collect()
    labels = {text: {d["label"] for d in row["detections"]}
              for text, row in zip(cited, sorted(found, key=lambda r: r["doc_id"]))}
    assert labels == {text: {label} if label else set() for text, label in cited.items()}


def test_toxicity_is_learned_from_document_labels(spark):
    # Made-up words stand for insults: "grobl" and its inflections.
    draw = random.Random(1)
    texts, labels = [], []
    for i in range(900):
        toxic = i % 4 == 0
        sentences = [" ".join(f"word{draw.randrange(300)}" for _ in range(6)) for _ in range(8)]
        if toxic:
            sentences[draw.randrange(8)] += f" Grobl{draw.choice(['', 'en', 'ish', 'y'])}"
        texts.append(". ".join(sentences))
        labels.append((i, int(toxic)))
    lines = "word1 word2\n" * 200_000
    docs = documents(spark, [*texts, None, "", "no label. You grobler. Fine", lines,
                             lines + "You grobler"])
    known = spark.createDataFrame([*labels[:600], (600, None)], "doc_id long, toxic int")
    model = toxicity.train(toxicity.labelled_documents(docs, known))
    rows = {r["doc_id"]: r for r in toxicity.score_documents(docs, model).collect()}
    right = sum((rows[i]["score"] >= 0.5) == bool(toxic) for i, toxic in labels[600:])
    assert right >= 295
    assert rows[900]["score"] == rows[901]["score"] == 0
    assert rows[902]["offending"] == rows[904]["offending"] == ["You grobler"]
    assert rows[903]["score"] < 0.5 <= rows[904]["score"]
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, model).collect()}
    assert kept == {i for i, r in rows.items() if r["score"] < 0.5}


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(toxicity.labelled_documents(docs, labels))
    results = [near_text.near_duplicates(docs), substrings.remove_repeated(docs),
               mixing.mix_sources(docs, mixing.repetition_rates(docs)),
               licenses.detect_licenses(docs), toxicity.score_documents(docs, model),
               packing.place_pieces(packing.token_pieces(docs, packing.tokenizer_file()))]
    assert [r.count() for r in results] == [0] * 6


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.count() > 0.7 * docs.count()
    assert corpus_pipeline.run(spark, folder).count() > 0
