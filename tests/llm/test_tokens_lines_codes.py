"""Token alignment, line rules and vector codes against plain loops over small made-up rows:
null, empty and repeated rows, odd characters, ties and columns with clashing names included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketmine.llm import jobs, line_rules, packing, token_alignment, vector_codes

SCHEMA = ("doc_id long, text string, source string, pairs string, _row int, host int, "
          "content string, line string")


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, text, sources[i % len(sources)], "own", 1, 2, "own", "own")
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def save(spark, df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


ODD_TEXTS = [
    None, "", " ", "\n", "a", "a ", "  two  spaces \n\n  and lines \r\n", "The the THE the",
    "it's 12,345 ümläut Straße", "中文字符 没有空格", "🦄𒀀 emoji 👩‍👩‍👧 \x00 zero", "a▁b kept out",
    "<|endoftext|> </s> <s> <unk> <0x0A>", " no-break space　wide \x1f unit",
    "é combining ﬁ ligature Ⅳ", "x" * 3000, "word " * 2000, "\t tab\tand  more\t ", "a", "a ▁",
]


def expected_tokens(texts):
    """Every text tokenized whole, and its links one by one."""
    a = Tokenizer.from_file(packing.tokenizer_file())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(
        model_file=packing.tokenizer_file("piece_bpe_32k.model"))
    byte_of = token_alignment.byte_level_characters()
    found = []
    for text in texts:
        data = (" " + (text or "")).encode()
        a_ids = a.encode(data.decode(), add_special_tokens=False).ids if text else []
        b_ids = list(b.encode(text)) if text else []
        a_bytes = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                   else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            found.append(([], [], []))
            continue
        a_ends, b_ends = (np.cumsum([len(t) for t in tokens]) for tokens in (a_bytes, b_bytes))
        groups, i, j = [], 0, 0
        for end in sorted({*a_ends.tolist()} & {*b_ends.tolist()}):
            i_end, j_end = (int(np.searchsorted(ends, end, "right")) for ends in (a_ends, b_ends))
            groups.append((a_ids[i:i_end], b_ids[j:j_end]))
            i, j = i_end, j_end
        found.append((a_ids, b_ids, groups))
    return found


@pytest.mark.parametrize("broadcast", [1 << 18, 20, 0])
def test_token_links_equal_whole_texts(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast)
    draw = random.Random(4)
    texts = ODD_TEXTS + [" ".join(draw.choice(["the", "tokens,", "zürich", "align\nment", "été.", "(x)"])
                                  for _ in range(draw.randrange(1, 90))) for _ in range(40)]
    save(spark, documents(spark, texts), tmp_path, "documents")
    tokens = expected_tokens(texts)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for _, _, groups in tokens]
    n_docs = Counter(pair for one in links for pair in one)
    highest = defaultdict(int)
    for (x, _), n in n_docs.items():
        highest[x] = max(highest[x], n)
    expected = []
    for i, ((a, b, groups), one) in enumerate(zip(tokens, links)):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        expected.append((
            i, len(a), len(b), len(groups), sum(one.values()),
            sum(n for pair, n in one.items() if n_docs[pair] == highest[pair[0]]),
            sum(n * n_docs[pair] for pair, n in one.items()),
            hashlib.sha256(written.encode()).hexdigest() if written else ""))
    found = jobs.token_links(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == expected
    assert sum(row[1] == 0 for row in expected) == 4


def test_spans_are_forgotten_without_a_change(monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 3)
    monkeypatch.setattr(token_alignment, "CHUNK", 8)
    with open(packing.tokenizer_file(), encoding="utf-8") as a, \
            open(packing.tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read())
    texts = [text for text in ODD_TEXTS if text]
    expected = [written for _, _, groups in expected_tokens(texts) for written in [";".join(
        f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)]]
    for start in (0, 5, 0):
        block = token_alignment._align_block(aligner, texts[start:])
        assert block.column(4).to_pylist() == expected[start:]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def line_texts():
    draw = random.Random(8)
    texts = [None, "", " \n\t", "ab " * 7, "ab " * 8, "ab " * 9, "# * | <x> & 50% $5", "ü ö\nü ö\n\nü  ö"]
    for i in range(200):
        lines = [" ".join(f"w{draw.randrange(900)}é" for _ in range(draw.randrange(1, 12)))
                 for _ in range(draw.randrange(1, 9))]
        if i % 3 == 0:
            lines.insert(draw.randrange(len(lines) + 1), draw.choice(["Share  This page", "share this PAGE "]))
        if i % 5 == 0:
            lines.append(draw.choice(lines))
        if i % 4 == 0:
            lines += [" ".join(f"menu{j}" for j in range(40)), ""]
        texts.append("\n".join(lines))
    return texts + [texts[20]] * 30


def test_line_rules_equal_a_plain_count(spark, tmp_path):
    texts, sources = line_texts(), ("a", "b", None)
    save(spark, documents(spark, texts, sources), tmp_path, "documents")

    def normal(line):
        return " ".join(word.translate({c: c + 32 for c in range(65, 91)}) for word in words_of(line))

    contents = defaultdict(set)
    for i, text in enumerate(texts):
        contents[sources[i % 3]].add(text)
    holders = {source: Counter(line for text in own for line in {
        normal(line) for line in (text or "").split("\n")} - {""}) for source, own in contents.items()}
    expected = []
    for i, text in enumerate(texts):
        words, source = words_of(text), sources[i % 3]
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        windows = defaultdict(list)
        for j in range(len(words) - 7):
            windows[tuple(words[j:j + 8])].append(j)
        repeated = {j + k for at in windows.values() if len(at) > 1 for j in at for k in range(8)}
        limit = max(10, 0.02 * len(contents[source]))
        removed = sum(len(words_of(line)) for line in lines if holders[source][normal(line)] > limit)
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                         len(lines) - len(set(lines)), len(repeated), failed,
                         not failed and len(words) - removed >= len(words) / 2, removed))
    found = jobs.quality_rules(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == expected
    assert 0 < sum(row[8] > 0 for row in expected) and any(not r[6] and not r[7] for r in expected)

    docs = documents(spark, texts, sources)
    kept = {row["doc_id"]: row["text"] for row in line_rules.clean_documents(docs.union(docs)).collect()}
    assert sorted(kept) == [row[0] for row in expected if row[7]]
    for i, text in kept.items():
        own = holders[sources[i % 3]]
        limit = max(10, 0.02 * len(contents[sources[i % 3]]))
        assert text == "\n".join(line for line in texts[i].split("\n") if own[normal(line)] <= limit)


def test_vector_codes_equal_a_plain_search(spark, tmp_path):
    draw = np.random.default_rng(6)
    centres = draw.normal(0, 0.3, (20, 48))
    rows = [[float(np.float32(x)) for x in centres[draw.integers(20)] + draw.normal(0, 0.1, 48)]
            for _ in range(300)]
    rows[7] = rows[3]
    odd = [None, [None] + [0.1] * 47, [float("nan")] * 48, [float("-inf")] * 48]
    table = [(1000 - i, v, None if i % 4 == 3 else i % 4, "own", 1) for i, v in enumerate(rows + odd)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int, x string, error int")
    save(spark, df, tmp_path, "embeddings")

    whole = {i: [[int(np.floor(256 * x)) for x in v[p:p + 3]] for p in range(0, 48, 3)]
             for i, v, *_ in sorted(table, key=lambda row: row[0])[len(odd):]}
    books = [[parts[p] for parts in list(whole.values())[:64]] for p in range(16)]

    def best(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for parts in whole.values():
                members[best(parts[p], book)[1]].append(parts[p])
            books[p] = [[sum(x) // len(members[n]) for x in zip(*members[n])] if n in members else entry
                        for n, entry in enumerate(book)]
    coded = {i: [best(part, book) for part, book in zip(parts, books)] for i, parts in whole.items()}
    error = {i: sum(d for d, _ in code) for i, code in coded.items()}
    label = {row[0]: row[2] for row in table}
    by_label = Counter()
    for i, e in error.items():
        by_label[label[i]] += e
    digest = hashlib.sha256(",".join(
        str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = jobs.compressed_vectors(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [
        (i, "".join(f"{n:02x}" for _, n in code), error[i], by_label[label[i]], digest)
        for i, code in coded.items()]


def test_short_and_few_vectors_have_codes(spark):
    table = [(2, [0.5] * 20, "x"), (1, [], None), (1, [1e30], None), (None, [0.25], "x"), (2, [0.5] * 20, "x")]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, label string")
    coded, codebooks, n = vector_codes.compress_vectors(df)
    rows = vector_codes.with_label_errors(coded).collect()
    assert n == 20 and codebooks.shape == (16, 5, 2) and len(rows) == 5
    assert all(row["error"] == row["label_error"] == 0 for row in rows)
    assert vector_codes.codebooks_text(codebooks, n).count(",") == 5 * 20 - 1


def test_transform_orders_by_sign_changes_and_keeps_distances():
    eye = vector_codes.transform(np.eye(8, dtype=np.int64)).T
    assert [int((row[1:] != row[:-1]).sum()) for row in eye] == list(range(8))
    draw = np.random.default_rng(1)
    x, y = draw.integers(-999, 999, (2, 50, 5))
    gap = ((vector_codes.transform(x) - vector_codes.transform(y)) ** 2).sum(axis=1)
    assert (gap == 8 * ((x - y) ** 2).sum(axis=1)).all()


def test_empty_tables_give_empty_results(spark, tmp_path):
    save(spark, documents(spark, ["x"]).where("false"), tmp_path, "documents")
    save(spark, spark.createDataFrame([], "vec_id long, embedding array<float>, label int"),
         tmp_path, "embeddings")
    for job in (jobs.token_links, jobs.quality_rules, jobs.compressed_vectors):
        assert job(spark, str(tmp_path)).count() == 0
    assert line_rules.clean_documents(documents(spark, ["x"]).where(F.lit(False))).count() == 0
