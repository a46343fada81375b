"""Vector operators against all pairs, and page operators on small hand-written pages."""

from __future__ import annotations

import gzip
import zlib

import numpy as np
from pyspark.sql import functions as F

from basketmine.llm import near_vectors, top_vectors, wrappers
from basketmine.llm.html import text_blocks
from basketmine.llm.warc import derive_records, write_warc
from basketmine.llm.wrappers import align, as_wrapper, extract_main_text, fold

SCHEMA = "vec_id long, embedding array<float>, label int, id string, block int"


def vectors(spark, seed=2):
    draw = np.random.default_rng(seed)
    rows = []
    for i in range(240):
        near = rows and draw.random() < 0.5
        v = (np.array(rows[draw.integers(len(rows))]) + draw.normal(0, 0.06, 16) if near
             else draw.normal(0, 0.25, 16))
        rows.append([float(np.float32(x)) for x in v])
    rows += [rows[0], rows[0], [2 * x for x in rows[0]]]
    odd = [None, [0.0] * 16, [], [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    table = [(i, v, i % 2, "own", 7) for i, v in enumerate([*rows, *odd])] + [(999, rows[0], None, "", 0)]
    return table, spark.createDataFrame(table, SCHEMA)


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 4)
    table, df = vectors(spark)
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label, *_ in table[:243]}
    near = {i: [j for j in usable if j != i and (i - j) % 2 == 0 and usable[i] @ usable[j] >= 0.93]
            for i in usable}
    component = {row[0]: row[0] for row in table}
    for _ in usable:
        for i, others in near.items():
            component[i] = min([component[i], *(component[j] for j in others)])
    found = near_vectors.near_vectors(df).collect()
    assert sum(map(len, near.values())) > 100
    assert sorted(map(tuple, found)) == sorted(
        (row[0], len(near.get(row[0], [])), component[row[0]]) for row in table)


def test_top_vectors_equal_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(top_vectors, "SHARD", 50)
    monkeypatch.setattr(top_vectors, "QUERY_BLOCK", 10)
    table, df = vectors(spark)
    usable = {i: np.floor(256 * np.array([*v, *[0.0] * (16 - len(v))])) for i, v, *_ in table
              if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in usable if i % 9 == 0):
        scores = sorted((-int(usable[q] @ x), i) for i, x in usable.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    found = top_vectors.top_vectors(df, F.col("vec_id") % 9 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_vectors.top_vectors(df.where("false"), F.lit(True)).count() == 0
    assert near_vectors.near_vectors(df.where("false")).count() == 0


def test_alignment_makes_optional_and_repeated_groups():
    first, second = as_wrapper(["a", "b", "b", "c"]), as_wrapper(["a", "b", "d", "c"])
    assert align(first, second) == [["a", False, False], ["b", True, False], ["d", False, True],
                                    ["c", False, False]]


def test_repeated_groups_of_any_length_are_folded():
    group = [f"t{i}" for i in range(40)]
    left, members = fold(["x", *group * 3, "y", "y"])
    assert left == ["x", *group, "y"] and members[1] == [1, 41, 81] and members[-1] == [121, 122]
    draw = np.random.default_rng(3)
    for length in range(60):
        tokens = [str(t) for t in draw.integers(0, 4, length)]
        left, members = fold(tokens)
        assert sorted(i for places in members for i in places) == list(range(length))
        assert all({tokens[i] for i in places} == {token} for token, places in zip(left, members))
        assert not any(left[i:i + n] == left[i + n:i + 2 * n] for n in range(1, len(left) // 2 + 1)
                       for i in range(len(left) - 2 * n + 1))


PAGE = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a>Menu</a>"
        "</nav>{}<footer>&copy; us</footer></body></html>")


def test_article_text_without_its_surroundings(spark):
    article = ("<article><header><h1>A &amp; B</h1></header><p>One\n <b>two</b><br>three<p>four"
               "<div class='share-box'>Share</div><section id=comments><p>First!</p></section></article>")
    plain = "<div class=banner>Buy</div><div><p>Welcome</p><p>text {}</p></div>"
    rows = [(1, "http://a.example/1", PAGE.format(article)), (2, "http://a.example/2", None),
            (3, "http://b.example/1", PAGE.format(plain.format(1))),
            (4, "http://b.example/2", PAGE.format(plain.format(2))), (5, None, "<p>lost"),
            (6, "http://a.example/3", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert texts == {1: "A & B\nOne two three\nfour", 2: "", 3: "Welcome\ntext 1",
                     4: "Welcome\ntext 2", 5: "lost", 6: ""}
    assert extract_main_text(df.where("false")).count() == 0


def test_layout_classes_do_not_hide_the_article():
    def shown(page):
        return [text for place, text, _ in text_blocks(page) if "!" not in place]

    for page in ("<body class='home right-sidebar'><p>Text", "<div class='content no-sidebar'><p>Text",
                 "<article class='post comments-open'><p>Text", "<main id=search><p>Text",
                 "<div class=overflow-hidden><p>Text", "<article><div class=header-box><p>Text",
                 "<div aria-hidden='false'><p>Text", "<div data-state=hidden title='display: none'><p>Text"):
        assert shown(page) == ["Text"], page
    for page in ("<div class='left sidebar'><p>Text", "<div id=cookie-banner><p>Text",
                 "<div hidden><p>Text", "<div class=a style='color:red; display:none'><p>Text",
                 "<article hidden><p>Text", "<div role=navigation><p>Text"):
        assert shown(page) == [], page


def test_texts_that_change_on_any_page_are_kept(spark):
    # In the order of their first texts, the first and last page have the same heading.
    heads = ["Same", "Other", "Third", "Same"]
    first = sorted("abcd", key=lambda text: zlib.crc32(text.encode()))
    rows = [(i, "http://c.example/", f"<div><p>{text}</p><h2>{head}</h2></div>")
            for i, (text, head) in enumerate(zip(first, heads))]
    spread = spark.sparkContext.parallelize(rows, 4).toDF("page_id long, url string, html string")
    for pages in (spread, spread.coalesce(1)):
        texts = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
        assert texts == {i: f"{text}\n{head}" for i, (text, head) in enumerate(zip(first, heads))}


def test_a_host_may_mix_pages_with_and_without_an_article_element(spark):
    pages = {1: "<p>Site</p><article><p>One</article>", 2: "<p>Site</p><article><p>Two</article>",
             3: "<h3>Site</h3><div><p>Three</div>", 4: "<h3>Site</h3><div><p>Four</div>",
             5: "<section><p>Five</section>"}
    df = spark.createDataFrame([(i, "http://d.example/", page) for i, page in pages.items()],
                               "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert texts == {1: "One", 2: "Two", 3: "Three", 4: "Four", 5: "Five"}


def test_hosts_with_many_different_streams_are_aligned_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "ALIGNED_TOGETHER", 3)
    rows = [(i, f"http://{'e' if i else 'f'}.example/", "<h1>Site</h1><div>" + "".join(
        f"<{tag}>{tag} {i}</{tag}>" for bit, tag in enumerate(("h2", "p", "pre", "h3", "dt"))
        if i >> bit & 1) + "</div>") for i in range(32)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["host"]: [list(n) for n in r["nodes"]] for r in wrappers.infer_wrappers(df).collect()}
    nodes = found["e.example"]
    article = {node[0] for node, inside in zip(nodes, wrappers.article_nodes(nodes)) if inside}
    assert len(found) == 2 and found["e.example"][0][0].startswith("h1=")
    assert article == {"div/dt", "div/h2", "div/h3", "div/p", "div/pre"}
    texts = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert texts == {i: "\n".join(f"{tag} {i}" for bit, tag in enumerate(("h2", "p", "pre", "h3", "dt"))
                                  if i >> bit & 1) or "Site" for i in range(32)}


def test_text_around_the_article_stays_out(spark):
    around = ["<div class='reader-comments'><p>No</div>", "<div class=left-sidebar><p>No</div>",
              "<div id=main-nav>No</div>", "<div class=related-posts><p>No</div>",
              "<div class=top-banner>No</div>", "<ul><li class=comment><p>No<p>No</ul>",
              "<table><tr><td class=sidebar><p>No</table>", "<span class=advert>No <b>no</b></span>"]
    rows = [(i, f"http://{host}.example/", before.format(f"<p data-x=it's>Text {i} <i>it's</i>{part}<p>End {i}"))
            for i, (host, before, part) in enumerate(
                (host, before, part) for host, before in (("g", "<article>{}</article>"), ("h", "<div>{}</div>"))
                for part in around)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert texts == {i: f"Text {i} it's\nEnd {i}" for i, *_ in rows}


def test_the_place_in_the_wrapper_decides_not_the_tags(spark):
    # The same elements and words stand before, in and after the article.
    page = ("<body><div><h2>Intro</h2><p>We use your data</p></div>{}<div><h2>Intro</h2><p>Text {}</p>"
            "<ul><li>Read on</li></ul></div><div><h2>Intro</h2><p>All rights reserved</p></div></body>")
    rows = [(i, "http://i.example/", page.format("<div><p>New: see below</p></div>" * (i % 3 > 0), i))
            for i in range(9)]
    rows += rows[:1] * 20
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = sorted((r["page_id"], r["text"]) for r in extract_main_text(df).collect())
    assert texts == sorted((i, f"Intro\nText {i}\nRead on") for i, *_ in rows)


def test_derived_records_refer_to_their_response(spark, tmp_path):
    head = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a/",
            "WARC-Payload-Digest": "sha1:ABC"}
    body = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<title>Tï</title><p>é"
    df = spark.createDataFrame(
        [(head, bytearray(body.encode("latin-1"))), ({**head, "WARC-Record-ID": "<urn:uuid:2>"}, None),
         ({**head, "WARC-Type": "request"}, bytearray(b"GET /"))],
        "headers map<string,string>, content binary")
    made = derive_records(df)
    rows = [r for r in made.collect() if r["headers"]["WARC-Refers-To"] == "<urn:uuid:1>"]
    notes, text = sorted(rows, key=lambda r: r["headers"]["WARC-Type"], reverse=True)
    assert made.count() == 4 and text["content"].split("\n")[-1] == "é"
    assert f"conversion-record: {text['headers']['WARC-Record-ID']}" in notes["content"]
    assert "source-warc-payload-digest: sha1:ABC" in notes["content"]
    assert "http-status: 200" in notes["content"] and "title: Tï" in notes["content"]
    write_warc(made.coalesce(1), str(tmp_path / "out"))
    file, = (tmp_path / "out").glob("*.gz")
    data = gzip.decompress(file.read_bytes())
    for _ in range(4):
        fields, _, rest = data.partition(b"\r\n\r\n")
        length = int(dict(f.split(b": ", 1) for f in fields.split(b"\r\n")[1:])[b"Content-Length"])
        assert fields.startswith(b"WARC/1.1\r\n") and rest[length:length + 4] == b"\r\n\r\n"
        data = rest[length + 4:]
    assert not data


def test_archived_bodies_are_decoded_and_only_texts_converted(spark):
    page = "<title>T</title><header><h1>Headline</h1></header><p>é <b class=ad>x</b>".encode()
    packed = gzip.compress(page[:30]) + gzip.compress(page[30:])
    chunked = b"".join(b"%x;note\r\n%s\r\n" % (len(part), part)
                       for part in (packed[:20], packed[20:])) + b"0\r\n\r\n"
    raw = zlib.compressobj(wbits=-15)
    cases = {
        "plain": ("Content-Type: text/html", page),
        "chunked": ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked),
        "zlib": ("Content-Encoding: deflate", zlib.compress(page)),
        "deflate": ("Content-Encoding: deflate", raw.compress(page) + raw.flush()),
        "stored": ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", page),
        "text": ("Content-Type: text/plain", b"a < b\n  c"),
        "image": ("Content-Type: image/png", b"\x89PNG"),
        "other": ("Content-Encoding: br", b"\x0b\x02")}
    rows = [({"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Truncated": "length"},
             bytearray(b"HTTP/1.1 200 OK\r\n" + fields.encode() + b"\r\n\r\n" + body))
            for name, (fields, body) in cases.items()]
    made = derive_records(spark.createDataFrame(rows, "headers map<string,string>, content binary")).collect()
    texts = {r["headers"]["WARC-Refers-To"]: r["content"] for r in made
             if r["headers"]["WARC-Type"] == "conversion"}
    notes = {r["headers"]["WARC-Refers-To"]: r["content"] for r in made
             if r["headers"]["WARC-Type"] == "metadata"}
    assert texts == {**dict.fromkeys(("plain", "chunked", "zlib", "deflate", "stored"), "Headline\né x"),
                     "text": "a < b\n  c"}
    assert set(notes) == set(cases)
    assert all("source-warc-truncated: length" in note for note in notes.values())
    assert all(("conversion-record" in notes[name]) == (name in texts) for name in cases)
