"""Main text of web pages, found with wrappers inferred from the pages of each host.

A page is read as a stream of tokens: opened containers, strings and text slots, each named by
its place among the elements. Text marked as a menu, advert, comment or the like by its element
or names is no part of the stream. On a host's pages without an article or main element, texts
that most different pages share at the same place are strings of the template; all other texts
fill slots.

Repeated groups of a stream are folded into one. The streams of one host are then aligned one
after another: where two agree, the token stays; where they differ, it becomes optional; what
then stands there twice becomes a repeated group. The outcome is one expression without
alternatives, the wrapper. A host has one for its pages with text in an article or main element
and one for its plain pages, as they come from different templates.

The article is chosen on the wrapper: the article or main element, or on plain pages the
containers with a text slot and all that is inside them. Every page is matched against its
wrapper, and the blocks that fall on tokens of the article are its text. So a heading that all
articles share stays, while the same words in a footer go.

Hosts are first reduced to their different streams, so a host with a third of all pages sends
only what differs. Streams of one host are aligned in groups of bounded size, whose wrappers are
aligned in groups again until one is left. A page with a null or empty html has an empty text; a
plain page on which nothing but the template is found keeps all its unmarked text. Pages without
a host share their wrappers. Repeated rows give repeated results. Only the id, url and html are
read.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import chain, takewhile

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketmine.llm.html import ARTICLE_TAGS, PAGE_TAGS, text_blocks
from basketmine.session import materialize, maybe_broadcast

# Streams, or wrappers of streams, of one host that a task aligns at a time.
ALIGNED_TOGETHER = 64
# Tokens by whose last occurrences longer repeated groups are looked up.
_GRAM = 4
NODE = "struct<token:string,repeated:boolean,optional:boolean>"


def fold(tokens: list[str]) -> tuple[list[str], list[list[int]]]:
    """Fold runs of repeated groups, of any length, into one group: the tokens left, and for
    each the positions that it stands for."""
    left: list[str] = []
    members: list[list[int]] = []
    ends: dict[tuple[str, ...], list[int]] = defaultdict(list)

    def gram(end: int) -> tuple[str, ...]:
        return tuple(left[max(0, end + 1 - _GRAM):end + 1])

    for position, token in enumerate(tokens):
        left.append(token)
        members.append([position])
        end = len(left) - 1
        sizes = chain(range(1, _GRAM), (end - before for before in reversed(ends[gram(end)])))
        size = next((size for size in takewhile(lambda size: 2 * size <= len(left), sizes)
                     if left[-size:] == left[-2 * size:-size]), None)
        if size is None:
            ends[gram(end)].append(end)
            continue
        for at in range(end, end - size, -1):
            members[at - size] += members[at]
            if at < end:
                ends[gram(at)].pop()
        del left[-size:], members[-size:]
    return left, members


def as_wrapper(tokens: list[str]) -> list[list]:
    """The wrapper of a single stream. Nodes are [token, repeated, optional]."""
    return [[token, len(places) > 1, False] for token, places in zip(*fold(tokens))]


def align(wrapper: list[list], other: list[list]) -> list[list]:
    """Generalize the wrapper so that it also matches what the other one does."""
    merged = []
    match = SequenceMatcher(None, [n[0] for n in wrapper], [n[0] for n in other], autojunk=False)
    for kind, a, b, c, d in match.get_opcodes():
        if kind == "equal":
            merged += [[x[0], x[1] or y[1], x[2] or y[2]] for x, y in zip(wrapper[a:b], other[c:d])]
        else:
            merged += [[token, repeated, True]
                       for token, repeated, _ in [*wrapper[a:b], *other[c:d]]]
    return [[token, len(places) > 1 or merged[places[0]][1], all(merged[i][2] for i in places)]
            for token, places in zip(*fold([n[0] for n in merged]))]


def match_stream(wrapper: list[list], stream: list[str]) -> list[int]:
    """The wrapper's node for each token of a folded stream. The match goes on to the next such
    node, but stays in a repeated group, from its start if need be, while it can."""
    places: dict[str, list[int]] = defaultdict(list)
    first, last = list(range(len(wrapper))), list(range(len(wrapper)))
    for i, node in enumerate(wrapper):
        places[node[0]].append(i)
        if i and node[1] and wrapper[i - 1][1]:
            first[i] = first[i - 1]
    for i in range(len(wrapper) - 2, -1, -1):
        if wrapper[i][1] and wrapper[i + 1][1]:
            last[i] = last[i + 1]
    at, found = -1, []
    for token in stream:
        low, high = (first[at], last[at]) if at >= 0 else (0, -1)
        at = min(places[token], key=lambda i: (not low <= i <= high, i <= at, abs(i - at)))
        found.append(at)
    return found


def _in_article(token: str) -> bool:
    return "!" not in token and not ARTICLE_TAGS.isdisjoint(token.rstrip(">").split("/"))


def article_nodes(wrapper: list[list]) -> list[bool]:
    """Which nodes of the wrapper belong to the article."""
    inner = [_in_article(token) for token, *_ in wrapper]
    if any(inner):
        return inner
    opened = {"": -1}
    around: list[list[int]] = []
    filled = set()
    for i, (token, *_) in enumerate(wrapper):
        containers: list[int] = []
        if token.endswith(">"):
            opened[token[:-1]] = i
        else:
            place, string, _ = token.partition("=")
            parts = place.split("/")[:-1]
            # The page's own elements hold everything, so they count for their direct text only.
            containers = [opened.get("/".join(parts[:n]), -1) for n in range(len(parts), -1, -1)
                          if n == len(parts) or n and parts[n - 1] not in PAGE_TAGS]
            if not string:
                filled.add(containers[0])
        around.append(containers)
    return [not filled.isdisjoint(containers) for containers in around]


def _outline(page: str | None) -> tuple[list[str], list[int], list[str]]:
    """A page's tokens, for each a hash of its place and text (0 for containers), and the texts."""
    tokens, hashes, texts = [], [], []
    for place, text, opened in text_blocks(page):
        if "!" in place:
            continue
        parts = place.split("/")[:-1]
        for n in range(len(parts) - opened, len(parts)):
            tokens.append("/".join(parts[:n + 1]) + ">")
            hashes.append(0)
            texts.append("")
        digest = hashlib.blake2b(f"{place}={text}".encode("utf-8", "replace"), digest_size=8)
        tokens.append(place)
        hashes.append(int.from_bytes(digest.digest(), "big", signed=True) or 1)
        texts.append(text)
    return tokens, hashes, texts


def _with_strings(tokens: list[str], hashes: list[int], shared: frozenset[int]) -> list[str]:
    """The tokens, with the template's strings told from text slots."""
    return [f"{t}={h}" if h in shared else t for t, h in zip(tokens, hashes)] if shared else tokens


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode("utf-8", "replace")).hexdigest()[:32]


def _host(url_col: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), "://([^/?#]*)", 1))


_NODES = pa.list_(pa.struct([("token", pa.string()), ("repeated", pa.bool_()),
                             ("optional", pa.bool_())]))
_FIELDS = ("token", "repeated", "optional")
_OUTLINE = pa.schema([("host", pa.string()), ("plain", pa.bool_()), ("id", pa.string()),
                      ("tokens", pa.list_(pa.string())), ("hashes", pa.list_(pa.int64())),
                      ("nodes", _NODES)])
_STREAM = pa.schema([("host", pa.string()), ("plain", pa.bool_()), ("id", pa.string()),
                     ("nodes", _NODES)])


def _rows(schema: pa.Schema, rows: dict[tuple, tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, (*key, *values))) for key, values in rows.items()], schema=schema)


def _named(wrapper: list[list]) -> list[dict]:
    return [dict(zip(_FIELDS, node)) for node in wrapper]


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different outlines of a batch. Pages with an article element need no strings, so
    they are folded at once and differ by structure alone."""
    for batch in batches:
        seen: dict[tuple, tuple] = {}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            tokens, hashes, _ = _outline(page)
            if any(map(_in_article, tokens)):
                wrapper = as_wrapper(tokens)
                seen.setdefault((host, False, _digest(wrapper)), ([], [], _named(wrapper)))
            else:
                seen.setdefault((host, True, _digest(tokens, hashes)), (tokens, hashes, []))
        yield _rows(_OUTLINE, seen)


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different wrappers of single pages in a batch of outlines."""
    for batch in batches:
        seen: dict[tuple, tuple] = {}
        for host, plain, name, tokens, hashes, nodes, shared in zip(
                *(column.to_pylist() for column in batch.columns)):
            if plain:
                wrapper = as_wrapper(_with_strings(tokens, hashes, frozenset(shared or ())))
                name, nodes = _digest(wrapper), _named(wrapper)
            seen.setdefault((host, plain, name), (nodes,))
        yield _rows(_STREAM, seen)


def shared_strings(outlines: DataFrame) -> DataFrame:
    """``(host, shared)``: hashes of the texts on more than half of a host's different plain
    pages. There are at most twice as many as an average page has texts."""
    plain = outlines.where("plain")
    pages = plain.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where("pages > 1")
    texts = (plain.select("host", F.explode(F.array_distinct("hashes")).alias("text"))
             .where("text != 0").groupBy("host", "text").count())
    return (texts.join(maybe_broadcast(materialize(pages)), "host").where("2 * count > pages")
            .groupBy("host").agg(F.sort_array(F.collect_list("text")).alias("shared")))


def _align_all(rows: pd.DataFrame) -> list[list]:
    """One wrapper for all rows, taken in a fixed order so that it is the same in every run."""
    wrapper = None
    for nodes in rows.sort_values("id")["nodes"]:
        other = [[node[field] for field in _FIELDS] for node in nodes]
        wrapper = other if wrapper is None else align(wrapper, other)
    return wrapper or []


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row for the plain pages of each host and one for its others: the ``nodes`` of their
    wrapper and, for plain pages, the ``shared`` strings of the template."""
    outlines = materialize(
        pages.select(_host(url_col).alias("host"), F.col(html_col).alias("html"))
        .mapInArrow(_outlines, "host string, plain boolean, id string, tokens array<string>, "
                               f"hashes array<long>, nodes array<{NODE}>")
        .dropDuplicates(["host", "plain", "id"]))
    shared = materialize(shared_strings(outlines))
    streams = materialize(
        outlines.join(maybe_broadcast(shared), "host", "left")
        .select("host", "plain", "id", "tokens", "hashes", "nodes", "shared")
        .mapInArrow(_streams, f"host string, plain boolean, id string, nodes array<{NODE}>")
        .dropDuplicates(["host", "plain", "id"]))
    counts = materialize(streams.groupBy("host", "plain").count())
    parts = F.ceil(F.col("count") / ALIGNED_TOGETHER)
    wrappers = (streams.join(maybe_broadcast(counts), ["host", "plain"])
                .withColumn("part", F.pmod(F.xxhash64("id"), parts)))

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "plain": [key[1]], "part": [key[2]],
                             "id": [rows["id"].min()], "nodes": [_named(_align_all(rows))]})

    left = counts.agg(F.max(parts)).first()[0] or 1
    while True:
        wrappers = wrappers.groupBy("host", "plain", "part").applyInPandas(
            merge, f"host string, plain boolean, part long, id string, nodes array<{NODE}>")
        if left == 1:
            strings = F.when(F.col("plain"), F.col("shared")).alias("shared")
            return (wrappers.join(maybe_broadcast(shared), "host", "left")
                    .select("host", "plain", "nodes", strings))
        wrappers = wrappers.withColumn("part", F.floor(F.col("part") / ALIGNED_TOGETHER))
        left = -(-left // ALIGNED_TOGETHER)


class _Matcher:
    """Matches pages against one wrapper, and remembers the outcome for every stream."""

    def __init__(self, wrapper: str | None) -> None:
        rule = json.loads(wrapper or "{}")
        self.nodes = [[node[field] for field in _FIELDS] for node in rule.get("nodes", [])]
        self.shared = frozenset(rule.get("shared", ()))
        self.article = article_nodes(self.nodes)
        self.known: dict[tuple[str, ...], list[bool]] = {}

    def text(self, tokens: list[str], hashes: list[int], texts: list[str]) -> str:
        left, members = fold(_with_strings(tokens, hashes, self.shared))
        stream = tuple(left)
        if stream not in self.known:
            self.known[stream] = [self.article[at] for at in match_stream(self.nodes, left)]
        kept = sorted(i for places, inside in zip(members, self.known[stream]) if inside
                      for i in places if texts[i])
        return "\n".join(texts[i] for i in kept) or "\n".join(filter(None, texts))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matchers: dict[str | None, _Matcher] = {}
        texts = []
        for page, inner, plain in zip(*(column.to_pylist() for column in batch.columns[2:])):
            outline = _outline(page)
            rule = inner if any(map(_in_article, outline[0])) else plain
            if rule not in matchers:
                matchers[rule] = _Matcher(rule)
            texts.append(matchers[rule].text(*outline))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())],
                                         ["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """One row per page: its id, url and the article's ``text``, a line for every block."""
    rule = F.to_json(F.struct("nodes", "shared"))
    rules = maybe_broadcast(materialize(
        infer_wrappers(pages, url_col, html_col).groupBy("host").agg(
            F.max(F.when(~F.col("plain"), rule)).alias("inner_rule"),
            F.max(F.when(F.col("plain"), rule)).alias("plain_rule"))))
    id_type = pages.schema[id_col].dataType.simpleString()
    return (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         F.col(html_col).alias("html"), _host(url_col).alias("host"))
            .join(rules, "host", "left").select("id", "url", "html", "inner_rule", "plain_rule")
            .mapInArrow(_texts, f"id {id_type}, url string, text string")
            .withColumnRenamed("id", id_col))
