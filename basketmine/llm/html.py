"""Reading of HTML pages into text blocks, each with its place in the page."""

from __future__ import annotations

import html
import re
from collections.abc import Container, Iterator

# Comments, elements whose content is no text, other markup, text, and stray brackets. Quotes
# enclose a value only after an equals sign, so an apostrophe within a bare value is itself.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)"
    r"(?P<attributes>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>"
    r"|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_UNSEEN = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)

CONTAINERS = frozenset("""html head title body main article section div nav header footer aside
form fieldset button select textarea menu dialog ul ol dl table thead tbody tfoot figure
details""".split())
BLOCKS = frozenset("""p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre blockquote figcaption
summary address legend option""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Blocks that end where another block starts, and the blocks that end where one of their own
# kind starts.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 pre caption legend option".split())
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"},
            "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
# Elements that hold the article: their classes tell of the page's layout, not of them.
PAGE_TAGS = frozenset(("html", "body"))
ARTICLE_TAGS = frozenset(("main", "article"))
# Elements and class, id or role names that mark what surrounds an article.
CHROME_TAGS = frozenset("""head nav header footer aside form fieldset button select textarea menu
dialog""".split())
CHROME_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner promo promotion
sponsor sponsored cookie cookies consent gdpr notice notices alert warning menu nav navbar
navigation topbar toolbar sidebar footer masthead header breadcrumb breadcrumbs comment comments
disqus respond replies share sharing social related recommended recommendations subscribe
subscription newsletter signup login popup modal overlay widget widgets pagination pager skip
search copyright""".split())

# Words that may follow them in a name: "share-box" is chrome.
BOX_WORDS = frozenset("""area articles bar block box button buttons container content dialog entries
form icons inner item items links list panel posts section site slot stories unit wrap
wrapper""".split())
# Words of names that tell what an element lacks or holds, and names of the article itself:
# "no-sidebar", or "right-sidebar" beside "content", only describe the layout.
LAYOUT_WORDS = frozenset("no with without has hide".split())
CONTENT_NAMES = frozenset("content main page post entry article story layout".split())
_TELLING = re.compile(r"class|id|role|hidden|style", re.I)


def _names_chrome(name: str) -> bool:
    """Whether a class, id or role name stands for chrome. Its last word says what it is:
    "reader-comments" are comments, while "comments-open" is not."""
    words = re.findall(r"[a-z]+", name)
    while len(words) > 1 and words[-1] in BOX_WORDS:
        words.pop()
    return bool(words) and words[-1] in CHROME_WORDS and LAYOUT_WORDS.isdisjoint(words)


def _label(tag: str, attributes: str, in_article: bool) -> str:
    """The tag, with "!" before it where it marks chrome. The header of an article is part
    of the article."""
    if tag in PAGE_TAGS:
        return tag
    chrome = tag in CHROME_TAGS and not (in_article and tag == "header")
    names: set[str] = set()
    for name, *values in _ATTRIBUTE.findall(attributes) if _TELLING.search(attributes) else ():
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id", "role"):
            names.update(value.split())
        elif name == "hidden" or name == "style" and _UNSEEN.search(value):
            chrome = True
    if in_article:
        names = {name.replace("header", "") for name in names}
    if not names.isdisjoint(CONTENT_NAMES):
        names = {name for name in names if name.isalpha()}
    if tag not in ARTICLE_TAGS:
        chrome = chrome or any(map(_names_chrome, names))
    return f"!{tag}" if chrome else tag


def text_blocks(page: str | None, inline_chrome: bool = True) -> Iterator[tuple[str, str, int]]:
    """Every block with text, in page order, as (place, text, opened). The place joins the
    labels of the elements around the text: containers and what holds them end in "/", the
    blocks within the last container are joined by ".". ``opened`` counts the last containers
    of the place that had no text before. Character references are decoded, white space is one
    space. Text of inline elements that mark chrome is left out unless ``inline_chrome`` is
    false; then inline elements are not looked at."""
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    told = muted = 0

    def block() -> Iterator[tuple[str, str, int]]:
        nonlocal told
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if text:
            inner = len(path)
            while inner and path[inner - 1][0] not in CONTAINERS:
                inner -= 1
            labels = [label for _, label in path]
            opened, told = max(0, inner - told), max(told, inner)
            yield "/".join([*labels[:inner], ".".join(labels[inner:])]), text, opened

    def cut(length: int) -> None:
        nonlocal told
        del path[length:]
        told = min(told, length)

    def outermost(tags: Container[str]) -> int | None:
        """Where the outermost of these elements within the last container stands."""
        found = None
        for at in range(len(path) - 1, -1, -1):
            if path[at][0] in CONTAINERS:
                break
            if path[at][0] in tags:
                found = at
        return found

    for token in _TOKEN.finditer(page or ""):
        text = token["text"]
        if text is not None:
            if not muted:
                parts.append(text)
            continue
        tag, attributes = (token["tag"] or "").lower(), token["attributes"]
        if tag == "br":
            parts.append(" ")
        elif tag == "hr":
            yield from block()
        elif tag in CONTAINERS or tag in BLOCKS:
            yield from block()
            muted = 0
            if token["end"]:
                at = (outermost((tag,)) if tag in BLOCKS else
                      next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None))
            else:
                at = outermost({"p"} if tag in CONTAINERS else TEXT_BLOCKS | ENDED_BY.get(tag, set()))
            if at is not None:
                cut(at)
            if not token["end"]:
                inside = any(label in ARTICLE_TAGS for _, label in path)
                path.append((tag, _label(tag, attributes, inside)))
        elif tag and tag not in VOID and inline_chrome:
            # Inside inline chrome, count its open elements; the last end tag ends it.
            if muted:
                muted += -1 if token["end"] else 1
            elif not token["end"] and attributes and _label(tag, attributes, True)[0] == "!":
                muted = 1
    yield from block()
