"""License detection in whole texts with ordered signature rules.

Every rule is a hand-written pattern over the text's lower-cased words. A rule is tried
only where its keyword occurs, and texts without any keyword are passed over after one
search. Rules are ordered: granting notices first, then named references, then bare
names. A match that lies inside a match of the same or an earlier class is suppressed,
so "licensed under the apache license version 2" is one detection, not three.

Everything runs as column expressions on each row: there is no shuffle, and repeated
rows, long texts and extra columns need no special care. A null or empty text has no
words and no detections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOTICE, REFERENCE, MENTION = 1, 2, 3
CONFIDENCE = {NOTICE: 0.95, REFERENCE: 0.8, MENTION: 0.5}

# Word phrases that always count as a detection of their label.
BASE_PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"),
                ("cc by nc", "cc-by-nc"))

# Label, keyword that gates its rules, pattern of the license's name in lower-case words.
NAMES = (
    ("mit", "mit", "mit"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("x11", "x11", "x11"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-2-clause", "freebsd", "freebsd"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("gpl-1", "gpl", "(?:gnu )?gpl ?(?:version |v )?v?1(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl ?(?:version |v )?v?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl ?(?:version |v )?v?3(?: 0)?"),
    ("gpl-2", "gnu", "gnu general public license(?: as published by the free software "
                     "foundation)? (?:either )?version 2"),
    ("gpl-3", "gnu", "gnu general public license(?: as published by the free software "
                     "foundation)? (?:either )?version 3"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?(?:version |v )?v?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl ?(?:version |v )?v?3(?: 0)?"),
    ("lgpl-2.1", "lesser", "gnu lesser general public license version 2 1"),
    ("lgpl-3", "lesser", "gnu lesser general public license version 3"),
    ("agpl-3", "agpl", "(?:gnu )?agpl ?(?:version |v )?v?3(?: 0)?"),
    ("agpl-3", "affero", "gnu affero general public license(?: version 3)?"),
    ("gfdl", "gnu", "gnu free documentation license"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version)? 1 1"),
    ("mpl-2", "mozilla", "mozilla public license(?: version)? 2(?: 0)?"),
    ("mpl-2", "mpl", "mpl 2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public license(?: version| v)? 1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public license(?: version| v)? 2(?: 0)?"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"),
    ("cddl", "distribution", "common development and distribution license"),
    ("cpl-1", "common", "common public license"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("boost-1", "boost", "boost software"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("artistic-2", "artistic", "artistic(?: license)? 2(?: 0)?"),
    ("artistic-1", "artistic", "artistic(?: license)? 1(?: 0)?"),
    ("python-2", "python", "python software foundation"),
    ("php-3", "php", "php"),
    ("postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl"),
    ("ofl-1.1", "sil", "sil open font"),
    ("eupl-1.2", "eupl", "eupl(?: 1 [12])?"),
    ("eupl-1.2", "union", "european union public"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"),
    ("odbl", "odbl", "odbl(?: 1 0)?"),
    ("odbl", "database", "open database"),
    ("pddl", "pddl", "pddl"),
    ("afl-3", "academic", "academic free"),
    ("osl-3", "open", "open software license(?: version)? 3(?: 0)?"),
    ("ecl-2", "educational", "educational community"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("upl-1", "upl", "universal permissive license upl"),
    ("vim", "vim", "vim"),
    ("json", "json", "json"),
    ("beerware", "beerware", "beerware"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc", "cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", "creative", "creative commons attribution(?: [1-4] [05])?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creative",
     "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
)
# Label, keyword and pattern of licenses that texts often cite without a version. A match with
# a version is longer, so it suppresses these.
FAMILIES = (
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("apache", "apache", "apache(?: software)? licen[sc]e"),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl", "gnu", "gnu general public licen[sc]e"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[sc]e"),
    ("mpl", "mozilla", "mozilla public licen[sc]e"),
)
# Names that mean a license even when no word around them says so.
DISTINCT = ("gnu", "gpl", "lgpl", "agpl", "affero", "lesser", "mozilla", "cddl", "unlicense",
            "wtfpl", "eupl", "odbl", "pddl", "beerware", "cc0", "cc", "creative")
# Wordings that name no license by an identifier.
TEXTS = (
    ("mit", NOTICE, "permission", "permission is hereby granted free of charge to any person "
                                  "obtaining a copy"),
    ("isc", NOTICE, "permission", "permission to use copy modify and or distribute this "
                                  "software for any purpose"),
    ("bsd", NOTICE, "redistribution", "redistribution and use in source and binary forms with "
                                      "or without modification are permitted"),
    ("zlib", NOTICE, "warranty", "this software is provided as is without any express or "
                                 "implied warranty"),
    ("public-domain", NOTICE, "domain", "(?:dedicated|released|placed) (?:in)?to the public "
                                        "domain"),
    ("public-domain", REFERENCE, "domain", "in the public domain"),
    ("proprietary", NOTICE, "reserved", "all rights reserved"),
    ("proprietary", REFERENCE, "confidential", "proprietary and confidential"),
    ("apache-2", MENTION, "apache", "apache(?: software)? license(?: version)? 2(?: 0)?"),
    ("creative-commons", MENTION, "creative", "creative commons"),
)


def signature_rules() -> list[tuple[str, int, str, str]]:
    """All rules as (label, class, keyword, pattern), in order of class. Each name gives
    one rule for every way in which texts cite it."""
    grant = ("(?:licen[sc]ed|released|distributed|available|provided|published|covered) "
             "(?:under|by) (?:the )?(?:terms of (?:the )?)?")
    rules = []
    for label, keyword, name in NAMES:
        rules += [(label, NOTICE, keyword, grant + name + "(?: licen[sc]e)?"),
                  (label, NOTICE, keyword, "spdx license identifier " + name),
                  (label, REFERENCE, keyword, name + " licen[sc]e"),
                  (label, REFERENCE, keyword, "licen[sc]e " + name)]
        if keyword in DISTINCT:
            rules.append((label, MENTION, keyword, name))
    for label, keyword, name in FAMILIES:
        rules += [(label, NOTICE, keyword, grant + name), (label, MENTION, keyword, name)]
    return sorted([*rules, *TEXTS], key=lambda rule: rule[1])


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """Start and end word of every match, from the pieces of text between the matches."""
    between = F.split(words, pattern, -1)
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    empty = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<first:int,last:int>>").alias("places"))

    def add(state: Column, pair: Column) -> Column:
        first = state["at"] + _spaces(pair["between"])
        last = first + _spaces(pair["found"])
        place = F.struct(first.alias("first"), (last - 1).alias("last"))
        return F.struct(last.alias("at"), F.array_append(state["places"], place).alias("places"))

    pairs = F.slice(F.arrays_zip(between.alias("between"), found.alias("found")),
                    F.lit(1), F.size(found))
    return F.aggregate(pairs, empty, add, lambda state: state["places"])


def _whole_words(pattern: str) -> str:
    return f" {pattern}(?= )"


def _keep_outermost(found: Column) -> Column:
    """Drop matches inside a match of the same or an earlier class. In order of first word
    and falling last word, a match is inside another just when an earlier one ends at or
    after its end."""
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(
        d["first"].alias("first"), (-d["last"]).alias("minus_last"), d["rank"].alias("rank"),
        d["label"].alias("label"))))
    none = F.lit(-1)
    state = F.struct(none.alias("notice"), none.alias("reference"), none.alias("mention"),
                     F.array().cast("array<struct<first:int,last:int,rank:int,label:string>>")
                     .alias("kept"))

    def step(s: Column, d: Column) -> Column:
        last = -d["minus_last"]
        reach = (F.when(d["rank"] == NOTICE, s["notice"])
                 .when(d["rank"] == REFERENCE, F.greatest(s["notice"], s["reference"]))
                 .otherwise(F.greatest(s["notice"], s["reference"], s["mention"])))
        own = F.struct(d["first"].alias("first"), last.alias("last"), d["rank"].alias("rank"),
                       d["label"].alias("label"))

        def reached(name: str, rank: int) -> Column:
            return F.when(d["rank"] == rank, F.greatest(s[name], last)).otherwise(s[name])

        return F.struct(reached("notice", NOTICE).alias("notice"),
                        reached("reference", REFERENCE).alias("reference"),
                        reached("mention", MENTION).alias("mention"),
                        F.when(reach >= last, s["kept"])
                        .otherwise(F.array_append(s["kept"], own)).alias("kept"))

    return F.aggregate(ordered, state, step, lambda s: s["kept"])


def detect_licenses(docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``base`` (places of the base phrases, with
    their label) and ``detections`` (first and last word, class and label of each match that
    is left). Words are runs of ASCII letters, digits and non-ASCII characters, from 0."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), upper, lower)
    words = F.concat(F.lit(" "), F.trim(
        F.regexp_replace(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))
    rules = signature_rules()
    keywords = sorted({rule[2] for rule in rules} | {"license"})
    gate = _whole_words(f"(?:{'|'.join(keywords)}|[al]?gplv?[123])")
    table = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(rank).alias("rank"),
                               F.lit(keyword).alias("keyword"),
                               F.lit(_whole_words(pattern)).alias("pattern"))
                      for label, rank, keyword, pattern in rules])
    phrases = F.array(*[F.struct(F.lit(label).alias("label"),
                                 F.lit(_whole_words(phrase)).alias("pattern"))
                        for phrase, label in BASE_PHRASES])
    rows = docs.select(F.col(id_col), words.alias("_words"))
    known = F.col("_words").rlike(gate)
    base = F.flatten(F.transform(phrases, lambda p: F.transform(
        _places(F.col("_words"), p["pattern"]),
        lambda d: F.struct(d["first"].alias("first"), d["last"].alias("last"),
                           p["label"].alias("label")))))
    tried = F.filter(table, lambda r: F.contains(
        F.col("_words"), F.concat(F.lit(" "), r["keyword"])))
    found = F.flatten(F.transform(tried, lambda r: F.transform(
        _places(F.col("_words"), r["pattern"]),
        lambda d: F.struct(d["first"].alias("first"), d["last"].alias("last"),
                           r["rank"].alias("rank"), r["label"].alias("label")))))
    return rows.select(
        id_col,
        F.when(F.col("_words") == "  ", 0).otherwise(_spaces(F.col("_words")) - 1)
        .cast("long").alias("n_words"),
        F.when(known, base).otherwise(F.array()).alias("base"),
        F.when(known, _keep_outermost(found)).otherwise(F.array()).alias("detections"))
