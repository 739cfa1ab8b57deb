"""Finds licence notices in texts with ordered signature rules.

A text is reduced to its lower-case words with one space between them, so line breaks, comment
signs and punctuation never hide a notice. A rule is a regular expression over these words and runs
only where one of its keywords stands. Rules come in levels: a detection goes if one of the same or
a stronger level contains it, as "under the Apache License 2.0" contains "Apache License 2.0".
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that count at every place, whatever rules find around them.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: How surely the text is licensed that way, by level: granted here, named with its version, named in general.
CONFIDENCE = (1.0, 0.8, 0.5)
GRANTED, NAMED, GENERAL = range(3)

#: Licences: label, versions, keywords (one is in every match), and name. All as lower-case words.
LICENSES = """
apache | 1.0 1.1 2.0 | apache | apache(?: software)?(?: license)?
gpl | 1.0 2.0 3.0 | general gpl gplv1 gplv2 gplv3 | (?:gnu )?(?:general public license|gpl)
lgpl | 2.0 2.1 3.0 | lesser library lgpl lgplv2 lgplv3 | (?:gnu )?(?:(?:lesser|library) general public license|lgpl)
agpl | 1.0 3.0 | affero agpl agplv3 | (?:gnu )?(?:affero general public license|agpl)
gfdl | 1.1 1.2 1.3 | documentation gfdl | (?:gnu free documentation license|gfdl)
mpl | 1.0 1.1 2.0 | mozilla mpl | (?:mozilla public license|mpl)
epl | 1.0 2.0 | eclipse epl | (?:eclipse public license|epl)
cddl | 1.0 1.1 | development cddl | (?:common development and distribution license|cddl)
cpl | 1.0 | cpl common | (?:common public license|cpl)
ipl | 1.0 | ibm | ibm public license
eupl | 1.0 1.1 1.2 | european eupl | (?:european union public licen[cs]e|eupl)
osl | 1.0 1.1 2.0 2.1 3.0 | osl open | (?:open software license|osl)
afl | 1.1 1.2 2.0 2.1 3.0 | academic afl | (?:academic free license|afl)
artistic | 1.0 2.0 | artistic | artistic license
ofl | 1.0 1.1 | sil ofl | (?:sil open font license|sil ofl|ofl)
odbl | 1.0 | odbl database | (?:open (?:data commons )?(?:open )?database license|odbl)
odc-by | 1.0 | commons odc | (?:open data commons attribution license|odc by)
lppl | 1.0 1.1 1.2 1.3 | latex lppl | (?:latex project public license|lppl)
cecill | 1.0 1.1 2.0 2.1 | cecill | cecill(?: free software license agreement)?
apsl | 1.0 1.1 1.2 2.0 | apple apsl | (?:apple public source license|apsl)
npl | 1.0 1.1 | netscape | netscape public license
qpl | 1.0 | qpl q | (?:q public license|qpl)
php | 3.0 3.01 | php | php license
psf | 2.0 | python psf | (?:python software foundation license|psf license)
zpl | 1.1 2.0 2.1 | zope zpl | (?:zope public license|zpl)
upl | 1.0 | universal upl | (?:universal permissive license|upl)
bsl | 1.0 | boost | boost software license
busl | 1.1 | business busl | (?:business source license|busl)
sspl | 1.0 | sspl server | (?:server side public license|sspl)
elastic | 2.0 | elastic | elastic license
ecl | 1.0 2.0 | educational | educational community license
rpl | 1.1 1.5 | reciprocal | reciprocal public license
spl | 1.0 | sun | sun public license
wtfpl | 1.0 2.0 | wtfpl | wtfpl
cc0 | 1.0 | cc0 | (?:creative commons )?(?:cc0|cc zero)(?: universal)?
mit | | mit expat | (?:mit|expat) licen[cs]e
bsd-2-clause | | bsd freebsd | (?:(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd|freebsd)(?: licen[cs]e)
bsd-3-clause | | bsd | (?:(?:3|three) clause bsd|bsd (?:3|three) clause|new bsd|modified bsd|revised bsd)(?: licen[cs]e)
bsd-4-clause | | bsd | (?:(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd)(?: licen[cs]e)
0bsd | | 0bsd bsd | (?:0bsd|zero clause bsd|bsd zero clause)(?: licen[cs]e)?
bsd | | bsd | bsd(?: style)? licen[cs]e
isc | | isc | isc licen[cs]e
zlib | | zlib | zlib(?: libpng)? licen[cs]e
libpng | | libpng | libpng licen[cs]e
unlicense | | unlicense | unlicense
ms-pl | | microsoft | microsoft public license
ms-rl | | microsoft | microsoft reciprocal license
postgresql | | postgresql | postgresql licen[cs]e
openssl | | openssl | openssl licen[cs]e
x11 | | x11 | x11 licen[cs]e
ncsa | | ncsa | (?:university of illinois )?ncsa(?: open source)? license
w3c | | w3c | w3c software(?: notice and)? license
icu | | icu | icu licen[cs]e
curl | | curl | curl licen[cs]e
json | | json | json licen[cs]e
beerware | | beerware beer | (?:beerware|beer ware)(?: license)?
sleepycat | | sleepycat | sleepycat licen[cs]e
pddl | | pddl domain | (?:public domain dedication and license|pddl)
ogl | 1.0 2.0 3.0 | government | open government licen[cs]e
"""

#: Creative Commons licences: label and long name. Each exists in the versions below.
CREATIVE_COMMONS = {
    "cc-by": "attribution", "cc-by-sa": "attribution share ?alike", "cc-by-nd": "attribution no ?deriv(?:ative)?s",
    "cc-by-nc": "attribution non ?commercial", "cc-by-nc-sa": "attribution non ?commercial share ?alike",
    "cc-by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s"}
CREATIVE_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

#: Sentences that grant or refuse a licence without naming it first: label, keyword, words.
SENTENCES = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software
bsl-1.0 | hereby | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
isc | hereby | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
postgresql | hereby | permission to use copy modify and distribute this software and its documentation for any purpose without fee
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | neither the names? of (?:\\S+ ){1,12}?may be used to endorse or promote products
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
zlib | warranty | this software is provided as is without any express or implied warranty in no event will the authors
apache-2.0 | compliance | you may not use this file except in compliance with the license
gpl | redistribute | this program is free software you can redistribute it and or modify it
lgpl | redistribute | this library is free software you can redistribute it and or modify it
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license
epl | accompanying | this program and the accompanying materials are made available under the terms of the eclipse public license
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | you just do what the fuck you want to
public-domain | domain | (?:released|placed|dedicated|donated)(?: \\S+){0,3} (?:in|into|to) the public domain
public-domain | waived | has waived all copyright and related or neighboring rights
reserved | reproduced | no part of this (?:book|publication|work|document) may be reproduced
reserved | prohibited | unauthori[sz]ed (?:copying|reproduction|distribution|use)(?: \\S+){0,8} (?:is|are) (?:strictly )?prohibited
proprietary | proprietary | (?:confidential and proprietary|proprietary and confidential)
proprietary | proprietary | this software is the (?:confidential and )?proprietary information of
"""

#: Bytes outside words become spaces; A-Z are lower-cased. Bytes from 0x80 belong to letters beyond ASCII.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class Rule(NamedTuple):
    label: str
    level: int
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]


class Detection(NamedTuple):
    first: int
    last: int
    level: int
    rule: int


class Scan(NamedTuple):
    words: int
    places: list[tuple[int, str]]  #: first word and label of each phrase
    found: list[tuple[int, int, str, float]]  #: first and last word, label and confidence of each detection left


def entries(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in table.replace("| |", "|  |").strip().splitlines()]


def version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf" ?(?:version |v ?)?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}") + r"(?! 0?\d )"


def build_rules() -> list[Rule]:
    """All rules: three for each licence and version, two for each licence in general, one for each sentence.

    A detection is what the group of its pattern matches, or all of it where there is no group.
    """
    licenses = [(label, versions.split(), keywords.split(), name) for label, versions, keywords, name in entries(LICENSES)]
    licenses += [(label, CREATIVE_COMMONS_VERSIONS.split(), ["cc", "commons"],
                  f"(?:{label.replace('-', ' ')}|creative commons {name})(?: license)?")
                 for label, name in CREATIVE_COMMONS.items()]
    rules = []

    def add(label: str, level: int, keywords: list[str], pattern: str) -> None:
        rules.append(Rule(label, level, tuple(k.encode() for k in keywords), re.compile(f" {pattern}(?= )".encode())))

    for label, versions, keywords, name in licenses:
        for version in versions or [""]:
            full = f"{label}-{version}" if version else label
            named = name + (version_pattern(version) if version else "")
            add(full, GRANTED, keywords, f"under (?:(?:the|a|an|terms|conditions|and|of|gnu) )*{named}")
            add(full, GRANTED, ["spdx"], rf"spdx license identifier(?: (?!spdx )\S+){{0,8}}?( {re.sub('[^a-z0-9]', ' ', full)})(?! 0?\d )")
            add(full, NAMED, keywords, named)
        if versions:
            add(label, NAMED, keywords, f"under (?:(?:the|terms|of|gnu) )*{name}")
            add(label, GENERAL, keywords, f"{name}(?:(?<=license)|(?<=licence)| licen[cs]e)")
    for label, keyword, words in entries(SENTENCES):
        add(label, GRANTED, [keyword], words.replace("\\\\", "\\"))
    return rules


class Scanner:
    """All rules by keyword, and the phrases to count."""

    def __init__(self, phrases: Mapping[str, str] = PHRASES):
        self.rules = build_rules()
        self.by_keyword: dict[bytes, list[int]] = {}
        for number, rule in enumerate(self.rules):
            for keyword in rule.keywords:
                self.by_keyword.setdefault(keyword, []).append(number)
        self.phrases = [(phrase.split()[-1].encode(), re.compile(f"(?= {phrase} )".encode()), label) for phrase, label in phrases.items()]
        self.keywords = frozenset(self.by_keyword) | {last for last, _, _ in self.phrases}

    def scan(self, text: str | None) -> Scan:
        words = (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()
        present = self.keywords.intersection(words)
        if not present:
            return Scan(len(words), [], [])
        joined = b" " + b" ".join(words) + b" "
        gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        word_at = lambda position: int(np.searchsorted(gaps, position))
        places = [(word_at(m.start()), label) for last, pattern, label in self.phrases if last in present for m in pattern.finditer(joined)]
        rules = sorted({rule for keyword in present for rule in self.by_keyword.get(keyword, ())})
        found = [Detection(word_at(m.start(m.lastindex or 0)), word_at(m.end(m.lastindex or 0)) - 1, self.rules[rule].level, rule)
                 for rule in rules for m in self.rules[rule].pattern.finditer(joined)]
        return Scan(len(words), sorted(places), [
            (d.first, d.last, self.rules[d.rule].label, CONFIDENCE[d.level]) for d in outermost(found)])


def outermost(found: list[Detection]) -> list[Detection]:
    """``found`` without what lies inside a detection of the same or a stronger level; of equal spans the first rule's stays."""
    kept, reach = [], [-1] * len(CONFIDENCE)  # by level, how far detections go that start no later
    for detection in sorted(found, key=lambda d: (d.first, -d.last, d.level, d.rule)):
        if max(reach[:detection.level + 1]) < detection.last:
            kept.append(detection)
            reach[detection.level] = detection.last
    return kept


def scan_column(text: Column) -> Column:
    """What ``Scanner.scan`` finds in ``text``, as a struct."""
    schema = ("n_words long, places array<struct<first:long,label:string>>, "
              "found array<struct<first:long,last:long,label:string,confidence:double>>")

    @F.pandas_udf(schema)
    def scans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = Scanner()
        for texts in batches:
            rows = [scanner.scan(text) for text in texts]
            yield pd.DataFrame({"n_words": [r.words for r in rows],
                                "places": [[{"first": a, "label": b} for a, b in r.places] for r in rows],
                                "found": [[{"first": a, "last": b, "label": c, "confidence": d} for a, b, c, d in r.found] for r in rows]})

    return scans.asNondeterministic()(text)  # else each use of the result runs it again


def find_licenses(documents: DataFrame, text: str = "text") -> DataFrame:
    """(row, scan) for each row of ``documents``; ``row`` holds all its columns.

    ``scan`` has n_words, places (first word and label of each phrase in ``PHRASES``) and found (first
    and last word, label and confidence of each notice). Words count from 0. Null and empty texts
    have none.
    """
    return documents.select(F.struct("*").alias("row"), scan_column(F.col(text)).alias("scan"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of each document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    The middle columns describe the fixed phrases only. ``score`` is the highest confidence of any
    notice; a phrase alone has that of a licence named in general.
    """
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    phrase = F.when(F.size("scan.places") > 0, CONFIDENCE[GENERAL]).otherwise(0.0)
    return found.select(
        "row.doc_id", "scan.n_words", F.size("scan.places").cast("long").alias("n_base"),
        F.array_min("scan.places.first").alias("first_word"), F.array_max("scan.places.first").alias("last_word"),
        joined(F.col("scan.places.label")).alias("base_labels"),
        joined(F.concat("scan.places.label", "scan.found.label")).alias("labels"),
        F.greatest(phrase, F.coalesce(F.array_max("scan.found.confidence"), F.lit(0.0))).alias("score"))
