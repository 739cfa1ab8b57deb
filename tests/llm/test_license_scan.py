"""Licence notices: fixed phrases against a plain search, rules on notices in common forms."""

import random
import re

import pytest

from actuaria.llm import license_scan

scanner = license_scan.Scanner()


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, label) for phrase, label in license_scan.PHRASES.items()
                              for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())


def texts():
    random.seed(2)
    words = ["cc", "BY", "General", "public", "license", "all", "rights", "reserved", "é", "x1", "1"]
    return [None, "", " .- ", "cc by" * 3, "CC-BY cc  by\ncc.by", "all rights reserved " * 3000] + \
        ["".join(random.choice(words) + random.choice([" ", "-", "\n * ", ""]) for _ in range(random.randint(1, 80))) for _ in range(300)]


def test_phrases_are_found_at_every_place():
    for text in texts():
        found = scanner.scan(text)
        assert (found.words, found.places) == plain_places(text)


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License,\n# Version 2.0 (the \"License\")", ["apache-2.0"]),
    ("// SPDX-License-Identifier: GPL-2.0-or-later OR MIT", ["gpl-2.0", "mit"]),
    ("GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", ["lgpl-2.1"]),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", ["gpl-3.0"]),
    ("free software under the GPL; see COPYING", ["gpl"]),
    ("CC BY-NC-SA 3.0", ["cc-by-nc-sa-3.0"]),
    ("Creative Commons Attribution-ShareAlike 4.0 International", ["cc-by-sa-4.0"]),
    ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted", ["bsd"]),
    ("PHP License, version 3.01", ["php-3.01"]),
    ("Wir gehen mit dem Hund. The Apache helicopter landed; epl results", []),
    ("MIT License. Later, the MIT License again", ["mit", "mit"]),
])
def test_notices(text, labels):
    assert [label for _, _, label, _ in scanner.scan(text).found] == labels


def test_every_label_is_found_by_its_identifier():
    labels = {rule.label for rule in scanner.rules if b"spdx" in rule.keywords}
    assert len(scanner.rules) > 300 and len(labels) > 100
    for label in labels:
        assert scanner.scan(f"SPDX-License-Identifier: {label.upper()} */").found[0][2] == label


def test_containment():
    d = license_scan.Detection
    strong, weak, inside, partly, twin = d(2, 9, 0, 5), d(0, 20, 2, 1), d(3, 4, 1, 0), d(8, 11, 1, 2), d(2, 9, 0, 6)
    assert license_scan.outermost([inside, twin, partly, weak, strong]) == [weak, strong, partly]


def test_report_columns(spark, scratch_dir):
    rows = [(i, t) for i, t in enumerate([*texts()[:40], "released under the MIT License"])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in license_scan.document_licenses(spark, scratch_dir).collect()}
    for doc_id, text in rows:
        words, places = plain_places(text)
        row, base = found[doc_id], sorted({label for _, label in places})
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == \
            (words, len(places), places[0][0] if places else None, places[-1][0] if places else None)
        assert row.base_labels == ",".join(base) and set(base) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert found[40].labels == "mit" and found[40].score == 1


def test_no_documents_and_clashing_columns(spark):
    table = spark.createDataFrame([("a", "MIT License", 1)], "scan string, text string, found int")
    row = license_scan.find_licenses(table).first()
    assert row.row.scan == "a" and row.scan.found[0].label == "mit"
    assert license_scan.find_licenses(table.where("false")).count() == 0
