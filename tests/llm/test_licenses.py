"""Tests for license detection on notices and near misses. The projects and copyright holders are fictional."""

import re

import pytest

from courtflow.llm.license_rules import KINDS, RULES, SENTENCE_PATTERNS
from courtflow.llm.licenses import scan_licenses
from courtflow.llm.queries import license_scan
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import to_rows, to_sorted_tuples
from tests.support.plans import get_physical_plan
from tests.support.tables import read_rows

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NO_ENDORSEMENT = " * 3. The name of Owl Inc. may not be used to endorse or promote products derived from this software.\n"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in it without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GNU_TEMPLATE = """# Owl is free software; you can redistribute it and/or modify it under the terms of the GNU {}
# General Public License as published by the Free Software Foundation; either version {} of the
# License, or (at your option) any later version."""

NOTICES = {
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NO_ENDORSEMENT: ["BSD-3-Clause"],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY: ["BSD-2-Clause"],
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: [],
    BSD_GRANT + BSD_SOURCE + " * Owls need no permission.\n" + BSD_BINARY: [],
    MIT: ["MIT"],
    GNU_TEMPLATE.format("", 2): ["GPL-2.0-or-later"],
    GNU_TEMPLATE.format("Lesser", 2.1): ["LGPL-2.1-or-later"],
    GNU_TEMPLATE.format("Affero", 3): ["AGPL-3.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Released under the GPLv2+": ["GPL-2.0-or-later"],
    "Distributed under the GNU GPL.": ["GPL"],
    "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-only"],
    "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache-2.0", "MIT"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "no full stop\nLICENCED  UNDER the Apache Licence,\nVersion 2.0": ["Apache-2.0"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": [
        "CC-BY-NC-SA-3.0"
    ],
    "Text is available under CC BY-SA.": ["CC-BY-SA"],
    "This photo is in the public domain.": ["Public-Domain"],
    "This is not licensed under the MIT License.": [],
    "I like the MIT License better than the GPL. Ich fahre mit einer licence.": [],
}

NOTICES_WITHOUT_STEMS = {
    "Released under MIT.": ["MIT"],
    "Distributed under Apache 2.0.": ["Apache-2.0"],
    "Available under BSD-3-Clause.": ["BSD-3-Clause"],
    "All rights reserved. Released under MPL 2.0.": ["All-Rights-Reserved", "MPL-2.0"],
    "Use is GOVERNED\n * BY EPL 2.0": ["EPL-2.0"],
    "Subject to the\nterms of ISC.": ["ISC"],
    "Published under CC\nBY-ND 4.0.": ["CC-BY-ND-4.0"],
    "The owl was released under a tree.": [],
    BSD_GRANT
    + BSD_SOURCE
    + " * Owls sleep under trees.\n"
    + BSD_BINARY: ["BSD-2-Clause"],
}


def test_rules_use_only_known_sentences_and_kinds():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } == set(SENTENCE_PATTERNS)
    assert {rule.kind for rule in RULES} == set(KINDS)


@pytest.mark.usefixtures("side_by_side")
def test_sentences_must_match_in_rule_order(spark):
    actual = to_sorted_tuples(
        scan_licenses(documents(spark, list(enumerate(NOTICES)))), "doc_id", "licenses"
    )
    assert {text: licenses for text, (_, licenses) in zip(NOTICES, actual)} == NOTICES


@pytest.mark.usefixtures("side_by_side")
def test_detects_grants_without_legal_word_stems(spark):
    rows = to_sorted_tuples(
        scan_licenses(documents(spark, list(enumerate(NOTICES_WITHOUT_STEMS))))
    )
    actual = {text: row[1:] for text, row in zip(NOTICES_WITHOUT_STEMS, rows)}
    assert {text: row[0] for text, row in actual.items()} == NOTICES_WITHOUT_STEMS
    assert actual["All rights reserved. Released under MPL 2.0."][1:3] == (
        "MPL-2.0",
        "weak_copyleft",
    )
    assert actual["The owl was released under a tree."] == ([], None, None, [])


@pytest.mark.usefixtures("side_by_side")
def test_keyword_prefilter_does_not_change_results(spark):
    docs = documents(
        spark,
        list(enumerate([*NOTICES, *NOTICES_WITHOUT_STEMS, generate_text(200, 1)])),
    )
    assert to_sorted_tuples(scan_licenses(docs)) == to_sorted_tuples(
        scan_licenses(docs, cues=("",))
    )


@pytest.mark.usefixtures("side_by_side")
def test_selects_most_restrictive_license_and_handles_edge_cases(spark):
    mit_notice = "Released under the MIT License."
    multi_license_text = f"All rights reserved. {mit_notice} {generate_text(50_000, 1)}. Licensed under CC BY-NC 4.0. {mit_notice} Copyright Owl."
    rows = [(1, multi_license_text), *make_edge_case_rows(100)]
    actual = to_rows(scan_licenses(with_conflicting_columns(documents(spark, rows))))
    licenses = ["All-Rights-Reserved", "MIT", "CC-BY-NC-4.0"]
    sentence_ids = [
        "rights_reserved",
        "grants_MIT",
        "grants_CC-BY-NC-4.0",
        "grants_MIT",
        "unknown",
    ]
    assert [row[1:] for row in to_sorted_tuples(actual) if row[0] == 1] == [
        (licenses, "CC-BY-NC-4.0", "non_commercial", sentence_ids)
    ]
    assert [row[1:] for row in to_sorted_tuples(actual) if row[0] != 1] == [
        ([], None, None, [])
    ] * (len(rows) - 1)


@pytest.mark.usefixtures("side_by_side")
def test_query_finds_every_notice_without_shuffles_or_python_udfs(spark, season_dir):
    licenses_df = license_scan(spark, season_dir)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(licenses_df))
    notice_pattern = re.compile(r"sed under \w+ \w+|rights reserved\b")
    expected = [
        row
        for row in read_rows(season_dir, "documents")
        if notice_pattern.search(row["text"])
    ]
    assert to_sorted_tuples(
        licenses_df.dropna(subset="license"), "doc_id"
    ) == to_sorted_tuples(expected, "doc_id")
