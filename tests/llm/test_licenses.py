"""Tests for license detection. The copyright holders and the text around the license notices are synthetic."""

import re
import textwrap

import pytest

from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import query_table, create_dataframe
from tillbook.llm.license_catalogue import Catalogue, Rule, default_catalogue
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.queries import document_licenses

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
LICENSE_SENTENCES = {
    name: variants[0] for name, variants in default_catalogue().sentences.items()
}


def format_block_comment(*paragraphs: str) -> str:
    return "\n *\n".join(
        textwrap.indent(textwrap.fill(paragraph, 60), " * ") for paragraph in paragraphs
    )


BSD = (
    f"{LICENSE_SENTENCES['bsd_grant']}:",
    f"1. {LICENSE_SENTENCES['bsd_source']}.",
    f"2. {LICENSE_SENTENCES['bsd_binary']}.",
)
ENDORSEMENT = LICENSE_SENTENCES["bsd_endorsement"].replace(
    "the copyright holder", "Acme Widgets"
)
CASES = {
    "Some prose | without an end |\nReleased under the MIT License.\nMore prose": [
        "MIT"
    ],
    "Intro\nLICENSED UNDER CC BY-NC 4.0\nOutro": ["CC-BY-NC-4.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "The source code is distributed under the terms of the GPLv2.": ["GPL-2.0-only"],
    "// SPDX-License-Identifier: LGPL-2.1-or-later\r\nint main": ["LGPL-2.1-or-later"],
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International Licence.": [
        "CC-BY-SA-4.0"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": [
        "MPL-2.0"
    ],
    '# Copyright 2020 Acme\n# Licensed under the Apache License,\n# Version 2.0 (the "License");\n': [
        "Apache-2.0"
    ],
    format_block_comment(
        f"{LICENSE_SENTENCES['mit_grant']}:", f"{LICENSE_SENTENCES['mit_notice']}."
    ): ["MIT"],
    format_block_comment("Copyright (c) 1999 Acme. All rights reserved.", *BSD): [
        "BSD-2-Clause"
    ],
    format_block_comment(*BSD, f"3. {ENDORSEMENT}."): ["BSD-3-Clause"],
    format_block_comment(
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ): ["GPL-3.0-or-later"],
    "Copyright 2021 Acme, all rights reserved": [ALL_RIGHTS_RESERVED],
    "Released under the MIT License. One. Two. Tous droits réservés.": [
        "MIT",
        ALL_RIGHTS_RESERVED,
    ],
    "Released under the MIT License. " * 3: ["MIT"],
    "Filler goes here. " * 60_000 + "Licensed under CC0.": ["CC0-1.0"],
    f"{LICENSE_SENTENCES['mit_notice']}. {LICENSE_SENTENCES['mit_grant']}.": [],
    f"{LICENSE_SENTENCES['mit_grant']}. One. Two. Three. {LICENSE_SENTENCES['mit_notice']}.": [],
    "This work is not licensed under the MIT License. We discussed the Apache License, Version 2.0.": [],
    "Licensed under the MIT License except on Sundays.": [],
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def scanned(spark) -> dict:
    return {
        row.doc_id: row
        for row in scan_licenses(create_dataframe(spark, enumerate(CASES))).collect()
    }


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licenses_from_sentences(scanned, case):
    assert scanned[case].licenses == list(CASES.values())[case]


def test_every_rule_matches_its_own_sentences(spark):
    rules = default_catalogue().rules
    texts = [
        ".\n".join(LICENSE_SENTENCES[sentence] for sentence in rule.sentences)
        for rule in rules
    ]
    result_df = (
        scan_licenses(create_dataframe(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select("licenses", "category")
    )
    assert collect_rows(result_df) == [
        ([rule.license], rule.category) for rule in rules
    ]


def test_keyword_prefilter_does_not_drop_matches(spark):
    catalogue = default_catalogue()
    texts = [
        f"Intro. {variant}."
        for variants in catalogue.sentences.values()
        for variant in variants
    ]
    documents = create_dataframe(spark, enumerate([*texts, *CASES]))
    unfiltered_df = scan_licenses(documents, catalogue._replace(cues=[""]))
    assert_same_rows(
        collect_rows(scan_licenses(documents)), collect_rows(unfiltered_df)
    )


def test_selects_most_restrictive_license_and_handles_edge_cases(spark):
    mixed_text = "License: MIT. Licensed under CC BY-NC 4.0."
    tied_text = "License: MIT. License: ISC."
    rows = [
        (1, mixed_text, "x"),
        (1, mixed_text, "y"),
        (2, tied_text, None),
        (None, None, None),
    ]
    result_df = scan_licenses(
        create_dataframe(spark, rows, "doc_id long, text string, sentence_id string")
    )
    expected = [
        (1, "CC-BY-NC-4.0", "restricted"),
        (2, "MIT", "permissive"),
        (None, None, "unknown"),
    ]
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "license", "category")), expected
    )
    assert scan_licenses(create_dataframe(spark, [])).isEmpty()


def test_earlier_rule_takes_precedence_on_overlapping_matches(spark):
    rules = [Rule("Long", "copyleft", ("a", "b")), Rule("Short", "permissive", ("a",))]
    catalogue = Catalogue({"a": ["Take it"], "b": ["Share it"]}, rules)
    result_df = scan_licenses(
        create_dataframe(spark, [(1, "Take it. Share it."), (2, "Share it. Take it.")]),
        catalogue,
    )
    expected = [(["Long"], ["a", "b"]), (["Short"], ["b", "a"])]
    assert (
        sorted(collect_rows(result_df.select("licenses", "sentence_ids"))) == expected
    )


def test_detects_all_sample_notices_without_python_udfs(spark, generated):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    documents = query_table(
        generated("sf0.01"), "documents", "SELECT doc_id, text FROM documents"
    )
    expected = {
        doc_id: {name for notice, name in notices.items() if notice in text}
        for doc_id, text in documents
    }
    result_df = document_licenses(spark, generated("sf0.01"))
    assert {row.doc_id: set(row.licenses) for row in result_df.collect()} == expected
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
