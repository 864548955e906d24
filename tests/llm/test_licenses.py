"""Test that a license rule matches only when all its sentences appear in order. Copyright holders are fictional."""

import re

from feedlake.llm.license_rules import PUBLIC_LICENSES
from feedlake.llm.licenses import scan_licenses
from feedlake.llm.queries import document_licenses
from tests.llm.corpus import documents
from tests.support.compare import assert_same_rows, explain_plan, tuples
from tests.support.inputs import read_table_rows

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}
BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright\n * notice, this list of conditions.",
    "2. Redistributions in binary form must reproduce the above copyright notice,\n * this list of conditions.",
    "3. Neither the name of the holder nor the names of its contributors may be used.",
]
CASES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": ["GPL-2.0"],
    '# Copyright 2020 Acme\n# Licensed under the Apache License,\r\n#   Version 2.0 (the "License");': [
        "Apache-2.0"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": [
        "MPL-2.0"
    ],
    "Text is available under the Creative Commons Attribution-ShareAlike 4.0 International Licence": [
        "CC-BY-SA"
    ],
    "It is free software: you can redistribute it and/or modify\nit under the terms of the GNU Lesser General Public "
    "License as published by\nthe Free Software Foundation; either version 2.1 of the License, or\n(at your option) "
    "any later version.": ["LGPL-2.1"],
    "junk*** words\nRELEASED UNDER THE MIT LICENSE\nmore. License: CC-BY-NC-ND-4.0": [
        "CC-BY-NC-ND",
        "MIT",
    ],
    "\xa9 2021 Acme Ltd, all rights reserved": ["All-Rights-Reserved"],
    "This file is in the public domain.": ["Public-Domain"],
    "\n * ".join(BSD): ["BSD-3-Clause"],
    "\n * ".join(BSD[:3]): ["BSD-2-Clause"],
    "\n * ".join(reversed(BSD)): [],
    ("\n" + "Something else. " * 9).join(BSD): [],
    "We discuss whether code released under the MIT License is safe.": [],
    "This work is not licensed under the MIT License.": [],
    "word " * 300_000 + "!?" * 50_000 + "\nReleased under the MIT License.": ["MIT"],
}


def test_detects_notices_without_python_udfs_or_shuffle(spark, corpus_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "licenses": sorted(
                NOTICES[line] for line in NOTICES if line in (row["text"] or "")
            ),
        }
        for row in read_table_rows(corpus_dir, "documents")
    ]
    licenses_df = document_licenses(spark, corpus_dir)
    assert_same_rows(
        licenses_df.selectExpr("doc_id", "sort_array(licenses) AS licenses"), expected
    )
    assert not re.search("Exchange|Python|Arrow", explain_plan(licenses_df))


def test_scan_handles_line_wrapping_case_sentence_order_and_gaps(spark):
    assert tuples(scan_licenses(documents(spark, CASES)), "doc_id", "licenses") == list(
        enumerate(CASES.values())
    )


def test_most_restrictive_grant_determines_category(spark):
    texts = [
        None,
        "All rights reserved.",
        "All rights reserved. License: MIT",
        "License: MIT\nLicense: GPLv3",
    ]
    categories = tuples(
        scan_licenses(documents(spark, texts)), "doc_id", "license_category"
    )
    assert categories == list(
        enumerate(["unknown", "proprietary", "permissive", "copyleft"])
    )


def test_every_full_text_rule_contains_a_cue():
    rule_set = PUBLIC_LICENSES
    for rule in (
        rule for rule in rule_set.rules if rule.sentences[0] in rule_set.sentences
    ):
        assert any(
            cue in rule_set.sentences[name]
            for name in rule.sentences
            for cue in rule_set.cues
        ), rule.name
