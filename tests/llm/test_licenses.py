"""Tests that license scans find notices at any offset and ignore other text. All texts are synthetic."""

import random
from pathlib import Path

import pytest

from dockhop.llm import licenses, queries
from dockhop.llm.license_notices import LICENSE_TEMPLATES, LicenseTemplate
from dockhop.llm.licenses import min_bands_required, scan_licenses
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, random_words


def test_detects_every_notice_at_any_offset_without_false_positives(spark):
    rng, docs, expected = random.Random(0), [], []
    for template in LICENSE_TEMPLATES:
        for n_before, n_after in [(0, 0), (1, 0), (0, 1), (2, 1), (33, 40), (34, 0)]:
            words = [
                *random_words(rng, n_before),
                template.text,
                *random_words(rng, n_after),
            ]
            expected += [(len(docs), template.license, 1.0)] if template.license else []
            docs.append((len(docs), " ".join(words)))
    result_df = scan_licenses(corpus.documents(spark, docs))
    assert rows(result_df, "doc_id", "license", "containment") == expected
    assert not any(
        keyword in corpus.get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_containment_is_exact_and_threshold_is_inclusive(spark):
    words = random_words(random.Random(1), 22)
    docs = [
        (n_words, " ".join(words[:n_words]).upper().replace(" ", ",\n * "))
        for n_words in (18, 19, 21)
    ]
    result_df = scan_licenses(
        corpus.documents(spark, docs), [LicenseTemplate("X", " ".join(words))]
    )
    assert rows(result_df) == [(19, "X", 0.85, 0), (21, "X", 0.95, 0)]


def test_query_detects_exactly_the_license_lines_in_sample_data(spark, medium_dir):
    license_by_line = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    docs = corpus.sample(medium_dir, "documents", "doc_id", "text")
    expected = sorted(
        (id_, license_by_line[line])
        for id_, text in docs
        for line in license_by_line
        if line in text
    )
    assert (
        rows(queries.license_scan(spark, medium_dir), "doc_id", "license")
        == expected
        != []
    )


def make_gnu_header(title: str, version: str) -> str:
    return f"""Copyright (C) Someone. All rights reserved.
     * This library is free software; you can redistribute it and/or modify it under the terms of
     * the GNU {title} Public License as published by the Free Software Foundation; {version}."""


BSD_HEADER = """Copyright (c) Someone. All rights reserved.
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
   and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
   and the following disclaimer in the documentation and/or other materials provided with the
   distribution.
"""
BSD_THIRD_CLAUSE = """3. Neither the name of Some Company Ltd. nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""
OR_LATER = "of the License, or (at your option) any later version"
EXPECTED_LICENSES = {
    make_gnu_header("Lesser General", f"either version 2 {OR_LATER}"): ["LGPL-2.0"],
    make_gnu_header("Lesser General", f"either version 2.1 {OR_LATER}"): ["LGPL-2.1"],
    make_gnu_header(
        "General", "either version 1, or (at your option) any later version"
    ): ["GPL-1.0"],
    make_gnu_header("General", "version 2 of the License"): ["GPL-2.0"],
    make_gnu_header("General", "either version 3 of the License"): ["GPL-3.0"],
    make_gnu_header("General", f"either version 9 {OR_LATER}"): [
        "LicenseRef-All-Rights-Reserved"
    ],
    BSD_HEADER: ["BSD-2-Clause"],
    BSD_HEADER + BSD_THIRD_CLAUSE: ["BSD-3-Clause"],
    "// SPDX-License-Identifier: MIT OR GPL-3.0": ["GPL-3.0", "MIT"],
    "SPDX-License-Identifier: (GPL-2.0-or-later AND ISC) or MIT\nthis or Unlicense": [
        "GPL-2.0",
        "ISC",
        "MIT",
    ],
    "Text is available under CC BY-SA 3.0.": ["CC-BY-SA-3.0"],
    "Released under MIT license.": ["MIT"],
    "GNU General Public License v2.0 or GNU General Public License v3.0": [
        "GPL-2.0",
        "GPL-3.0",
    ],
    (" word" * 2000 + " ").join(
        ["Apache license version", "license version 2", "version 2.0"]
    ): [],
    "All rights reserved. " * 3000
    + "Photo: CC BY 2.0": [
        "CC-BY-2.0",
        "LicenseRef-All-Rights-Reserved",
    ],
}


def test_detects_realistic_notice_variants(spark):
    result_df = scan_licenses(corpus.documents(spark, enumerate(EXPECTED_LICENSES)))
    expected = [
        (id_, name)
        for id_, names in enumerate(EXPECTED_LICENSES.values())
        for name in names
    ]
    assert rows(result_df, "doc_id", "license") == expected


def test_full_license_texts_do_not_match_licenses_they_mention(spark):
    spdx_ids = {"Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause"}
    spdx_ids |= {
        name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    spdx_ids |= {
        name: name for name in ("Apache-2.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3")
    }
    spdx_ids |= {name: name for name in ("LGPL-2.1", "MPL-1.1", "MPL-2.0")}
    files = [
        file
        for file in Path("/usr/share/common-licenses").glob("*")
        if file.name in spdx_ids
    ]
    if not files:
        pytest.skip("this system keeps no licence texts")
    result_df = scan_licenses(
        corpus.documents(spark, enumerate(map(Path.read_text, files)))
    )
    detected = {
        (files[id_].name, name) for id_, name in rows(result_df, "doc_id", "license")
    }
    assert detected == {(file.name, spdx_ids[file.name]) for file in files}


def test_edge_case_rows(spark):
    long_text = "filler words " * 50_000 + "Under the MIT license or CC BY-SA 4.0"
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (None, "cc by 4.0"),
        (4, long_text),
        (4, long_text),
        (5, "all rights"),
    ]
    df = corpus.with_extra_columns(
        corpus.documents(spark, docs), "license", "key", "words", "band"
    )
    actual = rows(scan_licenses(df), "doc_id", "license")
    assert actual == [(None, "CC-BY-4.0"), (4, "CC-BY-SA-4.0"), (4, "MIT")]


def test_candidate_matching_works_without_broadcast(spark):
    docs = [
        (doc_id, "All rights reserved" if doc_id % 2 else "No notice")
        for doc_id in range(60)
    ]
    result_df = scan_licenses(
        corpus.documents(corpus.create_constrained_session(spark), docs)
    )
    assert rows(result_df, "doc_id") == [(doc_id,) for doc_id in range(1, 60, 2)]


def test_empty_table_and_invalid_templates(spark):
    assert scan_licenses(corpus.documents(spark, [])).count() == 0
    for templates in ([], [LicenseTemplate("X", "too short")]):
        with pytest.raises(ValueError, match="three words"):
            scan_licenses(corpus.documents(spark, []), templates)


def test_large_template_catalog_is_split_across_scans(spark, monkeypatch):
    monkeypatch.setattr(licenses, "_CHARACTERS_PER_SCAN", 20)
    templates = [
        LicenseTemplate("A", "one two three four"),
        LicenseTemplate("B", "five six seven"),
    ]
    df = corpus.documents(spark, [(1, "five six seven one two three four")])
    result_df = scan_licenses(df, templates)
    assert rows(result_df, "license", "template") == [("A", 0), ("B", 1)]


def test_band_count_is_minimal_for_allowed_false_negative_rate():
    assert (
        0.75 ** min_bands_required(0.5, 1e-4)
        <= 1e-4
        < 0.75 ** (min_bands_required(0.5, 1e-4) - 1)
    )
