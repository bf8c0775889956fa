import random

import regex

from clipwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from clipwatch.llm.licenses import scan_licenses
from clipwatch.llm.queries import license_matches
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    physical_plan,
    make_prose,
    read_parquet_rows,
)


def reference_matches(rows, templates=TEMPLATES):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())

    def normalize(text):
        return f" {' '.join(tokenize(text))} "

    normalized_templates = [
        (
            *template[:2],
            tokenize(template.text),
            *(list(map(normalize, phrases)) for phrases in template[3:]),
        )
        for template in templates
    ]
    for doc_id, text in ((doc_id, normalize(text)) for doc_id, text in rows):
        for license, name, tokens, required, excluded in normalized_templates:
            if (
                tokens
                and all(phrase in text for phrase in required)
                and not any(phrase in text for phrase in excluded)
            ):
                shingles = {
                    " ".join(tokens[start : start + 5])
                    for start in range(max(len(tokens) - 4, 1))
                }
                n_shared = sum(f" {shingle} " in text for shingle in shingles)
                if n_shared / len(shingles) >= 0.8:
                    yield doc_id, license, name, len(
                        shingles
                    ), n_shared, n_shared / len(shingles)


def make_gnu_header(subject, variant, version):
    return f"""This {subject} is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {variant}General Public License as published by
 * the Free Software Foundation; either version {version} of the License, or (at your option) any later version."""


# Typical license notices, mapped to their manually labeled licenses.
EXPECTED_LICENSES = {
    "This work is licensed under the GNU General Public License, version 2.": [
        "GPL-2.0"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Distributed under the terms of the GNU Lesser General Public License v3.0": [
        "LGPL-3.0"
    ],
    make_gnu_header("program", "", 2): ["GPL-2.0"],
    make_gnu_header("program", "", 3): ["GPL-3.0"],
    make_gnu_header("program", "", 1): ["GPL"],
    make_gnu_header("library", "Lesser ", 2.1): ["LGPL-2.1"],
    make_gnu_header("program", "Affero ", 3): ["AGPL-3.0"],
    "Licensed under the MIT License.": ["MIT"],
    "Released under the MIT License. All rights reserved.": ["MIT", "Proprietary"],
    "// SPDX-License-Identifier: MIT": ["MIT"],
    "// SPDX-License-Identifier: MIT-0": [],
    "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
    "# SPDX-License-Identifier: AGPL-3.0-only": ["AGPL-3.0"],
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": [
        "CC-BY-4.0"
    ],
    "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License": [
        "CC-BY-SA-4.0"
    ],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "Licensed under the Apache License, Version 1.1.": [],
    "The essay compares the MIT License with the GNU General Public License, version 3.": [],
}


def test_detected_licenses_match_manual_labels(spark):
    rows = [
        (doc_id, f"{make_prose(doc_id, 30)}\n{notice}\n{make_prose(-doc_id, 30)}")
        for doc_id, notice in enumerate(EXPECTED_LICENSES)
    ]
    matches_df = (
        scan_licenses(documents(spark, rows)).select("doc_id", "license").distinct()
    )
    assert to_multiset(matches_df) == to_multiset(
        (doc_id, name)
        for doc_id, names in enumerate(EXPECTED_LICENSES.values())
        for name in names
    )


def test_embedded_truncated_and_fragmented_notices_with_edge_case_rows(
    spark, either_join
):
    rng, texts = random.Random(2), []
    for template in TEMPLATES:
        words = template.text.split()
        texts += [template.text, "\n# ".join(words).upper()]
        texts += [
            f"{make_prose(n, n)} {template.text} {make_prose(n, rng.randint(0, 9))}"
            for n in range(1, 9)
        ]
        texts += [
            " ".join(words[: len(words) * percent // 100])
            for percent in (50, 75, 85, 95)
        ]
        texts += [
            f" {make_prose(7, 20)} ".join(
                " ".join(words[i : i + 5]) for i in range(len(words))
            )
        ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, start=100),
        *[(None, make_prose(8, 20_000) + " All rights reserved")] * 2,
    ]
    assert to_multiset(scan_licenses(documents(spark, rows))) == to_multiset(
        reference_matches(rows)
    )


def test_distinguishes_notices_differing_by_one_word(spark):
    matches_df = scan_licenses(
        documents(
            spark, [(1, "Licensed under CC BY-NC 4.0."), (2, "No rights reserved.")]
        )
    )
    assert to_multiset(matches_df.select("doc_id", "license")) == to_multiset(
        [(1, "CC-BY-NC-4.0")]
    )
    assert not regex.search(
        "Python|Arrow|Cartesian|NestedLoop", physical_plan(matches_df)
    )


def test_worst_case_false_negative_rate_is_bounded(spark):
    templates = [
        LicenseTemplate(str(n), "made up", f"mark{n} of just five words")
        for n in range(400)
    ]
    rows = [
        (n, f"{make_prose(n, 20 + n % 6)} {template.text} {make_prose(-n, 20)}")
        for n, template in enumerate(templates)
    ]
    assert (
        0.7 * 400
        <= scan_licenses(
            documents(spark, rows), templates, miss_probability=0.3
        ).count()
        < 400
    )


def test_empty_input_or_blank_template_returns_no_matches(no_docs, odd_docs):
    assert scan_licenses(no_docs).collect() == []
    assert (
        scan_licenses(odd_docs, [LicenseTemplate("none", "blank", " - ")]).collect()
        == []
    )


def test_job_matches_reference(spark, sample_data):
    expected = to_multiset(reference_matches(read_parquet_rows(sample_data)))
    assert expected and to_multiset(license_matches(spark, sample_data)) == expected
