import pytest

from quotemill.llm.licences import scan_licences, train_on_notices
from quotemill.llm.queries import document_licences
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, random_text, table, texts_by_id

# Synthetic notices, worded differently from those in the classifier's training set.
HELD_OUT = {
    "This project is released under the terms of the MIT license; see the file COPYING.": "MIT",
    "Copyright 2021 Example Ltd. Distributed under the Apache Licence,\nVersion 2.0.": "Apache",
    "You may share this under the GNU General Public License, either version 2 or any later one.": "GPL",
    "The bindings are available under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Our server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "Text is available under CC BY-SA 4.0; further terms may apply.": "CC-BY-SA",
    "Photo by A. Example, licensed under CC BY-NC 2.0.": "CC-BY-NC",
    "The figures are licensed under CC BY 4.0.": "CC-BY",
    "All of this code is released under the BSD 3-Clause license.": "BSD",
    "(c) 2019 Example Corporation. ALL RIGHTS RESERVED.": "proprietary",
    "I hereby release this file into the public domain.": "public-domain",
    "These sources are subject to the Mozilla Public License 2.0.": "MPL",
}
OTHER_LICENCES = [
    "Licensed under the Frobnitz Community License.",
    "This work is released under the Q Shareware License.",
]
PROSE = [
    "The general was released under oath.",
    "They reserved all the rooms.",
    "Version 3 of the map is out.",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_on_notices(
        documents(spark, [f"The {random_text(seed)} of a day." for seed in range(300)])
    )


def scan_notices(spark, classifier, notices):
    texts = [
        f"{random_text(i)}.\n{notice}\n{random_text(-i)}."
        for i, notice in enumerate(notices)
    ]
    return (
        scan_licences(documents(spark, texts), classifier).orderBy("doc_id").collect()
    )


def test_classifies_held_out_notices_without_false_positives(spark, classifier):
    row_by_family = dict(
        zip(HELD_OUT.values(), scan_notices(spark, classifier, HELD_OUT), strict=True)
    )
    assert all(row.families in ([family], []) for family, row in row_by_family.items())
    assert sum(
        row.families == [family] for family, row in row_by_family.items()
    ) >= 0.9 * len(HELD_OUT), row_by_family
    assert {
        finding.paragraph for row in row_by_family.values() for finding in row.findings
    } == {1}


def test_assigns_no_family_to_unknown_licences_or_prose(spark, classifier):
    rows = scan_notices(spark, classifier, OTHER_LICENCES + PROSE)
    assert not any(row.families for row in rows)
    assert [[finding.family for finding in row.findings] for row in rows[:2]] == [
        ["unknown"]
    ] * 2
    assert 0.5 <= classifier.min_confidence < 1


def test_handles_edge_case_rows(spark, classifier):
    two_notices = "All rights reserved.\n\nReleased under the MIT License."
    rows = [
        (1, two_notices, None),
        (1, two_notices, None),
        (1, "", None),
        (None, None, None),
        (2, f"{random_text(0, 50_000)} {two_notices[:20]}", None),
    ]
    expected = [(1, ["MIT", "proprietary"])] * 2 + [
        (1, []),
        (None, []),
        (2, ["proprietary"]),
    ]
    assert_same_rows(
        scan_licences(table(spark, rows), classifier).select("doc_id", "families"),
        expected,
    )


def test_full_table_report_matches_licences_named_in_text(spark, data_root):
    licence_names = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    texts = texts_by_id(data_root / "sf0.1")
    report = document_licences(spark, str(data_root / "sf0.1")).collect()
    expected = {
        (doc_id, family)
        for doc_id, text in texts.items()
        for family, name in licence_names.items()
        if name in text
    }
    actual = {
        (row.doc_id, family)
        for row in report
        for family in row.families.split(",")
        if family
    }
    assert len(report) == len(texts)
    assert len(actual & expected) >= 0.98 * len(actual | expected) > 0, (
        actual - expected,
        expected - actual,
    )
