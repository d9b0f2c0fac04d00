import random
import re

import pytest

from tallyhouse.llm.license_scan import scan_licenses
from tallyhouse.llm.license_terms import evaluate
from tallyhouse.llm.queries import license_findings
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, with_ids

BASE_LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


@pytest.mark.parametrize(
    ("expression", "labels", "restriction"),
    [
        ("MIT", "mit", 0.2),
        ("MIT OR GPL-2.0+ AND CC-BY-NC-SA-4.0", "cc-by-nc gpl mit", 0.2),
        ("(MIT or GPL-2.0+) and MPL-2.0", "gpl mit mpl", 0.5),
        ("MIT AND GPL-2.0-only WITH Classpath-exception-2.0", "gpl mit", 0.5),
        ("(" * 5000 + "LGPL-3.0" + ")" * 5000, "lgpl", 0.5),
        ("Apache-2.0 */ AND GPL-3.0", "apache", 0.2),
        ("BSD-3-Clause) is what applies\nAND GPL-3.0", "bsd", 0.2),
        ("LicenseRef-Own OR Mitre", "unknown", 0.9),
        ("(MIT OR ISC) WITH exception", "unknown", 0.9),
        ("MIT AND", "unknown", 0.9),
        ("(MIT", "unknown", 0.9),
        ("", "unknown", 0.9),
    ],
    ids=lambda value: str(value)[:30],
)
def test_evaluates_spdx_expressions(expression, labels, restriction):
    assert evaluate(expression)[0] == (set(labels.split()), restriction)


def test_notices_are_labelled_and_scored(spark):
    cases = [
        (
            "é\n// SPDX-License-Identifier: BSD-3-Clause OR GPLv2\nrest",
            {"bsd", "gpl", "unknown"},
            0.2,
        ),
        ("the GNU Lesser\n * General Public License", {"lgpl", "gpl"}, 0.5),
        ("All rights reserved.", {"reserved"}, 1.0),
        ("All rights reserved. MIT License", {"reserved", "mit"}, 0.2),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}, 0.9),
        ("submit licenses with an SPDX license identifier", set(), 0.0),
    ]
    results = (
        scan_licenses(documents(spark, with_ids([text for text, _, _ in cases])))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        ({label for notice in row.notices for label in notice.labels}, row.score)
        for row in results
    ]
    assert actual == [(labels, score) for _, labels, score in cases]


def test_phrase_positions_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "MIT ",
        "apache_",
        "General\n",
        "public ",
        "License.",
        "license ",
        "license",
        "é",
        " ",
        "-",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=120)) for _ in range(200)
    ]
    rows = with_ids(texts) + [(None, texts[-1])] * 2
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    findings = license_findings(spark, str(tmp_path)).collect()
    assert len(findings) == len(rows)
    for row in findings:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(dict(rows)[row.doc_id])
        )
        label_by_position = {
            i: BASE_LICENSE_PHRASES[phrase]
            for phrase in BASE_LICENSE_PHRASES
            for i in range(len(words))
            if tuple(words[i : i + len(phrase)]) == phrase
        }
        labels = ",".join(sorted(set(label_by_position.values())))
        assert row[1:6] == (
            len(words),
            len(label_by_position),
            min(label_by_position, default=None),
            max(label_by_position, default=None),
            labels,
        )
        assert row.labels == labels


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
