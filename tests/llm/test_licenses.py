"""Test the license classifier on held-out statements."""

import random
import textwrap

import pytest

from tests.llm.corpora import documents, get_executed_plan, generate_text
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_sample_dir,
    read_table_rows,
)
from trendmood.llm.license_texts import TEMPLATES
from trendmood.llm.licenses import fit_license_model
from trendmood.llm.queries import license_scan

# Synthetic license statements and ordinary sentences. None appears in the training data.
HELD_OUT_EXAMPLES = {
    "The code in this folder is released under the MIT licence, see COPYING.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    'Licensed under the Apache License, Version 2.0 (the "License"); see NOTICE.': "Apache",
    "Widget is licensed under the GNU General Public License, version 2.": "GPL",
    "Widget is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "DISTRIBUTED UNDER THE BSD LICENSE, SEE BELOW": "BSD",
    "Photo: A. Example, licensed under CC BY 4.0": "CC-BY",
    "Content licensed under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Slides licensed under CC BY-NC 4.0": "CC-BY-NC",
    "© 2024 Example Ltd. All Rights Reserved": "proprietary",
    "Our booking system keeps all tables reserved until eight.": "unknown",
    "An Apache helicopter was seen near the MIT campus.": "unknown",
    "A fishing license is sold to the general public at the harbour.": "unknown",
    "The new version was released under great pressure.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, 20) for _ in range(300)]
    texts += [f"All rights reserved {n}" for n in range(99)]
    return fit_license_model(documents(spark, enumerate([*texts, None, ""])))


def test_classifies_templates_and_held_out_statements(spark, model):
    cases = HELD_OUT_EXAMPLES | {
        text: family for family, texts in TEMPLATES.items() for text in texts
    }
    scan_df = model.scan(documents(spark, enumerate(cases)))
    assert "Python" not in get_executed_plan(scan_df)
    rows = sorted(collect_rows(scan_df))
    assert dict(zip(cases, (row[1] for row in rows))) == cases
    assert all(
        0.5 < row[2] <= 1 and row[3] >= 0.6 for row in rows if row[1] != "unknown"
    )


def test_classifies_line_wrapped_notices(spark, model):
    cases = [
        (
            textwrap.fill(text, width, initial_indent=prefix, subsequent_indent=prefix),
            family,
        )
        for family in ("MIT", "BSD", "ISC", "GPL", "LGPL", "AGPL", "MPL", "EPL")
        for text in TEMPLATES[family][-1:]
        for width, prefix in ((72, ""), (60, " * "), (24, "# "))
    ]
    cases += [
        (textwrap.fill(text, 30), family) for text, family in HELD_OUT_EXAMPLES.items()
    ]
    # A notice whose words are split across separate paragraphs must not match.
    cases += [("\n\n".join(textwrap.wrap(TEMPLATES["MIT"][-1], 24)), "unknown")]
    texts = [f"A made-up heading\n\n{text}\n\nMore text." for text, _ in cases]
    rows = sorted(collect_rows(model.scan(documents(spark, enumerate(texts)))))
    assert [(text, row[1]) for (text, _), row in zip(cases, rows)] == cases
    assert [
        (finding["paragraph"], finding["similarity"]) for finding in rows[0][4]
    ] == [(2, 1)]


def test_detects_licenses_in_sample_corpus(spark):
    statements = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache",
        "This work is licensed under the GNU General Public License, version 3.": "GPL",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "All rights reserved.": "proprietary",
    }
    data_dir = get_sample_dir("sf0.01")
    expected = [
        (
            doc_id,
            next(
                (family for line, family in statements.items() if line in text),
                "unknown",
            ),
        )
        for doc_id, text, *_ in read_table_rows(data_dir, "documents")
    ]
    assert {family for _, family in expected} > set(statements.values())
    assert_same_rows(
        license_scan(spark, data_dir).select("doc_id", "license"), expected
    )


def test_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(0), 100_000)
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text}\n\n{long_text} {notice}"),
        (4, ""),
    ]
    rows += [(None, f"{notice}\n{notice}")] * 2
    actual = [
        (
            doc_id,
            family,
            [(finding["paragraph"], finding["confirmed"]) for finding in findings],
        )
        for doc_id, family, _, _, findings in collect_rows(
            model.scan(documents(spark, rows))
        )
    ]
    expected = [(doc_id, "unknown", []) for doc_id in (1, 2, 3, 4)] + [
        (4, "MIT", [(2, True)])
    ]
    assert_same_rows(actual, expected + [(None, "MIT", [(0, True), (1, True)])] * 2)


def test_unconfirmed_finding_leaves_license_unknown(spark, model):
    docs = documents(spark, [(1, "Released under the MIT")])
    ((_, license_name, _, _, (finding,)),) = collect_rows(
        model.scan(docs, min_similarity=0.95)
    )
    assert (license_name, finding["family"], finding["confirmed"]) == (
        "unknown",
        "MIT",
        False,
    )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert fit_license_model(empty_df).scan(empty_df).isEmpty()
