"""Tests that license matching tolerates only cosmetic differences. The copyright holders are fictional."""

import re
import textwrap
from importlib.resources import files

from storetrail.llm import plans
from storetrail.llm.corpus import read_table
from storetrail.llm.known_licenses import ALL_RIGHTS_RESERVED, known_licenses
from storetrail.llm.licenses import canonical_text, scan_licenses
from tests.builders import make_df
from tests.comparison import assert_rows, assert_scalable, query_plan, collect_rows
from tests.llm.builders import make_documents_df, make_text, with_conflicting_columns


def read_license_text(license_id: str) -> str:
    return (
        files("storetrail.llm")
        .joinpath("license_texts", f"{license_id}.txt")
        .read_text(encoding="utf-8")
    )


def expected_findings(cases) -> list[tuple]:
    """Build the expected scan rows from (doc_id, full-text license, line-level licenses) tuples."""
    full_text_rows = [(doc_id, "text", license_id) for doc_id, license_id, _ in cases]
    return full_text_rows + [
        (doc_id, "line", license_id)
        for doc_id, _, license_ids in cases
        for license_id in license_ids
    ]


def test_canonical_text_normalizes_formatting_and_spelling(spark):
    cases = {
        "Non-Commercial  LICENCE, “v2.0”": "noncommerciallicensev20",
        "Terms & the Copyright\r\nOwner": "termsandthecopyrightholder",
        " * Copyright (C) 2020 Ada\r\n * All rights reserved.\r\n * Use it": "useit",
        "© Ada\n(c) 1999 Bo\nCopyright [year] [name]\nuse it": "useit",
        "keep the\ncopyright notice": "keepthecopyrightnotice",
        "1. one\n (b) two\niv) three\n2.0 four": "onetwothree20four",
        "ÜBER 许可": "über许可",
        None: None,
    }
    assert_rows(
        make_df(spark, "text string", zip(cases)).select(
            "text", canonical_text("text")
        ),
        cases.items(),
    )


def test_matches_full_texts_and_notices_but_not_modified_terms(spark):
    wrapped_text = textwrap.fill(
        read_license_text("BSD-3-Clause").replace("HOLDER OR", "OWNER OR"),
        40,
        replace_whitespace=False,
    )
    cases = [
        (
            f"MIT Licence\n\nCopyright (c) 2024 Ada Example\n\n{read_license_text('MIT').upper()}",
            "MIT",
            [],
        ),
        (
            textwrap.indent(
                f"Copyright 2001 Bo\nAll rights reserved.\n\n{wrapped_text}", "// "
            ),
            "BSD-3-Clause",
            [],
        ),
        (re.sub(r"\d\. ", "* ", read_license_text("BSD-2-Clause")), "BSD-2-Clause", []),
        (read_license_text("Apache-2.0").replace("http:", "https:"), "Apache-2.0", []),
        (
            read_license_text("MIT").replace("without restriction", "with restriction"),
            None,
            [],
        ),
        (read_license_text("ISC") + "Only for good.", None, []),
        (
            "Prose.\nLicensed under CC BY-NC 4.0.\n# SPDX-License-Identifier: MIT",
            None,
            ["CC-BY-NC-4.0", "MIT"],
        ),
        ("It is not released under the MIT License.", None, []),
        (
            make_text("long", 300_000)
            + "\n"
            + "-" * 200_000
            + "\nAll rights reserved.",
            None,
            [ALL_RIGHTS_RESERVED],
        ),
    ]
    findings_df = scan_licenses(
        make_documents_df(spark, enumerate(case[0] for case in cases)),
        known_licenses(spark),
    )
    assert_rows(
        findings_df.drop("digest"),
        expected_findings([(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]),
    )


def test_handles_edge_cases_in_documents_and_known_licenses(spark):
    license_rows = [
        ("B", "use it"),
        ("A", "Use it!"),
        ("A", "Use it!"),
        (None, "other"),
        ("blank", "..."),
        ("none", None),
    ]
    licenses_df = with_conflicting_columns(
        make_df(spark, "license_id string, text string", license_rows)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "other"),
        (5, "use it"),
        (5, "use it"),
        (None, "use\nit"),
        (None, "x"),
    ]
    findings_df = scan_licenses(make_documents_df(spark, rows), licenses_df)
    expected = [(None, [])] * 4 + [("A", ["A"]), ("A", ["A"]), ("A", []), (None, [])]
    assert_rows(
        findings_df.drop("digest"),
        expected_findings(
            [(row[0], *licenses) for row, licenses in zip(rows, expected)]
        ),
    )
    assert_rows(
        findings_df.where("digest IS NULL").select("doc_id"), [(1,), (2,), (3,)]
    )
    assert_rows(scan_licenses(make_documents_df(spark, []), licenses_df), [])
    assert_rows(
        scan_licenses(make_documents_df(spark, rows[4:5]), licenses_df.limit(0)).drop(
            "digest"
        ),
        [(5, "text", None)],
    )


def test_license_scan_finds_sample_notices_without_python_udfs(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    documents = collect_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            None,
            [
                license_id
                for line, license_id in notices.items()
                if line in text.splitlines()
            ],
        )
        for doc_id, text in documents
    ]
    findings_df = plans.license_scan(spark, sample_dir)
    assert any(license_ids for *_, license_ids in expected)
    assert_rows(findings_df.drop("digest"), expected_findings(expected))
    assert_scalable(findings_df)
    assert not re.search("Python|Pandas|Arrow|RDD", query_plan(findings_df))
