"""Tests for the license scanner, using synthetic notices not seen during training."""

import pandas as pd
import pytest

from fieldcast.llm import queries
from fieldcast.llm.license_templates import FAMILIES, LicenseFamily
from fieldcast.llm.licenses import LicenseScanner
from fieldcast.sources.tables import table_path
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, make_clean_text

UNSEEN_LICENSE_NOTICES = {
    "Our code is offered to you under the MIT license, so have fun.": "mit",
    "// this file is licensed under the apache license 2.0": "apache",
    "The library is covered by the 3-clause BSD license.": "bsd",
    "Redistributable under the GNU General Public License v2 or later": "gpl",
    "Covered by the GNU Lesser General Public License, version 2.1.": "lgpl",
    "The server is under the GNU Affero General Public License.": "agpl",
    "Parts fall under the Mozilla Public License 1.1.": "mpl",
    "Photo licensed under CC BY 4.0": "cc-by",
    "Content is available under CC BY-SA 2.5 unless otherwise noted.": "cc-by-sa",
    "Shared under Creative Commons Attribution-NonCommercial 4.0 International.": "cc-by-nc",
    "© 1999 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Licensed under the Frobnitz Public License, version 7.": "unknown",
    "This software is distributed under the terms of the Quuxley Licence.": "unknown",
    "My driving license expired while I studied at MIT.": "none",
    "The general public may visit on Sundays.": "none",
    make_clean_text("unseen", 400): "none",
}


@pytest.fixture(scope="module")
def scanner(spark, odd):
    prose_df = documents(spark, [make_clean_text(i, 5 + i % 60) for i in range(400)])
    return LicenseScanner.fit(odd.unionByName(prose_df, allowMissingColumns=True))


def scan(spark, scanner, texts, **options):
    return sorted(
        scanner.scan(documents(spark, texts).coalesce(1), **options).collect()
    )


def test_classifies_unseen_notices_and_confirms_known_families(spark, scanner):
    rows = scan(spark, scanner, UNSEEN_LICENSE_NOTICES)
    assert (
        dict(zip(UNSEEN_LICENSE_NOTICES, (row.license for row in rows)))
        == UNSEEN_LICENSE_NOTICES
    )
    assert [row.confirmed for row in rows] == [
        family in FAMILIES for family in UNSEEN_LICENSE_NOTICES.values()
    ]


def test_prediction_without_template_match_is_unconfirmed(spark, scanner):
    (row,) = scan(
        spark, scanner, ["Permission is hereby granted, free of charge, to any person"]
    )
    assert (row.license, row.confirmed) == ("mit", False)
    assert 0 < row.findings[0].similarity < 0.75


def test_reports_offsets_of_all_notices_in_long_text(spark, scanner):
    notices = [
        "Licensed under the Frobnitz License.",
        "Released under the MIT License.",
    ]
    text = f"é\U0001f600\n{notices[0]}\n\n{LONG_TEXT}\n{notices[1]}"
    (row,) = scan(spark, scanner, [text])
    assert [text[finding.start : finding.end] for finding in row.findings] == notices
    assert (row.license, row.confirmed) == ("mit", True)


def test_paragraph_separator_keeps_multiline_notice_intact(spark, scanner):
    wrapped_notice = FAMILIES["bsd"].wordings[0].replace(", ", ",\n * ")
    (row,) = scan(
        spark, scanner, [f"{make_clean_text(0)}\n\n{wrapped_notice}"], separator="\n\n"
    )
    assert [(finding.family, finding.similarity) for finding in row.findings] == [
        ("bsd", 1)
    ]


def test_edge_case_rows_have_no_license(scanner, odd, nothing):
    actual = [tuple(row[1:]) for row in scanner.scan(odd).collect()]
    assert actual == [("none", None, False, [])] * len(EDGE_CASE_ROWS)
    assert scanner.scan(nothing).isEmpty()


def test_fits_custom_families_on_empty_corpus(spark, nothing):
    custom_scanner = LicenseScanner.fit(
        nothing, {"frobnitz": LicenseFamily(("Frobnitz License",))}
    )
    texts = [
        "Licensed under the Frobnitz License",
        "Licensed under the MIT License",
        "Hello",
    ]
    assert [row.license for row in scan(spark, custom_scanner, texts)] == [
        "frobnitz",
        "unknown",
        "none",
    ]


def test_detects_corpus_licenses_without_false_positives(spark, medium_dir):
    family_by_marker = {
        "MIT L": "mit",
        "Apache": "apache",
        "GNU G": "gpl",
        "CC BY-NC": "cc-by-nc",
    }
    family_by_marker["All rights"] = "proprietary"
    corpus_pdf = pd.read_parquet(table_path(medium_dir, "documents"))
    result_pdf = queries.license_scan(spark, medium_dir).toPandas().merge(corpus_pdf)
    expected = (
        result_pdf.text.str.extract(f"({'|'.join(family_by_marker)})")[0]
        .map(family_by_marker)
        .fillna("none")
    )
    assert list(result_pdf.license) == list(expected)
    assert list(result_pdf.confirmed) == list(expected != "none")
