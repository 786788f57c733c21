"""Test license detection on reformatted and modified licenses. Copyright holders are fictional."""

import re
import textwrap

from callsight.llm.license_texts import APACHE_HEADER, MIT, THREE_CLAUSE_BSD
from callsight.llm.licenses import common_licenses, scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, table
from tests.support import assert_rows

BSD_LICENSE_VARIANT = (
    THREE_CLAUSE_BSD.replace("HOLDER", "OWNER")
    .replace("1. ", "* ")
    .replace(" and ", " & ")
)
LICENSE_CASES = {
    f"MIT License\n\nCopyright (c) 2031 A. Nobody\n{MIT}": (True, ["MIT"]),
    textwrap.fill(MIT.upper().replace("LICENSE", "LICENCE"), 30): (True, ["MIT"]),
    f"© Nobody Ltd\r\n{BSD_LICENSE_VARIANT}": (True, ["BSD-3-Clause"]),
    textwrap.indent(APACHE_HEADER, "# ", lambda _: True)
    + "\nimport os": (False, ["Apache-2.0"]),
    f"{generate_text(1, 30_000)}\nThis work is licenced under CC-BY-SA 4.0": (
        False,
        ["CC-BY-SA-4.0"],
    ),
    "// SPDX-License-Identifier: ISC\nReleased under GPLv2.": (
        False,
        ["GPL-2.0-only", "ISC"],
    ),
    MIT.replace("free of charge", "for a fee"): (False, []),
    "This is not released under the MIT License.": (False, []),
    "Licensed under the Apache License, Version 1.1.": (False, []),
}


def test_ignores_only_cosmetic_differences(spark, capsys):
    result_df = scan_licenses(
        documents(spark, list(enumerate(LICENSE_CASES))), common_licenses(spark)
    )
    expected = [
        (n, is_full_match, bool(names), names)
        for n, (is_full_match, names) in enumerate(LICENSE_CASES.values())
    ]
    assert_rows(result_df.drop("digest"), expected)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_handles_edge_cases_in_documents_and_catalog(spark):
    duplicate_text = generate_text("twice", 90)
    catalog_df = table(
        spark,
        license=["A", "A", "B", None, "C", "D"],
        text=[*[duplicate_text] * 4, None, " ... "],
    )
    result_df = scan_licenses(documents(spark, EDGE_CASE_ROWS), catalog_df).select(
        "doc_id", "licenses"
    )
    assert_rows(
        result_df,
        [
            (d, ["A", "B"] if text == duplicate_text else [])
            for d, text in set(EDGE_CASE_ROWS)
        ],
    )


def test_handles_empty_inputs(spark):
    empty_catalog_df = table(spark, license=[], text=[])
    assert scan_licenses(documents(spark, []), empty_catalog_df).collect() == []
    assert (
        not scan_licenses(documents(spark, [(1, MIT)]), empty_catalog_df)
        .first()
        .has_license
    )
