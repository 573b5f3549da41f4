import textwrap

import pytest

from starmart.llm.known_licenses import ALL_RIGHTS_RESERVED, iter_license_texts
from starmart.llm.licenses import load_builtin_catalog, read_catalog, scan_licenses
from starmart.sources.scratch import Scratch
from tests.llm.corpus import make_documents_df, prose

MIT = " ".join(next(text for key, text in iter_license_texts() if key == "MIT").split())
BSD = next(text for key, text in iter_license_texts() if key == "BSD-3-Clause")

# The copyright holders are fictitious.
CASES = {
    "verbatim": (MIT, ["MIT"], "document"),
    "title and holder": (
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019 Ex Ample\r\n\r\n{MIT}",
        ["MIT"],
        "document",
    ),
    "upper case": (MIT.upper(), ["MIT"], "document"),
    "british": (
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
        ["MIT"],
        "document",
    ),
    "a line that starts with copyright": (
        MIT.replace("above copyright", "above\ncopyright"),
        ["MIT"],
        "document",
    ),
    "comment": (
        "/*\n" + textwrap.indent(textwrap.fill(MIT, 43), " * ") + "\n */\nint x;",
        ["MIT"],
        "paragraph",
    ),
    "other bullets": (
        "© 2001 Ex Ample. All rights reserved.\n"
        + BSD.replace("1.", "*").replace("2.", "(b)"),
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        "document",
    ),
    "one more word": (MIT.replace("is hereby", "is not hereby"), [], None),
    "two notices": (
        "Some text.\nReleased under the MIT License.\nlicenced under Apache License v2.0",
        ["Apache-2.0", "MIT"],
        "line",
    ),
    "a tag": (
        "# SPDX-License-Identifier: GPL-2.0-or-later\nimport os",
        ["GPL-2.0-or-later"],
        "line",
    ),
    "a denial": ("This is not released under the MIT License.", [], None),
    "the end of a long text": (
        prose(1, 100_000) + "\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0"],
        "line",
    ),
    "punctuation": ("?! " * 50_000, [], None),
    "empty": ("", [], None),
    "null": (None, [], None),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(CASES.values())]
    rows += [(-1, MIT), (-1, MIT), (-1, "All rights reserved"), (None, BSD)]
    with Scratch(spark) as scratch:
        results = scan_licenses(
            make_documents_df(spark, rows), load_builtin_catalog(spark), scratch
        ).collect()
    assert len(results) == len(CASES) + 2
    return {row.doc_id: row for row in results}


@pytest.mark.parametrize("case", CASES)
def test_matching_ignores_only_cosmetic_differences(scanned, case):
    _, licenses, scope = CASES[case]
    row = scanned[list(CASES).index(case)]
    assert (row.licenses, row.license, row.scope) == (
        licenses,
        next(iter(licenses), None),
        scope,
    )


def test_groups_rows_by_doc_id_including_null(scanned):
    assert scanned[-1].licenses == [ALL_RIGHTS_RESERVED, "MIT"]
    assert scanned[None].licenses == ["BSD-3-Clause"]


def test_custom_catalog_works_without_broadcast(
    spark, scratch, tmp_path, no_broadcasts
):
    (tmp_path / "House-1.0.txt").write_text(
        "Use it for our organisation's\nprogramme only."
    )
    (tmp_path / "Blank.txt").write_text("---")
    docs_df = make_documents_df(
        spark, [(1, "use it for our organizations program ONLY"), (2, "")]
    )
    result_df = scan_licenses(docs_df, read_catalog(spark, str(tmp_path)), scratch)
    assert {row.doc_id: row.licenses for row in result_df.collect()} == {
        1: ["House-1.0"],
        2: [],
    }


def test_empty_tables(spark, scratch):
    assert (
        scan_licenses(
            make_documents_df(spark, []), load_builtin_catalog(spark), scratch
        ).collect()
        == []
    )
    assert (
        scan_licenses(
            make_documents_df(spark, [(1, MIT)]),
            load_builtin_catalog(spark).limit(0),
            scratch,
        )
        .first()
        .licenses
        == []
    )
