"""Tests for license detection based on sentence order. All copyright holders are fictional."""

import pytest

from claimloom.llm.licenses import scan_licenses
from claimloom.llm.queries import license_findings
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tests.support.tables import collect_rows

COPYRIGHT_HEADER = "/* Copyright (c) 2020 Example Org. All rights reserved.\n *\n"
BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright notice in the documentation.\n"
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Org nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED. */'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software to use it.\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies.\n"

CASES = {
    COPYRIGHT_HEADER
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE
    + BSD_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    COPYRIGHT_HEADER
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_DISCLAIMER: ([], "unknown"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_GRANT
    + "Commercial use needs a separate license. "
    + MIT_NOTICE: ([], "unknown"),
    "# you can redistribute it and/or modify\n"
    "# it under the terms of the GNU Lesser General Public License as published by\n"
    "# the Free Software Foundation; either version 2.1 of the License.": (
        ["LGPL-2.1"],
        "weak_copyleft",
    ),
    "This work is licenced under the GNU General Public Licence, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Distributed under the GPL.": (["GPL"], "copyleft"),
    "// SPDX-License-Identifier: AGPL-3.0-only": (["AGPL-3.0"], "copyleft"),
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Licensed under CC BY-NC-SA 4.0.": (["CC-BY-NC-SA-4.0"], "restricted"),
    "Available under a Creative Commons Attribution-ShareAlike licence.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "RELEASED!! UNDER!! THE!! MIT!! LICENSE.!! Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "Licensed under the Apache License, Version 2.0\nAll rights reserved": (
        ["All-Rights-Reserved", "Apache-2.0"],
        "proprietary",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "We compared the MIT License with others.": ([], "unknown"),
    "Licensed under the Mitchell agreement.": ([], "unknown"),
    prose(1, 100_000)
    + ".\nAll rights reserved.": (["All-Rights-Reserved"], "proprietary"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(CASES)]
    return {
        row["text"]: row
        for row in collect_rows(scan_licenses(make_documents_df(spark, rows)))
    }


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_and_category(scanned, text):
    assert (scanned[text]["licenses"], scanned[text]["license_category"]) == CASES[text]


def test_sentence_ids_preserve_text_order(scanned):
    assert scanned[BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_DISCLAIMER][
        "sentence_ids"
    ] == ["BsdGrant", "BsdBinary", "BsdSource", "BsdAsIs"]


def test_edge_case_documents_have_no_license(spark):
    actual = collect_rows(
        scan_licenses(make_documents_df(spark, make_edge_case_documents())).select(
            "sentence_ids", "licenses", "license_category"
        )
    )
    assert actual == [
        {"sentence_ids": [], "licenses": [], "license_category": "none"}
    ] * len(make_edge_case_documents())
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_scans_sample_without_python_udfs_or_shuffle(
    spark, sample, sample_documents, capsys
):
    findings_df = license_findings(spark, sample)
    findings_df.explain()
    plan = capsys.readouterr().out
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow", "Exchange")
        if operator in plan
    ]
    apache_doc_ids = {
        row["doc_id"]
        for row in collect_rows(findings_df)
        if "Apache-2.0" in row["licenses"]
    }
    assert (
        apache_doc_ids
        >= {
            doc_id
            for doc_id, row in sample_documents.items()
            if "Apache License, Version 2.0" in row["text"]
        }
        != set()
    )
