"""Tests for license detection on hand-labelled notices. Copyright holder names are fictional."""

from listing_lake.llm.license_rules import DEFAULT_RULE_SET
from listing_lake.llm.licenses import find_licenses
from tests.frames import assert_same_rows, rows
from tests.llm.corpora import (
    make_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. The name of Acme may not be used to endorse or promote products\n * derived from this software.\n"
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" WITHOUT WARRANTIES.\n'
MIT = """Copyright (c) 2020 Acme

Permission is hereby granted, free of charge, to any person obtaining a copy of this software.
The above copyright notice and this permission notice shall be included in all copies.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GPL_NOTICE = """# You can redistribute it and/or modify it under the terms of the GNU General Public License as
# published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""

CASES = {
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE
    + BSD_DISCLAIMER: (["BSD-3-Clause"], "permissive"),
    "All rights reserved.\n"
    + BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_DISCLAIMER: ([], None),
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + " * 3. Redistribution for money is forbidden.\n"
    + BSD_DISCLAIMER: ([], None),
    MIT: (["MIT"], "permissive"),
    GPL_NOTICE: (["GPL-2.0-or-later"], "copyleft"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "no stop here\nLicenced under the Apache Licence, Version 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Released under the MIT License. Hello. RELEASED!! UNDER!! THE!! MIT!! LICENSE!!": (
        ["MIT"],
        "permissive",
    ),
    "Licensed under CC BY-NC 4.0. Released under the MIT License.": (
        ["MIT", "CC-BY-NC"],
        "restricted",
    ),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License.": (
        ["CC-BY-NC-SA"],
        "restricted",
    ),
    "Available under CC BY 4.0.": (["CC-BY"], "permissive"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: GPL-3.0-or-later": (["GPL-3.0-or-later"], "copyleft"),
    "© Acme. All rights reserved.": (["All-Rights-Reserved"], "reserved"),
    "This is not released under the MIT License.": ([], None),
    "They studied at MIT and lost a driving licence under the bridge.": ([], None),
    "Some words. " * 100_000
    + "Released into the public domain.": (["Public-Domain"], "permissive"),
    "": ([], None),
    None: ([], None),
}


def test_detects_licenses_from_sentence_order(spark):
    result_df = find_licenses(with_conflicting_columns(make_documents_df(spark, CASES)))
    assert rows(result_df.orderBy("doc_id").select("licenses", "terms")) == list(
        CASES.values()
    )
    assert not uses_python_udf(result_df)


def test_reports_sentence_identifiers_for_duplicate_and_null_doc_ids(spark):
    records = [
        (1, MIT),
        (1, MIT),
        (None, "Ask for a licence. Or not. All rights reserved"),
    ]
    mit_sentences = ["copyright", "mit_grant", "mit_notice", "as_is"]
    assert_same_rows(
        find_licenses(make_documents_df(spark, records)).select("doc_id", "sentences"),
        [
            (1, mit_sentences),
            (1, mit_sentences),
            (None, ["unknown", "all_rights_reserved"]),
        ],
    )


def test_rules_reference_only_defined_sentences():
    assert {
        name.rstrip("?")
        for rule in DEFAULT_RULE_SET.rules
        for name in rule.sequence.split()
    } <= set(DEFAULT_RULE_SET.sentences)


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(make_documents_df(spark, [])).isEmpty()
