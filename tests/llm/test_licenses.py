"""Test license detection. The notices are synthetic, built from phrases in public licenses."""

from barflow.llm import queries
from barflow.llm.licenses import with_licenses
from barflow.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    create_edge_case_documents,
    generate_random_text,
    collect_sorted_rows,
)
from tests.support import get_physical_plan

BSD_START = """/* Copyright (c) 2020 Example. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above
 *    copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. No name may be used to endorse or promote products derived from this software
 * without specific leave.
"""
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS". '
MIT_PERMISSION = "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy of this software. "
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies. "
LICENSE_BY_NOTICE = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}
CASES = {
    **{notice: [name] for notice, name in LICENSE_BY_NOTICE.items()},
    BSD_START
    + BSD_ENDORSEMENT_CLAUSE
    + BSD_DISCLAIMER: ["BSD-3-Clause", "All-Rights-Reserved"],
    BSD_START + BSD_DISCLAIMER: ["BSD-2-Clause", "All-Rights-Reserved"],
    MIT_PERMISSION + "See below. " + MIT_CONDITION: ["MIT"],
    MIT_CONDITION + MIT_PERMISSION: [],
    MIT_PERMISSION + "One. Two. Three. " + MIT_CONDITION: [],
    "You can modify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software "
    "Foundation; either version 2.1 of the License.": ["LGPL-2.1"],
    "This file is subject to the terms of the Mozilla Public Licence, v. 2.0. Enjoy.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: MIT\n// Also available under GPLv2": [
        "GPL-2.0",
        "MIT",
    ],
    "Published under a Creative Commons Attribution-NonCommercial-ShareAlike licence.": [
        "CC-BY-NC-SA"
    ],
    "licensed under CC-BY 4.0": ["CC-BY"],
    "This is not licensed under the MIT License. She studied the Apache License 2.0 at MIT.": [],
    f"{generate_random_text(60_000, 0)}\nReleased under the ISC license": ["ISC"],
}


def test_detects_known_license_notices(spark):
    rows = collect_sorted_rows(with_licenses(documents(spark, CASES)))
    assert [row["licenses"] for row in rows] == list(CASES.values())
    assert [row["license"] for row in rows] == [
        names[0] if names else None for names in CASES.values()
    ]
    assert [row["license_category"] for row in rows[:3]] == [
        "copyleft",
        "non_commercial",
        "permissive",
    ]
    assert rows[6]["license_sentences"] == [
        "rights_reserved",
        "bsd_permission",
        "bsd_source",
        "bsd_binary",
        "as_is",
    ]


def test_handles_edge_case_rows(spark):
    rows = collect_sorted_rows(with_licenses(create_edge_case_documents(spark)))
    assert [
        (row["license"], row["license_category"], row["licenses"], row["kept"])
        for row in rows
    ] == [
        (None, "unknown", [], "extra"),
    ] * 7


def test_query_matches_embedded_license_notices(spark, medium_dir, capsys):
    findings_df = queries.license_findings(spark, medium_dir)
    assert not any(
        node in get_physical_plan(findings_df, capsys)
        for node in ("Exchange", "Python", "Arrow")
    )
    texts = [
        " ".join(row["text"].lower().split())
        for row in collect_sorted_rows(read_table(spark, medium_dir, "documents"))
    ]
    expected = [
        {name for notice, name in LICENSE_BY_NOTICE.items() if notice.lower() in text}
        for text in texts
    ]
    assert [
        set(row["licenses"].split()) for row in collect_sorted_rows(findings_df)
    ] == expected and any(expected)
