"""Tests for licence detection on notices as they appear in source files and web pages."""

from __future__ import annotations

from quoteloom.llm import queries
from quoteloom.llm.licences import scan_licences
from tests.llm.corpus import (
    TEXT_SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    get_executed_plan,
    prose,
    add_conflicting_columns,
)
from tests.samples import create_df

BSD_HEADER = """/* Copyright (c) 1999 Example Ltd.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must
 *    reproduce the above copyright notice.
"""
ENDORSEMENT_CLAUSE = (
    " * 3. The name of the author may not be used to endorse or promote products.\n"
)
ADVERTISING_CLAUSE = (
    " * 3. All advertising materials mentioning features or use of this software.\n"
)
GPL_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
"""
MIT_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy. "
)
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in all."
)

NOTICES = {
    BSD_HEADER: (["BSD-2-Clause"], "permissive"),
    BSD_HEADER + ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_HEADER
    + ADVERTISING_CLAUSE
    + ENDORSEMENT_CLAUSE: (["BSD-4-Clause"], "permissive"),
    GPL_HEADER: (["GPL-2.0-or-later"], "copyleft"),
    MIT_PERMISSION + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + " " + MIT_PERMISSION: ([], "unknown"),
    MIT_PERMISSION + "This licence is void on Mondays. " + MIT_NOTICE: ([], "unknown"),
    "Released under GPLv3": (["GPL-3.0"], "copyleft"),
    "Licenced under the GNU Lesser General Public Licence, v2.1.": (
        ["LGPL-2.1"],
        "copyleft",
    ),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: AGPL-3.0-or-later": (
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": (
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "Text available under CC BY 3.0. Data released under CC0.": (
        ["CC-BY-3.0", "CC0-1.0"],
        "permissive",
    ),
    "© 2020 Ann. All rights reserved. Licensed under Apache 2.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "ALL RIGHTS RESERVED": (["All-Rights-Reserved"], "proprietary"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "She studied at MIT and saw an Apache helicopter.": ([], "none"),
}


def test_identifies_licences_by_sentence_order(spark):
    actual = collect_sorted_by_id(
        scan_licences(create_documents_df(spark, NOTICES)),
        "licences",
        "licence_category",
    )
    assert dict(zip(NOTICES, actual)) == NOTICES


def test_scans_edge_case_rows_independently(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, GPL_HEADER),
        (2, GPL_HEADER),
        (None, f"{prose(1, 200_000)}\n{GPL_HEADER}"),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, rows, TEXT_SCHEMA), "sentence_ids", "licences"
    )
    assert collect_sorted_by_id(scan_licences(docs_df), "sentence_ids") == [
        [],
        [],
        *[["Gpl-2.0", "OrLater"]] * 3,
    ]
    assert scan_licences(docs_df.limit(0)).isEmpty()


def test_detects_sample_corpus_licences_without_python_udf_or_shuffle(
    spark, corpus_dir, corpus_texts
):
    licence_by_phrase = {
        "under the GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "All-Rights-Reserved",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the MIT License": "MIT",
        "under the Apache License, Version 2.0": "Apache-2.0",
    }
    result_df = queries.document_licences(spark, corpus_dir)
    expected = [
        ",".join(sorted(licence_by_phrase[x] for x in licence_by_phrase if x in text))
        for text in corpus_texts
    ]
    assert collect_sorted_by_id(result_df, "licences") == expected and any(expected)
    assert "Exchange" not in get_executed_plan(
        result_df
    ) and "Python" not in get_executed_plan(result_df)
