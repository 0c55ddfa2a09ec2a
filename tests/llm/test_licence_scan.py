"""Tests for licence detection. The notices are synthetic, based on the public licence texts."""

import re

from loanloom.llm import jobs
from loanloom.llm.licence_scan import find_licences
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    get_physical_plan,
)

BSD_GRANT = """ * Copyright (c) 2020 Example Ltd.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAME = " * 3. Neither the name may be used to endorse or promote products derived from this software.\n"
BSD_WARRANTY = ' * THIS SOFTWARE IS PROVIDED BY THE HOLDERS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE VOID.'
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
"""
GPL = """You can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by
the Free Software Foundation; either version {} of the License, or (at your option) any later version."""

CASES = [
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NAME + BSD_WARRANTY,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_WARRANTY,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_BINARY + BSD_SOURCE + BSD_WARRANTY, [], "reserved"),
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + " * 3. Do no evil.\n" + BSD_WARRANTY,
        [],
        "reserved",
    ),
    (MIT, ["MIT"], "permissive"),
    (GPL.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (GPL.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "weak_copyleft"),
    (
        "This form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("// SPDX-License-Identifier: AGPL-3.0-only", ["AGPL-3.0-only"], "copyleft"),
    (
        "menu | home |\nReleased under the MIT Licence\nLicensed under CC BY-NC 4.0.",
        ["MIT", "CC-BY-NC-4.0"],
        "non_commercial",
    ),
    (
        "Some prose. " * 20_000 + "Licensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("We compared the MIT License with the GPL.", [], "unknown"),
    ("It was released under mitigating circumstances.", [], "none"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


def test_distinguishes_licences_by_sentence_content_and_order(spark):
    findings_df = find_licences(
        make_documents_df(spark, [text for text, _, _ in CASES])
    )
    rows = collect_sorted_by_id(findings_df)
    assert [(row.licences, row.category) for row in rows] == [
        case[1:] for case in CASES
    ]
    assert rows[4].sentence_ids == ["mit_grant", "mit_condition"]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(findings_df))


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    assert [
        row.licences
        for row in find_licences(
            make_documents_df(spark, [MIT] * 3, [1, 1, None])
        ).collect()
    ] == [["MIT"]] * 3
    assert find_licences(make_documents_df(spark, [])).count() == 0


def test_job_detects_licence_notices_in_corpus(spark, corpus_dir, corpus):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
    }
    rows = collect_sorted_by_id(jobs.licence_findings(spark, corpus_dir))
    assert {row.licences for row in rows} >= set(notices.values())
    for row, doc in zip(rows, corpus, strict=True):
        assert {
            licence for notice, licence in notices.items() if notice in doc["text"]
        } <= set(row.licences.split(","))
        assert row.category == "none" or re.search(
            "(?i)licen|reserved|under ", doc["text"]
        )
