"""Tests for license detection: matching rules, the keyword prefilter and overlap resolution."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, lower_ascii
from tests.support import bag, write_dataset
from touchline.llm.licenses import (
    Detection,
    find_licenses,
    parse_rules,
    resolve_overlaps,
    standard_rules,
)
from touchline.llm.queries import license_report

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "under the GNU General Public License as published by the Free Software Foundation; either\n# version 2 of the "
    "License": ["gpl", "gpl-2.0"],
    "the GNU Lesser General Public Licence, version 2.1": ["lgpl-2.1"],
    "the GNU Affero General Public Licence v3.0": ["agpl-3.0"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "a Creative Commons Attribution-NonCommercial-NoDerivatives licence": [
        "cc-by-nc-nd"
    ],
    "see https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": [
        "ofl-1.1"
    ],
    "Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote products": [
        "bsd-3-clause"
    ],
    "Dual: GPLv3 or the Mozilla Public License, v. 2.0. Tous droits réservés.": [
        "all-rights-reserved",
        "gpl-3.0",
        "mpl-2.0",
    ],
    "Ich fahre mit dem Bus; the general public may submit licenses to the Apache tribe.": [],
}


def test_assigns_most_specific_labels_to_notices(spark):
    results = (
        find_licenses(documents(spark, list(enumerate(NOTICES))))
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(NOTICES, (row.labels for row in results))) == NOTICES
    assert [row.score for row in (results[0], results[2], results[-1])] == [
        1.0,
        0.7,
        0.0,
    ]


@pytest.mark.parametrize("share", range(4))
def test_every_rule_match_contains_a_prefilter_keyword(share):
    for rule in standard_rules()[share::4]:

        @settings(
            max_examples=12,
            deadline=None,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(re.compile(rule.pattern, re.ASCII), fullmatch=True))
        def assert_contains_keyword(text):
            assert set(rule.keywords) & set(text.split(" ")), rule

        assert_contains_keyword()


def test_overlaps_are_resolved_by_priority_then_containment_then_order():
    detections = [
        Detection("inside", 1, 3, 50, False),
        Detection("outside", 0, 4, 50, False),
        Detection("same place, later rule", 0, 4, 50, False),
        Detection("overlapping peer", 3, 6, 50, False),
        Detection("base", 1, 2, 10, True),
        Detection("long but weak", 10, 20, 50, False),
        Detection("strong", 19, 21, 90, False),
        Detection("freed", 11, 12, 10, False),
    ]
    resolved_labels = [detection.label for detection in resolve_overlaps(detections)]
    assert resolved_labels == ["outside", "base", "overlapping peer", "freed", "strong"]


def test_rule_runs_only_when_keyword_is_present(spark):
    rules = parse_rules("[60]\nhouse house,home {licence} {v2}")
    docs = documents(
        spark,
        [
            (1, "Licence v2"),
            (2, "Home license, version 2"),
            (3, "households license 2"),
        ],
    )
    assert bag(find_licenses(docs, rules)["doc_id", "score"]) == bag(
        [(1, 0.0), (2, 0.6), (3, 0.0)]
    )


def test_report_matches_naive_phrase_search(spark, tmp_path):
    fragments = [
        "MIT ",
        "mit-",
        "Apache\n",
        "License",
        "license, ",
        "general_",
        "public ",
        "lesser ",
        "é",
        " ",
        " ",
        "2",
    ]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)] + [
        "General Public License. " * 3_000
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[0]), (0, texts[0])]
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        starts = range(len(words))
        matches = {
            pos: name
            for pos in starts
            for name, phrase in phrases.items()
            if words[pos : pos + len(phrase)] == phrase
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    report_rows = license_report(
        spark, write_dataset(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert bag(row[:6] for row in report_rows) == bag(expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report_rows
    )
    assert all(0 <= row.score <= 1 for row in report_rows)


def test_handles_empty_input(spark):
    assert find_licenses(documents(spark, [])).isEmpty()
