"""Tests for license rules, keyword prefilters and suppression of overlapping detections."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwright.llm.license_rules import BASE_PHRASES, RULES, LicenseRule
from barwright.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    collect_by_id,
    make_numbered_documents_df,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def examples() -> list[tuple[LicenseRule, str]]:
    """Generate matching example phrases for each rule."""
    rule_examples = []
    for rule in RULES:
        phrase_strategy = st.from_regex(
            rule.pattern.replace("[^ ]", "[a-z]"), fullmatch=True
        )

        @settings(
            max_examples=8, derandomize=True, suppress_health_check=list(HealthCheck)
        )
        @given(phrase_strategy)
        def record_example(phrase):
            rule_examples.append((rule, phrase))

        record_example()
    return rule_examples


def split_into_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def detect_licenses_brute_force(text):
    """Apply every rule without the keyword prefilter and resolve overlapping matches pairwise."""
    normalized = " ".join(split_into_words(text))
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) + 1,
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized)
    ]
    outermost = [
        (start, stop, rule_index)
        for start, stop, rule_index in matches
        if not any(
            a <= start < stop <= b and (a - b, n) < (start - stop, rule_index)
            for a, b, n in matches
        )
    ]
    return sorted(
        (start, stop, rule_index)
        for start, stop, rule_index in outermost
        if not any(a < stop and start < b and n < rule_index for a, b, n in outermost)
    )


def test_keyword_prefilter_has_no_false_negatives(examples):
    assert len(RULES) > 200 and {rule for rule, _ in examples} == set(RULES)
    assert [
        text for rule, text in examples if not set(text.split()) & set(rule.keywords)
    ] == []


def test_detects_common_license_notices(spark):
    cases = {
        "Released under the MIT License.": ["mit"],
        "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
        "GNU Lesser General Public\nLicense v2.1": ["gpl", "lgpl-2.1"],
        "Under CC BY-NC-SA 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by-nc-sa",
        ],
        "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
        "Please submit license plates to the general public.": [],
    }
    rows = collect_by_id(scan_licenses(make_numbered_documents_df(spark, cases)))
    assert [rows[doc_id].labels for doc_id in range(len(cases))] == list(cases.values())
    assert [match.label for match in rows[2].detections] == ["lgpl-2.1"]
    assert (rows[4].score, rows[6].score) == (1, 0)


def test_containment_takes_precedence_over_rule_priority(spark):
    patterns = {"inner": "b", "left": "a b c", "right": "c d", "twin": "c d"}
    rules = [
        LicenseRule(label, (pattern[0],), pattern, 1.0)
        for label, pattern in patterns.items()
    ]
    rows = collect_by_id(
        scan_licenses(make_numbered_documents_df(spark, ["a b c d", "b c d"]), rules)
    )
    assert (rows[0].labels, rows[1].labels) == (["left"], ["inner", "right"])


def test_matches_brute_force(spark, examples):
    rng = random.Random(1)
    phrases = [text for _, text in examples] + [
        *BASE_PHRASES,
        "MIT-LICENSE",
        "MİT license",
    ] * 40
    rng.shuffle(phrases)
    texts = [
        "; ".join(phrases[offset : offset + 6]) for offset in range(0, len(phrases), 6)
    ] + EDGE_CASE_TEXTS
    rows = collect_by_id(scan_licenses(make_numbered_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        words, row = split_into_words(text), rows[doc_id]
        assert row.n_words == len(words)
        assert [match[:3] for match in row.detections] == detect_licenses_brute_force(
            text
        )
        assert [(match.start, match.label) for match in row.base_matches] == [
            (start, label)
            for start in range(len(words))
            for phrase, label in BASE_PHRASES.items()
            if words[start:][: len(phrase.split())] == phrase.split()
        ]


def test_handles_long_text_with_many_notices(spark):
    scanned_df = scan_licenses(
        make_numbered_documents_df(spark, ["the MIT license. " * 30_000])
    )
    assert scanned_df.select(F.size("base_matches"), F.size("detections")).first() == (
        30_000,
        30_000,
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        make_numbered_documents_df(spark, ["mit license"] * 2)
    )
    scanned_df = scan_licenses(docs_df.withColumn("labels", F.lit(1)).repartition(2))
    assert [row.labels for row in scanned_df.collect()] == [["mit"]] * 2
    assert_conflicting_columns_preserved(scanned_df)
    assert_no_python_udfs(scanned_df)
    assert scan_licenses(make_numbered_documents_df(spark, [])).collect() == []
