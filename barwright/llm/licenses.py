"""Detect license notices using a priority-ordered list of regex rules.

Running hundreds of patterns over every text would be slow, and most texts mention no license, so a
keyword prefilter limits each text to the rules whose keywords it contains. Overlaps are resolved in
two passes. First, a match contained in another is suppressed, such as "General Public License"
inside "Lesser General Public License". Remaining overlaps are resolved in favor of the earlier rule.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.expressions import count_below, index_range, let, indexes_where
from barwright.llm.license_rules import BASE_PHRASES, RULES, LicenseRule
from barwright.operators.joins import unique_column_name

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WHOLE_WORD_TEMPLATE = "(?i)(?<![^ ])(?:{})(?![^ ])"

_RESULT_COLUMNS = ("n_words", "base_matches", "detections", "labels", "score")


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Scan the full `text` of each document for licenses and add the following columns.

    - `n_words`: the word count
    - `base_matches`: every occurrence of the `base_phrases`, which are never suppressed
    - `detections`: the matches of `rules` that remain after overlap suppression
    - `labels`: the sorted distinct labels from `base_matches` and `detections`
    - `score`: the highest detection confidence, or 0 if there are no detections

    Each match has zero-based `start` and exclusive `stop` word offsets, the `rule` index, a `label`
    and a `confidence`. Matches are sorted by position. Null text is treated as empty. Existing
    columns with these names are replaced and all others are preserved. Rows are scanned
    independently, without a shuffle.
    """
    base_rules = [
        LicenseRule(label, (phrase.split()[0],), phrase, 0.0)
        for phrase, label in base_phrases.items()
    ]
    all_keywords = {word for rule in (*rules, *base_rules) for word in rule.keywords}
    keyword_array = _foldable_literal(sorted(all_keywords), "array<string>")

    def scan_words(words: Column) -> Column:
        def build_result(text: Column, keywords: Column) -> Column:
            outermost_matches = _suppress_overlapping_matches(
                _find_rule_matches(text, keywords, rules), _contains
            )
            return F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                _find_rule_matches(text, keywords, base_rules).alias("base_matches"),
                _suppress_overlapping_matches(
                    outermost_matches, _overlaps_with_higher_priority
                ).alias("detections"),
            )

        def prefilter_and_scan(text: Column) -> Column:
            found_keywords = F.array_intersect(
                F.split(F.lower(text), " "), keyword_array
            )
            return let(found_keywords, lambda keywords: build_result(text, keywords))

        return let(F.array_join(words, " "), prefilter_and_scan)

    scan_col = unique_column_name("scan", docs)
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN), 0)
    return (
        docs.drop(*_RESULT_COLUMNS)
        .withColumn(scan_col, let(words, scan_words))
        .select("*", f"{scan_col}.*")
        .withColumn(
            "labels",
            F.sort_array(F.array_union("base_matches.label", "detections.label")),
        )
        .withColumn("score", F.zeroifnull(F.array_max("detections.confidence")))
        .drop(scan_col)
    )


def _foldable_literal(value: object, sql_type: str) -> Column:
    """Encode a value of any size as one expression that Spark constant-folds during planning."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def _find_rule_matches(
    text: Column, keywords: Column, rules: Sequence[LicenseRule]
) -> Column:
    """Return the sorted matches of all rules that have a keyword among the text's `keywords`."""
    rule_ids_by_keyword = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            rule_ids_by_keyword[keyword].append(rule_id)
    keyword_index = _foldable_literal(rule_ids_by_keyword, "map<string, array<int>>")
    rule_table = _foldable_literal(
        [
            {**rule._asdict(), "pattern": _WHOLE_WORD_TEMPLATE.format(rule.pattern)}
            for rule in rules
        ],
        "array<struct<label: string, pattern: string, confidence: double>>",
    )

    def match_rule(rule_id: Column, rule: Column) -> Column:
        def build_match(first_index: Column, last_index: Column) -> Column:
            fields = {"start": first_index, "stop": last_index + 1, "rule": rule_id}
            fields |= {name: rule[name] for name in ("label", "confidence")}
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        def extract_matches(words: Column) -> Column:
            starts = indexes_where(words, lambda word: word.startswith("<"))
            return F.zip_with(
                starts,
                indexes_where(words, lambda word: word.endswith(">")),
                build_match,
            )

        # Words never contain angle brackets, so these can safely delimit each match.
        marked_text = F.regexp_replace(text, rule["pattern"], F.lit("<$0>"))
        marked_or_empty = let(
            marked_text, lambda marked: F.when(marked != text, marked).otherwise("")
        )
        return let(F.split(marked_or_empty, " "), extract_matches)

    rule_id_lists = F.array_compact(
        F.transform(keywords, lambda word: keyword_index[word])
    )
    candidate_ids = F.array_distinct(F.flatten(rule_id_lists))
    matches_per_rule = F.transform(
        candidate_ids, lambda i: let(rule_table[i], lambda rule: match_rule(i, rule))
    )
    return F.sort_array(F.flatten(matches_per_rule))


def _contains(rival: Column, match: Column) -> Column:
    covers = (rival["start"] <= match["start"]) & (rival["stop"] >= match["stop"])
    is_longer = rival["stop"] - rival["start"] > match["stop"] - match["start"]
    return covers & (is_longer | (rival["rule"] < match["rule"]))


def _overlaps_with_higher_priority(rival: Column, match: Column) -> Column:
    overlaps = (rival["start"] < match["stop"]) & (match["start"] < rival["stop"])
    return overlaps & (rival["rule"] < match["rule"])


def _suppress_overlapping_matches(
    sorted_matches: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop matches that an overlapping match suppresses, comparing only those that start nearby."""

    def filter_matches(matches: Column, starts: Column, max_length: Column) -> Column:
        def is_retained(match: Column) -> Column:
            lower_bound = count_below(starts, match["start"] - max_length + 1)
            neighbor_indexes = index_range(
                lower_bound, count_below(starts, match["stop"])
            )
            return ~F.exists(
                neighbor_indexes, lambda rival: suppresses(matches[rival], match)
            )

        return F.filter(matches, is_retained)

    def resolve_overlaps(matches: Column) -> Column:
        max_length = F.array_max(
            F.transform(matches, lambda match: match["stop"] - match["start"])
        )
        span_info = F.struct(
            matches["start"].alias("starts"), max_length.alias("longest")
        )
        return let(
            span_info,
            lambda info: filter_matches(matches, info["starts"], info["longest"]),
        )

    return let(sorted_matches, resolve_overlaps)
