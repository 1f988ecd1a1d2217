"""URL filtering by host and path rules, and by a URL blocklist.

The blocklist may be far too large to broadcast, and few pages match it, so pages are pre-filtered
with a blocked Bloom filter of bounded size (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). Pages that the filter rules out are never shuffled. The remaining candidates go
through an exact hash join with the blocklist.
"""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.expressions import let
from barwright.operators.joins import salted_join, unique_column_name
from barwright.session import materialize_frame

ALLOW, BLOCK = "allow", "block"

# A block is one cache line, and a URL sets one bit in each of its words.
WORDS_PER_BLOCK = 8
BITS_PER_URL = 16

# 64 MiB, enough for 33 million URLs. A larger blocklist only sends more pages to the exact join.
MAX_BLOCKS = 2**20

# Tracking parameters, which identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = (
    r"(?i)\A(?:utm_[a-z]+|fbclid|gclid|msclkid|mc_[ce]id|ref)(?:=|\z)"
)

# Matches a percent-encoded byte, a run of characters that need encoding, or literal text.
_URL_TOKEN_PATTERN = r"%[0-9A-Fa-f]{2}|[^!-~]+|[!-$&-~]+|%"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the path prefix `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Return the text from the first `://` up to `/`, `?` or `#`, with A-Z lowercased, or ''."""
    host = _extract_url_part(url, r"://([^/?#]*)")
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`, or ''."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, `www.`, default port, repeated and trailing slashes, tracking
    parameters and fragment, and sorts the remaining parameters. Percent-encoding and dot segments
    are normalized as in RFC 3986, section 6.2.2, so that they cannot bypass the blocklist.
    """
    host = F.regexp_replace(
        extract_host(url), r"(?s)\A(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )
    path = let(_normalize_percent_encoding(extract_path(url)), _remove_dot_segments)
    path = F.regexp_replace(path, r"/(?=/|\z)", "")
    params = F.split(
        _normalize_percent_encoding(_extract_url_part(url, r"://[^?#]*(?:\?([^#]*))?")),
        "&",
    )
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.array_join(F.sort_array(filtered_params), "&")
    path_and_query = let(
        query, lambda query: F.concat_ws("?", path, F.when(query != "", query))
    )
    return let(host, lambda host: F.when(host != "", F.concat(host, path_and_query)))


def apply_url_rules(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule],
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `listed` and `verdict` to pages that have `page_id` and `url`.

    The longest matching rule applies, with ties going to the first. If no rule matches, a page is
    blocked when its canonical URL equals that of a `url` in `blocklist`. A null URL, or one without
    `://`, has an empty host and path, is never listed, and is allowed. Rows are evaluated
    independently, including duplicates. Input columns are preserved unless they share a name with
    an output column, in which case they are overwritten.
    """
    matched_rule = F.lit(None).cast("struct<rule: string, verdict: string>")
    host, path = F.col("host"), F.col("path")
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.name)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_result = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = F.when(is_match, rule_result).otherwise(matched_rule)
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return (
        flag_blocklisted(pages, blocklist, max_blocks)
        .withColumns(
            {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
        )
        .withColumns(
            {
                "rule": matched_rule["rule"],
                "verdict": F.coalesce(matched_rule["verdict"], blocklist_verdict),
            }
        )
    )


def flag_blocklisted(
    pages: DataFrame, blocklist: DataFrame, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Add `listed`, an exact flag for whether a page's canonical URL is in `blocklist`."""
    key, candidate_col, found_col = (
        unique_column_name(name, pages) for name in ("canonical", "suspect", "found")
    )
    canonical_url = canonicalize_url(F.col("url"))
    entries = materialize_frame(
        blocklist.select(canonical_url.alias(key)).distinct().dropna(), "blocklist"
    )
    required_blocks = math.ceil(entries.count() * BITS_PER_URL / (64 * WORDS_PER_BLOCK))
    bloom_filter = BlockedBloomFilter(
        entries, key, blocks=max(1, min(required_blocks, max_blocks))
    )

    probed = bloom_filter.probe(
        pages.withColumn(key, canonical_url), key, candidate_col
    )
    lookup = entries.withColumn(found_col, F.lit(True)).hint("shuffle_hash")
    return (
        probed.filter(~F.col(candidate_col))
        .withColumn(found_col, F.lit(False))
        .unionByName(
            salted_join(probed.filter(candidate_col), lookup, [key], "page_id", "left")
        )
        .withColumn("listed", F.coalesce(found_col, F.lit(False)))
        .drop(key, candidate_col, found_col)
    )


class BlockedBloomFilter:
    """A Bloom filter over a column, stored as a table of at most `blocks` rows of 512 bits."""

    def __init__(self, entries: DataFrame, key: str, blocks: int) -> None:
        self._blocks = blocks
        words = (F.bit_or(mask) for mask in self._bits(key))
        self._table = entries.groupBy(self._block(key)).agg(F.array(*words))

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add `output_col`, which is false only if `key` is definitely not in the filter."""
        block_col = unique_column_name("block", df)
        words_col = unique_column_name("words", df)
        table = F.broadcast(self._table.toDF(block_col, words_col))
        bit_checks = (
            F.col(words_col)[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(self._bits(key))
        )
        return (
            df.join(table, self._block(key) == F.col(block_col), "left")
            .withColumn(
                output_col,
                reduce(
                    operator.and_, bit_checks, F.isnotnull(words_col) & F.isnotnull(key)
                ),
            )
            .drop(block_col, words_col)
        )

    def _block(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._blocks))

    @staticmethod
    def _bits(key: str) -> list[Column]:
        """Return a single-bit mask per word of the block, each from six bits of a second hash."""
        second_hash = F.xxhash64(F.lit(1), key)
        one = F.lit(1).cast("bigint")
        positions = (
            F.shiftright(second_hash, 6 * i).bitwiseAND(63)
            for i in range(WORDS_PER_BLOCK)
        )
        return [
            F.call_function("shiftleft", one, position.cast("int"))
            for position in positions
        ]


def _normalize_percent_encoding(url_part: Column) -> Column:
    """Decode letters, digits and `-._~`, and encode all but printable ASCII, in uppercase hex."""

    def normalize_token(token: Column) -> Column:
        decoded = F.unhex(F.substring(token, 2, 2)).cast("string")
        normalized_escape = F.when(
            decoded.rlike(r"[A-Za-z0-9._~-]"), decoded
        ).otherwise(F.upper(token))
        return (
            F.when(token.startswith("%"), normalized_escape)
            .when(token.rlike(r"\A[^!-~]"), F.regexp_replace(F.hex(token), "..", "%$0"))
            .otherwise(token)
        )

    def normalize_text(text: Column) -> Column:
        tokens = F.transform(
            F.regexp_extract_all(text, F.lit(_URL_TOKEN_PATTERN), 0), normalize_token
        )
        return F.when(text.rlike(r"[^!-$&-~]"), F.array_join(tokens, "")).otherwise(
            text
        )

    return let(url_part, normalize_text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` by scanning the path in reverse, skipping one segment per `..`."""

    def make_state(skip_count: Column, suffix: Column) -> Column:
        return F.struct(skip_count.alias("cancelled"), suffix.alias("tail"))

    def merge_segment(acc: Column, segment: Column) -> Column:
        skip_count, suffix = acc["cancelled"], acc["tail"]
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", make_state(skip_count + 1, suffix))
            .when(skip_count > 0, make_state(skip_count - 1, suffix))
            .otherwise(make_state(skip_count, F.concat(F.lit("/"), segment, suffix)))
        )

    resolved = F.aggregate(
        F.reverse(F.split(path, "/")), make_state(F.lit(0), F.lit("")), merge_segment
    )
    return F.when(path.contains("/."), resolved["tail"]).otherwise(path)


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
