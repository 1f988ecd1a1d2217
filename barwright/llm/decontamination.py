"""Detection of benchmark passages in training documents, tolerating word substitutions.

Texts are hashed with spaced seeds (Ma et al., "PatternHunter", 2002): fixed masks that ignore some
word positions. Matching hashes give candidate alignments between a document and a benchmark item,
and each candidate is then verified word by word. The masks are validated to be lossless: for any
placement of substitutions within an overlap, at least one mask avoids them all, so there are no
false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.expressions import index_range, let
from barwright.operators.joins import (
    MAX_BROADCAST_ROWS,
    lookup_join,
    salted_join,
    unique_column_name,
)
from barwright.session import materialize_frame

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Flags documents sharing `words` consecutive words with an item, up to `substitutions` apart.

    Items shorter than `words` must appear in full with no substitutions. Items with fewer than
    `shortest_item` words could appear in any text by chance, so they must match the entire
    document. In a mask, 1 marks a word that is hashed and 0 a word that is ignored.
    """

    words: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    masks: tuple[str, ...] = ("1111011", "111001011")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.words - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.words), self.substitutions
        ):
            if not any(
                placement.isdisjoint(substituted_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks would miss substitutions at the words {substituted_positions}"
                )
        if not min(map(len, self.masks)) <= self.shortest_item <= self.words:
            raise ValueError(
                "shortest_item must lie between the shortest mask and words"
            )


def find_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return one row per alignment between a document and a benchmark item that contaminates it.

    Each row has `doc_id`, `item_id` and the longest overlap: `doc_start` and `item_start`
    (zero-based word offsets), `n_words` and `n_substituted`. Words are runs of letters and digits,
    compared case-insensitively. Null and empty texts never match, null IDs are preserved, and
    duplicate rows count once.
    """
    overlaps_df = _find_distinct_text_overlaps(
        docs_df, benchmark_df, rule, max_broadcast_rows
    )
    doc_keys_df = docs_df.select("doc_id", F.md5("text").alias("doc_key")).distinct()
    return lookup_join(
        doc_keys_df, overlaps_df, ["doc_key"], "doc_id", "inner", max_broadcast_rows
    ).select("doc_id", "item_id", "doc_start", "item_start", "n_words", "n_substituted")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Drop rows flagged by `find_overlaps`, matching on text only. Other rows are unchanged."""
    join_key = unique_column_name("doc_key", docs_df)
    contaminated_df = (
        _find_distinct_text_overlaps(docs_df, benchmark_df, rule, max_broadcast_rows)
        .select("doc_key")
        .toDF(join_key)
    )
    keyed_df = docs_df.withColumn(join_key, F.md5("text"))
    return lookup_join(
        keyed_df, contaminated_df, [join_key], "doc_id", "left_anti", max_broadcast_rows
    ).drop(join_key)


def _find_distinct_text_overlaps(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: OverlapRule,
    max_broadcast_rows: int,
) -> DataFrame:
    """Find overlaps per distinct text, keyed by `doc_key`, so duplicates are verified only once."""
    items_df = materialize_frame(
        benchmark_df.select("item_id", _words().alias("item_words"))
        .distinct()
        .filter(F.size("item_words") > 0)
        .withColumn("item_key", F.xxhash64("item_words"))
        .withColumn("step", _next_power_of_two(F.size("item_words"))),
        "benchmark-items",
    )
    texts_df = docs_df.select(F.md5("text").alias("doc_key"), "text", "doc_id")
    alignments_df = _find_candidate_alignments(
        texts_df, items_df, rule, max_broadcast_rows
    )
    steps_df = alignments_df.select("doc_key", "step").distinct()
    candidate_texts_df = (
        lookup_join(
            texts_df, steps_df, ["doc_key"], "doc_id", "inner", max_broadcast_rows
        )
        .groupBy("doc_key", "step")
        .agg(F.min("text").alias("text"))
    )
    return materialize_frame(
        _verified(alignments_df, candidate_texts_df, items_df, rule), "overlaps"
    )


def _find_candidate_alignments(
    texts_df: DataFrame, items_df: DataFrame, rule: OverlapRule, max_broadcast_rows: int
) -> DataFrame:
    """Join texts and items on seed to find each candidate `shift`, the item's offset in the text."""
    item_seeds_df = _generate_seeds(
        items_df, ["item_key", "step"], F.col("item_words"), rule
    )
    item_seeds_df = item_seeds_df.withColumnRenamed("place", "item_place")
    doc_seeds_df = _generate_seeds(texts_df, ["doc_key", "doc_id"], _words(), rule)
    return materialize_frame(
        lookup_join(
            doc_seeds_df,
            item_seeds_df,
            ["seed"],
            F.struct("doc_id", "place"),
            "inner",
            max_broadcast_rows,
        )
        .selectExpr("doc_key", "item_key", "step", "place - item_place AS shift")
        .distinct(),
        "alignments",
    )


def _verified(
    alignments_df: DataFrame,
    candidate_texts_df: DataFrame,
    items_df: DataFrame,
    rule: OverlapRule,
) -> DataFrame:
    """Verify candidate alignments and keep those that meet the minimum overlap length.

    Each alignment is joined to a single excerpt of its text. Excerpts start every `step` words and
    are `2 * step` words long. Since `step` exceeds the item length, one excerpt contains the whole
    alignment. The cost per alignment therefore depends only on its own item, regardless of the
    length of the text or of other items.
    """
    step = F.col("step")

    def build_excerpts(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words), F.lit(step))
        return F.transform(starts, lambda start: F.slice(words, start, 2 * step))

    excerpts = F.posexplode(let(_words(), build_excerpts)).alias("excerpt", "words")
    shift = F.col("shift")
    min_words = F.least(F.lit(rule.words), F.size("item_words"))
    max_substitutions = F.when(min_words == rule.words, rule.substitutions).otherwise(0)
    return (
        salted_join(
            alignments_df, items_df, ["item_key", "step"], F.struct("doc_key", "shift")
        )
        .withColumn("excerpt", F.floor(F.greatest(shift, F.lit(0)) / step).cast("int"))
        .join(
            candidate_texts_df.select("doc_key", "step", excerpts),
            ["doc_key", "step", "excerpt"],
        )
        .select(
            "*",
            F.inline(
                F.array(
                    _longest_overlap(shift - F.col("excerpt") * step, max_substitutions)
                )
            ),
        )
        .filter(F.col("n_words") >= min_words)
        .withColumn("doc_start", F.col("item_start") + shift)
        .select(
            "doc_key", "item_id", "doc_start", "item_start", "n_words", "n_substituted"
        )
    )


def _next_power_of_two(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), F.length(F.bin(number)))


def _words() -> Column:
    """Tokenize the `text` column and hash each lowercased word."""
    words = F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    return F.transform(words, lambda word: F.xxhash64(F.lower(word)))


def _generate_seeds(
    df: DataFrame, key_cols: list[str], words: Column, rule: OverlapRule
) -> DataFrame:
    """Emit a `seed` per mask and valid position (`place`). Very short texts get a single seed."""

    def build_seeds(hashes: Column) -> Column:
        def build_mask_seeds(mask: str) -> Column:
            def hash_at(position: Column) -> Column:
                selected_hashes = (
                    hashes[position + offset] for offset in _mask_offsets(mask)
                )
                return F.xxhash64(F.lit(int(mask, 2)), *selected_hashes)

            return F.transform(index_range(0, F.size(hashes) - len(mask) + 1), hash_at)

        full_text_seed = F.array(F.array(F.xxhash64(hashes)))
        spaced_seeds = F.array(*map(build_mask_seeds, rule.masks))
        return F.when(F.size(hashes) < rule.shortest_item, full_text_seed).otherwise(
            spaced_seeds
        )

    mask_seeds_df = df.select(
        *key_cols, F.explode(let(words, build_seeds)).alias("seeds")
    )
    return mask_seeds_df.select(*key_cols, F.posexplode("seeds").alias("place", "seed"))


def _longest_overlap(shift: Column, max_substitutions: Column) -> Column:
    """Find the longest span with at most `max_substitutions` mismatches. Ties go to the last span."""
    doc_words = F.col("words")
    item_words = F.col("item_words")
    start = F.greatest(F.lit(0), -shift)
    stop = F.least(F.size(item_words), F.size(doc_words) - shift)
    mismatch_positions = F.filter(
        index_range(start, stop), lambda i: item_words[i] != doc_words[i + shift]
    )

    def find_longest_span(boundaries: Column) -> Column:
        num_substituted = F.least(max_substitutions, F.size(boundaries) - 2)

        def build_span(index: Column) -> Column:
            return F.struct(
                (boundaries[index + num_substituted + 1] - boundaries[index] - 1).alias(
                    "n_words"
                ),
                (boundaries[index] + 1).alias("item_start"),
                num_substituted.alias("n_substituted"),
            )

        return F.array_max(
            F.transform(
                index_range(0, F.size(boundaries) - num_substituted - 1), build_span
            )
        )

    return let(
        F.concat(F.array(start - 1), mismatch_positions, F.array(stop)),
        find_longest_span,
    )
