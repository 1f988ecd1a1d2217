"""Exact Jaccard similarity self-join on word shingles, and near-duplicate grouping built on it.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
With shingles ordered rarest first, two similar sets must share a shingle within short prefixes.
Sets are joined on these prefix shingles and pruned by length and positional filters. Each distinct
candidate pair then goes through a suffix filter and is verified once.

A large group of near duplicates has quadratically many edges, nearly all of them redundant for
connectivity. Identical sets are therefore deduplicated first, and each set is compared with one
*hub* per prefix shingle, which connects such groups in linear work. The exhaustive join that
follows skips only pairs that are already connected, so the groups are exactly the connected
components of the full similarity graph.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.arrays import MAX_BATCH_BYTES
from barwright.llm.shingles import build_ranked_shingles
from barwright.operators.components import find_connected_components
from barwright.operators.joins import salted_join, unique_column_name
from barwright.session import materialize_frame

# Repeat the hub pass while the exhaustive join would generate more pairs per posting than this.
_MAX_PAIRS_PER_POSTING = 16
_SUFFIX_PIVOTS = 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 5,
    percent: int = 80,
    chunk_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (its group's smallest id).

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's set contains its distinct
    shingles of `shingle_size` words, or a single shingle of all its words if it is shorter. Two
    documents match if their intersection is at least `percent` percent of their union, and groups
    are the connected components of these matches. Shingles are compared by hash.

    A null or blank text has no shingles and matches nothing. Rows with a null id are omitted, and
    rows with the same id are treated as one document with the lexicographically greatest text.
    """
    ranked_shingles, canonical_ids, sets = _build_distinct_sets(
        docs, shingle_size, percent, chunk_bytes
    )
    roots = _find_connected_components(sets, percent).withColumnRenamed(
        "node", "set_id"
    )
    components = canonical_ids.join(roots, "set_id", "left")
    labels = components.select("digest", F.coalesce("root", "set_id").alias("set_id"))
    return _assign_set_ids(ranked_shingles, labels).toDF(
        "doc_id", "n_shingles", "component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_size: int = 5,
    percent: int = 80,
    chunk_bytes: int = MAX_BATCH_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return every edge of the similarity graph underlying `find_near_duplicate_groups`.

    The first DataFrame has each document's `n_shingles` and `set_id`, the smallest id with the same
    set. The second has the `left` and `right` set ids of each edge. A group of n distinct near
    duplicates can have n * (n - 1) / 2 edges, so prefer the grouped output if groups may be large.
    """
    ranked_shingles, canonical_ids, sets = _build_distinct_sets(
        docs, shingle_size, percent, chunk_bytes
    )
    postings = _build_prefix_postings(sets, percent).withColumn(
        "group", F.col("set_id")
    )
    candidates = _deduplicate_candidates(
        _generate_cross_group_pairs(
            _filter_cross_group_postings(postings, percent), percent
        )
    )
    edges = _verified(candidates, sets, percent)
    return (
        _assign_set_ids(ranked_shingles, canonical_ids).toDF(
            "doc_id", "n_shingles", "set_id"
        ),
        edges,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, keep one with the greatest text. All null-id rows are kept.
    """
    canonical_docs = find_near_duplicate_groups(docs, shingle_size, percent).filter(
        "doc_id = component_id"
    )
    id_col = unique_column_name("first", docs)
    row_num_col = unique_column_name("copy", docs)
    dedup_window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    return (
        docs.join(
            canonical_docs.select("doc_id").toDF(id_col),
            F.col("doc_id") == F.col(id_col),
            "left_semi",
        )
        .withColumn(row_num_col, F.row_number().over(dedup_window))
        .filter(F.col(row_num_col) == 1)
        .drop(row_num_col)
        .union(docs.filter("doc_id IS NULL"))
    )


def _build_distinct_sets(
    docs: DataFrame, shingle_size: int, percent: int, chunk_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the ranked shingles, each digest's `set_id`, and the distinct sets that can match."""
    if shingle_size < 1 or not 0 < percent <= 100:
        raise ValueError(
            "words must be at least 1, and percent above 0 and at most 100"
        )
    ranked_shingles = materialize_frame(
        build_ranked_shingles(docs, shingle_size, percent, chunk_bytes), "shingles"
    )
    matchable = ranked_shingles.filter("digest IS NOT NULL").withColumnRenamed(
        "doc_id", "set_id"
    )
    canonical_ids = matchable.groupBy("digest").agg(F.min("set_id").alias("set_id"))
    canonical_ids = materialize_frame(canonical_ids, "first-copies")
    sets = matchable.drop("digest").join(canonical_ids, "set_id", "left_semi")
    return ranked_shingles, canonical_ids, materialize_frame(sets, "shingle-sets")


def _assign_set_ids(ranked_shingles: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each document's id, size and digest's `set_id` (its own id if it cannot match)."""
    matchable = ranked_shingles.filter("digest IS NOT NULL").drop("shared")
    return (
        salted_join(matchable, labels, ["digest"], spread_by="doc_id")
        .select("doc_id", "size", "set_id")
        .union(
            ranked_shingles.filter("digest IS NULL").select("doc_id", "size", "doc_id")
        )
    )


def _find_connected_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return the `root` of each matched set, using hub edges first, then all cross-group edges."""
    postings = _build_prefix_postings(sets, percent)
    edges = []
    prev_n_pairs = math.inf
    compared_pairs: list[DataFrame] = []

    def find_new_edges(candidate_pairs: DataFrame) -> DataFrame:
        compared_pairs.append(_deduplicate_candidates(candidate_pairs, compared_pairs))
        return _verified(compared_pairs[-1], sets, percent)

    for attempt in itertools.count():
        edges.append(find_new_edges(_hub_pairs(postings, attempt, percent)))
        roots = find_connected_components(reduce(DataFrame.union, edges))
        postings = _filter_cross_group_postings(
            _assign_groups(postings, roots), percent
        )
        n_postings, n_pairs = _count_postings_and_pairs(postings)
        if n_pairs <= _MAX_PAIRS_PER_POSTING * n_postings or 2 * n_pairs > prev_n_pairs:
            break
        edges, prev_n_pairs = [roots], n_pairs
    if not n_pairs:
        return roots
    return find_connected_components(
        roots.union(find_new_edges(_generate_cross_group_pairs(postings, percent)))
    )


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Emit a row per shared `shingle` in a set's prefix; `rest` counts it and all later ones."""
    size, shared = F.col("size"), F.col("shared")
    min_overlap = F.expr(f"(size * {percent} + 99) div 100")
    prefix = F.slice(shared, 1, (F.size(shared) - min_overlap + 1).cast("int"))
    exploded = sets.select(
        "set_id",
        size,
        F.size(shared).alias("n"),
        F.posexplode(prefix).alias("place", "shingle"),
    )
    return exploded.selectExpr("shingle", "set_id", "size", "n - place AS rest")


def _meets_jaccard_threshold(
    overlap: Column | int, size_sum: Column | int, percent: int
) -> Column | bool:
    """Check whether two sets with the given overlap and sum of sizes meet the threshold."""
    return overlap * (100 + percent) >= size_sum * percent


def _passes_length_and_position_filters(percent: int) -> Column:
    """Check the length and positional filters for a posting and the `other` joined to it."""
    size, other = F.col("size"), F.col("other")
    passes_length_filter = 100 * F.least(size, other["size"]) >= percent * F.greatest(
        size, other["size"]
    )
    max_overlap = F.least("rest", other["rest"]).cast("bigint")
    return passes_length_filter & _meets_jaccard_threshold(
        max_overlap, size + other["size"], percent
    )


def _is_in_index_prefix(percent: int) -> Column:
    """Check if a posting is in the shorter index prefix, which suffices for a pair's smaller set."""
    return _meets_jaccard_threshold(
        F.col("rest").cast("bigint"), 2 * F.col("size"), percent
    )


def _hub_pairs(postings: DataFrame, attempt: int, percent: int) -> DataFrame:
    """Pair each set with the hub of each of its prefix shingles.

    On the first attempt, the hub is the set with the smallest fraction of rarer shingles, which
    among edited copies is the original. Later attempts choose it pseudorandomly by hash.
    """
    hub_score = (
        F.xxhash64("set_id", F.lit(attempt))
        if attempt
        else F.col("rest") / F.col("size")
    )
    hub = F.max(F.struct(hub_score, "set_id", "size", "rest")).alias("other")
    hubs = postings.groupBy("shingle").agg(hub, F.count("*").alias("n")).filter("n > 1")
    return (
        salted_join(postings, hubs, ["shingle"], spread_by="set_id")
        .filter(
            (F.col("set_id") != F.col("other.set_id"))
            & _passes_length_and_position_filters(percent)
        )
        .select("set_id", F.col("other.set_id").alias("other_id"))
    )


def _assign_groups(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Label each posting with the current `group` of its set."""
    return materialize_frame(
        postings.join(roots, F.col("set_id") == F.col("node"), "left").select(
            "shingle",
            "set_id",
            "size",
            "rest",
            F.coalesce("root", "set_id").alias("group"),
        ),
        "postings",
    )


def _filter_cross_group_postings(postings: DataFrame, percent: int) -> DataFrame:
    """Keep only the postings that could still connect two groups."""
    cross_group_shingles = (
        postings.groupBy("shingle")
        .agg(
            (F.min("group") < F.max("group")).alias("mixed"),
            F.min(F.when(_is_in_index_prefix(percent), F.col("size"))).alias(
                "smallest"
            ),
        )
        .filter("mixed AND smallest IS NOT NULL")
    )
    return materialize_frame(
        salted_join(postings, cross_group_shingles, ["shingle"], spread_by="set_id")
        .filter(
            _meets_jaccard_threshold(
                F.col("rest").cast("bigint"), F.col("size") + F.col("smallest"), percent
            )
        )
        .drop("mixed", "smallest"),
        "postings",
    )


def _count_postings_and_pairs(postings: DataFrame) -> tuple[float, float]:
    """Count the postings, and the pairs of postings that share a shingle but not a group."""
    n_postings, n_pairs = (
        postings.groupBy("shingle", "group")
        .agg(F.count("*").cast("double").alias("n"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("total"), F.sum(F.col("n") ** 2).alias("within"))
        .selectExpr("sum(total)", "sum(total * total - within) / 2")
        .first()
    )
    return n_postings or 0, n_pairs or 0


def _generate_cross_group_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Return all pairs of sets from different groups that pass the filters on a prefix shingle.

    Indexed postings are bucketed by shingle, group and size. Each posting is joined to buckets
    before it is joined to their members, so its own group is skipped without being expanded.
    """
    bucket_keys = ["shingle", "group", "size"]
    indexed = postings.filter(_is_in_index_prefix(percent))
    buckets = indexed.groupBy(*bucket_keys).agg(F.max("rest").alias("rest"))
    other_buckets = buckets.select(
        "shingle", F.struct("size", "group", "rest").alias("other")
    )
    sorts_after_other = F.struct("size", "group") > F.struct(
        "other.size", "other.group"
    )
    probes = (
        salted_join(postings, other_buckets, ["shingle"], spread_by="set_id")
        .filter(
            (F.col("group") != F.col("other.group"))
            & sorts_after_other
            & _passes_length_and_position_filters(percent)
        )
        .select(
            "shingle", "other.group", "other.size", F.struct("set_id", "size", "rest")
        )
        .toDF(*bucket_keys, "other")
    )
    return (
        salted_join(indexed, probes, bucket_keys, spread_by="set_id")
        .filter(_passes_length_and_position_filters(percent))
        .select("set_id", F.col("other.set_id").alias("other_id"))
    )


def _deduplicate_candidates(
    pairs: DataFrame, compared_pairs: Sequence[DataFrame] = ()
) -> DataFrame:
    """Return distinct (`left`, `right`) pairs, excluding those compared in earlier passes."""
    id_cols = ("set_id", "other_id")
    new_pairs = pairs.select(
        F.least(*id_cols).alias("left"), F.greatest(*id_cols).alias("right")
    ).distinct()
    if compared_pairs:
        new_pairs = new_pairs.join(
            reduce(DataFrame.union, compared_pairs), ["left", "right"], "left_anti"
        )
    return materialize_frame(new_pairs, "candidates")


def _verified(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold."""
    joined = candidates
    for side, other_side in (("left", "right"), ("right", "left")):
        side_sets = sets.toDF(side, f"{side}_size", f"{side}_shared")
        joined = salted_join(joined, side_sets, [side], spread_by=other_side)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_sums = batch["left_size"].to_numpy() + batch["right_size"].to_numpy()
            is_match = [
                _verify_pair(
                    left.values.to_numpy(), right.values.to_numpy(), size_sum, percent
                )
                for left, right, size_sum in zip(
                    batch["left_shared"], batch["right_shared"], size_sums
                )
            ]
            yield batch.select(["left", "right"]).filter(pa.array(is_match, pa.bool_()))

    return materialize_frame(
        joined.mapInArrow(verify_batches, "left bigint, right bigint"), "links"
    )


def _verify_pair(
    left: np.ndarray, right: np.ndarray, size_sum: int, percent: int
) -> bool:
    """Check whether two sets match, given their sorted shared shingles and their sum of sizes."""
    if not _meets_jaccard_threshold(
        suffix_overlap_bound(left, right), size_sum, percent
    ):
        return False
    return bool(
        _meets_jaccard_threshold(
            len(np.intersect1d(left, right, assume_unique=True)), size_sum, percent
        )
    )


def suffix_overlap_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted sets (the suffix filter).

    Both sets are split at the same pivots using a few binary searches. The overlap of two
    corresponding segments is at most the size of the smaller one.
    """
    pivot_indexes = np.arange(_SUFFIX_PIVOTS + 1) * len(left) // (_SUFFIX_PIVOTS + 1)
    left_segment_sizes = np.diff(pivot_indexes, append=len(left))
    right_segment_sizes = np.diff(
        np.searchsorted(right, left[pivot_indexes]), append=len(right)
    )
    return int(np.minimum(left_segment_sizes, right_segment_sizes).sum())
