"""Best-fit bin packing of tokenized pieces into training sequences, pairing large pieces first.

A sequence holds at most two pieces longer than a third of its capacity, so these are paired
greedily: the largest piece with the largest one that still fits. Smaller pieces are then placed
best-fit decreasing, each into the sequence with the least free space that can hold it.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram, and
sequences with the same layout are handled as one range. The plan's size is therefore bounded by the
capacity alone, while the result matches a single global packing. Each piece is assigned a slot by
its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.operators.joins import unique_column_name
from barwright.session import (
    collect_bounded,
    create_local_frame,
    materialize_frame,
    get_shuffle_partitions,
)


class SlotAllocation(NamedTuple):
    """Slots for `each` equal-length pieces per sequence, starting at `offset`, in a sequence range."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with `doc_id`, `piece` and `length` columns.

    Sequences are numbered from 0, have no gaps and hold at most `capacity` tokens. Every row gets
    its own slot, including duplicates. Existing `sequence_id` and `offset` columns are replaced and
    all others are preserved. Slot assignment among equal-length pieces depends on their ids and the
    number of shuffle partitions. Raises `ValueError` if a length is null or outside 1 to `capacity`.
    """
    pieces = materialize_frame(pieces.drop("sequence_id", "offset"), "pieces")
    counts = dict(
        collect_bounded(pieces.groupBy("length").count(), capacity, "different lengths")
    )
    if not all(length is not None and 1 <= length <= capacity for length in counts):
        raise ValueError(f"every length must be from 1 to {capacity}")

    rank_col = unique_column_name("rank", pieces)
    slots_col = unique_column_name("slots", pieces)
    schema = ", ".join(f"{name} bigint" for name in SlotAllocation._fields)
    plan_df = create_local_frame(
        pieces.sparkSession, plan_slots(counts, capacity), schema
    )
    slot, length = F.col(slots_col), F.col("length")
    slot_index = F.col(rank_col) - slot["first_rank"]
    sequence_index = F.call_function("div", slot_index, slot["each"])
    join_condition = (
        (length == slot["length"])
        & (slot_index >= 0)
        & (slot_index < slot["sequences"] * slot["each"])
    )
    return (
        _rank_within_length(pieces, rank_col)
        .join(
            F.broadcast(plan_df.select(F.struct("*").alias(slots_col))), join_condition
        )
        .withColumn("sequence_id", slot["first_sequence"] + sequence_index)
        .withColumn("offset", slot["offset"] + slot_index % slot["each"] * length)
        .drop(rank_col, slots_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and `pieces` in offset order."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Allocate slots for `counts[length]` pieces of each length.

    Each length adds at most three sequence ranges, and a sequence holds fewer than
    sqrt(2 * capacity) distinct lengths, so the plan size is bounded regardless of the counts.
    """
    plan = _PackingPlan(capacity)
    remaining = Counter({length: count for length, count in counts.items() if count})
    large_lengths = sorted(length for length in remaining if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        num_candidates = bisect_right(large_lengths, capacity - longest)
        if num_candidates == len(large_lengths) and remaining[longest] == 1:
            num_candidates -= 1
        lengths = (
            [longest, large_lengths[num_candidates - 1]]
            if num_candidates
            else [longest]
        )
        num_sequences = min(
            remaining[length] // lengths.count(length) for length in lengths
        )
        plan.open_with(lengths, num_sequences)
        for length in lengths:
            remaining[length] -= num_sequences
            if not remaining[length]:
                large_lengths.remove(length)
    for length in sorted(+remaining, reverse=True):
        plan.best_fit(length, remaining[length])
    return plan.slots


class _SequenceRange(NamedTuple):
    """A range of consecutive sequences that each have `gap` tokens of free space."""

    gap: int
    first: int
    sequences: int


class _PackingPlan:
    """Tracks allocated slots and partially filled sequences, sorted by ascending free space."""

    def __init__(self, capacity: int) -> None:
        self.slots: list[SlotAllocation] = []
        self._capacity = capacity
        self._opened = 0
        self._placed: Counter[int] = Counter()
        self._gaps: list[_SequenceRange] = []

    def open_with(self, lengths: list[int], num_sequences: int) -> None:
        """Open new sequences that each hold one piece per entry in `lengths`."""
        target = self._open(num_sequences)
        for length in lengths:
            target = self._fill(target, length, 1)
        self._keep(target)

    def best_fit(self, length: int, count: int) -> None:
        """Place `count` pieces by best fit. A chosen sequence stays the best until no more fit."""
        while count:
            best_index = bisect_left(
                self._gaps, length, key=lambda open_range: open_range.gap
            )
            if best_index < len(self._gaps):
                gap, first_sequence, num_sequences = self._gaps.pop(best_index)
            else:
                gap, first_sequence, num_sequences = self._open(
                    max(1, count // (self._capacity // length))
                )
            per_sequence = min(gap // length, count)
            num_used = min(num_sequences, count // per_sequence)
            self._keep(
                self._fill(
                    _SequenceRange(gap, first_sequence, num_used), length, per_sequence
                )
            )
            self._keep(
                _SequenceRange(gap, first_sequence + num_used, num_sequences - num_used)
            )
            count -= num_used * per_sequence

    def _open(self, num_sequences: int) -> _SequenceRange:
        self._opened += num_sequences
        return _SequenceRange(
            self._capacity, self._opened - num_sequences, num_sequences
        )

    def _fill(
        self, target: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        rank = self._placed[length]
        offset = self._capacity - target.gap
        self.slots.append(
            SlotAllocation(
                length, rank, target.first, target.sequences, per_sequence, offset
            )
        )
        self._placed[length] += target.sequences * per_sequence
        return target._replace(gap=target.gap - per_sequence * length)

    def _keep(self, target: _SequenceRange) -> None:
        if target.gap and target.sequences:
            insort(self._gaps, target)


def _rank_within_length(pieces: DataFrame, rank_col: str) -> DataFrame:
    """Add a zero-based rank within each length, salting to avoid skew on common lengths."""
    salt_col = unique_column_name("salt", pieces)
    offset_col = unique_column_name("before", pieces)
    num_salts = get_shuffle_partitions(pieces.sparkSession)
    salted = pieces.withColumn(
        salt_col, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_salts))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy(salt_col))
    counts = salted.groupBy("length", salt_col).count()
    bucket_offset = F.struct(
        "length", salt_col, (running_count - F.col("count")).alias("pieces")
    ).alias(offset_col)
    join_condition = (F.col("length") == F.col(offset_col)["length"]) & (
        F.col(salt_col) == F.col(offset_col)[salt_col]
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", salt_col).orderBy("doc_id", "piece")
    )
    return (
        salted.join(counts.select(bucket_offset), join_condition)
        .withColumn(rank_col, F.col(offset_col)["pieces"] + rank_in_bucket - 1)
        .drop(salt_col, offset_col)
    )
