"""Joins that minimize shuffling and handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.session import get_shuffle_partitions

# Assumes narrow rows (a few numbers or short strings): tens of megabytes in a hash table.
MAX_BROADCAST_ROWS = 500_000

# Number of 64-bit words in the Bloom filter: 32 MiB when fully populated.
_BLOOM_FILTER_WORDS = 2**22


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Append underscores to `base_name` until it does not collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to `lookup`, which has few rows per key.

    The salt is a hash of `spread_by`, which should vary within a key so that a hot key is spread
    over all partitions. A `lookup` row is replicated only for the salts that occur with its key, so
    a rare key costs one copy. `rows` is read twice. `how` is "inner" or one of the left joins.
    """
    salt_col = unique_column_name("salt", rows, lookup)
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(salt_col, F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    replicated_lookup = (
        salted.select(*keys, salt_col).distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Use a broadcast join if `lookup` is small enough, and `salted_join` otherwise.

    `lookup` is counted first, so it should be materialized or checkpointed, and its rows should be
    narrow.
    """
    if lookup.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, spread_by, how)


def apply_bloom_filter(
    rows: DataFrame, members: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `rows` to those whose keys may be in `members`, without shuffling `rows`.

    The filter's size is bounded. Its false positive rate is below 1% for up to 20 million members
    and rises gradually beyond that, so an exact check must follow.
    """
    word_col = unique_column_name("word", rows)
    bits_col = unique_column_name("bits", rows)
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    mask = F.lit(0)
    for shift in (40, 48, 56):
        position = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, position))
    bloom_filter = members.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    might_contain = (word_index == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")
