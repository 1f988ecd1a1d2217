"""Order MinHash fingerprints, whose similarity decreases as the edit distance between texts grows.

The method is from Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Unlike
plain MinHash, it is sensitive to repetition, because each k-mer is tagged with its occurrence
number, and to reordered passages, because the selected k-mers are hashed in the order in which they
appear in the text.

The tagged k-mers are hashed onto a ring and sorted once. Each signature entry starts at a different
offset on the ring and selects the next k-mers, which are the smallest under that rotation of the
hash. Each text therefore needs two sorts, regardless of the signature length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.llm.expressions import count_below, index_range, let

# Thai, kana and Chinese characters. These scripts do not separate words with spaces.
_UNSPACED_SCRIPT_RANGES = r"฀-๿぀-鿿"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"

_ENTRY_HEX_DIGITS = 8

# A hash and a text position are packed into one bigint, which sorts much faster than a struct.
_POSITION_MASK = 2**32 - 1


def order_minhash(
    text: Column, k: int = 5, picks: int = 2, entries: int = 64
) -> Column:
    """Return the hex fingerprint of a whole text: `entries` hashes of `picks` k-mers each.

    A k-mer is a word plus up to `k` - 1 preceding words, so short texts also have k-mers. The
    fingerprint is case-sensitive but ignores the type of whitespace. Null, empty and blank texts
    share one fingerprint. It depends only on the text, so duplicate rows get the same fingerprint.
    """
    if min(k, picks, entries) < 1:
        raise ValueError("k, picks and entries must be at least 1")

    def build_signature(kmers: Column) -> Column:
        def build_entry(ring: Column, entry_index: Column) -> Column:
            ring_offset = F.shiftleft(
                entry_index.cast("bigint") * (2**32 // entries), 32
            )
            positions = let(
                count_below(ring, ring_offset),
                lambda start: _select_ring_positions(ring, start, picks),
            )
            ordered_kmers = F.transform(
                F.sort_array(positions), lambda place: kmers[place]
            )
            return F.right(
                F.lpad(F.hex(F.xxhash64(ordered_kmers)), 16, "0"),
                F.lit(_ENTRY_HEX_DIGITS),
            )

        entry_indexes = F.sequence(F.lit(0), F.lit(entries - 1))
        return let(
            _build_hash_ring(kmers),
            lambda ring: F.transform(entry_indexes, lambda i: build_entry(ring, i)),
        )

    return F.lower(F.array_join(let(_hash_kmers(text, k), build_signature), ""))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching entries in two fingerprints built with equal parameters."""

    def compute_match_ratio(pair: Column) -> Column:
        def entries_match(entry_index: Column) -> Column:
            start = entry_index * _ENTRY_HEX_DIGITS + 1
            length = F.lit(_ENTRY_HEX_DIGITS)
            return pair[0].substr(start, length) == pair[1].substr(start, length)

        entries = (F.length(pair[0]) / _ENTRY_HEX_DIGITS).cast("int")
        return F.try_divide(
            F.size(F.filter(index_range(0, entries), entries_match)), entries
        )

    return let(F.array(left.cast("binary"), right.cast("binary")), compute_match_ratio)


def _hash_kmers(text: Column, k: int) -> Column:
    """Hash the k-mer ending at each word. A text with no words yields one empty k-mer."""

    def hash_all_kmers(words: Column) -> Column:
        def hash_kmer(word: Column, place: Column) -> Column:
            return F.xxhash64(
                *(F.get(words, place - lag) for lag in range(k - 1, 0, -1)), word
            )

        return F.when(F.size(words) > 0, F.transform(words, hash_kmer)).otherwise(
            F.array(F.lit(0))
        )

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return let(F.transform(words, lambda word: F.xxhash64(word)), hash_all_kmers)


def _build_hash_ring(kmers: Column) -> Column:
    """Return the packed k-mer positions, sorted by the hash of (k-mer, occurrence number)."""

    def rehash_and_sort(sorted_kmers: Column) -> Column:
        def rehash_with_occurrence(packed: Column, rank: Column) -> Column:
            kmer = packed.bitwiseAND(~_POSITION_MASK)
            is_repeat = F.get(sorted_kmers, rank - 1) >= kmer
            occurrence = F.when(
                is_repeat, rank - count_below(sorted_kmers, kmer)
            ).otherwise(0)
            return _pack_hash_and_position(
                F.xxhash64(kmer, occurrence), packed.bitwiseAND(_POSITION_MASK)
            )

        return F.sort_array(F.transform(sorted_kmers, rehash_with_occurrence))

    return let(
        F.sort_array(F.transform(kmers, _pack_hash_and_position)), rehash_and_sort
    )


def _pack_hash_and_position(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(place.cast("bigint"))


def _select_ring_positions(ring: Column, start: Column, picks: int) -> Column:
    """Return the text positions of `picks` k-mers from index `start`, wrapping around the ring."""
    selected = (ring[(start + offset) % F.size(ring)] for offset in range(picks))
    return F.array(
        *(packed.bitwiseAND(_POSITION_MASK).cast("int") for packed in selected)
    )
