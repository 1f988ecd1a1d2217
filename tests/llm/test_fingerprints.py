"""Tests for Order MinHash: parity with a reference implementation and sensitivity to edits."""

import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from barwright.llm.fingerprints import fingerprint_similarity, order_minhash
from barwright.session import create_local_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_numbered_documents_df,
    generate_text,
    replace_words,
)


def chained_hash(*parts: bytes) -> int:
    """Reproduce Spark's multi-column `xxhash64`, which seeds each hash with the previous one."""
    result = 42
    for part in parts:
        result = xxhash.xxh64_intdigest(part, result)
    return result


def plain_fingerprint(text: str, k: int = 5, picks: int = 2, entries: int = 64) -> str:
    pack_long = struct.Struct("<Q").pack
    word_hashes = [pack_long(chained_hash(word.encode())) for word in text.split()]
    kmers = [
        chained_hash(*word_hashes[max(0, end - k) : end])
        for end in range(1, len(word_hashes) + 1)
    ]
    occurrences, hashes = Counter(), []
    for kmer in kmers:
        hashes.append(
            chained_hash(
                pack_long(kmer >> 32 << 32), struct.pack("<i", occurrences[kmer])
            )
            >> 32
        )
        occurrences[kmer] += 1
    signature = ""
    for bin_start in range(0, 2**32, 2**32 // entries):
        ranked_positions = sorted(
            range(len(kmers)),
            key=lambda position: (hashes[position] - bin_start) % 2**32,
        )
        selected_positions = sorted((ranked_positions * picks)[:picks])
        signature += f"{chained_hash(*(pack_long(kmers[position]) for position in selected_positions)) % 2**32:08x}"
    return signature


def collect_fingerprints(spark, texts):
    rows = (
        make_numbered_documents_df(spark, texts)
        .select("doc_id", order_minhash(F.col("text")))
        .collect()
    )
    return [fingerprint for _, fingerprint in sorted(rows)]


def compute_similarities(spark, text, other_texts, **kwargs):
    pairs_df = create_local_frame(
        spark, [(text, other) for other in other_texts], "a string, b string"
    )
    fingerprint_cols = (
        order_minhash(F.col(name), entries=256, **kwargs) for name in "ab"
    )
    return [
        row[0]
        for row in pairs_df.select(fingerprint_similarity(*fingerprint_cols)).collect()
    ]


def test_matches_reference_implementation(spark):
    texts = [
        "one",
        "one two",
        generate_text(1, 300),
        "la " * 40,
        (generate_text(2, 7) + " ") * 9,
    ]
    assert collect_fingerprints(spark, texts) == list(map(plain_fingerprint, texts))


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(1, 1000)
    edited_texts = [replace_words(text, range(0, 1000, step)) for step in (200, 40, 12)]
    identical, *edited, unrelated = compute_similarities(
        spark, text, [text, *edited_texts, generate_text(2, 1000)]
    )
    assert identical == 1 > edited[0] > edited[1] > edited[2] > unrelated == 0


def test_swapped_halves_lower_similarity_only_when_order_sensitive(spark):
    first = generate_text(1, 500)
    second = generate_text(2, 500)
    text = f"{first} {second}"
    swapped = f"{second} {first}"
    assert compute_similarities(spark, text, [swapped], picks=1)[0] > 0.95
    assert compute_similarities(spark, text, [swapped])[0] == pytest.approx(
        0.5, abs=0.12
    )


def test_different_repeat_counts_lower_similarity(spark):
    passage = generate_text(1, 100) + " "
    assert compute_similarities(spark, passage * 2, [passage * 8])[0] < 0.2


def test_text_without_spaces_has_many_kmers(spark):
    text = "".join(chr(0x4E00 + n * 37 % 5000) for n in range(600))
    assert 0.8 < compute_similarities(spark, text, [text[:300] + text[301:]])[0] < 1


def test_handles_edge_case_and_long_texts(spark):
    fingerprints = collect_fingerprints(
        spark, [*EDGE_CASE_TEXTS, "ho " * 200_000, "ho " * 200_000]
    )
    assert {len(fingerprint) for fingerprint in fingerprints} == {512}
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[-1] == fingerprints[-2]
    )
    assert len(set(fingerprints)) == len(fingerprints) - 3
    assert collect_fingerprints(spark, []) == []


def test_uses_no_python_udfs(spark):
    assert_no_python_udfs(
        spark.range(1).select(order_minhash(F.col("id").cast("string")))
    )
