"""Normalization of trade IDs to unsigned 64-bit integers.

Venues send IDs as free-form strings. An ID that is already a valid uint64 keeps its value; others
are hashed with SipHash-2-4 using an all-zero key (Aumasson and Bernstein, "SipHash: a fast
short-input PRF", 2012). Spark has no built-in SipHash, so Arrow batches are hashed with NumPy.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

ID_TYPE = "decimal(20,0)"

# SipHash's four initial state words. XORing in an all-zero key leaves them unchanged.
_SIPHASH_INITIAL_STATE = np.frombuffer(
    b"somepseudorandomlygeneratedbytes", ">u8"
).astype(np.uint64)


def parse_numeric_id(raw_id: Column) -> Column:
    """Parse an ID that is all ASCII digits and below 2^64, returning null otherwise."""
    digits = F.regexp_extract(raw_id, r"\A0*([0-9]{1,20})\z", 1)
    decimal_id = F.when(digits != "", digits.cast(ID_TYPE))
    # Most IDs fit in a bigint, which parses many times faster than a decimal.
    fast_path = F.when(
        _is_short_number(raw_id), raw_id.try_cast("bigint").cast(ID_TYPE)
    )
    return fast_path.when(decimal_id < _uint64_modulus(), decimal_id)


def normalize_trade_id(raw_id: Column) -> Column:
    """Return a trade's stored numeric ID. Typical short numeric IDs are not sent to Python."""
    signed_hash = F.arrow_udf(siphash, LongType())(
        F.when(~_is_short_number(raw_id), raw_id)
    )
    return F.coalesce(
        parse_numeric_id(raw_id), F.pmod(signed_hash.cast(ID_TYPE), _uint64_modulus())
    )


def siphash(texts: pa.Array) -> pa.Array:
    """Hash the UTF-8 bytes of each string to a signed 64-bit integer, preserving nulls."""
    encoded = texts.cast(pa.large_binary()).dictionary_encode()
    messages = encoded.dictionary.to_pylist()
    word_counts = np.array(
        [len(message) // 8 + 1 for message in messages], dtype=np.int64
    )
    hashes = np.empty(len(messages), dtype=np.uint64)
    for word_count in np.unique(word_counts):
        indices = np.flatnonzero(word_counts == word_count)
        padded = b"".join(_pad_message(messages[index]) for index in indices)
        hashes[indices] = _siphash_words(
            np.frombuffer(padded, "<u8").reshape(-1, word_count)
        )
    return pa.array(hashes.view(np.int64)).take(encoded.indices)


def _is_short_number(raw_id: Column) -> Column:
    return raw_id.rlike(r"\A[0-9]{1,18}\z")


def _uint64_modulus() -> Column:
    return F.lit(str(2**64)).cast(ID_TYPE)


def _pad_message(message: bytes) -> bytes:
    """Zero-pad the last word and set its final byte to the message length modulo 256."""
    return message + bytes(7 - len(message) % 8) + bytes([len(message) % 256])


def _siphash_words(words: np.ndarray) -> np.ndarray:
    """Compute a vectorized hash of equal-length messages, each given as a row of 64-bit words."""
    state = np.repeat(_SIPHASH_INITIAL_STATE[:, np.newaxis], len(words), axis=1)
    for word in words.T:
        state[3] ^= word
        _apply_sip_rounds(state, times=2)
        state[0] ^= word
    state[2] ^= np.uint64(0xFF)
    _apply_sip_rounds(state, times=4)
    return np.bitwise_xor.reduce(state)


def _apply_sip_rounds(state: np.ndarray, times: int) -> None:
    """Apply the add-rotate-xor network to the four rows of `state`, in place."""
    v0, v1, v2, v3 = state
    for _ in range(times):
        v0 += v1
        v2 += v3
        v1[:] = _rotate_left(v1, 13) ^ v0
        v3[:] = _rotate_left(v3, 16) ^ v2
        v0[:] = _rotate_left(v0, 32)
        v2 += v1
        v0 += v3
        v1[:] = _rotate_left(v1, 17) ^ v2
        v3[:] = _rotate_left(v3, 21) ^ v0
        v2[:] = _rotate_left(v2, 32)


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return (words << np.uint64(bits)) | (words >> np.uint64(64 - bits))
