"""Tests for trade report validation, decoding and ID normalization."""

import math

import pytest
from pyspark.sql import functions as F

from barwright.feeds import VENUES, Conventions
from barwright.functions.trade_ids import normalize_trade_id
from barwright.operators.trades import (
    decode_trades,
    eligible_trades,
    format_for_export,
    screened_reports,
    get_valid_trades,
)
from barwright.session import create_local_frame
from tests.builders import report, make_reports_df, values

# Hashes were computed with an independent SipHash-2-4 implementation, using the all-zero key.
EXPECTED_TRADE_IDS = {
    "007": 7,
    "0" * 50: 0,
    str(2**64 - 1): 2**64 - 1,
    "": 2202906307356721367,
    "X0": 4083216768825243234,
    "X1": 16933519756806406393,
    "1.5": 6663711255236423752,
    "-1": 156869119347133483,
    "abcdefgh": 16599038366039810451,
    "abcdefghi": 5991824118181275020,
}

VALIDATION_CASES = [
    ({}, None),
    ({"price": -1.0, "size": 0.0, "sip_timestamp": 0, "exchange": None}, None),
    (
        {"size": 2**32 - 0.5, "correction": 255, "conditions": [0, 255], "trf_id": 62},
        None,
    ),
    ({"tape": None, "exchange": 22}, "tape"),
    ({"trf_id": 22, "size": -1.0}, "venue"),
    ({"size": 2.0**32, "price": math.nan}, "size"),
    ({"size": math.nan}, "size"),
    ({"price": -math.inf, "correction": 256}, "price"),
    ({"trf_timestamp": -1, "ticker": "ZVZZT"}, "range"),
    ({"conditions": [12, None]}, "range"),
    ({"conditions": [256]}, "range"),
    ({"ticker": "ZVZZT"}, "test_symbol"),
]


def test_normalize_trade_id_parses_unsigned_integers_and_hashes_other_ids(spark):
    ids_df = create_local_frame(
        spark, [(raw_id,) for raw_id in EXPECTED_TRADE_IDS], "raw_id string"
    )
    assert (
        dict(ids_df.select("raw_id", normalize_trade_id(F.col("raw_id"))).collect())
        == EXPECTED_TRADE_IDS
    )


def test_validation_assigns_first_matching_rejection_reason(spark):
    rows = [
        report(sequence_number=i, **fields)
        for i, (fields, _) in enumerate(VALIDATION_CASES)
    ]
    screened_df = screened_reports(make_reports_df(spark, rows), Conventions())
    actual_reasons = [
        reason for _, reason in values(screened_df, "sequence_number", "reason")
    ]
    assert actual_reasons == [reason for _, reason in VALIDATION_CASES]


def test_report_with_only_tape_field_is_filled_with_defaults(spark):
    trades_df = get_valid_trades(make_reports_df(spark, [{"tape": 2}]), Conventions())
    (trade,) = (
        format_for_export(decode_trades(trades_df, Conventions())).toArrow().to_pylist()
    )
    assert None not in trade.values()
    assert (trade["tape"], trade["exchange"], trade["trf"]) == (
        "B-ARCA",
        "None",
        "None",
    )
    assert (trade["ticker"], trade["conditions"], trade["id"]) == (
        "",
        "[]",
        str(EXPECTED_TRADE_IDS[""]),
    )


@pytest.mark.parametrize(
    "conventions, prices",
    [
        (Conventions(), [1.0]),
        (Conventions(venues={**VENUES, 23: "A new venue"}), [1.0, 2.0]),
        (Conventions(excluded_conditions=()), [1.0, 3.0]),
        (Conventions(rules=()), [1.0, 4.0]),
    ],
)
def test_venues_excluded_conditions_and_symbol_rules_are_configurable(
    spark, conventions, prices
):
    rows = [
        report(price=1.0),
        report(price=2.0, exchange=23),
        report(price=3.0, conditions=[15]),
        report(price=4.0, ticker="ZVZZT"),
    ]
    assert (
        values(eligible_trades(make_reports_df(spark, rows), conventions), "price")
        == prices
    )
