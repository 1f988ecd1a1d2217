"""Tests for strict numeric parsing. All inputs, including the malformed ones, are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from barwright.functions.parsing import parse_as
from barwright.session import create_local_frame
from tests.builders import values

INTEGER_PATTERN = r"[+-]?[0-9]+"
FLOAT_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


@pytest.mark.parametrize(
    ("sql_type", "syntax"),
    [
        ("smallint", INTEGER_PATTERN),
        ("int", INTEGER_PATTERN),
        ("bigint", INTEGER_PATTERN),
        ("double", FLOAT_PATTERN),
    ],
    ids=["smallint", "int", "bigint", "double"],
)
def test_parses_valid_numbers_and_returns_null_for_malformed(spark, sql_type, syntax):
    alphabet = "07+-.,/edL_ \n\0\x7f٤"
    inputs = [
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]
    inputs += [
        "0x1p3",
        "-0X1P3",
        "1e+2",
        "1e2.0",
        "1.5f",
        "+007",
        "1\u00a0",
        "1.00",
        "-.5e1",
    ]
    df = create_local_frame(spark, [(text,) for text in inputs], "text string")
    parsed_df = df.withColumn("value", parse_as(F.col("text"), sql_type))
    assert dict(values(parsed_df, "text", "value")) == {
        text: float(text) if re.fullmatch(syntax, text) else None for text in inputs
    }


def test_integer_parsing_does_not_use_regex(spark, capsys):
    spark.range(1).select(parse_as(F.hex("id"), "bigint").alias("value")).explain()
    assert "RLIKE" not in capsys.readouterr().out
