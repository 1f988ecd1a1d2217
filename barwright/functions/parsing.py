"""Strict conversions between CSV field strings and typed values."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_LIST_TYPE = "array<smallint>"

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_CODE_LIST_PATTERN = rf" *(?:{_INTEGER_PATTERN} *(?:, *{_INTEGER_PATTERN} *)*+)?"

# Required format for each type. Spark's own casts are more lenient: they trim whitespace and
# parse "yes" as true, "2024" as a date and "1.5d" as a number.
_TYPE_PATTERNS = {
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|[+-]?inf(?:inity)?)",
    "boolean": "true|false",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    CODE_LIST_TYPE: rf"\[{_CODE_LIST_PATTERN}\]|{_CODE_LIST_PATTERN}",
}

_DEFAULT_VALUES = {"string": "''", "boolean": "false", CODE_LIST_TYPE: "array()"}


def default_for_type(sql_type: str) -> Column:
    """Return the default for an empty field in a required column: 0, '', false or []."""
    return F.expr(f"CAST({_DEFAULT_VALUES.get(sql_type, '0')} AS {sql_type})")


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse `text` as `sql_type`, returning null if it is not a valid value of that type."""
    if sql_type == "string":
        return text
    if sql_type == CODE_LIST_TYPE:
        codes = F.regexp_extract_all(text, F.lit(_INTEGER_PATTERN), 0).try_cast(
            sql_type
        )
        # Codes that overflow cast to null. Only codes with five or more digits can overflow.
        value = F.when(
            ~text.rlike("[0-9]{5}") | F.sort_array(codes)[0].isNotNull(), codes
        )
    else:
        value = text.try_cast(sql_type)
    return F.when(_is_safe_to_cast(text, sql_type), value)


def _is_safe_to_cast(text: Column, sql_type: str) -> Column:
    """Return false for any malformed string that Spark's cast would still accept.

    Apart from hexadecimal floats, numeric casts are lenient only about leading and trailing
    characters. Checking those is much cheaper than matching a regex.
    """
    has_numeric_ends = (
        (text >= "+") & (text < ":") & F.substring(text, -1, 1).between("0", "9")
    )
    if _TYPE_PATTERNS[sql_type] == _INTEGER_PATTERN:
        return has_numeric_ends
    matches_pattern = text.rlike(rf"\A(?:{_TYPE_PATTERNS[sql_type]})\z")
    if sql_type == "double":
        return (
            has_numeric_ends & ~text.contains("x") & ~text.contains("X")
        ) | matches_pattern
    return matches_pattern


def file_date(file_name: Column) -> Column:
    """Parse the YYYY-MM-DD prefix of a file name, returning null if it is missing or invalid."""
    return parse_as(F.substring(file_name, 1, 10), "date")


def date_of_name(file_name: str) -> date | None:
    """Parse the date prefix of a single file name. Plain Python version of `file_date`."""
    try:
        return (
            date.fromisoformat(file_name[:10])
            if re.match(_TYPE_PATTERNS["date"], file_name)
            else None
        )
    except ValueError:
        return None


def format_code_list(codes: Column) -> Column:
    """Serialize an array of codes in the feed's format, such as '[12,37]'."""
    return F.concat(
        F.lit("["), F.array_join(codes.cast("array<string>"), ","), F.lit("]")
    )
