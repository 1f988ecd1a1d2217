"""Read and validate the manually maintained list of test-symbol rules."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.parsing import parse_as
from barwright.functions.symbol_rules import SymbolRule
from barwright.session import collect_bounded, create_local_frame
from barwright.sources.filesystem import escape_glob

# Rules are inlined into the query plan, so the list must stay small.
MAX_RULES = 10_000


def collect_rules(rules_df: DataFrame) -> tuple[SymbolRule, ...]:
    """Collect distinct rules from a DataFrame with columns `regex`, `valid_from` and `valid_to`."""
    rows = collect_bounded(
        rules_df.select("regex", "valid_from", "valid_to"), MAX_RULES, "rules"
    )
    return tuple(dict.fromkeys(SymbolRule(*row) for row in rows))


def read_rule_file(spark: SparkSession, path: str) -> tuple[SymbolRule, ...]:
    """Read the distinct rules from a CSV file with the header `regex,from,to`.

    An empty date bound is open-ended. An invalid pattern or date raises ValueError, since a bad
    rule would permanently drop real trades.
    """
    raw_df = spark.read.csv(
        escape_glob(path),
        schema="regex string, `from` string, `to` string",
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )
    regex = F.coalesce("regex", F.raise_error("a rule has no pattern")).alias("regex")
    date_bounds = [
        F.when(
            F.isnotnull(bound),
            F.coalesce(
                parse_as(F.col(bound), "date"),
                F.raise_error(F.format_string("%s is no date", bound)),
            ),
        ).alias(f"valid_{bound}")
        for bound in ("from", "to")
    ]
    try:
        rules = collect_rules(raw_df.select(regex, *date_bounds))
        # Validate the patterns in Spark, since its regex dialect differs from Python's.
        patterns_df = create_local_frame(
            spark, [(rule.regex,) for rule in rules], "regex string"
        )
        patterns_df.select(F.rlike(F.lit(""), "regex")).collect()
    except (Py4JJavaError, PySparkException) as error:
        raise ValueError(f"{path} is not a valid rule file: {error}") from error
    return rules
