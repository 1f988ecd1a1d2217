"""Persisted warehouse settings: bar levels and conventions.

Settings are committed with the tables so that all jobs process the data consistently.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from barwright.feeds import Conventions
from barwright.functions.symbol_rules import SymbolRule
from barwright.operators.levels import STANDARD_LEVELS, Level, get_rollup_sources
from barwright.warehouse.store import Update, Version
from barwright.warehouse.tables import ROW_TABLES, TRADES, get_bar_table


def get_levels(version: Version) -> tuple[Level, ...]:
    """Return the warehouse's configured levels, defaulting to the six standard levels."""
    return (
        tuple(Level(*entry) for entry in version.notes.get("levels", ()))
        or STANDARD_LEVELS
    )


def reset_levels(update: Update, levels: Sequence[Level]) -> None:
    """Drop all stored bars and configure this and later updates to maintain `levels`."""
    get_rollup_sources(levels)
    name_conflicts = {level.name for level in levels} & {
        table.name for table in ROW_TABLES
    }
    if name_conflicts:
        raise ValueError(
            f"a level cannot be named like the table {name_conflicts.pop()}"
        )
    for level in get_levels(update.version):
        update.retire(get_bar_table(level))
    update.version.notes["levels"] = [[level.name, level.span] for level in levels]


def get_conventions(
    version: Version, default: Conventions | None = None
) -> Conventions:
    """Return the last saved conventions, falling back to `default` and then the standard ones."""
    saved = version.notes.get("conventions")
    if saved is None:
        return default or Conventions()
    rules = tuple(
        SymbolRule(regex, *(bound and date.fromisoformat(bound) for bound in bounds))
        for regex, *bounds in saved["rules"]
    )
    return Conventions(
        rules, dict(saved["venues"]), tuple(saved["excluded_conditions"])
    )


def save_conventions(update: Update, conventions: Conventions) -> None:
    """Persist the conventions, raising ValueError if they conflict with the stored data."""
    version = update.version
    previous = get_conventions(update.version)
    if version.folders_of(TRADES):
        if not previous.venues.items() <= conventions.venues.items():
            raise ValueError(
                "venues can be added, but stored trades carry the existing labels"
            )
        has_bars = version.folders_of(get_bar_table(get_levels(version)[0]))
        if has_bars and set(previous.excluded_conditions) != set(
            conventions.excluded_conditions
        ):
            raise ValueError(
                "the bars exclude other sale conditions; set the warehouse up again"
            )
    version.notes["conventions"] = {
        "rules": [
            [
                rule.regex,
                *(bound and str(bound) for bound in (rule.valid_from, rule.valid_to)),
            ]
            for rule in conventions.rules
        ],
        "venues": [list(venue) for venue in conventions.venues.items()],
        "excluded_conditions": list(conventions.excluded_conditions),
    }
