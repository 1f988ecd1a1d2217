"""Bar resolutions and the rollup relationships between them."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.functions.market_time import (
    HALF_HOUR,
    HOUR,
    MINUTE,
    floor_timestamp,
    market_day,
    market_timestamp,
)

# Maps each calendar unit to the units that fully contain it. Weeks can span months and years.
_CONTAINING_UNITS = {
    "day": {"day", "week", "month", "quarter", "year"},
    "week": {"week"},
    "month": {"month", "quarter", "year"},
    "quarter": {"quarter", "year"},
    "year": {"year"},
}


@dataclass(frozen=True)
class Level:
    """A bar resolution. `span` is a number of seconds or a calendar unit in New York time.

    Intraday bars are keyed by their start timestamp, which disambiguates the hour that repeats
    when DST ends. Their span must divide an hour evenly so that no bar crosses midnight before or
    after a DST transition. Calendar bars are keyed by their start date, and weeks start on Monday.
    """

    name: str
    span: int | str

    def __post_init__(self) -> None:
        if not re.fullmatch("[A-Za-z0-9][A-Za-z0-9_]*", self.name):
            raise ValueError(f"{self.name!r} cannot name a folder and a view")
        if self.intraday:
            if self.span <= 0 or HOUR % self.span:
                raise ValueError(
                    f"{self.name}: {self.span} seconds do not divide an hour"
                )
        elif self.span not in _CONTAINING_UNITS:
            raise ValueError(
                f"{self.name}: {self.span!r} is none of {list(_CONTAINING_UNITS)}"
            )

    @property
    def intraday(self) -> bool:
        return isinstance(self.span, int)

    def nests_in(self, coarser: Level) -> bool:
        """Return whether every bucket of this level is contained in one bucket of `coarser`."""
        if self.intraday:
            return not coarser.intraday or coarser.span % self.span == 0
        return coarser.span in _CONTAINING_UNITS[self.span]

    def bucket_of_instant(self, timestamp: Column) -> Column:
        """Return the key of the bucket that contains `timestamp`."""
        if self.intraday:
            return floor_timestamp(timestamp, self.span)
        return truncate_date(self.span, market_day(timestamp))

    def bucket_of(self, key: Column, finer: Level) -> Column:
        """Map a bucket key of the `finer` level to the key of its containing bucket."""
        if not finer.nests_in(self):
            raise ValueError(f"{finer.name} bars do not nest in {self.name} bars")
        return (
            self.bucket_of_instant(key)
            if finer.intraday
            else truncate_date(self.span, key)
        )

    def start_instant(self, key: Column) -> Column:
        """Return the start timestamp of a bucket at this level."""
        return key if self.intraday else market_timestamp(key)

    def start_day(self, key: Column) -> Column:
        """Return the start date, in New York time, of a bucket at this level."""
        return market_day(key) if self.intraday else key


SECOND_BARS = Level("agg1s", 1)
MINUTE_BARS = Level("agg1m", MINUTE)
HALF_HOUR_BARS = Level("agg30m", HALF_HOUR)
DAILY_BARS = Level("agg1d", "day")
MONTHLY_BARS = Level("agg1mo", "month")
YEARLY_BARS = Level("agg1y", "year")

STANDARD_LEVELS = (
    SECOND_BARS,
    MINUTE_BARS,
    HALF_HOUR_BARS,
    DAILY_BARS,
    MONTHLY_BARS,
    YEARLY_BARS,
)


def truncate_date(unit: str, day: Column) -> Column:
    """Truncate `day` to the start of its calendar day, week, month, quarter or year."""
    return day if unit == "day" else F.trunc(day, unit)


def get_rollup_sources(levels: Sequence[Level]) -> dict[Level, Level]:
    """Map each level after the first to the nearest preceding level it can be rolled up from."""
    if not levels or len({level.name for level in levels}) < len(levels):
        raise ValueError("expected at least one level, and no name twice")
    sources = {}
    for index, level in enumerate(levels[1:], start=1):
        candidates = [finer for finer in levels[:index] if finer.nests_in(level)]
        if not candidates:
            raise ValueError(f"no level before {level.name} nests in it")
        sources[level] = candidates[-1]
    return sources
