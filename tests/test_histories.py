"""Check that any sequence of warehouse operations matches a single load of the remaining rows."""

from random import Random

import pytest

from barwright.feeds import TRADE_FEED, Conventions
from barwright.functions.symbol_rules import SymbolRule
from barwright.operators.levels import (
    DAILY_BARS,
    HALF_HOUR_BARS,
    MINUTE_BARS,
    YEARLY_BARS,
    Level,
)
from barwright.warehouse import maintenance
from barwright.warehouse.loads import LoadOptions, load_live, load_rows
from tests.builders import make_raw_df, report, make_reports_df
from tests.comparison import assert_warehouse_matches

DAYS = ["2024-11-29", "2024-12-02", "2024-12-30", "2024-12-31", "2025-01-02"]
WEEKS = Level("weeks", "week")
QUARTERS = Level("quarters", "quarter")


class RandomizedWarehouseHarness:
    """Applies random operations to a warehouse and mirrors them in in-memory lists of reports."""

    def __init__(self, warehouse, seed):
        self.warehouse = warehouse
        self.random = Random(seed)
        self.files, self.live = {}, []

    def rows(self):
        return [row for rows in (*self.files.values(), self.live) for row in rows]

    def load_or_reload_file(self):
        day = self.random.choice(DAYS)
        rows = self._reports(f"{day}.csv.gz")
        reports_df = make_reports_df(self.warehouse.spark, rows)
        load_rows(
            self.warehouse,
            TRADE_FEED,
            reports_df,
            LoadOptions(reload=day in self.files),
        )
        self.files[day] = rows
        self.live = [row for row in self.live if row["day"] != day]

    def receive_live(self):
        rows = self._reports(None)
        messages_df = make_raw_df(self.warehouse.spark, "live_trades", rows)
        with self.warehouse.store.update() as update:
            load_live(update, self.warehouse.conventions, messages_df)
        self.live += rows

    def purge(self):
        rules = (
            *self.warehouse.conventions.rules,
            SymbolRule(self.random.choice("ABCD")),
        )
        self.warehouse.conventions = Conventions(rules)
        maintenance.purge_test_symbols(self.warehouse)

    def compact(self):
        maintenance.drop_superseded_live_trades(self.warehouse)
        maintenance.compact(self.warehouse)
        self.live = [row for row in self.live if row["day"] not in self.files]

    def _reports(self, file_name):
        return [
            report(
                f"{day} {self.random.choice(['00:00', '09:30', '23:59'])}",
                float(self.random.randrange(9)),
                ticker=self.random.choice("ABCD"),
                file_name=file_name,
                day=day,
            )
            for day in self.random.sample(DAYS, 3)
            for _ in range(3)
        ]


@pytest.mark.parametrize(
    "seed, levels",
    [
        (1, [MINUTE_BARS, HALF_HOUR_BARS, WEEKS, QUARTERS]),
        (2, [HALF_HOUR_BARS, YEARLY_BARS]),
        (3, [DAILY_BARS, WEEKS]),
        (4, [WEEKS]),
    ],
)
def test_random_operation_sequence_matches_single_load(warehouse, seed, levels):
    warehouse.set_up(levels)
    harness = RandomizedWarehouseHarness(warehouse, seed)
    operations = [harness.receive_live, harness.purge, harness.compact]
    operations += [harness.load_or_reload_file] * 4
    for operation in [
        harness.receive_live,
        *harness.random.sample(operations, len(operations)),
    ]:
        operation()
        assert_warehouse_matches(warehouse, harness.rows())
