"""The season calendar: defaults for every job that takes dates."""

from dataclasses import dataclass, field
from datetime import date, timedelta

SEASON = "2023-24"
SEASON_START = date(2023, 10, 1)
RUN_DATE = date(2024, 3, 7)

# Models train on data before this date; the rest is the holdout set.
HOLDOUT_START = date(2024, 2, 1)

REGULATION_HALVES = 2
HALF_SECONDS = 1200
OVERTIME_SECONDS = 300
REGULATION_SECONDS = 2400


@dataclass(frozen=True)
class ScanRange:
    """The schedule dates to scan, from ``start`` (inclusive) to ``run_date`` (exclusive, defaults to today)."""

    start: date
    run_date: date = field(default_factory=date.today)

    @property
    def last_day(self) -> date:
        return self.run_date - timedelta(days=1)

    @property
    def days(self) -> int:
        return max((self.run_date - self.start).days, 0)


SEASON_SCAN = ScanRange(SEASON_START, RUN_DATE)

# Runs covered by the load report: last season, an earlier date this season, and the run date.
REPORTED_RUNS = (
    ("2022-23", ScanRange(date(2022, 10, 1), date(2023, 3, 3))),
    (SEASON, ScanRange(SEASON_START, date(2024, 3, 3))),
    (SEASON, SEASON_SCAN),
)
