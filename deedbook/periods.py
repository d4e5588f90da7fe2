"""The policy calendar: two overlapping visa schemes and the periods before and after them.

LOTR (leave outside the rules) was the interim scheme for arrivals from Hong Kong; BNO (British National
(Overseas)) is the visa that followed it. Both were active in the first half of 2021, so each sale
has four independent flags, which map to five disjoint periods.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit

BASELINE = "P0_baseline"
LOTR_ONLY = "P1_lotr_only"
OVERLAP = "P1P2_overlap"
BNO_ONLY = "P2_bno_only"
POST_WAVE = "P3_post_wave"
OUTSIDE = "other"

PERIODS = (BASELINE, LOTR_ONLY, OVERLAP, BNO_ONLY, POST_WAVE)
COMPARED_PERIODS = (BASELINE, BNO_ONLY)

_ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range, open-ended if ``last`` is None."""

    first: date
    last: date | None = None

    @property
    def days(self) -> int:
        if self.last is None:
            raise ValueError(f"the span from {self.first} is open and has no length")
        return (self.last - self.first).days + 1

    def holds(self, day: Column) -> Column:
        return (
            day >= self.first
            if self.last is None
            else day.between(self.first, self.last)
        )

    def touches(self, year: Column) -> Column:
        return (
            year >= self.first.year
            if self.last is None
            else year.between(self.first.year, self.last.year)
        )


def overlaps_year(date_ranges: Iterable[DateRange], year: Column) -> Column:
    """Return whether any date range overlaps the year. On a partition column this enables partition pruning."""
    return reduce(
        or_,
        (date_range.touches(year.try_cast("int")) for date_range in date_ranges),
        lit(False),
    )


@dataclass(frozen=True)
class PolicyCalendar:
    """The start date of the study, and the inclusive start and end dates of each scheme."""

    start: date = date(2017, 1, 1)
    lotr_first: date = date(2020, 7, 1)
    bno_first: date = date(2021, 1, 31)
    lotr_last: date = date(2021, 7, 19)
    bno_last: date = date(2022, 12, 31)

    def __post_init__(self) -> None:
        if (
            not self.start
            < self.lotr_first
            < self.bno_first
            <= self.lotr_last
            < self.bno_last
        ):
            raise ValueError(
                "expected a baseline, then LOTR, then a BNO scheme that overlaps and outlasts it"
            )

    @property
    def flags(self) -> dict[str, DateRange]:
        """The date range in which each flag column is true."""
        return {
            "is_baseline": DateRange(self.start, self.lotr_first - _ONE_DAY),
            "is_lotr_active": DateRange(self.lotr_first, self.lotr_last),
            "is_bno_active": DateRange(self.bno_first, self.bno_last),
            "is_post_wave": DateRange(self.bno_last + _ONE_DAY),
        }

    @property
    def periods(self) -> dict[str, DateRange]:
        """The date range for each period label."""
        return {
            BASELINE: self.flags["is_baseline"],
            LOTR_ONLY: DateRange(self.lotr_first, self.bno_first - _ONE_DAY),
            OVERLAP: DateRange(self.bno_first, self.lotr_last),
            BNO_ONLY: DateRange(self.lotr_last + _ONE_DAY, self.bno_last),
            POST_WAVE: self.flags["is_post_wave"],
        }


DEFAULT_CALENDAR = PolicyCalendar()
FLAGS = tuple(DEFAULT_CALENDAR.flags)
