"""Date ranges over which marts are computed and overwritten."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from tallyhouse.functions.sql import literal

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def month_before(cls, day: date) -> Period:
        return cls.month_of(day.replace(day=1) - ONE_DAY)

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    def with_eve(self) -> Period:
        return Period(self.eve, self.last)

    def days(self) -> list[date]:
        return [
            self.first + ONE_DAY * offset
            for offset in range((self.last - self.first).days + 1)
        ]

    def months(self) -> list[Period]:
        """Return the full calendar months that overlap the period, in chronological order."""
        months = [Period.month_of(self.first)]
        while months[-1].last < self.last:
            months.append(Period.month_of(months[-1].last + ONE_DAY))
        return months

    def covers(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether ``date_expr`` falls within the period."""
        return f"({date_expr} BETWEEN {literal(self.first)} AND {literal(self.last)})"


ALL_TIME = Period(date.min, date.max)
