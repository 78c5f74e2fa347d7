"""Business date ranges."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


class Period(NamedTuple):
    """An inclusive date range from ``first`` to ``last``. It is empty if ``first`` is after ``last``."""

    first: date
    last: date

    @classmethod
    def of_day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def after(cls, opening_day: date, last: date) -> Period:
        return cls(opening_day + ONE_DAY, last)

    @classmethod
    def reported_on(cls, report_date: date) -> Period:
        """Return the one-month period before ``report_date``, clamping its start to the end of a shorter month."""
        previous_month_end = report_date.replace(day=1) - ONE_DAY
        first = previous_month_end.replace(
            day=min(report_date.day, previous_month_end.day)
        )
        return cls(first, report_date - ONE_DAY)

    @classmethod
    def spanning(cls, days: Collection[date]) -> Period:
        """Return the shortest period that contains all of ``days``."""
        return cls(min(days), max(days)) if days else EMPTY_PERIOD

    @classmethod
    def covering(cls, rows: DataFrame, column: str) -> Period:
        """Return the shortest period that contains every value of a date column."""
        bounds = rows.agg(F.min(column), F.max(column)).first()
        return cls.spanning([day for day in bounds if day is not None])

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    @property
    def days(self) -> list[date]:
        return [
            self.first + ONE_DAY * n for n in range((self.last - self.first).days + 1)
        ]

    def holds(self, column: str) -> Column:
        """Return whether a date column falls within the period."""
        return F.expr(
            f"{column} >= DATE '{self.first}' AND {column} <= DATE '{self.last}'"
        )

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one ``on_date`` row per day."""
        offsets = spark.range(len(self.days), numPartitions=1)
        return offsets.select(
            F.date_add(F.lit(self.first), offsets.id.cast("int")).alias("on_date")
        )

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"


EMPTY_PERIOD = Period(date(1970, 1, 2), date(1970, 1, 1))


def days_in(rows: DataFrame, column: str) -> list[date]:
    """Collect the sorted distinct values of a date column. The result size is bounded by the date range."""
    return sorted(day for (day,) in rows.select(column).distinct().collect())
