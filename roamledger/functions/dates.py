"""Date arithmetic that is independent of the system clock and the session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, timestamp_add


@dataclass(frozen=True)
class Month:
    """A calendar month."""

    year: int
    number: int

    @classmethod
    def of(cls, day: date) -> "Month":
        return cls(day.year, day.month)

    @property
    def first_day(self) -> date:
        return date(self.year, self.number, 1)

    @property
    def length(self) -> int:
        return (self.shift(1).first_day - self.first_day).days

    def shift(self, months: int) -> "Month":
        year_offset, month_index = divmod(self.number - 1 + months, 12)
        return Month(self.year + year_offset, month_index + 1)

    def holds(self, timestamp_column: str) -> Column:
        """Return a range predicate for timestamps in this month that can be pushed down to the Parquet scan."""
        return (col(timestamp_column) >= start_of_day(self.first_day)) & (
            col(timestamp_column) < start_of_day(self.shift(1).first_day)
        )


def day_before(day: date) -> date:
    return day - timedelta(days=1)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def start_of_day(day: date | Column) -> Column:
    """Return midnight at the start of `day` as a `timestamp_ntz`."""
    return lit(day).cast("timestamp_ntz")


def cast_to_date(timestamp_column: str) -> Column:
    return col(timestamp_column).cast("date")


def truncate_to_hour(timestamp_column: str) -> Column:
    """Truncate a timestamp to the hour, avoiding the session time zone conversion that `date_trunc` applies."""
    return timestamp_add(
        "HOUR", hour(timestamp_column), start_of_day(cast_to_date(timestamp_column))
    )
