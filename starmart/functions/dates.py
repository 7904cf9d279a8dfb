"""Date key and calendar range helpers."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, element_at, expr, lit, when

from starmart.errors import InvalidRequest


def date_to_key(value: date) -> int:
    """Convert a date to a YYYYMMDD integer key."""
    return value.year * 10000 + value.month * 100 + value.day


def date_key(column: str) -> Column:
    """Convert a date column to a YYYYMMDD integer key."""
    return expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def month_of_key(key: str = "date_id") -> Column:
    """Extract the YYYYMM month key from a date key."""
    return expr(f"int({key} div 100)")


def year_of_key(key: str = "date_id") -> Column:
    """Extract the year from a date key."""
    return expr(f"int({key} div 10000)")


def month_keys(years: Iterable[int]) -> list[int]:
    """Return the YYYYMM key of every month in the given years."""
    return [year * 100 + month for year in years for month in range(1, 13)]


def semester(column: str) -> Column:
    """Return 1 for January to June and 2 for July to December."""
    return expr(f"if(month({column}) <= 6, 1, 2)")


def name_at(position: Column, names: Sequence[str]) -> Column:
    """Look up a month, weekday, quarter or semester name by its 1-based position."""
    return element_at(lit(list(names)), position)


def timestamp_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal that is independent of the session and system time zones."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def hour_start(column: str) -> Column:
    """Truncate a wall-clock timestamp to the hour, avoiding the time zone conversion in `date_trunc`."""
    return expr(
        f"make_timestamp_ntz(year({column}), month({column}), day({column}), hour({column}), 0, 0)"
    )


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise InvalidRequest(
                f"the calendar ends on {self.last_day}, before it starts on {self.first_day}"
            )

    @property
    def day_count(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @property
    def years(self) -> range:
        return range(self.first_day.year, self.last_day.year + 1)

    def year_of(self, key: str = "date_id") -> Column:
        """Return the year of a date key, or null if the date is outside the calendar range."""
        in_range = col(key).between(
            date_to_key(self.first_day), date_to_key(self.last_day)
        )
        return when(in_range, year_of_key(key))
