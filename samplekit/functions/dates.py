"""Date and timestamp expressions in UTC, independent of the session time zone."""

from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, date

MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class Period:
    """A date range of consecutive full calendar months."""

    start: date
    months: int

    def __post_init__(self) -> None:
        if self.start.day != 1 or self.months < 1:
            raise ValueError(
                "a period starts on the first of a month and lasts at least a month"
            )

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a start month and month count, such as ``2025-04+12``."""
        first_month, months = text.split("+")
        return cls(date.fromisoformat(f"{first_month}-01"), int(months))

    def __str__(self) -> str:
        return f"{self.start:%Y-%m}+{self.months}"

    @property
    def end(self) -> date:
        """The exclusive end date: the first day after the period."""
        years, month = divmod(self.start.month - 1 + self.months, 12)
        return date(self.start.year + years, month + 1, 1)

    @property
    def starts(self) -> list[date]:
        """The first day of each month in the period."""
        return [self.start, *(Period(self.start, n).end for n in range(1, self.months))]

    def contains(self, timestamp: str) -> str:
        """Check whether a timestamp is in the period. Uses the raw column to allow pushdown."""
        return is_in_day_range(timestamp, self.start, self.end)

    def contains_day(self, day: str) -> str:
        """Check whether a date is in the period."""
        return f"({day} >= DATE'{self.start}' AND {day} < DATE'{self.end}')"


def is_before_day(timestamp: str, day: date) -> str:
    """Check whether a timestamp is before the start of a UTC day."""
    return f"({timestamp} < TIMESTAMP'{day} 00:00:00Z')"


def is_in_day_range(timestamp: str, first: date, end: date) -> str:
    """Check whether a timestamp is in the half-open UTC date range ``[first, end)``."""
    return f"({timestamp} >= TIMESTAMP'{first} 00:00:00Z' AND {is_before_day(timestamp, end)})"


def is_between(day: str, first: date | None, last: date | None) -> str:
    """Check whether a date is in an inclusive range; ``None`` leaves that side unbounded."""
    predicates = [
        f"{day} {op} DATE'{bound}'"
        for op, bound in ((">=", first), ("<=", last))
        if bound
    ]
    return f"({' AND '.join(predicates) or 'true'})"


def is_in_year_range(timestamp: str, first: int | None, last: int | None) -> str:
    """Check whether a timestamp is in an inclusive range of UTC years.

    A bound that is ``None`` or outside ``[MINYEAR, MAXYEAR]`` is ignored.
    """
    bounds = ((">=", first, "01-01 00:00:00"), ("<=", last, "12-31 23:59:59.999999"))
    predicates = [
        f"{timestamp} {op} TIMESTAMP'{year:04d}-{suffix}Z'"
        for op, year, suffix in bounds
        if year is not None and MINYEAR <= year <= MAXYEAR
    ]
    return f"({' AND '.join(predicates) or 'true'})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_date(timestamp)}, 'month')"


def micros_between(start: str, end: str) -> str:
    """Return the elapsed microseconds between two timestamps."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def completed_years(birth_date: str, as_of: str) -> str:
    """Return the age in years on ``as_of``. A 29 February birthday is 1 March in non-leap years."""
    before_birthday = f"100 * month({as_of}) + day({as_of}) < 100 * month({birth_date}) + day({birth_date})"
    return f"(year({as_of}) - year({birth_date}) - int({before_birthday}))"
