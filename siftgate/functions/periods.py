"""Record version timestamps and calendar periods."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

LOCAL_ZONE = "Asia/Bangkok"
CREATED = "createddate"
UPDATED = "updateddate"
VERSION_TIME = f"coalesce({UPDATED}, {CREATED})"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the calendar month containing `day`."""
        return cls.months_before(month_start(day, 1), 1)

    @classmethod
    def months_before(cls, day: date, months: int) -> Period:
        """Return the `months` full calendar months before the month containing `day`."""
        return cls(month_start(day, -months), month_start(day) - timedelta(days=1))


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing `day`, shifted by `month_offset` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def date_literal(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day.year:04d}-{day.month:02d}-{day.day:02d}'"


def month_of(timestamp_expr: str) -> str:
    """Truncate a timestamp to the first day of its month. `date_trunc` would depend on the session time zone."""
    return f"trunc(CAST({timestamp_expr} AS DATE), 'month')"


def month_number(timestamp_expr: str) -> str:
    """Return a sequential month index for month differences and range frames."""
    return f"(year({timestamp_expr}) * 12 + month({timestamp_expr}))"


def changed_between(start_date: str, end_date: str) -> str:
    """Check whether a row was created or updated in the inclusive date range.

    Uses three-valued logic: the result is null if one timestamp is null and the other does not match.
    """
    start = f"CAST({start_date} AS TIMESTAMP_NTZ)"
    end = f"CAST(date_add({end_date}, 1) AS TIMESTAMP_NTZ)"
    return (
        "("
        + " OR ".join(
            f"({column} >= {start} AND {column} < {end})"
            for column in (CREATED, UPDATED)
        )
        + ")"
    )


def changed_in(period: Period) -> str:
    """Apply `changed_between` to a fixed period. The bounds are constant-folded and pushed down to the scan."""
    return changed_between(date_literal(period.first), date_literal(period.last))
