"""Configuration for a single run of the quality job."""

import re
from dataclasses import dataclass
from datetime import date, datetime

from siftgate.errors import InvalidRunError
from siftgate.functions.periods import Period

SCHEDULED = "scheduled"
MANUAL = "manual"
DEFAULT_RETAIN_MONTHS = 3
DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


@dataclass(frozen=True)
class Run:
    """The timestamp, processing window and options of a run.

    Attributes:
        at: Local wall-clock time of the run. It is the job's only time source, so retries are deterministic.
        start_date: First day to validate, as yyyy-MM-dd. Unless both dates are set, the run validates last month.
        end_date: Last day to validate, inclusive.
        trigger_type: 'scheduled' or 'manual'. The latest manual run's window is exempt from expiry.
        reprocess: Whether to revalidate every quarantined key.
        retain_months: Retention period for good rows, in whole months.
    """

    at: datetime
    start_date: str | None = None
    end_date: str | None = None
    trigger_type: str = SCHEDULED
    reprocess: bool = False
    retain_months: int = DEFAULT_RETAIN_MONTHS

    def __post_init__(self) -> None:
        if self.at.tzinfo is not None:
            raise InvalidRunError(
                "the run time must be local wall time, without a zone"
            )
        if self.trigger_type not in (SCHEDULED, MANUAL):
            raise InvalidRunError(
                f"trigger type {self.trigger_type!r} is neither {SCHEDULED!r} nor {MANUAL!r}"
            )
        if self.retain_months < 1:
            raise InvalidRunError("at least one month of good rows must be retained")
        if self.window.first > self.window.last:
            raise InvalidRunError(
                f"start date {self.start_date} is after end date {self.end_date}"
            )

    def __str__(self) -> str:
        return (
            f"{self.trigger_type}, {self.window.first} to {self.window.last},"
            f" reprocessing {'on' if self.reprocess else 'off'}, retaining {self.retain_months} month(s)"
        )

    @property
    def last_month(self) -> Period:
        """The previous calendar month, relative to the run time."""
        return Period.months_before(self.at, 1)

    @property
    def window(self) -> Period:
        """The date range whose changes this run validates."""
        if self.start_date and self.end_date:
            return Period(_parse_day(self.start_date), _parse_day(self.end_date))
        return self.last_month

    @property
    def goes_beyond_last_month(self) -> bool:
        """Whether the run may stage rows that did not change last month. Those rows expire when the run ends."""
        return self.reprocess or self.window != self.last_month

    def trigger_id(self, table_name: str) -> str:
        """Return the run id for a table: the table name and the run time, truncated to milliseconds."""
        return f"{table_name}_{self.at:%Y%m%d%H%M%S}{self.at.microsecond // 1000:03d}"


def _parse_day(text: str) -> date:
    if not re.fullmatch(DAY_PATTERN, text):
        raise InvalidRunError(f"{text!r} is not written as yyyy-MM-dd")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise InvalidRunError(f"{text!r} is not a real date") from error
