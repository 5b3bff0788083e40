"""Study parameters and the date boundaries derived from them."""

import calendar
from dataclasses import dataclass, field
from datetime import datetime

WINDOW_MONTHS = 48
HOLDBACK_MONTHS = 1
EVENT_LAG_MONTHS = 24


@dataclass(frozen=True)
class Study:
    """Parameters that select the appointments for a run. All times are local and timezone-naive.

    Attributes:
        start: Exclusive lower bound of the study window.
        now: The run timestamp. It is captured once so that every stage uses the same window end.
        site: The site to select from the manually maintained list of clinic coordinates.
        first_weekday: The day numbered as weekday 1, given as a ``calendar`` constant.
    """

    start: datetime
    now: datetime = field(default_factory=datetime.now)
    site: str = "main"
    first_weekday: int = calendar.SUNDAY

    def __post_init__(self) -> None:
        for name, value in (("start", self.start), ("now", self.now)):
            if not isinstance(value, datetime) or value.tzinfo is not None:
                raise ValueError(
                    f"{name} must be a datetime without a zone, not {value!r}"
                )
        if self.first_weekday not in range(7):
            raise ValueError(
                f"first_weekday must be 0 to 6, not {self.first_weekday!r}"
            )
        if self.end <= self.start:
            raise ValueError(f"the window from {self.start} to {self.end} is empty")

    @property
    def settled_until(self) -> datetime:
        """Start of the holdback period.

        Outcomes from this time on are still being entered, so they often look like no-shows.
        """
        return add_months(self.now, -HOLDBACK_MONTHS)

    @property
    def end(self) -> datetime:
        """Exclusive upper bound of the study window."""
        return min(add_months(self.start, WINDOW_MONTHS), self.settled_until)

    @property
    def event_cutoff(self) -> datetime:
        """Exclusive cutoff for clinical events that count towards pre-existing conditions."""
        return add_months(self.start, -EVENT_LAG_MONTHS)


def add_months(timestamp: datetime, months: int) -> datetime:
    """Add calendar months, preserving the time of day and clamping the day to the month's end."""
    year, month_index = divmod(timestamp.year * 12 + timestamp.month - 1 + months, 12)
    month = month_index + 1
    day = min(timestamp.day, calendar.monthrange(year, month)[1])
    return timestamp.replace(year=year, month=month, day=day)


# Jobs called without a study use a fixed run timestamp so that their results are reproducible.
DEFAULT_STUDY = Study(start=datetime(2013, 1, 31), now=datetime(2017, 7, 1))
