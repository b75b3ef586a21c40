"""Logical run time, calendar quarters and load IDs.

Jobs never use the wall clock to timestamp or filter rows. Each takes a single ``run_time``, so
task retries, job restarts and backfills all produce the same rows.
"""

import re
from calendar import monthrange
from datetime import date, datetime
from typing import NamedTuple

# Default for library calls that omit the run time. The CLI passes the current time instead.
DEFAULT_RUN_TIME = datetime(2024, 1, 15, 12, 0, 0)


class Quarter(NamedTuple):
    label: str
    first_day: date
    last_day: date


def get_calendar_quarter(day: date) -> Quarter:
    """Return the calendar quarter containing ``day``, labelled like ``Q1-2024``."""
    quarter = (day.month + 2) // 3
    last_month = 3 * quarter
    last_day = date(day.year, last_month, monthrange(day.year, last_month)[1])
    return Quarter(
        f"Q{quarter}-{day.year}", date(day.year, last_month - 2, 1), last_day
    )


def build_load_id(run_time: datetime, *qualifiers: str | float | date) -> str:
    """Build a deterministic load ID so that a rerun can detect data it has already appended."""
    timestamp = re.sub("[-:]", "", run_time.isoformat())
    return re.sub(r"[^\w.-]", "-", "_".join([timestamp, *map(str, qualifiers)]))
