"""Date and ``timestamp_ntz`` helpers, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendflow.functions.text import strip_padding

ISO_DATE = "yyyy-MM-dd"
US_DATE = "MM/dd/yyyy"


def timestamp_literal(moment: date | datetime) -> Column:
    """Convert a wall-clock time to a ``timestamp_ntz`` literal, treating a date as midnight."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def parse_date(text: Column | str, pattern: str) -> Column:
    """Strip padding and strictly parse a date using ``pattern``; return null if invalid."""
    parsed_date = F.try_to_date(strip_padding(text), pattern)
    return F.when(F.year(parsed_date).between(1, 9999), parsed_date)


def format_date(day: Column | str, pattern: str) -> Column:
    """Format a date using ``pattern``; return an empty string for null."""
    return F.coalesce(F.date_format(day, pattern), F.lit(""))


def fiscal_quarter(day: Column | str) -> Column:
    """Return a label like ``Q1-FY2024``. Fiscal years start October 1 and are named by end year."""
    shifted = F.add_months(day, 3)
    return F.concat(F.lit("Q"), F.quarter(shifted), F.lit("-FY"), F.year(shifted))


def hour_start(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, avoiding ``date_trunc``'s time zone conversion."""
    midnight = moment.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(moment))
