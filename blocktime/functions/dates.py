"""Strict date parsing and calendar features. Timestamps are timezone-naive and represent UTC."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    dayofweek,
    get,
    length,
    lit,
    month,
    quarter,
    substring,
    to_date,
    weekday,
    weekofyear,
    when,
    year,
)

from blocktime.functions.text import full_match_or_null

ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Three months each, beginning with December.
SEASONS = ("Winter", "Spring", "Summer", "Fall")


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date; return null if invalid. A plain cast would also accept '2021-1'."""
    return full_match_or_null(text, ISO_DATE_PATTERN).try_cast("date")


def date_prefix(text: Column) -> Column:
    """Return the first ten characters of an ISO timestamp, or null if it is shorter."""
    return when(length(text) >= 10, substring(text, 1, 10))


def season(date: Column | str) -> Column:
    return get(lit(list(SEASONS)), (month(date) % 12 / 3).cast("int"))


def calendar_features(date: Column | str) -> dict[str, Column]:
    """Derive calendar features from a flight date. Uses ISO weeks; `day_of_week` runs from 1 (Sunday) to 7."""
    return {
        "flight_month": month(date),
        "flight_year": year(date),
        "day_of_week": dayofweek(date),
        "week_of_year": weekofyear(date),
        "day_of_month": dayofmonth(date),
        "quarter": quarter(date),
        "season": season(date),
        "is_weekend": weekday(date) >= 5,
    }


def format_period(timestamp: Column | str, unit: str) -> Column:
    """Format a date or timestamp at 'year', 'month' or 'day' granularity, e.g. '2024-08'."""
    return substring(
        to_date(timestamp).cast("string"), 1, {"year": 4, "month": 7, "day": 10}[unit]
    )


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that is unaffected by the session time zone or task retries."""
    return lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")
