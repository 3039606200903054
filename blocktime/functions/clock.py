"""Helpers for HHMM times (1430 is 14:30) and for converting local schedule times to UTC."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    hour,
    lit,
    minute,
    pmod,
    substring,
    trim,
    when,
)

from blocktime.functions.dates import ISO_DATE_PATTERN
from blocktime.functions.text import full_match_or_null

MINUTES_PER_DAY = 1440

# IANA names that Spark accepts but Java omits from its available zone IDs.
_FIXED_OFFSET_ZONES = ("EST", "HST", "MST")


def hhmm_to_hour(hhmm: Column) -> Column:
    """Extract the hour from an HHMM value, truncating toward zero; 2400 returns 24."""
    return (hhmm / 100).cast("int")


def hhmm_to_minutes(hhmm: Column) -> Column:
    """Convert an HHMM value to minutes since midnight."""
    return hhmm_to_hour(hhmm) * 60 + hhmm % 100


def valid_hhmm_or_null(hhmm: Column, max_hhmm: int = 2359) -> Column:
    """Return the HHMM value if it is a valid time no later than `max_hhmm`, otherwise null."""
    return when(hhmm.between(0, max_hhmm) & (hhmm % 100 < 60), hhmm)


def parse_hhmm(col_name: str) -> Column:
    """Parse a string of one to four digits as HHMM ('930' is 09:30); return null if invalid."""
    return valid_hhmm_or_null(
        full_match_or_null(trim(col_name), "[0-9]{1,4}").cast("int")
    )


def timestamp_to_hhmm(timestamp: Column | str) -> Column:
    """Convert a timestamp to an HHMM value."""
    return hour(timestamp) * 100 + minute(timestamp)


def elapsed_minutes(departure: Column, arrival: Column) -> Column:
    """Return the minutes between two HHMM times, wrapping at midnight; null unless both exceed 0 (unknown)."""
    minutes = pmod(
        hhmm_to_minutes(arrival) - hhmm_to_minutes(departure), MINUTES_PER_DAY
    )
    return when((departure > 0) & (arrival > 0), minutes)


def valid_timezone_or_null(col_name: str) -> Column:
    """Return the time zone if it exactly matches an IANA name, otherwise null. Unknown names fail on conversion."""
    quoted_zones = ", ".join(f"'{zone}'" for zone in _iana_zones())
    return expr(f"CASE WHEN `{col_name}` IN ({quoted_zones}) THEN `{col_name}` END")


def parse_local_time(col_name: str) -> Column:
    """Parse the local date and time from an ISO timestamp, ignoring any offset; return null if invalid."""
    wall_clock = substring(trim(col_name), 1, 19)
    return full_match_or_null(
        wall_clock, ISO_DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    ).try_cast("timestamp_ntz")


def local_to_utc(local_ts: Column, zone: Column) -> Column:
    """Convert a local timestamp to UTC, resolving DST gaps and overlaps as standard time.

    Spark already does this for gaps, but resolves overlaps as daylight saving time. To override that, try the
    next day's offset first and use it if the result round-trips to the same local time.
    """
    utc = lit("UTC")
    one_day = expr("INTERVAL 1 DAY")
    candidate_utc = convert_timezone(zone, utc, local_ts + one_day) - one_day
    round_trips = convert_timezone(utc, zone, candidate_utc) == local_ts
    return when(round_trips, candidate_utc).otherwise(
        convert_timezone(zone, utc, local_ts)
    )


@cache
def _iana_zones() -> list[str]:
    """Return the time zone names Spark supports. Python's tz database may be newer or older than the JVM's."""
    zone_ids = (
        SparkSession.active()
        .sql("SELECT reflect('java.time.ZoneId', 'getAvailableZoneIds')")
        .first()[0]
    )
    names = {
        name
        for name in zone_ids.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    }
    return sorted(names.union(_FIXED_OFFSET_ZONES))
