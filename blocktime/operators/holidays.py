"""US federal holidays and holiday proximity flags.

A year's holiday dates depend only on the weekday of 1 January, whether it is a leap year and whether
Juneteenth is observed yet. A lookup table of those 28 year types therefore covers every date without
scanning the data for its year range, and is small enough to broadcast.
"""

from bisect import bisect_left
from calendar import MONDAY, SATURDAY, SUNDAY, THURSDAY, isleap
from collections.abc import Mapping
from datetime import date, timedelta
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    date_add,
    dayofyear,
    explode,
    expr,
    sequence,
    trunc,
)

from blocktime.session import create_local_dataframe

# Fixed-date holidays, as (month, day): New Year, Independence Day, Veterans Day, Christmas.
FIXED_HOLIDAYS = ((1, 1), (7, 4), (11, 11), (12, 25))
JUNETEENTH, JUNETEENTH_SINCE = (6, 19), 2021

# Floating holidays, as (month, earliest day, weekday). Each is the first matching weekday on or after that day.
WEEKDAY_HOLIDAYS = (
    (1, 15, MONDAY),  # Martin Luther King Day, third Monday
    (2, 15, MONDAY),  # Washington's Birthday, third Monday
    (5, 25, MONDAY),  # Memorial Day, last Monday
    (9, 1, MONDAY),  # Labor Day, first Monday
    (10, 8, MONDAY),  # Columbus Day, second Monday
    (11, 22, THURSDAY),  # Thanksgiving, fourth Thursday
)

# A holiday on a weekend is also observed on the nearest working day.
OBSERVED_SHIFT = {SATURDAY: -1, SUNDAY: 1}

# Maps each flag to the maximum distance from a holiday, in days, at which it is set.
HOLIDAY_FLAGS = {"is_holiday": 0, "is_near_holiday": 3, "is_holiday_period": 7}

# Weekdays and leap years repeat after this many years, so one cycle covers every combination.
_CALENDAR_CYCLE = 28
_DAY_KEY = ("_first_weekday", "_is_leap", "_has_juneteenth", "_day_of_year")


def federal_holidays(year: int) -> set[date]:
    """Return the year's actual and observed holidays. New Year may be observed on 31 December of the prior year."""
    fixed_holidays = (
        [*FIXED_HOLIDAYS, JUNETEENTH] if year >= JUNETEENTH_SINCE else FIXED_HOLIDAYS
    )
    holidays = {date(year, month, day) for month, day in fixed_holidays}
    for month, day, weekday in WEEKDAY_HOLIDAYS:
        earliest = date(year, month, day)
        holidays.add(earliest + timedelta((weekday - earliest.weekday()) % 7))
    return holidays | {
        day + timedelta(OBSERVED_SHIFT.get(day.weekday(), 0)) for day in holidays
    }


def add_holiday_flags(
    df: DataFrame, date_column: str, flags: Mapping[str, int] = HOLIDAY_FLAGS
) -> DataFrame:
    """Add one boolean column per entry of `flags`, taking holidays in adjacent years into account."""
    holiday_lookup = create_local_dataframe(
        df.sparkSession,
        _days_near_holidays(max(flags.values())),
        "_first_weekday int, _is_leap boolean, _has_juneteenth boolean, _day_of_year int, _days_away int",
    )
    year_start = trunc(date_column, "year")
    key_exprs = (
        F.weekday(year_start),
        F.month(date_add(year_start, 59)) == 2,
        F.year(date_column) >= JUNETEENTH_SINCE,
        dayofyear(date_column),
    )
    return (
        df.withColumns(dict(zip(_DAY_KEY, key_exprs)))
        .join(broadcast(holiday_lookup), list(_DAY_KEY), "left")
        .withColumns(
            {
                flag: expr(f"coalesce(_days_away <= {max_days}, false)")
                for flag, max_days in flags.items()
            }
        )
        .drop(*_DAY_KEY, "_days_away")
    )


def holiday_calendar(df: DataFrame, date_column: str) -> DataFrame:
    """Build a daily calendar with holiday flags, covering whole years from the earliest to the latest date in `df`."""
    years = df.agg(
        sequence(F.year(F.min(date_column)), F.year(F.max(date_column))).alias("years")
    )
    date_spine = years.select(explode("years").alias("year")).selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS calendar_date"
    )
    return add_holiday_flags(date_spine, "calendar_date")


@cache
def _days_near_holidays(reach: int) -> list[tuple[int, bool, bool, int, int]]:
    """List each year type's days within `reach` days of a holiday, with their distance (at most 28 x 366 rows)."""
    years = range(
        JUNETEENTH_SINCE - _CALENDAR_CYCLE, JUNETEENTH_SINCE + _CALENDAR_CYCLE
    )
    year_by_type = {
        (date(year, 1, 1).weekday(), isleap(year), year >= JUNETEENTH_SINCE): year
        for year in years
    }
    rows = []
    for year_type, year in year_by_type.items():
        prev_year_end = date(year, 1, 1) - timedelta(1)
        holidays = sorted(
            (day - prev_year_end).days
            for y in (year - 1, year, year + 1)
            for day in federal_holidays(y)
        )
        for day in range(1, 366 + isleap(year)):
            next_index = bisect_left(holidays, day)
            days_away = min(holidays[next_index] - day, day - holidays[next_index - 1])
            if days_away <= reach:
                rows.append((*year_type, day, days_away))
    return rows
