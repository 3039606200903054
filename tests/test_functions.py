"""Edge case tests for column expressions."""

from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from blocktime.functions import clock, dates, numbers, risk, text
from blocktime.operators.holidays import add_holiday_flags, federal_holidays
from blocktime.session import create_local_dataframe
from tests.builders import NAN


def assert_expression_results(spark, expression, schema, cases):
    """Assert that `expression` maps each key of `cases`, an input row matching `schema`, to its expected value."""
    rows = [key if isinstance(key, tuple) else (key,) for key in cases]
    results = [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_parse_iso_date_accepts_only_strict_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T00",
        "0000-01-01",
        "2024",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        dates.parse_iso_date("x"),
        "x string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_season_maps_months_with_winter_starting_in_december(spark):
    seasons = "Winter Winter Spring Spring Spring Summer Summer Summer Fall Fall Fall Winter".split()
    cases = {
        date(2023, month, 1): season for month, season in enumerate(seasons, start=1)
    }
    assert_expression_results(spark, dates.season("x"), "x date", cases)


def test_timestamp_literals_are_utc(spark):
    timestamp = datetime(2024, 8, 15, 20, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(dates.timestamp_literal(timestamp)).first()[
        0
    ] == datetime(2024, 8, 15, 18)


def test_flight_number_parses_ascii_digits_and_defaults_to_zero(spark):
    cases = {
        "0042": 42,
        "9" * 18: int("9" * 18),
        "9" * 19: 0,
        "12A": 0,
        "-1": 0,
        "١٢": 0,
        "": 0,
        None: 0,
    }
    assert_expression_results(spark, text.flight_number(col("x")), "x string", cases)


def test_parse_hhmm_accepts_only_valid_times(spark):
    cases = {
        "930": 930,
        " 0005 ": 5,
        "2359": 2359,
        "2400": None,
        "1260": None,
        "14:30": None,
        "01430": None,
    }
    assert_expression_results(spark, clock.parse_hhmm("x"), "x string", cases)


def test_elapsed_minutes_handles_midnight_rollover(spark):
    cases = {
        (930, 1145): 135,
        (2330, 15): 45,
        (900, 900): 0,
        (0, 100): None,
        (100, 0): None,
        (None, 100): None,
    }
    assert_expression_results(
        spark, clock.elapsed_minutes(col("a"), col("b")), "a int, b int", cases
    )


def test_local_to_utc_resolves_dst_transitions_as_standard_time(spark):
    cases = {
        ("2024-11-03T00:59:00+00:00", "America/New_York"): datetime(2024, 11, 3, 4, 59),
        ("2024-11-03T01:30:00+00:00", "America/New_York"): datetime(2024, 11, 3, 6, 30),
        ("2025-03-09T02:30:00+00:00", "America/New_York"): datetime(2025, 3, 9, 7, 30),
        ("2025-03-09T03:00:00-05:00", "America/New_York"): datetime(2025, 3, 9, 7, 0),
        ("2025-04-06T01:45:00", "Australia/Lord_Howe"): datetime(2025, 4, 5, 15, 15),
        ("2025-01-01T00:00:00", "EST"): datetime(2025, 1, 1, 5),
        ("2025-01-01T00:00:00", "PST"): None,
        ("2025-01-01T00:00:00", "Nowhere/Town"): None,
        ("2025-02-30T00:00:00", "UTC"): None,
    }
    utc = clock.local_to_utc(
        clock.parse_local_time("text"), clock.valid_timezone_or_null("zone")
    )
    assert_expression_results(spark, utc, "text string, zone string", cases)


def test_to_percent_rounds_half_up(spark):
    midpoints = [Decimal(step) / 100_000 for step in range(5, 100_000, 10)]
    probabilities = [
        *midpoints,
        *(midpoint - Decimal("1e-13") for midpoint in midpoints[::7]),
        Decimal(0),
        Decimal(1),
    ]
    cases = {
        float(p): (p * 100).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for p in probabilities
    }
    assert_expression_results(spark, numbers.to_percent(col("p")), "p double", cases)


def test_rounded_ratio_avoids_double_rounding(spark):
    row_count = 10**12
    cases = {
        (row_count // 200, row_count): Decimal("0.01"),
        (row_count // 200 - 1, row_count): 0,
        (-1, 8): Decimal("-0.13"),
        (1, 0): None,
    }
    assert_expression_results(
        spark,
        numbers.rounded_ratio(col("total"), col("rows"), 2),
        "total bigint, rows bigint",
        cases,
    )


def test_delay_label_is_null_for_null_or_nan_delay(spark):
    assert_expression_results(
        spark,
        risk.delay_label("x"),
        "x double",
        {-5.0: 0.0, 14.9: 0.0, 15.0: 1.0, NAN: None, None: None},
    )


def test_risk_level_lower_bounds_are_inclusive(spark):
    cases = {0.7: "High", 0.69998: "Medium", 0.5: "Medium", 0.4999: "Low", None: "Low"}
    assert_expression_results(
        spark, risk.RISK_LEVELS.grade(col("p")), "p double", cases
    )


def test_holiday_flags_match_2021_federal_holidays(spark):
    expected = "01-01 01-18 02-15 05-31 06-18 06-19 07-04 07-05 09-06 10-11 11-11 11-25 12-24 12-25 12-31".split()
    days_df = spark.sql(
        "SELECT explode(sequence(DATE '2021-01-01', DATE '2021-12-31')) AS day"
    )
    holidays = add_holiday_flags(days_df, "day").filter("is_holiday").collect()
    assert sorted(f"{row.day:%m-%d}" for row in holidays) == expected


def test_holiday_flags_across_centuries_and_window_sizes(spark):
    windows = {"on": 0, "next_to": 1, "far": 60}
    days = [
        date(year, 1, 1) + timedelta(n)
        for year in (2, 1900, 2000, 2020, 2022, 2100, 9998)
        for n in range(365)
    ]

    for day, *flags in add_holiday_flags(
        create_local_dataframe(spark, zip(days), "day date"), "day", windows
    ).collect():
        holidays = set().union(
            *(federal_holidays(day.year + offset) for offset in (-1, 0, 1))
        )
        days_to_nearest = min(abs((day - holiday).days) for holiday in holidays)
        assert flags == [
            days_to_nearest <= window_days for window_days in windows.values()
        ], day
