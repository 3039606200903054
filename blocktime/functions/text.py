"""String normalization for user input and source data, and formatting of display labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, nullif, trim, upper, when

ROUTE_ARROW = " → "


def clean_code(text: Column | str) -> Column:
    """Trim and uppercase an airline or airport code, preserving nulls."""
    return upper(trim(text))


def trim_to_null(text: Column | str) -> Column:
    """Trim the string, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def full_match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the string if it fully matches the regular expression, otherwise null."""
    value = col(text) if isinstance(text, str) else text
    return when(value.rlike(rf"\A(?:{pattern})\z"), value)


def flight_number(digits: Column) -> Column:
    """Parse 1 to 18 ASCII digits, which always fit in a bigint; return 0 for any other input."""
    return coalesce(full_match_or_null(digits, "[0-9]{1,18}").cast("bigint"), lit(0))


def route_label(origin_col: str, destination_col: str) -> Column:
    """Format a route label such as 'JFK → LAX'; return null if either airport is null."""
    return concat(origin_col, lit(ROUTE_ARROW), destination_col)


def flight_label(airline_col: str, number_col: str, separator: str = "") -> Column:
    """Concatenate the airline code or name and the flight number; return null if either is null."""
    return concat(airline_col, lit(separator), col(number_col).cast("string"))
