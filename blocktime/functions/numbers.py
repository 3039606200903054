"""Missing-value handling, plus percentages and means whose rounding is independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    floor,
    lit,
    nanvl,
    rint,
    try_divide,
)

# Larger than the floating-point error from summing a few probabilities, but below their last significant digit.
_PROBABILITY_EPSILON = 1e-15


def nan_to_null(column: Column | str) -> Column:
    """Return the value as a double, replacing NaN with null so that aggregates and comparisons skip it."""
    return nanvl(column, lit(None))


def percent_type(scale: int) -> str:
    """Return the narrowest decimal type that can hold 100 at the given scale."""
    return f"decimal({3 + scale},{scale})"


def to_percent(probability: Column, scale: int = 2) -> Column:
    """Convert a probability to a percentage with decimal half-up rounding: 0.12345 becomes 12.35."""
    multiplier = 10 ** (scale + 2)
    rounded = floor(
        probability * multiplier + (0.5 + multiplier * _PROBABILITY_EPSILON)
    )
    return (rounded * expr(f"1E-{scale}BD")).cast(percent_type(scale))


def rounded_ratio(total: Column, count: Column, scale: int) -> Column:
    """Return `total / count` rounded half away from zero, or null if `count` is 0.

    Decimal division keeps 20 places, so a quotient just below a rounding midpoint is never treated as a tie.
    """
    return F.round(
        try_divide(total.try_cast("decimal(30,12)"), count.cast("decimal(14,0)")), scale
    )


def share_pct(count: Column, total: Column, scale: int = 1) -> Column:
    """Return `count` as a percentage of `total`, or null if `total` is 0."""
    return rounded_ratio(count * 100, total, scale).cast(percent_type(scale))


def sum_pct(percentage: Column | str) -> Column:
    """Aggregate a percentage column to its exact sum. Supports up to 10^14 rows."""
    return F.sum(
        (col(percentage) if isinstance(percentage, str) else percentage).cast(
            "decimal(8,2)"
        )
    )


def mean_pct(percentage: str, scale: int = 2) -> Column:
    """Aggregate a percentage column to its exact mean, rounded to `scale` decimal places."""
    return rounded_ratio(sum_pct(percentage), F.count(percentage), scale).cast(
        percent_type(scale)
    )


def exact_sum(column: Column | str) -> Column:
    """Sum doubles at 12 decimal places, independent of row order; return null if the sum exceeds 18 digits.

    Integer and fractional parts are summed separately as integers, far cheaper than casting each value to decimal.
    """
    value = col(column) if isinstance(column, str) else column
    scaled_fraction = (
        rint((value - rint(value)) * 1e12).try_cast("bigint").cast("decimal(12,0)")
    )
    return F.sum(rint(value)).try_cast("decimal(18,0)") + F.sum(scaled_fraction) * expr(
        "1E-12BD"
    )


def rounded_mean(column: Column | str, scale: int) -> Column:
    """Aggregate doubles to their exact mean, rounded once. Falls back to `avg` on decimal overflow."""
    return coalesce(
        rounded_ratio(exact_sum(column), F.count(column), scale).cast("double"),
        avg(column),
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
