"""Histograms and density curves of numeric columns, computed over all rows. Null and NaN values are excluded."""

from collections.abc import Sequence
from math import pi, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    stddev_samp,
)

from blocktime.session import create_local_dataframe

DELAY_MEASURES = ("dep_delay", "arr_delay")

# Range of delay charts, in minutes. The long tail outside it is excluded.
DELAY_RANGE = (-50.0, 250.0)

# Values are binned into this many cells per bandwidth, which keeps the density error below 0.1% of the peak.
_CELLS_PER_BANDWIDTH = 16
# Truncation radius in bandwidths. Beyond it, a Gaussian kernel is below 1e-13 of its peak.
_KERNEL_RADIUS = 8


def histograms(
    df: DataFrame,
    measures: Sequence[str] = DELAY_MEASURES,
    bounds: tuple[float, float] = DELAY_RANGE,
    bins: int = 60,
) -> DataFrame:
    """Count values in equal-width bins over `bounds`, keeping empty bins. The last bin includes the upper bound."""
    low, high = bounds
    bin_width = (high - low) / bins
    bin_no = least(floor((col("value") - low) / bin_width).cast("int") + 1, lit(bins))
    bin_counts = (
        _unpivot_measures(df, measures, bounds)
        .groupBy("measure", bin_no.alias("bin_no"))
        .count()
    )
    all_bins = create_local_dataframe(
        df.sparkSession,
        [
            (measure, n + 1, low + n * bin_width, low + (n + 1) * bin_width)
            for measure in measures
            for n in range(bins)
        ],
        "measure string, bin_no int, bin_start double, bin_end double",
    )
    # Safe to broadcast: the counts have at most one row per measure and bin.
    return all_bins.join(
        broadcast(bin_counts), ["measure", "bin_no"], "left"
    ).selectExpr(*all_bins.columns, "coalesce(count, 0) AS flight_count")


def density_curves(
    df: DataFrame,
    measures: Sequence[str] = DELAY_MEASURES,
    bounds: tuple[float, float] = DELAY_RANGE,
    num_points: int = 200,
) -> DataFrame:
    """Compute Gaussian kernel density estimates (Scott's rule) at evenly spaced points for values within `bounds`.

    Values are first binned into cells much narrower than the bandwidth. Each cell then contributes to the
    points within the kernel radius, so the cost per row does not depend on the number of points.
    """
    values = _unpivot_measures(df, measures, bounds)
    kde_params = (
        values.groupBy("measure")
        .agg(
            count("*").alias("total"),
            F.min("value").alias("least"),
            ((F.max("value") - F.min("value")) / (num_points - 1)).alias("step"),
            (stddev_samp("value") * F.pow(count("*"), -0.2)).alias("bandwidth"),
        )
        .filter(col("step") > 0)
    )
    # Safe to collect and broadcast: one row per measure.
    kde_params = broadcast(
        create_local_dataframe(df.sparkSession, kde_params.collect(), kde_params.schema)
    )
    cells = (
        values.join(kde_params, "measure")
        .groupBy(
            "measure",
            expr(f"round((value - least) / bandwidth * {_CELLS_PER_BANDWIDTH})"),
        )
        .agg(count("*").alias("weight"), avg("value").alias("centre"))
    )
    contributions = (
        cells.join(kde_params, "measure")
        .selectExpr(
            "*",
            f"greatest(floor((centre - {_KERNEL_RADIUS} * bandwidth - least) / step), 0) AS first",
            f"least(ceil((centre + {_KERNEL_RADIUS} * bandwidth - least) / step), {num_points - 1}) AS last",
        )
        .selectExpr("*", "explode(sequence(int(first), int(last))) AS point")
        .selectExpr("*", "(least + point * step - centre) / bandwidth AS distance")
        .selectExpr(
            "measure", "point", "weight * exp(-distance * distance / 2) AS mass"
        )
    )
    zero_grid = kde_params.selectExpr(
        "measure", f"explode(sequence(0, {num_points - 1})) AS point", "0D AS mass"
    )
    return (
        contributions.unionByName(zero_grid)
        .groupBy("measure", "point")
        .agg(F.sum("mass").alias("mass"))
        .join(kde_params, "measure")
        .selectExpr(
            "measure",
            "point + 1 AS point_no",
            "least + point * step AS delay_minutes",
            f"mass / (total * bandwidth * {sqrt(2 * pi)}D) AS density",
        )
    )


def _unpivot_measures(
    df: DataFrame, measures: Sequence[str], bounds: tuple[float, float] | None = None
) -> DataFrame:
    """Unpivot to (`measure`, `value`) rows, dropping nulls, NaNs and values outside the optional `bounds`."""
    doubles = df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in measures))
    values = doubles.unpivot([], None, "measure", "value")
    return (
        values.dropna()
        if bounds is None
        else values.filter(col("value").between(*bounds))
    )
