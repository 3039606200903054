"""Top-k, latest-per-key and row numbering operators that stay parallel under key skew."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from blocktime.operators.joins import Dimension
from blocktime.session import checkpoint, create_local_dataframe, observe

Order = Sequence[Column | str]

MAX_SINGLE_TASK_ROWS = 100_000


def top_rows(
    df: DataFrame, order_by: Order, limit: int, rank_col: str = "sort_order"
) -> DataFrame:
    """Return the top `limit` rows, numbered from 1. Each task emits at most `limit` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1.

    Spark applies the limit in each task before the shuffle (WindowGroupLimit), so a skewed group shuffles only
    `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `version_cols`.

    Rows are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*version_cols))
    return (
        df.groupBy(*keys)
        .agg(latest_row.alias("newest"))
        .select(*keys, "newest.*")
        .select(df.columns)
    )


def rank_airlines(
    airlines: DataFrame, order_by: Order, rank_col: str = "sort_order"
) -> DataFrame:
    """Lazily rank a DataFrame with one row per airline, starting from 1.

    An unpartitioned window is safe because there are few airlines, regardless of flight volume.
    """
    return airlines.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def add_row_number_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, rank_col: str
) -> DataFrame:
    """Add a 1-based row number within groups that may be too large for a single task. Keys must be non-null."""
    numbered_df = running_total(df, [*keys, *order_by], lit(1), rank_col)
    group_starts = Dimension.of(
        numbered_df.groupBy(*keys).agg(F.min(rank_col).alias("_start"))
    )
    group_row_number = (col(rank_col) - col("_start") + 1).cast("int")
    return (
        group_starts.joined_to(numbered_df, keys)
        .withColumn(rank_col, group_row_number)
        .drop("_start")
    )


def numbered(df: DataFrame, order_by: Order, rank_col: str = "sort_order") -> DataFrame:
    """Add a global 1-based row number, ordered by `order_by`."""
    return running_total(df, order_by, lit(1), rank_col).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def running_total(
    df: DataFrame,
    order_by: Order,
    amount: Column,
    total_col: str,
    rows_per_task: int = MAX_SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add `total_col`, the inclusive cumulative sum of the integer `amount`, ordered by `order_by`.

    Small inputs are summed in a single task. Larger inputs are range-partitioned and summed in parallel, then each
    partition is offset by the total of the preceding partitions.
    """
    observed_df, observation = observe(df, {"rows": count("*")})
    checkpointed_df = checkpoint(observed_df)
    cumulative_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    num_partitions = ceil(observation.get["rows"] / rows_per_task)
    if num_partitions <= 1:
        return checkpointed_df.coalesce(1).withColumn(
            total_col, F.sum(amount).over(cumulative_window)
        )

    partitioned_df = checkpoint(
        checkpointed_df.repartitionByRange(num_partitions, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    # Only one row per partition is collected to the driver.
    partition_ids, partition_sums = zip(
        *sorted(partitioned_df.groupBy("_range").agg(F.sum(amount)).collect())
    )
    offsets_df = create_local_dataframe(
        df.sparkSession,
        zip(partition_ids, accumulate(partition_sums, initial=0)),
        "_range int, _before bigint",
    )
    cumulative_sum = F.sum(amount).over(cumulative_window.partitionBy("_range")) + col(
        "_before"
    )
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .withColumn(total_col, cumulative_sum)
        .drop("_range", "_before")
    )
