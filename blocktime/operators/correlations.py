"""Pearson correlations for all pairs of numeric columns, using pairwise-complete observations.

Hundreds of `corr` aggregates are too wide for Spark's code generation, and its correlation matrix routine does not
support pairwise deletion of missing values. Instead, each task reduces its partition to one set of moments per pair
with a few matrix products, and Spark merges them using the parallel formulas of Chan, Golub and LeVeque.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, try_divide

from blocktime.schemas import numeric_columns
from blocktime.session import create_local_dataframe

Batches = Iterator[pa.RecordBatch]

_MOMENTS_SCHEMA = "a bigint, b bigint, n double, mean_a double, mean_b double, ss_a double, ss_b double, ss_ab double"


def pairwise_correlations(df: DataFrame) -> DataFrame:
    """Return `pair_count` and `correlation` (null if either column is constant) per ordered pair of numeric columns."""
    columns = numeric_columns(df.schema)
    moments_df = df.selectExpr(
        *(f"double(`{name}`) AS `{name}`" for name in columns)
    ).mapInArrow(_make_moments_mapper(), _MOMENTS_SCHEMA)

    window = Window.partitionBy("a", "b")
    offsets = {}
    for side in "ab":
        # Shifting by the minimum mean keeps the offsets of a constant column at exactly 0.
        moments_df = moments_df.withColumn(
            f"rise_{side}", F.col(f"mean_{side}") - F.min(f"mean_{side}").over(window)
        )
        weighted_mean = F.sum(F.col("n") * F.col(f"rise_{side}")).over(window) / F.sum(
            "n"
        ).over(window)
        offsets[f"off_{side}"] = F.col(f"rise_{side}") - weighted_mean
    correlations_df = (
        moments_df.withColumns(offsets)
        .groupBy("a", "b")
        .agg(
            F.sum("n").cast("bigint").alias("n"),
            try_divide(
                expr("sum(ss_ab + n * off_a * off_b)"),
                expr(
                    "sqrt(sum(ss_a + n * off_a * off_a) * sum(ss_b + n * off_b * off_b))"
                ),
            ).alias("r"),
        )
    )
    pairs_df = create_local_dataframe(
        df.sparkSession,
        [
            (col_a, col_b, min(a, b), max(a, b))
            for a, col_a in enumerate(columns)
            for b, col_b in enumerate(columns)
        ],
        "column_a string, column_b string, a bigint, b bigint",
    )
    # Safe to broadcast: at most one row per pair of columns.
    return pairs_df.join(broadcast(correlations_df), ["a", "b"], "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS pair_count",
        "CASE WHEN abs(r) <= 1 THEN r WHEN NOT isnan(r) THEN sign(r) END AS correlation",
    )


def _make_moments_mapper() -> Callable[[Batches], Batches]:
    """Return the `mapInArrow` function. It is nested so that Spark pickles it by value and workers need only NumPy."""

    def compute_batch_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return count, mean, sum of squared deviations and co-moment; [a, b] describes a where b is also present."""
        present = ~np.isnan(values)
        shift = np.nan_to_num(values[np.arange(len(values)), present.argmax(axis=1)])[
            :, None
        ]
        shifted = np.where(present, values - shift, 0.0)
        weights = present.astype(float)
        count = weights @ weights.T
        total = shifted @ weights.T
        sum_sq = (shifted * shifted) @ weights.T
        offset = total / np.maximum(count, 1)
        mean = shift + offset
        m2 = sum_sq - total * offset
        comoment = shifted @ shifted.T - total * offset.T
        # Recompute pairs affected by catastrophic cancellation, shifting by the pair's first complete observation.
        unstable = (count > 0) & (sum_sq != 0) & ~(m2 > 1e-4 * sum_sq)
        for a, b in zip(*np.nonzero(unstable | unstable.T)):
            pair = values[[a, b]][:, present[a] & present[b]]
            shifted_pair = pair - pair[:, :1]
            deviation = shifted_pair - shifted_pair.mean(axis=1, keepdims=True)
            mean[a, b] = pair[0, 0] + shifted_pair[0].mean()
            m2[a, b], comoment[a, b] = deviation @ deviation[0]
        return count, *(
            np.where(count > 0, moment, 0.0) for moment in (mean, m2, comoment)
        )

    def merge_moments(
        left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
    ) -> tuple[np.ndarray, ...]:
        count = left[0] + right[0]
        delta = right[1] - left[1]
        right_weight = right[0] / np.maximum(count, 1)
        return (
            count,
            left[1] + delta * right_weight,
            left[2] + right[2] + delta * delta * left[0] * right_weight,
            left[3] + right[3] + delta * delta.T * left[0] * right_weight,
        )

    def compute_partition_moments(batches: Batches) -> Batches:
        moments = None
        with np.errstate(invalid="ignore", over="ignore"):
            for batch in filter(len, batches):
                batch_moments = compute_batch_moments(
                    np.vstack(
                        [col.to_numpy(zero_copy_only=False) for col in batch.columns]
                    )
                )
                moments = (
                    batch_moments
                    if moments is None
                    else merge_moments(moments, batch_moments)
                )
        if moments is not None:
            count, mean, m2, comoment = moments
            a, b = np.nonzero(np.triu(count))
            columns = [
                a,
                b,
                count[a, b],
                mean[a, b],
                mean[b, a],
                m2[a, b],
                m2[b, a],
                comoment[a, b],
            ]
            yield pa.record_batch(
                columns,
                names=[field.split()[0] for field in _MOMENTS_SCHEMA.split(",")],
            )

    return compute_partition_moments
