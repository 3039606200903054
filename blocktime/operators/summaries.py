"""Exact moments and approximate quartiles of all numeric columns, using one scan and bounded-size sketches per task."""

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor, spark_partition_id

from blocktime.schemas import numeric_columns
from blocktime.session import create_local_dataframe, add_package_to_worker_path

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Each merge level adds a relative rank error of up to 1 / MAX_SKETCH_POINTS, so 32 levels stay within 0.1%.
MAX_SKETCH_POINTS = 32_768
TASKS_PER_MERGE = 1000

_SKETCH_SCHEMA = "place bigint, count bigint, mean double, squares double, values array<double>, weights array<bigint>"

Batches = Iterator[pa.RecordBatch]


def numeric_summary(df: DataFrame) -> DataFrame:
    """Compute the count, moments, min, max and quartiles of every numeric column, ignoring nulls and NaNs.

    Each quartile is an actual column value with a relative rank error of at most 0.1%. It is exact for columns
    with at most `MAX_SKETCH_POINTS` distinct values, such as minutes, clock times and miles.
    """
    columns = numeric_columns(df.schema)
    sketches_df = build_partition_sketches(df, columns).withColumn(
        "bundle", floor(spark_partition_id() / TASKS_PER_MERGE)
    )
    merged_df = sketches_df.groupBy("place", "bundle").applyInArrow(
        _merge_sketches, _SKETCH_SCHEMA
    )
    points_df = (
        merged_df.groupBy("place")
        .applyInArrow(_merge_sketches, _SKETCH_SCHEMA)
        .selectExpr(
            "place",
            "count",
            "mean",
            "squares",
            "inline(arrays_zip(values, weights)) AS (value, weight)",
        )
    )
    summary_df = (
        points_df.withColumn(
            "reached", expr("sum(weight) OVER (PARTITION BY place ORDER BY value)")
        )
        .groupBy("place", col("count").alias("value_count"), "mean")
        .agg(
            expr("sqrt(try_divide(first(squares), count - 1)) AS std_dev"),
            F.min("value").alias("min_value"),
            *(
                expr(f"min(value) FILTER (WHERE reached >= {q} * count) AS {name}")
                for name, q in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )
    columns_df = create_local_dataframe(
        df.sparkSession, enumerate(columns), "place bigint, column_name string"
    )
    # Broadcast the summary, which has only one row per column.
    return (
        columns_df.join(broadcast(summary_df), "place", "left")
        .fillna(0, ["value_count"])
        .drop("place")
    )


def build_partition_sketches(df: DataFrame, columns: list[str]) -> DataFrame:
    """Build one sketch per partition and column. Only these sketches are shuffled.

    Each holds the moments and at most `MAX_SKETCH_POINTS` + 1 weighted values.
    """
    add_package_to_worker_path(df.sparkSession)
    return df.selectExpr(
        *(f"double(`{name}`) AS `{name}`" for name in columns)
    ).mapInArrow(_sketch_columns, _SKETCH_SCHEMA)


@dataclass(frozen=True)
class _Sketch:
    """Mergeable quantile sketch: count, mean, sum of squared deviations, and sorted `values` with frequency `weights`."""

    count: int
    mean: float
    squares: float
    values: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "_Sketch":
        distinct, weights = np.unique(values, return_counts=True)
        mean = values.mean() if len(distinct) > 1 else distinct[0]
        return cls(len(values), mean, np.square(values - mean).sum(), distinct, weights)

    def merged(self, other: "_Sketch") -> "_Sketch":
        count = self.count + other.count
        delta = other.mean - self.mean
        other_fraction = other.count / count
        mean = (
            self.mean + delta * other_fraction
            if np.isfinite(delta)
            else self.mean + other.mean
        )
        values, inverse = np.unique(
            np.concatenate([self.values, other.values]), return_inverse=True
        )
        cum_weights = (
            np.bincount(inverse, np.concatenate([self.weights, other.weights]))
            .astype(np.int64)
            .cumsum()
        )
        if len(values) > MAX_SKETCH_POINTS:
            sample_indices = np.unique(
                np.searchsorted(
                    cum_weights, np.linspace(0, count, MAX_SKETCH_POINTS + 1)
                )
            )
            values = values[sample_indices]
            cum_weights = cum_weights[sample_indices]
        sum_of_squares = (
            self.squares + other.squares + delta * delta * self.count * other_fraction
        )
        return _Sketch(
            count, mean, sum_of_squares, values, np.diff(cum_weights, prepend=0)
        )


class _SketchMerger:
    """Merges sketches in a balanced tree to limit merge depth and memory use."""

    def __init__(self) -> None:
        self._by_level: dict[int, _Sketch] = {}

    def add(self, sketch: _Sketch) -> None:
        level = 0
        while level in self._by_level:
            sketch = self._by_level.pop(level).merged(sketch)
            level = level + 1
        self._by_level[level] = sketch

    def result(self, column_index: int) -> Iterable[pa.RecordBatch]:
        if self._by_level:
            sketch = reduce(_Sketch.merged, reversed(self._by_level.values()))
            yield pa.RecordBatch.from_pylist(
                [{"place": column_index, **asdict(sketch)}]
            )


def _sketch_columns(batches: Batches) -> Batches:
    mergers: dict[int, _SketchMerger] = {}
    for batch in batches:
        for column_index, column in enumerate(batch.columns):
            values = column.to_numpy(zero_copy_only=False)
            if len(valid_values := values[~np.isnan(values)]):
                mergers.setdefault(column_index, _SketchMerger()).add(
                    _Sketch.of(valid_values)
                )
    for column_index, merger in mergers.items():
        yield from merger.result(column_index)


def _merge_sketches(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merger = _SketchMerger()
    for batch in batches:
        for sketch in (
            batch.select(["count", "mean", "squares", "values", "weights"])
            .to_pandas()
            .to_dict("records")
        ):
            merger.add(_Sketch(**sketch))
    yield from merger.result(key[0].as_py())
