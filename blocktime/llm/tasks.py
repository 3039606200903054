"""Helpers for running vectorized code on size-bounded slices in Spark tasks."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from blocktime.llm.arrays import bounded_slices
from blocktime.session import add_package_to_worker_path

Batches = Iterator[pa.RecordBatch]

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 1 << 18
# Per-row overhead added to the text size, so a byte limit also bounds the number of empty texts.
ROW_BYTES = 64
# Above this partition count, shuffle overhead outweighs parallelism. Work that can stream uses larger partitions.
MAX_TASKS = 100_000
# A batch is copied several times off-heap on its way to a Python worker, so limit it to a few slices.
BATCH_BYTES = 3 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_utf8(text: Column | str) -> Column:
    """Convert text to valid UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit("")).cast("binary")


def row_bytes(text: Column | str = "text") -> Column:
    """Estimate the row size in bytes for partitioning."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + ROW_BYTES


def partition_count(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold `total_size`, with a minimum of one."""
    return max(1, -(-(total_size or 0) // partition_size))


def spare_name(purpose: str) -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().int}"


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `target_bytes` each. Texts are never split; an oversized one gets its own slice."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + ROW_BYTES, target_bytes)


def apply_text_kernel(
    text: Column | str, kernel: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply `kernel` to the text column as an Arrow UDF. No other column is sent to the Python workers."""
    _configure_session(SparkSession.active())

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice].to_pylist()) for row_slice in text_slices(texts)]
        )

    return arrow_udf(apply_kernel, result_type)(to_utf8(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call `mapInArrow` after configuring the session for functions that use this package."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def _configure_session(spark: SparkSession) -> None:
    """Make the package importable on workers and cap the Arrow batch size unless a limit is already configured."""
    add_package_to_worker_path(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
