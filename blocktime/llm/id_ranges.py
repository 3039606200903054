"""Deterministic range partitioning on doc_id, balanced by text size.

`repartitionByRange` balances rows, not bytes, and samples new boundaries on every run. These boundaries depend
only on the data, so a retried task gets the same documents and writes the same file.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from blocktime.llm.tasks import MAX_TASKS, row_bytes, partition_count
from blocktime.session import checkpoint

BYTES_PER_RANGE = 32 << 20
_SAMPLES_PER_RANGE = 64


@dataclass(frozen=True)
class IdRanges:
    """Contiguous doc_id ranges. `borders` holds the inclusive lower bound of each range after the first."""

    borders: tuple[float, ...]

    @classmethod
    def of(
        cls, documents: DataFrame, bytes_per_range: int = BYTES_PER_RANGE
    ) -> "IdRanges":
        """Compute boundaries from a few sampled ids per range. `MAX_TASKS` caps the ranges, and so the sample size."""
        sizes = checkpoint(
            documents.select("doc_id", row_bytes().alias("size")).dropna()
        )
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
        num_ranges = min(partition_count(total_bytes, bytes_per_range), MAX_TASKS)
        bytes_per_sample = partition_count(total_bytes, num_ranges * _SAMPLES_PER_RANGE)
        sample = sizes.filter(
            pmod(xxhash64("doc_id"), lit(bytes_per_sample)) < col("size")
        )
        ids = np.sort(
            sample.select(col("doc_id").cast("double"))
            .distinct()
            .toArrow()["doc_id"]
            .to_numpy()
        )
        boundary_indices = np.unique(np.arange(num_ranges) * len(ids) // num_ranges)[1:]
        return cls(tuple(ids[boundary_indices].tolist()))

    def __len__(self) -> int:
        return len(self.borders) + 1

    def numbered(self, df: DataFrame, column: str) -> DataFrame:
        """Add a new `column` with the zero-based range index of each doc_id. doc_id must not be null."""
        if not self.borders:
            return df.withColumn(column, lit(0))
        bucketizer = Bucketizer(
            splits=[-np.inf, *self.borders, np.inf], inputCol="doc_id", outputCol=column
        )
        return bucketizer.transform(df).withColumn(column, col(column).cast("int"))
