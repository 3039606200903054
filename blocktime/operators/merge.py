"""Upsert newer row versions into a target table. Key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from blocktime.operators.joins import Dimension


def filter_newer_updates(
    target: DataFrame,
    updates: Dimension,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> Dimension:
    """Return the `updates` (one per key) that have a new key or a higher version than all target rows for their key.

    Null versions sort as the oldest. Only the key and version columns of `target` are read.
    """
    updated_keys = Dimension(updates.rows.select(*keys), updates.size_bytes)
    matched = updated_keys.joined_to(
        target.select(*keys, *version_cols), keys, "left_semi", null_safe=True
    )
    latest_versions = matched.groupBy(*keys).agg(
        F.max(struct(*version_cols)).alias("_held")
    )
    # The size of `updates` is an upper bound: there is at most one version row per update, and it is no wider.
    joined = Dimension(latest_versions, updates.size_bytes).joined_to(
        updates.rows, keys, null_safe=True
    )
    return Dimension.of(
        joined.filter(isnull("_held") | (struct(*version_cols) > col("_held"))).drop(
            "_held"
        )
    )


def upsert_by_key(
    target: DataFrame, updates: Dimension, keys: Sequence[str]
) -> DataFrame:
    """Upsert `updates` into `target` in a single scan. Each update replaces all target rows with its key.

    Unmatched target rows are kept, including duplicates, and are not shuffled if `updates` can be broadcast.
    """
    updated_keys = Dimension(updates.rows.select(*keys), updates.size_bytes)
    return updated_keys.joined_to(
        target, keys, "left_anti", null_safe=True
    ).unionByName(updates.rows)
