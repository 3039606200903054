"""Incremental upserts that keep one row per key and rewrite only the affected partitions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from blocktime.functions.dates import format_period
from blocktime.operators.joins import Dimension, has_key_in
from blocktime.operators.merge import filter_newer_updates, upsert_by_key
from blocktime.operators.ranking import latest_per_key
from blocktime.sources.lake import Lake

COMPACT_AFTER_BATCHES = 32


def upsert(
    lake: Lake,
    table: str,
    source_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    partition_by: Sequence[str],
) -> int:
    """Merge `source_df` into the table, creating it if absent, and return the number of keys that changed.

    For each key, the row with the highest `version_cols` is kept, whether existing or incoming. Late and duplicate
    rows are therefore safe, and an interrupted upsert can be retried. Only partitions with a changed key are
    rewritten. The `partition_by` columns must be determined by the keys.
    """
    latest_df = latest_per_key(source_df, keys, version_cols)
    if not lake.exists(table):
        return lake.overwrite(
            table, latest_df.hint("rebalance", *partition_by), partition_by=partition_by
        )["rows"]

    lake.finish_replacements(table)
    target_df = lake.read_folder(table)
    updates = _get_updates_to_apply(
        target_df, latest_df, keys, version_cols, partition_by
    )
    if updates.size_bytes:
        affected_partitions_df = target_df.filter(
            build_partition_filter(updates.rows, partition_by)
        )
        lake.replace_partitions(
            table, upsert_by_key(affected_partitions_df, updates, keys)
        )
    return updates.rows.count()


def build_partition_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a predicate that prunes a scan to the partitions present in `df`."""
    partition_hashes = df.select(xxhash64(*partition_by)).distinct().collect()
    return has_key_in(
        partition_by, [partition_hash for (partition_hash,) in partition_hashes]
    )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read table that keeps the latest row per key across a stream of micro-batches.

    Each batch is deduplicated and appended to `<name>_changes`, so its write cost depends only on its size. The
    changes are compacted into the base table every `fold_after` batches. The base table is partitioned by the 'day',
    'month' or 'year' of the key column `dated_by`. The partition column is named after the unit, so later writes
    cannot accidentally use a different one.
    """

    lake: Lake
    name: str
    keys: Sequence[str]
    version: Sequence[str]
    dated_by: str
    partition_unit: str = "day"
    fold_after: int = COMPACT_AFTER_BATCHES

    @property
    def changes(self) -> str:
        return f"{self.name}_changes"

    def offer(self, batch_df: DataFrame, batch_id: str) -> int:
        """Append a deduplicated batch and return its key count. Replaying a batch is safe, even after compaction."""
        latest_df = latest_per_key(batch_df, self.keys, self.version)
        changes_df = latest_df.withColumn(
            self.partition_unit, format_period(self.dated_by, self.partition_unit)
        )
        key_count = self.lake.append(self.changes, changes_df, batch_id)["rows"]
        if len(self.lake.batches(self.changes)) >= self.fold_after:
            self.fold()
        return key_count

    def fold(self) -> None:
        """Compact pending changes into the base table. They are dropped after the merge, so a failure loses no data."""
        if pending_batches := self.lake.batches(self.changes):
            changes_df = self.lake.read_batches(self.changes, pending_batches)
            upsert(
                self.lake,
                self.name,
                changes_df,
                self.keys,
                self.version,
                [self.partition_unit],
            )
            self.lake.drop_batches(self.changes, pending_batches)

    def read(self) -> DataFrame:
        """Return the current snapshot, including changes that have not been compacted yet."""
        latest_df = latest_per_key(
            self.lake.read_folder(self.changes), self.keys, self.version
        )
        base_df = self.lake.read_or_empty(self.name, latest_df.schema)
        return upsert_by_key(
            base_df,
            _get_updates_to_apply(
                base_df, latest_df, self.keys, self.version, [self.partition_unit]
            ),
            self.keys,
        )


def _get_updates_to_apply(
    target_df: DataFrame,
    latest_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    partition_by: Sequence[str],
) -> Dimension:
    candidates = Dimension.of(latest_df)
    return filter_newer_updates(
        target_df.filter(build_partition_filter(candidates.rows, partition_by)),
        candidates,
        keys,
        version_cols,
    )
