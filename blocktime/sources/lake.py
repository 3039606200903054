"""A data lake of Parquet tables under one root directory, registered in one Spark catalog database.

Spark handles all reads and writes. This module adds the conventions that make jobs safe to rerun:

* A table exists once its directory contains a layout file, which is written after the data.
* Each batch has its own partition, so appending it again overwrites it. It may be subpartitioned by day.
* Replacement data is fully staged first, so a failure while computing it leaves the table unchanged.

Concurrent writes to the same table are not supported.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_date
from pyspark.sql.types import StructType

from blocktime.errors import (
    SchemaMismatchError,
    MissingSourceError,
    UsageError,
    VerificationError,
)
from blocktime.functions.dates import utc_now
from blocktime.schemas import DATE, STRING, column_types, struct_of
from blocktime.session import create_local_dataframe, observe, get_shared_dir
from blocktime.sources.catalog import CatalogEntry
from blocktime.sources.files import Location, ManagedDirectories

BATCH_ID, STORED_DAY = "batch_id", "stored_day"

_LAYOUT_FILE = ".layout.json"
_STAGING_DIR = ".staged"
_SUCCESS_MARKER = "_SUCCESS"
_APPLIED_MARKER = "_APPLIED"
_DROPPED_MARKER = "_DROPPED"
_BATCH_TABLE_FILE_PREFIXES = (".", "_", f"{BATCH_ID}=")


@dataclass(frozen=True)
class Batch:
    """A single job run. Its rows are timestamped with `time` and appended under `id`; reuse the ID to retry it."""

    id: str
    time: datetime

    @classmethod
    def new(cls, batch_id: str | None = None) -> "Batch":
        now = utc_now()
        return cls(batch_id or f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}", now)


@dataclass(frozen=True)
class Layout:
    """Table metadata: the schema, the partition columns and the source version the table was built from.

    Batch tables are partitioned by internal columns: the batch ID and, if `day_of` is set, that column's date.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    built_from: str | None = None
    day_of: str | None = None

    @property
    def in_batches(self) -> bool:
        return BATCH_ID in self.partition_by

    @property
    def stored_schema(self) -> StructType:
        """The table schema plus any internal partition columns."""
        internal_schema = struct_of(**{BATCH_ID: STRING, STORED_DAY: DATE})
        return StructType(
            [
                *self.schema,
                *(
                    field
                    for field in internal_schema
                    if field.name in self.partition_by
                ),
            ]
        )

    def table_rows(
        self, stored_df: DataFrame, from_day: date | None = None
    ) -> DataFrame:
        """Drop the internal partition columns from stored batches, pruning any day partitions before `from_day`."""
        if from_day and self.day_of:
            stored_df = stored_df.filter(col(STORED_DAY) >= from_day)
        return stored_df.drop(*self.partition_by)

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> "Layout":
        metadata = json.loads(text)
        return cls(
            StructType.fromJson(metadata.pop("schema")),
            tuple(metadata.pop("partition_by")),
            **metadata,
        )


class Lake:
    """Manage the tables under `root`, which are exposed to SQL as `<database>.<table>`."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = "blocktime"
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root).qualified()
        self.database = _validate_name(database, "[A-Za-z][A-Za-z0-9_]*")
        self._own = ManagedDirectories()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared directory."""
        name = f"blocktime_{uuid.uuid4().hex}"
        return cls(spark, f"{get_shared_dir(spark)}/{name}", name)

    def folder(self, table: str) -> Location:
        return self.root / _validate_name(table, "[a-z][a-z0-9_]*")

    def layout(self, table: str) -> Layout | None:
        """Return the table's layout, or None if the table is missing or partially written."""
        layout_file = self.folder(table) / _LAYOUT_FILE
        return (
            Layout.from_json(layout_file.read_text()) if layout_file.exists() else None
        )

    def require(self, table: str) -> Layout:
        """Return the table's layout, raising `MissingSourceError` if the table does not exist."""
        layout = self.layout(table)
        if layout is None:
            raise MissingSourceError(
                f"The table {table} has not been built in {self.root.uri}"
            )
        return layout

    def exists(self, table: str) -> bool:
        return (self.folder(table) / _LAYOUT_FILE).exists()

    def tables(self) -> list[str]:
        """Return the names of all fully written tables."""
        return sorted(
            file.parent.name for file in (self.root / "*" / _LAYOUT_FILE).matches()
        )

    def keep_tables(self, built_from: str, *tables: str) -> bool:
        """Return whether all the tables exist and were built from this source version. If so, re-register them."""
        is_up_to_date = all(
            layout and layout.built_from == built_from
            for layout in map(self.layout, tables)
        )
        if is_up_to_date:
            for table in tables:
                self.register(table)
        return is_up_to_date

    def is_registered(self, table: str) -> bool:
        return self._entry(table).exists()

    def read(self, table: str) -> DataFrame:
        """Read the table through the catalog, or from its directory if it is not registered in this session."""
        if self.is_registered(table):
            return self.spark.table(self._entry(table).name).select(
                self.require(table).schema.names
            )
        return self.read_folder(table)

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the table with `read_folder`, or return an empty DataFrame with `schema` if it does not exist."""
        return (
            self.read_folder(table)
            if self.exists(table)
            else create_local_dataframe(self.spark, [], schema)
        )

    def read_folder(self, table: str) -> DataFrame:
        """Read the table directly from its directory, bypassing potentially stale catalog metadata."""
        layout = self.require(table)
        if layout.in_batches:
            return self.read_batches(table, self.batches(table))
        return (
            self.spark.read.schema(layout.schema)
            .parquet(self.folder(table).uri)
            .select(layout.schema.names)
        )

    def batches(self, table: str) -> list[str]:
        """Return the IDs of committed batches that have not been dropped."""
        return sorted(
            self._marked_batches(table, _SUCCESS_MARKER)
            - self._marked_batches(table, _DROPPED_MARKER)
        )

    def has_batch(self, table: str, batch_id: str) -> bool:
        folder = self._batch_folder(table, batch_id)
        return (
            self.exists(table)
            and (folder / _SUCCESS_MARKER).exists()
            and not (folder / _DROPPED_MARKER).exists()
        )

    def keep_batch(self, table: str, batch_id: str) -> bool:
        """Return whether the batch is already committed. If so, register it in case an interrupted run did not."""
        is_committed = self.has_batch(table, batch_id)
        if is_committed:
            self.register(table, batch_id)
        return is_committed

    def read_batches(
        self, table: str, batch_ids: Sequence[str], from_day: date | None = None
    ) -> DataFrame:
        """Read the given batches. Batches appended later never appear in the returned DataFrame.

        If the table is partitioned by day, partitions before `from_day` are pruned.
        """
        return self.require(table).table_rows(
            self.read_stored(table, batch_ids), from_day
        )

    def read_stored(self, table: str, batch_ids: Sequence[str]) -> DataFrame:
        """Read the given batches including their partition columns, as `replace_partitions` expects."""
        schema = self.require(table).stored_schema
        if not batch_ids:
            return create_local_dataframe(self.spark, [], schema)
        batch_uris = [self._batch_folder(table, batch_id).uri for batch_id in batch_ids]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder(table).uri)
            .parquet(*batch_uris)
        )

    @contextmanager
    def staged(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        measures: Mapping[str, Column] | None = None,
    ) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
        """Stage `rows` in a directory that is deleted on exit, yielding the staged DataFrame and its write metrics."""
        staging_dir = self._own.make(self.root / _STAGING_DIR / uuid.uuid4().hex)
        try:
            metrics = _write(rows, staging_dir, partition_by, measures)
            yield self.spark.read.schema(rows.schema).parquet(staging_dir.uri).select(
                rows.columns
            ), metrics
        finally:
            self._own.remove(staging_dir)

    def overwrite(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        built_from: str | None = None,
        measures: Mapping[str, Column] | None = None,
        is_staged: bool = False,
    ) -> dict[str, Any]:
        """Overwrite the table, or the partial output of a failed write, with `rows` and register it.

        New data is fully staged before an existing table is modified; set `is_staged` if it is already staged.
        Returns write metrics: the row count under `rows` and the values of `measures`, collected during the write.
        """
        layout = Layout(rows.schema, tuple(partition_by), built_from)
        if is_staged or not self.exists(table):
            return self._replace(table, layout, rows, measures)
        with self.staged(rows, measures=measures) as (staged_df, metrics):
            self._replace(table, layout, staged_df)
        return metrics

    def require_appendable(self, table: str, schema: StructType) -> None:
        """Raise `SchemaMismatchError` unless the table is absent or is a batch table with a matching schema."""
        layout = self.layout(table)
        folder = self.folder(table)
        if layout and layout.in_batches:
            _require_same_columns(table, layout.schema, schema)
        elif layout or any(
            not child.name.startswith(_BATCH_TABLE_FILE_PREFIXES)
            for child in (folder / "*").matches()
        ):
            raise SchemaMismatchError(
                f"{folder.uri} holds files that are not batches of the table {table}"
            )

    def append(
        self,
        table: str,
        rows: DataFrame,
        batch_id: str,
        *,
        measures: Mapping[str, Column] | None = None,
        keep_empty: bool = True,
        day_of: str | None = None,
    ) -> dict[str, Any]:
        """Append `rows` as one batch, creating the table if needed, and return the same metrics as `overwrite`.

        Any earlier attempt at this batch is overwritten; other batches are kept. A mismatched schema is rejected.
        If `keep_empty` is false, an empty batch is discarded. A table created with `day_of`
        partitions all its batches by the date of that timestamp column.
        """
        self.require_appendable(table, rows.schema)
        partition_by = (BATCH_ID, STORED_DAY) if day_of else (BATCH_ID,)
        layout = self.layout(table) or Layout(rows.schema, partition_by, day_of=day_of)
        if layout.day_of:
            # Rebalance to avoid writing one file per task per day. Spark splits skewed days across multiple tasks.
            rows = rows.withColumn(STORED_DAY, to_date(layout.day_of)).hint(
                "rebalance", STORED_DAY
            )
        is_new = not self.folder(table).exists()
        table_dir = self._own.make(self.folder(table))
        batch_dir = self._own.make(self._batch_folder(table, batch_id))
        metrics = _write(rows, batch_dir, layout.partition_by[1:], measures)
        if metrics["rows"] or keep_empty:
            if not self.exists(table):
                (table_dir / _LAYOUT_FILE).create_text(layout.to_json())
            self.register(table, batch_id)
        else:
            self._own.remove(table_dir if is_new else batch_dir)
        return metrics

    def replace_partitions(self, table: str, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`, which may be read from the same table.

        Dynamic partition overwrite is not atomic, so an interruption could lose rows. The data is staged first so
        that `finish_replacements` can complete the overwrite.
        """
        layout = self.require(table)
        _require_same_columns(table, layout.stored_schema, rows.schema)
        staging_dir = self._own.make(
            self.folder(table) / _STAGING_DIR / uuid.uuid4().hex
        )
        _write(rows, staging_dir)
        self._apply(table, layout, staging_dir)

    def finish_replacements(self, table: str) -> None:
        """Complete any `replace_partitions` call that was interrupted after staging its data."""
        for marker in (
            self.folder(table) / _STAGING_DIR / "*" / _SUCCESS_MARKER
        ).matches():
            self._apply(table, self.require(table), marker.parent)

    def register(self, table: str, new_batch_id: str | None = None) -> None:
        """Register the table and its partitions in the catalog, replacing an entry with an outdated schema.

        If an existing entry is missing only one batch, pass `new_batch_id` to avoid listing all batches.
        """
        layout = self.require(table)
        entry = self._entry(table)
        created = entry.ensure(layout.stored_schema, layout.partition_by)
        if layout.in_batches:
            batch_ids = (
                self.batches(table) if created or not new_batch_id else [new_batch_id]
            )
            folders = [self._batch_folder(table, batch_id) for batch_id in batch_ids]
            if layout.day_of:
                folders = [
                    day_dir
                    for folder in folders
                    for day_dir in (folder / f"{STORED_DAY}=*").matches()
                ]
            entry.add_partitions(folders)
        elif layout.partition_by:
            self.spark.catalog.recoverPartitions(entry.name)
        else:
            self.spark.catalog.refreshTable(entry.name)

    def create_view(self, table: str, view_name: str | None = None) -> str:
        """Create a temp view and return its name, by default `<database>_<table>` to avoid cross-database clashes."""
        view_name = view_name or f"{self.database}_{table}"
        self.read(table).createOrReplaceTempView(view_name)
        return view_name

    def create_views(self) -> None:
        """Create a temp view for every table under its unqualified name."""
        for table in self.tables():
            self.create_view(table, table)

    def verify(self, table: str, row_count: int, schema: StructType) -> None:
        """Raise `VerificationError` unless the table is registered and has the expected row count and schema."""
        if not self.is_registered(table):
            raise VerificationError(f"The table {table} is not registered")
        stored_df = self.read(table)
        if column_types(stored_df.schema) != column_types(schema):
            raise VerificationError(
                f"The table {table} has the columns {stored_df.columns}, not {schema.names}"
            )
        actual_count = stored_df.count()
        if actual_count != row_count:
            raise VerificationError(
                f"The table {table} holds {actual_count} rows, but {row_count} were written"
            )

    def drop(self, table: str) -> bool:
        """Drop the table and return whether its directory no longer exists.

        Only directories created by this instance are deleted. Files from earlier runs are retained, but their
        layout and batches are marked as dropped. The table can then be recreated with any schema.
        """
        self._entry(table).drop()
        self._own.remove(self.folder(table))
        self.drop_batches(table, self.batches(table))
        if self.exists(table):
            layout_file = self.folder(table) / _LAYOUT_FILE
            layout_file.move_to(
                layout_file.parent / f".dropped-{Batch.new().id}{_LAYOUT_FILE}"
            )
        return not self.folder(table).exists()

    def drop_batches(self, table: str, batch_ids: Sequence[str]) -> None:
        """Exclude the batches from reads, deleting those created by this instance and soft-deleting the rest."""
        self._entry(table).drop()
        for batch_dir in (
            self._batch_folder(table, batch_id) for batch_id in batch_ids
        ):
            (batch_dir / _DROPPED_MARKER).create_text("")
            self._own.remove(batch_dir)

    def _batch_folder(self, table: str, batch_id: str) -> Location:
        return (
            self.folder(table)
            / f"{BATCH_ID}={_validate_name(batch_id, '[A-Za-z0-9][A-Za-z0-9_.-]*')}"
        )

    def _marked_batches(self, table: str, marker_name: str) -> set[str]:
        markers = (self.folder(table) / f"{BATCH_ID}=*" / marker_name).matches()
        return {marker.parent.name.partition("=")[2] for marker in markers}

    def _entry(self, table: str) -> CatalogEntry:
        return CatalogEntry(self.database, self.folder(table))

    def _replace(
        self,
        table: str,
        layout: Layout,
        rows: DataFrame,
        measures: Mapping[str, Column] | None = None,
    ) -> dict[str, Any]:
        self._entry(table).drop()
        table_dir = self._own.make(self.folder(table))
        metrics = _write(rows, table_dir, layout.partition_by, measures)
        (table_dir / _LAYOUT_FILE).create_text(layout.to_json())
        self.register(table)
        return metrics

    def _apply(self, table: str, layout: Layout, staging_dir: Location) -> None:
        staged_df = self.spark.read.schema(layout.stored_schema).parquet(
            staging_dir.uri
        )
        writer = staged_df.write.partitionBy(*layout.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.folder(table).uri, mode="overwrite")
        self.register(table)
        (staging_dir / _SUCCESS_MARKER).move_to(staging_dir / _APPLIED_MARKER)
        self._own.remove(staging_dir)


def _write(
    rows: DataFrame,
    folder: Location,
    partition_by: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
) -> dict[str, Any]:
    observed_df, observation = observe(rows, {"rows": count("*"), **(measures or {})})
    writer = observed_df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        folder.uri, mode="overwrite"
    )
    return observation.get


def _require_same_columns(
    table: str, existing_schema: StructType, new_schema: StructType
) -> None:
    differences = (
        column_types(existing_schema).items() ^ column_types(new_schema).items()
    )
    if differences:
        names = ", ".join(sorted({name for name, _ in differences}))
        raise SchemaMismatchError(
            f"The table {table} has another layout than the new rows; they differ in: {names}"
        )


def _validate_name(name: str, pattern: str) -> str:
    """Validate `name` against `pattern` and return it. Names are interpolated into paths and SQL statements."""
    if not re.fullmatch(pattern, name):
        raise UsageError(f"The name {name!r} does not match {pattern}")
    return name
