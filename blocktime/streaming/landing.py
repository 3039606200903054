"""Read a landing directory as a stream and write its micro-batches to the lake.

Spark checkpoints the file list of each micro-batch before running it, and replays an interrupted batch on
restart. Every job here writes its batches idempotently, so rows are neither lost nor duplicated.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blocktime.plans.reports import report
from blocktime.plans.upsert import MergeOnReadTable
from blocktime.sources.formats import require_source
from blocktime.sources.lake import Batch, Lake

# By default Spark ignores files modified more than a week before the newest one, even if they have only just arrived.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TableStream:
    """A running `query` that upserts into `table`. Awaiting termination or stopping it compacts pending changes."""

    query: StreamingQuery
    table: MergeOnReadTable

    def awaitTermination(self) -> None:
        self.query.awaitTermination()
        self.table.fold()

    def stop(self) -> None:
        self.query.stop()
        self.table.fold()


@dataclass(frozen=True)
class Landing:
    """A directory of incoming files. Without an `interval`, a stream processes the available files and then stops."""

    path: str
    file_format: str = "parquet"
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        require_source(spark, self.path)
        reader = (
            spark.readStream.schema(schema)
            .format(self.file_format)
            .option("maxFileAge", _MAX_FILE_AGE)
        )
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        ).load(self.path)

    def start(
        self,
        lake: Lake,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, Batch], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the stream `name`. Its checkpoint is stored in the lake, alongside its target tables."""

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            write_batch(batch_df, Batch.new(f"{name}-{epoch_id:010d}"))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", (lake.root / "streams" / name).uri)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def feed(
        self,
        table: MergeOnReadTable,
        name: str,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
        output_mode: str = "append",
    ) -> TableStream:
        """Start or resume the stream `name`, applying `transform` to each micro-batch and upserting it into `table`."""

        def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
            report(
                name, batch_id=batch.id, keys=table.offer(transform(batch_df), batch.id)
            )

        return TableStream(
            self.start(table.lake, name, stream_df, upsert_batch, output_mode), table
        )
