"""Streaming ingestion of delivered CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blocktime.plans import tables
from blocktime.plans.reports import report
from blocktime.schemas import DELIVERY_LINE
from blocktime.session import cached
from blocktime.sources.deliveries import ParsedLines, classify_lines
from blocktime.sources.lake import Batch, Lake
from blocktime.streaming.landing import Landing


def stream_deliveries(lake: Lake, landing: Landing) -> StreamingQuery:
    """Append each valid line to the streamed bronze table exactly once, and quarantine malformed lines."""

    def write_batch(lines_df: DataFrame, batch: Batch) -> None:
        with cached(classify_lines(lines_df)) as classified_df:
            parsed = ParsedLines.of(classified_df)
            good_stats = lake.append(
                tables.STREAMED_BRONZE, parsed.good.drop("line_no"), batch.id
            )
            bad_stats = lake.append(
                tables.STREAMED_BAD_LINES, parsed.bad, batch.id, keep_empty=False
            )
        report(
            "streamed_deliveries",
            batch_id=batch.id,
            good_lines=good_stats["rows"],
            bad_lines=bad_stats["rows"],
        )

    return landing.start(
        lake, "deliveries", landing.read(lake.spark, DELIVERY_LINE), write_batch
    )
