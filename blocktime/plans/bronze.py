"""The bronze layer: raw flight records as delivered by the source."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    map_from_arrays,
)

from blocktime.functions.dates import timestamp_literal, utc_now
from blocktime.functions.numbers import nan_to_null
from blocktime.operators.quality import compare_loads
from blocktime.plans import tables
from blocktime.plans.reports import Report, report
from blocktime.schemas import FLIGHT_RECORD
from blocktime.session import run_concurrently
from blocktime.sources.deliveries import (
    ParsedLines,
    classify_lines,
    read_lines,
    status_counts,
)
from blocktime.sources.formats import read_source, infer_source_format
from blocktime.sources.lake import Lake


def build_bronze(
    lake: Lake,
    records_df: DataFrame,
    built_from: str | None = None,
    is_staged: bool = False,
) -> Report:
    """Write the raw records to bronze with an ingestion timestamp, then verify the table."""
    bronze_df = records_df.select(
        *FLIGHT_RECORD.names,
        timestamp_literal(utc_now()).alias("bronze_ingestion_timestamp")
    )
    metrics = lake.overwrite(
        tables.BRONZE,
        bronze_df,
        built_from=built_from or uuid.uuid4().hex,
        is_staged=is_staged,
    )
    lake.verify(tables.BRONZE, metrics["rows"], bronze_df.schema)
    return report("bronze", rows=metrics["rows"], columns=len(bronze_df.columns))


def ingest_deliveries(lake: Lake, source: str, built_from: str | None = None) -> Report:
    """Build bronze from the delivered CSV files at `source`, quarantining invalid lines with their raw text.

    The files are read and parsed once, and line counts by status are collected in the same pass.
    """
    lines_df = classify_lines(read_lines(lake.spark, source))
    with lake.staged(lines_df, measures=status_counts()) as (staged_df, counts):
        valid_df, invalid_df = ParsedLines.of(staged_df)
        run_concurrently(
            lake.spark,
            lambda: build_bronze(lake, valid_df, built_from, is_staged=True),
            lambda: lake.overwrite(
                tables.BAD_LINES, invalid_df, built_from=built_from, is_staged=True
            ),
        )
    return report("deliveries", lines=counts.pop("rows"), **counts)


def load_bronze(lake: Lake, source: str, built_from: str | None = None) -> Report:
    """Build bronze from any source format. CSV is ingested as a delivery, so invalid lines do not fail the job."""
    if infer_source_format(source) == "csv":
        return ingest_deliveries(lake, source, built_from)
    return build_bronze(
        lake, read_source(lake.spark, source, FLIGHT_RECORD), built_from
    )


def get_bronze_table_names(source: str) -> tuple[str, ...]:
    """Return the names of the tables that `load_bronze` writes for `source`."""
    return (
        (tables.BRONZE, tables.BAD_LINES)
        if infer_source_format(source) == "csv"
        else (tables.BRONZE,)
    )


def read_source_rows(spark: SparkSession, source: str) -> DataFrame:
    """Read one row per source record, including invalid records."""
    if infer_source_format(source) == "csv":
        return read_lines(spark, source).filter("NOT is_header AND line_text <> ''")
    return read_source(spark, source, FLIGHT_RECORD)


def audit_sources(
    expected_df: DataFrame, paths: Sequence[str], multiline_csv: bool = False
) -> DataFrame:
    """Load copies of `expected_df` in different formats and check each for data loss.

    A text source has no columns to compare, so only its lines are counted.
    """
    load = partial(
        read_source,
        expected_df.sparkSession,
        schema=expected_df.schema,
        multiline_csv=multiline_csv,
    )
    source_dfs = {infer_source_format(path): load(path) for path in paths}
    sum_exprs = {
        "text_length": length(concat_ws("", "airline", "origin", "origin_city")),
        "known_delays": isnotnull(nan_to_null("arr_delay")).cast("int"),
    }
    audit_df = compare_loads(
        expected_df,
        {fmt: df for fmt, df in source_dfs.items() if fmt != "text"},
        sum_exprs,
    )
    if "text" in source_dfs:
        line_count_df = source_dfs["text"].agg(
            lit("text").alias("load"), count("*").alias("row_count")
        )
        audit_df = audit_df.unionByName(line_count_df, allowMissingColumns=True)
    column_counts = map_from_arrays(
        lit(list(source_dfs)), lit([len(df.columns) for df in source_dfs.values()])
    )
    return audit_df.withColumns(
        {"source_format": col("load"), "column_count": column_counts[col("load")]}
    ).select("source_format", "row_count", "column_count", *sum_exprs, "differing_rows")
