"""The silver layer: cleaned flights, upserted corrections and derived route statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from blocktime.functions.dates import parse_iso_date
from blocktime.operators.lookups import History
from blocktime.operators.quality import missing_counts
from blocktime.operators.silver import (
    EXCLUDED_YEAR,
    airline_directory,
    route_stats,
    build_silver_flights,
)
from blocktime.plans import tables
from blocktime.plans.reports import Report, report
from blocktime.plans.upsert import upsert
from blocktime.schemas import LEG_KEY
from blocktime.session import observe
from blocktime.sources.deliveries import parse_lines
from blocktime.sources.formats import get_source_version
from blocktime.sources.lake import Lake

# Corrections arrive for a few months at a time, and a merge rewrites only the affected month partitions.
SILVER_PARTITIONS = ("flight_year", "flight_month")

# Version columns identifying a silver row's source line, in order of precedence; null for the initial load.
DELIVERY_VERSION = {"arrived_at": "timestamp_ntz", "line_id": "bigint"}


def build_silver(
    lake: Lake,
    records_df: DataFrame,
    excluded_year: int | None = EXCLUDED_YEAR,
    built_from: str | None = None,
) -> Report:
    """Clean the records and write them to silver, counting dropped rows and missing values in the same pass."""
    records_df, observation = observe(
        records_df,
        {"rows_in": count("*"), "rows_with_date": count(parse_iso_date("fl_date"))},
    )
    flights_df = build_silver_flights(records_df, excluded_year)
    silver_df = flights_df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in DELIVERY_VERSION.items()}
    )
    measures = missing_counts(flights_df.schema)
    metrics = lake.overwrite(
        tables.SILVER,
        silver_df,
        partition_by=SILVER_PARTITIONS,
        built_from=built_from,
        measures=measures,
    )
    row_count = metrics.pop("rows")
    lake.verify(tables.SILVER, row_count, silver_df.schema)
    return report("silver", **observation.get, rows=row_count, missing_values=metrics)


def merge_deliveries(
    lake: Lake, lines_df: DataFrame, excluded_year: int | None = EXCLUDED_YEAR
) -> Report:
    """Upsert delivered lines into silver. The latest valid line for each flight leg replaces its existing rows."""
    lake.require(tables.SILVER)
    updates_df = build_silver_flights(
        parse_lines(lines_df).good, excluded_year, *DELIVERY_VERSION
    )
    changed_legs = upsert(
        lake,
        tables.SILVER,
        updates_df,
        LEG_KEY,
        list(DELIVERY_VERSION),
        SILVER_PARTITIONS,
    )
    return report("merge", changed_legs=changed_legs)


def get_or_build_history(lake: Lake) -> History:
    """Return the stored route and airline summaries for lookups, rebuilding them only when silver has changed."""
    version = get_silver_version(lake)
    summary_builders = {
        tables.ROUTE_STATS: route_stats,
        tables.AIRLINE_DIRECTORY: airline_directory,
    }
    if not lake.keep_tables(version, *summary_builders):
        for table, build_summary in summary_builders.items():
            lake.overwrite(
                table, build_summary(lake.read(tables.SILVER)), built_from=version
            )
    return History.of_summaries(*map(lake.read, summary_builders))


def get_silver_version(lake: Lake) -> str:
    """Return a version derived from silver's own files, since upserts change the table but not its source."""
    lake.require(tables.SILVER)
    lake.finish_replacements(tables.SILVER)
    return get_source_version(lake.spark, lake.folder(tables.SILVER).uri)
