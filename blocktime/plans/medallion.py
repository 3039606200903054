"""Restartable entry point for building the bronze, silver and gold layers."""

from pyspark.sql import DataFrame

from blocktime.errors import UsageError
from blocktime.functions.risk import DELAY_THRESHOLD_MINUTES
from blocktime.operators.silver import EXCLUDED_YEAR
from blocktime.plans import tables
from blocktime.plans.bronze import get_bronze_table_names, load_bronze, read_source_rows
from blocktime.plans.gold import build_gold
from blocktime.plans.reports import Report, report
from blocktime.plans.silver import build_silver, get_silver_version
from blocktime.sources.formats import get_source_version
from blocktime.sources.lake import Lake

LAYERS = ("bronze", "silver", "gold")

_RECONCILIATION_SQL = """
    WITH layers (step, layer, rows_out, delayed_rows) AS (
        SELECT 1, 'bronze', count(*), count_if(nanvl(arr_delay, NULL) >= :late) FROM {bronze}
        UNION ALL
        SELECT 2, 'silver', count(*), count_if(nanvl(arrival_delay, NULL) >= :late) FROM {silver}
        UNION ALL
        SELECT 3, 'gold', count(*), count_if(label = 1) FROM {gold}
    )
    SELECT layer, rows_in, rows_out, rows_in - rows_out AS rows_dropped, delayed_rows
    FROM (SELECT *, coalesce(lag(rows_out) OVER (ORDER BY step), :offered) AS rows_in FROM layers)
"""


def refresh_history(
    lake: Lake,
    source: str | None,
    excluded_year: int | None = EXCLUDED_YEAR,
    up_to: str = "gold",
) -> Report:
    """Refresh each layer from its stored upstream layer. Without `source`, bronze is left unchanged.

    Each completed layer records its input version and is skipped while that version is current, so an
    interrupted run resumes at the first layer that is missing, partially written or stale.
    """
    if up_to not in LAYERS:
        raise UsageError(f"up_to must be one of {LAYERS}")
    layer_reports = {}
    if source is not None:
        source_version = get_source_version(lake.spark, source)
        if not lake.keep_tables(source_version, *get_bronze_table_names(source)):
            layer_reports["bronze"] = load_bronze(lake, source, source_version)
    silver_input_version = (
        f"{lake.require(tables.BRONZE).built_from}, without the year {excluded_year}"
    )
    if up_to != "bronze" and not lake.keep_tables(silver_input_version, tables.SILVER):
        layer_reports["silver"] = build_silver(
            lake, lake.read(tables.BRONZE), excluded_year, silver_input_version
        )
    if up_to == "gold":
        silver_version = get_silver_version(lake)
        if not lake.keep_tables(silver_version, tables.ENCODING, tables.GOLD):
            layer_reports["gold"] = build_gold(lake, built_from=silver_version)
    return report("history", built=layer_reports)


def reconcile_layers(lake: Lake, source: str) -> DataFrame:
    """Return the input, output, dropped and delayed-flight row counts for each stored layer."""
    bronze_view, silver_view, gold_view = map(
        lake.create_view, (tables.BRONZE, tables.SILVER, tables.GOLD)
    )
    params = {
        "offered": read_source_rows(lake.spark, source).count(),
        "late": DELAY_THRESHOLD_MINUTES,
    }
    return lake.spark.sql(
        _RECONCILIATION_SQL.format(
            bronze=bronze_view, silver=silver_view, gold=gold_view
        ),
        params,
    )
