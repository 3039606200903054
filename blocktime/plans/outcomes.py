"""Backfill actual outcomes into stored predictions so that their accuracy can be measured."""

from pyspark.sql.functions import isnull

from blocktime.errors import SchemaMismatchError
from blocktime.operators.outcomes import fill_outcomes, find_backfill_outcomes
from blocktime.operators.predictions import OUTCOME_SOURCE
from blocktime.plans import tables
from blocktime.plans.reports import Report, report
from blocktime.plans.upsert import build_partition_filter
from blocktime.schemas import FLIGHT_KEY
from blocktime.sources.lake import Lake


def backfill_outcomes(lake: Lake) -> Report:
    """Backfill outcomes for published scores computed before landing, using later scores of the same flights.

    Only the affected day partitions of each batch are rewritten. Any interrupted write is completed first,
    and a run with nothing to backfill writes nothing.
    """
    table = tables.PREDICTIONS
    layout = lake.require(table)
    if OUTCOME_SOURCE not in layout.schema.names:
        raise SchemaMismatchError(
            f"The table {table} lacks {OUTCOME_SOURCE}; it does not hold published scores"
        )
    lake.finish_replacements(table)
    predictions_df = lake.read_stored(table, lake.batches(table))
    outcomes = find_backfill_outcomes(predictions_df)
    if outcomes.size_bytes:
        to_backfill_df = outcomes.joined_to(
            predictions_df.filter(isnull("label")), FLIGHT_KEY, "left_semi"
        )
        affected_partitions_df = predictions_df.filter(
            build_partition_filter(to_backfill_df, layout.partition_by)
        )
        lake.replace_partitions(table, fill_outcomes(affected_partitions_df, outcomes))
    return report("outcomes", flights_filled=outcomes.rows.count())
