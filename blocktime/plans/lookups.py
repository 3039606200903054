"""The lookup job: transform service payloads and manual requests into silver rows, features and model inputs."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.types import StructType

from blocktime.errors import UsageError
from blocktime.functions.dates import timestamp_literal
from blocktime.functions.risk import PHASES
from blocktime.ml.models import ModelInput
from blocktime.operators import lookups
from blocktime.operators.features import FEATURE_ROW, REQUIRED_FEATURES, feature_rows
from blocktime.operators.lookups import LOOKUP_KEY, History
from blocktime.operators.quality import find_schema_errors
from blocktime.plans import tables
from blocktime.plans.gold import stored_encoding
from blocktime.plans.reports import Report, report
from blocktime.plans.silver import DELIVERY_VERSION
from blocktime.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    SILVER_FLIGHT,
    STRING,
    TIMESTAMP,
    struct_of,
)
from blocktime.session import map_concurrently, observe
from blocktime.sources.lake import Batch, Lake
from blocktime.sources.payloads import flatten_flights, parse_responses

_LOG = logging.getLogger(__name__)


def build_lookups(
    lake: Lake,
    history: History,
    batch: Batch,
    responses: DataFrame | None = None,
    requests: DataFrame | None = None,
) -> Report:
    """Append service `responses`, manual `requests` or both to the lookup silver and gold tables.

    Tables that already contain the batch are skipped, so rerunning with the same batch id is idempotent.
    """
    metrics = {}
    if not lake.keep_batch(tables.LOOKUP_SILVER, batch.id):
        metrics["silver"] = append_lookup_silver(
            lake, history, batch, responses, requests
        )
    if lake.has_batch(tables.LOOKUP_SILVER, batch.id) and not lake.keep_batch(
        tables.LOOKUP_GOLD, batch.id
    ):
        metrics["gold"] = append_lookup_gold(lake, batch)
    return metrics


def append_lookup_silver(
    lake: Lake,
    history: History,
    batch: Batch,
    responses: DataFrame | None = None,
    requests: DataFrame | None = None,
) -> Report:
    """Append the lookups as validated silver rows and quarantine rejected requests in a separate table.

    An empty batch writes nothing.
    """
    lookup_dfs: list[DataFrame] = []
    observations: list[Observation] = []
    metrics: Report = {}
    if responses is not None:
        parsed_df, payload_obs = observe(
            parse_responses(responses),
            {"unusable_payloads": count_if(isnull("flights"))},
        )
        null_date_count = count_if(isnull(lookups.payload_flight_date()))
        flights_df, date_obs = observe(
            flatten_flights(parsed_df), {"rows_without_date": null_date_count}
        )
        lookup_dfs.append(
            lookups.add_service_lookup_key(
                lookups.build_service_silver(flights_df, history)
            )
        )
        observations += [payload_obs, date_obs]
    if requests is not None:
        lookup_dfs.append(
            lookups.add_manual_lookup_key(
                lookups.build_manual_silver(requests, history)
            )
        )
        rejected_df = lookups.get_rejected_requests(requests)
        metrics["rejected"] = lake.append(
            tables.REJECTED_REQUESTS, rejected_df, batch.id, keep_empty=False
        )["rows"]
    if not lookup_dfs:
        raise UsageError("Give service responses, typed requests or both")

    silver_df = add_validation_metadata(
        reduce(DataFrame.unionByName, lookup_dfs),
        "silver",
        _get_silver_schema(lake),
        batch,
    )
    metrics |= lake.append(tables.LOOKUP_SILVER, silver_df, batch.id, keep_empty=False)
    for observation in observations:
        metrics |= observation.get
    return report("lookup_silver", **metrics)


def append_lookup_gold(lake: Lake, batch: Batch) -> Report:
    """Append the features of a stored silver batch. No row is dropped; the label is null until a flight lands."""
    silver_df = lake.read_batches(tables.LOOKUP_SILVER, [batch.id])
    gold_df = add_validation_metadata(
        feature_rows(silver_df, *LOOKUP_KEY), "gold", REQUIRED_FEATURES, batch
    )
    measures = {"labelled": count("label"), "unlabelled": count_if(isnull("label"))}
    return report(
        "lookup_gold",
        **lake.append(
            tables.LOOKUP_GOLD, gold_df, batch.id, measures=measures, keep_empty=False
        ),
    )


def read_lookup_silver(lake: Lake) -> DataFrame:
    """Read the lookup silver table. The result is empty until the first non-empty batch creates the table."""
    return lake.read_or_empty(
        tables.LOOKUP_SILVER, _build_lookup_schema(SILVER_FLIGHT, "silver")
    )


def read_lookup_gold(lake: Lake) -> DataFrame:
    """Read the lookup gold table. The result is empty until the first non-empty batch creates the table."""
    return lake.read_or_empty(
        tables.LOOKUP_GOLD, _build_lookup_schema(FEATURE_ROW, "gold")
    )


def reset_lookups(lake: Lake) -> Report:
    """Drop both lookup tables. Folders from earlier runs are no longer read and are reported for manual cleanup."""
    orphaned_uris = [
        lake.folder(table).uri
        for table in (tables.LOOKUP_SILVER, tables.LOOKUP_GOLD)
        if not lake.drop(table)
    ]
    return report("lookup_reset", folders_left=orphaned_uris)


def write_model_inputs(lake: Lake, slots: Sequence[int]) -> DataFrame:
    """Apply the historical data's encoding to all lookups, select the feature `slots` and write one table per phase.

    Returns the feature values as one array column per phase.
    """
    encoding = stored_encoding(lake)
    encoded_df = encoding.encode(read_lookup_gold(lake))
    model_inputs = [ModelInput.of_slots(encoding, phase, slots) for phase in PHASES]

    def write_vectors(model_input: ModelInput) -> Report:
        vectors_df = model_input.add_to(encoded_df).select(
            *LOOKUP_KEY, col(model_input.column).alias("features"), "label"
        )
        metrics = lake.overwrite(tables.LOOKUP_VECTORS[model_input.phase], vectors_df)
        return report(
            "lookup_vectors", phase=model_input.phase, slots=model_input.size, **metrics
        )

    map_concurrently(lake.spark, write_vectors, model_inputs)
    return encoded_df.select(
        *LOOKUP_KEY, *(x.values.alias(x.column) for x in model_inputs), "label"
    )


def add_validation_metadata(
    df: DataFrame, layer: str, expected_schema: StructType, batch: Batch
) -> DataFrame:
    """Add the batch timestamp and a flag indicating whether `df` conforms to `expected_schema`."""
    errors = find_schema_errors(df.schema, expected_schema)
    if errors:
        _LOG.warning("The lookups do not fit the %s layout: %s", layer, errors)
    metadata = {
        "lookup_timestamp": timestamp_literal(batch.time),
        f"{layer}_validation_passed": lit(not errors),
    }
    return df.withColumns(metadata)


def _get_silver_schema(lake: Lake) -> StructType:
    """Return the stored silver schema without its version columns, or the declared schema if there is no table."""
    layout = lake.layout(tables.SILVER)
    if layout is None:
        return SILVER_FLIGHT
    return StructType(
        [field for field in layout.schema if field.name not in DELIVERY_VERSION]
    )


def _build_lookup_schema(flight_schema: StructType, layer: str) -> StructType:
    key_schema = struct_of(lookup_mode=STRING, source_id=BIGINT, item_no=INT)
    metadata_schema = struct_of(
        lookup_timestamp=TIMESTAMP, **{f"{layer}_validation_passed": BOOLEAN}
    )
    return StructType([*key_schema, *flight_schema, *metadata_schema])
