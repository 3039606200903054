"""Parse stored JSON responses from the flight status API using an explicit schema.

A field of the wrong type becomes null without affecting other fields, and a malformed body never fails the job.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    posexplode,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from blocktime.functions.evaluation import prevent_inlining
from blocktime.functions.text import full_match_or_null
from blocktime.schemas import BOOLEAN, STRING, struct_of

# One element of a payload's `data` array. Delays are read as strings because the API sends both numbers and strings.
PAYLOAD_FLIGHT = struct_of(
    flight_date=STRING,
    flight_status=STRING,
    airline=struct_of(name=STRING, iata=STRING),
    flight=struct_of(number=STRING, iata=STRING),
    departure=struct_of(
        iata=STRING,
        timezone=STRING,
        scheduled=STRING,
        estimated=STRING,
        actual=STRING,
        delay=STRING,
    ),
    arrival=struct_of(iata=STRING, timezone=STRING, scheduled=STRING, delay=STRING),
)

# Randomized so that it cannot collide with a field name in a stored response body.
_SENTINEL = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_DECIMAL_PATTERN = r" *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Return one row per response with its parsed `flights`, which is null if the response is unusable.

    Deduplication runs after parsing, so raw response bodies are never sorted or shuffled.
    """
    return _with_parsed_payload(responses_df, PAYLOAD_FLIGHT).drop("payload").distinct()


def audit_responses(responses_df: DataFrame) -> DataFrame:
    """Summarize each response with its number of copies, outcome, API error code and flight count."""
    outcome = (
        when(isnull("payload"), "malformed")
        .when(isnotnull("payload.error"), "error")
        .when(array_size("flights") > 0, "ok")
        .otherwise("empty")
    )
    audit_columns = {
        "outcome": outcome,
        "error_code": get_json_object("payload.error", "$.code"),
        "flight_count": coalesce(array_size("flights"), lit(0)),
    }
    return (
        _with_parsed_payload(responses_df, struct_of(flight_date=STRING))
        .withColumns(audit_columns)
        .groupBy("response_id", "fetched_at", *audit_columns)
        .agg(count("*").alias("copies"))
        .select("response_id", "fetched_at", "copies", *audit_columns)
    )


def flatten_flights(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per flight, flattening nested fields to names like `departure_iata`."""
    select_exprs = []
    for field in PAYLOAD_FLIGHT:
        if field.dataType == STRING:
            select_exprs.append(f"item.{field.name}")
        else:
            select_exprs += [
                f"item.{field.name}.{name} AS {field.name}_{name}"
                for name in field.dataType.names
            ]
    delays = {
        name: full_match_or_null(name, _DECIMAL_PATTERN).cast("double")
        for name in ("departure_delay", "arrival_delay")
    }
    return (
        parsed_df.select(
            "response_id", "fetched_at", posexplode("flights").alias("position", "item")
        )
        .selectExpr(
            "response_id", "position + 1 AS item_no", "fetched_at", *select_exprs
        )
        .withColumns(delays)
    )


def _with_parsed_payload(
    responses_df: DataFrame, flight_schema: StructType
) -> DataFrame:
    """Return each response's ID, fetch time, `payload` (null unless the body is a JSON object) and `flights`.

    Only the flight fields in `flight_schema` are parsed.
    """
    # JSON parsers stop after the first value, so wrap the body in an envelope to detect trailing content.
    # The body is a single value if and only if the sentinel is the second array element.
    wrapped_body = concat(
        lit(f'{{"{_SENTINEL}":['), "body", lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    payload_schema = struct_of(
        error=STRING, data=ArrayType(flight_schema), **{_SENTINEL: BOOLEAN}
    )
    envelope_schema = struct_of(**{_SENTINEL: ArrayType(payload_schema)}, fault=STRING)
    # from_json is fast, but one mistyped element can null out an entire array. For those bodies, fall back to
    # parsing as a variant, whose fields are cast individually.
    typed = from_json(wrapped_body, envelope_schema, _STRICT_JSON_OPTIONS)
    variant_fallback = try_variant_get(
        try_parse_json(wrapped_body), "$", envelope_schema.simpleString()
    )
    parsed = when(isnull("typed.fault"), col("typed")).otherwise(variant_fallback)
    return (
        responses_df.withColumn("typed", typed)
        .select("response_id", "fetched_at", prevent_inlining(parsed).alias("parsed"))
        .withColumn("bodies", col("parsed")[_SENTINEL])
        .selectExpr(
            "*",
            f"CASE WHEN size(bodies) = 2 AND get(bodies, 1).{_SENTINEL} THEN bodies[0] END AS payload",
        )
        .drop("parsed", "bodies")
        .selectExpr(
            "*", "CASE WHEN payload.error IS NULL THEN payload.data END AS flights"
        )
    )
