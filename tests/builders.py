"""Builders for test input rows. All airlines, airports and payloads are synthetic."""

import csv
import io
import json
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from blocktime.schemas import FLIGHT_RECORD
from blocktime.session import create_local_dataframe

NAN = float("nan")
NOON = datetime(2024, 8, 15, 12)


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_local_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_record(**overrides: object) -> dict:
    return {
        "fl_date": "2022-03-15",
        "airline": "Aurora Air Inc.",
        "airline_code": "AU",
        "dot_code": 70001,
        "fl_number": 1,
        "origin": "AAA",
        "origin_city": "Alder, AL",
        "dest": "BBB",
        "crs_dep_time": 930,
        "dep_delay": 0.0,
        "crs_arr_time": 1130,
        "arr_delay": 0.0,
        "cancelled": 0.0,
        "crs_elapsed_time": 120.0,
        "distance": 700.0,
    } | overrides


def make_csv_line(**overrides: object) -> str:
    record = make_record(**overrides)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        record.get(name) for name in FLIGHT_RECORD.names
    )
    return buffer.getvalue()


def make_delivery_line(line_id: int, text: str | None, **overrides: object) -> dict:
    return {
        "line_id": line_id,
        "file_name": "a.csv",
        "line_no": 2,
        "arrived_at": NOON,
        "line_text": text,
    } | overrides


def make_payload_airport(
    code: object = "AAA",
    scheduled: object = "2024-12-24T09:30:00+00:00",
    **overrides: object,
) -> dict:
    return {
        "iata": code,
        "timezone": "America/New_York",
        "scheduled": scheduled,
        "delay": 5,
    } | overrides


def make_payload_flight(number: object = "1", **overrides: object) -> dict:
    return {
        "flight_date": "2024-12-24",
        "flight_status": "landed",
        "airline": {"name": "Aurora Air", "iata": "AU"},
        "flight": {"number": number, "iata": f"AU{number}"},
        "departure": make_payload_airport(),
        "arrival": make_payload_airport("BBB", "2024-12-24T11:30:00+00:00"),
    } | overrides


def make_response(response_id: int, *flights: object, **overrides: object) -> dict:
    return {
        "response_id": response_id,
        "fetched_at": NOON,
        "body": json.dumps({"data": flights}),
    } | overrides


def make_request(request_id: int, **overrides: object) -> dict:
    return {
        "request_id": request_id,
        "requested_at": NOON,
        "lookup_mode": "Manual",
        "flight_iata": "AU1",
        "airline_iata": "AU",
        "flight_date": "2024-12-24",
        "origin_airport": "AAA",
        "dest_airport": "BBB",
        "dep_time": "1430",
        "arr_time": "1630",
        "dep_delay": "0",
    } | overrides


def score(score_id: int, probability: float | None = 0.8, **overrides: object) -> dict:
    return {
        "score_id": score_id,
        "prediction_timestamp": NOON,
        "airline_name": "Aurora Air",
        "airline_code": "AU",
        "fl_number": score_id,
        "origin_airport_code": "AAA",
        "destination_airport_code": "BBB",
        "flight_date": date(2024, 8, 15),
        "crs_dep_time": 1200,
        "dep_delay": 0.0,
        **dict.fromkeys(
            ("prob_rf_pre", "prob_gbt_pre", "prob_rf_in", "prob_gbt_in"), probability
        ),
    } | overrides
