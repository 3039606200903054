"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from blocktime.operators.lookups import History
from blocktime.operators.silver import clean_flights
from blocktime.plans import tables
from blocktime.plans.serving import refresh_serving
from blocktime.schemas import API_RESPONSE, DELIVERY_LINE, FLIGHT_RECORD, FLIGHT_SCORE
from blocktime.streaming import deliveries, payloads, scores
from blocktime.streaming.landing import Landing
from tests.builders import (
    NOON,
    make_payload_airport,
    make_csv_line,
    make_delivery_line,
    make_df,
    make_payload_flight,
    make_record,
    make_response,
    score,
)
from tests.comparison import assert_same_rows

EARLIER = NOON - timedelta(days=400)
LATER = NOON + timedelta(minutes=5)


@pytest.fixture
def run_stream(lake, tmp_path):
    """Return a helper that writes each batch of rows to the landing zone and runs the stream.

    The latest checkpoint commit is deleted before each restart to simulate a failure
    after the sink writes but before Spark commits the micro-batch.
    """

    def run(start_stream, schema, *batches, file_format="parquet"):
        landing = Landing(str(tmp_path / "landing"), file_format, files_per_batch=1)
        for batch in batches:
            make_df(lake.spark, schema, batch).coalesce(1).write.save(
                landing.path, file_format, mode="append"
            )
            for last_commit in sorted(
                (tmp_path / "lake/streams").glob("*/commits/[0-9]")
            )[-1:]:
                for file in last_commit.parent.glob(f"*{last_commit.name}*"):
                    file.unlink()
            start_stream(lake, landing).awaitTermination()

    return run


@pytest.fixture(scope="module")
def history(spark):
    return History.of(clean_flights(make_df(spark, FLIGHT_RECORD, [make_record()])))


def test_delivery_lines_are_stored_exactly_once(lake, run_stream):
    first_batch = [
        make_delivery_line(1, make_csv_line(), line_no=1),
        make_delivery_line(2, make_csv_line()),
        make_delivery_line(3, "cut off"),
    ]
    second_batch = [
        make_delivery_line(4, make_csv_line(), arrived_at=EARLIER),
        make_delivery_line(5, None),
    ]
    run_stream(
        deliveries.stream_deliveries,
        DELIVERY_LINE,
        first_batch,
        second_batch,
        file_format="json",
    )

    stored_df = lake.read(tables.STREAMED_BRONZE).select(
        "line_id", "arrived_at", "distance"
    )
    assert_same_rows(stored_df.collect(), [(2, NOON, 700.0), (4, EARLIER, 700.0)])
    assert lake.read(tables.STREAMED_BAD_LINES).select(
        "line_id", "line_text"
    ).collect() == [(3, "cut off")]


def test_ingests_files_with_old_modification_time(lake, tmp_path):
    for line_id, modified_at in enumerate([datetime(2024, 6, 1), datetime(2024, 1, 1)]):
        batch_dir = tmp_path / "landing" / str(line_id)
        make_df(
            lake.spark, DELIVERY_LINE, [make_delivery_line(line_id, make_csv_line())]
        ).write.parquet(str(batch_dir))
        for file in batch_dir.iterdir():
            os.utime(file, (modified_at.timestamp(), modified_at.timestamp()))
        deliveries.stream_deliveries(
            lake, Landing(str(batch_dir.parent))
        ).awaitTermination()

    assert lake.read(tables.STREAMED_BRONZE).count() == 2


def test_late_payload_inserts_flights_without_overwriting_newer_records(
    lake, run_stream, history
):
    newest_response = make_response(
        5,
        make_payload_flight(),
        make_payload_flight(departure=make_payload_airport(delay=30)),
    )
    late_response = make_response(
        9,
        make_payload_flight(departure=make_payload_airport(delay=99)),
        make_payload_flight("2"),
        fetched_at=EARLIER,
    )
    start_stream = partial(
        payloads.stream_current_flights, history=history, partition_unit="day"
    )
    run_stream(
        start_stream,
        API_RESPONSE,
        [make_response(1, body="<html>")],
        [newest_response],
        [late_response, newest_response],
    )

    columns = ("fl_number", "response_id", "item_no", "dep_delay", "distance")
    stored_df = lake.read(tables.CURRENT_LOOKUP_SILVER).select(*columns)
    assert_same_rows(
        stored_df.collect(), [(1, 5, 2, 30.0, 700.0), (2, 9, 2, 5.0, 700.0)]
    )


def test_alerts_count_each_score_in_its_event_time_window(lake, run_stream):
    low_risk_scores = [score(1, 0.1), score(2, 0.1, prediction_timestamp=LATER)]
    high_risk_scores = [
        score(3, 0.8, prediction_timestamp=LATER - timedelta(microseconds=1))
    ] * 2
    late_scores = [score(4, 0.9), score(5, 0.7, prediction_timestamp=EARLIER)]
    run_stream(
        scores.stream_high_risk_alerts,
        FLIGHT_SCORE,
        low_risk_scores,
        high_risk_scores,
        late_scores,
    )

    expected = [
        (NOON, LATER, 4, 3, 90),
        (EARLIER, EARLIER + timedelta(minutes=5), 1, 1, 70),
    ]
    assert_same_rows(
        lake.read(tables.HIGH_RISK_ALERTS).drop("year").collect(), expected
    )


def test_upsert_keeps_latest_prediction_including_nulls(lake, run_stream):
    newest_score = score(
        2, None, fl_number=1, prediction_timestamp=LATER, airline_name=None
    )
    old_score = score(
        8, 0.3, prediction_timestamp=datetime(2001, 1, 1), flight_date=date(2001, 1, 1)
    )
    late_scores = [score(9, 0.9, fl_number=1), old_score]
    run_stream(
        scores.stream_current_predictions,
        FLIGHT_SCORE,
        [score(1)],
        [newest_score, newest_score],
        late_scores,
    )

    stored_df = lake.read(tables.CURRENT_PREDICTIONS).select(
        "score_id", "airline_name", "probability_delay_in_pct"
    )
    assert_same_rows(stored_df.collect(), [(2, None, None), (8, "Aurora Air", 30)])
