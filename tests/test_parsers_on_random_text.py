"""Fuzz tests comparing the CSV and JSON readers with Python's standard library. All input is synthetic and often malformed."""

import json
from collections import defaultdict
from random import Random

import pytest

from blocktime.schemas import API_RESPONSE, FLIGHT_RECORD
from blocktime.sources.deliveries import parse_lines, read_lines
from blocktime.sources.formats import read_source, write_source
from blocktime.sources.payloads import audit_responses, flatten_flights, parse_responses
from tests.builders import (
    make_csv_line,
    make_df,
    make_payload_flight,
    make_record,
    make_response,
)
from tests.comparison import assert_same_rows

TEXT_FRAGMENTS = [*'""",, \\#a\'\t\x00\x01é\ufeff\U0001f6eb', "null", "NaN"]
INVALID_VALUES = [
    None,
    1,
    2.5,
    "",
    "x",
    True,
    [],
    {},
    [1],
    {"iata": "Q"},
    [{"iata": "Z"}],
]


def random_pairs(fragments):
    rng = Random(1)
    return [
        tuple("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(2))
        for _ in range(2000)
    ]


def inject_invalid_values(value, rng):
    if rng.random() < 0.04:
        return rng.choice(INVALID_VALUES)
    if isinstance(value, dict):
        return {
            name: inject_invalid_values(field_value, rng)
            for name, field_value in value.items()
        }
    return (
        [inject_invalid_values(item, rng) for item in value]
        if isinstance(value, list)
        else value
    )


def random_body(rng):
    body = json.dumps(
        inject_invalid_values(
            {"data": [make_payload_flight(), make_payload_flight()], "error": None}, rng
        )
    )
    offset = rng.randrange(len(body))
    mutations = [
        body[:offset],
        body[:offset] + body[offset + 1 :],
        body[:offset] + rng.choice("{}[],:\"\\0 \t'/") + body[offset:],
        body + rng.choice([" ", ",", "}", "]", "{}", ",{}", ',"a":1']),
    ]
    return rng.choice(mutations) if rng.random() < 0.4 else body


def expected_reading(body):
    """Parse `body` with Python's `json` module and return the expected outcome and arrival airports."""

    def get_field(parent, name):
        return parent.get(name) if isinstance(parent, dict) else None

    def to_string(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    try:
        payload = json.loads(body)
    except json.JSONDecodeError:
        payload = None
    if not isinstance(payload, dict):
        return "malformed", []
    if payload.get("error") is not None:
        return "error", []
    if not isinstance(payload.get("data"), list) or not payload["data"]:
        return "empty", []
    return "ok", [
        to_string(get_field(get_field(flight, "arrival"), "iata"))
        for flight in payload["data"]
    ]


def test_parse_lines_preserves_random_text(spark, tmp_path):
    pairs = random_pairs(TEXT_FRAGMENTS)
    lines = [make_csv_line(fl_date=first, airline=second) for first, second in pairs]
    (tmp_path / "random.csv").write_text(
        "\n".join(["header", *lines]), encoding="utf-8"
    )

    valid_df = parse_lines(read_lines(spark, str(tmp_path))).good
    assert_same_rows(valid_df.select("fl_date", "airline").collect(), pairs)


@pytest.mark.parametrize("name", ["random.csv", "random.json"])
def test_write_read_round_trip_preserves_random_text(spark, tmp_path, name):
    pairs = random_pairs([*TEXT_FRAGMENTS, "\n", "\r", "\r\n"])
    path = str(tmp_path / name)
    write_source(
        make_df(
            spark,
            FLIGHT_RECORD,
            [make_record(fl_date=first, airline=second) for first, second in pairs],
        ),
        path,
    )

    loaded_df = read_source(spark, path, FLIGHT_RECORD, multiline_csv=True)
    assert_same_rows(loaded_df.select("fl_date", "airline").collect(), pairs)


def test_malformed_payload_parsing_matches_python_json(spark):
    rng = Random(1)
    bodies = [random_body(rng) for _ in range(3000)]
    responses_df = make_df(
        spark,
        API_RESPONSE,
        [
            make_response(response_id, body=body)
            for response_id, body in enumerate(bodies)
        ],
    )

    airports_by_response = defaultdict(list)
    for flight in (
        flatten_flights(parse_responses(responses_df)).orderBy("item_no").collect()
    ):
        airports_by_response[flight.response_id].append(flight.arrival_iata)
    audit_rows = audit_responses(responses_df).orderBy("response_id").collect()
    assert [
        (row.outcome, airports_by_response[row.response_id]) for row in audit_rows
    ] == list(map(expected_reading, bodies))
