"""Small input tables with ties, boundary values and dirty data. All rows, including corrupt ones, are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from blocktime import schemas
from tests.builders import (
    NAN,
    NOON,
    make_payload_airport,
    make_csv_line,
    make_delivery_line,
    make_payload_flight,
    make_record,
    make_request,
    make_response,
    score,
)

# The last two sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [
    "Aurora Air Inc.",
    'Birch "Hop", LLC',
    "",
    " Élan ",
    None,
    "Ａir",
    "\U0001d400ir",
]
AIRLINES = ["AU", " au", "Bi ", "B1", "", None]
AIRPORTS = ["AAA", "AAA", " aaa", "BBB", "bbb ", "CCC", "", None]
BAD_DATES = [
    "2021-02-29",
    "2021-1-05",
    " 2021-01-05",
    "2021-01-05T10",
    "0000-01-01",
    "٢٠٢١-01-05",
    "",
    None,
]
DELAYS = [-51.0, -50.0, -0.5, 0.0, 14.0, 14.5, 15.0, 249.5, 250.0, 251.0, NAN, None]
PROBABILITIES = [
    0.0,
    0.12345,
    0.2499,
    0.25,
    0.4999,
    0.49998,
    0.5,
    0.6,
    0.69998,
    0.7,
    0.75,
    0.8,
    0.9,
    0.95,
    1.0,
    None,
]

PREPARED_SAMPLE = schemas.struct_of(
    sample_id=schemas.BIGINT,
    data_split=schemas.STRING,
    **{f"feature_{i}": schemas.DOUBLE for i in range(14)},
    is_delayed=schemas.DOUBLE,
)


def write_edge_case_tables(folder: Path) -> None:
    tables = {
        "flight_records": (schemas.FLIGHT_RECORD, _generate_records),
        "flight_csv_lines": (schemas.DELIVERY_LINE, _generate_lines),
        "api_responses": (schemas.API_RESPONSE, _generate_responses),
        "lookup_requests": (schemas.LOOKUP_REQUEST, _generate_requests),
        "flight_scores": (schemas.FLIGHT_SCORE, _generate_scores),
        "prepared_samples": (PREPARED_SAMPLE, _generate_samples),
        "training_runs": (schemas.TRAINING_RUN, _generate_runs),
        "training_run_log": (schemas.RUN_LOG_ENTRY, _generate_log_entries),
    }
    for name, (schema, generate) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(generate(Random(name)), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )


def _pick_random_values(random: Random, **choices: list) -> dict:
    return {name: random.choice(values) for name, values in choices.items()}


def _random_record_overrides(random: Random) -> dict:
    dates = [
        "2019-12-28",
        "2020-06-19",
        "2021-06-18",
        "2021-12-31",
        "2022-01-08",
        "2024-02-29",
    ]
    return _pick_random_values(
        random,
        fl_date=dates * 6 + BAD_DATES,
        airline=NAMES,
        airline_code=AIRLINES,
        fl_number=[1, 2, None],
        origin=AIRPORTS,
        dest=AIRPORTS,
        crs_dep_time=[0, 59, 1430, 2400, -130, None],
        dep_delay=DELAYS,
        arr_delay=DELAYS,
        crs_elapsed_time=[60.0, 60.5, 61.0, 119.0, NAN, None],
        distance=[100.0, 100.25, 101.0, 350.0, NAN, None],
        taxi_in=[0.1],
    )


def _generate_records(random: Random) -> list[dict]:
    rows = [make_record(**_random_record_overrides(random)) for _ in range(500)]
    return [*rows, *rows[:20], {}, {}]


def _generate_lines(random: Random) -> list[dict]:
    header = ",".join(schemas.FLIGHT_RECORD.names)
    valid_line = make_csv_line()
    lines = [
        make_csv_line(**_random_record_overrides(random)).replace(",nan", ",NaN")
        for _ in range(200)
    ]
    lines += [None, "", "  ", header, valid_line, valid_line, "#" + valid_line]
    lines += [
        valid_line + ",",
        valid_line[:-1],
        valid_line + '"5',
        "," * 31,
        "," * 30_000,
    ]
    lines += [
        make_csv_line(distance=text)
        for text in ("12d", "0x1p3", "1.2.3", "-", "1e3", ".5", "12 min")
    ]
    lines += [
        make_csv_line(dot_code=text)
        for text in ("2147483647", "2147483648", "1.0", "+7", "NaN")
    ]
    lines += [
        make_csv_line(airline=text) for text in ("back\\slash", '"', "long, " * 2000)
    ]
    arrival_times = [NOON, NOON + timedelta(days=1)]
    rows = [
        make_delivery_line(i, text, arrived_at=random.choice(arrival_times))
        for i, text in enumerate(lines)
    ]
    headers = [
        header.upper(),
        header.replace(",dest,", ", Gate ,,é,"),
        header + ",origin",
        valid_line,
        "",
        None,
    ]
    return rows + [
        make_delivery_line(1000 + i, text, file_name=f"{i}.csv", line_no=1)
        for i, text in enumerate(headers)
    ]


def _generate_responses(random: Random) -> list[dict]:
    times = [
        "2024-11-03T01:30:00+00:00",
        "2025-03-09T02:30:00Z",
        " 2024-12-24T19:00:00",
        "2024-12-24T23:50:00+09:00",
    ]

    def generate_airport() -> object:
        fields = _pick_random_values(
            random,
            code=AIRPORTS,
            scheduled=times * 3
            + [
                "2024-12-24 10:00:00",
                "2024-12-24T25:00:00",
                "2024-12-24",
                "soon",
                "",
                None,
            ],
            timezone=["America/New_York"] * 3
            + ["America/St_Johns", "Asia/Kolkata", "america/denver", "+02:00", None],
            delay=[
                0,
                -7,
                14.5,
                15,
                "20",
                "-3.5",
                "NaN",
                "late",
                True,
                {"minutes": 4},
                [4],
                None,
            ],
        )
        return (
            make_payload_airport(**fields)
            if random.random() < 0.9
            else random.choice([None, {}, "AAA", []])
        )

    def generate_flight() -> dict:
        airline = _pick_random_values(random, name=NAMES, iata=AIRLINES + ["ZZ"])
        flight_numbers = ["12", " 007 ", 123, "12A", "9" * 19, "", None]
        codes = _pick_random_values(
            random, number=flight_numbers, iata=["au123", "B145", "AU", None]
        )
        dates = _pick_random_values(
            random,
            flight_date=["2024-12-24"] * 5
            + [" 2025-01-01 ", "2020-07-03", "2024-02-30", "", None],
        )
        return make_payload_flight(
            **dates,
            airline=airline,
            flight=codes,
            departure=generate_airport(),
            arrival=generate_airport(),
        )

    fetch_times = [NOON, NOON + timedelta(hours=1)]
    rows = [
        make_response(
            i,
            *(generate_flight() for _ in range(random.randint(1, 4))),
            fetched_at=random.choice(fetch_times),
        )
        for i in range(80)
    ]
    rows.append(
        make_response(
            80, None, 5, "text", [make_payload_flight()], make_payload_flight(), {}
        )
    )
    valid_body = make_response(0, make_payload_flight())["body"]
    bodies = [None, "", "null", "[]", "<html>"]
    bodies += [
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body + "}",
        valid_body + " and more",
        f" {valid_body}\n",
        valid_body + '],"x":[1',
    ]
    bodies += [
        "{}",
        "{'data': []}",
        '{"data": {"a": 1}}',
        '{"data": "[1]"}',
        '{"data": null}',
        '{"error": false}',
    ]
    bodies += [
        json.dumps({"error": error, "data": [make_payload_flight()]})
        for error in (None, {}, {"code": 104}, "no")
    ]
    rows += [make_response(100 + i, body=body) for i, body in enumerate(bodies)]
    return rows + rows[:5] + rows[-3:]


def _generate_requests(random: Random) -> list[dict]:
    hhmm_values = [
        "930",
        " 0005 ",
        "0",
        "2359",
        "2400",
        "1260",
        "14:30",
        "12345",
        "",
        None,
    ]
    choices = {
        "lookup_mode": ["API", "API", " api ", "Manual", "other", None],
        "flight_iata": [
            "AU12",
            " au123 ",
            "AU1AU2",
            "AU1.*",
            "B145",
            "123",
            "AU",
            "AU" + "9" * 19,
            "",
            None,
        ],
        "airline_iata": AIRLINES + ["AU", "ZZ"],
        "flight_date": ["2024-12-24"] * 8
        + [" 2024-11-03 ", "2020-01-01", "2024-13-01", "2024-12", " ", None],
        "origin_airport": AIRPORTS,
        "dest_airport": AIRPORTS,
        "dep_time": hhmm_values,
        "arr_time": hhmm_values,
        "dep_delay": ["+5", " -07 ", "-0", "1.5", "about 20", "", None],
        "response_id": [*range(12), 80, 105, 999, None],
    }
    match_all = make_request(
        500, lookup_mode="API", airline_iata="", origin_airport=None, dest_airport=" "
    )
    return [
        make_request(i, **_pick_random_values(random, **choices)) for i in range(500)
    ] + [match_all]


def _generate_scores(random: Random) -> list[dict]:
    timestamps = [
        "2024-08-14 17:59:59",
        "2024-08-14 18:00",
        "2024-08-15 17:00",
        "2024-08-15 17:04:59",
        "2024-08-16 00:00",
    ]
    choices = {
        "prediction_timestamp": [
            datetime.fromisoformat(timestamp) for timestamp in timestamps
        ],
        "airline_name": NAMES,
        "airline_code": ["QV", "qv", "Q", "Ａ", "\U0001d400"],
        "fl_number": [0, 1234, *range(1, 12)],
        "origin_airport_code": ["AAA"] * 8 + ["aaa", None],
        "destination_airport_code": ["BBB"] * 8 + ["", None],
        "flight_date": [date(2024, 8, 15)] * 6
        + [date(2024, 7, 15), date(2024, 7, 16), date(2024, 8, 17)],
        "crs_dep_time": [0, 300, 301, 559, 600, 900, 2100, 2400, 2401, 1260, -5, None],
        "dep_delay": [-0.25, 0.0, 0.25, 15.0, 15.5, 30.0, 60.0, 61.0, None],
        "arrival_delay": [14.5, 15.0, None],
        **dict.fromkeys(
            ("prob_rf_pre", "prob_gbt_pre", "prob_rf_in", "prob_gbt_in"), PROBABILITIES
        ),
    }
    rows = [score(i, **_pick_random_values(random, **choices)) for i in range(900)]
    rare_airline_score = score(
        900,
        airline_name="Rare Charter",
        origin_airport_code="CCC",
        prediction_timestamp=NOON,
    )
    low_risk_score = score(901, 0.1, prediction_timestamp=NOON - timedelta(days=9))
    return [*rows, *rows[:40], rare_airline_score, rare_airline_score, low_risk_score]


def _generate_samples(random: Random) -> list[dict]:
    features = {f"feature_{i}": [0.0, 1.0, 2.5] * 15 + [NAN, None] for i in range(14)}
    choices = {
        "data_split": ["train", "test"],
        "is_delayed": [0.0, 0.0, 1.0, 2.0, NAN, None],
        **features,
    }
    return [
        {"sample_id": i, **_pick_random_values(random, **choices)} for i in range(120)
    ]


def _generate_runs(random: Random) -> list[dict]:
    choices = {
        "model": ["rf_in", "rf_in", "RF_IN", None],
        "model_version": [1, None, None],
        "run_name": NAMES,
    }
    return [
        {"run_id": i, "started_at": NOON, **_pick_random_values(random, **choices)}
        for i in range(60)
    ]


def _generate_log_entries(random: Random) -> list[dict]:
    choices = {
        "run_id": list(range(5, 65)),
        "logged_at": [NOON, NOON + timedelta(seconds=1)],
        "kind": ["metric", "metric", "setting", "Metric"],
        "name": ["auc_roc"] * 3
        + [
            "AUC_ROC",
            "recall",
            "precision",
            "trees",
            "trees 2",
            "",
            "Ａ",
            "\U0001d400",
        ],
        "setting_value": ["50", "a=b, é", "", None],
        "metric_value": [0.5, 0.75, 0.75, 0.9, NAN, float("inf"), None],
    }
    rows = [
        {"entry_id": i, **_pick_random_values(random, **choices)} for i in range(900)
    ]
    return rows + rows[:50]
