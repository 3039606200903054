"""Helpers for comparing Spark results with DuckDB, brute-force references and each other, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

INPUT_TABLES = (
    "flight_records",
    "flight_csv_lines",
    "api_responses",
    "lookup_requests",
    "flight_scores",
    "prepared_samples",
    "training_runs",
    "training_run_log",
)

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    cursor = connect(data_dir).cursor()
    expected = cursor.sql(query)
    assert actual_df.dtypes == [
        (name, _to_spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets. Doubles are compared with a tolerance, and NaN equals NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def roc_auc(
    scored_df: DataFrame, probability_col: str, label_col: str = "label"
) -> float:
    """Compute ROC AUC over the labeled rows from the ranks of the positive examples."""
    labeled_pdf = (
        scored_df.select(label_col, probability_col).dropna().toPandas().astype(float)
    )
    positive_ranks = labeled_pdf[probability_col].rank()[labeled_pdf[label_col] == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labeled_pdf) - len(positive_ranks)
    )


def brute_force_alternatives(flight: Row, flights: Sequence[Row]) -> list[str]:
    """Return the top alternatives for a served flight by comparing it with every other flight."""
    bonus = {"Low": 20, "Medium": 10, "High": 0}
    candidates = sorted(
        (
            other.delay_prob - flight.delay_prob - bonus[other.risk_level],
            other.airline_code,
            other.fl_number,
        )
        for other in (flights if flight.risk_level == "High" else [])
        if other.flight_date == flight.flight_date
        and (other.origin, other.destination) == (flight.origin, flight.destination)
        and other.delay_prob < flight.delay_prob - 10
    )
    return [
        f"{airline} {flight_number}" for _, airline, flight_number in candidates[:5]
    ]


def _to_spark_type(duckdb_type: str) -> str:
    dtype = duckdb_type.lower().replace(" ", "")
    return (
        f"array<{_to_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPES.get(dtype, dtype)
    )


def _sort_key(value: object) -> str:
    if isinstance(value, (list, tuple)):
        return "|".join(map(_sort_key, value))
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _values_match(one: object, other: object) -> bool:
    if one == other:
        return True
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return False
