"""Test the CLI and the Spark session helpers."""

import json
from types import SimpleNamespace

import pytest

from blocktime.cli import main
from blocktime.errors import ConfigurationError
from blocktime.session import map_concurrently, get_shared_dir


def test_job_prints_report_and_tables_are_queryable_with_sql(lake, small_data, capsys):
    target_args = ["--database", lake.database, lake.root.uri]

    assert (
        main(
            [
                "refresh",
                *target_args,
                f"{small_data}/flight_records.parquet",
                "--up-to",
                "bronze",
            ]
        )
        == 0
    )
    row_count = json.loads(capsys.readouterr().out)["built"]["bronze"]["rows"]
    assert main(["sql", *target_args, "SELECT count(*) FROM bronze_flights"]) == 0
    assert str(row_count) in capsys.readouterr().out


def test_query_infers_output_format_from_file_extension(spark, small_data, tmp_path):
    assert (
        main(
            [
                "query",
                "top_destinations",
                small_data,
                "--output",
                str(tmp_path / "top.json"),
            ]
        )
        == 0
    )
    assert spark.read.json(str(tmp_path / "top.json")).count() == 20


def test_missing_source_prints_error_and_exits_nonzero(lake, capsys):
    assert main(["ingest", lake.root.uri, f"{lake.root.uri}/absent.csv"]) == 1
    assert "Source not found" in capsys.readouterr().err


def test_cluster_session_does_not_fall_back_to_local_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
