"""Tests for building, resuming and merging the flight history medallion layers."""

from datetime import timedelta

import pytest

from blocktime.errors import MissingSourceError
from blocktime.plans import tables
from blocktime.plans.bronze import build_bronze, ingest_deliveries
from blocktime.plans.medallion import reconcile_layers, refresh_history
from blocktime.plans.silver import build_silver, merge_deliveries, get_or_build_history
from blocktime.schemas import DELIVERY_LINE, FLIGHT_RECORD
from blocktime.session import clone_session
from blocktime.sources.formats import write_source
from blocktime.sources.lake import Lake
from tests.builders import (
    NAN,
    NOON,
    make_csv_line,
    make_delivery_line,
    make_df,
    make_record,
)
from tests.comparison import assert_same_rows

RECORDS = [
    make_record(arr_delay=20.0),
    make_record(arr_delay=20.0),
    make_record(fl_number=2),
    make_record(fl_number=3, arr_delay=None),
    make_record(fl_number=4, arr_delay=NAN),
    make_record(fl_number=5, arr_delay=30.0, distance=NAN),
    make_record(fl_date="2020-05-01", arr_delay=15.0),
    make_record(fl_date="n/a"),
]


@pytest.fixture
def source(spark, tmp_path):
    path = str(tmp_path / "records.csv")
    write_source(make_df(spark, FLIGHT_RECORD, RECORDS).coalesce(1), path)
    return path


def test_ingest_deliveries_is_idempotent_and_counts_every_line(lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Synthetic deliveries: the first has a truncated line, and the second has a data row instead of a header.
    (landing_dir / "a.csv").write_text(
        "\n".join(
            ["FL_DATE,AIRLINE", make_csv_line(), "", '"cut, off', "#" + make_csv_line()]
        )
    )
    (landing_dir / "b.csv").write_text(
        "\r\n".join(
            [make_csv_line(fl_number=8), make_csv_line(fl_number=9, fl_date=' "x", y ')]
        )
    )

    for _ in range(2):
        metrics = ingest_deliveries(lake, str(landing_dir))
        assert metrics == {
            "lines": 7,
            "good_lines": 3,
            "bad_lines": 1,
            "skipped_lines": 3,
        }
    bronze_rows = lake.read(tables.BRONZE).select("fl_number", "fl_date").collect()
    assert_same_rows(
        bronze_rows, [(1, "2022-03-15"), (1, "#2022-03-15"), (9, ' "x", y ')]
    )
    assert lake.read(tables.BAD_LINES).collect() == [("a.csv", '"cut, off')]


@pytest.mark.parametrize("split_bytes", ["128m", "200"])
def test_ingest_skips_blank_header_and_rejects_whitespace_only_lines(
    spark, tmp_path, split_bytes
):
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": split_bytes})
    lake = Lake(session, str(tmp_path / "lake"), f"split_{split_bytes}")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, header in {"blank.csv": "", "spaces.csv": "  "}.items():
        (landing_dir / name).write_text(
            "\n".join([header, *[make_csv_line()] * 5, "   ", ""]) + "\n"
        )

    assert ingest_deliveries(lake, str(landing_dir)) == {
        "lines": 16,
        "good_lines": 10,
        "bad_lines": 2,
        "skipped_lines": 4,
    }
    assert_same_rows(
        lake.read(tables.BAD_LINES).collect(),
        [("blank.csv", "   "), ("spaces.csv", "   ")],
    )


def test_malformed_source_does_not_corrupt_bronze_table(lake, source, tmp_path):
    refresh_history(lake, source, up_to="bronze")
    # Synthetic source files, deliberately truncated.
    (tmp_path / "broken.json").write_text('{"fl_date": "2022-')
    (tmp_path / "broken.csv").write_text(
        "\n".join(["header", make_csv_line(), make_csv_line()[:20]])
    )

    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        refresh_history(lake, str(tmp_path / "broken.json"), up_to="bronze")
    assert lake.read(tables.BRONZE).count() == len(RECORDS)
    metrics = refresh_history(lake, str(tmp_path / "broken.csv"), up_to="bronze")[
        "built"
    ]["bronze"]
    assert (
        metrics["good_lines"],
        metrics["bad_lines"],
        lake.read(tables.BRONZE).count(),
    ) == (1, 1, 1)


def test_jobs_raise_on_missing_input(lake, tmp_path):
    with pytest.raises(MissingSourceError):
        ingest_deliveries(lake, str(tmp_path / "absent"))
    with pytest.raises(MissingSourceError, match=tables.SILVER):
        merge_deliveries(lake, make_df(lake.spark, DELIVERY_LINE, []))


def test_interrupted_refresh_resumes_from_incomplete_layer(lake, source):
    silver_metrics = refresh_history(lake, source, up_to="silver")["built"]["silver"]
    (lake.folder(tables.GOLD) / "part-0.parquet").create_text("cut off")
    built_layers = refresh_history(lake, source)["built"]

    assert (
        silver_metrics["rows_in"],
        silver_metrics["rows_with_date"],
        silver_metrics["rows"],
    ) == (8, 7, 6)
    missing_counts = {
        name: count for name, count in silver_metrics["missing_values"].items() if count
    }
    assert missing_counts == {"arrival_delay": 2, "distance": 1}
    dropped_counts = {"dropped_unknown_outcome": 2, "dropped_nan_feature": 1}
    assert built_layers == {
        "gold": {
            "rows": 3,
            "on_time": 1,
            "delayed": 2,
            **dropped_counts,
            "vector_size": 26,
        }
    }
    expected = [("bronze", 8, 8, 0, 4), ("silver", 8, 6, 2, 3), ("gold", 6, 3, 3, 2)]
    assert_same_rows(reconcile_layers(lake, source).collect(), expected)


def test_refresh_rebuilds_only_stale_layers(lake, source):
    def refresh_layers(**options):
        return list(refresh_history(lake, source, **options)["built"])

    assert refresh_layers() == ["bronze", "silver", "gold"]
    assert refresh_layers() == []
    merge_deliveries(
        lake,
        make_df(
            lake.spark,
            DELIVERY_LINE,
            [make_delivery_line(1, make_csv_line(fl_number=77))],
        ),
    )
    assert refresh_layers() == ["gold"]
    assert refresh_layers(excluded_year=None) == ["silver", "gold"]


def test_older_delivery_does_not_overwrite_newer_delivery(lake):
    build_silver(lake, make_df(lake.spark, FLIGHT_RECORD, RECORDS[:3]))
    newer = make_delivery_line(1, make_csv_line(airline_code=" au", arr_delay=40.0))
    older = make_delivery_line(
        2, make_csv_line(arr_delay=30.0), arrived_at=NOON - timedelta(days=1)
    )

    for line in (newer, older, newer):
        merge_deliveries(lake, make_df(lake.spark, DELIVERY_LINE, [line]))
        silver_df = lake.read(tables.SILVER).select(
            "fl_number", "arrival_delay", "line_id"
        )
        assert_same_rows(silver_df.collect(), [(1, 40.0, 1), (2, 0.0, None)])


def test_route_stats_refresh_when_silver_changes(lake):
    for miles in (700.0, 900.0):
        build_silver(
            lake, make_df(lake.spark, FLIGHT_RECORD, [make_record(distance=miles)])
        )
        assert get_or_build_history(lake).routes.rows.first().avg_distance == miles


def test_empty_input_builds_empty_layers(lake):
    build_bronze(lake, make_df(lake.spark, FLIGHT_RECORD, []))
    built_layers = refresh_history(lake, None)["built"]
    assert (
        built_layers["silver"]["rows"],
        built_layers["gold"]["rows"],
        built_layers["gold"]["vector_size"],
    ) == (0, 0, 0)
