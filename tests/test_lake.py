"""Tests for table overwrites, appends and upserts, including recovery from interrupted writes."""

import shutil
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from blocktime.errors import SchemaMismatchError, MissingSourceError, VerificationError
from blocktime.plans.upsert import MergeOnReadTable, upsert
from blocktime.session import create_local_dataframe, clone_session
from blocktime.sources.files import Location
from blocktime.sources.lake import Lake
from tests.comparison import assert_same_rows


def make_flights_df(lake, *rows):
    return create_local_dataframe(
        lake.spark, rows, "month int, flight string, version int"
    )


def merge(lake, *rows):
    upsert(
        lake,
        "flights",
        make_flights_df(lake, *rows),
        ["month", "flight"],
        ["version"],
        ["month"],
    )


def local_folder(lake, table) -> Path:
    return Path(urlparse(lake.folder(table).uri).path)


def reopen_lake(lake) -> Lake:
    """Reopen the lake under another database to simulate a process that does not share this catalog."""
    return Lake(lake.spark, lake.root.uri, f"{lake.database}_next")


def test_glob_handles_special_characters_and_no_matches(spark, tmp_path):
    names = ["a, b", "day=1", "two\nlines", "é"]
    for name in names:
        (tmp_path / name).touch()
    folder = Location(spark, str(tmp_path))

    assert sorted(entry.name for entry in (folder / "*").matches()) == names
    assert (folder / "absent").matches() == (folder / "absent*").matches() == []


def test_overwrite_replaces_partial_write(lake):
    local_folder(lake, "flights").mkdir(parents=True)
    (local_folder(lake, "flights") / "part-0.parquet").write_text("cut off")
    assert not lake.exists("flights")

    assert lake.overwrite(
        "flights", make_flights_df(lake, (1, "a", 1)), partition_by=["month"]
    ) == {"rows": 1}
    assert lake.read("flights").collect() == [(1, "a", 1)]
    assert lake.spark.sql(f"SELECT flight FROM {lake.database}.flights").collect() == [
        ("a",)
    ]


@pytest.mark.parametrize("rows", [[], [(1, "a", 1), (None, None, None)]])
def test_unregistered_table_is_read_from_its_folder(lake, rows):
    lake.overwrite("flights", make_flights_df(lake, *rows), partition_by=["month"])
    stored_df = reopen_lake(lake).read("flights")

    assert stored_df.dtypes == make_flights_df(lake).dtypes
    assert_same_rows(stored_df.collect(), rows)


def test_root_path_supports_spaces_and_quotes(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "pilot's lake"), "lake_with_quote")
    lake.overwrite("plain", make_flights_df(lake, (1, "a", 1)))
    lake.append("batched", make_flights_df(lake, (1, "a", 1)), "one")
    merge(lake, (1, "a", 1))

    assert [lake.read(table).count() for table in lake.tables()] == [1, 1, 1]


def test_missing_table_error_includes_table_name(lake):
    with pytest.raises(MissingSourceError, match="flights"):
        lake.read("flights")


def test_rejects_path_traversal_in_table_name_and_batch_id(lake):
    with pytest.raises(ValueError):
        lake.overwrite("../elsewhere", make_flights_df(lake))
    with pytest.raises(ValueError):
        lake.append("flights", make_flights_df(lake), "a/../..")


def test_verify_detects_row_count_and_schema_mismatches(lake):
    df = make_flights_df(lake, (1, "a", 1))
    lake.overwrite("flights", df)

    lake.verify("flights", 1, df.schema)
    with pytest.raises(VerificationError, match="holds 1 rows"):
        lake.verify("flights", 2, df.schema)
    with pytest.raises(VerificationError, match="columns"):
        lake.verify("flights", 1, df.drop("version").schema)


def test_append_replaces_batch_with_same_id(lake):
    lake.append("flights", make_flights_df(lake, (1, "a", 1)), "one")
    snapshot_df = lake.read_folder("flights")
    assert lake.read("flights").count() == 1
    for attempt in ("first try", "second try"):
        lake.append("flights", make_flights_df(lake, (1, attempt, 1)), "two")
        assert_same_rows(lake.read("flights").collect(), [(1, "a", 1), (1, attempt, 1)])

    assert snapshot_df.count() == 1


def test_read_skips_uncommitted_batch(lake):
    for batch_id in ("whole", "stopped"):
        lake.append("flights", make_flights_df(lake, (1, batch_id, 1)), batch_id)
    (local_folder(lake, "flights") / "batch_id=stopped" / "_SUCCESS").unlink()

    reopened_lake = reopen_lake(lake)
    assert not reopened_lake.has_batch("flights", "stopped")
    assert reopened_lake.read("flights").collect() == [(1, "whole", 1)]


def test_append_rejects_mismatched_schema_or_partition_layout(lake):
    lake.append("flights", make_flights_df(lake, (1, "a", 1)), "one")
    make_flights_df(lake, (1, "a", 1)).write.parquet(lake.folder("foreign").uri)

    with pytest.raises(SchemaMismatchError, match="version"):
        lake.append("flights", make_flights_df(lake).drop("version"), "two")
    with pytest.raises(SchemaMismatchError, match="not batches"):
        lake.append("foreign", make_flights_df(lake), "one")


def test_append_replaces_stale_catalog_entry(lake, tmp_path):
    Lake(lake.spark, str(tmp_path / "older"), lake.database).overwrite(
        "flights", lake.spark.range(3)
    )
    lake.append("flights", make_flights_df(lake, (1, "a", 1)), "one")
    assert lake.read("flights").collect() == [(1, "a", 1)]


def test_lakes_that_share_a_database_read_their_own_rows(lake, tmp_path):
    other_lake = Lake(lake.spark, str(tmp_path / "other"), lake.database)
    lake.append("flights", make_flights_df(lake, (1, "mine", 1)), "one")
    other_lake.append("flights", make_flights_df(lake, (1, "theirs", 1)), "one")

    assert (
        lake.read("flights").first().flight,
        other_lake.read("flights").first().flight,
    ) == ("mine", "theirs")


def test_drop_deletes_only_folders_created_by_current_run(lake):
    lake.overwrite("flights", make_flights_df(lake, (1, "a", 1)))

    assert not reopen_lake(lake).drop("flights")
    assert lake.spark.read.parquet(lake.folder("flights").uri).count() == 1
    assert lake.drop("flights")
    assert not lake.is_registered("flights")


def test_drop_in_later_run_soft_deletes_table_and_allows_new_schema(lake):
    lake.append("flights", make_flights_df(lake, (1, "a", 1)), "old")
    reopened_lake = reopen_lake(lake)
    reopened_lake.drop("flights")

    assert reopened_lake.tables() == [] and not reopened_lake.exists("flights")
    reopened_lake.append("flights", lake.spark.range(2), "new")
    assert_same_rows(reopened_lake.read("flights").collect(), [(0,), (1,)])
    assert list(local_folder(lake, "flights").glob("batch_id=old/*.parquet"))


def test_overwrite_preserves_table_on_failure_and_can_read_from_target(lake):
    lake.overwrite(
        "flights", make_flights_df(lake, (1, "a", 1)), partition_by=["month"]
    )

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        lake.overwrite("flights", lake.spark.range(3).selectExpr("1 / id AS ratio"))
    assert lake.overwrite(
        "flights", lake.read("flights").selectExpr("version + 1 AS next")
    ) == {"rows": 1}
    assert lake.read("flights").collect() == [(2,)]
    assert (lake.root / ".staged/*").matches() == []


def test_day_partitioned_batch_is_fully_replaced_and_supports_start_date_filter(lake):
    def make_timestamps_df(*days):
        return create_local_dataframe(
            lake.spark,
            [(day and datetime(2024, 8, day, 23),) for day in days],
            "at timestamp_ntz",
        )

    for batch_id, days in [
        ("one", (1, 2)),
        ("none", ()),
        ("two", (2,)),
        ("one", (3, None)),
    ]:
        lake.append("scores", make_timestamps_df(*days), batch_id, day_of="at")
    for stored_df in (lake.read("scores"), reopen_lake(lake).read("scores")):
        assert_same_rows(stored_df.collect(), make_timestamps_df(2, 3, None).collect())
    assert (
        lake.read_batches("scores", ["one", "two"], from_day=date(2024, 8, 3)).collect()
        == make_timestamps_df(3).collect()
    )


def test_append_writes_one_file_per_small_partition_and_splits_large_partitions(lake):
    session = clone_session(
        lake.spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    )
    lake = Lake(session, lake.root.uri, lake.database)

    def append_and_count_files(batch_id, row_count, day_expr):
        timestamp_expr = f"make_timestamp_ntz(2024, 8, {day_expr}, 0, 0, 0) AS at"
        df = session.range(row_count, numPartitions=8).selectExpr(
            "xxhash64(id) AS score", timestamp_expr
        )
        assert lake.append("scores", df, batch_id, day_of="at") == {"rows": row_count}
        partition_folders = local_folder(lake, "scores").glob(
            f"batch_id={batch_id}/stored_day=*"
        )
        return [len(list(folder.glob("*.parquet"))) for folder in partition_folders]

    assert append_and_count_files("spread", 240, "1 + id % 3") == [1, 1, 1]
    assert append_and_count_files("busy", 200_000, "4")[0] > 1


def test_day_partitioned_batch_empty_at_runtime_is_counted_and_committed(lake):
    empty_df = (
        lake.spark.range(100)
        .filter("id * id = 2")
        .selectExpr("make_timestamp_ntz(2024, 8, 1, 0, 0, 0) AS at")
    )

    assert lake.append("scores", empty_df, "quiet", day_of="at") == {"rows": 0}
    assert lake.has_batch("scores", "quiet") and lake.read("scores").collect() == []


def test_merge_on_read_defers_rewrites_and_compacts_only_changed_partitions(lake):
    def make_versions_df(*rows):
        dated_rows = [(date(2024, 8, day), version) for day, version in rows]
        return create_local_dataframe(lake.spark, dated_rows, "flown date, version int")

    def list_base_files():
        return set(local_folder(lake, "flights").glob("day=*/*.parquet"))

    table = MergeOnReadTable(
        lake, "flights", ["flown"], ["version"], "flown", fold_after=2
    )
    table.offer(make_versions_df((1, 5), (2, 5), (3, 5)), "first")
    table.fold()
    files_before = list_base_files()
    expected = make_versions_df((1, 5), (2, 6), (3, 5)).collect()

    table.offer(make_versions_df((2, 6)), "second")
    assert list_base_files() == files_before and lake.read(table.changes).count() == 1
    assert_same_rows(table.read().drop("day").collect(), expected)

    reopened_table = replace(table, lake=reopen_lake(lake))
    reopened_table.offer(make_versions_df((1, 4), (3, 5)), "late")
    assert {file.parent.name for file in list_base_files() ^ files_before} == {
        "day=2024-08-02"
    }
    assert reopened_table.lake.batches(table.changes) == []
    assert_same_rows(
        reopened_table.lake.read("flights").drop("day").collect(), expected
    )


def test_upsert_keeps_latest_version_and_preserves_unmatched_duplicates(lake):
    existing_rows = [
        (1, "a", None),
        (1, "a", None),
        (1, "b", None),
        (1, "b", None),
        (1, None, 1),
        (1, "c", 5),
        (2, "d", 1),
    ]
    lake.overwrite(
        "flights", make_flights_df(lake, *existing_rows), partition_by=["month"]
    )
    untouched_files = set((local_folder(lake, "flights") / "month=2").iterdir())

    for _ in range(2):
        merge(lake, (1, "a", 1), (1, "a", 2), (1, None, 2), (1, "c", 4), (3, "e", 1))
        expected = [
            (1, "a", 2),
            (1, "b", None),
            (1, "b", None),
            (1, None, 2),
            (1, "c", 5),
            (2, "d", 1),
            (3, "e", 1),
        ]
        assert_same_rows(lake.read("flights").collect(), expected)
    assert set((local_folder(lake, "flights") / "month=2").iterdir()) == untouched_files


def test_upsert_recovers_from_interrupted_partition_swap_without_data_loss(
    lake, monkeypatch
):
    merge(lake, (1, "kept", 1), (1, "changed", 1))

    def fail_during_swap(*_):
        shutil.rmtree(local_folder(lake, "flights") / "month=1")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Lake, "_apply", fail_during_swap)
        merge(lake, (1, "changed", 2))

    reopened_lake = reopen_lake(lake)
    merge(reopened_lake, (1, "changed", 2))
    merge(reopened_lake, (1, "changed", 3))
    merge(reopened_lake)
    assert_same_rows(
        reopened_lake.read("flights").collect(), [(1, "kept", 1), (1, "changed", 3)]
    )
