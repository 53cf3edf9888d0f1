"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error

from tests.builders import day, frame
from tests.compare import values
from tests.stops import list_data_files, stop_while_publishing
from tickerlake.session import default_settings, run_concurrently
from tickerlake.sources.partitioning import Buckets, Partitioning, month_partitions
from tickerlake.sources.scratch import (
    materialize,
    new_scratch_location,
    temporary_scratch,
)
from tickerlake.sources.table import BUCKET_FACTOR_KEY, Table

SCHEMA = "name string, day date, amount int"
KEYS = ("name", "day")
JANUARY = day("2025-01-15")
FEBRUARY = day("2025-02-15")
MARCH = day("2025-03-15")
INITIAL_ROWS = [
    ("a", JANUARY, 1),
    ("b", FEBRUARY, 2),
    ("c", FEBRUARY, 3),
    (None, None, 4),
]


def rows(spark, *records):
    columns = ("name", "day", "amount")
    return frame(
        spark, SCHEMA, [dict(zip(columns, row, strict=True)) for row in records]
    )


def read_table_rows(table):
    return values(table.read(), "name", "day", "amount")


@pytest.fixture
def table(spark, tmp_path, request):
    file_format = getattr(request, "param", "parquet")
    by_month = Partitioning.by_month("day")
    target_table = Table(
        spark, str(tmp_path / "table"), SCHEMA, by_month, ("name",), file_format
    )
    assert read_table_rows(target_table) == []
    target_table.overwrite(rows(spark, *INITIAL_ROWS))
    return target_table


def test_overwrite_drops_partitions_missing_from_input(spark, table):
    table.overwrite(rows(spark, INITIAL_ROWS[1]))
    assert read_table_rows(table) == [INITIAL_ROWS[1]]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = list_data_files(table.location)
    table.upsert(rows(spark, ("b", FEBRUARY, 20), (None, None, 40), ("d", MARCH, 5)))
    assert [amount for *_, amount in read_table_rows(table)] == [1, 20, 3, 5, 40]
    unchanged_files = files_before & list_data_files(table.location)
    assert {Path(path).parent.name for path in unchanged_files} == {
        "partition_month=2025-01-01"
    }


@pytest.mark.parametrize("table", ["parquet", "json", "orc"], indirect=True)
def test_upsert_removes_moved_row_from_old_partition(spark, table):
    table.upsert(rows(spark, ("a", MARCH, 1), (None, MARCH, 4)))
    assert read_table_rows(table) == [
        ("a", MARCH, 1),
        *INITIAL_ROWS[1:3],
        (None, MARCH, 4),
    ]


def test_insert_missing_skips_existing_keys_without_rewriting_files(spark, table):
    files_before = list_data_files(table.location)
    table.insert_missing(rows(spark, *INITIAL_ROWS, *[("d", FEBRUARY, 5)] * 2))
    assert [amount for *_, amount in read_table_rows(table)] == [1, 2, 3, 5, 4]
    assert files_before < list_data_files(table.location)


def test_append_ignores_uncommitted_files_from_failed_append(spark, table):
    new_df = rows(spark, ("d", FEBRUARY, 5))
    orphaned_task_dir = f"{table.location}/_temporary/0/task_202501010000_0001_m_000000"
    new_df.write.parquet(f"{orphaned_task_dir}/partition_month=2025-02-01")
    table.insert_missing(new_df)
    assert [amount for *_, amount in read_table_rows(table)] == [1, 2, 3, 5, 4]


def test_failed_rewrite_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="bad edit"):
        table.rewrite(lambda df: df.filter(raise_error("bad edit").isNull()))
    assert read_table_rows(table) == INITIAL_ROWS


def test_interrupted_rewrite_is_fully_readable_and_completed_by_next_write(
    spark, table
):
    with stop_while_publishing():
        table.upsert(rows(spark, ("b", FEBRUARY, 20)))
    assert [amount for *_, amount in read_table_rows(table)] == [1, 20, 3, 4]
    table.append(rows(spark, ("d", FEBRUARY, 5)))
    assert values(spark.read.parquet(table.location), "amount") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (20,),
    ]


def test_upsert_computed_skips_partition_lookup(spark, tmp_path, monkeypatch):
    table = Table(
        spark, str(tmp_path / "t"), SCHEMA, Partitioning.by_month("day"), KEYS
    )
    table.overwrite(rows(spark, *INITIAL_ROWS))
    files_before = list_data_files(table.location)
    monkeypatch.setattr(
        Table, "partitions_of", Mock(side_effect=AssertionError("read again"))
    )
    key_exists = col("amount") >= 20
    assert table.upsert_computed(rows(spark), key_exists).isEmpty()
    assert list_data_files(table.location) == files_before
    changes_df = rows(spark, ("b", FEBRUARY, 20), (None, None, 40), ("d", JANUARY, 5))
    table.upsert_computed(changes_df, key_exists)
    assert [amount for *_, amount in read_table_rows(table)] == [1, 20, 3, 5, 40]
    unchanged_files = files_before & list_data_files(table.location)
    assert {Path(path).parent.name for path in unchanged_files} == {
        "partition_month=2025-01-01"
    }


def test_upsert_changed_updates_unpartitioned_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), SCHEMA, keys=KEYS)
    table.overwrite(rows(spark, *INITIAL_ROWS))
    table.upsert_changed(rows(spark, INITIAL_ROWS[0], *[(None, None, 40)] * 2))
    assert [amount for *_, amount in read_table_rows(table)] == [1, 2, 3, 40]


def test_completed_rewrite_removes_staging_files(spark, table):
    table.upsert(rows(spark, ("b", FEBRUARY, 20)))
    assert not list_data_files(f"{table.location}_staging")


def test_table_preserves_bucket_count_and_rewrites_only_changed_bucket(spark, tmp_path):
    def open_bucketed_table():
        by_month = Partitioning.by_month("day")
        return Table(
            spark,
            str(tmp_path / "t"),
            SCHEMA,
            by_month,
            KEYS,
            buckets=Buckets("name", 2),
        )

    seed_rows = [(f"name{i}", JANUARY, i) for i in range(60)] + [INITIAL_ROWS[-1]]
    with default_settings(spark, {BUCKET_FACTOR_KEY: "3"}):
        open_bucketed_table().overwrite(rows(spark, *seed_rows))
    files_before = list_data_files(tmp_path)
    assert len(files_before) == 6 + 1
    open_bucketed_table().upsert_changed(rows(spark, *seed_rows))
    assert list_data_files(tmp_path) == files_before
    open_bucketed_table().upsert_changed(
        rows(spark, *seed_rows[1:], ("name0", JANUARY, 99), ("new", None, 7))
    )
    assert len(files_before - list_data_files(tmp_path)) == 1
    amounts = [amount for *_, amount in read_table_rows(open_bucketed_table())]
    assert sorted(amounts) == sorted([*range(1, 60), 4, 7, 99])


def test_read_existing_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "absent"), SCHEMA).read_existing()


def test_month_partitions_include_start_and_end_months():
    months = month_partitions(day("2024-12-31"), day("2025-02-01"))
    assert months == ["2024-12-01", "2025-01-01", "2025-02-01"]


def test_temporary_scratch_removes_only_its_own_tables(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_df = materialize(spark.range(3))
    files_before = list_data_files(checkpoint_dir)
    with temporary_scratch(spark):
        run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert list_data_files(checkpoint_dir) > files_before
    assert list_data_files(checkpoint_dir) == files_before
    assert existing_df.count() == 3


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "3"}):
        with default_settings(spark, {unset_key: "3"}):
            assert spark.conf.get(configured_key) == "8"
        assert spark.conf.get(unset_key) == "3"
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "0")
