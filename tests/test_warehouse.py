"""Tests for partition overwrites, upserts by key, and preserving data when a write fails."""

from contextlib import ExitStack

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from filinglake.schemas import QUARTER_COLUMN
from filinglake.scratch import CHECKPOINT_SETTING, materialize
from filinglake.session import SharedSettings, create_local_df
from filinglake.sources.batches import (
    next_batch_number,
    publish_view,
    read_current,
    reset_batches,
    write_batch,
)
from filinglake.sources.tables import FACT_NAMESPACE, LOAD_ID, SUBMISSIONS, Table
from filinglake.sources.warehouse import OPEN_FILES_PER_TASK, Warehouse
from tests.builders import list_data_files
from tests.comparing import rows_of

BY_QUARTER = Table(FACT_NAMESPACE, "by_quarter", (QUARTER_COLUMN,))
BY_LOAD = Table(FACT_NAMESPACE, "by_load", (QUARTER_COLUMN, LOAD_ID))
UNPARTITIONED = Table(FACT_NAMESPACE, "whole")


@pytest.fixture
def numbers(spark):
    return lambda *rows: create_local_df(spark, rows, f"n int, {QUARTER_COLUMN} string")


@pytest.fixture
def keyed(spark):
    null_padding = (None,) * 3
    return lambda *rows: create_local_df(
        spark, [row + null_padding for row in rows], SUBMISSIONS.columns
    )


def make_failing_df(spark, schema):
    """Return a DataFrame with the given schema that raises an error when evaluated."""
    error_expr = raise_error(col("id").cast("string"))
    return spark.range(1).select(
        *(error_expr.cast(f.dataType).alias(f.name) for f in schema)
    )


def test_replace_overwrites_only_specified_partitions(warehouse, numbers):
    warehouse.rebuild(BY_QUARTER, numbers((1, "2023q1"), (2, "2023q2"), (3, "2023q3")))
    q1_files = {
        file for file in list_data_files(warehouse, BY_QUARTER) if "2023q1" in file
    }
    new_df = numbers((20, "2023q2"), (40, "2023q4"))
    written_df = warehouse.replace(BY_QUARTER, new_df, ["2023q2", "2023q3", "2023q4"])
    assert rows_of(written_df) == rows_of(new_df)
    assert rows_of(warehouse.read(BY_QUARTER)) == [
        (1, "2023q1"),
        (20, "2023q2"),
        (40, "2023q4"),
    ]
    assert q1_files and q1_files <= list_data_files(warehouse, BY_QUARTER)


def test_task_can_write_more_partitions_than_open_file_limit(warehouse, numbers):
    rows = [(n, f"{1990 + n % (OPEN_FILES_PER_TASK + 5)}q1") for n in range(100)]
    assert rows_of(
        warehouse.rebuild(BY_QUARTER, numbers(*rows).coalesce(1))
    ) == rows_of(rows)


def test_shared_settings_are_restored_only_after_last_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    settings = SharedSettings({key: "7"})
    original_value = spark.conf.get(key)
    with ExitStack() as first_context:
        first_context.enter_context(settings.applied(spark))
        with settings.applied(spark):
            first_context.close()
            assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == original_value


def test_failed_replace_preserves_existing_partition(spark, warehouse, numbers):
    written_df = warehouse.rebuild(BY_QUARTER, numbers((1, "2023q1")))
    with pytest.raises(PySparkException):
        warehouse.replace(
            BY_QUARTER, make_failing_df(spark, written_df.schema), ["2023q1"]
        )
    assert rows_of(warehouse.read(BY_QUARTER)) == [(1, "2023q1")]


@pytest.mark.parametrize(
    "table", [UNPARTITIONED, BY_QUARTER], ids=lambda table: table.name
)
def test_rebuild_overwrites_table_only_on_success(spark, warehouse, numbers, table):
    written_df = warehouse.rebuild(table, numbers((1, "2023q1")))
    with pytest.raises(PySparkException):
        warehouse.rebuild(table, make_failing_df(spark, written_df.schema))
    assert rows_of(warehouse.read(table)) == [(1, "2023q1")]
    assert rows_of(warehouse.rebuild(table, numbers((2, "2023q2")))) == [(2, "2023q2")]
    assert rows_of(warehouse.rebuild(table, numbers())) == []


def test_failed_initial_build_does_not_create_table(spark, warehouse, numbers):
    df = numbers((1, "2023q1"))
    with pytest.raises(PySparkException):
        warehouse.rebuild(UNPARTITIONED, df.union(make_failing_df(spark, df.schema)))
    assert not warehouse.exists(UNPARTITIONED)
    assert rows_of(warehouse.rebuild(UNPARTITIONED, df)) == [(1, "2023q1")]


def test_read_quarter_lists_only_requested_partition(warehouse, numbers):
    warehouse.rebuild(BY_QUARTER, numbers((1, "2023q1"), (2, "2023q2")))
    quarter_df = warehouse.read_quarter(BY_QUARTER, 2023, 2)
    assert rows_of(quarter_df) == [(2, "2023q2")]
    assert all("2023q2" in file for file in quarter_df.inputFiles())
    missing_quarter_df = warehouse.read_quarter(BY_QUARTER, 1999, 1)
    assert (
        missing_quarter_df.isEmpty()
        and missing_quarter_df.columns == quarter_df.columns
    )


def test_partition_values_round_trip_as_strings(warehouse, numbers):
    rows = [(1, "007"), (2, "a/b=c: 100% {x}*"), (3, "Ünï +")]
    written_df = warehouse.replace(
        BY_QUARTER, numbers(*rows), [partition for _, partition in rows]
    )
    assert rows_of(written_df) == rows


def test_add_load_overwrites_same_load_id_and_replace_overwrites_all_loads(
    warehouse, numbers
):
    for n, load_id in [(1, "first"), (2, "second"), (3, "second")]:
        assert warehouse.add_load(BY_LOAD, numbers((n, "2023q1")), load_id).count() == 1
    assert rows_of(warehouse.read(BY_LOAD).select("n")) == [(1,), (3,)]
    full_load_df = numbers((4, "2023q1")).withColumn(LOAD_ID, lit("whole"))
    assert rows_of(
        warehouse.replace(BY_LOAD, full_load_df, ["2023q1"]).select("n")
    ) == [(4,)]


def test_empty_table_preserves_schema(spark, warehouse, numbers):
    warehouse.rebuild(BY_QUARTER, numbers())
    assert Warehouse(spark, warehouse.root).read(BY_QUARTER).columns == [
        "n",
        QUARTER_COLUMN,
    ]


def test_catalog_rejects_database_owned_by_another_warehouse(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), "rivals_").catalog.database(FACT_NAMESPACE)
    with pytest.raises(ValueError, match="another catalog prefix"):
        Warehouse(spark, str(tmp_path / "other"), "rivals_").catalog.database(
            FACT_NAMESPACE
        )


def test_materialize_writes_to_checkpoint_directory(spark, numbers):
    files = materialize(numbers((1, "2023q1")), "example").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def current(warehouse) -> list[tuple]:
    return rows_of(read_current(warehouse, SUBMISSIONS).select("adsh", "cik"))


def test_read_current_and_sql_view_return_latest_batch_per_key(spark, warehouse, keyed):
    assert current(warehouse) == []
    reset_batches(warehouse, SUBMISSIONS, keyed(("a", 1), ("b", 2)))
    for batch_number, cik in [(9, 3), (10, 4), (10, None)]:
        write_batch(warehouse, SUBMISSIONS, keyed(("a", cik)), batch_number)
    publish_view(warehouse, SUBMISSIONS)
    view_df = spark.sql(f"SELECT adsh, cik FROM {warehouse.catalog.name(SUBMISSIONS)}")
    assert rows_of(view_df) == current(warehouse) == [("a", None), ("b", 2)]
    assert spark.read.parquet(warehouse.path(SUBMISSIONS.batches)).count() == 4

    reset_batches(warehouse, SUBMISSIONS, keyed(("c", 5)))
    assert current(warehouse) == [("c", 5)]


def test_failed_batch_leaves_table_unchanged(spark, warehouse, keyed):
    written_df = reset_batches(warehouse, SUBMISSIONS, keyed(("a", 1)))
    with pytest.raises(PySparkException):
        write_batch(
            warehouse, SUBMISSIONS, make_failing_df(spark, written_df.schema), 1
        )
    write_batch(
        warehouse,
        SUBMISSIONS,
        keyed(("b", 2)),
        next_batch_number(warehouse, SUBMISSIONS),
    )
    assert current(warehouse) == [("a", 1), ("b", 2)]
