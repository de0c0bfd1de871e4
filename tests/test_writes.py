"""Tests that write tasks stream rows to output files without buffering or sorting them."""

from collections.abc import Callable
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct, substring_index

from filinglake.queries import loading, maintenance, models
from filinglake.schemas import QUARTER_COLUMN
from filinglake.session import session_settings
from filinglake.sources.tables import TYPED
from filinglake.sources.warehouse import (
    CURRENT,
    EDITION,
    OPEN_FILES_PER_TASK,
    Warehouse,
)
from tests.builders import make_arrow_table, write_dataset
from tests.comparing import rows_of

MAX_AMOUNT = Decimal("9" * 24 + ".9999")


@pytest.fixture
def writes(spark) -> Callable[[], list[str]]:
    """Return a function that lists the physical plans of the writes run so far in the test."""

    def get_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        java_executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        executions = (
            java_executions.apply(index) for index in range(java_executions.size())
        )
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    baseline_id = max(get_plans(), default=-1)
    return lambda: [
        plan
        for n, plan in get_plans().items()
        if n > baseline_id and "WriteFiles" in plan
    ]


@pytest.fixture
def releases(tmp_path) -> str:
    base_rows = [
        {"adsh": "A", "value": n, QUARTER_COLUMN: f"2023q{3 + n % 2}"} for n in range(4)
    ]
    raw_rows = [
        {"adsh": "B", "value": "7", QUARTER_COLUMN: quarter}
        for quarter in ("2024q1", "2023q4")
    ]
    return write_dataset(tmp_path, {"base_num": base_rows, "raw_num": raw_rows})


def test_quarter_reload_writes_without_sorting(spark, releases, writes):
    assert rows_of(maintenance.quarter_reload(spark, releases)) == [
        ("2023q3", "kept", 2, 1, 2),
        ("2023q4", "replaced", 1, 1, 7),
        ("2024q1", "added", 1, 1, 7),
    ]
    assert writes() and not any("Sort" in plan for plan in writes())


def test_quarter_scan_writes_partitions_without_sorting(spark, releases, writes):
    quarter_df = loading.quarter_scan(spark, releases)
    assert rows_of(quarter_df.select("value", QUARTER_COLUMN)) == [
        (1, "2023q4"),
        (3, "2023q4"),
    ]
    assert writes() and not any("Sort" in plan for plan in writes())


@pytest.fixture
def statements(tmp_path) -> str:
    line_items = [
        ("A", "BS", "Cash", MAX_AMOUNT),
        ("A", "IS", "Sales", 2),
        ("B", "BS", "Debt", 3),
    ]
    num = [
        {"adsh": adsh, "tag": tag, "value": value} for adsh, _, tag, value in line_items
    ]
    pre = [
        {"adsh": adsh, "tag": tag, "stmt": stmt} for adsh, stmt, tag, _ in line_items
    ]
    return write_dataset(tmp_path, {"base_num": num, "base_pre": pre})


def test_new_wide_mart_is_written_without_partition_column(spark, statements, writes):
    assert rows_of(models.statements_wide(spark, statements)) == [
        ("A", "Cash", MAX_AMOUNT, "Sales", 2, None, None),
        ("B", "Debt", 3, None, None, None, None),
    ]
    (plan,) = [plan for plan in writes() if "cashflow_value" in plan]
    assert f"{CURRENT} AS {EDITION}" not in plan


def test_wide_mart_has_statistics_only_for_adsh_and_filters_on_any_column(
    spark, statements
):
    mart = models.statements_wide(spark, statements)
    footers = [pq.read_metadata(urlparse(file).path) for file in mart.inputFiles()]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    column_chunks = [
        group.column(n) for group in row_groups for n in range(group.num_columns)
    ]
    assert {chunk.path_in_schema for chunk in column_chunks if chunk.is_stats_set} == {
        "adsh"
    }
    assert {chunk.compression for chunk in column_chunks} == {"ZSTD"}
    predicates = (
        "balance_sheet_tag = 'Debt'",
        "balance_sheet_value < 4",
        "income_stmt_tag IS NULL",
    )
    for predicate in predicates:
        assert rows_of(mart.filter(predicate).select("adsh")) == [("B",)]


def measure_max_files_per_task(
    warehouse: Warehouse, input_dir: Path, n_files: int, split_size: str
) -> int:
    """Rebuild a table from generated files and return the maximum number of input files per task.

    Each file contains more quarters than a task's open file limit. The configured open cost makes
    Spark count each file as 8 MiB when planning input splits.
    """
    quarters = [f"{1950 + n}q1" for n in range(OPEN_FILES_PER_TASK + 1)]
    for n in range(n_files):
        arrow_table = make_arrow_table(
            "base_num",
            [{"adsh": str(n), QUARTER_COLUMN: quarter} for quarter in quarters],
        )
        pq.write_table(arrow_table, input_dir / f"{n}.parquet")
    spark = warehouse.spark
    key = "spark.sql.files.maxPartitionBytes"
    settings = {
        "spark.sql.files.openCostInBytes": "8m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(spark, {**settings, key: split_size}):
        written_df = warehouse.rebuild(TYPED["num"], spark.read.parquet(str(input_dir)))
        assert spark.conf.get(key) == split_size
    assert written_df.count() == n_files * len(quarters)
    task_id = substring_index("_metadata.file_name", "-", 2)
    return max(
        n for _, n in rows_of(written_df.groupBy(task_id).agg(count_distinct("adsh")))
    )


def test_per_task_sort_input_does_not_grow_with_table_size(warehouse, tmp_path):
    assert [
        measure_max_files_per_task(warehouse, tmp_path, n, "128m") for n in (4, 12)
    ] == [4, 4]


def test_write_respects_smaller_session_split_size(warehouse, tmp_path):
    assert measure_max_files_per_task(warehouse, tmp_path, 4, "16m") == 2
