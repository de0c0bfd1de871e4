"""Tests for ad hoc SQL requests, user-defined views and tables, previews and exports."""

import csv
import json
from collections import Counter
from decimal import Decimal

import pytest

from filinglake.plans.explorer import (
    RequestError,
    export_result,
    offered_dataset,
    publish_tables,
    run_sql,
    save_table,
    save_view,
)
from filinglake.queries import explorer, models
from filinglake.session import create_local_df
from filinglake.sources import tables
from filinglake.sources.dataset import read_table
from filinglake.sources.exports import json_records
from filinglake.sources.warehouse import Warehouse
from tests.builders import table, write_dataset
from tests.comparing import get_physical_plan, rows_of

FACTS = tables.FACT_NAMESPACE


@pytest.fixture
def offered(spark, warehouse):
    warehouse.add_load(
        tables.RAW["sub"], table(spark, "raw_sub", "adsh cik", ("R", "x")), "first"
    )
    warehouse.rebuild(
        tables.TYPED["sub"], table(spark, "base_sub", "adsh cik", ("A", 1), ("B", 2))
    )
    publish_tables(warehouse)
    return warehouse


def test_namespace_is_request_scoped_and_case_insensitive(spark, offered):
    typed_df = run_sql(
        offered, "SELECT ADSH FROM Sub WHERE cik = :cik", FACTS.upper(), {"cik": 2}
    )
    raw_df = run_sql(offered, "SELECT adsh FROM raw_sub")
    assert (rows_of(typed_df), rows_of(raw_df)) == ([("B",)], [("R",)])
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize(
    ("sql", "namespace", "message"),
    [
        ("SELECT * FROM sub", tables.RAW_NAMESPACE, "TABLE_OR_VIEW_NOT_FOUND"),
        ("SELEC 1", FACTS, "PARSE_SYNTAX_ERROR"),
        (" ", FACTS, "empty"),
        ("SELECT 1", "elsewhere; SELECT 2", "Unknown namespace"),
    ],
)
def test_invalid_request_raises_descriptive_error(
    spark, warehouse, sql, namespace, message
):
    with pytest.raises(RequestError, match=message):
        run_sql(warehouse, sql, namespace)
    assert spark.catalog.currentDatabase() == "default"


def test_view_reflects_source_changes_but_saved_table_does_not(spark, offered):
    save_view(offered, "Live", "SELECT adsh FROM sub")
    save_table(offered, "frozen", "SELECT * FROM live")
    offered.rebuild(tables.TYPED["sub"], table(spark, "base_sub", "adsh", ("C",)))
    publish_tables(offered)
    assert rows_of(run_sql(offered, "SELECT * FROM live", FACTS)) == [("C",)]
    assert rows_of(run_sql(offered, "SELECT * FROM frozen", FACTS)) == [("A",), ("B",)]


def test_saved_table_allows_schema_change_and_persists_across_catalogs(spark, offered):
    save_table(offered, "own", "SELECT adsh FROM sub")
    save_table(offered, "own", "SELECT sum(cik) AS adsh FROM sub")
    assert rows_of(run_sql(offered, "SELECT * FROM own", FACTS)) == [(3,)]
    reopened = Warehouse(spark, offered.root, "reopened_")
    publish_tables(reopened)
    assert rows_of(run_sql(reopened, "SELECT * FROM own", FACTS)) == [(3,)]


def test_failed_save_leaves_existing_tables_intact(offered):
    save_table(offered, "own", "SELECT adsh FROM sub")
    for name in ("own", "sub", "../sub"):
        with pytest.raises(RequestError):
            save_table(offered, name, "SELECT * FROM own")
    with pytest.raises(RequestError, match="DIVIDE_BY_ZERO"):
        save_table(offered, "own", "SELECT adsh, 1 / (cik - 2) AS ratio FROM sub")
    assert (
        run_sql(offered, "SELECT * FROM own JOIN sub USING (adsh)", FACTS).count() == 2
    )


@pytest.fixture
def small_data(tmp_path) -> str:
    num_rows = [{"adsh": "A", "tag": "T", "qtrs": qtrs, "value": 6} for qtrs in (0, 2)]
    pre_rows = [{"adsh": "A", "tag": "T", "stmt": "BS"}]
    rows_by_table = {
        "base_num": num_rows,
        "base_pre": pre_rows,
        "raw_num": [{"adsh": "A"}],
    }
    return write_dataset(tmp_path, rows_by_table)


def test_dataset_exposes_all_published_tables_and_joins_lazily(spark, small_data):
    names = [
        f"{table.namespace}.{table.name}".upper() for table in explorer.PUBLISHED_TABLES
    ]
    union_sql = " UNION ALL ".join(f"SELECT '{name}' FROM {name}" for name in names)
    with offered_dataset(spark, small_data) as warehouse:
        for namespace in tables.NAMESPACES:
            assert run_sql(warehouse, union_sql, namespace).count() == 6
        assert "Join" not in get_physical_plan(
            run_sql(warehouse, "SELECT * FROM raw_sub")
        )
    assert not warehouse.storage.exists(warehouse.root)


@pytest.mark.parametrize(
    "sql",
    [
        "INSERT OVERWRITE num SELECT * FROM num LIMIT 0",
        "WITH t AS (SELECT * FROM num) INSERT INTO num SELECT * FROM t",
        "FROM num INSERT INTO num SELECT *",
        "EXECUTE IMMEDIATE 'INSERT INTO num SELECT * FROM num'",
        "DROP TABLE num",
    ],
)
def test_adhoc_sql_rejects_dml_and_ddl(spark, small_data, sql):
    with pytest.raises(RequestError, match="Only queries"):
        explorer.adhoc_sql(spark, small_data, sql)
    assert read_table(spark, small_data, "base_num").count() == 2


def test_runtime_failure_raises_request_error_without_affecting_later_requests(
    spark, small_data
):
    outcomes = rows_of(explorer.sql_request_errors(spark, small_data))
    assert [row[1:3] for row in outcomes] == [
        *[("error", None)] * 4,
        ("ok", 1),
        ("ok", 1),
    ]
    assert "DIVIDE_BY_ZERO" in outcomes[3][3]
    assert [bool(detail) for *_, detail in outcomes] == [True] * 4 + [False] * 2
    with pytest.raises(RequestError, match="DIVIDE_BY_ZERO"):
        explorer.adhoc_sql(spark, small_data, "SELECT value / qtrs FROM num")


def test_staging_views_can_be_queried_by_name(spark, given_data):
    staging_df = models.stg_sub(spark, given_data)
    assert spark.table("stg_sub").sameSemantics(staging_df)


def test_preview_returns_subset_of_table_rows(spark, dataset):
    table_rows = Counter(rows_of(read_table(spark, dataset, "base_num")))
    preview_rows = rows_of(explorer.table_preview(spark, dataset))
    for name, n_rows in (("all_columns", 100), ("sample", 10)):
        rows = Counter(
            tuple(row) for template, *row in preview_rows if template == name
        )
        assert rows.total() == n_rows and rows <= table_rows


def test_export_round_trips_through_standard_csv_reader(spark, tmp_path):
    texts = [
        "#first",
        " padded ",
        'say "a, b"',
        "two\r\nlines",
        "back\\slash",
        "Ünï",
        "",
        None,
    ]
    rows = [(text, Decimal(i) / 10_000) for i, text in enumerate(texts)]
    result_df = create_local_df(spark, rows, "name string, value decimal(28,4)")
    export = export_result(result_df, str(tmp_path / "export"))

    actual = []
    for path in (tmp_path / "export").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ["name", "value"]
        actual += records
    assert sorted(actual) == sorted(
        [text or "", f"{value:.4f}"] for text, value in rows
    )
    assert rows_of(export.count) == [(8,)]
    assert rows_of(export.statistics.select("column_name", "max")) == [
        ("value", 0.0007)
    ]


def test_json_records_keep_nulls_and_last_duplicate_column(spark):
    df = create_local_df(spark, [(1, None, 3)], "a int, b string, c int").toDF(
        "n", "odd.name", "n"
    )
    ((record,),) = rows_of(json_records(df))
    assert json.loads(record) == {"n": 3, "odd.name": None}
