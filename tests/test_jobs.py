"""Batch jobs write the expected tables, are idempotent and recover from interrupted runs."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    inline,
    length,
    lit,
    parse_json,
    repeat,
    to_json,
)

from filinglake.operators.facts import build_statement_facts
from filinglake.operators.marts import percent_of_total
from filinglake.plans import documents, maintenance
from filinglake.plans.backfill import Backfill, read_progress
from filinglake.plans.end_to_end import run_pipeline
from filinglake.plans.explorer import run_sql
from filinglake.schemas import TABLE_KINDS, QUARTER_COLUMN
from filinglake.sources import tables
from filinglake.sources.batches import read_current
from filinglake.sources.dataset import read_table
from filinglake.sources.documents import (
    UNSTORABLE_DOCUMENT_ERROR,
    extract_document_facts,
    parse_files,
    filter_valid_documents,
)
from tests.builders import (
    DEFAULT_TIMESTAMP,
    make_archives_df,
    list_data_files,
    local_table_path,
    make_release_files,
    stopping_at,
    table,
)
from tests.comparing import assert_same_rows, rows_of


def read_stored_figures(warehouse) -> list[tuple]:
    return rows_of(
        warehouse.read(maintenance.NUM_TABLE).select(
            "adsh", "tag", "value", QUARTER_COLUMN
        )
    )


def test_pipeline_resumes_after_failure_and_reports_rejected_input(
    spark, warehouse, caplog
):
    archives_df = make_archives_df(
        spark,
        ("2023q3", make_release_files("A")),
        ("2023q4", make_release_files("B", assets="1,000")),
        ("2023q4", {"num.txt": b""}),
    )
    with stopping_at(tables.TYPED["pre"]):
        run_pipeline(warehouse, archives_df)
    marts = run_pipeline(warehouse, archives_df)

    assert rows_of(marts.metrics) == [
        ("A", "Assets", 100, "BS", "Total assets", 100, 100.0)
    ]
    assert rows_of(marts.wide) == [("A", "Assets", 100, None, None, None, None)]
    assert marts.report.count() == 21
    assert [warehouse.read(tables.RAW[kind]).count() for kind in TABLE_KINDS] == [
        2,
        2,
        2,
        2,
    ]
    rejected_df = warehouse.read(tables.REJECTED["num"]).select(
        "adsh", inline("reasons")
    )
    assert rows_of(rejected_df) == [("B", "value", "decimal", "1,000")]
    unusable_df = warehouse.read(tables.UNUSABLE_ARCHIVES).select("path", "problem")
    assert rows_of(unusable_df) == [
        ("archives/2/2023q4.zip", "lacks pre.txt,sub.txt,tag.txt")
    ]
    assert "1 archives are unusable" in caplog.text


def test_backfill_skips_finished_quarters(spark, warehouse):
    releases = [
        (quarter, make_release_files(quarter))
        for quarter in ("2023q1", "2023q2", "2023q3")
    ]
    assert Backfill(warehouse, make_archives_df(spark, releases[0])).run() == ["2023q1"]
    finished_files = list_data_files(warehouse, tables.RAW["num"])
    archives_df = make_archives_df(spark, *releases)
    with stopping_at(tables.RAW["sub"]):
        Backfill(warehouse, archives_df).run()

    assert Backfill(warehouse, archives_df).run(quarters_per_wave=1) == [
        "2023q2",
        "2023q3",
    ]
    assert Backfill(warehouse, archives_df).run() == []
    assert finished_files <= list_data_files(warehouse, tables.RAW["num"])
    assert [warehouse.read(tables.RAW[kind]).count() for kind in TABLE_KINDS] == [
        3,
        3,
        3,
        3,
    ]
    finished_df = (
        read_progress(warehouse)
        .filter("event = 'finished'")
        .select(QUARTER_COLUMN, "run_no")
    )
    assert rows_of(finished_df) == [("2023q1", 1), ("2023q2", 3), ("2023q3", 3)]


@pytest.fixture
def seeded(spark, warehouse):
    num = table(
        spark,
        "base_num",
        f"adsh tag value {QUARTER_COLUMN}",
        ("A", "Assets", 1, "2023q1"),
        ("A", "Cash", 2, "2023q2"),
        ("B", "Assets", 3, "2023q2"),
        ("C", "Assets", 4, "2023q3"),
    )
    warehouse.rebuild(maintenance.NUM_TABLE, num)
    return warehouse


def test_reload_preserves_quarter_when_all_new_rows_are_rejected(spark, seeded):
    columns = f"adsh tag value {QUARTER_COLUMN}"
    release_df = table(
        spark, "raw_num", columns, ("D", "T", "5", "2023q2"), ("E", "T", "x", "2023q3")
    )
    for _ in range(2):
        assert maintenance.reload_quarters(seeded, release_df) == ["2023q2"]
    assert [adsh for adsh, *_ in read_stored_figures(seeded)] == ["A", "C", "D"]
    assert rows_of(seeded.read(tables.REJECTED["num"]).select("adsh")) == [("E",)]


def test_merge_recovers_from_failure_that_loses_a_partition(spark, seeded):
    later_timestamp = DEFAULT_TIMESTAMP + timedelta(hours=1)
    updates_df = table(
        spark,
        "raw_num",
        "adsh tag value loaded_at",
        ("A", "Assets", "7", DEFAULT_TIMESTAMP),
        ("A", "Assets", "8", later_timestamp),
        ("A", "Debt", "9", later_timestamp),
        ("B", "Assets", "bad", later_timestamp),
    )
    unaffected_files = {
        file
        for file in list_data_files(seeded, maintenance.NUM_TABLE)
        if "2023q3" in file
    }
    with stopping_at(maintenance.NUM_TABLE):
        maintenance.merge_figures(seeded, updates_df, "fix")
    for file in (
        local_table_path(seeded, maintenance.NUM_TABLE) / f"{QUARTER_COLUMN}=2023q2"
    ).iterdir():
        file.unlink()

    change_log_df = maintenance.merge_figures(seeded, updates_df, "fix")
    assert rows_of(change_log_df.select("tag", "action", "old_value", "new_value")) == [
        ("Assets", "update", 1, 8),
        ("Cash", "delete", 2, None),
        ("Debt", "insert", None, 9),
    ]
    assert read_stored_figures(seeded) == [
        ("A", "Assets", 8, "2023q4"),
        ("A", "Debt", 9, "2023q4"),
        ("B", "Assets", 3, "2023q2"),
        ("C", "Assets", 4, "2023q3"),
    ]
    assert unaffected_files <= list_data_files(seeded, maintenance.NUM_TABLE)
    assert rows_of(seeded.read(tables.UNMERGED["num"]).select("value")) == [("bad",)]


def test_upsert_is_idempotent(spark, warehouse):
    existing_df = table(spark, "base_sub", "adsh cik", ("A", 1), ("A", 1), ("B", 2))
    updates_df = table(
        spark, "raw_sub", "adsh cik", ("B", None), ("C", "3"), ("A", "x"), (None, "4")
    )
    maintenance.seed_submissions(warehouse, existing_df)
    expected = [("A", 1, "unchanged"), ("B", None, "updated"), ("C", 3, "inserted")]
    for _ in range(2):
        result_df = maintenance.upsert_submissions(warehouse, updates_df, "fix").drop(
            "name", "sic"
        )
        assert rows_of(result_df) == expected
        assert warehouse.read(tables.UNUSABLE_SUBMISSIONS).count() == 2


def test_incremental_refresh_matches_rebuild_and_writes_only_affected_filings(
    spark, warehouse
):
    old, new = "2023q3", "2023q4"
    num_rows = [
        ("A", 1, old),
        ("A", 3, new),
        ("B", 5, old),
        ("C", 7, old),
        ("D", 9, new),
    ]
    pre_rows = [("A", "BS", old), ("B", "BS", new), ("C", "BS", old), ("D", "BS", new)]
    num = table(
        spark,
        "base_num",
        f"tag adsh value {QUARTER_COLUMN}",
        *(("T", *row) for row in num_rows),
    )
    pre = table(
        spark,
        "base_pre",
        f"tag adsh stmt {QUARTER_COLUMN}",
        *(("T", *row) for row in pre_rows),
    )
    is_old = col(QUARTER_COLUMN) == old
    initial_rows = rows_of(
        maintenance.seed_metrics(warehouse, num.filter(is_old), pre.filter(is_old))
    )
    initial_files = list_data_files(warehouse, tables.REFRESHED_METRICS.batches)
    with stopping_at(tables.REFRESHED_FILINGS.batches):
        maintenance.refresh_metrics(warehouse, num, pre, [new])
    assert rows_of(read_current(warehouse, tables.REFRESHED_METRICS)) == initial_rows
    for _ in range(2):
        refreshed_df = maintenance.refresh_metrics(warehouse, num, pre, [new])
        assert_same_rows(
            refreshed_df, percent_of_total(build_statement_facts(num, pre, ["BS"]))
        )

    table_path = local_table_path(warehouse, tables.REFRESHED_METRICS.batches)
    new_files = (
        list_data_files(warehouse, tables.REFRESHED_METRICS.batches) - initial_files
    )
    rewritten_df = spark.read.parquet(*(str(table_path / file) for file in new_files))
    assert rows_of(rewritten_df.select("adsh").distinct()) == [("A",), ("B",), ("D",)]


def test_document_load_is_lossless_idempotent_and_verified(spark, warehouse, caplog):
    document = {"adsh": "A", "unknown": {"kept": [1, None, "ü"]}}
    files_df = table(
        spark, "json_files", "path content", ("a", json.dumps([document])), ("b", "[{}")
    )
    for _ in range(2):
        result = documents.load_documents(warehouse, files_df)
    stored_df = warehouse.read(tables.JSON_DOCUMENTS).select(to_json("document"))
    assert [json.loads(text) for (text,) in rows_of(stored_df)] == [document]
    assert rows_of(result.broken_files.select("path", "content")) == [("b", "[{}")]
    assert rows_of(result.verification) == [(1, 1, 0, 0, "2023q4")]

    altered_df = result.documents.withColumn("document", parse_json(lit("{}")))
    report_df = documents.verify_documents(
        warehouse, files_df, parse_files(files_df), altered_df, ["2023q4"]
    )
    assert rows_of(report_df) == [(1, 1, 1, 1, "2023q4")]
    assert "differ from their files in 2023q4" in caplog.text


def test_verification_detects_document_dropped_during_parsing(spark, warehouse):
    files_df = table(spark, "json_files", "path content", ("a", "[{}, {}, {}]"))
    parsed_df = parse_files(files_df).filter("doc_index < 2")
    stored_df = filter_valid_documents(parsed_df)
    report_df = documents.verify_documents(
        warehouse, files_df, parsed_df, stored_df, ["2023q4"]
    )
    assert rows_of(report_df) == [(3, 2, 1, 0, "2023q4")]


def test_array_exceeding_variant_size_limit_yields_all_documents(spark):
    document = concat(lit('{"note": "'), repeat(lit("x"), 100_000), lit('"},'))
    content = concat(lit("["), repeat(document, length("path") * 1_400), lit("{}]"))
    files_df = (
        table(spark, "json_files", "path", ("a",))
        .repartition(1)
        .withColumn("content", content)
    )
    stats_df = filter_valid_documents(parse_files(files_df)).agg(
        count("*"), F.max("doc_index")
    )
    assert rows_of(stats_df) == [(1_401, 1_400)]


def test_unstorable_document_reports_distinct_error(spark, warehouse):
    deeply_nested = '{"a": ' + "[" * 1_100 + "]" * 1_100 + "}"
    malformed = '{"adsh":"A"},"end of file"] junk'
    files_df = table(
        spark,
        "json_files",
        "path content",
        ("a", f"[{{}}, {deeply_nested}]"),
        ("b", malformed),
    )
    result = documents.load_documents(warehouse, files_df)
    errors_df = result.broken_files.select(
        "path", "doc_index", col("problem") == UNSTORABLE_DOCUMENT_ERROR
    )
    assert rows_of(errors_df) == [("a", 1, True), ("b", None, False)]
    assert rows_of(result.verification) == [(2, 1, 1, 0, "2023q4")]


def test_json_amounts_are_parsed_without_precision_loss(spark):
    amounts = {
        "9.87654321098765432101e16": Decimal("98765432109876543.2101"),
        "-25E-4": Decimal("-0.0025"),
        "1e2": 100,
        "0e-999": 0,
        "1." + "0" * 60: 1,
        "1.00000000000000000001": None,
        "1e-400": None,
        "1e24": None,
        '"1e2"': None,
    }
    figures_json = ",".join(
        f'{{"tag": {json.dumps(text)}, "value": {text}}}' for text in amounts
    )
    content = f'{{"statements": [{{"stmt": "BS", "figures": [{figures_json}]}}]}}'
    parsed_df = parse_files(table(spark, "json_files", "path content", ("a", content)))
    assert (
        dict(
            rows_of(
                extract_document_facts(filter_valid_documents(parsed_df)).select(
                    "tag", "value"
                )
            )
        )
        == amounts
    )


def test_duplicate_json_key_resolves_consistently_when_dataframe_is_reused(spark):
    files_df = table(spark, "json_files", "path content", ("a", '{"n": 1, "n": 2}'))
    json_df = filter_valid_documents(parse_files(files_df)).select(to_json("document"))
    assert rows_of(json_df.union(json_df)) == [('{"n":2}',)] * 2


def test_json_export_overwrites_previous_export(spark, warehouse):
    columns = f"adsh {QUARTER_COLUMN}"
    documents.export_json(
        warehouse, {"raw": table(spark, "raw_sub", columns, ("A", "2023q1"))}
    )
    latest_df = table(spark, "raw_sub", columns, ("B", "2023q2"))
    assert_same_rows(
        documents.export_json(warehouse, {"raw": latest_df})["raw"], latest_df
    )
