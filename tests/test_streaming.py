"""Tests for exactly-once streaming, including restarts between a batch's write and its commit."""

import os
from functools import partial
from pathlib import Path

import pytest
from filinglake.sources import tables
from filinglake.sources.batches import read_current
from filinglake.sources.folders import read_text_blocks, stream_data_files
from filinglake.streaming import jobs
from filinglake.streaming.inbox import read_inbox_stream
from tests.builders import DEFAULT_TIMESTAMP, make_release_files, table, write_files
from tests.comparing import rows_of

EARLIER_TIMESTAMP = DEFAULT_TIMESTAMP.replace(year=2021)


def delete_last_commit(warehouse) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
    (commits_dir,) = Path(warehouse.root.removeprefix("file:")).glob(
        "_streams/*/commits"
    )
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that appends rows to the inbox, runs a job and replays its last batch."""

    def run_and_replay(job, df) -> None:
        df.write.mode("append").parquet(str(tmp_path))
        inbox = read_inbox_stream(spark, str(tmp_path), df.schema)
        job(warehouse, inbox).awaitTermination()
        delete_last_commit(warehouse)
        replay_query = job(warehouse, inbox)
        replay_query.awaitTermination()
        assert any(progress["numInputRows"] for progress in replay_query.recentProgress)

    return run_and_replay


@pytest.fixture
def pre(spark):
    return table(spark, "base_pre", "adsh tag stmt", ("A", "T", "BS"), ("A", "T", "CF"))


def figures(spark, quarter: str, *values):
    rows = (("A", "T", value, quarter) for value in values)
    return table(spark, "base_num", "adsh tag value dataset_quarter", *rows)


def test_load_files_ingests_each_file_once_regardless_of_age(
    spark, warehouse, tmp_path
):
    def load_and_collect() -> list[tuple]:
        jobs.load_files(
            warehouse, stream_data_files(spark, str(tmp_path))
        ).awaitTermination()
        return rows_of(
            warehouse.read(tables.RAW["num"]).select("adsh", "dataset_quarter")
        )

    write_files(
        tmp_path / "2023q4" / "1",
        {**make_release_files("A"), "num.txt.tmp": b"adsh\nX\n"},
    )
    assert load_and_collect() == [("A", "2023q4")]
    write_files(tmp_path / "2021q1" / "2", make_release_files("A"))
    os.utime(
        tmp_path / "2021q1" / "2" / "num.txt", (EARLIER_TIMESTAMP.timestamp(),) * 2
    )
    expected = [("A", "2021q1"), ("A", "2023q4")]
    assert load_and_collect() == expected
    delete_last_commit(warehouse)
    assert load_and_collect() == expected
    assert load_and_collect() == expected
    assert warehouse.read(tables.LOAD_LOG).count() == 8


def test_append_facts_writes_to_statement_tables_exactly_once(
    spark, warehouse, deliver, pre
):
    jobs.write_statement_lines(warehouse, pre)
    for _ in range(2):
        deliver(jobs.append_facts, figures(spark, "2023q4", 5))
    row_counts = {
        stmt: warehouse.read(fact_table).count()
        for stmt, fact_table in tables.LIVE_FACTS.items()
    }
    assert row_counts == {"BS": 2, "IS": 0, "CF": 2}


def test_filing_totals_update_after_each_batch(spark, warehouse, deliver, pre):
    jobs.write_statement_lines(warehouse, pre.filter("stmt = 'BS'"))
    job = jobs.update_filing_totals
    read_totals = partial(read_current, warehouse, tables.FILING_TOTALS)
    deliver(job, figures(spark, "2023q4", 5, 5))
    assert rows_of(read_totals()) == [("A", "BS", 2, 10, "2023q4")]
    deliver(job, figures(spark, "2021q1", None))
    assert rows_of(read_totals()) == [("A", "BS", 3, 9, "2023q4")]


def test_daily_filings_deduplicates_and_counts_late_data(spark, warehouse, deliver):
    make_filings = partial(table, spark, "base_sub", "adsh form accepted")
    duplicate_row = ("A", "10-K", DEFAULT_TIMESTAMP)
    deliver(jobs.count_daily_filings, make_filings(duplicate_row))
    deliver(
        jobs.count_daily_filings,
        make_filings(duplicate_row, ("B", "10-K", EARLIER_TIMESTAMP)),
    )
    assert rows_of(read_current(warehouse, tables.DAILY_FILINGS)) == [
        (EARLIER_TIMESTAMP.date(), "10-K", 1, 1),
        (DEFAULT_TIMESTAMP.date(), "10-K", 1, 1),
    ]


def test_company_directory_upsert_keeps_latest_filing(spark, warehouse, deliver):
    make_filings = partial(table, spark, "base_sub", "cik adsh name accepted")
    initial_df = make_filings((1, "A", None, DEFAULT_TIMESTAMP), (2, "B", "Old", None))
    deliver(jobs.update_company_directory, initial_df)
    late_df = make_filings(
        (1, "C", "Old", EARLIER_TIMESTAMP), (2, "D", "New", EARLIER_TIMESTAMP)
    )
    deliver(jobs.update_company_directory, late_df)
    directory = read_current(warehouse, tables.COMPANY_DIRECTORY)
    assert rows_of(directory.select("cik", "adsh", "name")) == [
        (1, "A", None),
        (2, "D", "New"),
    ]


def test_job_with_trigger_interval_keeps_running(spark, warehouse, tmp_path):
    raw_df = table(
        spark, "raw_num", "adsh tag qtrs", ("A", "T", "9"), ("A", "T", "x")
    ).coalesce(1)
    inbox = read_inbox_stream(spark, str(tmp_path), raw_df.schema)
    query = jobs.monitor_rejects(warehouse, inbox, interval="100 milliseconds")
    try:
        for _ in range(2):
            raw_df.write.mode("append").parquet(str(tmp_path))

            # Wait twice: the first call may return after a file listing that started before the write.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    counts = read_current(warehouse, tables.HOURLY_REJECTS)
    assert rows_of(counts) == [("2023q4", DEFAULT_TIMESTAMP, 4, 2, 0, 2)]
