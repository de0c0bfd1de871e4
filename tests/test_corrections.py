"""Tests that corrections are atomic across tables and that compaction preserves rows."""

from datetime import timedelta

import pytest

from filinglake.plans import compaction
from filinglake.plans.compaction import CompactionError, compact_raw_tables
from filinglake.plans.models import rebuild_fact_tables
from filinglake.queries.maintenance import raw_compaction
from filinglake.queries.maintenance_sql import RAW_TABLE_CONTENTS
from filinglake.schemas import TABLE_KINDS, QUARTER_COLUMN
from filinglake.sources import tables
from filinglake.sources.storage import Storage
from tests.builders import DEFAULT_TIMESTAMP, SimulatedCrash, list_data_files, table
from tests.comparing import assert_matches_sql, rows_of

LATER = DEFAULT_TIMESTAMP + timedelta(hours=1)


def make_raw_load(
    spark, amounts: dict, quarter: str = "2023q4", loaded_at=DEFAULT_TIMESTAMP
) -> dict:
    """Build the raw tables for synthetic filings with one balance-sheet figure each."""

    def make_raw_df(kind: str, columns: str, values: list[tuple]):
        rows = [(*row, quarter, loaded_at) for row in values]
        return table(
            spark, f"raw_{kind}", f"{columns} {QUARTER_COLUMN} loaded_at", *rows
        ).coalesce(1)

    return {
        "num": make_raw_df(
            "num", "adsh value tag", [(*pair, "T") for pair in amounts.items()]
        ),
        "pre": make_raw_df(
            "pre", "adsh tag stmt", [(adsh, "T", "BS") for adsh in amounts]
        ),
        "sub": make_raw_df("sub", "adsh name", [(adsh, quarter) for adsh in amounts]),
        "tag": make_raw_df("tag", "tag version tlabel", [("T", "gaap", quarter)]),
    }


def facts(warehouse) -> list[tuple]:
    return rows_of(warehouse.read(tables.FACTS["BS"]).select("adsh", "value"))


def read_all_tables(warehouse) -> list[list[tuple]]:
    return [*map(rows_of, warehouse.read_typed(*TABLE_KINDS)), facts(warehouse)]


@pytest.fixture
def cluttered(spark, warehouse):
    """Return a warehouse with three small loads in one quarter and a single file in another."""
    for load_id, quarter in enumerate(["2023q3", "2023q4", "2023q4", "2023q4"]):
        rows = ("", None, quarter), (None, "", quarter)
        df = table(spark, "raw_num", f"adsh tag {QUARTER_COLUMN}", *rows)
        warehouse.add_load(tables.RAW["num"], df.coalesce(1), str(load_id))
    return warehouse


def read_raw_figures(warehouse) -> list[tuple]:
    return rows_of(warehouse.read(tables.RAW["num"]).drop(tables.LOAD_ID))


@pytest.mark.parametrize("moves_done", [0, 1])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    cluttered, monkeypatch, moves_done
):
    original_rows = read_raw_figures(cluttered)
    original_files = list_data_files(cluttered, tables.RAW["num"])
    remaining_moves = [Storage.move] * moves_done

    def move_or_crash(*args) -> None:
        if not remaining_moves:
            raise SimulatedCrash
        remaining_moves.pop()(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Storage, "move", move_or_crash)
        compact_raw_tables(cluttered)
    compact_raw_tables(cluttered)
    compacted_files = list_data_files(cluttered, tables.RAW["num"])
    assert read_raw_figures(cluttered) == original_rows
    assert len(compacted_files) == 2 and len(compacted_files & original_files) == 1
    compact_raw_tables(cluttered)
    assert list_data_files(cluttered, tables.RAW["num"]) == compacted_files


def test_compaction_keeps_files_when_large_enough_or_on_checksum_mismatch(
    cluttered, monkeypatch
):
    original_files = list_data_files(cluttered, tables.RAW["num"])
    compact_raw_tables(cluttered, target_bytes=1_000)
    monkeypatch.setattr(compaction, "_checksum", lambda df: df.inputFiles())
    with pytest.raises(CompactionError):
        compact_raw_tables(cluttered)
    assert list_data_files(cluttered, tables.RAW["num"]) == original_files


def test_compaction_preserves_data_and_writes_one_file_per_quarter(spark, dataset):
    result_df = raw_compaction(spark, dataset)
    assert_matches_sql(
        result_df.drop("files_before", "files_after"), RAW_TABLE_CONTENTS, dataset
    )
    assert all(
        row.files_before >= row.n_loads and row.files_after == 1
        for row in result_df.collect()
    )
