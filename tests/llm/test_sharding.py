"""Test that shards are balanced Hilbert curve ranges that allow data skipping on any dimension."""

from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from filinglake.llm import queries
from filinglake.llm.ranking import with_global_offset
from filinglake.llm.sharding import (
    assign_shards,
    hilbert_index,
    build_shard_manifest,
    write_shards,
)
from tests.comparing import rows_of


def assert_balanced_contiguous_shards(sharded_df, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    assignments = rows_of(sharded_df.select("shard", "slot", "curve_index"))
    for shard, slot, _ in assignments:
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert (np.diff([index for *_, index in assignments]) >= 0).all()


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (4, 3)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(4_096).selectExpr(
        "id AS doc_id",
        "pow(id % 64, 3) AS size",
        "format_string('site-%02d', id div 64) AS site",
    )
    sharded_df = assign_shards(grid_df, ["size", "site"], 16)
    assert_balanced_contiguous_shards(sharded_df, 16)
    write_shards(sharded_df, str(tmp_path / "shards"))
    manifest = build_shard_manifest(
        spark.read.parquet(str(tmp_path / "shards")), ["size", "site"]
    ).collect()
    assert (
        sum(row.size_range.min <= 1_000 <= row.size_range.max for row in manifest) == 4
    )
    assert (
        sum(row.site_range.min <= "site-40" <= row.site_range.max for row in manifest)
        == 4
    )


@pytest.mark.parametrize("n_rows", [3, 1_001])
def test_shards_stay_balanced_with_skew_nulls_and_duplicates(spark, n_rows):
    skewed_df = spark.range(n_rows).selectExpr(
        "nullif(id % 5, 0) AS doc_id",
        "if(id % 9 = 0, id, 7) AS size",
        "string(null) AS lang",
    )
    sharded_df = assign_shards(skewed_df, ["size", "lang"], 7)
    assert_balanced_contiguous_shards(sharded_df, 7)
    assert rows_of(sharded_df.select(skewed_df.columns)) == rows_of(skewed_df)


def test_global_offset_accumulates_weights_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    offsets_df, total = with_global_offset(
        session.range(500), "before", [desc("id")], col("id")
    )
    *expected, expected_total = accumulate(reversed(range(500)), initial=0)
    assert ([offset for _, offset in rows_of(offsets_df)], total) == (
        expected[::-1],
        expected_total,
    )


def test_query_assigns_documents_to_balanced_shards(spark, given_data):
    assert_balanced_contiguous_shards(
        queries.curve_shards(spark, given_data), queries.N_SHARDS
    )
