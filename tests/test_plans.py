"""Check physical plans for scalability: predicate pushdown, column pruning and JVM-only execution."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    spark_partition_id,
    when,
)

from filinglake.analytics import trends
from filinglake.operators import skew
from filinglake.operators.checks import MODEL_CHECKS, quality_report
from filinglake.operators.facts import build_quarter_facts, build_statement_facts
from filinglake.operators.marts import (
    get_top_facts,
    percent_of_total,
    build_wide_mart,
    build_wide_view,
)
from filinglake.plans.maintenance import refresh_metrics, seed_metrics
from filinglake.plans.models import define_wide_view, rebuild_fact_tables
from filinglake.queries import all_queries
from filinglake.schemas import QUARTER_COLUMN
from filinglake.scratch import materialize
from filinglake.session import session_settings
from filinglake.sources import tables
from filinglake.sources.dataset import read_typed
from filinglake.streaming.jobs import read_statement_lines, write_statement_lines
from tests.builders import local_table_path, table
from tests.comparing import get_physical_plan, rows_of


@pytest.fixture
def num_and_pre(spark, given_data):
    return read_typed(spark, given_data, "num", "pre")


def test_salted_fact_join_prunes_num_to_three_columns(spark, hostile_data, as_if_large):
    plan = get_physical_plan(
        build_statement_facts(*read_typed(spark, hostile_data, "num", "pre"), ["BS"])
    )
    assert "_left_salt" in plan
    assert "ReadSchema: struct<adsh:string,tag:string,value:decimal(28,4)>" in plan
    assert "EqualTo(stmt,BS)" in plan

    # Expect one shuffle per join side, plus one to count the statement lines by tag.
    assert sorted(re.findall(r"hashpartitioning\((\w+)", plan)) == [
        "adsh",
        "adsh",
        "tag",
    ]


def test_quarter_facts_use_partition_pruning(warehouse, num_and_pre):
    for kind, df in zip(("num", "pre"), num_and_pre, strict=True):
        warehouse.rebuild(tables.TYPED[kind], df)
    plan = get_physical_plan(
        build_quarter_facts(*warehouse.read_typed("num", "pre"), "2023q4")
    )
    assert len(re.findall(r"PartitionFilters: .* = 2023q4", plan)) == 2


def test_percent_of_total_avoids_window_functions(num_and_pre):
    assert "Window" not in get_physical_plan(
        percent_of_total(build_statement_facts(*num_and_pre, ["BS"]))
    )


def test_top_facts_apply_partial_limit_before_shuffle(num_and_pre):
    plan = get_physical_plan(get_top_facts(build_statement_facts(*num_and_pre, ["BS"])))
    assert "row_number(), 5, Partial" in plan


def test_wide_view_pushes_filing_filter_down_to_scans(warehouse, num_and_pre):
    view_df = define_wide_view(rebuild_fact_tables(warehouse, *num_and_pre))
    plan = get_physical_plan(view_df.where("adsh = 'wanted'"))
    assert plan.count("EqualTo(adsh,wanted)") == plan.count("ReadSchema") == 3


@pytest.fixture
def hot_facts(spark, as_if_large):
    """Skewed facts: one filing has half of each statement's rows, and 50 others share the rest."""
    adsh = when(col("id") % 2 == 0, "hot").otherwise((col("id") % 100).cast("string"))
    stmt = when(col("id") < 2_000, "BS").when(col("id") < 2_010, "IS").otherwise("CF")
    columns = {"adsh": adsh, "stmt": stmt, "tag": lit("T"), "value": col("id")}
    return materialize(spark.range(2_020).withColumns(columns), "facts")


def test_wide_view_distributes_hot_key_and_preserves_pushdown(spark, hot_facts):
    view_df = build_wide_view(
        *(hot_facts.where(col("stmt") == code) for code in ("BS", "IS", "CF"))
    )
    assert (
        get_physical_plan(view_df.where("adsh = 'hot'")).count("EqualTo(adsh,hot)") == 3
    )
    assert get_physical_plan(view_df).count("hashpartitioning") == 3
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = rows_of(
            view_df.where("adsh = 'hot'").groupBy(spark_partition_id()).count()
        )
    assert sum(n for _, n in partition_sizes) == 1_000 * 5 * 5
    assert max(n for _, n in partition_sizes) < 1_000 * 5 * 5 / 4


def test_wide_mart_avoids_extra_shuffle_for_unskewed_filings(spark, hot_facts):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan_tree = get_physical_plan(build_wide_mart(hot_facts)).partition("\n\n")[0]
    unskewed_branch, skewed_branch = re.split(
        r"\n +\+- ", plan_tree.partition("Union")[2], maxsplit=1
    )
    assert " Exchange" in skewed_branch and " Sort" in skewed_branch
    assert " Exchange" not in unskewed_branch and " Sort" not in unskewed_branch


def test_restatement_partition_count_scales_with_input_size(spark):
    sub = table(spark, "base_sub", "adsh cik", ("A", 1))
    figure_df = table(
        spark, "base_num", "adsh tag qtrs uom value", ("A", "Cash", 0, "USD", 1)
    )
    ddate = date_from_unix_date(col("id").cast("int"))

    def get_partition_counts(n_figures: int) -> list[int]:
        num = spark.range(n_figures).crossJoin(figure_df).withColumn("ddate", ddate)
        plan = get_physical_plan(trends.restated_figures(num, sub))
        return [int(n) for n in re.findall(r"hashpartitioning\(cik.*, (\d+)\)", plan)]

    n_rows = 2_000_000 * spark.sparkContext.defaultParallelism
    (n_partitions,) = get_partition_counts(n_rows)
    assert n_rows / n_partitions <= 500_000
    assert get_partition_counts(3 * n_rows) == [3 * n_partitions]


def test_hot_key_sample_is_cached_per_input(spark, hot_facts, monkeypatch):
    sampled_keys = skew.hot_keys(hot_facts, ["adsh"])
    monkeypatch.delattr(skew, "_sample_hot_keys")
    assert sampled_keys and skew.hot_keys(hot_facts, ["adsh"]) == sampled_keys


def test_statement_line_lookup_reads_only_partitions_matching_batch(spark, warehouse):
    lines = [("A", "BS", "2023q1"), ("A", "IS", "2023q3"), ("B", "BS", "2023q2")]
    write_statement_lines(
        warehouse, table(spark, "base_pre", "adsh stmt dataset_quarter", *lines)
    )
    matched_df = read_statement_lines(
        warehouse, table(spark, "base_num", "adsh", ("A",))
    )
    assert re.search(
        r"PartitionFilters: .* IN \(2023q1,2023q3\)", get_physical_plan(matched_df)
    )
    assert rows_of(matched_df.select("adsh", "stmt")) == [("A", "BS"), ("A", "IS")]


def test_refresh_skips_partitions_of_unaffected_filings(spark, warehouse):
    filings = [
        ("late", "2023q1"),
        ("quiet", "2023q2"),
        ("late", "2023q4"),
        ("new", "2023q4"),
    ]
    for kind, column, value in (("num", "value", 1), ("pre", "stmt", "BS")):
        rows = [(*filing, "T", value) for filing in filings]
        typed_df = table(
            spark, f"base_{kind}", f"adsh {QUARTER_COLUMN} tag {column}", *rows
        )
        warehouse.rebuild(tables.TYPED[kind], typed_df)
    num, pre = warehouse.read_typed("num", "pre")
    seed_metrics(
        warehouse, *(df.where(col(QUARTER_COLUMN) < "2023q4") for df in (num, pre))
    )
    for kind in ("num", "pre"):
        for file in local_table_path(warehouse, tables.TYPED[kind]).glob(
            "*2023q2/*.parquet"
        ):
            file.write_bytes(b"deliberately unreadable")
    mart_df = refresh_metrics(warehouse, num, pre, ["2023q4"])
    assert rows_of(mart_df.groupBy("adsh").count()) == [
        ("late", 4),
        ("new", 1),
        ("quiet", 1),
    ]


def test_quality_checks_share_one_scan_per_table(spark, given_data):
    num, sub = read_typed(spark, given_data, "num", "sub")
    num_checks = [check for check in MODEL_CHECKS if check.table == "stg_num"]
    assert "base_num" not in get_physical_plan(
        quality_report({"stg_num": num, "stg_sub": sub}, num_checks)
    )


@pytest.mark.parametrize(
    "name", ["tsv_scan", "load_counts", "json_scan", "json_records"]
)
def test_tsv_and_json_parsing_avoids_python_udfs(spark, given_data, name):
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(all_queries()[name](spark, given_data))
    )
