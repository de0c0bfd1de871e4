"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from filinglake.queries import explorer
from tests.brute_force import read_rows
from tests.comparing import rows_of


def test_approx_quartiles_are_group_values_within_rank_tolerance(spark, dataset):
    groups = defaultdict(list)
    for row in read_rows(dataset, "base_num"):
        if None not in (row["tag"], row["uom"], row["value"]):
            groups[row["tag"], row["uom"]].append(row["value"])

    summaries = rows_of(explorer.describe_approx(spark, dataset))
    assert len(summaries) == len(groups)
    for tag, uom, n_values, min_value, *quartiles, max_value in summaries:
        values = sorted(groups[tag, uom])
        assert (n_values, min_value, max_value) == (len(values), values[0], values[-1])
        assert quartiles == sorted(quartiles)
        for fraction, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = bisect_left(values, quartile) + 1
            max_rank = bisect_right(values, quartile)
            tolerance = 0.001 * n_values + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * n_values <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_five_percent(spark, dataset):
    figures = read_rows(dataset, "base_num")

    def count_distinct(rows: list[dict], column: str) -> int:
        return len({row[column] for row in rows} - {None})

    estimates = rows_of(explorer.distinct_counts_approx(spark, dataset))
    assert len(estimates) == count_distinct(figures, "dataset_quarter")
    for quarter, n_rows, *approx_counts in estimates:
        quarter_rows = [row for row in figures if row["dataset_quarter"] == quarter]
        cumulative_rows = [row for row in figures if row["dataset_quarter"] <= quarter]
        exact_counts = [
            count_distinct(quarter_rows, column)
            for column in ("adsh", "tag", "segments")
        ]
        exact_counts += [
            count_distinct(cumulative_rows, column) for column in ("adsh", "tag")
        ]
        assert n_rows == len(quarter_rows)
        for estimate, exact in zip(approx_counts, exact_counts, strict=True):
            assert abs(estimate - exact) <= 0.05 * exact
