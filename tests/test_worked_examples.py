"""Tests of tie-breaking and null handling in analysis and audit queries, with hand-computed results.

All filings are synthetic. Unless a test overrides the defaults, each figure is a company-wide USD
amount at year end, and each filing is company 1's annual report for that date.
"""

from datetime import date, datetime, timezone

import pytest

from filinglake.queries import all_queries
from tests.builders import write_dataset
from tests.comparing import assert_same_rows

Q1 = date(2023, 3, 31)
Q2 = date(2023, 6, 30)
Q3 = date(2023, 9, 30)
Q4 = date(2023, 12, 31)
LAST_YEAR = date(2022, 12, 31)
EARLY, LATE, LATEST = (
    datetime(2024, month, 1, tzinfo=timezone.utc) for month in (1, 2, 3)
)

ROW_DEFAULTS = {
    "num": {"adsh": "A", "version": "gaap", "ddate": Q4, "qtrs": 0, "uom": "USD"},
    "pre": {"adsh": "A", "version": "gaap", "stmt": "BS"},
    "sub": {"cik": 1, "form": "10-K", "period": Q4, "fy": 2023},
    "tag": {"version": "gaap"},
}


def rows(columns: str, *values: tuple, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in values]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on a dataset containing only the given rows."""

    def run_query(name: str, raw_num=(), **base_tables):
        inputs = {
            f"base_{kind}": [ROW_DEFAULTS[kind] | row for row in records]
            for kind, records in base_tables.items()
        }
        return all_queries()[name](
            spark, write_dataset(tmp_path, inputs | {"raw_num": raw_num})
        )

    return run_query


def test_trailing_revenue_derives_q4_only_when_not_reported(run):
    sub = rows(
        "adsh cik accepted",
        ("A", 1, LATE),
        ("B", 1, LATE),
        ("Z", 1, None),
        ("C", 2, LATE),
    )
    num = rows(
        "adsh ddate qtrs value",
        *[("A", date(2023, 3, 28), 1, 10), ("Z", Q1, 1, 99)],
        *[("A", Q2, 1, 99), ("B", Q2, 1, 20)],
        *[("A", Q3, 1, 29), ("A", Q3, 1, 30), ("B", Q3, 1, None)],
        *[("A", Q3, 3, 60), ("A", Q4, 4, 100)],
        *[("C", Q3, 3, 6), ("C", Q4, 4, 10), ("C", Q4, 1, 5), ("C", LAST_YEAR, 4, 8)],
        tag="Revenues",
    )
    assert_same_rows(
        run("trailing_revenue", num=num, sub=sub),
        [
            (1, Q1, 10, False, None),
            (1, Q2, 20, False, None),
            (1, Q3, 30, False, None),
            (1, Q4, 40, True, 100),
            (2, Q4, 5, False, None),
        ],
    )


def test_quarterly_cash_flow_requires_previous_quarter_ytd(run):
    tag = "OperatingCashFlow"
    sub = rows(
        "adsh cik accepted", ("A", 1, LATE), ("B", 1, EARLY), ("N", None, LATEST)
    )
    num = rows(
        "adsh ddate qtrs value",
        *[("A", Q1, 1, 10), ("B", Q1, 1, 11), ("N", Q1, 1, 12)],
        *[("B", Q2, 2, 4), ("A", Q4, 4, 50), ("A", Q3, 2, 7)],
        tag=tag,
    )
    assert_same_rows(
        run("quarterly_cash_flow", num=num, sub=sub),
        [
            (1, tag, Q1, 1, 10, 10),
            (1, tag, Q2, 2, 4, -6),
            (1, tag, Q3, 2, 7, None),
            (1, tag, Q4, 4, 50, None),
        ],
    )


def test_revenue_growth_requires_positive_prior_year_revenue(run):
    sub = rows("adsh cik", ("A", 1), ("B", 2))
    figures = [("A", LAST_YEAR, 8), ("A", Q4, 10), ("B", LAST_YEAR, -8), ("B", Q4, 10)]
    num = rows("adsh ddate value", *figures, tag="Revenues", qtrs=4)
    assert_same_rows(
        run("revenue_growth", num=num, sub=sub),
        [
            (1, LAST_YEAR, 4, 8, None, None),
            (1, Q4, 4, 10, 8, 0.25),
            (2, LAST_YEAR, 4, -8, None, None),
            (2, Q4, 4, 10, -8, None),
        ],
    )


def test_restated_figures_excludes_reverted_values(run):
    sub = rows("adsh accepted", ("Z", None), ("A", LATE), ("B", LATE))
    figures = [("Z", "X", 1), ("A", "X", 2), ("B", "X", 1)]
    figures += [("Z", "Y", 1), ("B", "Y", 1), ("B", "Y", 4)]
    actual = run("restated_figures", num=rows("adsh tag value", *figures), sub=sub)
    assert_same_rows(actual, [(1, "Y", Q4, 0, "USD", "Z", 1, "B", 4, 3, 2)])


def test_point_in_time_assets_orders_by_period_filing_date_and_accession_number(run):
    october = date(2023, 10, 31)
    november = date(2023, 11, 30)
    sub = rows(
        "adsh period filed",
        *[("D", Q2, october), ("E", Q1, november)],
        *[("B", Q2, Q4), ("C", Q2, Q4), ("F", Q3, Q4)],
        *[("G", Q3, date(2024, 1, 1)), ("H", Q3, None)],
    )
    assets = [
        (row["adsh"], row["period"], n)
        for n, row in enumerate(sub)
        if row["adsh"] != "F"
    ]
    num = rows("adsh ddate value", *assets, tag="Assets")
    num += rows("adsh ddate value", ("D", Q2, 7), tag="Equity")
    assert_same_rows(
        run("point_in_time_assets", num=num, sub=sub),
        [
            (1, october, "D", Q2, 0, 7),
            (1, november, "D", Q2, 0, 7),
            (1, Q4, "C", Q2, 3, None),
        ],
    )


def test_amendment_changes_compares_with_previous_version(run):
    sub = rows(
        "adsh form accepted",
        *[("Z", "10-K", None), ("A", "10-K/A", LATE), ("B", "10-K/A", LATE)],
        ("alone", "10-Q/A", LATE),
    )
    num = rows(
        "adsh tag value",
        *[("Z", "Same", 1), ("Z", "Gone", 2), ("Z", "Moved", 3)],
        *[("A", "Same", 0), ("A", "Same", 1), ("A", "Gone", None), ("A", "Moved", 4)],
        *[("B", "Same", 1), ("B", "Moved", 4), ("B", "New", 5), ("alone", "New", 6)],
        uom=None,
    )
    actual = run("amendment_changes", num=num, sub=sub)
    assert_same_rows(
        actual.drop("ddate", "qtrs", "uom", "segments", "coreg"),
        [
            ("A", "Z", "Gone", "removed", 2, None),
            ("A", "Z", "Moved", "changed", 3, 4),
            ("B", "A", "New", "added", None, 5),
        ],
    )


def test_current_filings_selects_latest_accepted_then_highest_accession_number(run):
    filings = [("Z", "10-K", None), ("A", "10-K/A", LATE), ("B", "10-K/A", LATE)]
    filings += [("C", "8-K/A/A", LATE), filings[0], ("N", None, LATE)]
    assert_same_rows(
        run("current_filings", sub=rows("adsh form accepted", *filings)),
        [
            (1, Q4, "10-K", "B", "10-K/A", "Z", 3),
            (1, Q4, "8-K/A", "C", "8-K/A/A", "C", 1),
        ],
    )


def test_company_history_creates_new_version_when_name_reverts(run):
    sub = rows(
        "adsh name accepted",
        *[("A", "Acme", EARLY), ("A", "Acme", EARLY), ("B", "Acme", LATE)],
        *[("C", "ACME", LATEST), ("D", "Acme", LATEST), ("E", "Undated", None)],
    )
    assert_same_rows(
        run("company_history", sub=sub),
        [
            (1, 1, "Acme", None, EARLY, LATEST, 2),
            (1, 2, "ACME", None, LATEST, LATEST, 1),
            (1, 3, "Acme", None, LATEST, None, 1),
        ],
    )


def test_loss_streak_ends_at_gap_null_value_or_restated_non_loss(run):
    reports = [
        *[(1, Q1, -1, LATE), (1, Q2, -1, LATE), (1, Q2, 5, None), (1, Q3, -1, LATE)],
        *[(2, Q1, -1, LATE), (2, Q2, -1, LATE), (2, Q3, -1, LATE), (2, Q4, None, LATE)],
        *[(3, Q1, -1, LATE), (3, Q2, -1, LATE), (3, Q4, -1, LATE)],
        *[(4, Q1, -1, LATE), (4, Q2, -1, LATE), (4, Q2, 0, LATE), (4, Q3, -1, LATE)],
    ]
    filings = [(f"{index:02d}", *report) for index, report in enumerate(reports)]
    sub = rows("adsh cik period value accepted", *filings, form="10-Q")
    num = rows("adsh cik ddate value accepted", *filings, tag="NetIncome", qtrs=1)
    actual = run("loss_streaks", num=num, sub=sub)
    assert_same_rows(actual, [(1, Q1, Q3, 3, True), (2, Q1, Q3, 3, False)])


def test_filing_gaps_uses_calendar_months_and_excludes_boundary_figures(run):
    april = date(2023, 4, 1)
    sub = rows(
        "adsh form period",
        *[
            ("A", "10-K", LAST_YEAR),
            ("B", "10-Q/A", april),
            ("C", "8-K", Q2),
            ("D", "10-K", Q4),
        ],
    )
    figures = [("C", Q2, 1), ("D", Q2, 2), ("D", Q3, 3)]
    figures += [("D", Q4, 4), ("D", april, 5), ("D", Q1, None)]
    actual = run(
        "check_filing_gaps", num=rows("adsh ddate value", *figures, tag="Cash"), sub=sub
    )
    assert_same_rows(actual, [(1, LAST_YEAR, april, 1, 0), (1, april, Q4, 2, 2)])


def test_filing_fundamentals_uses_max_value_for_form_duration(run):
    sub = rows("adsh form", ("A", "10-Q"), ("B", "10-K"), ("C", "10-K/A"))
    figures = [("Assets", 0, -5), ("Assets", 0, -3), ("Cash", 0, None)]
    figures += [("Revenues", 1, 2), ("Revenues", 4, 9)]
    assert_same_rows(
        run("filing_fundamentals", num=rows("tag qtrs value", *figures), sub=sub),
        [
            ("A", 1, None, "10-Q", Q4, -3, None, None, None, 2, None),
            ("B", 1, None, "10-K", Q4, *[None] * 6),
        ],
    )


def test_financial_ratios_returns_null_for_zero_denominator_and_allows_negative(run):
    num = rows("tag value", ("Liabilities", 6), ("Equity", -2), ("Assets", 0))
    num += rows("tag value", ("Revenues", 8), ("NetIncome", 2), qtrs=4)
    actual = run("financial_ratios", num=num, sub=rows("adsh", ("A",)))
    assert_same_rows(actual, [("A", 1, 2023, None, -3.0, None, 0.25, None, None)])


@pytest.fixture
def industry() -> dict:
    companies = [
        (1, 2_100, 10, 5),
        (2, 2_100, 10, 5),
        (3, 2_100, 20, 2),
        (4, 2_100, 10, 0),
    ]
    companies += [(5, 2_100, 0, 1), (6, None, 7, None)]
    sub = rows("adsh cik sic", *((str(cik), cik, sic) for cik, sic, *_ in companies))
    figures = [
        (str(cik), tag, value)
        for cik, _, *values in companies
        for tag, value in zip(["Revenues", "NetIncome"], values)
    ]
    return {"sub": sub, "num": rows("adsh tag value", *figures, qtrs=4)}


def test_industry_benchmarks_assigns_same_rank_to_tied_margins(run, industry):
    ranked = [(1, 0.5, 1), (2, 0.5, 1), (3, 0.1, 3), (4, 0.0, 4)]
    expected = [
        (cik, 2023, 2_100, margin, 4, 0.3, rank) for cik, margin, rank in ranked
    ]
    assert_same_rows(run("industry_benchmarks", **industry), expected)


def test_industry_leaders_breaks_revenue_ties_by_cik(run, industry):
    actual = run("industry_leaders", **industry).select(
        "revenue_rank", "cik", "market_share"
    )
    assert_same_rows(actual, [(1, 3, 0.4), (2, 1, 0.2), (3, 2, 0.2), (4, 4, 0.2)])


def test_industry_rollup_groups_null_industry_separately(run, industry):
    assert_same_rows(
        run("industry_rollup", **industry).drop("fy"),
        [
            ("industry", 2, 2_100, 5, None, 50, 13),
            ("industry", None, None, 1, None, 7, None),
            ("sector", 2, None, 5, None, 50, 13),
            ("sector", None, None, 1, None, 7, None),
            ("market", None, None, 6, None, 57, 13),
        ],
    )


def test_filing_timeliness_interpolates_quantiles_and_allows_negative_lags(run):
    filings = [
        ("A", date(2023, 12, 21), "2023q4"),
        ("B", Q4, "2024q1"),
        ("C", None, "2024q1"),
    ]
    actual = run("filing_timeliness", sub=rows("adsh filed dataset_quarter", *filings))
    assert_same_rows(actual, [("2023q4", "10-K", 2, -5.0, -1.0, 0, 1)])


def test_segment_concentration_breaks_ties_by_member_name(run):
    members = [("Area=b;", 5), ("Area=a;", 5), ("Area=a;", 1)]
    members += [("Area=c;", -10), ("Area=d;Line=e;", 9)]
    actual = run("segment_concentration", num=rows("segments value", *members, tag="T"))
    assert_same_rows(actual, [("A", "T", Q4, 0, "USD", "Area", 3, 0, "a", 5, None)])


def test_common_size_uses_assets_as_base_even_when_not_presented(run):
    num = rows("tag value", ("Assets", 200), ("Assets", 100), ("Cash", 50))
    pre = rows("stmt", ("BS",), ("BS",), ("IS",), ("CF",), tag="Cash")
    actual = run("common_size_statements", num=num, pre=pre)
    expected = [("BS", 200, 25.0), ("IS", None, None)]
    assert_same_rows(actual.select("stmt", "base_value", "percentage"), expected)


def test_statement_as_presented_selects_shortest_duration_and_latest_prior_value(run):
    figures = [
        (Q4, 4, "AUD", 9),
        (Q4, 1, "USD", 8),
        (Q4, 1, "EUR", 2),
        (Q4, 1, "EUR", 3),
    ]
    figures += [(Q3, 1, "USD", 7), (Q2, 1, "EUR", 4), (Q1, 1, "EUR", 6)]
    actual = run(
        "statement_as_presented",
        num=rows("ddate qtrs uom value", *figures, tag="T"),
        pre=rows("tag", ("T",), ("T",), ("Heading",)),
        sub=rows("adsh", ("A",)),
    )
    assert_same_rows(
        actual.select("tag", "qtrs", "uom", "value", "prior_ddate", "prior_value"),
        [("T", 1, "EUR", 3, Q2, 4), ("Heading", *[None] * 5)],
    )


def test_tag_usage_ranks_labels_by_filing_count_not_line_count(run):
    lines = [
        ("A", "A", "Zeta"),
        ("A", "gaap", "zeta"),
        ("B", "gaap", " Über"),
        ("C", "gaap", " "),
    ]
    pre = rows("adsh version plabel", *lines, tag="T")
    sub = rows("adsh", ("A",), ("B",))
    assert_same_rows(
        run("tag_usage", pre=pre, sub=sub), [("BS", "T", 3, 1, 1, 2, "zeta")]
    )


def test_tag_dictionary_keeps_latest_definition_including_nulls(run):
    definitions = [
        ("T", "Old", "2022q1"),
        ("T", None, "2023q1"),
        ("t", "Other", "2021q1"),
    ]
    actual = run(
        "tag_dictionary", tag=rows("tag tlabel dataset_quarter", *definitions * 2)
    )
    assert_same_rows(
        actual.select("tag", "tlabel", "first_quarter", "last_quarter", "n_quarters"),
        [("T", None, "2022q1", "2023q1", 2), ("t", "Other", "2021q1", "2021q1", 1)],
    )


def test_facts_denormalized_joins_on_version_and_preserves_nulls(run):
    actual = run(
        "facts_denormalized",
        num=rows("version value", ("gaap", None), ("other", 2), tag="T"),
        pre=rows("tag", ("T",)),
        tag=rows(
            "tlabel dataset_quarter",
            ("Old", "2022q1"),
            *[("New", "2023q1")] * 2,
            tag="T",
        ),
    )
    assert_same_rows(
        actual.select("adsh", "cik", "tlabel", "value"), [("A", None, "New", None)]
    )


def test_filing_documents_collects_sorted_distinct_figures_or_empty_array(run):
    actual = run(
        "filing_documents",
        num=rows("value", (2,), (1,), (2,), (None,), tag="T"),
        pre=rows("stmt", ("IS",), ("CF",), tag="T"),
        sub=rows("adsh", ("A",), ("B",)),
    )
    assert_same_rows(
        actual.select("adsh", "figures.stmt", "figures.value"),
        [("A", ["CF", "CF", "IS", "IS"], [1, 2, 1, 2]), ("B", [], [])],
    )


def test_top_balance_sheet_lines_orders_by_magnitude_sign_tag_and_label(run):
    num = rows(
        "tag value", ("a", -5), ("c", 5), ("b", 5), ("d", None), ("e", -9), ("f", 0)
    )
    pre = rows("tag plabel", *((tag, "shown") for tag in "abcdef"), ("c", None))
    actual = run("top_balance_sheet_lines", num=num, pre=pre).drop("adsh")
    lines = [("e", "shown", -9), ("b", "shown", 5), ("c", None, 5)]
    lines += [("c", "shown", 5), ("a", "shown", -5)]
    assert_same_rows(
        actual, [(rank, *line, None) for rank, line in enumerate(lines, start=1)]
    )


def test_verify_load_reconciles_duplicate_rows_by_count(run):
    raw = rows("value", ("1.0",), ("1",), ("1",), (None,), ("x",), adsh="A")
    num = rows(
        "value", (1,), (None,), (None,), version=None, ddate=None, qtrs=None, uom=None
    )
    assert_same_rows(
        run("verify_load", raw_num=raw, num=num), [("2023q4", 4, 1, 3, 2, 1)]
    )


def test_column_profile_distinguishes_empty_string_from_null(run):
    sub = rows("adsh name", ("A", ""), ("B", None), ("C", "📎é"), ("D", ""))
    actual = run("column_profile", sub=sub)
    assert_same_rows(
        actual.filter("column_name IN ('name', 'cik', 'former', 'footnote')").drop(
            "table_name"
        ),
        [
            ("name", 4, 1, 2, 2),
            ("cik", 4, 0, 1, None),
            ("former", 4, 4, 0, None),
            ("footnote", 0, 0, 0, None),
        ],
    )


def test_figure_key_check_does_not_treat_null_values_as_conflicts(run):
    figures = [
        (None, 1),
        (None, 2),
        ("T", 3),
        ("T", None),
        ("U", None),
        ("U", None),
        ("V", 4),
    ]
    actual = run("check_figure_key", num=rows("tag value", *figures))
    assert_same_rows(
        actual.select(
            "tag", "n_rows", "n_values", "min_value", "max_value", "conflict"
        ),
        [
            (None, 2, 2, 1, 2, True),
            ("T", 2, 1, 3, 3, False),
            ("U", 2, 0, None, None, False),
        ],
    )


def test_tag_references_flags_tags_defined_under_another_version(run):
    num = rows("tag version", ("T", "gaap"), ("T", "own"), ("T", "own"), ("U", None))
    actual = run(
        "check_tag_references",
        num=num,
        pre=rows("tag", ("t",)),
        tag=rows("tag", ("T",)),
    )
    assert_same_rows(actual, [("T", "own", 2, 0, True), ("t", "gaap", 0, 1, False)])


def test_presentation_coverage_counts_rows_once_and_never_matches_null_tags(run):
    num = rows("tag", ("Shown",), ("Aside",), (None,))
    pre = rows(
        "tag stmt", ("Shown", "BS"), ("Shown", "EQ"), ("Aside", None), (None, "BS")
    )
    actual = run(
        "check_presentation_coverage",
        num=num,
        pre=pre + rows("adsh tag", ("B", "Shown")),
    )
    assert_same_rows(actual, [("A", 3, 1, 1, 1, 1), ("B", 0, 0, 0, 0, 1)])


def test_accounting_identity_requires_non_null_values_for_all_tags(run):
    figures = [
        ("A", "Assets", 9),
        ("A", "Assets", 10),
        ("A", "Liabilities", 4),
        ("A", "Equity", 5),
    ]
    figures += [("B", "Assets", 10), ("B", "Liabilities", 4), ("B", "Equity", None)]
    actual = run("check_accounting_identities", num=rows("adsh tag value", *figures))
    assert_same_rows(actual, [("A", Q4, 0, "USD", "balance", 10, 9, 1)])


def test_scale_jumps_flags_exactly_100x_change_and_skips_zero_assets(run):
    filings = [
        ("Z", None, 1),
        ("A", LATE, 0),
        ("B", LATE, 100),
        ("C", LATE, 1),
        ("D", LATEST, 99),
    ]
    sub = rows("adsh accepted value", *filings)
    actual = run(
        "check_scale_jumps", num=[row | {"tag": "Assets"} for row in sub], sub=sub
    )
    assert_same_rows(
        actual, [("B", 1, Q4, 100, "Z", 1, 100.0), ("C", 1, Q4, 1, "B", 100, 0.01)]
    )
