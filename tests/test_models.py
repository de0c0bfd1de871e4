"""Test data models, quality checks and search against hand-computed results for five filings."""

import pytest
from pyspark.sql.functions import col

from filinglake.operators import checks, explore, marts
from filinglake.operators.facts import build_statement_facts, compute_statement_totals
from filinglake.plans.models import build_and_test, publish_validated
from filinglake.sources import tables
from tests.builders import table
from tests.comparing import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def num(spark):
    return table(
        spark,
        "base_num",
        "adsh tag qtrs value",
        ("A", "Assets", 0, 100),
        ("A", "Assets", 0, 60),
        ("A", "Cash", 0, 41),
        ("A", "Goodwill", 0, None),
        ("A", "Revenues", 4, 500),
        ("A", "NetIncome", 4, 50),
        ("B", "Assets", 0, 10),
        ("B", "Deficit", 0, -10),
        ("C", "Assets", 0, 5),
        ("C", "Unlisted", 8, 7),
        ("D", "Revenues", None, 9),
        ("X", "Assets", 0, 3),
    )


@pytest.fixture(scope="module")
def pre(spark):
    return table(
        spark,
        "base_pre",
        "adsh stmt tag plabel",
        ("A", "BS", "Assets", "Total assets"),
        ("A", "BS", "Cash", "Cash"),
        ("A", "BS", "Goodwill", "Goodwill"),
        ("A", "IS", "Revenues", "Sales"),
        ("A", "IS", "NetIncome", "Net income"),
        ("A", "CF", "NetIncome", "Net income"),
        ("A", "CF", "Cash", "Cash, opening"),
        ("A", "CF", "Cash", "Cash, closing"),
        ("A", "EQ", "NetIncome", "Net income"),
        ("B", "BS", "Assets", "Assets"),
        ("B", "BS", "Deficit", "Deficit"),
        ("C", "BS", "Assets", "Assets"),
        ("D", "IS", "Revenues", "Sales"),
        ("X", "BS", "Assets", "Assets"),
    )


@pytest.fixture(scope="module")
def sub(spark):
    # The companies are fictional.
    return table(
        spark,
        "base_sub",
        "adsh cik name sic",
        ("A", 1, "CRABAPPLE INC", 3571),
        ("B", 2, "Pineapple Co", None),
        ("C", 3, "O'NEIL 100% CORP", 1000),
        ("D", 4, "DELTA LLC", 2000),
    )


def test_fact_counts_per_statement(num, pre):
    counts_df = build_statement_facts(num, pre).groupBy("stmt").count()
    assert rows_of(counts_df) == [("BS", 8), ("CF", 3), ("IS", 3)]


def test_statement_without_fact_table_raises(num, pre):
    with pytest.raises(ValueError, match="EQ"):
        build_statement_facts(num, pre, ["EQ"])


def test_percent_of_total_includes_null_sentinel_and_handles_zero_total(num, pre):
    mart_df = marts.percent_of_total(build_statement_facts(num, pre, ["BS"])).drop(
        "stmt", "plabel"
    )
    expected = [
        ("A", "Assets", 100, 200, 50.0),
        ("A", "Assets", 60, 200, 30.0),
        ("A", "Cash", 41, 200, 20.5),
        ("A", "Goodwill", -1, 200, -0.5),
        ("B", "Assets", 10, 0, None),
        ("B", "Deficit", -10, 0, None),
        ("C", "Assets", 5, 5, 100.0),
        ("X", "Assets", 3, 3, 100.0),
    ]
    assert_same_rows(mart_df, expected)


@pytest.mark.parametrize("tile_side", [1, 2, marts.TILE_SIDE])
def test_tiled_wide_mart_matches_wide_view(num, pre, tile_side):
    view_df = marts.build_wide_view(
        *(build_statement_facts(num, pre, [code]) for code in ("BS", "IS", "CF"))
    )
    assert rows_of(view_df.groupBy("adsh").count()) == [
        ("A", 24),
        ("B", 2),
        ("C", 1),
        ("X", 1),
    ]
    assert_same_rows(
        marts.build_wide_mart(build_statement_facts(num, pre), tile_side), view_df
    )


def test_fanout_audit_predicts_wide_mart_row_counts(num, pre):
    audit_df = marts.compute_wide_fanout(compute_statement_totals(num, pre)).select(
        "adsh", "wide_rows"
    )
    assert rows_of(audit_df) == [("A", 24), ("B", 2), ("C", 1), ("D", 0), ("X", 1)]


@pytest.mark.parametrize(
    ("text", "n_rows"),
    [
        ("apple", 6),
        ("", 6),
        ("o'n", 1),
        ("c_ab%inc", 4),
        ("%", 7),
        ("\\", 0),
        ("' OR 1=1 --", 0),
    ],
)
def test_company_search(num, pre, sub, text, n_rows):
    facts_df = build_statement_facts(num, pre, ["BS"])
    assert (
        explore.join_company_names(
            facts_df, explore.search_companies(sub, text)
        ).count()
        == n_rows
    )


def test_row_limit_is_optional(num, pre, sub):
    facts_df = build_statement_facts(num, pre, ["BS"])
    companies_df = explore.select_companies(sub)
    assert [
        explore.join_company_names(facts_df, companies_df, n).count()
        for n in (None, 3, 0)
    ] == [7, 3, 0]


def test_stored_quality_report_includes_all_checks(warehouse, num, pre, sub):
    build_and_test(warehouse, num, pre, sub)
    report_df = warehouse.read(tables.QUALITY_REPORT)
    assert report_df.count() == 21
    assert rows_of(report_df.filter(col("status") != "pass")) == [
        ("fact_balance_sheet", "adsh", "unique", 2, "warn"),
        ("stg_num", "adsh", "references", 1, "fail"),
        ("stg_num", "adsh", "unique", 3, "warn"),
        ("stg_num", "qtrs", "accepted_values", 1, "fail"),
        ("stg_sub", "sic", "not_null", 1, "fail"),
    ]


def test_errored_check_does_not_block_other_checks(sub):
    quality_checks = [
        checks.NotNull("filings", "sic"),
        checks.ColumnExists("filings", "sic"),
        checks.ColumnExists("filings", "CIK"),
        checks.Unique("absent", "adsh"),
        checks.Unique("filings", "adsh"),
    ]
    assert rows_of(
        checks.quality_report({"filings": sub.drop("sic")}, quality_checks)
    ) == [
        ("absent", "adsh", "unique", None, "error"),
        ("filings", "CIK", "column_exists", 0, "pass"),
        ("filings", "adsh", "unique", 0, "pass"),
        ("filings", "sic", "column_exists", 1, "fail"),
        ("filings", "sic", "not_null", None, "error"),
    ]


def test_rebuild_clears_fact_table_when_statement_has_no_lines(
    warehouse, num, pre, sub
):
    build_and_test(warehouse, num, pre, sub)
    build_and_test(warehouse, num, pre.filter(col("stmt") != "CF"), sub)
    row_counts = {
        code: warehouse.read(fact_table).count()
        for code, fact_table in tables.FACTS.items()
    }
    assert row_counts == {"BS": 8, "IS": 3, "CF": 0}


def test_republishing_overwrites_facts_and_quarantine(warehouse, num, pre, sub):
    publish_validated(warehouse, num, pre, sub)
    assert rows_of(
        warehouse.read(tables.QUARANTINED_FIGURES).select("adsh", "outcome")
    ) == [
        ("B", "incomplete_submission"),
        ("B", "incomplete_submission"),
        ("C", "bad_qtrs"),
        ("X", "no_submission"),
    ]
    publish_validated(warehouse, num.filter(col("adsh") == "D"), pre, sub)
    assert warehouse.read(tables.QUARANTINED_FIGURES).isEmpty()
    assert rows_of(warehouse.read(tables.PUBLISHED_FACTS).select("adsh", "value")) == [
        ("D", 9)
    ]
