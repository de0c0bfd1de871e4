"""Reference SQL for :mod:`filinglake.queries.models`."""

from filinglake.queries.quality_sql import MODEL_ROWS, QUALITY_REPORT
from filinglake.queries.shared_sql import FACTS, FILINGS, PERCENT_OF_TOTAL

STG_NUM = """
    SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg,
           coalesce(value, -1)::DECIMAL(28, 4) AS value, coalesce(footnote, 'nan') AS footnote
    FROM base_num
"""

STG_PRE = "SELECT adsh, report, line, stmt, tag, version, plabel FROM base_pre"

STG_SUB = "SELECT adsh, cik, name, sic FROM base_sub"

_FACTS_WHERE = f"SELECT adsh, tag, value, stmt, plabel FROM ({FACTS}) WHERE"

FACT_BALANCE_SHEET = f"{_FACTS_WHERE} stmt = 'BS'"

FACT_INCOME_STATEMENT = f"{_FACTS_WHERE} stmt = 'IS'"

FACT_CASHFLOW = f"{_FACTS_WHERE} stmt = 'CF'"

FACTS_BY_QUARTER = (
    f"{_FACTS_WHERE} figure_quarter = '2023q4' AND line_quarter = '2023q4'"
)

FACTS_DENORMALIZED = f"""
    SELECT n.adsh, s.cik, s.name AS company_name, s.sic, s.form, s.period, p.stmt, n.tag, t.tlabel,
           p.plabel, n.ddate, n.qtrs, n.uom, n.segments, n.coreg, n.value
    FROM base_num n
    JOIN base_pre p ON n.adsh = p.adsh AND n.tag = p.tag AND n.version = p.version
    LEFT JOIN ({FILINGS}) s ON n.adsh = s.adsh
    LEFT JOIN (
        FROM base_tag
        QUALIFY row_number() OVER (PARTITION BY tag, version ORDER BY dataset_quarter DESC) = 1
    ) t ON n.tag = t.tag AND n.version = t.version
    WHERE p.stmt IN ('BS', 'IS', 'CF')
"""

FINANCIAL_METRICS = PERCENT_OF_TOTAL

FILING_TOTAL = f"SELECT * EXCLUDE (percentage_of_total) FROM ({PERCENT_OF_TOTAL})"

TOP_BALANCE_SHEET_LINES = f"""
    SELECT adsh,
           (row_number() OVER (PARTITION BY adsh
               ORDER BY abs(value) DESC, value DESC, tag, plabel NULLS FIRST))::INTEGER
               AS line_rank,
           tag, plabel, value, percentage_of_total
    FROM ({PERCENT_OF_TOTAL}) QUALIFY line_rank <= 5
"""

STATEMENTS_WIDE = f"""
    SELECT b.adsh, b.tag AS balance_sheet_tag, b.value AS balance_sheet_value,
           i.tag AS income_stmt_tag, i.value AS income_stmt_value,
           c.tag AS cashflow_tag, c.value AS cashflow_value
    FROM ({FACT_BALANCE_SHEET}) b
    LEFT JOIN ({FACT_INCOME_STATEMENT}) i USING (adsh)
    LEFT JOIN ({FACT_CASHFLOW}) c USING (adsh)
"""

WIDE_FANOUT_AUDIT = f"""
    SELECT *, wide_rows / nullif(sum(wide_rows) OVER (), 0) AS share_of_mart FROM (
        SELECT adsh, count(*) FILTER (stmt = 'BS') AS n_balance_sheet,
               count(*) FILTER (stmt = 'IS') AS n_income,
               count(*) FILTER (stmt = 'CF') AS n_cashflow,
               n_balance_sheet * greatest(n_income, 1) * greatest(n_cashflow, 1) AS wide_rows
        FROM ({FACTS}) GROUP BY adsh)
"""

BUILD_AND_TEST_MODELS = f"""
    WITH outcomes AS (
        SELECT table_name AS model, count(*)::INTEGER AS n_checks,
               (count(*) FILTER (failures > 0))::INTEGER AS n_violated
        FROM ({QUALITY_REPORT}) GROUP BY ALL)
    SELECT model, count(table_name) AS n_rows, count(DISTINCT adsh) AS n_filings,
           sum(value) AS sum_value, n_checks, n_violated
    FROM outcomes LEFT JOIN ({MODEL_ROWS}) ON model = table_name GROUP BY ALL
"""

VALIDATED_PUBLISH = f"""
    WITH lines AS (
        SELECT adsh, tag, count(*) AS n_lines FROM base_pre
        WHERE stmt IN ('BS', 'IS', 'CF') GROUP BY ALL),
    judged AS (
        SELECT n.dataset_quarter, n.value, n_lines,
               CASE WHEN n.adsh IS NULL OR n.tag IS NULL THEN 'null_key'
                    WHEN qtrs NOT BETWEEN 0 AND 4 THEN 'bad_qtrs'
                    WHEN s.adsh IS NULL THEN 'no_submission'
                    WHEN cik IS NULL OR sic IS NULL THEN 'incomplete_submission'
                    ELSE 'published' END AS outcome
        FROM base_num n LEFT JOIN ({FILINGS}) s ON n.adsh = s.adsh
        LEFT JOIN lines l ON n.adsh = l.adsh AND n.tag = l.tag)
    SELECT dataset_quarter, outcome, count(*) AS n_figures,
           coalesce(sum(n_lines) FILTER (outcome = 'published'), 0)::BIGINT AS n_facts,
           sum(coalesce(value, -1) * n_lines) FILTER (outcome = 'published') AS sum_value
    FROM judged GROUP BY ALL
"""
