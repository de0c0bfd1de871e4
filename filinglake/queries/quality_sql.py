"""Reference SQL for :mod:`filinglake.queries.quality`."""

from filinglake.queries.shared_sql import FACTS, KEY_FIGURES
from filinglake.schemas import COLUMN_TYPES, QUARTER_COLUMN

MODEL_ROWS = f"""
    SELECT 'stg_num' AS table_name, adsh, tag, coalesce(value, -1)::DECIMAL(28, 4) AS value
    FROM base_num
    UNION ALL BY NAME SELECT 'stg_pre' AS table_name, adsh, tag FROM base_pre
    UNION ALL BY NAME SELECT 'stg_sub' AS table_name, adsh, cik, sic FROM base_sub
    UNION ALL BY NAME
    SELECT CASE stmt WHEN 'BS' THEN 'fact_balance_sheet' WHEN 'IS' THEN 'fact_income_statement'
                     ELSE 'fact_cashflow' END AS table_name, adsh, tag, value
    FROM ({FACTS})
"""

_NOT_NULL_COLUMNS = """
    SELECT table_name, unnest(names) AS column_name FROM (VALUES
        ('stg_num', ['adsh', 'tag', 'value']),
        ('stg_pre', ['adsh', 'tag']),
        ('stg_sub', ['adsh', 'cik', 'sic']),
        ('fact_balance_sheet', ['adsh', 'tag', 'value']),
        ('fact_income_statement', ['adsh', 'value']),
        ('fact_cashflow', ['adsh', 'value'])) declared(table_name, names)
"""

_NULL_FIELDS = f"""
    SELECT table_name, column_name, adsh, tag
    FROM ({MODEL_ROWS}) JOIN ({_NOT_NULL_COLUMNS}) USING (table_name)
    WHERE CASE column_name WHEN 'adsh' THEN adsh IS NULL WHEN 'tag' THEN tag IS NULL
        WHEN 'value' THEN value IS NULL WHEN 'cik' THEN cik IS NULL ELSE sic IS NULL END
"""

CHECK_NOT_NULL = f"SELECT * FROM ({_NULL_FIELDS}) WHERE starts_with(table_name, 'stg_')"

CHECK_UNIQUE = f"""
    SELECT table_name, adsh AS value, count(*) AS n_rows FROM ({MODEL_ROWS})
    WHERE table_name IN ('stg_num', 'stg_sub', 'fact_balance_sheet') AND adsh IS NOT NULL
    GROUP BY table_name, adsh HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES = """
    SELECT qtrs AS value, count(*) AS n_rows FROM base_num
    WHERE qtrs NOT BETWEEN 0 AND 4 GROUP BY qtrs
"""

CHECK_REFERENCES = "SELECT adsh FROM base_num ANTI JOIN base_sub USING (adsh)"

QUALITY_REPORT = f"""
    WITH counted(table_name, column_name, check_name, failures) AS (
        SELECT d.table_name, d.column_name, 'not_null', count(f.column_name)
        FROM ({_NOT_NULL_COLUMNS}) d LEFT JOIN ({_NULL_FIELDS}) f USING (table_name, column_name)
        GROUP BY d.table_name, d.column_name
        UNION ALL
        SELECT d.table_name, 'adsh', 'unique', count(value)
        FROM unnest(['stg_num', 'stg_sub', 'fact_balance_sheet']) d(table_name)
        LEFT JOIN ({CHECK_UNIQUE}) USING (table_name) GROUP BY d.table_name
        UNION ALL SELECT 'stg_num', 'qtrs', 'accepted_values', count(*)
            FROM ({CHECK_ACCEPTED_VALUES})
        UNION ALL SELECT 'stg_num', 'adsh', 'references', count(*) FROM ({CHECK_REFERENCES})
        UNION ALL SELECT 'stg_sub', 'sic', 'column_exists', 0)
    SELECT *, CASE WHEN failures = 0 THEN 'pass'
                   WHEN check_name = 'unique' AND table_name <> 'stg_sub' THEN 'warn'
                   ELSE 'fail' END AS status
    FROM counted
"""

CHECK_FIGURE_KEY = """
    SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, count(*) AS n_rows,
           count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value,
           count(DISTINCT value) > 1 AS conflict
    FROM base_num GROUP BY ALL HAVING count(*) > 1
"""

CHECK_TAG_REFERENCES = """
    SELECT tag, version, count(*) FILTER (is_figure) AS n_num_rows,
           count(*) FILTER (NOT is_figure) AS n_pre_rows,
           tag IN (SELECT tag FROM base_tag) AS tag_known
    FROM (SELECT tag, version, true AS is_figure FROM base_num
          UNION ALL SELECT tag, version, false FROM base_pre)
    ANTI JOIN base_tag USING (tag, version)
    WHERE tag IS NOT NULL AND version IS NOT NULL GROUP BY tag, version
"""

CHECK_PRESENTATION_COVERAGE = """
    WITH fates AS (
        SELECT adsh,
               CASE WHEN EXISTS (FROM base_pre p WHERE p.adsh = n.adsh AND p.tag = n.tag
                                 AND stmt IN ('BS', 'IS', 'CF')) THEN 'fact'
                    WHEN EXISTS (FROM base_pre p WHERE p.adsh = n.adsh AND p.tag = n.tag)
                        THEN 'elsewhere'
                    ELSE 'unpresented' END AS fate
        FROM base_num n
        UNION ALL
        SELECT adsh, if(EXISTS (FROM base_num n WHERE p.adsh = n.adsh AND p.tag = n.tag),
                        'filled line', 'empty line')
        FROM base_pre p)
    SELECT adsh, count(*) FILTER (fate NOT LIKE '% line') AS n_figures,
           count(*) FILTER (fate = 'fact') AS n_in_facts,
           count(*) FILTER (fate = 'elsewhere') AS n_elsewhere,
           count(*) FILTER (fate = 'unpresented') AS n_unpresented,
           count(*) FILTER (fate = 'empty line') AS n_empty_lines
    FROM fates WHERE adsh IS NOT NULL GROUP BY adsh
"""

CHECK_ACCOUNTING_IDENTITIES = """
    WITH used AS (
        FROM base_num WHERE segments IS NULL AND coreg IS NULL AND adsh IS NOT NULL
            AND ddate IS NOT NULL AND qtrs IS NOT NULL AND uom IS NOT NULL),
    sides AS (
        SELECT adsh, ddate, qtrs, uom, 'balance' AS rule_name,
               max(value) FILTER (tag = 'Assets') AS reported,
               max(value) FILTER (tag = 'Liabilities') + max(value) FILTER (tag = 'Equity') AS parts
        FROM used GROUP BY adsh, ddate, qtrs, uom
        UNION ALL
        SELECT adsh, ddate, qtrs, uom, 'cash_flow', max(value) FILTER (tag = 'CashChange'),
               max(value) FILTER (tag = 'OperatingCashFlow')
               + max(value) FILTER (tag = 'InvestingCashFlow')
               + max(value) FILTER (tag = 'FinancingCashFlow')
        FROM used GROUP BY adsh, ddate, qtrs, uom)
    SELECT * EXCLUDE (parts), parts::DECIMAL(38, 4) AS computed,
           (reported - parts)::DECIMAL(38, 4) AS difference
    FROM sides WHERE reported <> parts
"""

CHECK_SCALE_JUMPS = f"""
    SELECT adsh, cik, period, assets, lag(adsh) OVER in_order AS previous_adsh,
           lag(assets) OVER in_order AS previous_assets,
           assets::DOUBLE / previous_assets::DOUBLE AS ratio
    FROM ({KEY_FIGURES}) WHERE cik IS NOT NULL AND assets > 0
    WINDOW in_order AS (PARTITION BY cik ORDER BY period, accepted NULLS FIRST, adsh)
    QUALIFY assets >= 100 * previous_assets OR 100 * assets <= previous_assets
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT 'base_{kind}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
           {f"max(length({column}))" if data_type == "string" else "NULL"}::INTEGER AS max_length
    FROM base_{kind}
    """
    for kind, column_types in COLUMN_TYPES.items()
    for column, data_type in {**column_types, QUARTER_COLUMN: "string"}.items()
)

_NULLS_BY_RELEASE = " UNION ALL ".join(f"""
    SELECT 'base_{kind}' AS table_name, '{column}' AS column_name, dataset_quarter,
           count(*) AS n_rows, count(*) - count("{column}") AS n_null
    FROM base_{kind} GROUP BY dataset_quarter
    """ for kind, columns in COLUMN_TYPES.items() for column in columns)

CHECK_RELEASE_DRIFT = f"""
    SELECT * EXCLUDE (n_null, pooled),
           coalesce(abs(null_share - previous_null_share) >= greatest(
               0.05, 4 * sqrt(pooled * (1 - pooled) * (1 / n_rows + 1 / previous_rows))), false)
               AS has_drifted
    FROM (SELECT *, lag(n_rows) OVER releases AS previous_rows, n_null / n_rows AS null_share,
                 lag(n_null / n_rows) OVER releases AS previous_null_share,
                 (n_null + lag(n_null) OVER releases) / (n_rows + previous_rows) AS pooled
          FROM ({_NULLS_BY_RELEASE})
          WINDOW releases AS (PARTITION BY table_name, column_name ORDER BY dataset_quarter))
"""

CHECK_FILING_GAPS = """
    WITH periods AS (
        SELECT DISTINCT cik, period FROM base_sub
        WHERE cik IS NOT NULL AND period IS NOT NULL
          AND form IN ('10-K', '10-Q', '10-K/A', '10-Q/A')),
    gaps AS (
        SELECT cik, lag(period) OVER (PARTITION BY cik ORDER BY period) AS previous_period,
               period AS next_period, date_diff('month', previous_period, period) AS months
        FROM periods QUALIFY months > 3),
    figures AS (
        SELECT DISTINCT cik, tag, ddate, qtrs, uom FROM base_num JOIN base_sub USING (adsh)
        WHERE tag IS NOT NULL AND qtrs IS NOT NULL AND uom IS NOT NULL AND value IS NOT NULL
          AND segments IS NULL AND coreg IS NULL)
    SELECT cik, previous_period, next_period, ((months - 1) // 3)::INTEGER AS n_missing,
           (SELECT count(*) FROM figures f
            WHERE f.cik = gaps.cik AND ddate > previous_period AND ddate < next_period)
               AS n_recoverable
    FROM gaps
"""
