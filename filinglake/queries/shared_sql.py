"""DuckDB SQL fragments shared by the reference queries."""

FACTS = """
    SELECT n.adsh, n.tag, coalesce(n.value, -1)::DECIMAL(28, 4) AS value, p.stmt, p.plabel,
           n.dataset_quarter AS figure_quarter, p.dataset_quarter AS line_quarter
    FROM base_num n JOIN base_pre p ON n.adsh = p.adsh AND n.tag = p.tag
    WHERE p.stmt IN ('BS', 'IS', 'CF')
"""

PERCENT_OF_TOTAL = f"""
    SELECT adsh, tag, value, stmt, plabel, sum(value) OVER (PARTITION BY adsh) AS total_value,
           value::DOUBLE / nullif(total_value, 0)::DOUBLE * 100 AS percentage_of_total
    FROM ({FACTS}) WHERE stmt = 'BS'
"""

NAMED_FACTS = f"""
    SELECT s.name AS company_name, f.tag, f.value, f.stmt, f.plabel
    FROM ({FACTS}) f JOIN base_sub s ON f.adsh = s.adsh
"""

FILINGS = "SELECT DISTINCT * FROM base_sub"

# Maps each type to a predicate that checks whether the string column ``{0}`` can be cast to it.
CAST_PREDICATES = {
    "int": "regexp_full_match({0}, '-?[0-9]+') AND try_cast({0} AS INTEGER) IS NOT NULL",
    "bigint": "regexp_full_match({0}, '-?[0-9]+') AND try_cast({0} AS BIGINT) IS NOT NULL",
    "decimal": r"regexp_full_match({0}, '-?0*[0-9]{{1,24}}(\.[0-9]{{1,4}}0*)?')",
    "date": "regexp_full_match({0}, '[0-9]{{8}}') AND year(try_strptime({0}, '%Y%m%d')) > 0",
    "timestamp": (
        r"regexp_full_match({0}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') "
        "AND year(try_strptime({0}, '%Y-%m-%d %H:%M:%S')) > 0"
    ),
}

RAW_FIGURES = f"""
    SELECT adsh, tag, version, try_strptime(ddate, '%Y%m%d')::DATE AS ddate,
           try_cast(qtrs AS INTEGER) AS qtrs, uom, segments, coreg,
           try_cast(value AS DECIMAL(28, 4)) AS value, footnote, dataset_quarter, loaded_at,
           coalesce((r.ddate IS NULL OR {CAST_PREDICATES["date"].format("r.ddate")})
                AND (r.qtrs IS NULL OR {CAST_PREDICATES["int"].format("r.qtrs")})
                AND (r.value IS NULL OR {CAST_PREDICATES["decimal"].format("r.value")}), false)
               AS is_accepted
    FROM raw_num r
"""

ACCEPTED_FIGURES = f"""
    SELECT * EXCLUDE (loaded_at, is_accepted) FROM ({RAW_FIGURES}) WHERE is_accepted
"""

KEY_FIGURES = f"""
    SELECT s.*, f.* EXCLUDE (adsh) FROM ({FILINGS}) s LEFT JOIN (
        SELECT adsh,
               max(value) FILTER (tag = 'Assets' AND qtrs = 0) AS assets,
               max(value) FILTER (tag = 'AssetsCurrent' AND qtrs = 0) AS current_assets,
               max(value) FILTER (tag = 'Cash' AND qtrs = 0) AS cash,
               max(value) FILTER (tag = 'Liabilities' AND qtrs = 0) AS liabilities,
               max(value) FILTER (tag = 'LiabilitiesCurrent' AND qtrs = 0) AS current_liabilities,
               max(value) FILTER (tag = 'Equity' AND qtrs = 0) AS equity,
               max(value) FILTER (tag = 'Revenues' AND qtrs = span) AS revenues,
               max(value) FILTER (tag = 'CostOfRevenue' AND qtrs = span) AS cost_of_revenue,
               max(value) FILTER (tag = 'NetIncome' AND qtrs = span) AS net_income,
               max(value) FILTER (tag = 'OperatingCashFlow' AND qtrs = span) AS operating_cash_flow
        FROM base_num JOIN (SELECT adsh, period, if(form = '10-K', 4, 1) AS span FROM base_sub)
            USING (adsh)
        WHERE ddate = period AND uom = 'USD' AND segments IS NULL AND coreg IS NULL
        GROUP BY adsh
    ) f ON s.adsh = f.adsh
"""
