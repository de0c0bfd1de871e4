"""Reference SQL for :mod:`filinglake.queries.analytics`."""

from filinglake.queries.shared_sql import FILINGS, KEY_FIGURES

_REPORT_VERSIONS = f"""
    SELECT *, if(ends_with(form, '/A'), form[:-3], form) AS base_form FROM ({FILINGS})
    WHERE cik IS NOT NULL AND period IS NOT NULL AND form IS NOT NULL
"""

CURRENT_FILINGS = f"""
    SELECT cik, period, base_form, last(adsh ORDER BY accepted NULLS FIRST, adsh) AS adsh,
           last(form ORDER BY accepted NULLS FIRST, adsh) AS form,
           first(adsh ORDER BY accepted NULLS FIRST, adsh) AS first_adsh, count(*) AS n_filings
    FROM ({_REPORT_VERSIONS}) GROUP BY cik, period, base_form
"""

AMENDMENT_CHANGES = f"""
    WITH pairs AS (
        SELECT adsh, lag(adsh) OVER (PARTITION BY cik, period, base_form
                                     ORDER BY accepted NULLS FIRST, adsh) AS previous_adsh
        FROM ({_REPORT_VERSIONS}) QUALIFY ends_with(form, '/A') AND previous_adsh IS NOT NULL),
    figures AS (
        SELECT adsh AS filing, struct_pack(tag, ddate, qtrs, uom, segments, coreg) AS figure,
               max(value) AS value
        FROM base_num WHERE tag IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
    o AS (FROM pairs JOIN figures ON filing = previous_adsh),
    n AS (FROM pairs JOIN figures ON filing = adsh)
    SELECT coalesce(o.adsh, n.adsh) AS adsh,
           coalesce(o.previous_adsh, n.previous_adsh) AS previous_adsh,
           unnest(coalesce(o.figure, n.figure)),
           CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           o.value AS old_value, n.value AS new_value
    FROM o FULL JOIN n ON o.adsh = n.adsh AND o.figure IS NOT DISTINCT FROM n.figure
    WHERE o.value IS DISTINCT FROM n.value
"""

FILING_TIMELINESS = f"""
    SELECT filed_quarter, form, count(*) AS n_filings, quantile_cont(days, 0.5) AS median_days,
           quantile_cont(days, 0.9) AS p90_days, max(days)::INTEGER AS max_days,
           count(*) FILTER (dataset_quarter > filed_quarter) AS n_late_release
    FROM (SELECT *, filed - period AS days,
                 strftime(filed, '%Yq') || quarter(filed) AS filed_quarter
          FROM ({FILINGS}))
    WHERE form IS NOT NULL AND days IS NOT NULL GROUP BY filed_quarter, form
"""

COREGISTRANT_GROUPS = """
    WITH RECURSIVE named AS (
        SELECT cik, try_cast(piece AS BIGINT) AS partner
        FROM (SELECT cik, unnest(string_split(aciks, ' ')) AS piece FROM base_sub)
        WHERE cik IS NOT NULL AND regexp_full_match(piece, '[0-9]{1,18}')),
    links AS (
        FROM named UNION SELECT partner, cik FROM named
        UNION SELECT cik, cik FROM base_sub WHERE cik IS NOT NULL),
    reached(cik, origin) AS (
        SELECT cik, cik FROM links GROUP BY cik HAVING cik <= min(partner)
        UNION SELECT partner, origin FROM reached JOIN links USING (cik))
    SELECT cik, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY cik
"""

STATEMENT_AS_PRESENTED = f"""
    WITH candidates AS (
        SELECT adsh, tag, version, ddate, qtrs, uom, value, period
        FROM base_num JOIN ({FILINGS}) USING (adsh)
        WHERE segments IS NULL AND coreg IS NULL
          AND qtrs IS NOT NULL AND uom IS NOT NULL AND value IS NOT NULL),
    present AS (
        SELECT adsh, tag, version, qtrs, uom, value FROM candidates WHERE ddate = period
        QUALIFY row_number() OVER (PARTITION BY adsh, tag, version
                                   ORDER BY qtrs, uom, value DESC) = 1),
    comparative AS (
        SELECT adsh, tag, version, qtrs, uom, ddate AS prior_ddate, value AS prior_value
        FROM candidates WHERE ddate < period
        QUALIFY row_number() OVER (PARTITION BY adsh, tag, version, qtrs, uom
                                   ORDER BY ddate DESC, value DESC) = 1),
    lines AS (
        SELECT DISTINCT adsh, stmt, report, line, tag, version, plabel FROM base_pre
        WHERE stmt IN ('BS', 'IS', 'CF')
          AND adsh IN (SELECT adsh FROM base_sub WHERE period IS NOT NULL))
    SELECT lines.*, present.qtrs, present.uom, value, prior_ddate, prior_value
    FROM lines LEFT JOIN present USING (adsh, tag, version)
    LEFT JOIN comparative USING (adsh, tag, version, qtrs, uom)
"""

COMMON_SIZE_STATEMENTS = """
    WITH used AS (
        FROM base_num WHERE coreg IS NULL AND ddate IS NOT NULL AND qtrs IS NOT NULL
            AND uom IS NOT NULL AND value IS NOT NULL),
    based AS (
        SELECT adsh, stmt, tag, ddate, qtrs, uom, segments, value,
               (SELECT max(b.value) FROM used b
                WHERE b.adsh = u.adsh AND b.ddate = u.ddate AND b.qtrs = u.qtrs AND b.uom = u.uom
                  AND b.segments IS NULL AND b.tag = if(stmt = 'BS', 'Assets', 'Revenues'))
                   AS base_value
        FROM used u
        JOIN (SELECT DISTINCT adsh, tag, stmt FROM base_pre WHERE stmt IN ('BS', 'IS'))
            USING (adsh, tag))
    SELECT *, value::DOUBLE / nullif(base_value, 0)::DOUBLE * 100 AS percentage FROM based
"""

SEGMENT_CONCENTRATION = """
    WITH members AS (
        SELECT adsh, tag, ddate, qtrs, uom, split_part(segments, '=', 1) AS axis,
               rtrim(split_part(segments, '=', 2), ';') AS member, max(value) AS amount
        FROM base_num
        WHERE coreg IS NULL AND regexp_full_match(segments, '[^=;]+=[^=;]+;') AND adsh IS NOT NULL
          AND tag IS NOT NULL AND ddate IS NOT NULL AND qtrs IS NOT NULL AND uom IS NOT NULL
          AND value IS NOT NULL
        GROUP BY ALL)
    SELECT adsh, tag, ddate, qtrs, uom, axis, count(*) AS n_members, sum(amount) AS segment_total,
           first(member ORDER BY amount DESC, member) AS top_member, max(amount) AS top_value,
           max(amount)::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS top_share
    FROM members GROUP BY ALL
"""

FILING_FUNDAMENTALS = f"""
    SELECT adsh, cik, name AS company_name, form, period,
           assets, liabilities, equity, cash, revenues, net_income
    FROM ({KEY_FIGURES}) WHERE form IN ('10-K', '10-Q')
"""

FINANCIAL_RATIOS = f"""
    SELECT adsh, cik, fy,
           current_assets::DOUBLE / nullif(current_liabilities, 0) AS current_ratio,
           liabilities::DOUBLE / nullif(equity, 0) AS debt_to_equity,
           (revenues - cost_of_revenue)::DOUBLE / nullif(revenues, 0) AS gross_margin,
           net_income::DOUBLE / nullif(revenues, 0) AS net_margin,
           net_income::DOUBLE / nullif(assets, 0) AS return_on_assets,
           operating_cash_flow::DOUBLE / nullif(net_income, 0) AS cash_conversion
    FROM ({KEY_FIGURES}) WHERE form = '10-K'
"""

POINT_IN_TIME_ASSETS = f"""
    SELECT cik, as_of, adsh, period, assets, equity
    FROM ({KEY_FIGURES})
    JOIN (SELECT last_day(DATE '2021-01-01' + to_months(n::INTEGER)) AS as_of FROM range(36) t(n))
        ON filed <= as_of
    WHERE cik IS NOT NULL AND assets IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cik, as_of
                               ORDER BY period DESC, filed DESC, adsh DESC) = 1
"""

_LATEST_REPORTED = """
    SELECT cik, tag, last_day(ddate) AS period_end, year(ddate) * 12 + month(ddate) AS month_no,
           qtrs, value
    FROM base_num JOIN base_sub USING (adsh)
    WHERE uom = 'USD' AND segments IS NULL AND coreg IS NULL
      AND ddate IS NOT NULL AND value IS NOT NULL AND cik IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cik, tag, period_end, qtrs
                               ORDER BY accepted DESC NULLS LAST, adsh DESC, value DESC) = 1
"""

REVENUE_GROWTH = f"""
    WITH won AS (FROM ({_LATEST_REPORTED}) WHERE tag = 'Revenues' AND qtrs IN (1, 4))
    SELECT w.cik, w.period_end, w.qtrs, w.value AS revenues, p.value AS prior_revenues,
           if(p.value > 0, (w.value - p.value)::DOUBLE / p.value::DOUBLE, NULL) AS growth
    FROM won w LEFT JOIN won p ON p.cik = w.cik AND p.qtrs = w.qtrs AND p.month_no = w.month_no - 12
"""

QUARTERLY_CASH_FLOW = f"""
    WITH won AS (
        FROM ({_LATEST_REPORTED}) WHERE qtrs BETWEEN 1 AND 4
            AND tag IN ('OperatingCashFlow', 'InvestingCashFlow', 'FinancingCashFlow'))
    SELECT w.cik, w.tag, w.period_end, w.qtrs, w.value AS year_to_date,
           if(w.qtrs = 1, w.value, w.value - p.value)::DECIMAL(38, 4) AS quarter_value
    FROM won w LEFT JOIN won p
        ON p.cik = w.cik AND p.tag = w.tag AND p.qtrs = w.qtrs - 1 AND p.month_no = w.month_no - 3
"""

TRAILING_REVENUE = f"""
    WITH won AS (FROM ({_LATEST_REPORTED}) WHERE tag = 'Revenues'),
    quarters AS (
        FROM (SELECT cik, period_end, month_no, value::DECIMAL(38, 4) AS amount, false AS derived
              FROM won WHERE qtrs = 1
              UNION ALL
              SELECT y.cik, y.period_end, y.month_no, y.value - p.value, true
              FROM won y JOIN won p ON p.cik = y.cik AND p.month_no = y.month_no - 3
              WHERE y.qtrs = 4 AND p.qtrs = 3)
        QUALIFY row_number() OVER (PARTITION BY cik, period_end ORDER BY derived) = 1)
    SELECT q.cik, q.period_end, q.amount AS quarter_revenues, q.derived,
           if(count(*) = 4, sum(p.amount), NULL) AS trailing_revenues
    FROM quarters q JOIN quarters p ON p.cik = q.cik AND q.month_no - p.month_no IN (0, 3, 6, 9)
    GROUP BY q.cik, q.period_end, q.amount, q.derived
"""

RESTATED_FIGURES = """
    WITH reported AS (
        SELECT cik, tag, ddate, qtrs, uom, adsh, accepted, max(value) AS value
        FROM base_num JOIN base_sub USING (adsh)
        WHERE segments IS NULL AND coreg IS NULL AND cik IS NOT NULL AND tag IS NOT NULL
          AND ddate IS NOT NULL AND qtrs IS NOT NULL AND uom IS NOT NULL AND value IS NOT NULL
        GROUP BY ALL)
    SELECT cik, tag, ddate, qtrs, uom,
           first(adsh ORDER BY accepted NULLS FIRST, adsh) AS original_adsh,
           first(value ORDER BY accepted NULLS FIRST, adsh) AS original_value,
           last(adsh ORDER BY accepted NULLS FIRST, adsh) AS latest_adsh,
           last(value ORDER BY accepted NULLS FIRST, adsh) AS latest_value,
           (latest_value - original_value)::DECIMAL(38, 4) AS difference, count(*) AS n_filings
    FROM reported GROUP BY cik, tag, ddate, qtrs, uom HAVING difference <> 0
"""

LOSS_STREAKS = f"""
    WITH taken AS (
        SELECT cik, period, net_income FROM ({KEY_FIGURES})
        WHERE form IN ('10-K', '10-Q') AND cik IS NOT NULL AND period IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY cik, period
                                   ORDER BY accepted DESC NULLS LAST, adsh DESC) = 1),
    marked AS (
        SELECT *, period = max(period) OVER (PARTITION BY cik) AS is_last,
               (lag(net_income) OVER in_order < 0
                AND date_diff('month', lag(period) OVER in_order, period) = 3) IS NOT TRUE AS starts
        FROM taken WINDOW in_order AS (PARTITION BY cik ORDER BY period)),
    losses AS (
        SELECT *, max(if(starts, period, NULL)) OVER (PARTITION BY cik ORDER BY period)
            AS first_period
        FROM marked WHERE net_income < 0)
    SELECT cik, first_period, max(period) AS last_period, count(*) AS n_reports,
           bool_or(is_last) AS ongoing
    FROM losses GROUP BY cik, first_period HAVING count(*) >= 3
"""

_ANNUAL_REPORTS = f"""
    FROM ({KEY_FIGURES}) WHERE form = '10-K' AND cik IS NOT NULL AND fy IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cik, fy ORDER BY accepted DESC NULLS LAST, adsh DESC) = 1
"""

INDUSTRY_BENCHMARKS = f"""
    SELECT *, count(*) OVER (PARTITION BY sic, fy) AS n_peers,
           median(net_margin) OVER (PARTITION BY sic, fy) AS industry_median,
           rank() OVER (PARTITION BY sic, fy ORDER BY net_margin DESC) AS margin_rank
    FROM (SELECT cik, fy, sic, net_income::DOUBLE / revenues::DOUBLE AS net_margin
          FROM ({_ANNUAL_REPORTS})
          WHERE sic IS NOT NULL AND net_income IS NOT NULL AND revenues > 0)
"""

INDUSTRY_LEADERS = f"""
    SELECT sic, fy,
           (row_number() OVER (PARTITION BY sic, fy ORDER BY revenues DESC, cik))::INTEGER
               AS revenue_rank,
           cik, name AS company_name, revenues,
           revenues::DOUBLE / (sum(revenues) OVER (PARTITION BY sic, fy))::DOUBLE AS market_share
    FROM ({_ANNUAL_REPORTS}) WHERE sic IS NOT NULL AND revenues > 0 QUALIFY revenue_rank <= 5
"""

INDUSTRY_ROLLUP = f"""
    SELECT CASE grouping(sector, sic) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END
               AS level,
           fy, sector, sic, count(*) AS n_companies, sum(assets) AS total_assets,
           sum(revenues) AS total_revenues, sum(net_income) AS total_net_income
    FROM (SELECT *, floor(sic / 1000)::INTEGER AS sector FROM ({_ANNUAL_REPORTS}))
    GROUP BY fy, ROLLUP (sector, sic)
"""

TAG_USAGE = """
    WITH lines AS (
        SELECT stmt, tag, adsh, version, cik, nullif(trim(lower(plabel), ' '), '') AS label
        FROM base_pre LEFT JOIN base_sub USING (adsh)
        WHERE stmt IN ('BS', 'IS', 'CF') AND adsh IS NOT NULL AND tag IS NOT NULL),
    commonest AS (
        SELECT stmt, tag, first(label ORDER BY votes DESC, label) AS common_label
        FROM (SELECT stmt, tag, label, count(DISTINCT adsh) AS votes FROM lines
              WHERE label IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)
    SELECT stmt, tag, count(DISTINCT adsh) AS n_filings, count(DISTINCT cik) AS n_companies,
           count(DISTINCT adsh) FILTER (version = adsh) AS n_custom_filings,
           count(DISTINCT label) AS n_labels, common_label
    FROM lines LEFT JOIN commonest USING (stmt, tag) GROUP BY ALL
"""
