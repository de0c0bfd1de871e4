"""Reference SQL for :mod:`filinglake.queries.streams`: each job's output after all input."""

from filinglake.queries.shared_sql import FACTS, FILINGS, RAW_FIGURES

STREAM_FACTS = f"""
    SELECT adsh, tag, value, stmt, plabel, figure_quarter AS dataset_quarter FROM ({FACTS})
"""

STREAM_FILING_TOTALS = f"""
    SELECT adsh, stmt, count(*) AS n_facts, sum(value) AS total_value,
           max(figure_quarter) AS last_quarter
    FROM ({FACTS}) GROUP BY ALL
"""

STREAM_DAILY_FILINGS = f"""
    SELECT make_timestamp(epoch_us(accepted))::DATE AS accepted_day, form, count(*) AS n_filings,
           count(*) - count(sic) AS n_without_sic
    FROM ({FILINGS}) WHERE accepted IS NOT NULL AND form IS NOT NULL GROUP BY ALL
"""

STREAM_LATEST_FILING = """
    SELECT cik, adsh, name, sic, form, period, accepted FROM base_sub WHERE cik IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cik ORDER BY accepted DESC NULLS LAST, adsh DESC) = 1
"""

STREAM_REJECT_MONITOR = f"""
    SELECT dataset_quarter, to_timestamp(floor(epoch_us(loaded_at) / 3.6e9) * 3600) AS load_hour,
           count(*) AS n_rows, count(*) FILTER (NOT is_accepted) AS n_rejected,
           count(*) FILTER (is_accepted AND (adsh IS NULL OR tag IS NULL)) AS n_null_key,
           count(*) FILTER (is_accepted AND qtrs NOT BETWEEN 0 AND 4) AS n_bad_qtrs
    FROM ({RAW_FIGURES}) GROUP BY ALL
"""
