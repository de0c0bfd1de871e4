"""Reference SQL for :mod:`filinglake.queries.explorer`."""

from filinglake.queries.shared_sql import FACTS, FILINGS, NAMED_FACTS, PERCENT_OF_TOTAL
from filinglake.schemas import FACT_TABLE_NAMES, TABLE_KINDS

ADHOC_SQL = f"""
    SELECT sic, fy, count(DISTINCT adsh) AS n_filings, count(*) AS n_facts, max(value) AS largest
    FROM ({FACTS}) JOIN ({FILINGS}) USING (adsh)
    WHERE stmt = 'IS' AND tag = 'Revenues' AND form = '10-K' GROUP BY sic, fy
"""

SQL_CROSS_NAMESPACE = """
    SELECT schema_name, adsh,
           (SELECT max(name) FROM base_sub s WHERE s.adsh = r.adsh) AS company_name,
           count(*) AS raw_rows,
           (SELECT count(*) FROM base_num n WHERE n.adsh = r.adsh) AS stored_rows
    FROM raw_num r, unnest(['raw_staging', 'fact_table_staging']) namespaces(schema_name)
    WHERE adsh IS NOT NULL GROUP BY schema_name, adsh
"""

MATERIALIZE_VIEW = f"""
    SELECT tag, count(*) AS n_facts, count(*) FILTER (value < 0) AS n_negative
    FROM ({FACTS}) WHERE stmt = 'BS' GROUP BY tag
"""

MATERIALIZE_TABLE = f"""
    SELECT tag, count(*) AS n_facts, sum(value) AS total_value
    FROM ({FACTS}) WHERE stmt = 'CF' GROUP BY tag
"""

RESULT_COUNT = " UNION ALL ".join(
    f"SELECT '{namespace}' AS schema_name, '{name}' AS table_name, count(*) AS n_rows FROM {source}"
    for namespace, name, source in [
        *(("raw_staging", f"raw_{kind}", f"raw_{kind}") for kind in TABLE_KINDS),
        *(("fact_table_staging", kind, f"base_{kind}") for kind in TABLE_KINDS),
        *(
            ("fact_table_staging", name, f"({FACTS}) WHERE stmt = '{code}'")
            for code, name in FACT_TABLE_NAMES.items()
        ),
    ]
)

COMPANY_FACTS = NAMED_FACTS

COMPANY_SEARCH = rf"""
    SELECT search_text, f.*
    FROM ({NAMED_FACTS}) f
    JOIN unnest(['APPLE', 'o''', 'm_tual%inc', 'mü', '\xq']) searches(search_text)
        ON lower(company_name) LIKE '%' || lower(search_text) || '%'
    WHERE stmt = 'BS'
"""

_STATISTICS = """
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
"""

EXPLORER_SEARCH_EXPORT = f"""
    SELECT stmt, count(x) AS n_rows, {_STATISTICS}
    FROM unnest(['BS', 'IS', 'CF']) statements(stmt)
    LEFT JOIN (SELECT stmt, value::DOUBLE AS x FROM ({NAMED_FACTS})
               WHERE contains(lower(company_name), 'apple')) USING (stmt)
    GROUP BY stmt
"""

CSV_EXPORT = rf"""
    SELECT array_to_string(
        [if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"',
            coalesce(field, ''))
         FOR field IN [company_name, tag, value::VARCHAR, stmt, plabel]], ',') AS record
    FROM ({NAMED_FACTS}) WHERE stmt = 'BS'
"""

DESCRIBE_NUMERIC = f"""
    WITH mart AS ({PERCENT_OF_TOTAL})
""" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(x) AS count, {_STATISTICS}
    FROM (SELECT {column}::DOUBLE AS x FROM mart)
    """ for column in ("value", "total_value", "percentage_of_total")
)
