"""Reference SQL for the :mod:`filinglake.queries.loading` queries whose input SQL can read."""

from filinglake.queries.shared_sql import ACCEPTED_FIGURES, CAST_PREDICATES, RAW_FIGURES

TYPED_TABLES = ACCEPTED_FIGURES

LOAD_REJECTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, dataset_quarter, adsh, '{column}' AS column_name,
           '{expected_type}' AS expected_type, {column} AS raw_text
    FROM {table} WHERE {column} IS NOT NULL AND ({CAST_PREDICATES[expected_type].format(column)}) IS NOT TRUE
    """
    for table, column, expected_type in [
        ("raw_num", "ddate", "date"),
        ("raw_num", "qtrs", "int"),
        ("raw_num", "value", "decimal"),
        ("raw_pre", "report", "int"),
        ("raw_pre", "line", "int"),
        ("raw_sub", "cik", "bigint"),
        ("raw_sub", "sic", "int"),
        ("raw_sub", "fy", "int"),
        ("raw_sub", "period", "date"),
        ("raw_sub", "filed", "date"),
        ("raw_sub", "accepted", "timestamp"),
    ]
)

_NORMALIZED_FIGURES = r"""
    SELECT * EXCLUDE (signed) REPLACE (
        regexp_replace(trim(ddate), '^(\d{4})-(\d\d)-(\d\d)$', '\1\2\3') AS ddate,
        regexp_replace(trim(qtrs), '^(-?\d+)\.00?$', '\1') AS qtrs,
        if(regexp_full_match(signed, '-?\d+(,\d{3})+\.\d+'), replace(signed, ',', ''), signed)
            AS value)
    FROM (SELECT *, regexp_replace(regexp_replace(trim(value), '^\(([^-()]+)\)$', '-\1'),
                                   '^(-?)\$', '\1') AS signed
          FROM raw_num)
"""

REPAIR_REJECTS = f"""
    {ACCEPTED_FIGURES.replace("FROM raw_num", f"FROM ({_NORMALIZED_FIGURES})")}
    EXCEPT ALL {ACCEPTED_FIGURES}
"""

QUARTER_WRITE = "SELECT dataset_quarter, count(*) AS n_rows FROM base_pre GROUP BY ALL"

QUARTER_SCAN = "SELECT * FROM base_num WHERE dataset_quarter = '2023q4'"

VERIFY_LOAD = f"""
    WITH sent AS ({ACCEPTED_FIGURES}),
         lost AS (FROM sent EXCEPT ALL FROM base_num),
         surplus AS (FROM base_num EXCEPT ALL FROM sent),
         counts AS (
             SELECT dataset_quarter AS q, count(*) FILTER (is_accepted) AS source_rows,
                    count(*) FILTER (NOT is_accepted) AS rejected_rows
             FROM ({RAW_FIGURES}) GROUP BY ALL)
    SELECT q AS dataset_quarter, source_rows, rejected_rows,
           (SELECT count(*) FROM base_num t WHERE t.dataset_quarter = q) AS loaded_rows,
           (SELECT count(*) FROM lost t WHERE t.dataset_quarter = q) AS missing,
           (SELECT count(*) FROM surplus t WHERE t.dataset_quarter = q) AS extra
    FROM counts
"""
