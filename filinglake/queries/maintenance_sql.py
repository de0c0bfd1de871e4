"""Reference SQL for :mod:`filinglake.queries.maintenance`."""

from filinglake.queries.shared_sql import (
    ACCEPTED_FIGURES,
    FACTS,
    FILINGS,
    CAST_PREDICATES,
    RAW_FIGURES,
)
from filinglake.schemas import COLUMN_TYPES

QUARTER_RELOAD = f"""
    WITH fresh AS ({ACCEPTED_FIGURES}),
    final AS (
        SELECT *, if(dataset_quarter IN (SELECT dataset_quarter FROM base_num), 'replaced', 'added')
            AS action
        FROM fresh
        UNION ALL SELECT *, 'kept' FROM base_num ANTI JOIN fresh USING (dataset_quarter))
    SELECT dataset_quarter, action, count(*) AS n_rows, count(DISTINCT adsh) AS n_filings,
           sum(value) AS sum_value
    FROM final GROUP BY ALL
"""

FIGURE_MERGE = f"""
    WITH fresh AS (
        FROM ({RAW_FIGURES}) WHERE is_accepted AND adsh IS NOT NULL
        QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY adsh)),
    later AS (
        SELECT struct_pack(adsh, tag, version, ddate, qtrs, uom, segments, coreg) AS new_key,
               max(value) AS new_value
        FROM fresh GROUP BY ALL),
    earlier AS (
        SELECT struct_pack(adsh, tag, version, ddate, qtrs, uom, segments, coreg) AS old_key,
               max(value) AS old_value
        FROM base_num SEMI JOIN fresh USING (adsh) GROUP BY ALL)
    SELECT unnest(coalesce(old_key, new_key)),
           CASE WHEN old_key IS NULL THEN 'insert' WHEN new_key IS NULL THEN 'delete'
                ELSE 'update' END AS action,
           old_value, new_value
    FROM earlier FULL JOIN later ON old_key IS NOT DISTINCT FROM new_key
    WHERE old_key IS NULL OR new_key IS NULL OR old_value IS DISTINCT FROM new_value
"""


def _corrected_table_sql(kind: str, columns: str) -> str:
    """Return SQL that selects ``columns`` from a typed table with corrections applied.

    Each filing's latest valid raw rows replace its existing rows.
    """
    valid_row_predicate = " AND ".join(
        f"({name} IS NULL OR {CAST_PREDICATES[data_type.partition('(')[0]].format(name)})"
        for name, data_type in COLUMN_TYPES[kind].items()
        if data_type != "string"
    )
    return f"""
        WITH fresh AS (
            FROM raw_{kind} WHERE adsh IS NOT NULL AND {valid_row_predicate}
            QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY adsh))
        SELECT {columns} FROM fresh
        UNION ALL SELECT {columns} FROM base_{kind} ANTI JOIN fresh USING (adsh)
    """


CORRECTIONS_TO_FACTS = f"""
    WITH earlier AS (
        SELECT adsh, stmt, count(*) AS n, sum(value) AS total FROM ({FACTS}) GROUP BY ALL),
    later AS (
        SELECT adsh, stmt, count(*) AS n, sum(coalesce(amount, -1)) AS total
        FROM ({_corrected_table_sql("num", "adsh, tag, try_cast(value AS DECIMAL(28, 4)) AS amount")})
        JOIN ({_corrected_table_sql("pre", "adsh, tag, stmt")}) USING (adsh, tag)
        WHERE stmt IN ('BS', 'IS', 'CF') GROUP BY ALL),
    names AS (
        SELECT adsh, max(name) AS company_name
        FROM ({_corrected_table_sql("sub", "adsh, name")}) GROUP BY ALL)
    SELECT adsh, stmt, coalesce(earlier.n, 0) AS rows_before, coalesce(later.n, 0) AS rows_after,
           earlier.total AS total_before, later.total AS total_after, company_name
    FROM earlier FULL JOIN later USING (adsh, stmt) LEFT JOIN names USING (adsh)
"""

# Expected output of ``raw_compaction``, excluding the file counts.
RAW_TABLE_CONTENTS = " UNION ALL ".join(f"""
    SELECT 'raw_{kind}' AS table_name, dataset_quarter, count(*) AS n_rows,
           count(DISTINCT loaded_at) AS n_loads,
           sum(list_count([{", ".join(columns)}]))::BIGINT AS n_filled,
           sum(length(concat({", ".join(columns)})))::BIGINT AS n_chars
    FROM raw_{kind} GROUP BY dataset_quarter
    """ for kind, columns in COLUMN_TYPES.items())

SUBMISSION_UPSERT = f"""
    WITH usable AS (
        SELECT adsh, try_cast(cik AS BIGINT) AS cik, name, try_cast(sic AS INTEGER) AS sic,
               loaded_at
        FROM raw_sub r
        WHERE adsh IS NOT NULL AND (r.cik IS NULL OR {CAST_PREDICATES["bigint"].format("r.cik")})
          AND (r.sic IS NULL OR {CAST_PREDICATES["int"].format("r.sic")})),
    winners AS (
        SELECT adsh, cik, name, sic FROM usable
        QUALIFY row_number() OVER (PARTITION BY adsh ORDER BY loaded_at DESC,
            name DESC NULLS LAST, cik DESC NULLS LAST, sic DESC NULLS LAST) = 1),
    known AS (SELECT adsh, cik, name, sic FROM ({FILINGS})),
    changed AS (FROM winners EXCEPT FROM known)
    SELECT *, if(adsh IN (SELECT adsh FROM known), 'updated', 'inserted') AS action FROM changed
    UNION ALL SELECT *, 'unchanged' FROM known ANTI JOIN changed USING (adsh)
"""

METRICS_INCREMENTAL_REFRESH = f"""
    SELECT adsh, count(*) FILTER (is_earlier) AS rows_before,
           sum(value) FILTER (is_earlier) AS total_before,
           count(*) AS rows_after, sum(value) AS total_after
    FROM (SELECT *, greatest(figure_quarter, line_quarter) < '2023q4' AS is_earlier FROM ({FACTS}))
    WHERE stmt = 'BS' GROUP BY adsh
"""

COMPANY_HISTORY = f"""
    WITH marked AS (
        SELECT *, lag((name, sic)) OVER (PARTITION BY cik ORDER BY accepted, adsh)
                  IS DISTINCT FROM (name, sic) AS starts
        FROM ({FILINGS}) WHERE cik IS NOT NULL AND accepted IS NOT NULL),
    numbered AS (
        SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY cik ORDER BY accepted, adsh))::INTEGER
            AS version_no
        FROM marked)
    SELECT cik, version_no, name, sic, min(accepted) AS valid_from,
           lead(min(accepted)) OVER (PARTITION BY cik ORDER BY version_no) AS valid_to,
           count(*) AS n_filings
    FROM numbered GROUP BY cik, version_no, name, sic
"""

TAG_DICTIONARY = """
    SELECT DISTINCT tag, version, custom, datatype, iord, crdr, tlabel, doc,
           first_quarter, last_quarter, n_quarters
    FROM base_tag JOIN (
        SELECT tag, version, min(dataset_quarter) AS first_quarter,
               max(dataset_quarter) AS last_quarter, count(DISTINCT dataset_quarter) AS n_quarters
        FROM base_tag GROUP BY ALL) USING (tag, version)
    WHERE dataset_quarter = last_quarter
"""
