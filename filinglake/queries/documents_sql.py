"""Reference SQL for :mod:`filinglake.queries.documents`."""

from filinglake.queries.shared_sql import FACTS, FILINGS

JSON_EXPORT = "SELECT * FROM raw_num"

JSON_RECORDS = f"""
    SELECT '{{"adsh":' || to_json(adsh) || ',"tag":' || to_json(tag) || ',"value":' || value
           || ',"stmt":"CF","plabel":' || coalesce(to_json(plabel)::VARCHAR, 'null')
           || '}}' AS record
    FROM ({FACTS}) WHERE stmt = 'CF'
"""

FILING_DOCUMENTS = f"""
    WITH shown AS (
        SELECT DISTINCT adsh, struct_pack(stmt, tag, ddate, qtrs, uom, value) AS figure
        FROM base_num JOIN base_pre USING (adsh, tag)
        WHERE stmt IN ('BS', 'IS', 'CF') AND segments IS NULL AND coreg IS NULL
          AND ddate IS NOT NULL AND qtrs IS NOT NULL AND uom IS NOT NULL AND value IS NOT NULL)
    SELECT adsh, cik, name, form, period, coalesce(figures, []) AS figures
    FROM ({FILINGS})
    LEFT JOIN (SELECT adsh, list_sort(list(figure)) AS figures FROM shown GROUP BY adsh)
        USING (adsh)
"""
