"""DuckDB reference SQL for `queries`, used by the tests to validate the Spark jobs."""

from foliograph.extract.sql import AUTHOR_ENTRIES, KEYWORD_COUNTS, RECORDS

GRAPH_BUILD_RESUME = f"""
WITH {RECORDS}, {AUTHOR_ENTRIES}, {KEYWORD_COUNTS},
newest AS (
    SELECT record_id, concat_ws(chr(31), pmid, pmc, doi, full_title, publication_year) AS article_key
    FROM records
    QUALIFY row_number() OVER (PARTITION BY pmid, pmc, doi, full_title, publication_year
                               ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT 'wrote' AS label, sur_name || chr(31) || first_name AS source_key, article_key, priority AS weight
FROM padded_entries JOIN newest USING (record_id)
UNION ALL
SELECT 'present_in', keyword || chr(31) || tag, article_key, term_count
FROM padded_counts JOIN newest USING (record_id)
"""
