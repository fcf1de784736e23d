"""DuckDB reference SQL for `queries`, used by the tests to validate the Spark results."""

from foliograph.extract.sql import AUTHOR_ENTRIES, TAGGED_TOKENS

STREAM_AUTHOR_TOTALS = f"""
WITH {AUTHOR_ENTRIES}
SELECT sur_name, first_name, count(DISTINCT record_id) AS n_records,
       count(*) FILTER (priority = 1) AS n_first,
       make_timestamp(epoch_us(min(received_at))) AS first_seen,
       make_timestamp(epoch_us(max(received_at))) AS last_seen,
       coalesce(first(affiliation ORDER BY received_at DESC, record_id DESC, priority)
                FILTER (affiliation != ''), '') AS affiliation
FROM entries
WHERE sur_name || first_name != ''
GROUP BY sur_name, first_name
"""

STREAM_DAILY_KEYWORDS = f"""
WITH {TAGGED_TOKENS},
counted AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS day, lower(token) AS term,
           count(DISTINCT record_id) AS n_records, count(*) AS n_occurrences
    FROM tokens JOIN parsed_articles USING (record_id) ANTI JOIN stop_words ON lower(token) = word
    GROUP BY ALL
)
SELECT day, (row_number() OVER best)::INT AS rank, term, n_records, n_occurrences
FROM counted
WINDOW best AS (PARTITION BY day ORDER BY n_records DESC, n_occurrences DESC, term)
QUALIFY rank <= 10
"""

STREAM_EDGE_ARTICLE_MATCH = """
SELECT DISTINCT edge_id, author_id, article_id, priority, pmid,
       epoch_us(e.loaded_at) - epoch_us(a.loaded_at) AS lag_micros
FROM wrote_edges e JOIN article_vertices a USING (article_id)
WHERE abs(lag_micros) <= 3600000000
"""

STREAM_DANGLING_MONITOR = """
SELECT date_trunc('hour', make_timestamp(epoch_us(e.loaded_at))) AS hour_start, count(*) AS n_rows,
       count(DISTINCT edge_id) AS n_edges,
       count(DISTINCT edge_id) FILTER (a.article_id IS NULL) AS n_missing_article,
       count(DISTINCT edge_id) FILTER (k.keyword_id IS NULL) AS n_missing_keyword,
       count(DISTINCT edge_id) FILTER (term_count IS NULL) AS n_null_count
FROM present_in_edges e
LEFT JOIN article_vertices a ON a.article_id = e.article_id
LEFT JOIN keyword_vertices k ON k.keyword_id = e.keyword_id
GROUP BY 1
"""
