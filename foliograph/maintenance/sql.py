"""DuckDB reference SQL for the results in `queries`, used by the tests to validate the Spark jobs."""

from foliograph.extract.sql import AUTHOR_ENTRIES, KEYWORD_COUNTS, RECORDS
from foliograph.sources.sql import BLANKED_FIELDS, EXPORTED_EDGES

BLANKED_VERTICES = f"""
articles AS (SELECT article_id, {BLANKED_FIELDS} FROM article_vertices),
authors AS (
    SELECT author_id, coalesce(sur_name, '') AS sur_name, coalesce(first_name, '') AS first_name,
           coalesce(affiliation, '') AS affiliation
    FROM author_vertices
),
keywords AS (
    SELECT keyword_id, coalesce(keyword, '') AS keyword, coalesce(tag, '') AS tag FROM keyword_vertices
)"""

ALL_EDGES = """
all_vertices AS (
    SELECT 'article' AS vertex_label, article_id AS vertex_id FROM article_vertices
    UNION ALL SELECT 'author', author_id FROM author_vertices
    UNION ALL SELECT 'keyword', keyword_id FROM keyword_vertices
),
all_edges AS (
    SELECT 'wrote' AS edge_label, 'author' AS source_label, edge_id, author_id AS source_id, article_id,
           priority AS weight
    FROM wrote_edges
    UNION
    SELECT 'present_in', 'keyword', edge_id, keyword_id, article_id, term_count FROM present_in_edges
),
all_ends AS (
    SELECT edge_label, edge_id, weight, source_label AS vertex_label, source_id AS vertex_id,
           'article' AS far_label, article_id AS far_id
    FROM all_edges
    UNION ALL
    SELECT edge_label, edge_id, weight, 'article', article_id, source_label, source_id FROM all_edges
),
stored_ends AS (
    SELECT * FROM all_ends SEMI JOIN all_vertices USING (vertex_label, vertex_id)
    SEMI JOIN all_vertices far ON far.vertex_label = far_label AND far.vertex_id = far_id
)"""

WINNERS = f"""{RECORDS},
winners AS (
    SELECT * FROM records WHERE pmid || pmc || doi != ''
    QUALIFY row_number() OVER (PARTITION BY pmid, pmc, doi ORDER BY received_at DESC, record_id DESC) = 1
)"""

KEY_UNIQUENESS_AUDIT = f"""
WITH {BLANKED_VERTICES},
keyed AS (
    SELECT 'article' AS label, pmc AS key_1, pmid AS key_2, doi AS key_3, article_id AS id FROM articles
    UNION ALL SELECT 'author', sur_name, first_name, affiliation, author_id FROM authors
    UNION ALL SELECT 'keyword', keyword, tag, '', keyword_id FROM keywords
)
SELECT label, key_1, key_2, key_3, count(*) AS n_vertices, min(id) AS first_vertex_id,
       max(id) AS last_vertex_id, label != 'author' AS must_be_unique
FROM keyed
GROUP BY label, key_1, key_2, key_3
HAVING count(*) > 1
"""

STORE_INTEGRITY_AUDIT = f"""
WITH {ALL_EDGES},
expected AS (
    SELECT 'wrote' AS edge_label, * FROM all_vertices WHERE vertex_label != 'keyword'
    UNION ALL
    SELECT 'present_in', * FROM all_vertices WHERE vertex_label != 'author'
)
SELECT edge_label, vertex_label, vertex_id, 'missing_vertex' AS problem, count(*) AS n_edges
FROM all_ends ANTI JOIN all_vertices USING (vertex_label, vertex_id)
GROUP BY ALL
UNION ALL
SELECT *, 'no_edges', 0 FROM expected ANTI JOIN all_ends USING (edge_label, vertex_label, vertex_id)
"""

AUTHOR_ORDER_AUDIT = """
WITH pairs AS (
    SELECT *, count(*) OVER (PARTITION BY article_id, priority) AS n_holders,
           count(*) OVER (PARTITION BY article_id, author_id) AS n_places
    FROM (SELECT DISTINCT article_id, author_id, priority FROM wrote_edges)
)
SELECT article_id, count(*) AS n_entries,
       count(*) FILTER (priority IS NULL OR priority < 1) AS n_unranked,
       count(DISTINCT priority) FILTER (priority >= 1 AND n_holders > 1) AS n_shared,
       greatest(max(priority), 0) - count(DISTINCT priority) FILTER (priority >= 1) AS n_gaps,
       count(DISTINCT author_id) FILTER (n_places > 1) AS n_repeated_authors
FROM pairs
GROUP BY article_id
HAVING n_unranked + n_shared + n_gaps + n_repeated_authors > 0
"""

ARTICLE_UPSERT = f"""
WITH {BLANKED_VERTICES}, {WINNERS}
SELECT article_id, article_id AS stored_id, pmid, pmc, doi,
       coalesce(w.full_title, a.full_title) AS full_title,
       coalesce(w.publication_year, a.publication_year) AS publication_year,
       if(w.full_title != a.full_title OR w.publication_year != a.publication_year, 'updated', 'unchanged')
           AS action
FROM articles a LEFT JOIN winners w USING (pmid, pmc, doi)
UNION ALL
SELECT (SELECT coalesce(max(article_id), -1) FROM articles) + row_number() OVER (ORDER BY pmid, pmc, doi),
       NULL, pmid, pmc, doi, full_title, publication_year, 'inserted'
FROM winners ANTI JOIN articles USING (pmid, pmc, doi)
"""

AUTHOR_UPSERT = f"""
WITH {BLANKED_VERTICES}, {AUTHOR_ENTRIES},
delivered AS (SELECT sur_name, first_name, affiliation, count(*) AS n_entries FROM entries GROUP BY ALL),
known AS (SELECT sur_name, first_name, affiliation, min(author_id) AS stored_id FROM authors GROUP BY ALL)
SELECT *, if(stored_id IS NULL, 'inserted', 'matched') AS action,
       coalesce(stored_id, (SELECT coalesce(max(author_id), -1) FROM authors)
           + row_number() OVER (PARTITION BY stored_id ORDER BY sur_name, first_name, affiliation)
       ) AS author_id
FROM delivered LEFT JOIN known USING (sur_name, first_name, affiliation)
"""

WROTE_EDGE_DEPOSIT = f"""
WITH {BLANKED_VERTICES}, {EXPORTED_EDGES},
resolved AS (
    SELECT file_id, position,
           (SELECT min(article_id) FROM articles a
            WHERE a.pmid = e.pmid AND a.pmc = e.pmc AND a.doi = e.doi AND a.pmid || a.pmc || a.doi != ''
           ) AS article_id,
           (SELECT min(author_id) FROM authors a
            WHERE a.sur_name = e.sur_name AND a.first_name = e.first_name AND a.affiliation = e.affiliation
           ) AS author_id,
           priority
    FROM exported e
)
SELECT *, CASE
    WHEN article_id IS NULL THEN 'no_article'
    WHEN author_id IS NULL THEN 'no_author'
    WHEN priority IS NULL OR priority < 1 THEN 'bad_priority'
    WHEN EXISTS (FROM wrote_edges w
                 WHERE w.author_id = r.author_id AND w.article_id = r.article_id AND w.priority = r.priority)
        THEN 'exists'
    WHEN row_number() OVER (PARTITION BY author_id, article_id, priority ORDER BY file_id, position) > 1
        THEN 'repeat'
    ELSE 'inserted' END AS outcome
FROM resolved r
"""

KEYWORD_EDGE_REFRESH = f"""
WITH {BLANKED_VERTICES}, {WINNERS}, {KEYWORD_COUNTS},
refreshed AS (SELECT article_id, record_id FROM articles JOIN winners USING (pmid, pmc, doi)),
fresh AS (
    SELECT article_id, keyword, tag, term_count AS new_count
    FROM refreshed JOIN padded_counts USING (record_id)
),
stale AS (
    SELECT article_id, keyword, tag, max(term_count) AS old_count, true AS was_stored
    FROM refreshed JOIN present_in_edges USING (article_id) JOIN keywords USING (keyword_id)
    GROUP BY ALL
)
SELECT article_id, keyword, tag, old_count, new_count,
       CASE WHEN was_stored IS NULL THEN 'inserted' WHEN new_count IS NULL THEN 'deleted'
            WHEN old_count = new_count THEN 'unchanged' ELSE 'updated' END AS action
FROM stale FULL JOIN fresh USING (article_id, keyword, tag)
"""

WROTE_EDGE_REFRESH = f"""
WITH {BLANKED_VERTICES}, {WINNERS}, {AUTHOR_ENTRIES},
refreshed AS (SELECT article_id, record_id FROM articles JOIN winners USING (pmid, pmc, doi)),
fresh AS (
    SELECT article_id, sur_name, first_name, affiliation, priority
    FROM refreshed JOIN padded_entries USING (record_id)
),
stale AS (
    SELECT article_id, sur_name, first_name, affiliation, priority
    FROM refreshed JOIN wrote_edges USING (article_id) JOIN authors USING (author_id)
)
SELECT *, 'inserted' AS action FROM (FROM fresh EXCEPT FROM stale)
UNION ALL SELECT *, 'deleted' FROM (FROM stale EXCEPT FROM fresh)
UNION ALL SELECT *, 'unchanged' FROM (FROM stale INTERSECT FROM fresh)
"""

GRAPH_DELIVERY_MERGE = f"""
WITH {BLANKED_VERTICES}, {WINNERS}, {AUTHOR_ENTRIES}, {KEYWORD_COUNTS},
unseen AS (SELECT record_id FROM winners ANTI JOIN articles USING (pmid, pmc, doi)),
actions AS (
    SELECT 'article' AS label, action FROM ({ARTICLE_UPSERT})
    UNION ALL SELECT 'wrote', action FROM ({WROTE_EDGE_REFRESH})
    UNION ALL SELECT 'present_in', action FROM ({KEYWORD_EDGE_REFRESH})
    UNION ALL SELECT 'wrote', 'inserted' FROM unseen JOIN padded_entries USING (record_id)
    UNION ALL SELECT 'present_in', 'inserted' FROM unseen JOIN padded_counts USING (record_id)
)
SELECT label, action, count(*) AS n FROM actions GROUP BY ALL
"""

DUPLICATE_VERTEX_MERGE = f"""
WITH {BLANKED_VERTICES}, {ALL_EDGES},
article_map AS (
    SELECT article_id AS old_id, min(article_id) OVER (PARTITION BY pmid, pmc, doi) AS new_id
    FROM articles WHERE pmid || pmc || doi != ''
),
keyword_map AS (
    SELECT keyword_id AS old_id, min(keyword_id) OVER (PARTITION BY keyword, tag) AS new_id FROM keywords
)
SELECT edge_label, coalesce(k.new_id, source_id) AS source_id, coalesce(a.new_id, article_id) AS article_id,
       if(edge_label = 'wrote', min(weight), max(weight)) AS weight, count(*) AS n_edges,
       coalesce(bool_or(k.new_id != k.old_id OR a.new_id != a.old_id), false) AS moved
FROM all_edges
LEFT JOIN article_map a ON a.old_id = article_id
LEFT JOIN keyword_map k ON k.old_id = CASE WHEN source_label = 'keyword' THEN source_id END
GROUP BY 1, 2, 3
"""

ARTICLE_WITHDRAWAL = f"""
WITH {BLANKED_VERTICES}, {ALL_EDGES},
asked AS (
    SELECT coalesce(pmid, '') AS pmid, coalesce(pmc, '') AS pmc, coalesce(doi, '') AS doi
    FROM lookup_requests WHERE kind = 'article'
),
withdrawn AS (SELECT article_id FROM articles SEMI JOIN asked USING (pmid, pmc, doi) WHERE pmid || pmc || doi != ''),
fates AS (SELECT *, article_id IN (FROM withdrawn) AS lost FROM all_edges)
SELECT 'article' AS label, article_id AS vertex_id, count(edge_id) AS n_lost, 0::BIGINT AS n_left, true AS removed
FROM withdrawn LEFT JOIN all_edges USING (article_id)
GROUP BY article_id
UNION ALL
SELECT source_label, source_id, count(*) FILTER (lost), count(*) FILTER (NOT lost), bool_and(lost)
FROM fates SEMI JOIN all_vertices ON vertex_label = source_label AND vertex_id = source_id
GROUP BY source_label, source_id
HAVING bool_or(lost)
"""
