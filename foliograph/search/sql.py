"""DuckDB reference SQL for the jobs in `queries`, used by the tests to validate the Spark results."""

from foliograph.analytics.sql import VIEWS
from foliograph.extract.sql import AUTHOR_ENTRIES, KEYWORD_COUNTS, WORD
from foliograph.maintenance.sql import BLANKED_VERTICES, WINNERS

POSTINGS = f"""
fields AS (
    SELECT 'article' AS label, article_id AS id, unnest(['pmid', 'pmc', 'doi', 'full_title']) AS field,
           unnest([pmid, pmc, doi, full_title]) AS text
    FROM article_vertices
    UNION ALL
    SELECT 'author', author_id, unnest(['sur_name', 'first_name', 'affiliation']),
           unnest([sur_name, first_name, affiliation])
    FROM author_vertices
    UNION ALL
    SELECT 'keyword', keyword_id, unnest(['keyword', 'tag']), unnest([keyword, tag]) FROM keyword_vertices
),
postings AS (SELECT label, field, id, lower(unnest(regexp_extract_all(text, {WORD}))) AS term FROM fields),
texts AS (
    SELECT request_id, kind,
           CASE kind WHEN 'keyword' THEN concat_ws(' ', keyword, tag) WHEN 'article' THEN concat_ws(' ', pmid, pmc, doi)
                     ELSE search_text END AS text
    FROM lookup_requests
),
wanted AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n_wanted
    FROM (SELECT DISTINCT request_id, kind, lower(unnest(regexp_extract_all(text, {WORD}))) AS term FROM texts)
)"""

SEARCH_INDEX_BUILD = f"""
WITH {POSTINGS}
SELECT label, field, term, count(DISTINCT id) AS n_vertices, count(*) AS n_occurrences,
       min(id) AS first_vertex_id
FROM postings
GROUP BY ALL
"""

ARTICLE_LOOKUP = """
SELECT request_id, count(article_id) AS n_vertices, min(article_id) AS article_id,
       first(full_title ORDER BY a.article_id) AS full_title,
       first(publication_year ORDER BY a.article_id) AS publication_year
FROM lookup_requests r
LEFT JOIN (FROM article_vertices WHERE concat(pmid, pmc, doi) != '') a
       ON concat(a.pmid) = concat(r.pmid) AND concat(a.pmc) = concat(r.pmc) AND concat(a.doi) = concat(r.doi)
WHERE kind = 'article'
GROUP BY request_id
"""

AUTHOR_LOOKUP = f"""
WITH {BLANKED_VERTICES}
SELECT request_id, list_sort(list_distinct(list(author_id))) AS author_ids,
       list_sort(list_distinct(list(article_id))) AS article_ids
FROM lookup_requests r
LEFT JOIN (FROM authors WHERE sur_name || first_name != '') a
       ON a.sur_name = coalesce(r.sur_name, '') AND a.first_name = coalesce(r.first_name, '')
      AND a.affiliation = coalesce(r.affiliation, '')
LEFT JOIN (FROM wrote_edges SEMI JOIN articles USING (article_id)) USING (author_id)
WHERE kind = 'author'
GROUP BY request_id
"""

KEYWORD_LOOKUP = f"""
WITH {BLANKED_VERTICES}
SELECT request_id, count(DISTINCT k.keyword_id) AS n_vertices, min(k.keyword_id) AS keyword_id,
       count(DISTINCT article_id) AS n_articles, min(article_id) AS first_article_id
FROM lookup_requests r
LEFT JOIN (FROM keywords WHERE keyword != '') k ON k.keyword = r.keyword AND k.tag = coalesce(r.tag, '')
LEFT JOIN (FROM present_in_edges SEMI JOIN articles USING (article_id)) USING (keyword_id)
WHERE kind = 'keyword'
GROUP BY request_id
"""

TITLE_SEARCH = f"""
WITH {POSTINGS},
hits AS (
    SELECT request_id, id AS article_id FROM wanted JOIN postings USING (term)
    WHERE kind = 'title_text' AND field = 'full_title'
    GROUP BY request_id, id, n_wanted HAVING count(DISTINCT term) = n_wanted
)
SELECT request_id, (row_number() OVER best)::INT AS rank, article_id, full_title,
       count(*) OVER (PARTITION BY request_id) AS n_hits
FROM hits JOIN article_vertices USING (article_id)
WINDOW best AS (PARTITION BY request_id ORDER BY len(regexp_extract_all(full_title, {WORD})), article_id)
QUALIFY rank <= 10
"""

AUTHOR_SEARCH = f"""
WITH {POSTINGS},
hits AS (
    SELECT request_id, id AS author_id,
           (count(DISTINCT term) FILTER (field != 'affiliation'))::INT AS name_terms
    FROM wanted JOIN postings USING (term)
    WHERE kind = 'author_text' AND label = 'author'
    GROUP BY request_id, id, n_wanted HAVING count(DISTINCT term) = n_wanted
)
SELECT request_id, (row_number() OVER best)::INT AS rank, author_id, name_terms,
       count(*) OVER (PARTITION BY request_id) AS n_hits
FROM hits
WINDOW best AS (PARTITION BY request_id ORDER BY name_terms DESC, author_id)
QUALIFY rank <= 10
"""

KEYWORD_SEARCH = f"""
WITH {POSTINGS},
hits AS (
    SELECT request_id, id AS keyword_id FROM wanted JOIN postings USING (term)
    WHERE kind = 'keyword' AND label = 'keyword'
    GROUP BY request_id, id, n_wanted HAVING count(DISTINCT term) = n_wanted
),
lengths AS (SELECT id AS keyword_id, count(*) AS n_terms FROM postings WHERE label = 'keyword' GROUP BY id)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY n_terms, keyword_id))::INT AS rank,
       keyword_id, keyword, tag, count(*) OVER (PARTITION BY request_id) AS n_hits
FROM hits JOIN lengths USING (keyword_id) JOIN keyword_vertices USING (keyword_id)
QUALIFY rank <= 10
"""

KEYWORD_PREFIX_SEARCH = """
WITH asked AS (
    SELECT request_id, lower(trim(search_text, ' ')) AS typed FROM lookup_requests WHERE kind = 'keyword_text'
),
usage AS (
    SELECT keyword_id, keyword, tag, count(DISTINCT article_id) AS n_articles
    FROM keyword_vertices LEFT JOIN present_in_edges USING (keyword_id)
    GROUP BY ALL
)
SELECT request_id, (row_number() OVER best)::INT AS rank, keyword_id, keyword, tag, n_articles,
       count(*) OVER (PARTITION BY request_id) AS n_hits
FROM asked JOIN usage ON starts_with(lower(keyword), typed)
WHERE typed != ''
WINDOW best AS (PARTITION BY request_id ORDER BY n_articles DESC, keyword_id)
QUALIFY rank <= 10
"""

EXPERT_SEARCH = f"""
WITH {VIEWS},
counted AS (
    SELECT request_id, author_id, count(DISTINCT article_id) AS n_articles
    FROM lookup_requests r JOIN words w ON lower(r.keyword) = lower(w.keyword)
    JOIN uses USING (keyword_id) JOIN authorships USING (article_id)
    WHERE kind = 'keyword'
    GROUP BY ALL
)
SELECT request_id, (row_number() OVER best)::INT AS rank, author_id, n_articles
FROM counted
WINDOW best AS (PARTITION BY request_id ORDER BY n_articles DESC, author_id)
QUALIFY rank <= 5
"""

ARTICLE_INDEX_SEARCH = f"""
WITH {POSTINGS},
hits AS (
    SELECT request_id, id AS article_id, (count(DISTINCT term) FILTER (field != 'full_title'))::INT AS id_terms
    FROM wanted JOIN postings USING (term)
    WHERE kind IN ('title_text', 'article') AND label = 'article'
    GROUP BY request_id, id, n_wanted HAVING count(DISTINCT term) = n_wanted
)
SELECT request_id, (row_number() OVER best)::INT AS rank, article_id, id_terms,
       count(*) OVER (PARTITION BY request_id) AS n_hits
FROM hits JOIN article_vertices USING (article_id)
WINDOW best AS (
    PARTITION BY request_id
    ORDER BY id_terms DESC, len(regexp_extract_all(coalesce(full_title, ''), {WORD})), article_id
)
QUALIFY rank <= 10
"""

SEARCH_INDEX_REFRESH = f"""
WITH {POSTINGS}, {BLANKED_VERTICES}, {WINNERS}, {AUTHOR_ENTRIES}, {KEYWORD_COUNTS},
delivered AS (
    SELECT coalesce(article_id::TEXT, 'new' || record_id) AS id, w.*
    FROM winners w LEFT JOIN articles USING (pmid, pmc, doi)
),
new_authors AS (
    SELECT sur_name, first_name, affiliation FROM entries SEMI JOIN winners USING (record_id)
    EXCEPT SELECT sur_name, first_name, affiliation FROM authors
),
new_keywords AS (
    SELECT keyword, tag FROM counts SEMI JOIN winners USING (record_id) EXCEPT SELECT keyword, tag FROM keywords
),
new_fields AS (
    SELECT 'article' AS label, id, unnest(['pmid', 'pmc', 'doi', 'full_title']) AS field,
           unnest([pmid, pmc, doi, full_title]) AS text
    FROM delivered
    UNION ALL
    SELECT 'author', to_json(a)::TEXT, unnest(['sur_name', 'first_name', 'affiliation']),
           unnest([sur_name, first_name, affiliation])
    FROM new_authors a
    UNION ALL
    SELECT 'keyword', to_json(k)::TEXT, unnest(['keyword', 'tag']), unnest([keyword, tag]) FROM new_keywords k
),
earlier AS (SELECT DISTINCT label, field, term, id::TEXT AS id FROM postings),
later AS (
    SELECT * FROM earlier WHERE label != 'article' OR id NOT IN (SELECT id FROM delivered)
    UNION SELECT label, field, lower(unnest(regexp_extract_all(text, {WORD}))), id FROM new_fields
)
SELECT label, field, term, count(*) - count(earlier.id) AS n_added, count(*) - count(later.id) AS n_removed,
       count(later.id) AS n_vertices
FROM earlier FULL JOIN later USING (label, field, term, id)
GROUP BY ALL
HAVING n_added + n_removed > 0
"""
