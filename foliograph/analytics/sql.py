"""DuckDB reference SQL for `queries`, used by the tests to validate the Spark results."""

from foliograph.maintenance.sql import ALL_EDGES

VIEWS = """
named AS (SELECT * FROM author_vertices WHERE sur_name != '' OR first_name != ''),
words AS (SELECT * FROM keyword_vertices WHERE keyword != ''),
years AS (
    SELECT article_id, TRY_CAST(regexp_extract(publication_year, '^[0-9]{4}$') AS INT) AS year
    FROM article_vertices
),
authorships AS (SELECT DISTINCT article_id, author_id FROM wrote_edges SEMI JOIN named USING (author_id)),
uses AS (
    SELECT article_id, keyword_id, max(term_count) AS term_count
    FROM present_in_edges SEMI JOIN words USING (keyword_id)
    GROUP BY ALL
)"""

YEARLY_USAGE = f"""{VIEWS},
usage AS (
    SELECT lower(keyword) AS term, year, count(DISTINCT article_id) AS n_articles
    FROM uses JOIN words USING (keyword_id) JOIN years USING (article_id)
    WHERE year IS NOT NULL
    GROUP BY ALL
)"""

AUTHOR_ADJACENCY = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY priority NULLS LAST, article_id) - 1 AS i,
           count(*) OVER (PARTITION BY author_id) AS degree
    FROM (SELECT DISTINCT author_id, article_id, priority FROM wrote_edges
          SEMI JOIN author_vertices USING (author_id) SEMI JOIN article_vertices USING (article_id))
)
SELECT author_id, (i // 1000)::INT AS chunk, degree,
       list(struct_pack(article_id, priority) ORDER BY i) AS edges
FROM numbered
GROUP BY ALL
"""

KEYWORD_ADJACENCY = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY keyword_id ORDER BY article_id, term_count NULLS LAST) - 1 AS i,
           count(*) OVER (PARTITION BY keyword_id) AS degree
    FROM (SELECT DISTINCT keyword_id, article_id, term_count FROM present_in_edges
          SEMI JOIN keyword_vertices USING (keyword_id) SEMI JOIN article_vertices USING (article_id))
)
SELECT keyword_id, (i // 1000)::INT AS chunk, degree,
       list(struct_pack(article_id, term_count) ORDER BY i) AS edges
FROM numbered
GROUP BY ALL
"""

ARTICLE_ADJACENCY_DECODE = f"""
WITH {ALL_EDGES}
SELECT DISTINCT edge_label, far_id AS source_id, vertex_id AS article_id, weight
FROM stored_ends
WHERE vertex_label = 'article'
"""

ARTICLE_ADJACENCY = f"""
WITH lists AS (
    SELECT article_id, edge_label,
           list(concat_ws('-', source_id, weight) ORDER BY source_id, weight NULLS LAST) AS edges
    FROM ({ARTICLE_ADJACENCY_DECODE})
    GROUP BY ALL
)
SELECT article_id, coalesce(first(edges) FILTER (edge_label = 'wrote'), []) AS wrote,
       coalesce(first(edges) FILTER (edge_label = 'present_in'), []) AS present_in
FROM article_vertices LEFT JOIN lists USING (article_id)
GROUP BY article_id
"""

ARTICLE_BYLINES = f"""
WITH {VIEWS},
places AS (
    SELECT article_id, author_id, min(priority) AS priority,
           concat(sur_name, ', ' || nullif(first_name, '')) AS name
    FROM wrote_edges JOIN named USING (author_id)
    GROUP BY ALL
)
SELECT article_id, count(author_id)::INT AS n_authors,
       first(author_id ORDER BY priority NULLS LAST, author_id) AS first_author_id,
       last(author_id ORDER BY priority NULLS LAST, author_id) AS last_author_id,
       coalesce(string_agg(name, '; ' ORDER BY priority NULLS LAST, author_id), '') AS byline
FROM article_vertices LEFT JOIN places USING (article_id)
GROUP BY article_id
"""

AUTHOR_PRODUCTIVITY = f"""
WITH {VIEWS},
used AS (
    SELECT *, max(priority) OVER (PARTITION BY article_id) AS last_place,
           count(DISTINCT author_id) OVER (PARTITION BY article_id) AS team_size,
           row_number() OVER (PARTITION BY article_id, author_id) AS copy
    FROM wrote_edges SEMI JOIN named USING (author_id) JOIN years USING (article_id)
)
SELECT author_id, count(DISTINCT article_id) AS n_articles,
       count(DISTINCT article_id) FILTER (priority = 1) AS n_first,
       count(DISTINCT article_id) FILTER (priority = last_place AND last_place > 1) AS n_last,
       sum(1 / team_size) FILTER (copy = 1) AS credit, min(year) AS first_year, max(year) AS last_year
FROM used
GROUP BY author_id
"""

AUTHOR_KEYWORD_PROFILE = f"""
WITH {VIEWS},
outputs AS (SELECT author_id, count(*) AS n_written FROM authorships GROUP BY author_id),
counted AS (
    SELECT author_id, keyword_id, count(*) AS n_articles
    FROM authorships JOIN uses USING (article_id) GROUP BY ALL
)
SELECT author_id,
       (row_number() OVER (PARTITION BY author_id ORDER BY n_articles DESC, keyword_id))::INT AS rank,
       keyword_id, keyword, n_articles, n_articles / n_written AS share
FROM counted JOIN words USING (keyword_id) JOIN outputs USING (author_id)
QUALIFY rank <= 5
"""

AFFILIATION_COLLABORATION = f"""
WITH {VIEWS},
places AS (
    SELECT DISTINCT article_id, affiliation
    FROM wrote_edges JOIN author_vertices USING (author_id) WHERE affiliation != ''
)
SELECT a.affiliation AS affiliation_a, b.affiliation AS affiliation_b, count(*) AS n_articles,
       min(year) AS first_year, max(year) AS last_year
FROM places a JOIN places b USING (article_id) JOIN years USING (article_id)
WHERE a.affiliation < b.affiliation
GROUP BY ALL
"""

TOP_KEYWORDS_PER_ARTICLE = f"""
WITH {VIEWS}
SELECT article_id, (row_number() OVER best)::INT AS rank, keyword_id, keyword, tag, term_count
FROM uses JOIN words USING (keyword_id)
WINDOW best AS (PARTITION BY article_id ORDER BY term_count DESC NULLS LAST, keyword_id)
QUALIFY rank <= 3
"""

TOP_ARTICLES_PER_KEYWORD = f"""
WITH {VIEWS}
SELECT keyword_id, (row_number() OVER best)::INT AS rank, article_id, full_title, term_count,
       count(*) OVER (PARTITION BY keyword_id) AS n_articles
FROM uses JOIN article_vertices USING (article_id)
WINDOW best AS (PARTITION BY keyword_id ORDER BY term_count DESC NULLS LAST, article_id)
QUALIFY rank <= 10
"""

KEYWORD_TRENDS = f"""
WITH {YEARLY_USAGE}
SELECT *, n_articles / (SELECT count(*) FROM years WHERE years.year = usage.year) AS share FROM usage
"""

EMERGING_KEYWORDS = f"""
WITH {YEARLY_USAGE},
compared AS (
    SELECT a.*, coalesce(b.n_articles, 0) AS n_before, (a.n_articles + 1) / (n_before + 1) AS growth
    FROM usage a LEFT JOIN usage b ON a.term = b.term AND a.year = b.year + 1
)
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY growth DESC, n_articles DESC, term))::INT AS rank,
       term, n_articles, n_before, growth
FROM compared
WHERE n_articles >= 3 AND n_articles > n_before
QUALIFY rank <= 20
"""

KEYWORD_TFIDF = f"""
WITH {VIEWS},
counted AS (SELECT *, count(*) OVER (PARTITION BY keyword_id) AS n_articles FROM uses WHERE term_count >= 1),
weighted AS (
    SELECT *, term_count * (1 + ln((SELECT count(DISTINCT article_id) FROM counted) / n_articles)) AS weight
    FROM counted
)
SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY article_id)) AS unit_weight FROM weighted
"""

KEYWORD_COOCCURRENCE = f"""
WITH {VIEWS},
counted AS (SELECT *, count(*) OVER (PARTITION BY keyword_id) AS reach FROM uses)
SELECT a.keyword_id AS keyword_a, b.keyword_id AS keyword_b, count(*) AS n_articles,
       count(*) * (SELECT count(DISTINCT article_id) FROM uses) / min(a.reach * b.reach) AS lift
FROM counted a JOIN counted b ON a.article_id = b.article_id AND a.keyword_id < b.keyword_id
GROUP BY 1, 2
HAVING count(*) >= 3
"""

RELATED_ARTICLES = f"""
WITH {VIEWS},
counted AS (SELECT *, count(*) OVER (PARTITION BY article_id) AS size FROM uses)
SELECT a.article_id AS article_a, b.article_id AS article_b, count(*)::INT AS n_shared,
       count(*) / (min(a.size + b.size) - count(*)) AS similarity
FROM counted a JOIN counted b ON a.keyword_id = b.keyword_id AND a.article_id < b.article_id
GROUP BY 1, 2
HAVING count(*) >= 3 AND 5 * count(*) >= 3 * (min(a.size + b.size) - count(*))
"""

DEGREE_DISTRIBUTION = f"""
WITH {ALL_EDGES},
expected AS (
    SELECT 'wrote' AS edge_label, * FROM all_vertices WHERE vertex_label != 'keyword'
    UNION ALL
    SELECT 'present_in', * FROM all_vertices WHERE vertex_label != 'author'
),
degrees AS (
    SELECT edge_label, vertex_label, vertex_id, count(DISTINCT far_id) AS degree
    FROM expected LEFT JOIN stored_ends USING (edge_label, vertex_label, vertex_id)
    GROUP BY ALL
)
SELECT edge_label, vertex_label, degree, count(*) AS n_vertices FROM degrees GROUP BY ALL
"""
