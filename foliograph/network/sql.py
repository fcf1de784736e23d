"""DuckDB reference SQL for the results in `queries`, used by the tests to validate the Spark jobs."""

from foliograph.analytics.sql import VIEWS

COAUTHOR_PAIRS = f"""
WITH {VIEWS},
teams AS (SELECT *, count(*) OVER (PARTITION BY article_id) AS size FROM authorships)
SELECT a.author_id AS author_a, b.author_id AS author_b, count(*) AS n_articles,
       sum(1 / (a.size - 1)) AS strength
FROM teams a JOIN teams b ON a.article_id = b.article_id AND a.author_id < b.author_id
GROUP BY ALL
"""

COAUTHOR_TRIANGLES = f"""
WITH {VIEWS},
links AS (
    SELECT DISTINCT a.author_id, b.author_id AS other
    FROM authorships a JOIN authorships b ON a.article_id = b.article_id AND a.author_id != b.author_id
),
degrees AS (SELECT author_id, count(*) AS n FROM links GROUP BY ALL),
triangles AS (
    SELECT a.author_id, count(*) AS n
    FROM links a JOIN links b ON a.author_id = b.author_id AND a.other < b.other
    SEMI JOIN links c ON c.author_id = a.other AND c.other = b.other
    GROUP BY ALL
)
SELECT author_id, coalesce(degrees.n, 0) AS degree, coalesce(triangles.n, 0) AS n_triangles,
       if(degree < 2, 0, 2 * n_triangles / (degree * (degree - 1))) AS clustering
FROM named LEFT JOIN degrees USING (author_id) LEFT JOIN triangles USING (author_id)
"""
