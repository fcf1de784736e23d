"""DuckDB reference SQL for `queries`, used by the tests to verify the Spark results."""

from foliograph.maintenance.sql import ALL_EDGES
from foliograph.sources.sql import BLANKED_FIELDS

DUMP = """
docs AS (
    SELECT line_id, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM graphson_lines
),
lines AS (
    SELECT * FROM (SELECT line_id, doc, doc ->> '$.id' AS vertex_id, doc ->> '$.label' AS label FROM docs)
    WHERE vertex_id IS NOT NULL AND label IS NOT NULL
),
lists AS (
    SELECT line_id, vertex_id, label, member,
           unnest(map_entries((doc -> member)::MAP(VARCHAR, JSON[]))) AS listed
    FROM (SELECT *, unnest(['inE', 'outE', 'properties']) AS member FROM lines)
),
items AS (
    SELECT line_id, vertex_id, label, member, listed.key AS name, unnest(listed.value) AS item,
           generate_subscripts(listed.value, 1)::INT AS position
    FROM lists
),
ends AS (
    SELECT line_id, vertex_id, label, if(member = 'inE', 'in', 'out') AS direction, name AS edge_label,
           position, item ->> 'id' AS edge_id, item ->> if(member = 'inE', 'outV', 'inV') AS far_id,
           item ->> CASE name WHEN 'wrote' THEN '$.properties.priority'
                              WHEN 'present_in' THEN '$.properties.count' END AS weight_text
    FROM items WHERE member != 'properties'
),
edges AS (
    SELECT *, if(direction = 'in', far_id, vertex_id) AS source_id,
           if(direction = 'in', vertex_id, far_id) AS target_id,
           CASE edge_label WHEN 'wrote' THEN 'author' WHEN 'present_in' THEN 'keyword' END AS proper_source,
           TRY_CAST(regexp_extract(weight_text, '^-?[0-9]+$') AS INT) AS weight
    FROM ends WHERE far_id IS NOT NULL
)"""

RESOLVED_DUMP = f"""{DUMP},
vertices AS (
    SELECT * FROM lines WHERE label IN ('article', 'author', 'keyword')
    QUALIFY row_number() OVER (PARTITION BY vertex_id ORDER BY line_id) = 1
),
old_edges AS (
    SELECT DISTINCT source_id, edge_label, target_id, weight,
           coalesce(s.label = proper_source AND t.label = 'article', false) AS sound
    FROM edges e JOIN vertices s ON s.vertex_id = source_id LEFT JOIN vertices t ON t.vertex_id = target_id
    WHERE direction = 'out' AND e.label IN ('article', 'author', 'keyword')
)"""

GRAPHSON_EXPORT = f"""
WITH {ALL_EDGES},
described AS (
    SELECT 'article' AS label, 'art-' AS prefix, article_id AS id,
           list_count([pmid, pmc, doi, full_title, publication_year]) AS n
    FROM article_vertices
    UNION ALL
    SELECT 'author', 'author-', author_id, list_count([sur_name, first_name, affiliation])
    FROM author_vertices
    UNION ALL
    SELECT 'keyword', 'keyword-', keyword_id, list_count([keyword, tag]) FROM keyword_vertices
)
SELECT prefix || id AS vertex_id, label, n::INT AS n_properties,
       count(*) FILTER (edge_label = 'wrote') AS n_wrote,
       count(*) FILTER (edge_label = 'present_in') AS n_present_in,
       coalesce(sum(weight), 0)::BIGINT AS weight_sum
FROM described LEFT JOIN stored_ends e ON e.vertex_label = label AND e.vertex_id = id
GROUP BY prefix, id, label, n
"""

GRAPHSON_LABEL_SPLIT = f"""
WITH {DUMP}
SELECT file_name,
       CASE WHEN label IN ('article', 'author', 'keyword') THEN label
            WHEN label IS NULL THEN 'unreadable' ELSE 'other_label' END AS route,
       count(*) AS n_lines, count(DISTINCT vertex_id) AS n_vertices
FROM graphson_lines LEFT JOIN lines USING (line_id)
GROUP BY ALL
"""

GRAPHSON_EDGE_LIST = f"""
WITH {DUMP}
SELECT line_id, direction, edge_label, position, edge_id, source_id, target_id, weight
FROM edges
WHERE (label = 'article') = (direction = 'in')
"""

GRAPHSON_PROPERTY_LIST = f"""
WITH {DUMP},
entries AS (
    SELECT line_id, vertex_id, label, name AS property, position, (item ->> 'id')::BIGINT AS property_id,
           item ->> 'value' AS property_value
    FROM items WHERE member = 'properties'
)
SELECT *, count(property_id) OVER (PARTITION BY line_id, property_id) > 1 AS id_collides FROM entries
"""

GRAPHSON_DANGLING_EDGES = f"""
WITH {DUMP}
SELECT source_id, edge_label, target_id, count(*) AS n_copies,
       target_id IN (SELECT vertex_id FROM lines) AS target_exists
FROM edges
WHERE direction = 'out' AND label = proper_source
  AND target_id NOT IN (SELECT vertex_id FROM lines WHERE label = 'article')
GROUP BY source_id, edge_label, target_id
"""

GRAPHSON_EDGE_SYMMETRY = f"""
WITH {DUMP},
sides AS (
    SELECT source_id, edge_label, target_id,
           list_sort(list(DISTINCT coalesce(weight::TEXT, 'none')) FILTER (direction = 'in')) AS at_target,
           list_sort(list(DISTINCT coalesce(weight::TEXT, 'none')) FILTER (direction = 'out')) AS at_source
    FROM edges GROUP BY ALL
)
SELECT source_id, edge_label, target_id,
       CASE WHEN at_target IS NULL THEN 'out_only' WHEN at_source IS NULL THEN 'in_only'
            ELSE 'weight_differs' END AS problem
FROM sides
WHERE at_target IS DISTINCT FROM at_source
"""

GRAPHSON_MINIMAL_PRUNE = f"""
WITH {RESOLVED_DUMP}
SELECT vertex_id, label,
       (SELECT count(*) FROM old_edges WHERE target_id = vertex_id AND sound) AS n_in,
       (SELECT count(*) FROM old_edges WHERE source_id = vertex_id AND sound) AS n_out,
       (SELECT count(*) FROM old_edges WHERE source_id = vertex_id AND NOT sound) AS n_dropped
FROM vertices
"""

LABEL_CONFORMANCE = f"""
WITH {DUMP},
far AS (SELECT vertex_id AS far_id, arg_min(label, line_id) AS far_label FROM lines GROUP BY vertex_id),
broken AS (
    SELECT line_id, vertex_id, 'vertex_label' AS rule FROM lines
    WHERE label NOT IN ('article', 'author', 'keyword')
    UNION ALL
    SELECT line_id, vertex_id, 'edge_label' FROM edges WHERE proper_source IS NULL
    UNION ALL
    SELECT line_id, vertex_id, 'endpoint_label' FROM edges JOIN far USING (far_id)
    WHERE proper_source IS NOT NULL
      AND if(direction = 'in', [far_label, label], [label, far_label]) != [proper_source, 'article']
)
SELECT *, count(*) AS n_violations FROM broken GROUP BY ALL
"""

PROPERTY_CONFORMANCE = f"""
WITH {DUMP},
broken AS (
    SELECT line_id, vertex_id, name AS property, 'undeclared' AS rule FROM items
    WHERE member = 'properties'
      AND name NOT IN ('pmid', 'pmc', 'doi', 'full_title', 'publication_year', 'keyword', 'tag',
                       'sur_name', 'first_name', 'affiliation', 'affiliations')
    UNION ALL
    SELECT line_id, vertex_id, if(edge_label = 'wrote', 'priority', 'count'),
           if(weight_text IS NULL, 'missing', 'not_integer')
    FROM edges WHERE proper_source IS NOT NULL AND weight IS NULL
)
SELECT *, count(*) AS n_violations FROM broken GROUP BY ALL
"""

DUMP_STORE_RECONCILE = f"""
WITH {DUMP},
dumped AS (
    SELECT doc ->> '$.properties.pmid[0].value' AS pmid, doc ->> '$.properties.pmc[0].value' AS pmc,
           doc ->> '$.properties.doi[0].value' AS doi,
           doc ->> '$.properties.full_title[0].value' AS full_title,
           doc ->> '$.properties.publication_year[0].value' AS publication_year
    FROM lines WHERE label = 'article'
    QUALIFY row_number() OVER (PARTITION BY vertex_id ORDER BY line_id) = 1
),
sides AS (
    SELECT {BLANKED_FIELDS}, true AS in_dump FROM dumped
    UNION ALL
    SELECT {BLANKED_FIELDS}, false FROM article_vertices
)
SELECT pmid, pmc, doi, count(*) FILTER (in_dump) AS n_dump, count(*) FILTER (NOT in_dump) AS n_store,
       CASE WHEN n_store = 0 THEN 'dump_only'
            WHEN n_dump = 0 THEN 'store_only'
            WHEN list_sort(list(DISTINCT [full_title, publication_year]) FILTER (in_dump))
               = list_sort(list(DISTINCT [full_title, publication_year]) FILTER (NOT in_dump)) THEN 'same'
            ELSE 'differs' END AS status
FROM sides
WHERE pmid || pmc || doi != ''
GROUP BY pmid, pmc, doi
"""

GRAPHSON_STORE_LOAD = f"""
WITH {RESOLVED_DUMP},
numbers AS (SELECT vertex_id, row_number() OVER (PARTITION BY label ORDER BY vertex_id) - 1 AS n FROM vertices)
SELECT edge_label, row_number() OVER (PARTITION BY edge_label ORDER BY t.n, s.n, weight) - 1 AS edge_id,
       s.n AS source_id, t.n AS article_id, weight, s.vertex_id AS dump_source_id, t.vertex_id AS dump_article_id
FROM old_edges e JOIN numbers s ON s.vertex_id = e.source_id JOIN numbers t ON t.vertex_id = e.target_id
WHERE sound AND weight IS NOT NULL
"""
