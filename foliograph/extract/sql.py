"""DuckDB reference SQL for `queries`, used by the tests to verify the Spark results."""

from foliograph.sources.sql import BLANKED_FIELDS

WORD = r"'[\p{L}\p{N}]+'"

RECORDS = f"""
records AS (
    SELECT record_id, received_at, {BLANKED_FIELDS} FROM parsed_articles
)"""

AUTHOR_ENTRIES = """
entries AS (
    SELECT record_id, received_at, priority::INT AS priority, coalesce(entry[1], '') AS sur_name,
           CASE WHEN len(entry) > 2 AND list_count(entry[2:-2]) = len(entry) - 2
                THEN array_to_string(entry[2:-2], ' ') ELSE '' END AS first_name,
           coalesce(list_filter(affiliation_list, lambda pair: pair[1] = entry[-1])[1][2], '') AS affiliation
    FROM (SELECT *, unnest(author_list) AS entry, generate_subscripts(author_list, 1) AS priority
          FROM parsed_articles)
),
padded_entries AS (
    SELECT * FROM entries
    UNION ALL
    SELECT record_id, received_at, 1, '', '', '' FROM parsed_articles ANTI JOIN entries USING (record_id)
)"""

TAGGED_TOKENS = rf"""
tokens AS (
    SELECT record_id, unnest(found) AS token, generate_subscripts(found, 1)::INT AS position
    FROM (SELECT record_id, regexp_extract_all(abstract, {WORD}) AS found FROM parsed_articles)
),
tagged AS (
    SELECT record_id, position, token,
           CASE WHEN regexp_full_match(token, '[0-9]+') THEN 'CD'
                WHEN regexp_matches(token, '^\p{{Lu}}') THEN 'NNP'
                WHEN token LIKE '%ing' THEN 'VBG'
                WHEN token LIKE '%ed' THEN 'VBD'
                WHEN token LIKE '%ly' THEN 'RB'
                ELSE 'NN' END AS tag
    FROM tokens
)"""

KEYWORD_COUNTS = f"""{TAGGED_TOKENS},
counts AS (
    SELECT record_id, token AS keyword, tag, count(*)::INT AS term_count
    FROM tagged ANTI JOIN stop_words ON lower(token) = word
    GROUP BY ALL
),
padded_counts AS (
    SELECT * FROM counts
    UNION ALL
    SELECT record_id, '', '', 0 FROM parsed_articles ANTI JOIN counts USING (record_id)
)"""

ABSTRACT_POS_TAGGING = f"""
WITH {TAGGED_TOKENS}
SELECT *, CASE tag WHEN 'CD' THEN 'NUM' WHEN 'NNP' THEN 'PROPN' WHEN 'RB' THEN 'ADV' WHEN 'NN' THEN 'NOUN'
                   ELSE 'VERB' END AS coarse_tag
FROM tagged
"""

WROTE_EDGE_EXTRACT = f"""
WITH {AUTHOR_ENTRIES}
SELECT record_id, priority, sur_name, first_name, affiliation, {BLANKED_FIELDS}
FROM padded_entries JOIN parsed_articles USING (record_id)
"""

KEYWORD_EDGE_EXTRACT = f"WITH {KEYWORD_COUNTS} SELECT * FROM padded_counts"

AUTHOR_DIMENSION = f"""
WITH {AUTHOR_ENTRIES}
SELECT sur_name, first_name, count(*) AS n_entries, count(DISTINCT record_id) AS n_records,
       map_keys(histogram(affiliation)) AS affiliations,
       map_values(histogram(affiliation))::BIGINT[] AS affiliation_counts
FROM padded_entries
GROUP BY sur_name, first_name
"""

KEYWORD_DIMENSION = f"""
WITH {KEYWORD_COUNTS}
SELECT keyword, tag, count(*) AS n_records, min(term_count) AS min_count, max(term_count) AS max_count,
       sum(term_count)::BIGINT AS total_count
FROM padded_counts
GROUP BY keyword, tag
"""

KEYWORD_DENSE_INDEX = """
SELECT *, row_number() OVER (ORDER BY keyword, tag) - 1 AS dense_index
FROM (SELECT coalesce(keyword, '') AS keyword, coalesce(tag, '') AS tag, count(*) AS n_vertices
      FROM keyword_vertices GROUP BY 1, 2)
"""

ARTICLE_KEY_FANOUT = """
WITH matched AS (
    SELECT record_id,
           (SELECT count(*) FROM parsed_articles b
            WHERE a.pmid = b.pmid AND a.pmc = b.pmc AND a.doi = b.doi
              AND a.full_title = b.full_title AND a.publication_year = b.publication_year
           ) AS five_field_matches,
           (SELECT count(*) FROM parsed_articles b WHERE a.pmid = b.pmid AND a.pmc = b.pmc AND a.doi = b.doi
           ) AS triple_matches,
           greatest(coalesce(len(author_list), 0), 1) AS n_edges
    FROM parsed_articles a
)
SELECT *, n_edges * five_field_matches AS five_field_edges, n_edges * triple_matches AS triple_edges
FROM matched
WHERE five_field_matches != 1 OR triple_matches != 1
"""
