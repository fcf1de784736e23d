"""DuckDB reference SQL for `queries`, used by the tests to verify the Spark results."""

# The five article fields, with nulls coalesced to ''.
BLANKED_FIELDS = """
    coalesce(pmid, '') AS pmid, coalesce(pmc, '') AS pmc, coalesce(doi, '') AS doi,
    coalesce(full_title, '') AS full_title, coalesce(publication_year, '') AS publication_year"""

EXPORTED_EDGES = """
bodies AS (
    SELECT file_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM edge_files
),
objects AS (
    SELECT file_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS position
    FROM (SELECT file_id, doc -> '$[*]' AS items FROM bodies WHERE json_type(doc) = 'ARRAY')
    WHERE len(list_filter(items, lambda x: json_type(x) IS DISTINCT FROM 'OBJECT')) = 0
),
exported AS (
    SELECT file_id, position,
           coalesce(item ->> 'sur_name', '') AS sur_name, coalesce(item ->> 'first_name', '') AS first_name,
           coalesce(item ->> 'affiliation', '') AS affiliation, coalesce(item ->> 'pmid', '') AS pmid,
           coalesce(item ->> 'pmc', '') AS pmc, coalesce(item ->> 'doi', '') AS doi,
           coalesce(item ->> 'full_title', '') AS full_title,
           coalesce(item ->> 'publication_year', '') AS publication_year,
           TRY_CAST(regexp_extract(item ->> 'priority', '^-?[0-9]+$') AS INT) AS priority
    FROM objects
)"""

ARCHIVE_PACK = """
SELECT file_path, octet_length(bytes) AS n_bytes, md5(bytes) AS content_md5
FROM (SELECT file_path, coalesce(content, ''::BLOB) AS bytes FROM article_files)
"""

ARTICLE_RECORDS_ROUNDTRIP = (
    f"SELECT record_id, {BLANKED_FIELDS}, abstract FROM parsed_articles"
)
