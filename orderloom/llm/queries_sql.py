"""DuckDB equivalents of the :mod:`orderloom.llm.queries` reports that can be fully expressed in SQL."""

ARCHIVED_PAGES = """
WITH records AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS largest,
        strlen(payload) >= 1000 AND page_id IS DISTINCT FROM largest AS is_revisit
    FROM (SELECT page_id, html FROM pages)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, largest, NULL) AS refers_to
FROM records"""
