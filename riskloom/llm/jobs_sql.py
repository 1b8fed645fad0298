"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS size, sha1(coalesce(html, '')) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, size AS payload_bytes, digest AS payload_digest,
       IF(size >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
       IF(size >= 1000 AND page_id < last_id, last_id, NULL) AS refers_to
FROM payloads
"""
