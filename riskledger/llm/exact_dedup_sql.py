"""Reference SQL of the exact duplicate groups, for DuckDB over the documents table."""

EXACT_GROUPS_SQL = """
WITH bodies AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(body) AS text_sha256
FROM bodies
WINDOW same AS (PARTITION BY body)
"""
