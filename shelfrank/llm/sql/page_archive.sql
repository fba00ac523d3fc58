WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_copy
    FROM pages
), judged AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_copy AS is_revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN last_copy END AS refers_to,
       url
FROM judged
