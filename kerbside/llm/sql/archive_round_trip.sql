WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), stored AS (
    SELECT *, if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY payload_digest), page_id) AS response
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM stored
