WITH attempts AS (
    SELECT *, row_number() OVER calls::INTEGER AS calls, first(status) OVER calls AS first_status
    FROM api_replies
    WINDOW calls AS (PARTITION BY service, request_key, varcd ORDER BY reply_id)
)
SELECT DISTINCT ON (service, request_key, varcd)
    service, request_key, varcd, calls, reply_id, status, body, failure
FROM attempts
WHERE calls = 1 OR calls = 2 AND (first_status IS NULL OR first_status = 429 OR first_status >= 500)
ORDER BY calls DESC
