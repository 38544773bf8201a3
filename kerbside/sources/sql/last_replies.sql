SELECT DISTINCT ON (service, request_key) *
FROM parsed_replies
ORDER BY reply_id DESC
