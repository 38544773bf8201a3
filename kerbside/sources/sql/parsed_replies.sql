-- Every attempt, with its body as `doc` if that came with status 200 and is JSON.
SELECT *, CASE WHEN status = 200 THEN try_cast(body AS JSON) END AS doc
FROM api_replies
