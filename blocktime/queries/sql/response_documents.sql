-- Each response once, with its body as JSON if that is a well-formed object.
SELECT response_id, fetched_at, count(*) AS copies,
       CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS document
FROM api_responses
GROUP BY response_id, fetched_at, body
