-- First-arrived version and version count per film id and per person id.
WITH r AS (
    SELECT DISTINCT response_id, endpoint, body FROM api_payloads
    WHERE endpoint IN ('movie', 'person') AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), v AS (
    SELECT CASE endpoint WHEN 'movie' THEN 'movie' ELSE 'person' END AS table_name,
           TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS id, response_id
    FROM r
)
SELECT table_name, id, min(response_id) AS kept_response_id, CAST(count(DISTINCT response_id) AS BIGINT) AS versions
FROM v WHERE id IS NOT NULL
GROUP BY table_name, id
