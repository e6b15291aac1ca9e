-- People credited in Acting cast entries, with their number of such credits and first-response name.
WITH c AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'credits' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), e AS (
    SELECT body, unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.cast')), 0) AS BIGINT))) AS i
    FROM c
), acting AS (
    SELECT TRY_CAST(json_extract(body, '$.cast[' || i || '].id') AS INTEGER) AS person_id
    FROM e WHERE json_extract_string(body, '$.cast[' || i || '].known_for_department') = 'Acting'
), p AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'person' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), names AS (
    SELECT TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS id, json_extract_string(body, '$.name') AS name
    FROM p WHERE TRY_CAST(json_extract(body, '$.id') AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract(body, '$.id') AS INTEGER) ORDER BY response_id) = 1
)
SELECT a.person_id, CAST(count(*) AS BIGINT) AS credits, any_value(n.name) AS name
FROM acting a LEFT JOIN names n ON n.id = a.person_id
WHERE a.person_id IS NOT NULL
GROUP BY a.person_id
