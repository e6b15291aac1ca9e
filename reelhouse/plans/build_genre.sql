-- Distinct (genre id, name) pairs listed by the genres responses.
WITH r AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'genres' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), e AS (
    SELECT body, unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.genres')), 0) AS BIGINT))) AS i
    FROM r
)
SELECT DISTINCT TRY_CAST(json_extract(body, '$.genres[' || i || '].id') AS INTEGER) AS genre_id,
       json_extract_string(body, '$.genres[' || i || '].name') AS name
FROM e
