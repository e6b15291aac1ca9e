-- Genres inserted response by response: each id once, named at its first position in its first response.
WITH r AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'genres' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), e AS (
    SELECT response_id, body,
           unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.genres')), 0) AS BIGINT))) AS i
    FROM r
), g AS (
    SELECT response_id, i, TRY_CAST(json_extract(body, '$.genres[' || i || '].id') AS INTEGER) AS genre_id,
           json_extract_string(body, '$.genres[' || i || '].name') AS name
    FROM e
)
SELECT genre_id, arg_min(name, [response_id, CAST(i AS BIGINT)]) AS name, min(response_id) AS response_id
FROM g WHERE genre_id IS NOT NULL
GROUP BY genre_id
