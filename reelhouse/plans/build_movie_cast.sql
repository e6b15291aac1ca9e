-- Distinct (actor, character, order, film) rows of cast entries with an id; '' characters become NULL.
WITH r AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'credits' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), e AS (
    SELECT body, unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.cast')), 0) AS BIGINT))) AS i
    FROM r
)
SELECT DISTINCT TRY_CAST(json_extract(body, '$.cast[' || i || '].id') AS INTEGER) AS actor_id,
       nullif(json_extract_string(body, '$.cast[' || i || '].character'), '') AS "character",
       TRY_CAST(json_extract(body, '$.cast[' || i || '].order') AS INTEGER) AS order_num,
       TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS movie_id
FROM e
WHERE TRY_CAST(json_extract(body, '$.cast[' || i || '].id') AS INTEGER) IS NOT NULL
