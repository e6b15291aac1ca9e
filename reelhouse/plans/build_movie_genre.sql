-- Distinct (film, genre) pairs from every usable version of each film's details.
WITH r AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'movie' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), e AS (
    SELECT TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS movie_id, body,
           unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.genres')), 0) AS BIGINT))) AS i
    FROM r
)
SELECT DISTINCT movie_id, TRY_CAST(json_extract(body, '$.genres[' || i || '].id') AS INTEGER) AS genre_id
FROM e
WHERE movie_id IS NOT NULL AND TRY_CAST(json_extract(body, '$.genres[' || i || '].id') AS INTEGER) IS NOT NULL
