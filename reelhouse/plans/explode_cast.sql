-- One row per cast entry of each usable credits response.
WITH r AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'credits' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), e AS (
    SELECT response_id, body,
           unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.cast')), 0) AS BIGINT))) AS i
    FROM r
)
SELECT response_id, CAST(i + 1 AS INTEGER) AS pos,
       TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS movie_tmdb_id,
       TRY_CAST(json_extract(body, '$.cast[' || i || '].id') AS INTEGER) AS id,
       json_extract_string(body, '$.cast[' || i || '].character') AS "character",
       TRY_CAST(json_extract(body, '$.cast[' || i || '].order') AS INTEGER) AS "order",
       json_extract_string(body, '$.cast[' || i || '].known_for_department') AS known_for_department
FROM e
