-- One row per crew entry whose job is exactly 'Director'; pos counts the whole crew array.
WITH r AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'credits' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), e AS (
    SELECT response_id, body,
           unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.crew')), 0) AS BIGINT))) AS i
    FROM r
)
SELECT response_id, CAST(i + 1 AS INTEGER) AS pos,
       TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS movie_tmdb_id,
       TRY_CAST(json_extract(body, '$.crew[' || i || '].id') AS INTEGER) AS id,
       json_extract_string(body, '$.crew[' || i || '].job') AS job,
       json_extract_string(body, '$.crew[' || i || '].known_for_department') AS known_for_department
FROM e
WHERE json_extract_string(body, '$.crew[' || i || '].job') = 'Director'
