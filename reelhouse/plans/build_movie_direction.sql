-- Distinct (director, department, film) rows of directing crew entries with an id.
WITH r AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'credits' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), e AS (
    SELECT body, unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.crew')), 0) AS BIGINT))) AS i
    FROM r
)
SELECT DISTINCT TRY_CAST(json_extract(body, '$.crew[' || i || '].id') AS INTEGER) AS director_id,
       nullif(json_extract_string(body, '$.crew[' || i || '].known_for_department'), '') AS known_for_department,
       TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS movie_id
FROM e
WHERE json_extract_string(body, '$.crew[' || i || '].job') = 'Director'
  AND TRY_CAST(json_extract(body, '$.crew[' || i || '].id') AS INTEGER) IS NOT NULL
