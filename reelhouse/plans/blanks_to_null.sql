-- Per text or double column of movie, movie_cast and movie_direction: source values that are '' (or NaN).
WITH r AS (
    SELECT DISTINCT response_id, endpoint, body FROM api_payloads
    WHERE endpoint IN ('movie', 'credits') AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), m AS (
    SELECT response_id, TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS id, body FROM r WHERE endpoint = 'movie'
), k AS (
    SELECT * FROM m WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id) = 1
), cast_e AS (
    SELECT body, unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.cast')), 0) AS BIGINT))) AS i
    FROM r WHERE endpoint = 'credits'
), crew_e AS (
    SELECT body, unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.crew')), 0) AS BIGINT))) AS i
    FROM r WHERE endpoint = 'credits'
), casts AS (
    SELECT DISTINCT TRY_CAST(json_extract(body, '$.cast[' || i || '].id') AS INTEGER) AS id,
           json_extract_string(body, '$.cast[' || i || '].character') AS "character",
           TRY_CAST(json_extract(body, '$.cast[' || i || '].order') AS INTEGER) AS "order",
           TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS movie_id
    FROM cast_e WHERE TRY_CAST(json_extract(body, '$.cast[' || i || '].id') AS INTEGER) IS NOT NULL
), directs AS (
    SELECT DISTINCT TRY_CAST(json_extract(body, '$.crew[' || i || '].id') AS INTEGER) AS id,
           json_extract_string(body, '$.crew[' || i || '].known_for_department') AS known_for_department,
           TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS movie_id
    FROM crew_e WHERE json_extract_string(body, '$.crew[' || i || '].job') = 'Director'
                  AND TRY_CAST(json_extract(body, '$.crew[' || i || '].id') AS INTEGER) IS NOT NULL
)
SELECT 'movie' AS table_name, c AS column_name,
       CAST(count(*) FILTER (WHERE json_extract_string(body, '$.' || c) = '') AS BIGINT) AS nulled
FROM k, (VALUES ('title'), ('homepage'), ('overview'), ('poster_path'), ('status'), ('tagline')) t(c)
GROUP BY c
UNION ALL
SELECT 'movie', c, CAST(count(*) FILTER (WHERE isnan(TRY_CAST(json_extract(body, '$.' || c) AS DOUBLE))) AS BIGINT)
FROM k, (VALUES ('popularity'), ('vote_average'), ('vote_count'), ('revenue')) t(c)
GROUP BY c
UNION ALL
SELECT 'movie_cast', 'character', CAST(count(*) FILTER (WHERE "character" = '') AS BIGINT) FROM casts
UNION ALL
SELECT 'movie_direction', 'known_for_department', CAST(count(*) FILTER (WHERE known_for_department = '') AS BIGINT)
FROM directs
