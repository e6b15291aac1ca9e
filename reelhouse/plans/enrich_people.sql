-- Each cast and directing credit with a person id, and the person behind it if a usable response exists.
WITH c AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'credits' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), cast_e AS (
    SELECT response_id, body, unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.cast')), 0) AS BIGINT))) AS i
    FROM c
), crew_e AS (
    SELECT response_id, body, unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.crew')), 0) AS BIGINT))) AS i
    FROM c
), credits AS (
    SELECT response_id, 'cast' AS role, CAST(i + 1 AS INTEGER) AS pos,
           TRY_CAST(json_extract(body, '$.cast[' || i || '].id') AS INTEGER) AS person_id
    FROM cast_e
    UNION ALL
    SELECT response_id, 'director', CAST(i + 1 AS INTEGER),
           TRY_CAST(json_extract(body, '$.crew[' || i || '].id') AS INTEGER)
    FROM crew_e WHERE json_extract_string(body, '$.crew[' || i || '].job') = 'Director'
), p AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'person' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), names AS (
    SELECT TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS id, json_extract_string(body, '$.name') AS name
    FROM p WHERE TRY_CAST(json_extract(body, '$.id') AS INTEGER) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(json_extract(body, '$.id') AS INTEGER) ORDER BY response_id) = 1
)
SELECT c.response_id, c.role, c.pos, c.person_id, n.id IS NOT NULL AS found, n.name
FROM credits c LEFT JOIN names n ON n.id = c.person_id
WHERE c.person_id IS NOT NULL
