-- One row per credited actor with a usable person response, from that person's first response.
WITH c AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'credits' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), e AS (
    SELECT body, unnest(range(CAST(coalesce(json_array_length(json_extract(body, '$.cast')), 0) AS BIGINT))) AS i
    FROM c
), ids AS (
    SELECT DISTINCT TRY_CAST(json_extract(body, '$.cast[' || i || '].id') AS INTEGER) AS id
    FROM e WHERE TRUE
), p AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'person' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), v AS (
    SELECT response_id, TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS id,
           json_extract_string(body, '$.name') AS name,
           TRY_CAST(json_extract(body, '$.gender') AS INTEGER) AS gender,
           json_extract_string(body, '$.birthday') AS birthday,
           json_extract_string(body, '$.deathday') AS deathday,
           TRY_CAST(json_extract(body, '$.popularity') AS DOUBLE) AS popularity,
           json_extract_string(body, '$.place_of_birth') AS place_of_birth
    FROM p
), k AS (
    SELECT * FROM v WHERE id IN (SELECT id FROM ids WHERE id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id) = 1
)
SELECT id AS actor_id, name,
       CASE gender WHEN 0 THEN 'Not set / not specified' WHEN 1 THEN 'Female' WHEN 2 THEN 'Male'
                   WHEN 3 THEN 'Non-binary' ELSE CAST(gender AS VARCHAR) END AS gender,
       CASE WHEN regexp_full_match(birthday, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(birthday AS DATE) END AS birthday,
       CASE WHEN regexp_full_match(deathday, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(deathday AS DATE) END AS deathday,
       popularity, place_of_birth
FROM k
