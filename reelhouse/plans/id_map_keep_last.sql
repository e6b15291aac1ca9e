-- One film id per site title id: the last-arrived usable details response wins.
WITH r AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'movie' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), v AS (
    SELECT json_extract_string(body, '$.imdb_id') AS imdb_id, TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS id,
           response_id
    FROM r
)
SELECT imdb_id, arg_max(id, response_id) AS movie_id, max(response_id) AS response_id,
       CAST(count(DISTINCT id) AS BIGINT) AS ids
FROM v WHERE imdb_id IS NOT NULL AND id IS NOT NULL
GROUP BY imdb_id
