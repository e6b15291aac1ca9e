-- Each film's poster path (from its first usable details response) and full poster URL.
WITH r AS (
    SELECT DISTINCT response_id, body FROM api_payloads
    WHERE endpoint = 'movie' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), v AS (
    SELECT TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS movie_id,
           json_extract_string(body, '$.poster_path') AS poster_path, response_id
    FROM r
), k AS (
    SELECT * FROM v WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY response_id) = 1
)
SELECT movie_id, poster_path,
       CASE WHEN poster_path <> '' THEN 'https://image.tmdb.org/t/p/w500' || poster_path END AS poster_url
FROM k
