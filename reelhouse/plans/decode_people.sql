-- Each usable person response as a typed record.
SELECT response_id,
       TRY_CAST(json_extract(body, '$.id') AS INTEGER) AS id,
       json_extract_string(body, '$.name') AS name,
       TRY_CAST(json_extract(body, '$.gender') AS INTEGER) AS gender,
       json_extract_string(body, '$.birthday') AS birthday,
       json_extract_string(body, '$.deathday') AS deathday,
       TRY_CAST(json_extract(body, '$.popularity') AS DOUBLE) AS popularity,
       json_extract_string(body, '$.place_of_birth') AS place_of_birth
FROM (SELECT DISTINCT response_id, body FROM api_payloads
      WHERE endpoint = 'person' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')
