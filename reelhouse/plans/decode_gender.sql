-- Person gender codes and their labels.
WITH p AS (
    SELECT DISTINCT response_id, TRY_CAST(json_extract(body, '$.gender') AS INTEGER) AS gender_code
    FROM api_payloads
    WHERE endpoint = 'person' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT response_id, gender_code,
       CASE gender_code WHEN 0 THEN 'Not set / not specified' WHEN 1 THEN 'Female' WHEN 2 THEN 'Male'
                        WHEN 3 THEN 'Non-binary' ELSE CAST(gender_code AS VARCHAR) END AS gender
FROM p
