-- Records as in flatten_clinic_pages; typed fields are NULL when the JSON value has another type.
WITH attempts AS (SELECT DISTINCT ON (feed, page, fetched_at) * FROM api_pages),
good AS (
    SELECT page, fetched_at, body FROM attempts
    WHERE feed = 'clinic' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.data') = 'ARRAY'
), elems AS (
    SELECT page, fetched_at,
           unnest(list_transform(json_extract(body, '$.data[*]'), lambda r, i: {'pos': i - 1, 'r': r})) AS x
    FROM good
), typed AS (
    SELECT page, fetched_at, x.pos AS pos, x.r AS r FROM elems
), recs AS (
SELECT page, fetched_at, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(r, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(r, '$.id') AS BIGINT) END AS record_id,
       CASE WHEN json_type(r, '$.diagnosis.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(r, '$.diagnosis.id') AS INTEGER) END AS diagnosis_id,
       json_extract_string(r, '$.diagnosis.name') AS diagnosis_name,
       json_extract_string(r, '$.doctor.name') AS doctor_name,
       CASE WHEN json_type(r, '$.vitals.bodyTemperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(r, '$.vitals.bodyTemperature') AS DOUBLE) END AS body_temperature,
       CASE WHEN json_type(r, '$.userId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(r, '$.userId') AS BIGINT) END AS user_id
FROM typed
)
SELECT doctor_name, diagnosis_id, CAST(trunc(min(body_temperature)) AS INTEGER) AS min_temp,
       CAST(trunc(max(body_temperature)) AS INTEGER) AS max_temp
FROM recs
GROUP BY doctor_name, diagnosis_id
