WITH fetched AS (SELECT DISTINCT ON (fetch_seq) * FROM loan_feed)
SELECT fetch_seq, fetched_at,
       json_extract_string(body, '$.Application_ID') AS application_id,
       json_extract_string(body, '$.Gender') AS gender,
       json_extract_string(body, '$.Married') AS married,
       json_extract_string(body, '$.Dependents') AS dependents,
       json_extract_string(body, '$.Education') AS education,
       json_extract_string(body, '$.Self_Employed') AS self_employed,
       CASE WHEN json_type(body, '$.Credit_History') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(body, '$.Credit_History') AS INTEGER) END AS credit_history,
       json_extract_string(body, '$.Property_Area') AS property_area,
       json_extract_string(body, '$.Income') AS income,
       json_extract_string(body, '$.Application_Status') AS application_status
FROM fetched
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
