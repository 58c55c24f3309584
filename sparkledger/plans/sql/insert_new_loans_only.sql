-- Insert-only load: per Application_ID the accepted record with the smallest fetch_seq.
WITH fetched AS (SELECT DISTINCT ON (fetch_seq) * FROM loan_feed),
accepted AS (
    SELECT fetch_seq,
           json_extract_string(body, '$.Application_ID') AS application_id,
           json_extract_string(body, '$.Gender') AS gender,
           json_extract_string(body, '$.Married') AS married,
           json_extract_string(body, '$.Dependents') AS dependents,
           json_extract_string(body, '$.Education') AS education,
           json_extract_string(body, '$.Self_Employed') AS self_employed,
           CAST(json_extract(body, '$.Credit_History') AS INTEGER) AS credit_history,
           json_extract_string(body, '$.Property_Area') AS property_area,
           json_extract_string(body, '$.Income') AS income,
           json_extract_string(body, '$.Application_Status') AS application_status
    FROM fetched
    WHERE json_valid(body)
      AND json_type(body) = 'OBJECT'
      AND json_exists(body, '$.Application_ID')
      AND json_exists(body, '$.Gender')
      AND json_exists(body, '$.Married')
      AND json_exists(body, '$.Dependents')
      AND json_exists(body, '$.Education')
      AND json_exists(body, '$.Self_Employed')
      AND json_exists(body, '$.Credit_History')
      AND json_exists(body, '$.Property_Area')
      AND json_exists(body, '$.Income')
      AND json_exists(body, '$.Application_Status')
      AND json_type(body, '$.Application_ID') = 'VARCHAR'
      AND json_type(body, '$.Gender') IN ('NULL', 'VARCHAR')
      AND json_type(body, '$.Married') IN ('NULL', 'VARCHAR')
      AND json_type(body, '$.Dependents') IN ('NULL', 'VARCHAR')
      AND json_type(body, '$.Education') IN ('NULL', 'VARCHAR')
      AND json_type(body, '$.Self_Employed') IN ('NULL', 'VARCHAR')
      AND json_type(body, '$.Credit_History') IN ('NULL', 'BIGINT', 'UBIGINT')
      AND json_type(body, '$.Property_Area') IN ('NULL', 'VARCHAR')
      AND json_type(body, '$.Income') IN ('NULL', 'VARCHAR')
      AND json_type(body, '$.Application_Status') IN ('NULL', 'VARCHAR')
      AND coalesce(length(json_extract_string(body, '$.Application_ID')), 0) <= 20
      AND coalesce(length(json_extract_string(body, '$.Gender')), 0) <= 10
      AND coalesce(length(json_extract_string(body, '$.Married')), 0) <= 10
      AND coalesce(length(json_extract_string(body, '$.Dependents')), 0) <= 10
      AND coalesce(length(json_extract_string(body, '$.Education')), 0) <= 50
      AND coalesce(length(json_extract_string(body, '$.Self_Employed')), 0) <= 10
      AND coalesce(length(json_extract_string(body, '$.Property_Area')), 0) <= 20
      AND coalesce(length(json_extract_string(body, '$.Income')), 0) <= 20
      AND coalesce(length(json_extract_string(body, '$.Application_Status')), 0) <= 5
), loans AS (
    SELECT * EXCLUDE (fetch_seq, rn), fetch_seq AS first_fetch_seq FROM (
        SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY fetch_seq) AS rn FROM accepted
    ) WHERE rn = 1
)
SELECT application_id, gender, married, dependents, education, self_employed, credit_history, property_area,
       income, application_status, first_fetch_seq
FROM loans
