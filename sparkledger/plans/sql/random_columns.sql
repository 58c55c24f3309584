WITH k AS (SELECT DISTINCT ssn FROM card_customer_feed WHERE ssn IS NOT NULL), u AS (
    SELECT ssn,
           CAST(('0x' || substr(md5('42:' || ssn), 1, 13))::UBIGINT AS DOUBLE) / 4503599627370496.0 AS u1,
           CAST(('0x' || substr(md5('43:' || ssn), 1, 13))::UBIGINT AS DOUBLE) / 4503599627370496.0 AS u2
    FROM k
)
SELECT ssn, u1, u2, CAST(1 + floor(6 * u1) AS INTEGER) AS die, sqrt(-2 * ln(1 - u1)) * cos(2 * pi() * u2) AS normal,
       CAST(10 + 5 * floor(4 * u2) AS INTEGER) AS step_value
FROM u
