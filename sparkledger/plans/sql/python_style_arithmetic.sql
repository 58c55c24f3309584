WITH p AS (
    SELECT DISTINCT CAST(trunc(l_quantity) AS BIGINT) - 25 AS a, CAST(l_linenumber AS BIGINT) - 3 AS b FROM lineitem
    WHERE l_quantity IS NOT NULL AND l_linenumber IS NOT NULL
)
SELECT a, b, a + b AS sum_ab, a - b AS diff, a * b AS product,
       CASE WHEN b <> 0 THEN a / b END AS quotient,
       CASE WHEN b <> 0 THEN CAST(floor(a / b) AS BIGINT) END AS floor_div,
       CASE WHEN b <> 0 THEN a - b * CAST(floor(a / b) AS BIGINT) END AS modulo,
       CASE WHEN NOT (a = 0 AND b < 0) THEN pow(a, b) END AS power,
       a % 2 = 0 AS a_even,
       CASE WHEN b = 0 OR (a = 0 AND b < 0) THEN 'division by zero' END AS error
FROM p
