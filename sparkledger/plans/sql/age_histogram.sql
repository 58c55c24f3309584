WITH r AS (
    SELECT CASE WHEN min(age) = max(age) THEN min(age) - 0.5 ELSE min(age) END AS lo,
           CASE WHEN min(age) = max(age) THEN max(age) + 0.5 ELSE max(age) END AS hi
    FROM passenger_manifest
), bins AS (
    SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 10) AS lower, lo + b * ((hi - lo) / 10) AS upper
    FROM r, range(1, 11) t(b) WHERE lo IS NOT NULL
)
SELECT bins.bin, bins.lower, bins.upper,
       (SELECT count(*) FROM passenger_manifest p
         WHERE p.age >= bins.lower AND (p.age < bins.upper OR (bins.bin = 10 AND p.age <= bins.upper))) AS n
FROM bins
