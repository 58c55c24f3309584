SELECT sex, pclass, count(*) AS passengers, avg(CAST(survived AS DOUBLE)) AS survival_rate
FROM passenger_manifest WHERE sex IS NOT NULL AND pclass IS NOT NULL GROUP BY sex, pclass
