SELECT pclass, count(*) FILTER (WHERE survived = 0) AS died, count(*) FILTER (WHERE survived = 1) AS survived
FROM passenger_manifest WHERE pclass IS NOT NULL GROUP BY pclass
