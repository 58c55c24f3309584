SELECT count(*) FILTER (WHERE survived = 1) / count(*) AS share_all,
       CASE WHEN count(*) FILTER (WHERE sex = 'female' AND pclass = 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE sex = 'female' AND pclass = 1 AND survived = 1) / count(*) FILTER (WHERE sex = 'female' AND pclass = 1) END AS share_female_first
FROM passenger_manifest
