WITH q AS (
    SELECT pclass, quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.5) AS median, quantile_cont(fare, 0.75) AS q3
    FROM passenger_manifest WHERE pclass IS NOT NULL AND fare IS NOT NULL GROUP BY pclass
), w AS (
    SELECT q.pclass, q.q1, q.median, q.q3,
           min(p.fare) FILTER (WHERE p.fare >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
           max(p.fare) FILTER (WHERE p.fare <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
    FROM q JOIN passenger_manifest p ON p.pclass = q.pclass AND p.fare IS NOT NULL
    GROUP BY q.pclass, q.q1, q.median, q.q3
)
SELECT w.pclass, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker,
       count(*) FILTER (WHERE p.fare < w.lower_whisker OR p.fare > w.upper_whisker) AS outliers
FROM w JOIN passenger_manifest p ON p.pclass = w.pclass AND p.fare IS NOT NULL
GROUP BY w.pclass, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker
