SELECT * FROM (
  SELECT 'age' AS column_name, count(age) AS n, avg(age) AS mean, stddev_samp(age) AS std, min(age) AS min_value,
         quantile_cont(age, 0.25) AS q25, quantile_cont(age, 0.5) AS q50, quantile_cont(age, 0.75) AS q75, max(age) AS max_value FROM passenger_manifest
  UNION ALL
  SELECT 'fare', count(fare), avg(fare), stddev_samp(fare), min(fare), quantile_cont(fare, 0.25), quantile_cont(fare, 0.5), quantile_cont(fare, 0.75), max(fare) FROM passenger_manifest
  UNION ALL
  SELECT 'sibsp', count(sibsp), avg(sibsp), stddev_samp(sibsp), CAST(min(sibsp) AS DOUBLE), quantile_cont(sibsp, 0.25), quantile_cont(sibsp, 0.5), quantile_cont(sibsp, 0.75), CAST(max(sibsp) AS DOUBLE) FROM passenger_manifest
  UNION ALL
  SELECT 'parch', count(parch), avg(parch), stddev_samp(parch), CAST(min(parch) AS DOUBLE), quantile_cont(parch, 0.25), quantile_cont(parch, 0.5), quantile_cont(parch, 0.75), CAST(max(parch) AS DOUBLE) FROM passenger_manifest
)
