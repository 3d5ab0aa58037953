-- logerror statistics per county (reads prepared).
SELECT county, count(logerror) AS count, avg(logerror) AS mean, stddev_samp(logerror) AS std, min(logerror) AS min,
  quantile_cont(logerror, 0.25) AS q25, quantile_cont(logerror, 0.5) AS q50, quantile_cont(logerror, 0.75) AS q75,
  max(logerror) AS max
FROM prepared WHERE county IS NOT NULL GROUP BY county
