-- Mean logerror per county and overall with a normal 95% interval (reads prepared).
WITH g AS (
  SELECT county, count(logerror) AS n, avg(logerror) AS mean, stddev_samp(logerror) AS s FROM prepared WHERE county IS NOT NULL GROUP BY county
  UNION ALL
  SELECT 'All', count(logerror), avg(logerror), stddev_samp(logerror) FROM prepared WHERE county IS NOT NULL
)
SELECT county, n, mean,
  CASE WHEN n >= 2 THEN mean - 1.96 * s / sqrt(n) END AS lower,
  CASE WHEN n >= 2 THEN mean + 1.96 * s / sqrt(n) END AS upper
FROM g
