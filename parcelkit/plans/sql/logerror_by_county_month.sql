-- Sales count, mean and median logerror per county and sale month (reads extract).
SELECT CASE WHEN fips = 6037 THEN 'Los Angeles' WHEN fips = 6059 THEN 'Orange' ELSE 'Ventura' END AS county,
  CAST(month(transactiondate) AS INTEGER) AS month, count(*) AS n, avg(logerror) AS mean, quantile_cont(logerror, 0.5) AS median
FROM extract WHERE logerror IS NOT NULL GROUP BY 1, 2
