-- Sales with logerror strictly inside the interquartile fences, k = 1.
WITH q AS (
  SELECT quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.75) AS q3 FROM predictions_2017
)
SELECT parcelid, logerror, transactiondate
FROM predictions_2017, q
WHERE logerror > q1 - (q3 - q1) AND logerror < q3 + (q3 - q1)
