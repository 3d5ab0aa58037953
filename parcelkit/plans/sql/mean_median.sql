-- Mean and median logerror over all recorded sales.
SELECT count(logerror) AS n, avg(logerror) AS mean, quantile_cont(logerror, 0.5) AS median FROM predictions_2017
