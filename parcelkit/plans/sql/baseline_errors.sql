-- Errors of predicting each split's own mean logerror (reads split).
SELECT split, count(*) AS n, count(*) * var_pop(logerror) AS sse, var_pop(logerror) AS mse, sqrt(var_pop(logerror)) AS rmse
FROM split GROUP BY split
