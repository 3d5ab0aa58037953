-- Gaussian kernel density of logerror per county on 101 points from min - 2h to
-- max + 2h, bandwidth h = s * n^(-1/5) (reads prepared).
WITH g AS (
  SELECT county, count(*) AS n, stddev_samp(logerror) AS s, min(logerror) AS lo, max(logerror) AS hi
  FROM prepared WHERE county IS NOT NULL AND logerror IS NOT NULL GROUP BY county
),
p AS (
  SELECT county, n, s * pow(n, -0.2) AS h, lo - 2 * s * pow(n, -0.2) AS a,
    ((hi + 2 * s * pow(n, -0.2)) - (lo - 2 * s * pow(n, -0.2))) / 100 AS st
  FROM g WHERE n >= 2 AND s > 0
),
grid AS (
  SELECT county, n, h, CAST(k AS INTEGER) AS point, a + k * st AS x FROM p, range(0, 101) t(k)
)
SELECT grid.county, point, x,
  sum(exp(-0.5 * ((x - logerror) / h) * ((x - logerror) / h))) / (sqrt(2 * pi()) * n * h) AS density
FROM grid JOIN prepared ON prepared.county = grid.county AND prepared.logerror IS NOT NULL
GROUP BY grid.county, point, x, n, h
