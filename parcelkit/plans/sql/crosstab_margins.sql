-- County by sale month, zero-filled, with totals (reads prepared).
WITH cells AS (
  SELECT county, CAST(month_sold AS VARCHAR) AS month, count(*) AS n FROM prepared
  WHERE county IS NOT NULL AND month_sold IS NOT NULL GROUP BY 1, 2
),
grid AS (
  SELECT a.county, b.month FROM (SELECT DISTINCT county FROM cells) a, (SELECT DISTINCT month FROM cells) b
),
full_cells AS (
  SELECT g.county, g.month, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN cells c USING (county, month)
)
SELECT county, month, n FROM full_cells
UNION ALL SELECT county, 'All', CAST(sum(n) AS BIGINT) FROM full_cells GROUP BY county
UNION ALL SELECT 'All', month, CAST(sum(n) AS BIGINT) FROM full_cells GROUP BY month
UNION ALL SELECT 'All', 'All', CAST(sum(n) AS BIGINT) FROM full_cells
