-- Observed and expected counts of every county by heating type (reads prepared).
WITH cells AS (
  SELECT county, heating_type, count(*) AS n FROM prepared WHERE county IS NOT NULL AND heating_type IS NOT NULL GROUP BY 1, 2
),
rt AS (SELECT county, sum(n) AS r FROM cells GROUP BY 1),
ct AS (SELECT heating_type, sum(n) AS c FROM cells GROUP BY 1),
tot AS (SELECT sum(n) AS t FROM cells)
SELECT rt.county, ct.heating_type, coalesce(cells.n, 0) AS observed, rt.r * ct.c / tot.t AS expected
FROM rt, ct, tot
LEFT JOIN cells ON cells.county = rt.county AND cells.heating_type = ct.heating_type
