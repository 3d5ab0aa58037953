-- Ten equal-width, left-closed bins per quantitative prepared column, the last
-- closed on both sides (reads prepared). Edges as numpy's linspace.
WITH long AS (
  UNPIVOT (SELECT CAST(bathrooms AS DOUBLE) AS bathrooms, CAST(bedrooms AS DOUBLE) AS bedrooms, CAST(home_area AS DOUBLE) AS home_area, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, CAST(lot_area AS DOUBLE) AS lot_area, CAST(census_tb AS DOUBLE) AS census_tb, CAST(city_id AS DOUBLE) AS city_id, CAST(zip_code AS DOUBLE) AS zip_code, CAST(structure_tax AS DOUBLE) AS structure_tax, CAST(tax_value AS DOUBLE) AS tax_value, CAST(land_tax_value AS DOUBLE) AS land_tax_value, CAST(tax_paid AS DOUBLE) AS tax_paid, CAST(year_built AS DOUBLE) AS year_built, CAST(yearly_tax AS DOUBLE) AS yearly_tax, CAST(tax_rate AS DOUBLE) AS tax_rate, CAST(logerror AS DOUBLE) AS logerror FROM prepared)
  ON bathrooms, bedrooms, home_area, latitude, longitude, lot_area, census_tb, city_id, zip_code, structure_tax, tax_value, land_tax_value, tax_paid, year_built, yearly_tax, tax_rate, logerror
  INTO NAME column_name VALUE v
),
ranges AS (
  SELECT column_name, min(v) AS lo, max(v) AS hi FROM long GROUP BY 1
),
spans AS (
  SELECT column_name,
    CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS a,
    CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS b,
    lo = hi AS flat
  FROM ranges
),
edges AS (
  SELECT column_name, a, b, flat, (b - a) / 10 AS step FROM spans
),
grid AS (
  SELECT column_name, CAST(i AS INTEGER) AS bin,
    CASE WHEN i = 1 THEN a ELSE a + (i - 1) * step END AS lower,
    CASE WHEN i = 10 THEN b ELSE a + i * step END AS upper
  FROM edges, range(1, 11) t(i)
),
counts AS (
  SELECT column_name, 1 + CAST(v >= a + 1 * step AS INTEGER) + CAST(v >= a + 2 * step AS INTEGER) + CAST(v >= a + 3 * step AS INTEGER) + CAST(v >= a + 4 * step AS INTEGER) + CAST(v >= a + 5 * step AS INTEGER) + CAST(v >= a + 6 * step AS INTEGER) + CAST(v >= a + 7 * step AS INTEGER) + CAST(v >= a + 8 * step AS INTEGER) + CAST(v >= a + 9 * step AS INTEGER) AS bin, count(*) AS n
  FROM long JOIN edges USING (column_name)
  GROUP BY 1, 2
)
SELECT g.column_name, g.bin, g.lower, g.upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON c.column_name = g.column_name AND c.bin = g.bin
