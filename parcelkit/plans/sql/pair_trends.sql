-- Least-squares line of y on x for every pair of quantitative prepared
-- columns (reads prepared).
WITH positions(column_name, pos) AS (
  VALUES ('bathrooms', 0),
    ('bedrooms', 1),
    ('home_area', 2),
    ('latitude', 3),
    ('longitude', 4),
    ('lot_area', 5),
    ('census_tb', 6),
    ('city_id', 7),
    ('zip_code', 8),
    ('structure_tax', 9),
    ('tax_value', 10),
    ('land_tax_value', 11),
    ('tax_paid', 12),
    ('year_built', 13),
    ('yearly_tax', 14),
    ('tax_rate', 15),
    ('logerror', 16)
),
long AS (
  UNPIVOT (SELECT row_number() OVER () AS rid, CAST(bathrooms AS DOUBLE) AS bathrooms, CAST(bedrooms AS DOUBLE) AS bedrooms, CAST(home_area AS DOUBLE) AS home_area, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, CAST(lot_area AS DOUBLE) AS lot_area, CAST(census_tb AS DOUBLE) AS census_tb, CAST(city_id AS DOUBLE) AS city_id, CAST(zip_code AS DOUBLE) AS zip_code, CAST(structure_tax AS DOUBLE) AS structure_tax, CAST(tax_value AS DOUBLE) AS tax_value, CAST(land_tax_value AS DOUBLE) AS land_tax_value, CAST(tax_paid AS DOUBLE) AS tax_paid, CAST(year_built AS DOUBLE) AS year_built, CAST(yearly_tax AS DOUBLE) AS yearly_tax, CAST(tax_rate AS DOUBLE) AS tax_rate, CAST(logerror AS DOUBLE) AS logerror FROM prepared)
  ON bathrooms, bedrooms, home_area, latitude, longitude, lot_area, census_tb, city_id, zip_code, structure_tax, tax_value, land_tax_value, tax_paid, year_built, yearly_tax, tax_rate, logerror
  INTO NAME column_name VALUE v
),
long_pos AS (SELECT rid, v, pos, long.column_name FROM long JOIN positions USING (column_name))
SELECT x.column_name AS x, y.column_name AS y, count(*) AS n,
  CASE WHEN var_pop(x.v) > 0 THEN regr_slope(y.v, x.v) END AS slope,
  CASE WHEN var_pop(x.v) > 0 THEN regr_intercept(y.v, x.v) END AS intercept
FROM long_pos x JOIN long_pos y ON x.rid = y.rid AND x.pos < y.pos
GROUP BY 1, 2
