-- Box-plot summary per quantitative prepared column (reads prepared).
WITH long AS (
  UNPIVOT (SELECT CAST(bathrooms AS DOUBLE) AS bathrooms, CAST(bedrooms AS DOUBLE) AS bedrooms, CAST(home_area AS DOUBLE) AS home_area, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, CAST(lot_area AS DOUBLE) AS lot_area, CAST(census_tb AS DOUBLE) AS census_tb, CAST(city_id AS DOUBLE) AS city_id, CAST(zip_code AS DOUBLE) AS zip_code, CAST(structure_tax AS DOUBLE) AS structure_tax, CAST(tax_value AS DOUBLE) AS tax_value, CAST(land_tax_value AS DOUBLE) AS land_tax_value, CAST(tax_paid AS DOUBLE) AS tax_paid, CAST(year_built AS DOUBLE) AS year_built, CAST(yearly_tax AS DOUBLE) AS yearly_tax, CAST(tax_rate AS DOUBLE) AS tax_rate, CAST(logerror AS DOUBLE) AS logerror FROM prepared)
  ON bathrooms, bedrooms, home_area, latitude, longitude, lot_area, census_tb, city_id, zip_code, structure_tax, tax_value, land_tax_value, tax_paid, year_built, yearly_tax, tax_rate, logerror
  INTO NAME column_name VALUE v
),
q AS (
  SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY 1
)
SELECT q.column_name, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM long JOIN q USING (column_name)
GROUP BY q.column_name, q1, median, q3
