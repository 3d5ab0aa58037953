-- Univariate F of each quantitative feature against logerror on train rows (reads split).
WITH long AS (
  UNPIVOT (SELECT logerror, CAST(bathrooms AS DOUBLE) AS bathrooms, CAST(bedrooms AS DOUBLE) AS bedrooms, CAST(home_area AS DOUBLE) AS home_area, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, CAST(lot_area AS DOUBLE) AS lot_area, CAST(census_tb AS DOUBLE) AS census_tb, CAST(city_id AS DOUBLE) AS city_id, CAST(zip_code AS DOUBLE) AS zip_code, CAST(structure_tax AS DOUBLE) AS structure_tax, CAST(tax_value AS DOUBLE) AS tax_value, CAST(land_tax_value AS DOUBLE) AS land_tax_value, CAST(tax_paid AS DOUBLE) AS tax_paid, CAST(year_built AS DOUBLE) AS year_built, CAST(yearly_tax AS DOUBLE) AS yearly_tax, CAST(tax_rate AS DOUBLE) AS tax_rate FROM split WHERE split = 'train')
  ON bathrooms, bedrooms, home_area, latitude, longitude, lot_area, census_tb, city_id, zip_code, structure_tax, tax_value, land_tax_value, tax_paid, year_built, yearly_tax, tax_rate
  INTO NAME feature VALUE x
),
stats AS (
  SELECT feature, regr_count(logerror, x) AS n, regr_sxx(logerror, x) AS sxx, regr_syy(logerror, x) AS syy, regr_sxy(logerror, x) AS sxy
  FROM long GROUP BY 1
),
f AS (
  SELECT feature,
    CASE WHEN sxx > 0 AND syy > 0 AND n >= 3 THEN (sxy * sxy / (sxx * syy)) / (1 - sxy * sxy / (sxx * syy)) * (n - 2) END AS f_score
  FROM stats
)
SELECT feature, f_score,
  CAST(row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature) AS INTEGER) AS rank,
  row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature) <= 2 AND f_score IS NOT NULL AS selected
FROM f
