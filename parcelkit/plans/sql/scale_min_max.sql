-- Quantitative columns min-max scaled with train minimum and maximum (reads split).
WITH f AS (
  SELECT min(bathrooms) AS lo_bathrooms, max(bathrooms) AS hi_bathrooms,
    min(bedrooms) AS lo_bedrooms, max(bedrooms) AS hi_bedrooms,
    min(home_area) AS lo_home_area, max(home_area) AS hi_home_area,
    min(latitude) AS lo_latitude, max(latitude) AS hi_latitude,
    min(longitude) AS lo_longitude, max(longitude) AS hi_longitude,
    min(lot_area) AS lo_lot_area, max(lot_area) AS hi_lot_area,
    min(census_tb) AS lo_census_tb, max(census_tb) AS hi_census_tb,
    min(city_id) AS lo_city_id, max(city_id) AS hi_city_id,
    min(zip_code) AS lo_zip_code, max(zip_code) AS hi_zip_code,
    min(structure_tax) AS lo_structure_tax, max(structure_tax) AS hi_structure_tax,
    min(tax_value) AS lo_tax_value, max(tax_value) AS hi_tax_value,
    min(land_tax_value) AS lo_land_tax_value, max(land_tax_value) AS hi_land_tax_value,
    min(tax_paid) AS lo_tax_paid, max(tax_paid) AS hi_tax_paid,
    min(year_built) AS lo_year_built, max(year_built) AS hi_year_built,
    min(yearly_tax) AS lo_yearly_tax, max(yearly_tax) AS hi_yearly_tax,
    min(tax_rate) AS lo_tax_rate, max(tax_rate) AS hi_tax_rate
  FROM split WHERE split = 'train'
)
SELECT id, split, logerror,
  (CAST(bathrooms AS DOUBLE) - lo_bathrooms) / CASE WHEN hi_bathrooms - lo_bathrooms = 0 THEN 1.0 ELSE CAST(hi_bathrooms - lo_bathrooms AS DOUBLE) END AS bathrooms,
  (CAST(bedrooms AS DOUBLE) - lo_bedrooms) / CASE WHEN hi_bedrooms - lo_bedrooms = 0 THEN 1.0 ELSE CAST(hi_bedrooms - lo_bedrooms AS DOUBLE) END AS bedrooms,
  (CAST(home_area AS DOUBLE) - lo_home_area) / CASE WHEN hi_home_area - lo_home_area = 0 THEN 1.0 ELSE CAST(hi_home_area - lo_home_area AS DOUBLE) END AS home_area,
  (CAST(latitude AS DOUBLE) - lo_latitude) / CASE WHEN hi_latitude - lo_latitude = 0 THEN 1.0 ELSE CAST(hi_latitude - lo_latitude AS DOUBLE) END AS latitude,
  (CAST(longitude AS DOUBLE) - lo_longitude) / CASE WHEN hi_longitude - lo_longitude = 0 THEN 1.0 ELSE CAST(hi_longitude - lo_longitude AS DOUBLE) END AS longitude,
  (CAST(lot_area AS DOUBLE) - lo_lot_area) / CASE WHEN hi_lot_area - lo_lot_area = 0 THEN 1.0 ELSE CAST(hi_lot_area - lo_lot_area AS DOUBLE) END AS lot_area,
  (CAST(census_tb AS DOUBLE) - lo_census_tb) / CASE WHEN hi_census_tb - lo_census_tb = 0 THEN 1.0 ELSE CAST(hi_census_tb - lo_census_tb AS DOUBLE) END AS census_tb,
  (CAST(city_id AS DOUBLE) - lo_city_id) / CASE WHEN hi_city_id - lo_city_id = 0 THEN 1.0 ELSE CAST(hi_city_id - lo_city_id AS DOUBLE) END AS city_id,
  (CAST(zip_code AS DOUBLE) - lo_zip_code) / CASE WHEN hi_zip_code - lo_zip_code = 0 THEN 1.0 ELSE CAST(hi_zip_code - lo_zip_code AS DOUBLE) END AS zip_code,
  (CAST(structure_tax AS DOUBLE) - lo_structure_tax) / CASE WHEN hi_structure_tax - lo_structure_tax = 0 THEN 1.0 ELSE CAST(hi_structure_tax - lo_structure_tax AS DOUBLE) END AS structure_tax,
  (CAST(tax_value AS DOUBLE) - lo_tax_value) / CASE WHEN hi_tax_value - lo_tax_value = 0 THEN 1.0 ELSE CAST(hi_tax_value - lo_tax_value AS DOUBLE) END AS tax_value,
  (CAST(land_tax_value AS DOUBLE) - lo_land_tax_value) / CASE WHEN hi_land_tax_value - lo_land_tax_value = 0 THEN 1.0 ELSE CAST(hi_land_tax_value - lo_land_tax_value AS DOUBLE) END AS land_tax_value,
  (CAST(tax_paid AS DOUBLE) - lo_tax_paid) / CASE WHEN hi_tax_paid - lo_tax_paid = 0 THEN 1.0 ELSE CAST(hi_tax_paid - lo_tax_paid AS DOUBLE) END AS tax_paid,
  (CAST(year_built AS DOUBLE) - lo_year_built) / CASE WHEN hi_year_built - lo_year_built = 0 THEN 1.0 ELSE CAST(hi_year_built - lo_year_built AS DOUBLE) END AS year_built,
  (CAST(yearly_tax AS DOUBLE) - lo_yearly_tax) / CASE WHEN hi_yearly_tax - lo_yearly_tax = 0 THEN 1.0 ELSE CAST(hi_yearly_tax - lo_yearly_tax AS DOUBLE) END AS yearly_tax,
  (CAST(tax_rate AS DOUBLE) - lo_tax_rate) / CASE WHEN hi_tax_rate - lo_tax_rate = 0 THEN 1.0 ELSE CAST(hi_tax_rate - lo_tax_rate AS DOUBLE) END AS tax_rate
FROM split, f
