-- Quantitative columns standardised with train mean and population deviation (reads split).
WITH f AS (
  SELECT avg(bathrooms) AS m_bathrooms, stddev_pop(bathrooms) AS s_bathrooms,
    avg(bedrooms) AS m_bedrooms, stddev_pop(bedrooms) AS s_bedrooms,
    avg(home_area) AS m_home_area, stddev_pop(home_area) AS s_home_area,
    avg(latitude) AS m_latitude, stddev_pop(latitude) AS s_latitude,
    avg(longitude) AS m_longitude, stddev_pop(longitude) AS s_longitude,
    avg(lot_area) AS m_lot_area, stddev_pop(lot_area) AS s_lot_area,
    avg(census_tb) AS m_census_tb, stddev_pop(census_tb) AS s_census_tb,
    avg(city_id) AS m_city_id, stddev_pop(city_id) AS s_city_id,
    avg(zip_code) AS m_zip_code, stddev_pop(zip_code) AS s_zip_code,
    avg(structure_tax) AS m_structure_tax, stddev_pop(structure_tax) AS s_structure_tax,
    avg(tax_value) AS m_tax_value, stddev_pop(tax_value) AS s_tax_value,
    avg(land_tax_value) AS m_land_tax_value, stddev_pop(land_tax_value) AS s_land_tax_value,
    avg(tax_paid) AS m_tax_paid, stddev_pop(tax_paid) AS s_tax_paid,
    avg(year_built) AS m_year_built, stddev_pop(year_built) AS s_year_built,
    avg(yearly_tax) AS m_yearly_tax, stddev_pop(yearly_tax) AS s_yearly_tax,
    avg(tax_rate) AS m_tax_rate, stddev_pop(tax_rate) AS s_tax_rate
  FROM split WHERE split = 'train'
)
SELECT id, split, logerror,
  (CAST(bathrooms AS DOUBLE) - m_bathrooms) / CASE WHEN s_bathrooms = 0 THEN 1.0 ELSE s_bathrooms END AS bathrooms,
  (CAST(bedrooms AS DOUBLE) - m_bedrooms) / CASE WHEN s_bedrooms = 0 THEN 1.0 ELSE s_bedrooms END AS bedrooms,
  (CAST(home_area AS DOUBLE) - m_home_area) / CASE WHEN s_home_area = 0 THEN 1.0 ELSE s_home_area END AS home_area,
  (CAST(latitude AS DOUBLE) - m_latitude) / CASE WHEN s_latitude = 0 THEN 1.0 ELSE s_latitude END AS latitude,
  (CAST(longitude AS DOUBLE) - m_longitude) / CASE WHEN s_longitude = 0 THEN 1.0 ELSE s_longitude END AS longitude,
  (CAST(lot_area AS DOUBLE) - m_lot_area) / CASE WHEN s_lot_area = 0 THEN 1.0 ELSE s_lot_area END AS lot_area,
  (CAST(census_tb AS DOUBLE) - m_census_tb) / CASE WHEN s_census_tb = 0 THEN 1.0 ELSE s_census_tb END AS census_tb,
  (CAST(city_id AS DOUBLE) - m_city_id) / CASE WHEN s_city_id = 0 THEN 1.0 ELSE s_city_id END AS city_id,
  (CAST(zip_code AS DOUBLE) - m_zip_code) / CASE WHEN s_zip_code = 0 THEN 1.0 ELSE s_zip_code END AS zip_code,
  (CAST(structure_tax AS DOUBLE) - m_structure_tax) / CASE WHEN s_structure_tax = 0 THEN 1.0 ELSE s_structure_tax END AS structure_tax,
  (CAST(tax_value AS DOUBLE) - m_tax_value) / CASE WHEN s_tax_value = 0 THEN 1.0 ELSE s_tax_value END AS tax_value,
  (CAST(land_tax_value AS DOUBLE) - m_land_tax_value) / CASE WHEN s_land_tax_value = 0 THEN 1.0 ELSE s_land_tax_value END AS land_tax_value,
  (CAST(tax_paid AS DOUBLE) - m_tax_paid) / CASE WHEN s_tax_paid = 0 THEN 1.0 ELSE s_tax_paid END AS tax_paid,
  (CAST(year_built AS DOUBLE) - m_year_built) / CASE WHEN s_year_built = 0 THEN 1.0 ELSE s_year_built END AS year_built,
  (CAST(yearly_tax AS DOUBLE) - m_yearly_tax) / CASE WHEN s_yearly_tax = 0 THEN 1.0 ELSE s_yearly_tax END AS yearly_tax,
  (CAST(tax_rate AS DOUBLE) - m_tax_rate) / CASE WHEN s_tax_rate = 0 THEN 1.0 ELSE s_tax_rate END AS tax_rate
FROM split, f
