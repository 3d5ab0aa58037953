-- Up to 200 rows per county with the smallest md5('42|<id>') keys, beside the
-- overall mean logerror (reads prepared).
WITH ranked AS (
  SELECT county, id, logerror,
    row_number() OVER (PARTITION BY county ORDER BY substr(md5('42|' || CAST(id AS VARCHAR)), 1, 15), id, bathrooms, bedrooms, quality_id, home_area, latitude, longitude, lot_area, census_tb, city_id, county_id, zip_code, roomcnt, structure_tax, tax_value, land_tax_value, tax_paid, logerror, heating_type, year_built, county, yearly_tax, tax_rate, month_sold) AS rn
  FROM prepared
)
SELECT county, id, logerror, (SELECT avg(logerror) FROM prepared) AS overall_mean
FROM ranked WHERE rn <= 200
