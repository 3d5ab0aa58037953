-- The seeded 56 / 24 / 20 split (reads prepared): rows ordered by the first
-- 60 bits of md5('1312|<id>'), ties by every column in table order; the
-- first ceil(0.2 n) are test, the next ceil(0.3 (n - test)) validate.
WITH keyed AS (
  SELECT *, substr(md5('1312|' || CAST(id AS VARCHAR)), 1, 15) AS hk FROM prepared
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY hk, id, bathrooms, bedrooms, quality_id, home_area, latitude, longitude, lot_area, census_tb, city_id, county_id, zip_code, roomcnt, structure_tax, tax_value, land_tax_value, tax_paid, logerror, heating_type, year_built, county, yearly_tax, tax_rate, month_sold) - 1 AS rk, count(*) OVER () AS n FROM keyed
),
sizes AS (
  SELECT rk, ceil(CAST(0.2 AS DOUBLE) * n) AS t, n FROM ranked
)
SELECT r.id, r.bathrooms, r.bedrooms, r.quality_id, r.home_area, r.latitude, r.longitude, r.lot_area, r.census_tb, r.city_id, r.county_id, r.zip_code, r.roomcnt, r.structure_tax, r.tax_value, r.land_tax_value, r.tax_paid, r.logerror, r.heating_type, r.year_built, r.county, r.yearly_tax, r.tax_rate, r.month_sold,
  CASE WHEN r.rk < s.t THEN 'test'
       WHEN r.rk < s.t + ceil(CAST(0.3 AS DOUBLE) * (s.n - s.t)) THEN 'validate'
       ELSE 'train' END AS split
FROM ranked r JOIN sizes s USING (rk)
