-- Count of each distinct value of every text column, ranked within the column.
WITH counts AS (
  SELECT 'hashottuborspa' AS column_name, hashottuborspa AS value, count(*) AS count FROM properties_2017 WHERE hashottuborspa IS NOT NULL GROUP BY hashottuborspa
  UNION ALL
  SELECT 'propertycountylandusecode' AS column_name, propertycountylandusecode AS value, count(*) AS count FROM properties_2017 WHERE propertycountylandusecode IS NOT NULL GROUP BY propertycountylandusecode
  UNION ALL
  SELECT 'propertyzoningdesc' AS column_name, propertyzoningdesc AS value, count(*) AS count FROM properties_2017 WHERE propertyzoningdesc IS NOT NULL GROUP BY propertyzoningdesc
  UNION ALL
  SELECT 'fireplaceflag' AS column_name, fireplaceflag AS value, count(*) AS count FROM properties_2017 WHERE fireplaceflag IS NOT NULL GROUP BY fireplaceflag
  UNION ALL
  SELECT 'taxdelinquencyflag' AS column_name, taxdelinquencyflag AS value, count(*) AS count FROM properties_2017 WHERE taxdelinquencyflag IS NOT NULL GROUP BY taxdelinquencyflag
)
SELECT column_name, value, count,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, encode(value)) AS INTEGER) AS rank
FROM counts
