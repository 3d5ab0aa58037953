-- Four measures of the prepared table in long form beside the target (reads prepared).
SELECT id, logerror, 'bedrooms' AS measurement, CAST(bedrooms AS DOUBLE) AS value FROM prepared
UNION ALL
SELECT id, logerror, 'bathrooms' AS measurement, CAST(bathrooms AS DOUBLE) AS value FROM prepared
UNION ALL
SELECT id, logerror, 'home_area' AS measurement, CAST(home_area AS DOUBLE) AS value FROM prepared
UNION ALL
SELECT id, logerror, 'tax_value' AS measurement, CAST(tax_value AS DOUBLE) AS value FROM prepared
