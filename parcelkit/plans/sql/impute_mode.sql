-- Build year with nulls set to the most frequent year (smallest on ties).
WITH m AS (
  SELECT yearbuilt AS mode FROM properties_2017 WHERE yearbuilt IS NOT NULL
  GROUP BY yearbuilt ORDER BY count(*) DESC, yearbuilt LIMIT 1
)
SELECT id, yearbuilt, coalesce(yearbuilt, (SELECT mode FROM m)) AS year_built FROM properties_2017
