-- Count and percentage of each heating description among the extract's rows (reads extract).
WITH c AS (
  SELECT heatingorsystemdesc AS value, count(*) AS count FROM extract WHERE heatingorsystemdesc IS NOT NULL GROUP BY 1
)
SELECT value, count, round_even(100.0 * count / (SELECT sum(count) FROM c), 2) AS percent FROM c
