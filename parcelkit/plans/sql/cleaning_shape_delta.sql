-- Rows and columns of the extract and the prepared table (reads extract and prepared).
WITH r AS (SELECT count(*) AS n FROM extract), p AS (SELECT count(*) AS n FROM prepared)
SELECT 'raw' AS stage, r.n AS n_rows, CAST(68 AS BIGINT) AS n_columns FROM r
UNION ALL SELECT 'prepared', p.n, CAST(24 AS BIGINT) FROM p
UNION ALL SELECT 'removed', r.n - p.n, CAST(44 AS BIGINT) FROM r, p
