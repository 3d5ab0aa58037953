-- Letter-value quantiles of logerror per county (reads prepared).
SELECT county, 1 AS depth, quantile_cont(logerror, 0.25) AS lower, quantile_cont(logerror, 0.75) AS upper, (SELECT avg(logerror) FROM prepared) AS overall_mean FROM prepared WHERE county IS NOT NULL GROUP BY county
UNION ALL
SELECT county, 2 AS depth, quantile_cont(logerror, 0.125) AS lower, quantile_cont(logerror, 0.875) AS upper, (SELECT avg(logerror) FROM prepared) AS overall_mean FROM prepared WHERE county IS NOT NULL GROUP BY county
UNION ALL
SELECT county, 3 AS depth, quantile_cont(logerror, 0.0625) AS lower, quantile_cont(logerror, 0.9375) AS upper, (SELECT avg(logerror) FROM prepared) AS overall_mean FROM prepared WHERE county IS NOT NULL GROUP BY county
UNION ALL
SELECT county, 4 AS depth, quantile_cont(logerror, 0.03125) AS lower, quantile_cont(logerror, 0.96875) AS upper, (SELECT avg(logerror) FROM prepared) AS overall_mean FROM prepared WHERE county IS NOT NULL GROUP BY county
UNION ALL
SELECT county, 5 AS depth, quantile_cont(logerror, 0.015625) AS lower, quantile_cont(logerror, 0.984375) AS upper, (SELECT avg(logerror) FROM prepared) AS overall_mean FROM prepared WHERE county IS NOT NULL GROUP BY county
