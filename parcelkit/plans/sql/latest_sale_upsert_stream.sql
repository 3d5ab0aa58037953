-- The stored latest-sale table the stream converges to: per parcel with a dated
-- sale, the latest date, the number of dated sales and the ascending non-null
-- logerrors on the latest date.
WITH dated AS (
  SELECT parcelid, logerror, transactiondate FROM predictions_2017 WHERE transactiondate IS NOT NULL
),
latest AS (
  SELECT parcelid, max(transactiondate) AS last_sale_date, count(*) AS sales_count FROM dated GROUP BY parcelid
)
SELECT l.parcelid, l.last_sale_date, l.sales_count,
  coalesce(list_sort(list(d.logerror) FILTER (WHERE d.logerror IS NOT NULL AND d.transactiondate = l.last_sale_date)), []::DOUBLE[]) AS last_logerrors
FROM latest l JOIN dated d USING (parcelid)
GROUP BY l.parcelid, l.last_sale_date, l.sales_count
