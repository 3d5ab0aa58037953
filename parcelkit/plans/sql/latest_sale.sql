-- Every sale on its parcel's latest sale date, ties kept.
WITH latest AS (
  SELECT parcelid, max(transactiondate) AS d FROM predictions_2017 GROUP BY parcelid
)
SELECT s.parcelid, s.logerror, s.transactiondate
FROM predictions_2017 s JOIN latest l ON l.parcelid = s.parcelid AND s.transactiondate = l.d
