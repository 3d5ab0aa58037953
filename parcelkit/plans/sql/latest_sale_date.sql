-- The latest sale date of every parcel with a dated sale.
SELECT parcelid, max(transactiondate) AS transactiondate
FROM predictions_2017 WHERE transactiondate IS NOT NULL GROUP BY parcelid
