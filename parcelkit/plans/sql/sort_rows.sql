-- All sales by logerror, largest first, missing last, with a stable tie order.
SELECT row_number() OVER (ORDER BY logerror DESC NULLS LAST, parcelid ASC, transactiondate ASC NULLS LAST) AS position,
  parcelid, logerror, transactiondate
FROM predictions_2017
