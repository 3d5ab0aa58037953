-- Ten equal-width, right-closed bins per numeric property column, the first
-- edge lowered by 0.1% of the range; empty bins kept. Edges as numpy's linspace.
WITH long AS (
  UNPIVOT (SELECT CAST(parcelid AS DOUBLE) AS parcelid, CAST(airconditioningtypeid AS DOUBLE) AS airconditioningtypeid, CAST(architecturalstyletypeid AS DOUBLE) AS architecturalstyletypeid, CAST(basementsqft AS DOUBLE) AS basementsqft, CAST(bathroomcnt AS DOUBLE) AS bathroomcnt, CAST(bedroomcnt AS DOUBLE) AS bedroomcnt, CAST(buildingclasstypeid AS DOUBLE) AS buildingclasstypeid, CAST(buildingqualitytypeid AS DOUBLE) AS buildingqualitytypeid, CAST(calculatedbathnbr AS DOUBLE) AS calculatedbathnbr, CAST(decktypeid AS DOUBLE) AS decktypeid, CAST(finishedfloor1squarefeet AS DOUBLE) AS finishedfloor1squarefeet, CAST(calculatedfinishedsquarefeet AS DOUBLE) AS calculatedfinishedsquarefeet, CAST(finishedsquarefeet12 AS DOUBLE) AS finishedsquarefeet12, CAST(finishedsquarefeet13 AS DOUBLE) AS finishedsquarefeet13, CAST(finishedsquarefeet15 AS DOUBLE) AS finishedsquarefeet15, CAST(finishedsquarefeet50 AS DOUBLE) AS finishedsquarefeet50, CAST(finishedsquarefeet6 AS DOUBLE) AS finishedsquarefeet6, CAST(fips AS DOUBLE) AS fips, CAST(fireplacecnt AS DOUBLE) AS fireplacecnt, CAST(fullbathcnt AS DOUBLE) AS fullbathcnt, CAST(garagecarcnt AS DOUBLE) AS garagecarcnt, CAST(garagetotalsqft AS DOUBLE) AS garagetotalsqft, CAST(heatingorsystemtypeid AS DOUBLE) AS heatingorsystemtypeid, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, CAST(lotsizesquarefeet AS DOUBLE) AS lotsizesquarefeet, CAST(poolcnt AS DOUBLE) AS poolcnt, CAST(poolsizesum AS DOUBLE) AS poolsizesum, CAST(pooltypeid10 AS DOUBLE) AS pooltypeid10, CAST(pooltypeid2 AS DOUBLE) AS pooltypeid2, CAST(pooltypeid7 AS DOUBLE) AS pooltypeid7, CAST(propertylandusetypeid AS DOUBLE) AS propertylandusetypeid, CAST(rawcensustractandblock AS DOUBLE) AS rawcensustractandblock, CAST(regionidcity AS DOUBLE) AS regionidcity, CAST(regionidcounty AS DOUBLE) AS regionidcounty, CAST(regionidneighborhood AS DOUBLE) AS regionidneighborhood, CAST(regionidzip AS DOUBLE) AS regionidzip, CAST(roomcnt AS DOUBLE) AS roomcnt, CAST(storytypeid AS DOUBLE) AS storytypeid, CAST(threequarterbathnbr AS DOUBLE) AS threequarterbathnbr, CAST(typeconstructiontypeid AS DOUBLE) AS typeconstructiontypeid, CAST(unitcnt AS DOUBLE) AS unitcnt, CAST(yardbuildingsqft17 AS DOUBLE) AS yardbuildingsqft17, CAST(yardbuildingsqft26 AS DOUBLE) AS yardbuildingsqft26, CAST(yearbuilt AS DOUBLE) AS yearbuilt, CAST(numberofstories AS DOUBLE) AS numberofstories, CAST(structuretaxvaluedollarcnt AS DOUBLE) AS structuretaxvaluedollarcnt, CAST(taxvaluedollarcnt AS DOUBLE) AS taxvaluedollarcnt, CAST(assessmentyear AS DOUBLE) AS assessmentyear, CAST(landtaxvaluedollarcnt AS DOUBLE) AS landtaxvaluedollarcnt, CAST(taxamount AS DOUBLE) AS taxamount, CAST(taxdelinquencyyear AS DOUBLE) AS taxdelinquencyyear, CAST(censustractandblock AS DOUBLE) AS censustractandblock FROM properties_2017)
  ON parcelid, airconditioningtypeid, architecturalstyletypeid, basementsqft, bathroomcnt, bedroomcnt, buildingclasstypeid, buildingqualitytypeid, calculatedbathnbr, decktypeid, finishedfloor1squarefeet, calculatedfinishedsquarefeet, finishedsquarefeet12, finishedsquarefeet13, finishedsquarefeet15, finishedsquarefeet50, finishedsquarefeet6, fips, fireplacecnt, fullbathcnt, garagecarcnt, garagetotalsqft, heatingorsystemtypeid, latitude, longitude, lotsizesquarefeet, poolcnt, poolsizesum, pooltypeid10, pooltypeid2, pooltypeid7, propertylandusetypeid, rawcensustractandblock, regionidcity, regionidcounty, regionidneighborhood, regionidzip, roomcnt, storytypeid, threequarterbathnbr, typeconstructiontypeid, unitcnt, yardbuildingsqft17, yardbuildingsqft26, yearbuilt, numberofstories, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt, taxamount, taxdelinquencyyear, censustractandblock
  INTO NAME column_name VALUE v
),
ranges AS (
  SELECT column_name, min(v) AS lo, max(v) AS hi FROM long GROUP BY 1
),
spans AS (
  SELECT column_name,
    CASE WHEN lo = hi THEN (CASE WHEN lo = 0 THEN -0.001 ELSE lo - 0.001 * abs(lo) END) ELSE lo END AS a,
    CASE WHEN lo = hi THEN (CASE WHEN hi = 0 THEN 0.001 ELSE hi + 0.001 * abs(hi) END) ELSE hi END AS b,
    lo = hi AS flat
  FROM ranges
),
edges AS (
  SELECT column_name, a, b, flat, (b - a) / 10 AS step FROM spans
),
grid AS (
  SELECT column_name, CAST(i AS INTEGER) AS bin,
    CASE WHEN i = 1 THEN CASE WHEN flat THEN a ELSE a - (b - a) * 0.001 END ELSE a + (i - 1) * step END AS lower,
    CASE WHEN i = 10 THEN b ELSE a + i * step END AS upper
  FROM edges, range(1, 11) t(i)
),
counts AS (
  SELECT column_name, 1 + CAST(v > a + 1 * step AS INTEGER) + CAST(v > a + 2 * step AS INTEGER) + CAST(v > a + 3 * step AS INTEGER) + CAST(v > a + 4 * step AS INTEGER) + CAST(v > a + 5 * step AS INTEGER) + CAST(v > a + 6 * step AS INTEGER) + CAST(v > a + 7 * step AS INTEGER) + CAST(v > a + 8 * step AS INTEGER) + CAST(v > a + 9 * step AS INTEGER) AS bin, count(*) AS n
  FROM long JOIN edges USING (column_name)
  GROUP BY 1, 2
)
SELECT g.column_name, g.bin, g.lower, g.upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN counts c ON c.column_name = g.column_name AND c.bin = g.bin
