-- How many property records miss each number of columns.
SELECT num_cols_missing, 100.0 * num_cols_missing / 59 AS percent_cols_missing, count(*) AS num_rows
FROM (
  SELECT CAST(id IS NULL AS BIGINT)
    + CAST(parcelid IS NULL AS BIGINT)
    + CAST(airconditioningtypeid IS NULL AS BIGINT)
    + CAST(architecturalstyletypeid IS NULL AS BIGINT)
    + CAST(basementsqft IS NULL AS BIGINT)
    + CAST(bathroomcnt IS NULL AS BIGINT)
    + CAST(bedroomcnt IS NULL AS BIGINT)
    + CAST(buildingclasstypeid IS NULL AS BIGINT)
    + CAST(buildingqualitytypeid IS NULL AS BIGINT)
    + CAST(calculatedbathnbr IS NULL AS BIGINT)
    + CAST(decktypeid IS NULL AS BIGINT)
    + CAST(finishedfloor1squarefeet IS NULL AS BIGINT)
    + CAST(calculatedfinishedsquarefeet IS NULL AS BIGINT)
    + CAST(finishedsquarefeet12 IS NULL AS BIGINT)
    + CAST(finishedsquarefeet13 IS NULL AS BIGINT)
    + CAST(finishedsquarefeet15 IS NULL AS BIGINT)
    + CAST(finishedsquarefeet50 IS NULL AS BIGINT)
    + CAST(finishedsquarefeet6 IS NULL AS BIGINT)
    + CAST(fips IS NULL AS BIGINT)
    + CAST(fireplacecnt IS NULL AS BIGINT)
    + CAST(fullbathcnt IS NULL AS BIGINT)
    + CAST(garagecarcnt IS NULL AS BIGINT)
    + CAST(garagetotalsqft IS NULL AS BIGINT)
    + CAST(hashottuborspa IS NULL AS BIGINT)
    + CAST(heatingorsystemtypeid IS NULL AS BIGINT)
    + CAST(latitude IS NULL AS BIGINT)
    + CAST(longitude IS NULL AS BIGINT)
    + CAST(lotsizesquarefeet IS NULL AS BIGINT)
    + CAST(poolcnt IS NULL AS BIGINT)
    + CAST(poolsizesum IS NULL AS BIGINT)
    + CAST(pooltypeid10 IS NULL AS BIGINT)
    + CAST(pooltypeid2 IS NULL AS BIGINT)
    + CAST(pooltypeid7 IS NULL AS BIGINT)
    + CAST(propertycountylandusecode IS NULL AS BIGINT)
    + CAST(propertylandusetypeid IS NULL AS BIGINT)
    + CAST(propertyzoningdesc IS NULL AS BIGINT)
    + CAST(rawcensustractandblock IS NULL AS BIGINT)
    + CAST(regionidcity IS NULL AS BIGINT)
    + CAST(regionidcounty IS NULL AS BIGINT)
    + CAST(regionidneighborhood IS NULL AS BIGINT)
    + CAST(regionidzip IS NULL AS BIGINT)
    + CAST(roomcnt IS NULL AS BIGINT)
    + CAST(storytypeid IS NULL AS BIGINT)
    + CAST(threequarterbathnbr IS NULL AS BIGINT)
    + CAST(typeconstructiontypeid IS NULL AS BIGINT)
    + CAST(unitcnt IS NULL AS BIGINT)
    + CAST(yardbuildingsqft17 IS NULL AS BIGINT)
    + CAST(yardbuildingsqft26 IS NULL AS BIGINT)
    + CAST(yearbuilt IS NULL AS BIGINT)
    + CAST(numberofstories IS NULL AS BIGINT)
    + CAST(fireplaceflag IS NULL AS BIGINT)
    + CAST(structuretaxvaluedollarcnt IS NULL AS BIGINT)
    + CAST(taxvaluedollarcnt IS NULL AS BIGINT)
    + CAST(assessmentyear IS NULL AS BIGINT)
    + CAST(landtaxvaluedollarcnt IS NULL AS BIGINT)
    + CAST(taxamount IS NULL AS BIGINT)
    + CAST(taxdelinquencyflag IS NULL AS BIGINT)
    + CAST(taxdelinquencyyear IS NULL AS BIGINT)
    + CAST(censustractandblock IS NULL AS BIGINT) AS num_cols_missing
  FROM properties_2017
) t
GROUP BY num_cols_missing
