-- Missing values per column of the property records.
SELECT 'id' AS column_name, count(*) - count(id) AS num_rows_missing, 100.0 * (count(*) - count(id)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'parcelid' AS column_name, count(*) - count(parcelid) AS num_rows_missing, 100.0 * (count(*) - count(parcelid)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'airconditioningtypeid' AS column_name, count(*) - count(airconditioningtypeid) AS num_rows_missing, 100.0 * (count(*) - count(airconditioningtypeid)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, count(*) - count(architecturalstyletypeid) AS num_rows_missing, 100.0 * (count(*) - count(architecturalstyletypeid)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'basementsqft' AS column_name, count(*) - count(basementsqft) AS num_rows_missing, 100.0 * (count(*) - count(basementsqft)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'bathroomcnt' AS column_name, count(*) - count(bathroomcnt) AS num_rows_missing, 100.0 * (count(*) - count(bathroomcnt)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'bedroomcnt' AS column_name, count(*) - count(bedroomcnt) AS num_rows_missing, 100.0 * (count(*) - count(bedroomcnt)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, count(*) - count(buildingclasstypeid) AS num_rows_missing, 100.0 * (count(*) - count(buildingclasstypeid)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'buildingqualitytypeid' AS column_name, count(*) - count(buildingqualitytypeid) AS num_rows_missing, 100.0 * (count(*) - count(buildingqualitytypeid)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, count(*) - count(calculatedbathnbr) AS num_rows_missing, 100.0 * (count(*) - count(calculatedbathnbr)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'decktypeid' AS column_name, count(*) - count(decktypeid) AS num_rows_missing, 100.0 * (count(*) - count(decktypeid)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'finishedfloor1squarefeet' AS column_name, count(*) - count(finishedfloor1squarefeet) AS num_rows_missing, 100.0 * (count(*) - count(finishedfloor1squarefeet)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, count(*) - count(calculatedfinishedsquarefeet) AS num_rows_missing, 100.0 * (count(*) - count(calculatedfinishedsquarefeet)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'finishedsquarefeet12' AS column_name, count(*) - count(finishedsquarefeet12) AS num_rows_missing, 100.0 * (count(*) - count(finishedsquarefeet12)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'finishedsquarefeet13' AS column_name, count(*) - count(finishedsquarefeet13) AS num_rows_missing, 100.0 * (count(*) - count(finishedsquarefeet13)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'finishedsquarefeet15' AS column_name, count(*) - count(finishedsquarefeet15) AS num_rows_missing, 100.0 * (count(*) - count(finishedsquarefeet15)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'finishedsquarefeet50' AS column_name, count(*) - count(finishedsquarefeet50) AS num_rows_missing, 100.0 * (count(*) - count(finishedsquarefeet50)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'finishedsquarefeet6' AS column_name, count(*) - count(finishedsquarefeet6) AS num_rows_missing, 100.0 * (count(*) - count(finishedsquarefeet6)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'fips' AS column_name, count(*) - count(fips) AS num_rows_missing, 100.0 * (count(*) - count(fips)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'fireplacecnt' AS column_name, count(*) - count(fireplacecnt) AS num_rows_missing, 100.0 * (count(*) - count(fireplacecnt)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'fullbathcnt' AS column_name, count(*) - count(fullbathcnt) AS num_rows_missing, 100.0 * (count(*) - count(fullbathcnt)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'garagecarcnt' AS column_name, count(*) - count(garagecarcnt) AS num_rows_missing, 100.0 * (count(*) - count(garagecarcnt)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'garagetotalsqft' AS column_name, count(*) - count(garagetotalsqft) AS num_rows_missing, 100.0 * (count(*) - count(garagetotalsqft)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'hashottuborspa' AS column_name, count(*) - count(hashottuborspa) AS num_rows_missing, 100.0 * (count(*) - count(hashottuborspa)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, count(*) - count(heatingorsystemtypeid) AS num_rows_missing, 100.0 * (count(*) - count(heatingorsystemtypeid)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'latitude' AS column_name, count(*) - count(latitude) AS num_rows_missing, 100.0 * (count(*) - count(latitude)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'longitude' AS column_name, count(*) - count(longitude) AS num_rows_missing, 100.0 * (count(*) - count(longitude)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, count(*) - count(lotsizesquarefeet) AS num_rows_missing, 100.0 * (count(*) - count(lotsizesquarefeet)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'poolcnt' AS column_name, count(*) - count(poolcnt) AS num_rows_missing, 100.0 * (count(*) - count(poolcnt)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'poolsizesum' AS column_name, count(*) - count(poolsizesum) AS num_rows_missing, 100.0 * (count(*) - count(poolsizesum)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'pooltypeid10' AS column_name, count(*) - count(pooltypeid10) AS num_rows_missing, 100.0 * (count(*) - count(pooltypeid10)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'pooltypeid2' AS column_name, count(*) - count(pooltypeid2) AS num_rows_missing, 100.0 * (count(*) - count(pooltypeid2)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'pooltypeid7' AS column_name, count(*) - count(pooltypeid7) AS num_rows_missing, 100.0 * (count(*) - count(pooltypeid7)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, count(*) - count(propertycountylandusecode) AS num_rows_missing, 100.0 * (count(*) - count(propertycountylandusecode)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, count(*) - count(propertylandusetypeid) AS num_rows_missing, 100.0 * (count(*) - count(propertylandusetypeid)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, count(*) - count(propertyzoningdesc) AS num_rows_missing, 100.0 * (count(*) - count(propertyzoningdesc)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'rawcensustractandblock' AS column_name, count(*) - count(rawcensustractandblock) AS num_rows_missing, 100.0 * (count(*) - count(rawcensustractandblock)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'regionidcity' AS column_name, count(*) - count(regionidcity) AS num_rows_missing, 100.0 * (count(*) - count(regionidcity)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'regionidcounty' AS column_name, count(*) - count(regionidcounty) AS num_rows_missing, 100.0 * (count(*) - count(regionidcounty)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'regionidneighborhood' AS column_name, count(*) - count(regionidneighborhood) AS num_rows_missing, 100.0 * (count(*) - count(regionidneighborhood)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'regionidzip' AS column_name, count(*) - count(regionidzip) AS num_rows_missing, 100.0 * (count(*) - count(regionidzip)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'roomcnt' AS column_name, count(*) - count(roomcnt) AS num_rows_missing, 100.0 * (count(*) - count(roomcnt)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'storytypeid' AS column_name, count(*) - count(storytypeid) AS num_rows_missing, 100.0 * (count(*) - count(storytypeid)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'threequarterbathnbr' AS column_name, count(*) - count(threequarterbathnbr) AS num_rows_missing, 100.0 * (count(*) - count(threequarterbathnbr)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, count(*) - count(typeconstructiontypeid) AS num_rows_missing, 100.0 * (count(*) - count(typeconstructiontypeid)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'unitcnt' AS column_name, count(*) - count(unitcnt) AS num_rows_missing, 100.0 * (count(*) - count(unitcnt)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'yardbuildingsqft17' AS column_name, count(*) - count(yardbuildingsqft17) AS num_rows_missing, 100.0 * (count(*) - count(yardbuildingsqft17)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'yardbuildingsqft26' AS column_name, count(*) - count(yardbuildingsqft26) AS num_rows_missing, 100.0 * (count(*) - count(yardbuildingsqft26)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'yearbuilt' AS column_name, count(*) - count(yearbuilt) AS num_rows_missing, 100.0 * (count(*) - count(yearbuilt)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'numberofstories' AS column_name, count(*) - count(numberofstories) AS num_rows_missing, 100.0 * (count(*) - count(numberofstories)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'fireplaceflag' AS column_name, count(*) - count(fireplaceflag) AS num_rows_missing, 100.0 * (count(*) - count(fireplaceflag)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, count(*) - count(structuretaxvaluedollarcnt) AS num_rows_missing, 100.0 * (count(*) - count(structuretaxvaluedollarcnt)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, count(*) - count(taxvaluedollarcnt) AS num_rows_missing, 100.0 * (count(*) - count(taxvaluedollarcnt)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'assessmentyear' AS column_name, count(*) - count(assessmentyear) AS num_rows_missing, 100.0 * (count(*) - count(assessmentyear)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, count(*) - count(landtaxvaluedollarcnt) AS num_rows_missing, 100.0 * (count(*) - count(landtaxvaluedollarcnt)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'taxamount' AS column_name, count(*) - count(taxamount) AS num_rows_missing, 100.0 * (count(*) - count(taxamount)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'taxdelinquencyflag' AS column_name, count(*) - count(taxdelinquencyflag) AS num_rows_missing, 100.0 * (count(*) - count(taxdelinquencyflag)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'taxdelinquencyyear' AS column_name, count(*) - count(taxdelinquencyyear) AS num_rows_missing, 100.0 * (count(*) - count(taxdelinquencyyear)) / count(*) AS percent_rows_missing FROM properties_2017
UNION ALL
SELECT 'censustractandblock' AS column_name, count(*) - count(censustractandblock) AS num_rows_missing, 100.0 * (count(*) - count(censustractandblock)) / count(*) AS percent_rows_missing FROM properties_2017
