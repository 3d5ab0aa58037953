-- Position, name, Spark type name and non-null count of each extract column (reads extract).
SELECT CAST(1 AS INTEGER) AS position, 'id' AS column_name, 'bigint' AS data_type, count(id) AS non_null FROM extract
UNION ALL
SELECT CAST(2 AS INTEGER) AS position, 'parcelid' AS column_name, 'bigint' AS data_type, count(parcelid) AS non_null FROM extract
UNION ALL
SELECT CAST(3 AS INTEGER) AS position, 'airconditioningtypeid' AS column_name, 'bigint' AS data_type, count(airconditioningtypeid) AS non_null FROM extract
UNION ALL
SELECT CAST(4 AS INTEGER) AS position, 'architecturalstyletypeid' AS column_name, 'bigint' AS data_type, count(architecturalstyletypeid) AS non_null FROM extract
UNION ALL
SELECT CAST(5 AS INTEGER) AS position, 'basementsqft' AS column_name, 'double' AS data_type, count(basementsqft) AS non_null FROM extract
UNION ALL
SELECT CAST(6 AS INTEGER) AS position, 'bathroomcnt' AS column_name, 'double' AS data_type, count(bathroomcnt) AS non_null FROM extract
UNION ALL
SELECT CAST(7 AS INTEGER) AS position, 'bedroomcnt' AS column_name, 'double' AS data_type, count(bedroomcnt) AS non_null FROM extract
UNION ALL
SELECT CAST(8 AS INTEGER) AS position, 'buildingclasstypeid' AS column_name, 'bigint' AS data_type, count(buildingclasstypeid) AS non_null FROM extract
UNION ALL
SELECT CAST(9 AS INTEGER) AS position, 'buildingqualitytypeid' AS column_name, 'double' AS data_type, count(buildingqualitytypeid) AS non_null FROM extract
UNION ALL
SELECT CAST(10 AS INTEGER) AS position, 'calculatedbathnbr' AS column_name, 'double' AS data_type, count(calculatedbathnbr) AS non_null FROM extract
UNION ALL
SELECT CAST(11 AS INTEGER) AS position, 'decktypeid' AS column_name, 'double' AS data_type, count(decktypeid) AS non_null FROM extract
UNION ALL
SELECT CAST(12 AS INTEGER) AS position, 'finishedfloor1squarefeet' AS column_name, 'double' AS data_type, count(finishedfloor1squarefeet) AS non_null FROM extract
UNION ALL
SELECT CAST(13 AS INTEGER) AS position, 'calculatedfinishedsquarefeet' AS column_name, 'double' AS data_type, count(calculatedfinishedsquarefeet) AS non_null FROM extract
UNION ALL
SELECT CAST(14 AS INTEGER) AS position, 'finishedsquarefeet12' AS column_name, 'double' AS data_type, count(finishedsquarefeet12) AS non_null FROM extract
UNION ALL
SELECT CAST(15 AS INTEGER) AS position, 'finishedsquarefeet13' AS column_name, 'double' AS data_type, count(finishedsquarefeet13) AS non_null FROM extract
UNION ALL
SELECT CAST(16 AS INTEGER) AS position, 'finishedsquarefeet15' AS column_name, 'double' AS data_type, count(finishedsquarefeet15) AS non_null FROM extract
UNION ALL
SELECT CAST(17 AS INTEGER) AS position, 'finishedsquarefeet50' AS column_name, 'double' AS data_type, count(finishedsquarefeet50) AS non_null FROM extract
UNION ALL
SELECT CAST(18 AS INTEGER) AS position, 'finishedsquarefeet6' AS column_name, 'double' AS data_type, count(finishedsquarefeet6) AS non_null FROM extract
UNION ALL
SELECT CAST(19 AS INTEGER) AS position, 'fips' AS column_name, 'double' AS data_type, count(fips) AS non_null FROM extract
UNION ALL
SELECT CAST(20 AS INTEGER) AS position, 'fireplacecnt' AS column_name, 'double' AS data_type, count(fireplacecnt) AS non_null FROM extract
UNION ALL
SELECT CAST(21 AS INTEGER) AS position, 'fullbathcnt' AS column_name, 'double' AS data_type, count(fullbathcnt) AS non_null FROM extract
UNION ALL
SELECT CAST(22 AS INTEGER) AS position, 'garagecarcnt' AS column_name, 'double' AS data_type, count(garagecarcnt) AS non_null FROM extract
UNION ALL
SELECT CAST(23 AS INTEGER) AS position, 'garagetotalsqft' AS column_name, 'double' AS data_type, count(garagetotalsqft) AS non_null FROM extract
UNION ALL
SELECT CAST(24 AS INTEGER) AS position, 'hashottuborspa' AS column_name, 'string' AS data_type, count(hashottuborspa) AS non_null FROM extract
UNION ALL
SELECT CAST(25 AS INTEGER) AS position, 'heatingorsystemtypeid' AS column_name, 'bigint' AS data_type, count(heatingorsystemtypeid) AS non_null FROM extract
UNION ALL
SELECT CAST(26 AS INTEGER) AS position, 'latitude' AS column_name, 'double' AS data_type, count(latitude) AS non_null FROM extract
UNION ALL
SELECT CAST(27 AS INTEGER) AS position, 'longitude' AS column_name, 'double' AS data_type, count(longitude) AS non_null FROM extract
UNION ALL
SELECT CAST(28 AS INTEGER) AS position, 'lotsizesquarefeet' AS column_name, 'double' AS data_type, count(lotsizesquarefeet) AS non_null FROM extract
UNION ALL
SELECT CAST(29 AS INTEGER) AS position, 'poolcnt' AS column_name, 'double' AS data_type, count(poolcnt) AS non_null FROM extract
UNION ALL
SELECT CAST(30 AS INTEGER) AS position, 'poolsizesum' AS column_name, 'double' AS data_type, count(poolsizesum) AS non_null FROM extract
UNION ALL
SELECT CAST(31 AS INTEGER) AS position, 'pooltypeid10' AS column_name, 'double' AS data_type, count(pooltypeid10) AS non_null FROM extract
UNION ALL
SELECT CAST(32 AS INTEGER) AS position, 'pooltypeid2' AS column_name, 'double' AS data_type, count(pooltypeid2) AS non_null FROM extract
UNION ALL
SELECT CAST(33 AS INTEGER) AS position, 'pooltypeid7' AS column_name, 'double' AS data_type, count(pooltypeid7) AS non_null FROM extract
UNION ALL
SELECT CAST(34 AS INTEGER) AS position, 'propertycountylandusecode' AS column_name, 'string' AS data_type, count(propertycountylandusecode) AS non_null FROM extract
UNION ALL
SELECT CAST(35 AS INTEGER) AS position, 'propertylandusetypeid' AS column_name, 'bigint' AS data_type, count(propertylandusetypeid) AS non_null FROM extract
UNION ALL
SELECT CAST(36 AS INTEGER) AS position, 'propertyzoningdesc' AS column_name, 'string' AS data_type, count(propertyzoningdesc) AS non_null FROM extract
UNION ALL
SELECT CAST(37 AS INTEGER) AS position, 'rawcensustractandblock' AS column_name, 'double' AS data_type, count(rawcensustractandblock) AS non_null FROM extract
UNION ALL
SELECT CAST(38 AS INTEGER) AS position, 'regionidcity' AS column_name, 'double' AS data_type, count(regionidcity) AS non_null FROM extract
UNION ALL
SELECT CAST(39 AS INTEGER) AS position, 'regionidcounty' AS column_name, 'double' AS data_type, count(regionidcounty) AS non_null FROM extract
UNION ALL
SELECT CAST(40 AS INTEGER) AS position, 'regionidneighborhood' AS column_name, 'double' AS data_type, count(regionidneighborhood) AS non_null FROM extract
UNION ALL
SELECT CAST(41 AS INTEGER) AS position, 'regionidzip' AS column_name, 'double' AS data_type, count(regionidzip) AS non_null FROM extract
UNION ALL
SELECT CAST(42 AS INTEGER) AS position, 'roomcnt' AS column_name, 'double' AS data_type, count(roomcnt) AS non_null FROM extract
UNION ALL
SELECT CAST(43 AS INTEGER) AS position, 'storytypeid' AS column_name, 'bigint' AS data_type, count(storytypeid) AS non_null FROM extract
UNION ALL
SELECT CAST(44 AS INTEGER) AS position, 'threequarterbathnbr' AS column_name, 'double' AS data_type, count(threequarterbathnbr) AS non_null FROM extract
UNION ALL
SELECT CAST(45 AS INTEGER) AS position, 'typeconstructiontypeid' AS column_name, 'bigint' AS data_type, count(typeconstructiontypeid) AS non_null FROM extract
UNION ALL
SELECT CAST(46 AS INTEGER) AS position, 'unitcnt' AS column_name, 'double' AS data_type, count(unitcnt) AS non_null FROM extract
UNION ALL
SELECT CAST(47 AS INTEGER) AS position, 'yardbuildingsqft17' AS column_name, 'double' AS data_type, count(yardbuildingsqft17) AS non_null FROM extract
UNION ALL
SELECT CAST(48 AS INTEGER) AS position, 'yardbuildingsqft26' AS column_name, 'double' AS data_type, count(yardbuildingsqft26) AS non_null FROM extract
UNION ALL
SELECT CAST(49 AS INTEGER) AS position, 'yearbuilt' AS column_name, 'double' AS data_type, count(yearbuilt) AS non_null FROM extract
UNION ALL
SELECT CAST(50 AS INTEGER) AS position, 'numberofstories' AS column_name, 'double' AS data_type, count(numberofstories) AS non_null FROM extract
UNION ALL
SELECT CAST(51 AS INTEGER) AS position, 'fireplaceflag' AS column_name, 'string' AS data_type, count(fireplaceflag) AS non_null FROM extract
UNION ALL
SELECT CAST(52 AS INTEGER) AS position, 'structuretaxvaluedollarcnt' AS column_name, 'double' AS data_type, count(structuretaxvaluedollarcnt) AS non_null FROM extract
UNION ALL
SELECT CAST(53 AS INTEGER) AS position, 'taxvaluedollarcnt' AS column_name, 'double' AS data_type, count(taxvaluedollarcnt) AS non_null FROM extract
UNION ALL
SELECT CAST(54 AS INTEGER) AS position, 'assessmentyear' AS column_name, 'double' AS data_type, count(assessmentyear) AS non_null FROM extract
UNION ALL
SELECT CAST(55 AS INTEGER) AS position, 'landtaxvaluedollarcnt' AS column_name, 'double' AS data_type, count(landtaxvaluedollarcnt) AS non_null FROM extract
UNION ALL
SELECT CAST(56 AS INTEGER) AS position, 'taxamount' AS column_name, 'double' AS data_type, count(taxamount) AS non_null FROM extract
UNION ALL
SELECT CAST(57 AS INTEGER) AS position, 'taxdelinquencyflag' AS column_name, 'string' AS data_type, count(taxdelinquencyflag) AS non_null FROM extract
UNION ALL
SELECT CAST(58 AS INTEGER) AS position, 'taxdelinquencyyear' AS column_name, 'double' AS data_type, count(taxdelinquencyyear) AS non_null FROM extract
UNION ALL
SELECT CAST(59 AS INTEGER) AS position, 'censustractandblock' AS column_name, 'double' AS data_type, count(censustractandblock) AS non_null FROM extract
UNION ALL
SELECT CAST(60 AS INTEGER) AS position, 'logerror' AS column_name, 'double' AS data_type, count(logerror) AS non_null FROM extract
UNION ALL
SELECT CAST(61 AS INTEGER) AS position, 'transactiondate' AS column_name, 'date' AS data_type, count(transactiondate) AS non_null FROM extract
UNION ALL
SELECT CAST(62 AS INTEGER) AS position, 'airconditioningdesc' AS column_name, 'string' AS data_type, count(airconditioningdesc) AS non_null FROM extract
UNION ALL
SELECT CAST(63 AS INTEGER) AS position, 'architecturalstyledesc' AS column_name, 'string' AS data_type, count(architecturalstyledesc) AS non_null FROM extract
UNION ALL
SELECT CAST(64 AS INTEGER) AS position, 'buildingclassdesc' AS column_name, 'string' AS data_type, count(buildingclassdesc) AS non_null FROM extract
UNION ALL
SELECT CAST(65 AS INTEGER) AS position, 'heatingorsystemdesc' AS column_name, 'string' AS data_type, count(heatingorsystemdesc) AS non_null FROM extract
UNION ALL
SELECT CAST(66 AS INTEGER) AS position, 'propertylandusedesc' AS column_name, 'string' AS data_type, count(propertylandusedesc) AS non_null FROM extract
UNION ALL
SELECT CAST(67 AS INTEGER) AS position, 'storydesc' AS column_name, 'string' AS data_type, count(storydesc) AS non_null FROM extract
UNION ALL
SELECT CAST(68 AS INTEGER) AS position, 'typeconstructiondesc' AS column_name, 'string' AS data_type, count(typeconstructiondesc) AS non_null FROM extract
