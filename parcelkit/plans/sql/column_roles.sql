-- Each extract column's distinct non-null values and role: categorical when text
-- or at most 12 distinct values (reads extract).
SELECT 'id' AS column_name, 'bigint' AS data_type, count(DISTINCT id) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT id) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'parcelid' AS column_name, 'bigint' AS data_type, count(DISTINCT parcelid) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT parcelid) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'airconditioningtypeid' AS column_name, 'bigint' AS data_type, count(DISTINCT airconditioningtypeid) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT airconditioningtypeid) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'architecturalstyletypeid' AS column_name, 'bigint' AS data_type, count(DISTINCT architecturalstyletypeid) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT architecturalstyletypeid) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'basementsqft' AS column_name, 'double' AS data_type, count(DISTINCT basementsqft) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT basementsqft) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'bathroomcnt' AS column_name, 'double' AS data_type, count(DISTINCT bathroomcnt) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT bathroomcnt) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'bedroomcnt' AS column_name, 'double' AS data_type, count(DISTINCT bedroomcnt) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT bedroomcnt) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'buildingclasstypeid' AS column_name, 'bigint' AS data_type, count(DISTINCT buildingclasstypeid) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT buildingclasstypeid) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'buildingqualitytypeid' AS column_name, 'double' AS data_type, count(DISTINCT buildingqualitytypeid) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT buildingqualitytypeid) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'calculatedbathnbr' AS column_name, 'double' AS data_type, count(DISTINCT calculatedbathnbr) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT calculatedbathnbr) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'decktypeid' AS column_name, 'double' AS data_type, count(DISTINCT decktypeid) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT decktypeid) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'finishedfloor1squarefeet' AS column_name, 'double' AS data_type, count(DISTINCT finishedfloor1squarefeet) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT finishedfloor1squarefeet) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'calculatedfinishedsquarefeet' AS column_name, 'double' AS data_type, count(DISTINCT calculatedfinishedsquarefeet) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT calculatedfinishedsquarefeet) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'finishedsquarefeet12' AS column_name, 'double' AS data_type, count(DISTINCT finishedsquarefeet12) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT finishedsquarefeet12) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'finishedsquarefeet13' AS column_name, 'double' AS data_type, count(DISTINCT finishedsquarefeet13) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT finishedsquarefeet13) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'finishedsquarefeet15' AS column_name, 'double' AS data_type, count(DISTINCT finishedsquarefeet15) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT finishedsquarefeet15) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'finishedsquarefeet50' AS column_name, 'double' AS data_type, count(DISTINCT finishedsquarefeet50) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT finishedsquarefeet50) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'finishedsquarefeet6' AS column_name, 'double' AS data_type, count(DISTINCT finishedsquarefeet6) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT finishedsquarefeet6) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'fips' AS column_name, 'double' AS data_type, count(DISTINCT fips) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT fips) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'fireplacecnt' AS column_name, 'double' AS data_type, count(DISTINCT fireplacecnt) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT fireplacecnt) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'fullbathcnt' AS column_name, 'double' AS data_type, count(DISTINCT fullbathcnt) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT fullbathcnt) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'garagecarcnt' AS column_name, 'double' AS data_type, count(DISTINCT garagecarcnt) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT garagecarcnt) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'garagetotalsqft' AS column_name, 'double' AS data_type, count(DISTINCT garagetotalsqft) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT garagetotalsqft) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'hashottuborspa' AS column_name, 'string' AS data_type, count(DISTINCT hashottuborspa) AS n_distinct, CASE WHEN TRUE OR count(DISTINCT hashottuborspa) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'heatingorsystemtypeid' AS column_name, 'bigint' AS data_type, count(DISTINCT heatingorsystemtypeid) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT heatingorsystemtypeid) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'latitude' AS column_name, 'double' AS data_type, count(DISTINCT latitude) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT latitude) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'longitude' AS column_name, 'double' AS data_type, count(DISTINCT longitude) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT longitude) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'lotsizesquarefeet' AS column_name, 'double' AS data_type, count(DISTINCT lotsizesquarefeet) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT lotsizesquarefeet) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'poolcnt' AS column_name, 'double' AS data_type, count(DISTINCT poolcnt) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT poolcnt) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'poolsizesum' AS column_name, 'double' AS data_type, count(DISTINCT poolsizesum) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT poolsizesum) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'pooltypeid10' AS column_name, 'double' AS data_type, count(DISTINCT pooltypeid10) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT pooltypeid10) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'pooltypeid2' AS column_name, 'double' AS data_type, count(DISTINCT pooltypeid2) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT pooltypeid2) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'pooltypeid7' AS column_name, 'double' AS data_type, count(DISTINCT pooltypeid7) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT pooltypeid7) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'propertycountylandusecode' AS column_name, 'string' AS data_type, count(DISTINCT propertycountylandusecode) AS n_distinct, CASE WHEN TRUE OR count(DISTINCT propertycountylandusecode) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'propertylandusetypeid' AS column_name, 'bigint' AS data_type, count(DISTINCT propertylandusetypeid) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT propertylandusetypeid) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'propertyzoningdesc' AS column_name, 'string' AS data_type, count(DISTINCT propertyzoningdesc) AS n_distinct, CASE WHEN TRUE OR count(DISTINCT propertyzoningdesc) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'rawcensustractandblock' AS column_name, 'double' AS data_type, count(DISTINCT rawcensustractandblock) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT rawcensustractandblock) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'regionidcity' AS column_name, 'double' AS data_type, count(DISTINCT regionidcity) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT regionidcity) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'regionidcounty' AS column_name, 'double' AS data_type, count(DISTINCT regionidcounty) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT regionidcounty) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'regionidneighborhood' AS column_name, 'double' AS data_type, count(DISTINCT regionidneighborhood) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT regionidneighborhood) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'regionidzip' AS column_name, 'double' AS data_type, count(DISTINCT regionidzip) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT regionidzip) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'roomcnt' AS column_name, 'double' AS data_type, count(DISTINCT roomcnt) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT roomcnt) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'storytypeid' AS column_name, 'bigint' AS data_type, count(DISTINCT storytypeid) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT storytypeid) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'threequarterbathnbr' AS column_name, 'double' AS data_type, count(DISTINCT threequarterbathnbr) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT threequarterbathnbr) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'typeconstructiontypeid' AS column_name, 'bigint' AS data_type, count(DISTINCT typeconstructiontypeid) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT typeconstructiontypeid) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'unitcnt' AS column_name, 'double' AS data_type, count(DISTINCT unitcnt) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT unitcnt) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'yardbuildingsqft17' AS column_name, 'double' AS data_type, count(DISTINCT yardbuildingsqft17) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT yardbuildingsqft17) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'yardbuildingsqft26' AS column_name, 'double' AS data_type, count(DISTINCT yardbuildingsqft26) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT yardbuildingsqft26) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'yearbuilt' AS column_name, 'double' AS data_type, count(DISTINCT yearbuilt) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT yearbuilt) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'numberofstories' AS column_name, 'double' AS data_type, count(DISTINCT numberofstories) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT numberofstories) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'fireplaceflag' AS column_name, 'string' AS data_type, count(DISTINCT fireplaceflag) AS n_distinct, CASE WHEN TRUE OR count(DISTINCT fireplaceflag) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'structuretaxvaluedollarcnt' AS column_name, 'double' AS data_type, count(DISTINCT structuretaxvaluedollarcnt) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT structuretaxvaluedollarcnt) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'taxvaluedollarcnt' AS column_name, 'double' AS data_type, count(DISTINCT taxvaluedollarcnt) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT taxvaluedollarcnt) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'assessmentyear' AS column_name, 'double' AS data_type, count(DISTINCT assessmentyear) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT assessmentyear) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'landtaxvaluedollarcnt' AS column_name, 'double' AS data_type, count(DISTINCT landtaxvaluedollarcnt) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT landtaxvaluedollarcnt) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'taxamount' AS column_name, 'double' AS data_type, count(DISTINCT taxamount) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT taxamount) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'taxdelinquencyflag' AS column_name, 'string' AS data_type, count(DISTINCT taxdelinquencyflag) AS n_distinct, CASE WHEN TRUE OR count(DISTINCT taxdelinquencyflag) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'taxdelinquencyyear' AS column_name, 'double' AS data_type, count(DISTINCT taxdelinquencyyear) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT taxdelinquencyyear) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'censustractandblock' AS column_name, 'double' AS data_type, count(DISTINCT censustractandblock) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT censustractandblock) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'logerror' AS column_name, 'double' AS data_type, count(DISTINCT logerror) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT logerror) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'transactiondate' AS column_name, 'date' AS data_type, count(DISTINCT transactiondate) AS n_distinct, CASE WHEN FALSE OR count(DISTINCT transactiondate) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'airconditioningdesc' AS column_name, 'string' AS data_type, count(DISTINCT airconditioningdesc) AS n_distinct, CASE WHEN TRUE OR count(DISTINCT airconditioningdesc) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'architecturalstyledesc' AS column_name, 'string' AS data_type, count(DISTINCT architecturalstyledesc) AS n_distinct, CASE WHEN TRUE OR count(DISTINCT architecturalstyledesc) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'buildingclassdesc' AS column_name, 'string' AS data_type, count(DISTINCT buildingclassdesc) AS n_distinct, CASE WHEN TRUE OR count(DISTINCT buildingclassdesc) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'heatingorsystemdesc' AS column_name, 'string' AS data_type, count(DISTINCT heatingorsystemdesc) AS n_distinct, CASE WHEN TRUE OR count(DISTINCT heatingorsystemdesc) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'propertylandusedesc' AS column_name, 'string' AS data_type, count(DISTINCT propertylandusedesc) AS n_distinct, CASE WHEN TRUE OR count(DISTINCT propertylandusedesc) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'storydesc' AS column_name, 'string' AS data_type, count(DISTINCT storydesc) AS n_distinct, CASE WHEN TRUE OR count(DISTINCT storydesc) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
UNION ALL
SELECT 'typeconstructiondesc' AS column_name, 'string' AS data_type, count(DISTINCT typeconstructiondesc) AS n_distinct, CASE WHEN TRUE OR count(DISTINCT typeconstructiondesc) <= 12 THEN 'categorical' ELSE 'quantitative' END AS role FROM extract
