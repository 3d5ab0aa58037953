-- The cleaning recipe over a relation named extract (see acquire_extract.sql).
WITH units AS (
  SELECT * FROM extract
  WHERE propertylandusetypeid IN (261, 262, 263, 264, 268, 273, 276, 279)
    AND bedroomcnt > 0 AND bathroomcnt > 0 AND (unitcnt <= 1 OR unitcnt IS NULL)
    AND calculatedfinishedsquarefeet > 350
),
year_mode AS (
  SELECT yearbuilt AS m FROM units WHERE yearbuilt IS NOT NULL
  GROUP BY yearbuilt ORDER BY count(*) DESC, yearbuilt LIMIT 1
),
with_year AS (
  SELECT *, coalesce(yearbuilt, (SELECT m FROM year_mode)) AS year_built FROM units
),
col_counts AS (
  SELECT count(*) AS n,
    count(parcelid) AS c_parcelid,
    count(airconditioningtypeid) AS c_airconditioningtypeid,
    count(architecturalstyletypeid) AS c_architecturalstyletypeid,
    count(basementsqft) AS c_basementsqft,
    count(bathroomcnt) AS c_bathroomcnt,
    count(bedroomcnt) AS c_bedroomcnt,
    count(buildingclasstypeid) AS c_buildingclasstypeid,
    count(buildingqualitytypeid) AS c_buildingqualitytypeid,
    count(calculatedbathnbr) AS c_calculatedbathnbr,
    count(decktypeid) AS c_decktypeid,
    count(finishedfloor1squarefeet) AS c_finishedfloor1squarefeet,
    count(calculatedfinishedsquarefeet) AS c_calculatedfinishedsquarefeet,
    count(finishedsquarefeet12) AS c_finishedsquarefeet12,
    count(finishedsquarefeet13) AS c_finishedsquarefeet13,
    count(finishedsquarefeet15) AS c_finishedsquarefeet15,
    count(finishedsquarefeet50) AS c_finishedsquarefeet50,
    count(finishedsquarefeet6) AS c_finishedsquarefeet6,
    count(fips) AS c_fips,
    count(fireplacecnt) AS c_fireplacecnt,
    count(fullbathcnt) AS c_fullbathcnt,
    count(garagecarcnt) AS c_garagecarcnt,
    count(garagetotalsqft) AS c_garagetotalsqft,
    count(hashottuborspa) AS c_hashottuborspa,
    count(heatingorsystemtypeid) AS c_heatingorsystemtypeid,
    count(latitude) AS c_latitude,
    count(longitude) AS c_longitude,
    count(lotsizesquarefeet) AS c_lotsizesquarefeet,
    count(poolcnt) AS c_poolcnt,
    count(poolsizesum) AS c_poolsizesum,
    count(pooltypeid10) AS c_pooltypeid10,
    count(pooltypeid2) AS c_pooltypeid2,
    count(pooltypeid7) AS c_pooltypeid7,
    count(propertycountylandusecode) AS c_propertycountylandusecode,
    count(propertylandusetypeid) AS c_propertylandusetypeid,
    count(propertyzoningdesc) AS c_propertyzoningdesc,
    count(rawcensustractandblock) AS c_rawcensustractandblock,
    count(regionidcity) AS c_regionidcity,
    count(regionidcounty) AS c_regionidcounty,
    count(regionidneighborhood) AS c_regionidneighborhood,
    count(regionidzip) AS c_regionidzip,
    count(roomcnt) AS c_roomcnt,
    count(storytypeid) AS c_storytypeid,
    count(threequarterbathnbr) AS c_threequarterbathnbr,
    count(typeconstructiontypeid) AS c_typeconstructiontypeid,
    count(unitcnt) AS c_unitcnt,
    count(yardbuildingsqft17) AS c_yardbuildingsqft17,
    count(yardbuildingsqft26) AS c_yardbuildingsqft26,
    count(yearbuilt) AS c_yearbuilt,
    count(numberofstories) AS c_numberofstories,
    count(fireplaceflag) AS c_fireplaceflag,
    count(structuretaxvaluedollarcnt) AS c_structuretaxvaluedollarcnt,
    count(taxvaluedollarcnt) AS c_taxvaluedollarcnt,
    count(assessmentyear) AS c_assessmentyear,
    count(landtaxvaluedollarcnt) AS c_landtaxvaluedollarcnt,
    count(taxamount) AS c_taxamount,
    count(taxdelinquencyflag) AS c_taxdelinquencyflag,
    count(taxdelinquencyyear) AS c_taxdelinquencyyear,
    count(censustractandblock) AS c_censustractandblock,
    count(logerror) AS c_logerror,
    count(transactiondate) AS c_transactiondate,
    count(airconditioningdesc) AS c_airconditioningdesc,
    count(architecturalstyledesc) AS c_architecturalstyledesc,
    count(buildingclassdesc) AS c_buildingclassdesc,
    count(heatingorsystemdesc) AS c_heatingorsystemdesc,
    count(propertylandusedesc) AS c_propertylandusedesc,
    count(storydesc) AS c_storydesc,
    count(typeconstructiondesc) AS c_typeconstructiondesc,
    count(year_built) AS c_year_built
  FROM with_year
),
kept AS (
  SELECT
    CAST(c_parcelid >= round_even(0.5 * n, 0) AS INTEGER) AS k_parcelid,
    CAST(c_airconditioningtypeid >= round_even(0.5 * n, 0) AS INTEGER) AS k_airconditioningtypeid,
    CAST(c_architecturalstyletypeid >= round_even(0.5 * n, 0) AS INTEGER) AS k_architecturalstyletypeid,
    CAST(c_basementsqft >= round_even(0.5 * n, 0) AS INTEGER) AS k_basementsqft,
    CAST(c_bathroomcnt >= round_even(0.5 * n, 0) AS INTEGER) AS k_bathroomcnt,
    CAST(c_bedroomcnt >= round_even(0.5 * n, 0) AS INTEGER) AS k_bedroomcnt,
    CAST(c_buildingclasstypeid >= round_even(0.5 * n, 0) AS INTEGER) AS k_buildingclasstypeid,
    CAST(c_buildingqualitytypeid >= round_even(0.5 * n, 0) AS INTEGER) AS k_buildingqualitytypeid,
    CAST(c_calculatedbathnbr >= round_even(0.5 * n, 0) AS INTEGER) AS k_calculatedbathnbr,
    CAST(c_decktypeid >= round_even(0.5 * n, 0) AS INTEGER) AS k_decktypeid,
    CAST(c_finishedfloor1squarefeet >= round_even(0.5 * n, 0) AS INTEGER) AS k_finishedfloor1squarefeet,
    CAST(c_calculatedfinishedsquarefeet >= round_even(0.5 * n, 0) AS INTEGER) AS k_calculatedfinishedsquarefeet,
    CAST(c_finishedsquarefeet12 >= round_even(0.5 * n, 0) AS INTEGER) AS k_finishedsquarefeet12,
    CAST(c_finishedsquarefeet13 >= round_even(0.5 * n, 0) AS INTEGER) AS k_finishedsquarefeet13,
    CAST(c_finishedsquarefeet15 >= round_even(0.5 * n, 0) AS INTEGER) AS k_finishedsquarefeet15,
    CAST(c_finishedsquarefeet50 >= round_even(0.5 * n, 0) AS INTEGER) AS k_finishedsquarefeet50,
    CAST(c_finishedsquarefeet6 >= round_even(0.5 * n, 0) AS INTEGER) AS k_finishedsquarefeet6,
    CAST(c_fips >= round_even(0.5 * n, 0) AS INTEGER) AS k_fips,
    CAST(c_fireplacecnt >= round_even(0.5 * n, 0) AS INTEGER) AS k_fireplacecnt,
    CAST(c_fullbathcnt >= round_even(0.5 * n, 0) AS INTEGER) AS k_fullbathcnt,
    CAST(c_garagecarcnt >= round_even(0.5 * n, 0) AS INTEGER) AS k_garagecarcnt,
    CAST(c_garagetotalsqft >= round_even(0.5 * n, 0) AS INTEGER) AS k_garagetotalsqft,
    CAST(c_hashottuborspa >= round_even(0.5 * n, 0) AS INTEGER) AS k_hashottuborspa,
    CAST(c_heatingorsystemtypeid >= round_even(0.5 * n, 0) AS INTEGER) AS k_heatingorsystemtypeid,
    CAST(c_latitude >= round_even(0.5 * n, 0) AS INTEGER) AS k_latitude,
    CAST(c_longitude >= round_even(0.5 * n, 0) AS INTEGER) AS k_longitude,
    CAST(c_lotsizesquarefeet >= round_even(0.5 * n, 0) AS INTEGER) AS k_lotsizesquarefeet,
    CAST(c_poolcnt >= round_even(0.5 * n, 0) AS INTEGER) AS k_poolcnt,
    CAST(c_poolsizesum >= round_even(0.5 * n, 0) AS INTEGER) AS k_poolsizesum,
    CAST(c_pooltypeid10 >= round_even(0.5 * n, 0) AS INTEGER) AS k_pooltypeid10,
    CAST(c_pooltypeid2 >= round_even(0.5 * n, 0) AS INTEGER) AS k_pooltypeid2,
    CAST(c_pooltypeid7 >= round_even(0.5 * n, 0) AS INTEGER) AS k_pooltypeid7,
    CAST(c_propertycountylandusecode >= round_even(0.5 * n, 0) AS INTEGER) AS k_propertycountylandusecode,
    CAST(c_propertylandusetypeid >= round_even(0.5 * n, 0) AS INTEGER) AS k_propertylandusetypeid,
    CAST(c_propertyzoningdesc >= round_even(0.5 * n, 0) AS INTEGER) AS k_propertyzoningdesc,
    CAST(c_rawcensustractandblock >= round_even(0.5 * n, 0) AS INTEGER) AS k_rawcensustractandblock,
    CAST(c_regionidcity >= round_even(0.5 * n, 0) AS INTEGER) AS k_regionidcity,
    CAST(c_regionidcounty >= round_even(0.5 * n, 0) AS INTEGER) AS k_regionidcounty,
    CAST(c_regionidneighborhood >= round_even(0.5 * n, 0) AS INTEGER) AS k_regionidneighborhood,
    CAST(c_regionidzip >= round_even(0.5 * n, 0) AS INTEGER) AS k_regionidzip,
    CAST(c_roomcnt >= round_even(0.5 * n, 0) AS INTEGER) AS k_roomcnt,
    CAST(c_storytypeid >= round_even(0.5 * n, 0) AS INTEGER) AS k_storytypeid,
    CAST(c_threequarterbathnbr >= round_even(0.5 * n, 0) AS INTEGER) AS k_threequarterbathnbr,
    CAST(c_typeconstructiontypeid >= round_even(0.5 * n, 0) AS INTEGER) AS k_typeconstructiontypeid,
    CAST(c_unitcnt >= round_even(0.5 * n, 0) AS INTEGER) AS k_unitcnt,
    CAST(c_yardbuildingsqft17 >= round_even(0.5 * n, 0) AS INTEGER) AS k_yardbuildingsqft17,
    CAST(c_yardbuildingsqft26 >= round_even(0.5 * n, 0) AS INTEGER) AS k_yardbuildingsqft26,
    CAST(c_yearbuilt >= round_even(0.5 * n, 0) AS INTEGER) AS k_yearbuilt,
    CAST(c_numberofstories >= round_even(0.5 * n, 0) AS INTEGER) AS k_numberofstories,
    CAST(c_fireplaceflag >= round_even(0.5 * n, 0) AS INTEGER) AS k_fireplaceflag,
    CAST(c_structuretaxvaluedollarcnt >= round_even(0.5 * n, 0) AS INTEGER) AS k_structuretaxvaluedollarcnt,
    CAST(c_taxvaluedollarcnt >= round_even(0.5 * n, 0) AS INTEGER) AS k_taxvaluedollarcnt,
    CAST(c_assessmentyear >= round_even(0.5 * n, 0) AS INTEGER) AS k_assessmentyear,
    CAST(c_landtaxvaluedollarcnt >= round_even(0.5 * n, 0) AS INTEGER) AS k_landtaxvaluedollarcnt,
    CAST(c_taxamount >= round_even(0.5 * n, 0) AS INTEGER) AS k_taxamount,
    CAST(c_taxdelinquencyflag >= round_even(0.5 * n, 0) AS INTEGER) AS k_taxdelinquencyflag,
    CAST(c_taxdelinquencyyear >= round_even(0.5 * n, 0) AS INTEGER) AS k_taxdelinquencyyear,
    CAST(c_censustractandblock >= round_even(0.5 * n, 0) AS INTEGER) AS k_censustractandblock,
    CAST(c_logerror >= round_even(0.5 * n, 0) AS INTEGER) AS k_logerror,
    CAST(c_transactiondate >= round_even(0.5 * n, 0) AS INTEGER) AS k_transactiondate,
    CAST(c_airconditioningdesc >= round_even(0.5 * n, 0) AS INTEGER) AS k_airconditioningdesc,
    CAST(c_architecturalstyledesc >= round_even(0.5 * n, 0) AS INTEGER) AS k_architecturalstyledesc,
    CAST(c_buildingclassdesc >= round_even(0.5 * n, 0) AS INTEGER) AS k_buildingclassdesc,
    CAST(c_heatingorsystemdesc >= round_even(0.5 * n, 0) AS INTEGER) AS k_heatingorsystemdesc,
    CAST(c_propertylandusedesc >= round_even(0.5 * n, 0) AS INTEGER) AS k_propertylandusedesc,
    CAST(c_storydesc >= round_even(0.5 * n, 0) AS INTEGER) AS k_storydesc,
    CAST(c_typeconstructiondesc >= round_even(0.5 * n, 0) AS INTEGER) AS k_typeconstructiondesc,
    CAST(c_year_built >= round_even(0.5 * n, 0) AS INTEGER) AS k_year_built
  FROM col_counts
),
kept_n AS (
  SELECT k_parcelid
    + k_airconditioningtypeid
    + k_architecturalstyletypeid
    + k_basementsqft
    + k_bathroomcnt
    + k_bedroomcnt
    + k_buildingclasstypeid
    + k_buildingqualitytypeid
    + k_calculatedbathnbr
    + k_decktypeid
    + k_finishedfloor1squarefeet
    + k_calculatedfinishedsquarefeet
    + k_finishedsquarefeet12
    + k_finishedsquarefeet13
    + k_finishedsquarefeet15
    + k_finishedsquarefeet50
    + k_finishedsquarefeet6
    + k_fips
    + k_fireplacecnt
    + k_fullbathcnt
    + k_garagecarcnt
    + k_garagetotalsqft
    + k_hashottuborspa
    + k_heatingorsystemtypeid
    + k_latitude
    + k_longitude
    + k_lotsizesquarefeet
    + k_poolcnt
    + k_poolsizesum
    + k_pooltypeid10
    + k_pooltypeid2
    + k_pooltypeid7
    + k_propertycountylandusecode
    + k_propertylandusetypeid
    + k_propertyzoningdesc
    + k_rawcensustractandblock
    + k_regionidcity
    + k_regionidcounty
    + k_regionidneighborhood
    + k_regionidzip
    + k_roomcnt
    + k_storytypeid
    + k_threequarterbathnbr
    + k_typeconstructiontypeid
    + k_unitcnt
    + k_yardbuildingsqft17
    + k_yardbuildingsqft26
    + k_yearbuilt
    + k_numberofstories
    + k_fireplaceflag
    + k_structuretaxvaluedollarcnt
    + k_taxvaluedollarcnt
    + k_assessmentyear
    + k_landtaxvaluedollarcnt
    + k_taxamount
    + k_taxdelinquencyflag
    + k_taxdelinquencyyear
    + k_censustractandblock
    + k_logerror
    + k_transactiondate
    + k_airconditioningdesc
    + k_architecturalstyledesc
    + k_buildingclassdesc
    + k_heatingorsystemdesc
    + k_propertylandusedesc
    + k_storydesc
    + k_typeconstructiondesc
    + k_year_built AS nk
  FROM kept
),
rows_kept AS (
  SELECT w.* FROM with_year w, kept, kept_n
  WHERE ((CASE WHEN k_parcelid = 1 AND w.parcelid IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_airconditioningtypeid = 1 AND w.airconditioningtypeid IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_architecturalstyletypeid = 1 AND w.architecturalstyletypeid IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_basementsqft = 1 AND w.basementsqft IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_bathroomcnt = 1 AND w.bathroomcnt IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_bedroomcnt = 1 AND w.bedroomcnt IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_buildingclasstypeid = 1 AND w.buildingclasstypeid IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_buildingqualitytypeid = 1 AND w.buildingqualitytypeid IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_calculatedbathnbr = 1 AND w.calculatedbathnbr IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_decktypeid = 1 AND w.decktypeid IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_finishedfloor1squarefeet = 1 AND w.finishedfloor1squarefeet IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_calculatedfinishedsquarefeet = 1 AND w.calculatedfinishedsquarefeet IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_finishedsquarefeet12 = 1 AND w.finishedsquarefeet12 IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_finishedsquarefeet13 = 1 AND w.finishedsquarefeet13 IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_finishedsquarefeet15 = 1 AND w.finishedsquarefeet15 IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_finishedsquarefeet50 = 1 AND w.finishedsquarefeet50 IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_finishedsquarefeet6 = 1 AND w.finishedsquarefeet6 IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_fips = 1 AND w.fips IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_fireplacecnt = 1 AND w.fireplacecnt IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_fullbathcnt = 1 AND w.fullbathcnt IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_garagecarcnt = 1 AND w.garagecarcnt IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_garagetotalsqft = 1 AND w.garagetotalsqft IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_hashottuborspa = 1 AND w.hashottuborspa IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_heatingorsystemtypeid = 1 AND w.heatingorsystemtypeid IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_latitude = 1 AND w.latitude IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_longitude = 1 AND w.longitude IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_lotsizesquarefeet = 1 AND w.lotsizesquarefeet IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_poolcnt = 1 AND w.poolcnt IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_poolsizesum = 1 AND w.poolsizesum IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_pooltypeid10 = 1 AND w.pooltypeid10 IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_pooltypeid2 = 1 AND w.pooltypeid2 IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_pooltypeid7 = 1 AND w.pooltypeid7 IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_propertycountylandusecode = 1 AND w.propertycountylandusecode IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_propertylandusetypeid = 1 AND w.propertylandusetypeid IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_propertyzoningdesc = 1 AND w.propertyzoningdesc IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_rawcensustractandblock = 1 AND w.rawcensustractandblock IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_regionidcity = 1 AND w.regionidcity IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_regionidcounty = 1 AND w.regionidcounty IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_regionidneighborhood = 1 AND w.regionidneighborhood IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_regionidzip = 1 AND w.regionidzip IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_roomcnt = 1 AND w.roomcnt IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_storytypeid = 1 AND w.storytypeid IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_threequarterbathnbr = 1 AND w.threequarterbathnbr IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_typeconstructiontypeid = 1 AND w.typeconstructiontypeid IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_unitcnt = 1 AND w.unitcnt IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_yardbuildingsqft17 = 1 AND w.yardbuildingsqft17 IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_yardbuildingsqft26 = 1 AND w.yardbuildingsqft26 IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_yearbuilt = 1 AND w.yearbuilt IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_numberofstories = 1 AND w.numberofstories IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_fireplaceflag = 1 AND w.fireplaceflag IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_structuretaxvaluedollarcnt = 1 AND w.structuretaxvaluedollarcnt IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_taxvaluedollarcnt = 1 AND w.taxvaluedollarcnt IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_assessmentyear = 1 AND w.assessmentyear IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_landtaxvaluedollarcnt = 1 AND w.landtaxvaluedollarcnt IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_taxamount = 1 AND w.taxamount IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_taxdelinquencyflag = 1 AND w.taxdelinquencyflag IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_taxdelinquencyyear = 1 AND w.taxdelinquencyyear IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_censustractandblock = 1 AND w.censustractandblock IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_logerror = 1 AND w.logerror IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_transactiondate = 1 AND w.transactiondate IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_airconditioningdesc = 1 AND w.airconditioningdesc IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_architecturalstyledesc = 1 AND w.architecturalstyledesc IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_buildingclassdesc = 1 AND w.buildingclassdesc IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_heatingorsystemdesc = 1 AND w.heatingorsystemdesc IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_propertylandusedesc = 1 AND w.propertylandusedesc IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_storydesc = 1 AND w.storydesc IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_typeconstructiondesc = 1 AND w.typeconstructiondesc IS NOT NULL THEN 1 ELSE 0 END)
    + (CASE WHEN k_year_built = 1 AND w.year_built IS NOT NULL THEN 1 ELSE 0 END)) >= round_even(0.7 * nk, 0)
),
derived AS (
  SELECT
    id,
    bathroomcnt AS bathrooms,
    bedroomcnt AS bedrooms,
    coalesce(buildingqualitytypeid, 6.0) AS quality_id,
    calculatedfinishedsquarefeet AS home_area,
    latitude,
    longitude,
    coalesce(lotsizesquarefeet, 7313.0) AS lot_area,
    rawcensustractandblock AS census_tb,
    regionidcity AS city_id,
    regionidcounty AS county_id,
    regionidzip AS zip_code,
    roomcnt,
    structuretaxvaluedollarcnt AS structure_tax,
    taxvaluedollarcnt AS tax_value,
    landtaxvaluedollarcnt AS land_tax_value,
    taxamount AS tax_paid,
    logerror,
    coalesce(heatingorsystemdesc, 'None') AS heating_type,
    year_built,
    CASE WHEN fips = 6037 THEN 'Los Angeles' WHEN fips = 6059 THEN 'Orange' ELSE 'Ventura' END AS county,
    round_even(taxvaluedollarcnt / nullif(2017 - year_built, 0), 0) AS yearly_tax,
    month(transactiondate) AS month_sold,
    transactiondate AS sale_date
  FROM rows_kept
),
cleaned AS (
  SELECT *, yearly_tax / nullif(tax_value, 0) AS tax_rate
  FROM derived
  WHERE tax_value < 5000000 AND home_area < 8000
),
complete AS (
  SELECT * FROM cleaned
  WHERE id IS NOT NULL AND bathrooms IS NOT NULL AND bedrooms IS NOT NULL AND quality_id IS NOT NULL
    AND home_area IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND lot_area IS NOT NULL
    AND census_tb IS NOT NULL AND city_id IS NOT NULL AND county_id IS NOT NULL AND zip_code IS NOT NULL
    AND roomcnt IS NOT NULL AND structure_tax IS NOT NULL AND tax_value IS NOT NULL
    AND land_tax_value IS NOT NULL AND tax_paid IS NOT NULL AND logerror IS NOT NULL
    AND heating_type IS NOT NULL AND year_built IS NOT NULL AND county IS NOT NULL
    AND yearly_tax IS NOT NULL AND tax_rate IS NOT NULL AND month_sold IS NOT NULL AND sale_date IS NOT NULL
    AND sale_date IS DISTINCT FROM DATE '2018-05-25'
),
fences AS (
  SELECT quantile_cont(bathrooms, 0.25) AS q1, quantile_cont(bathrooms, 0.75) AS q3 FROM complete
)
SELECT
  id, bathrooms, bedrooms, CAST(trunc(quality_id) AS BIGINT) AS quality_id, home_area, latitude, longitude,
  lot_area, census_tb, CAST(trunc(city_id) AS BIGINT) AS city_id, CAST(trunc(county_id) AS BIGINT) AS county_id,
  CAST(trunc(zip_code) AS BIGINT) AS zip_code, CAST(trunc(roomcnt) AS BIGINT) AS roomcnt, structure_tax,
  tax_value, land_tax_value, tax_paid, logerror, heating_type, CAST(trunc(year_built) AS BIGINT) AS year_built,
  county, yearly_tax, tax_rate, CAST(month_sold AS BIGINT) AS month_sold
FROM complete, fences
WHERE bathrooms > q1 - (q3 - q1) AND bathrooms < q3 + (q3 - q1)
