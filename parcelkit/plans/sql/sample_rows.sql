-- The 1,000 property records with the smallest md5('42|<id>') key, ties by
-- every column in table order.
SELECT id, parcelid, airconditioningtypeid, architecturalstyletypeid, basementsqft, bathroomcnt, bedroomcnt, buildingclasstypeid, buildingqualitytypeid, calculatedbathnbr, decktypeid, finishedfloor1squarefeet, calculatedfinishedsquarefeet, finishedsquarefeet12, finishedsquarefeet13, finishedsquarefeet15, finishedsquarefeet50, finishedsquarefeet6, fips, fireplacecnt, fullbathcnt, garagecarcnt, garagetotalsqft, hashottuborspa, heatingorsystemtypeid, latitude, longitude, lotsizesquarefeet, poolcnt, poolsizesum, pooltypeid10, pooltypeid2, pooltypeid7, propertycountylandusecode, propertylandusetypeid, propertyzoningdesc, rawcensustractandblock, regionidcity, regionidcounty, regionidneighborhood, regionidzip, roomcnt, storytypeid, threequarterbathnbr, typeconstructiontypeid, unitcnt, yardbuildingsqft17, yardbuildingsqft26, yearbuilt, numberofstories, fireplaceflag, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt, taxamount, taxdelinquencyflag, taxdelinquencyyear, censustractandblock
FROM properties_2017
ORDER BY substr(md5('42|' || CAST(id AS VARCHAR)), 1, 15), id NULLS FIRST, parcelid NULLS FIRST, airconditioningtypeid NULLS FIRST, architecturalstyletypeid NULLS FIRST, basementsqft NULLS FIRST, bathroomcnt NULLS FIRST, bedroomcnt NULLS FIRST, buildingclasstypeid NULLS FIRST, buildingqualitytypeid NULLS FIRST, calculatedbathnbr NULLS FIRST, decktypeid NULLS FIRST, finishedfloor1squarefeet NULLS FIRST, calculatedfinishedsquarefeet NULLS FIRST, finishedsquarefeet12 NULLS FIRST, finishedsquarefeet13 NULLS FIRST, finishedsquarefeet15 NULLS FIRST, finishedsquarefeet50 NULLS FIRST, finishedsquarefeet6 NULLS FIRST, fips NULLS FIRST, fireplacecnt NULLS FIRST, fullbathcnt NULLS FIRST, garagecarcnt NULLS FIRST, garagetotalsqft NULLS FIRST, hashottuborspa NULLS FIRST, heatingorsystemtypeid NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, lotsizesquarefeet NULLS FIRST, poolcnt NULLS FIRST, poolsizesum NULLS FIRST, pooltypeid10 NULLS FIRST, pooltypeid2 NULLS FIRST, pooltypeid7 NULLS FIRST, propertycountylandusecode NULLS FIRST, propertylandusetypeid NULLS FIRST, propertyzoningdesc NULLS FIRST, rawcensustractandblock NULLS FIRST, regionidcity NULLS FIRST, regionidcounty NULLS FIRST, regionidneighborhood NULLS FIRST, regionidzip NULLS FIRST, roomcnt NULLS FIRST, storytypeid NULLS FIRST, threequarterbathnbr NULLS FIRST, typeconstructiontypeid NULLS FIRST, unitcnt NULLS FIRST, yardbuildingsqft17 NULLS FIRST, yardbuildingsqft26 NULLS FIRST, yearbuilt NULLS FIRST, numberofstories NULLS FIRST, fireplaceflag NULLS FIRST, structuretaxvaluedollarcnt NULLS FIRST, taxvaluedollarcnt NULLS FIRST, assessmentyear NULLS FIRST, landtaxvaluedollarcnt NULLS FIRST, taxamount NULLS FIRST, taxdelinquencyflag NULLS FIRST, taxdelinquencyyear NULLS FIRST, censustractandblock NULLS FIRST
LIMIT 1000
