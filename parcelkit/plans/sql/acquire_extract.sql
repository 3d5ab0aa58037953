-- Each located property with every sale on its parcel's latest sale date,
-- decoded through the seven lookups.
WITH latest AS (
  SELECT parcelid, max(transactiondate) AS transactiondate
  FROM predictions_2017
  GROUP BY parcelid
)
SELECT
  prop.id,
  prop.parcelid,
  prop.airconditioningtypeid,
  prop.architecturalstyletypeid,
  prop.basementsqft,
  prop.bathroomcnt,
  prop.bedroomcnt,
  prop.buildingclasstypeid,
  prop.buildingqualitytypeid,
  prop.calculatedbathnbr,
  prop.decktypeid,
  prop.finishedfloor1squarefeet,
  prop.calculatedfinishedsquarefeet,
  prop.finishedsquarefeet12,
  prop.finishedsquarefeet13,
  prop.finishedsquarefeet15,
  prop.finishedsquarefeet50,
  prop.finishedsquarefeet6,
  prop.fips,
  prop.fireplacecnt,
  prop.fullbathcnt,
  prop.garagecarcnt,
  prop.garagetotalsqft,
  prop.hashottuborspa,
  prop.heatingorsystemtypeid,
  prop.latitude,
  prop.longitude,
  prop.lotsizesquarefeet,
  prop.poolcnt,
  prop.poolsizesum,
  prop.pooltypeid10,
  prop.pooltypeid2,
  prop.pooltypeid7,
  prop.propertycountylandusecode,
  prop.propertylandusetypeid,
  prop.propertyzoningdesc,
  prop.rawcensustractandblock,
  prop.regionidcity,
  prop.regionidcounty,
  prop.regionidneighborhood,
  prop.regionidzip,
  prop.roomcnt,
  prop.storytypeid,
  prop.threequarterbathnbr,
  prop.typeconstructiontypeid,
  prop.unitcnt,
  prop.yardbuildingsqft17,
  prop.yardbuildingsqft26,
  prop.yearbuilt,
  prop.numberofstories,
  prop.fireplaceflag,
  prop.structuretaxvaluedollarcnt,
  prop.taxvaluedollarcnt,
  prop.assessmentyear,
  prop.landtaxvaluedollarcnt,
  prop.taxamount,
  prop.taxdelinquencyflag,
  prop.taxdelinquencyyear,
  prop.censustractandblock,
  sale.logerror,
  sale.transactiondate,
  l0.airconditioningdesc,
  l1.architecturalstyledesc,
  l2.buildingclassdesc,
  l3.heatingorsystemdesc,
  l4.propertylandusedesc,
  l5.storydesc,
  l6.typeconstructiondesc
FROM properties_2017 prop
JOIN latest ON latest.parcelid = prop.parcelid
JOIN predictions_2017 sale ON sale.parcelid = latest.parcelid AND sale.transactiondate = latest.transactiondate
LEFT JOIN airconditioningtype l0 ON l0.airconditioningtypeid = prop.airconditioningtypeid
LEFT JOIN architecturalstyletype l1 ON l1.architecturalstyletypeid = prop.architecturalstyletypeid
LEFT JOIN buildingclasstype l2 ON l2.buildingclasstypeid = prop.buildingclasstypeid
LEFT JOIN heatingorsystemtype l3 ON l3.heatingorsystemtypeid = prop.heatingorsystemtypeid
LEFT JOIN propertylandusetype l4 ON l4.propertylandusetypeid = prop.propertylandusetypeid
LEFT JOIN storytype l5 ON l5.storytypeid = prop.storytypeid
LEFT JOIN typeconstructiontype l6 ON l6.typeconstructiontypeid = prop.typeconstructiontypeid
WHERE prop.latitude IS NOT NULL AND prop.longitude IS NOT NULL
