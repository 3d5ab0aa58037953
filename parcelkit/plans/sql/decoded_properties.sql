-- Every property record with its seven codes decoded (left joins).
SELECT p.id, p.parcelid, p.airconditioningtypeid, p.architecturalstyletypeid, p.basementsqft, p.bathroomcnt, p.bedroomcnt, p.buildingclasstypeid, p.buildingqualitytypeid, p.calculatedbathnbr, p.decktypeid, p.finishedfloor1squarefeet, p.calculatedfinishedsquarefeet, p.finishedsquarefeet12, p.finishedsquarefeet13, p.finishedsquarefeet15, p.finishedsquarefeet50, p.finishedsquarefeet6, p.fips, p.fireplacecnt, p.fullbathcnt, p.garagecarcnt, p.garagetotalsqft, p.hashottuborspa, p.heatingorsystemtypeid, p.latitude, p.longitude, p.lotsizesquarefeet, p.poolcnt, p.poolsizesum, p.pooltypeid10, p.pooltypeid2, p.pooltypeid7, p.propertycountylandusecode, p.propertylandusetypeid, p.propertyzoningdesc, p.rawcensustractandblock, p.regionidcity, p.regionidcounty, p.regionidneighborhood, p.regionidzip, p.roomcnt, p.storytypeid, p.threequarterbathnbr, p.typeconstructiontypeid, p.unitcnt, p.yardbuildingsqft17, p.yardbuildingsqft26, p.yearbuilt, p.numberofstories, p.fireplaceflag, p.structuretaxvaluedollarcnt, p.taxvaluedollarcnt, p.assessmentyear, p.landtaxvaluedollarcnt, p.taxamount, p.taxdelinquencyflag, p.taxdelinquencyyear, p.censustractandblock,
  l0.airconditioningdesc, l1.architecturalstyledesc, l2.buildingclassdesc, l3.heatingorsystemdesc, l4.propertylandusedesc, l5.storydesc, l6.typeconstructiondesc
FROM properties_2017 p
LEFT JOIN airconditioningtype l0 ON l0.airconditioningtypeid = p.airconditioningtypeid
LEFT JOIN architecturalstyletype l1 ON l1.architecturalstyletypeid = p.architecturalstyletypeid
LEFT JOIN buildingclasstype l2 ON l2.buildingclasstypeid = p.buildingclasstypeid
LEFT JOIN heatingorsystemtype l3 ON l3.heatingorsystemtypeid = p.heatingorsystemtypeid
LEFT JOIN propertylandusetype l4 ON l4.propertylandusetypeid = p.propertylandusetypeid
LEFT JOIN storytype l5 ON l5.storytypeid = p.storytypeid
LEFT JOIN typeconstructiontype l6 ON l6.typeconstructiontypeid = p.typeconstructiontypeid
