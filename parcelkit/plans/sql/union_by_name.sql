-- The seven lookups stacked by column name.
SELECT airconditioningtypeid, architecturalstyletypeid, buildingclasstypeid, heatingorsystemtypeid, propertylandusetypeid, storytypeid, typeconstructiontypeid, airconditioningdesc, architecturalstyledesc, buildingclassdesc, heatingorsystemdesc, propertylandusedesc, storydesc, typeconstructiondesc
FROM (
  SELECT * FROM airconditioningtype
  UNION ALL BY NAME
  SELECT * FROM architecturalstyletype
  UNION ALL BY NAME
  SELECT * FROM buildingclasstype
  UNION ALL BY NAME
  SELECT * FROM heatingorsystemtype
  UNION ALL BY NAME
  SELECT * FROM propertylandusetype
  UNION ALL BY NAME
  SELECT * FROM storytype
  UNION ALL BY NAME
  SELECT * FROM typeconstructiontype
) u
