-- Pairwise-complete Pearson r of the double property columns, from the
-- long form (UNPIVOT drops nulls) joined to itself on the row.
WITH positions(column_name, pos) AS (
  VALUES ('basementsqft', 0),
    ('bathroomcnt', 1),
    ('bedroomcnt', 2),
    ('buildingqualitytypeid', 3),
    ('calculatedbathnbr', 4),
    ('decktypeid', 5),
    ('finishedfloor1squarefeet', 6),
    ('calculatedfinishedsquarefeet', 7),
    ('finishedsquarefeet12', 8),
    ('finishedsquarefeet13', 9),
    ('finishedsquarefeet15', 10),
    ('finishedsquarefeet50', 11),
    ('finishedsquarefeet6', 12),
    ('fips', 13),
    ('fireplacecnt', 14),
    ('fullbathcnt', 15),
    ('garagecarcnt', 16),
    ('garagetotalsqft', 17),
    ('latitude', 18),
    ('longitude', 19),
    ('lotsizesquarefeet', 20),
    ('poolcnt', 21),
    ('poolsizesum', 22),
    ('pooltypeid10', 23),
    ('pooltypeid2', 24),
    ('pooltypeid7', 25),
    ('rawcensustractandblock', 26),
    ('regionidcity', 27),
    ('regionidcounty', 28),
    ('regionidneighborhood', 29),
    ('regionidzip', 30),
    ('roomcnt', 31),
    ('threequarterbathnbr', 32),
    ('unitcnt', 33),
    ('yardbuildingsqft17', 34),
    ('yardbuildingsqft26', 35),
    ('yearbuilt', 36),
    ('numberofstories', 37),
    ('structuretaxvaluedollarcnt', 38),
    ('taxvaluedollarcnt', 39),
    ('assessmentyear', 40),
    ('landtaxvaluedollarcnt', 41),
    ('taxamount', 42),
    ('taxdelinquencyyear', 43),
    ('censustractandblock', 44)
),
long AS (
  UNPIVOT (SELECT id, basementsqft, bathroomcnt, bedroomcnt, buildingqualitytypeid, calculatedbathnbr, decktypeid, finishedfloor1squarefeet, calculatedfinishedsquarefeet, finishedsquarefeet12, finishedsquarefeet13, finishedsquarefeet15, finishedsquarefeet50, finishedsquarefeet6, fips, fireplacecnt, fullbathcnt, garagecarcnt, garagetotalsqft, latitude, longitude, lotsizesquarefeet, poolcnt, poolsizesum, pooltypeid10, pooltypeid2, pooltypeid7, rawcensustractandblock, regionidcity, regionidcounty, regionidneighborhood, regionidzip, roomcnt, threequarterbathnbr, unitcnt, yardbuildingsqft17, yardbuildingsqft26, yearbuilt, numberofstories, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt, taxamount, taxdelinquencyyear, censustractandblock FROM properties_2017)
  ON basementsqft, bathroomcnt, bedroomcnt, buildingqualitytypeid, calculatedbathnbr, decktypeid, finishedfloor1squarefeet, calculatedfinishedsquarefeet, finishedsquarefeet12, finishedsquarefeet13, finishedsquarefeet15, finishedsquarefeet50, finishedsquarefeet6, fips, fireplacecnt, fullbathcnt, garagecarcnt, garagetotalsqft, latitude, longitude, lotsizesquarefeet, poolcnt, poolsizesum, pooltypeid10, pooltypeid2, pooltypeid7, rawcensustractandblock, regionidcity, regionidcounty, regionidneighborhood, regionidzip, roomcnt, threequarterbathnbr, unitcnt, yardbuildingsqft17, yardbuildingsqft26, yearbuilt, numberofstories, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt, taxamount, taxdelinquencyyear, censustractandblock
  INTO NAME column_name VALUE v
),
long_pos AS (SELECT id, v, pos, long.column_name FROM long JOIN positions USING (column_name)),
all_pairs AS (
  SELECT a.column_name AS column_a, b.column_name AS column_b, a.pos AS pa, b.pos AS pb
  FROM positions a JOIN positions b ON a.pos < b.pos
),
stats AS (
  SELECT x.column_name AS column_a, y.column_name AS column_b, count(*) AS n,
    regr_sxx(y.v, x.v) AS sxx, regr_syy(y.v, x.v) AS syy, regr_sxy(y.v, x.v) AS sxy
  FROM long_pos x JOIN long_pos y ON x.id = y.id AND x.pos < y.pos
  GROUP BY 1, 2
)
SELECT p.column_a, p.column_b, coalesce(s.n, 0) AS n_pairs,
  CASE WHEN s.n >= 2 AND s.sxx > 0 AND s.syy > 0 THEN greatest(-1.0, least(1.0, s.sxy / sqrt(s.sxx * s.syy))) END AS corr
FROM all_pairs p LEFT JOIN stats s USING (column_a, column_b)
