"""Constants of the property cleaning recipe and the model, in one place."""

from __future__ import annotations

import datetime

# Land-use codes of single-unit residential properties that the recipe keeps.
SINGLE_UNIT_LAND_USE = [261, 262, 263, 264, 268, 273, 276, 279]

# County names by FIPS code; any other code, null included, is the default.
COUNTY_BY_FIPS = {6037: "Los Angeles", 6059: "Orange"}
DEFAULT_COUNTY = "Ventura"

# Columns dropped after sparsity pruning (absent ones are skipped).
DROP_AFTER_PRUNING = [
    "parcelid",
    "calculatedbathnbr",
    "finishedsquarefeet12",
    "fullbathcnt",
    "heatingorsystemtypeid",
    "propertycountylandusecode",
    "propertylandusetypeid",
    "propertyzoningdesc",
    "censustractandblock",
    "propertylandusedesc",
    "fips",
    "yearbuilt",
    "unitcnt",
    "assessmentyear",
]

# Source name to model name.
RENAMES = {
    "bedroomcnt": "bedrooms",
    "bathroomcnt": "bathrooms",
    "calculatedfinishedsquarefeet": "home_area",
    "taxvaluedollarcnt": "tax_value",
    "transactiondate": "sale_date",
    "taxamount": "tax_paid",
    "rawcensustractandblock": "census_tb",
    "structuretaxvaluedollarcnt": "structure_tax",
    "landtaxvaluedollarcnt": "land_tax_value",
    "heatingorsystemdesc": "heating_type",
    "regionidzip": "zip_code",
    "regionidcity": "city_id",
    "regionidcounty": "county_id",
    "lotsizesquarefeet": "lot_area",
    "buildingqualitytypeid": "quality_id",
}

# Fills for nulls that remain after pruning: no heating recorded means none,
# and typical lot area and quality code.
FILLS = {"heating_type": "None", "lot_area": 7313.0, "quality_id": 6.0}

# Strict upper caps on value and living area.
CAPS = {"tax_value": 5_000_000.0, "home_area": 8000.0}

# A sale date outside the study year.
EXCLUDED_SALE_DATE = datetime.date(2018, 5, 25)

# The year the yearly tax is measured against.
AS_OF_YEAR = 2017

# Columns cast to integers by truncation at the end.
INTEGER_COLUMNS = ["quality_id", "city_id", "zip_code", "county_id", "roomcnt", "year_built"]

PREPARED_COLUMNS = [
    "id", "bathrooms", "bedrooms", "quality_id", "home_area", "latitude", "longitude", "lot_area", "census_tb",
    "city_id", "county_id", "zip_code", "roomcnt", "structure_tax", "tax_value", "land_tax_value", "tax_paid",
    "logerror", "heating_type", "year_built", "county", "yearly_tax", "tax_rate", "month_sold",
]

# The quantitative columns of the prepared table, scaled for models and charts.
QUANT_COLUMNS = [
    "bathrooms", "bedrooms", "home_area", "latitude", "longitude", "lot_area", "census_tb", "city_id", "zip_code",
    "structure_tax", "tax_value", "land_tax_value", "tax_paid", "year_built", "yearly_tax", "tax_rate",
]

# The eight model features; two are indicators derived from categories.
MODEL_FEATURES = [
    "census_tb", "county_Ventura", "bedrooms", "month_sold_1", "home_area", "latitude", "longitude", "tax_paid",
]

TARGET = "logerror"
SPLIT_SEED = 1312
