"""The cleaning recipe that turns the extract into the model table.

The order is part of the result: the mode, the sparsity thresholds and the
quartiles are each taken from the rows that remain at that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions.columns import extract_month, map_codes, q, ratio, truncate_to_long, value_per_year
from parcelkit.operators.clean import fill_constants, iqr_bounds, mode_and_counts, prune_missing_values
from parcelkit.operators.relational import drop_columns, exclude_value, filter_caps, filter_in_list, rename_columns
from parcelkit.plans import preset as P
from parcelkit.plans.extract import EXTRACT_TABLES, extract
from parcelkit.sources.storage import input_fingerprint, new_table_path, stored_table, write_and_read
from parcelkit.sources.tables import source_paths


def keep_single_units(df: DataFrame) -> DataFrame:
    """Single-unit land uses with at least one bedroom and bathroom, at most one
    unit (or unknown), and more than 350 square feet. Takes model names."""
    df = filter_in_list(df, "propertylandusetypeid", P.SINGLE_UNIT_LAND_USE)
    return df.filter(
        (F.col("bedrooms") > 0)
        & (F.col("bathrooms") > 0)
        & ((F.col("unitcnt") <= 1) | F.col("unitcnt").isNull())
        & (F.col("home_area") > 350)
    )


def prepare(
    extract_df: DataFrame,
    *,
    as_of_year: int = P.AS_OF_YEAR,
    column_prop: float = 0.5,
    row_prop: float = 0.7,
    outlier_k: float = 1.0,
) -> DataFrame:
    """Applies the recipe to an extract and returns the prepared rows.

    Three small aggregates run eagerly (mode with non-null counts, then the
    bathroom quartiles); everything else is one lazy projection and filter.

    Columns get their model names first. Renaming after the wide row filters
    would alias columns those filters constrain, and the optimizer's
    constraint propagation grows exponentially in such aliases.
    """
    units = keep_single_units(rename_columns(extract_df, P.RENAMES))

    # Mode of the build year and the non-null count of every column, one job.
    counted = [c for c in units.columns if c != "id"]
    mode, n, counts = mode_and_counts(units, "yearbuilt", counted)
    counts = dict(counts)
    counts["year_built"] = n if mode is not None else 0
    yb_type = units.schema["yearbuilt"].dataType

    def recipe(rows: DataFrame) -> DataFrame:
        df = rows.withColumn("year_built", F.coalesce(F.col("yearbuilt"), F.lit(mode).cast(yb_type)))
        df, _kept = prune_missing_values(df, column_prop, row_prop, exclude=("id",), counts=(n, counts))
        if "fips" in df.columns:
            df = df.withColumn("county", map_codes(F.col("fips"), P.COUNTY_BY_FIPS, P.DEFAULT_COUNTY))
        else:
            df = df.withColumn("county", F.lit(P.DEFAULT_COUNTY))
        df = drop_columns(df, P.DROP_AFTER_PRUNING)
        _require(df, ["tax_value", "year_built", "sale_date", "bathrooms", "home_area"])
        df = df.withColumn("yearly_tax", value_per_year(F.col("tax_value"), F.col("year_built"), as_of_year))
        df = df.withColumn("tax_rate", ratio(F.col("yearly_tax"), F.col("tax_value")))
        df = df.withColumn("month_sold", extract_month(F.col("sale_date"), df.schema["sale_date"].dataType))
        df = fill_constants(df, P.FILLS)
        df = filter_caps(df, P.CAPS)
        df = df.dropna(how="any")
        return exclude_value(df, "sale_date", P.EXCLUDED_SALE_DATE)

    # The cleaned rows are stored once: the quartile passes and the final
    # filter then scan a stored table instead of re-running the recipe.
    cleaned = write_and_read(recipe(units), new_table_path(units.sparkSession, "cleaned"))

    # Outliers by the first quantitative column, with quartiles of the rows
    # left so far.
    bounds = iqr_bounds(cleaned, "bathrooms", outlier_k)
    if bounds is None:
        df = cleaned.filter(F.lit(False))
    else:
        lo, hi = bounds
        df = cleaned.filter((F.col("bathrooms") > F.lit(lo)) & (F.col("bathrooms") < F.lit(hi)))
    df = df.withColumns({c: truncate_to_long(q(c)) for c in P.INTEGER_COLUMNS if c in df.columns})
    _require(df, P.PREPARED_COLUMNS)
    return df.select(*[q(c) for c in P.PREPARED_COLUMNS])


def _require(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"the prepared table needs columns that pruning or the input removed: {missing}")


def prepared(spark: SparkSession, sf_dir: str, *, as_of_year: int = P.AS_OF_YEAR) -> DataFrame:
    """The prepared table of ``sf_dir``, written once and read back."""
    key = (input_fingerprint(spark, source_paths(sf_dir, EXTRACT_TABLES)), as_of_year)
    return stored_table(spark, "prepared", key, lambda: prepare(extract(spark, sf_dir), as_of_year=as_of_year))
