"""The extract: each located property with its latest sale and decoded codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.operators.relational import join_lookups, latest_per_key
from parcelkit.sources.storage import input_fingerprint, stored_table
from parcelkit.sources.tables import LOOKUPS, PROPERTIES, SALES, nan_to_null, read_table, source_paths

# Above so many sales, about what Spark's default limit lets it broadcast, their table is hashed in each task instead.
BROADCAST_SALES = 500_000

EXTRACT_TABLES = [PROPERTIES, SALES] + [name for name, _, _ in LOOKUPS]


def acquire_extract(properties: DataFrame, sales: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Properties with both coordinates, inner-joined to every sale on their
    parcel's latest sale date (all tied sales kept), then left-joined to the
    seven lookups. Columns: the property columns, ``logerror``,
    ``transactiondate``, then the seven descriptions.

    Plan: the sales are shuffled once by parcel, and the window's group limit
    drops older sales before that shuffle; the properties are shuffled once to
    meet them. Few sales are broadcast; many are hashed in each task, as a
    sort-merge join would sort the wide property rows and spill them. Lookups are
    joined by size-checked broadcast.
    """
    located = properties.filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~F.isnan("latitude") & ~F.isnan("longitude")
    )
    latest = latest_per_key(sales, "parcelid", "transactiondate").select(
        "parcelid", F.nanvl("logerror", F.lit(None).cast("double")).alias("logerror"), "transactiondate"
    )
    if sales.count() > BROADCAST_SALES:
        latest = latest.hint("shuffle_hash")
    # Missing measurements are unified after the join, as most properties were not sold.
    joined = nan_to_null(located.join(latest, on="parcelid", how="inner"))
    decoded = join_lookups(joined, [(lookups[name].select(key, desc), key) for name, key, desc in LOOKUPS])
    return decoded.select(*properties.columns, "logerror", "transactiondate", *[d for _, _, d in LOOKUPS])


def read_extract_inputs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    props = read_table(spark, sf_dir, PROPERTIES)
    sales = read_table(spark, sf_dir, SALES)
    lookups = {name: read_table(spark, sf_dir, name) for name, _, _ in LOOKUPS}
    return props, sales, lookups


def extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The extract of the tables in ``sf_dir``, stored once per input state.

    Later steps scan the stored Parquet table instead of re-running the joins;
    the key holds the input files' sizes and times, so changed inputs rebuild it.
    """
    key = input_fingerprint(spark, source_paths(sf_dir, EXTRACT_TABLES))
    return stored_table(spark, "extract", key, lambda: acquire_extract(*read_extract_inputs(spark, sf_dir)))
