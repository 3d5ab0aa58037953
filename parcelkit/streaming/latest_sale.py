"""A latest-sale table per parcel, kept current while sales arrive as a stream.

A parcel's row holds its latest date, its number of dated sales and the
logerrors on the latest date. Two such rows merge into one whatever their order,
so the stored table equals the same summary over all rows however the sales are
cut into batches; a late row with an older date never replaces a later sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from parcelkit.streaming.bucketed_table import BUCKETS, BucketedTable, file_system, start_stream

STATE_SCHEMA = "parcelid bigint, last_sale_date date, sales_count bigint, last_logerrors array<double>"


def summaries(sales: DataFrame) -> DataFrame:
    """Each dated sale as the summary of itself. Sales without a date count nowhere."""
    dated = sales.filter(F.col("parcelid").isNotNull() & F.col("transactiondate").isNotNull())
    return dated.select(
        F.col("parcelid").cast("long"), F.col("transactiondate").cast("date").alias("last_sale_date"), F.lit(1).cast("long").alias("sales_count"),
        F.array_compact(F.array(F.col("logerror").cast("double"))).alias("last_logerrors"),
    )


def combine(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One summary per parcel: the latest date, the count of dated sales (exact
    repeats included), and the ascending non-null logerrors on the latest date."""
    by_date = rows.groupBy(*keys, "last_sale_date").agg(
        F.sum("sales_count").alias("sales_count"), F.sort_array(F.flatten(F.collect_list("last_logerrors"))).alias("last_logerrors"))
    return by_date.groupBy(*keys).agg(
        F.max("last_sale_date").alias("last_sale_date"), F.sum("sales_count").alias("sales_count"),
        F.max_by("last_logerrors", "last_sale_date").alias("last_logerrors"))


def latest_sale_table(spark: SparkSession, table_dir: str, buckets: int = BUCKETS) -> BucketedTable:
    return BucketedTable(spark, table_dir, STATE_SCHEMA, "parcelid", combine, buckets)


def read_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored table, empty before the first batch."""
    return latest_sale_table(spark, table_dir).read()


SALES_SCHEMA = T.StructType(
    [
        T.StructField("parcelid", T.LongType()),
        T.StructField("logerror", T.DoubleType()),
        T.StructField("transactiondate", T.DateType()),
    ]
)


def start(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int = 1,
    glob: str | None = None,
    available_now: bool = True,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Streams Parquet sale files from ``source``, a folder or one file, in file
    order into the stored table at ``table_dir``. With ``available_now`` the query processes
    what is there and stops; otherwise it keeps polling for new files."""
    reader = spark.readStream.schema(SALES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    fs, path = file_system(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        # A stream watches folders: take the file's own and look for nothing else there.
        source, glob = path.getParent().toString(), path.getName()
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    table = latest_sale_table(spark, table_dir, buckets)
    return start_stream(reader.parquet(source), lambda batch, n: table.upsert(summaries(batch), n), checkpoint_dir, available_now)
