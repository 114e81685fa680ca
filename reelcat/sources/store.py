"""The append-only movie store.

The store is one or more Parquet locations read as a single table: typically a
base snapshot plus a folder that ingest runs append to, partitioned by
``ingest_date``. Rows are only ever appended, never updated in place.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat import schemas
from reelcat.session import read_parquet_if_exists
from reelcat.sources.layout import cluster_for_write


def empty_store(spark: SparkSession) -> DataFrame:
    """A typed store with no rows, for a store that does not exist yet."""
    return spark.createDataFrame([], schemas.STORE)


def scan_store(
    spark: SparkSession,
    *paths: str,
    where: Column | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read the store from its locations, with an optional filter and projection.

    Missing locations read as empty, so the first run needs no set-up. The
    filter and projection are handed to Catalyst and reach the Parquet scan.
    """
    read = (read_parquet_if_exists(spark, p, schemas.STORE) for p in paths)
    parts = [df for df in read if df is not None]
    df = reduce(DataFrame.unionByName, parts) if parts else empty_store(spark)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def append_to_store(rows: DataFrame, path: str) -> None:
    """Append rows to a store folder, partitioned by ingest day.

    Rows are range-partitioned on (ingest_date, id) first, so each day gets
    few files and a day holding a large share of the rows is split over
    several tasks instead of landing in one.
    """
    (
        cluster_for_write(rows.select(*schemas.STORE_COLUMNS), ("ingest_date",), ("id",))
        .write.mode("append")
        .partitionBy("ingest_date")
        .parquet(path)
    )


def read_merged_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store folder whose files differ in columns, merging their schemas.

    Older files that lack later columns read those columns as null. The result
    has the store's columns in the store's order.
    """
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    present = set(merged.columns)
    return merged.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schemas.STORE.fields
        ]
    )
