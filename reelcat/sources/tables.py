"""Versioned Parquet tables for dimensions that are merged into (upserts).

A table is a folder of ``version=<n>`` sub-folders, each a complete copy. A
merge reads the newest version, replaces the rows whose key the updates carry,
adds the new keys, and writes the result as the next version. Readers always
see one complete version: a failed merge leaves no visible partial state, and
running the same merge twice yields the same rows. The newest version number is
read from partition metadata, not from the data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.session import read_parquet_if_exists


def _versions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return read_parquet_if_exists(spark, table_dir)


def latest_version(spark: SparkSession, table_dir: str) -> int:
    """The newest version number, 0 when the table has none yet."""
    df = _versions(spark, table_dir)
    if df is None:
        return 0
    return df.agg(F.max("version")).first()[0] or 0


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version of the table, or None when it does not exist."""
    df = _versions(spark, table_dir)
    if df is None:
        return None
    version = latest_version(spark, table_dir)
    return df.where(F.col("version") == version).drop("version")


def write_version(df: DataFrame, table_dir: str, version: int) -> None:
    """Write one complete version of the table."""
    df.write.mode("overwrite").parquet(f"{table_dir}/version={version}")


def upsert(spark: SparkSession, table_dir: str, updates: DataFrame, key: list[str]) -> DataFrame:
    """Merge ``updates`` into the table by ``key``: update matched rows, insert new ones.

    Returns the new current version, read straight from its folder.
    """
    versions = _versions(spark, table_dir)
    latest = 0 if versions is None else versions.agg(F.max("version")).first()[0] or 0
    if latest == 0:
        merged = updates
    else:
        current = versions.where(F.col("version") == latest).drop("version")
        kept = current.join(updates.select(*key), key, "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
    write_version(merged, table_dir, latest + 1)
    return spark.read.schema(merged.schema).parquet(f"{table_dir}/version={latest + 1}")


def merge(spark: SparkSession, table_dir: str, news: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add rows to a table and let ``combine`` bring rows with the same key together; returns the new version."""
    latest = latest_version(spark, table_dir)
    if latest:
        old = spark.read.parquet(f"{table_dir}/version={latest}")
        news = combine(old.unionByName(news))
    write_version(news, table_dir, latest + 1)
    return spark.read.schema(news.schema).parquet(f"{table_dir}/version={latest + 1}")
