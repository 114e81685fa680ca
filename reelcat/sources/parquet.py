"""Parquet lake datasets: Snappy writes with an opt-in legacy layout for old readers."""

from pyspark.sql import DataFrame


def write_snappy_parquet(df: DataFrame, path: str, legacy_format: bool = False, replace: bool = False) -> None:
    """Write Snappy-compressed Parquet; an existing dataset is replaced only with ``replace``.

    ``legacy_format`` writes decimals and nested lists in the layout older
    Hive-era readers expect (``spark.sql.parquet.writeLegacyFormat``); the
    session setting is restored afterwards.
    """
    spark = df.sparkSession
    key = "spark.sql.parquet.writeLegacyFormat"
    previous = spark.conf.get(key, "false")
    spark.conf.set(key, "true" if legacy_format else "false")
    try:
        mode = "overwrite" if replace else "errorifexists"
        df.write.mode(mode).option("compression", "snappy").parquet(path)
    finally:
        spark.conf.set(key, previous)
