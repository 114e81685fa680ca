"""Shared pieces of the streaming jobs: idempotent per-batch writes and file streams.

Every streaming job here uses ``foreachBatch`` and writes each micro-batch's
output into its own ``batch_id=<n>`` folder with overwrite, so a batch that is
replayed after a failure or restart replaces its own output instead of adding a
second copy. Together with the checkpoint (which records which files each batch
read) this gives exactly-once results over a plain Parquet sink.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelcat.session import read_parquet_if_exists


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """A Parquet file stream with an explicit schema over a folder or glob path."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def write_batch(df: DataFrame, folder: str, batch_id) -> None:
    """Write one micro-batch's output to its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read every batch folder written by :func:`write_batch` (empty when none yet)."""
    df = read_parquet_if_exists(spark, folder, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*[f.name for f in schema.fields])
