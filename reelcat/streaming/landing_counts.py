"""Continuous counts of landed pages and listings per feed and hour of arrival.

Counts are additive, so each micro-batch aggregates only its own rows into
hourly deltas and appends them; the table is the sum of all deltas. This needs
no streaming state and no watermark, so a file that lands days late is still
counted in its hour, and replayed batches overwrite their own delta.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat import schemas
from reelcat.functions.nested import list_size
from reelcat.streaming.common import file_stream, read_batches, write_batch

DELTA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("pages", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("listings", T.LongType()),
    ]
)


def hourly_counts(pages: DataFrame) -> DataFrame:
    """Pages, failed pages and listed elements per feed and hourly window of landed_at."""
    return pages.groupBy("feed", F.window("landed_at", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("pages"),
        F.count(F.when(F.col("success").eqNullSafe(False), 1)).alias("failed"),
        F.sum(list_size(F.col("results"))).cast("long").alias("listings"),
    )


def start_landing_counts(
    spark: SparkSession, pages_path: str, out: str, checkpoint: str, trigger: dict, max_files=None
):
    """Start the stream; hourly deltas go to ``out`` as one folder per micro-batch."""
    stream = file_stream(spark, pages_path, schemas.PAGE, max_files)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: write_batch(hourly_counts(df), out, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def landing_counts_table(spark: SparkSession, out: str) -> DataFrame:
    """The current counts: the sum of all written hourly deltas."""
    return (
        read_batches(spark, out, DELTA)
        .groupBy("feed", "window_start")
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("pages", "failed", "listings")])
    )


STREAM_LANDING_COUNTS_SQL = """
SELECT feed, time_bucket(INTERVAL 1 HOUR, landed_at) AS window_start, count(*) AS pages,
       count(*) FILTER (WHERE success = false) AS failed, sum(coalesce(len(results), 0))::BIGINT AS listings
FROM feed_pages GROUP BY ALL
"""
