"""A current-credits table kept up to date from the credits landing stream.

Each micro-batch reduces its rows to the newest trimmed response per movie and
upserts them: the batch's rows go to their own folder, and the table is read
as the newest row per id over all folders (merge on read). A row is thus only
replaced by one with a later ``landed_at``, whatever order files arrive in, and
a replayed batch overwrites its own folder. ``compact`` folds the folders into
one when the log grows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat import schemas
from reelcat.operators.credits import credits_latest
from reelcat.streaming.common import file_stream, read_batches, write_batch

CURRENT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("cast", schemas.CAST),
        T.StructField("crew", schemas.CREW),
        T.StructField("cast_size", T.IntegerType()),
        T.StructField("crew_size", T.IntegerType()),
    ]
)


def start_credits_upsert(
    spark: SparkSession, credits_path: str, out: str, checkpoint: str, trigger: dict, max_files=None
):
    """Start the stream; each batch's newest row per id goes to ``out``."""
    stream = file_stream(spark, credits_path, schemas.CREDITS, max_files)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: write_batch(credits_latest(df), out, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def current_credits(spark: SparkSession, out: str) -> DataFrame:
    """The table: one row per id, the newest landed response among all batches."""
    log = read_batches(spark, out, CURRENT)
    body = F.struct(*[F.col(c) for c in CURRENT.fieldNames() if c != "id"])
    return log.groupBy("id").agg(F.max_by(body, F.col("landed_at")).alias("r")).select("id", "r.*")


def compact(spark: SparkSession, out: str, compacted: str) -> None:
    """Write the current table as one new folder, to be read instead of the batch log."""
    current_credits(spark, out).write.parquet(compacted)
