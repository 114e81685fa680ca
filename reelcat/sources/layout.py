"""Row layout before partitioned writes.

A partitioned write should give each partition value few, well-sized files,
and no partition value should end up in one task. Range-partitioning on the
partition columns followed by a tie-breaker (such as the movie id) does both:
Spark samples the rows to pick range boundaries, so small partition values
share a task (one file each) while a partition value holding a large share of
the rows is cut into several ranges of the tie-breaker and written by several
tasks. The number of ranges is the session's shuffle-partition setting, which
on a cluster is sized to the data.
"""

from pyspark.sql import DataFrame


def cluster_for_write(df: DataFrame, partition_by: tuple[str, ...], tie_breakers: tuple[str, ...]) -> DataFrame:
    """Range-partition rows on the partition columns, then the tie-breakers."""
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(ranges, *partition_by, *tie_breakers)
