"""Groups of nodes that are connected by links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _turned(links: DataFrame, smaller: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to its smallest neighbour."""
    both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    if smaller:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a").where("b <> least" if smaller else "b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if smaller:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_groups(links: DataFrame, folder: str) -> DataFrame:
    """Every linked ``node`` with the smallest node (``root``) of its group.

    ``links`` has the columns ``a`` and ``b``. Each round hangs all neighbours of a node below its smallest one,
    first those above it, then those below, until nothing changes. Both halves of every round are tables below
    ``folder``: each uses its links several times, so one plan for both would hold the first half over and over.
    """
    spark = links.sparkSession
    links.where("a <> b").distinct().write.parquet(f"{folder}/0")
    number, before = 0, None
    while True:
        now = spark.read.parquet(f"{folder}/{number}")
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
        before, number = state, number + 1
        _turned(now, smaller=False).write.parquet(f"{folder}/{number}-half")
        _turned(spark.read.parquet(f"{folder}/{number}-half"), smaller=True).write.parquet(f"{folder}/{number}")
